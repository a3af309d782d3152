"""SentencePiece model parsing, and text normalisation that tracks each character's source offset."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np

from salesloom.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    concat_ranges,
    is_utf8_start_byte,
)

WORD_BOUNDARY_MARKER = "▁"

# Protobuf field numbers in the model file.
_PIECE, _TRAINER_SPEC, _NORMALISER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE = 3
_MARK_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# Enum values for the piece type and model type.
_USER_DEFINED, _BYTE = 4, 6
_BPE_MODEL_TYPE = 2
# A normaliser spec with no character map, dummy prefix or space collapsing. Append it to override a model's own spec.
_NO_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_SPACE = ord(" ")


class NormalisedText(NamedTuple):
    """Normalised code points, their source byte offsets, and the source offset where each text's last one ends."""

    characters: Ragged
    origins: np.ndarray
    ends: np.ndarray


class PieceModel:
    """The parts of a SentencePiece model needed for normalisation and alignment."""

    def __init__(self, serialised: bytes):
        self.serialised = serialised
        self.without_normaliser = serialised + _NO_NORMALISER
        pieces = []
        specs = {_TRAINER_SPEC: {}, _NORMALISER_SPEC: {}}
        for field_number, value in _read_fields(serialised):
            if field_number == _PIECE:
                pieces.append(dict(_read_fields(value)))
            elif field_number in specs:
                specs[field_number].update(_read_fields(value))
        trainer_spec = specs[_TRAINER_SPEC]
        self._settings = specs[_NORMALISER_SPEC]
        piece_texts = [piece[_PIECE_TEXT].decode() for piece in pieces]
        piece_types = np.array([piece.get(_PIECE_TYPE, 1) for piece in pieces])

        compiled_map = self._settings.get(_CHARACTER_MAP)
        if (
            trainer_spec.get(_MARK_AS_SUFFIX)
            or compiled_map
            and _USER_DEFINED in piece_types
        ):
            raise ValueError(
                "word marks as suffixes, and user symbols beside a character map, are not supported"
            )
        self._map = CharacterMap(compiled_map) if compiled_map else None

        self.has_byte_fallback = bool(trainer_spec.get(_BYTE_FALLBACK))
        self.piece_lengths = np.where(
            piece_types == _BYTE, 1, list(map(len, piece_texts))
        ).astype(np.int32)
        self.continues_character = (piece_types == _BYTE) & [
            "<0x80>" <= text <= "<0xBF>" for text in piece_texts
        ]
        self.merges_within_words = (
            trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL_TYPE
            and self.has_byte_fallback
            and not any(
                WORD_BOUNDARY_MARKER in text.lstrip(WORD_BOUNDARY_MARKER)
                for text in piece_texts
            )
        )

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Read a ``.model`` file on the driver. The model is sent to executors with their tasks."""
        return cls(Path(path).read_bytes())

    def normalise(self, utf8: Ragged) -> NormalisedText:
        """Apply the character map and whitespace rules to valid UTF-8."""
        mapped, source_offsets = self._map.apply(utf8) if self._map else (utf8, None)
        starts = np.flatnonzero(is_utf8_start_byte(mapped.values))
        code_points = np.frombuffer(
            mapped.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        characters = Ragged(code_points, np.searchsorted(starts, mapped.bounds))
        source_offsets = starts if source_offsets is None else source_offsets[starts]
        text = NormalisedText(
            characters, source_offsets.astype(np.int32), utf8.bounds[1:]
        )
        if self._settings.get(_SQUEEZE_SPACES, True):
            text = _collapse_spaces(text)
        if self._settings.get(_ADD_PREFIX, True):
            text = _add_dummy_prefix(text)
        if self._settings.get(_ESCAPE_SPACES, True):
            code_points, bounds = text.characters
            text = text._replace(
                characters=Ragged(
                    np.where(
                        code_points == _SPACE, ord(WORD_BOUNDARY_MARKER), code_points
                    ),
                    bounds,
                )
            )
        return text


class CharacterMap:
    """Compiled normalisation rules: a double-array trie over UTF-8 whose leaves point into a pool of replacements."""

    def __init__(self, compiled_map: bytes):
        trie_bytes = int.from_bytes(compiled_map[:4], "little")
        self._units = np.frombuffer(compiled_map, "<u4", trie_bytes // 4, offset=4)
        self._pool = np.frombuffer(compiled_map, np.uint8, offset=4 + trie_bytes)

    def apply(self, utf8: Ragged) -> tuple[Ragged, np.ndarray]:
        """Apply the rules using leftmost-longest matching. Return the output bytes and their source offsets."""
        starts = np.flatnonzero(is_utf8_start_byte(utf8.values))
        ends, pool_offsets = self._longest_matches(utf8, starts)

        # Discard matches that start inside an earlier multi-character match.
        keep_mask = np.ones(len(starts), bool)
        next_indices = np.searchsorted(starts, ends)
        for char_index in np.flatnonzero(next_indices > np.arange(len(starts)) + 1):
            if keep_mask[char_index]:
                keep_mask[char_index + 1 : next_indices[char_index]] = False
        starts = starts[keep_mask]
        ends = ends[keep_mask]
        pool_offsets = pool_offsets[keep_mask]

        terminators = np.flatnonzero(self._pool == 0)
        matched = pool_offsets >= 0
        pool_lengths = (
            terminators[np.searchsorted(terminators, pool_offsets)] - pool_offsets
        )
        lengths = np.where(matched, pool_lengths, ends - starts)
        gather_indices = concat_ranges(
            np.where(matched, len(utf8.values) + pool_offsets, starts), lengths
        )
        bounds = lengths_to_bounds(lengths)[np.searchsorted(starts, utf8.bounds)]
        return Ragged(
            np.r_[utf8.values, self._pool][gather_indices], bounds
        ), np.repeat(starts, lengths)

    def _longest_matches(
        self, utf8: Ragged, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all characters at once and return each longest match's end and pool offset.

        If no rule applies, the match is the character itself and its pool offset is -1.
        """
        ends = np.r_[starts, len(utf8.values)][1:]
        pool_offsets = np.full(len(starts), -1)
        text_ends = utf8.bounds[utf8.owner_of(starts) + 1]
        active, positions = np.arange(len(starts)), starts
        nodes = np.repeat(_child_offsets(self._units[:1]), len(starts))
        while len(active):
            nodes = nodes ^ utf8.values[positions]
            units = self._units[nodes]
            matched = (units & 0x800000FF) == utf8.values[positions]
            active = active[matched]
            positions = positions[matched] + 1
            units = units[matched]
            nodes = nodes[matched] ^ _child_offsets(units)
            has_leaf = (units & 0x100) > 0
            ends[active[has_leaf]], pool_offsets[active[has_leaf]] = (
                positions[has_leaf],
                self._units[nodes[has_leaf]] & 0x7FFFFFFF,
            )
            in_bounds = positions < text_ends[active]
            active = active[in_bounds]
            positions = positions[in_bounds]
            nodes = nodes[in_bounds]
        return ends, pool_offsets


def _child_offsets(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _collapse_spaces(text: NormalisedText) -> NormalisedText:
    """Strip leading spaces, collapse consecutive spaces, and strip trailing spaces and word boundary markers."""
    code_points, bounds = text.characters
    is_space = code_points == _SPACE
    keep_mask = ~(is_space & (np.roll(is_space, 1) | text.characters.openings()))
    non_space_ends = np.r_[
        0, np.flatnonzero(~is_space & (code_points != ord(WORD_BOUNDARY_MARKER))) + 1
    ]
    trimmed_ends = np.maximum(
        non_space_ends[np.searchsorted(non_space_ends, bounds[1:], "right") - 1],
        bounds[:-1],
    )
    keep_mask[concat_ranges(trimmed_ends, bounds[1:] - trimmed_ends)] = False
    source_ends = np.where(
        trimmed_ends < bounds[1:], np.r_[text.origins, 0][trimmed_ends], text.ends
    )
    return NormalisedText(
        text.characters.where(keep_mask), text.origins[keep_mask], source_ends
    )


def _add_dummy_prefix(text: NormalisedText) -> NormalisedText:
    """Prepend a space with a zero-length source span to each non-empty text."""
    (code_points, bounds), non_empty = text.characters, text.characters.lengths > 0
    text_starts = bounds[:-1][non_empty]
    characters = Ragged(
        np.insert(code_points, text_starts, _SPACE),
        bounds + lengths_to_bounds(non_empty),
    )
    return NormalisedText(
        characters,
        np.insert(text.origins, text_starts, text.origins[text_starts]),
        text.ends,
    )


def _read_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
