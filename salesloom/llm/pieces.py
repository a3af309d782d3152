"""SentencePiece encoding and decoding, with source byte offsets for every encoded token.

Texts are normalised here to track each character's source offset. The sentencepiece library then only has to
tokenize each distinct normalised word once per batch, and the resulting pieces are aligned back to the source.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesloom.llm.frames import with_struct_fields
from salesloom.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from salesloom.llm.ragged import Ragged, lengths_to_bounds, concat_ranges
from salesloom.llm.tasks import Columns, make_text_udf

OUTPUT_TYPES = {
    "n_tokens": "bigint",
    "token_ids": "array<int>",
    "token_offsets": "array<int>",
    "packed_ids": "binary",
    "decoded": "string",
}

# Larger batches benefit more from word deduplication.
_CHUNK_BYTES = 2**21


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    output_cols: Sequence[str] = ("n_tokens", "token_ids", "token_offsets"),
) -> DataFrame:
    """Encode each text with BOS and EOS tokens, without sampling, and add the requested ``output_cols``.

    Token ``i`` covers the UTF-8 bytes from ``token_offsets[i]`` up to ``token_offsets[i + 1]``. The span is empty
    for BOS and EOS, and for all but the last byte piece of a character. ``packed_ids`` holds the ids as little-endian
    32-bit integers, and ``decoded`` is the text decoded from them. Null or empty text yields only BOS and EOS.
    Invalid UTF-8 is repaired first. The output depends only on the text, so duplicate rows are encoded identically.
    """
    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in output_cols)
    encode_udf = make_text_udf(
        partial(_Encoder, model, "decoded" in output_cols), schema, _CHUNK_BYTES
    )
    return with_struct_fields(docs, encode_udf(F.make_valid_utf8("text")))


def decode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null ids are skipped, and a null array yields null."""

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        texts = _decode(
            SentencePieceProcessor(model_proto=model.serialised),
            Ragged.of_lists(token_ids),
        )
        return pa.array(
            texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
        )

    return docs.withColumn("decoded", decode(F.array_compact("token_ids")))


class _Encoder:
    def __init__(self, model: PieceModel, include_decoded: bool):
        self._model = model
        self._splitter = SentencePieceProcessor(model_proto=model.without_normaliser)
        self._decoder = (
            SentencePieceProcessor(model_proto=model.serialised)
            if include_decoded
            else None
        )
        if min(self._splitter.bos_id(), self._splitter.eos_id()) < 0:
            raise ValueError("the model has no begin id or no end id")

    def __call__(self, texts: pa.Array) -> Columns:
        utf8 = Ragged.of_bytes(texts)
        normalised = self._model.normalise(utf8)
        pieces, piece_lengths = self._split(normalised.characters)

        # A piece starts at the source offset of its first character and ends where the next piece starts.
        starts = normalised.origins[lengths_to_bounds(piece_lengths)[:-1]] - np.repeat(
            utf8.bounds[:-1], pieces.lengths
        )
        ends = normalised.ends - utf8.bounds[:-1]
        offsets = Ragged(
            np.insert(starts, pieces.bounds[1:], ends),
            lengths_to_bounds(pieces.lengths + 1),
        )
        offsets = _add_boundary_values(
            offsets, offsets.values[offsets.bounds[:-1]], ends
        )

        ids = _add_boundary_values(
            pieces, self._splitter.bos_id(), self._splitter.eos_id()
        )
        return {
            "n_tokens": ids.lengths,
            "token_ids": ids.to_lists(),
            "token_offsets": offsets.to_lists(),
            "packed_ids": ids.to_binary(),
            "decoded": [] if self._decoder is None else _decode(self._decoder, ids),
        }

    def _split(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the piece ids for each text and the length of each piece in characters."""
        is_word_start = texts.openings()
        if self._model.merges_within_words:
            is_marker = texts.values == ord(WORD_BOUNDARY_MARKER)
            is_word_start |= is_marker & ~np.roll(is_marker, 1)
        word_bounds = np.r_[np.flatnonzero(is_word_start), len(is_word_start)]
        words = Ragged(texts.values, word_bounds).to_binary().dictionary_encode()
        distinct_words = [
            word.decode("utf-32-le")
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]

        encoded = self._splitter.encode(distinct_words, num_threads=1)
        ids = Ragged(
            np.fromiter(chain.from_iterable(encoded), np.int32),
            lengths_to_bounds(list(map(len, encoded))),
        )
        if self._model.has_byte_fallback:
            is_partial_char = np.roll(self._model.continues_character[ids.values], -1)
            piece_lengths = self._model.piece_lengths[ids.values] * ~is_partial_char
        else:
            # The unknown token's id doesn't indicate how many characters it covers.
            piece_texts = self._splitter.encode(
                distinct_words, out_type=str, num_threads=1
            )
            piece_lengths = np.fromiter(
                map(len, chain.from_iterable(piece_texts)), np.int32
            )

        word_indices = words.indices.to_numpy()
        piece_counts = ids.lengths[word_indices]
        gather_indices = concat_ranges(ids.bounds[word_indices], piece_counts)
        return (
            Ragged(
                ids.values[gather_indices],
                lengths_to_bounds(piece_counts)[
                    np.searchsorted(word_bounds, texts.bounds)
                ],
            ),
            piece_lengths[gather_indices],
        )


def _add_boundary_values(
    rows: Ragged, first: np.ndarray | int, last: np.ndarray | int
) -> Ragged:
    bounds = lengths_to_bounds(rows.lengths + 2)
    values = np.empty(bounds[-1], "<i4")
    is_interior = np.ones(bounds[-1], bool)
    is_interior[bounds[:-1]] = is_interior[bounds[1:] - 1] = False
    values[bounds[:-1]], values[is_interior], values[bounds[1:] - 1] = (
        first,
        rows.values,
        last,
    )
    return Ragged(values, bounds)


def _decode(processor: SentencePieceProcessor, ids: Ragged) -> list[str]:
    return [
        processor.decode(ids.values[start:end].tolist()) or ""
        for start, end in pairwise(ids.bounds)
    ]
