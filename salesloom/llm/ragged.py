"""Ragged arrays that store a batch of texts in one flat buffer for vectorised NumPy processing."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9
_NUM_CODE_POINTS = 0x110000
_NOT_CACHED = np.iinfo(np.uint32).max


class Ragged(NamedTuple):
    """Variable-length rows stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build rows of bytes from a string or binary array. Nulls become empty rows."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_characters(cls, texts: list[str]) -> "Ragged":
        """Build rows of Unicode code points from Python strings."""
        return cls(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"),
            lengths_to_bounds(list(map(len, texts))),
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build rows from a numeric list array. Nulls become empty rows."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_bounds(pc.fill_null(lists.value_lengths(), 0).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def openings(self) -> np.ndarray:
        """Return a mask marking the first value of each row."""
        is_row_start = np.zeros(len(self.values) + 1, bool)
        is_row_start[self.bounds] = True
        return is_row_start[:-1]

    def sums(self, values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return the per-row sums of an array aligned with ``self.values``."""
        totals = np.zeros(len(self.bounds) - 1, dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], lengths_to_bounds(self.sums(mask)))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Return one row per ``[start, end)`` slice of the values. Slices may overlap."""
        return Ragged(
            self.values[concat_ranges(starts, ends - starts)],
            lengths_to_bounds(ends - starts),
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``size`` values fits within the row."""
        is_valid = np.ones(len(self.values), bool)
        tail_lengths = np.minimum(self.lengths, size - 1)
        is_valid[concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = False
        return is_valid

    def ngrams(self, size: int) -> "Ragged":
        """Return a 64-bit hash of each n-gram of ``size`` values within a row."""
        hashes = hash_windows(self.values, size)
        is_valid = self.window_starts(size)[: len(hashes)]
        return Ragged(
            hashes[is_valid], lengths_to_bounds(np.maximum(self.lengths - size + 1, 0))
        )

    def tokens(
        self, token_mask: np.ndarray, alone: np.ndarray | None = None
    ) -> "Tokens":
        """Tokenise each row into maximal runs of ``token_mask``. Values also marked ``alone`` are separate tokens."""
        mergeable = token_mask if alone is None else token_mask & ~alone
        continues = np.zeros(len(token_mask) + 1, bool)
        continues[1:-1] = mergeable[:-1] & mergeable[1:]
        continues[self.bounds] = False
        starts = np.flatnonzero(token_mask & ~continues[:-1])
        return Tokens(
            self,
            starts,
            np.flatnonzero(token_mask & ~continues[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def words(self) -> "Tokens":
        """Split each row on ASCII whitespace."""
        return self.tokens(~is_space(self.values))

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds, self.values)


class Tokens(NamedTuple):
    """Ordered, non-overlapping spans of ``texts``. Text ``i`` has tokens ``bounds[i]:bounds[i + 1]``."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def spellings(self) -> pa.Array:
        tokens_and_gaps = Ragged(
            self.texts.values,
            np.r_[0, np.column_stack((self.starts, self.ends)).ravel()],
        )
        return tokens_and_gaps.to_binary().take(np.arange(1, 2 * len(self.starts), 2))

    def ids(self) -> Ragged:
        """Dictionary-encode the tokens as zero-based IDs. The IDs are only valid within this batch."""
        return Ragged(dense_ids(self.spellings()), self.bounds)

    def hashes(self) -> Ragged:
        """Return a 64-bit polynomial hash of each token. Hashes are stable across batches."""
        size = len(self.texts.values)
        powers = np.full(size + 1, _HASH_MULTIPLIER, np.uint64)
        np.cumprod(powers, out=powers)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.multiply(powers[:-1], self.texts.values, out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        scales = powers[size - self.starts] * np.uint64(
            pow(_HASH_MULTIPLIER, -size, 2**64)
        )
        lengths = (self.ends - self.starts).astype(np.uint64)
        return Ragged(
            mix_hashes(
                (prefix_sums[self.ends] - prefix_sums[self.starts]) * scales + lengths
            ),
            self.bounds,
        )


class CharacterLookupTable:
    """Apply a per-character function to an array of code points, caching the result for each distinct character."""

    def __init__(self, function: Callable[[str], int]):
        self._function = function
        self._table = np.full(_NUM_CODE_POINTS, _NOT_CACHED, np.uint32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        mapped = self._table[code_points]
        uncached = np.unique(code_points[mapped == _NOT_CACHED])
        if not uncached.size:
            return mapped
        self._table[uncached] = [
            self._function(chr(code_point)) for code_point in uncached
        ]
        return self._table[code_points]


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def is_space(values: np.ndarray) -> np.ndarray:
    return (values == 0x20) | ((values >= 0x09) & (values <= 0x0D))


def is_utf8_start_byte(utf8: np.ndarray) -> np.ndarray:
    return (utf8 & 0xC0) != 0x80


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.flatnonzero(
        np.r_[True, values[1:] != values[:-1], True][: len(values) + 1]
    )


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``max_weight``. An oversized item gets its own slice."""
    prefix_sums, start = lengths_to_bounds(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as zero-based IDs, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``dense_ids`` for ``(left, right)`` pairs. Both values must be below 2**31."""
    return dense_ids(left << 32 | right)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the high and low bits of 64-bit values in place with an xorshift-multiply step."""
    hashes ^= hashes >> 31
    hashes *= np.uint64(_MIX_MULTIPLIER)
    return hashes


def hash_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``size`` values."""
    hashes = mix_hashes(values.astype(np.uint64))
    return reduce_windows(
        hashes,
        size,
        lambda left, right: mix_hashes(left * np.uint64(_HASH_MULTIPLIER) + right),
    )


def reduce_windows(
    values: np.ndarray, size: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``size`` values in log(size) passes. The two combined halves may overlap."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
