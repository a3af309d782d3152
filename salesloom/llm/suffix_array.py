"""Exact substring deduplication on bytes, using a depth-limited radix sort of suffixes.

``repeats`` partitions the suffixes across tasks. Each task runs a most-significant-digit (MSD) radix sort up to the
window length. The suffixes that still share a bucket at that depth are exactly the duplicate windows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesloom.llm.ragged import Ragged, concat_ranges
from salesloom.llm.repeats import (
    GROUP_SIZE,
    RepeatSearchConfig,
    build_coverage_mask,
    list_spans,
    remove_repeats,
)
from salesloom.llm.tasks import Columns, make_text_udf

WINDOW_BYTES = 100

_DIGIT_BYTES = 8
_SCHEMA = "n_bytes bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept_bytes binary"


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove duplicate substrings of ``window`` UTF-8 bytes, keeping the first occurrence by doc_id and position.

    Adds n_bytes, n_removed, removed_spans and kept_bytes, which is binary because a removal can split a character.
    Substrings may overlap but never span documents. Nothing is removed from null, empty or short texts. Null doc_ids
    sort last, ties on doc_id are broken by a hash, and duplicate rows do not count as earlier copies of each other.
    ``group_size`` is the approximate maximum number of passages sorted together; it does not affect the result.
    """
    config = RepeatSearchConfig(
        _ByteWindowLabeller,
        window,
        [max(window // 3 - 1, 1)],
        spare_first=True,
        group_size=group_size,
    )
    return remove_repeats(docs, config, make_text_udf(lambda: _remove_bytes, _SCHEMA))


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> Ragged:
    """Return the buckets of two or more suffixes that share a ``depth``-byte prefix, sorted by that prefix.

    Each pass reads the next radix digit, reorders only the buckets that contain different digits, and drops
    singleton buckets.
    """
    padded = np.r_[data, np.zeros(_DIGIT_BYTES, np.uint8)]
    starts, is_boundary = starts.copy(), np.zeros(len(starts) + 1, bool)
    is_boundary[[0, -1]] = True
    for offset in range(0, depth, _DIGIT_BYTES):
        if not len(starts):
            break
        digits = np.ndarray(len(data) - offset, ">u8", padded, offset, strides=1)[
            starts
        ].astype(np.uint64)
        digits >>= 8 * max(offset + _DIGIT_BYTES - depth, 0)

        bounds = np.flatnonzero(is_boundary)
        mixed_buckets = np.unique(
            np.searchsorted(
                bounds,
                np.flatnonzero((digits[1:] != digits[:-1]) & ~is_boundary[1:-1]),
                "right",
            )
        )
        sizes = bounds[mixed_buckets] - bounds[mixed_buckets - 1]
        indices = concat_ranges(bounds[mixed_buckets - 1], sizes)
        digit_order = np.argsort(digits[indices])
        sorted_indices = indices[
            digit_order[
                np.argsort(np.repeat(mixed_buckets, sizes)[digit_order], kind="stable")
            ]
        ]
        starts[indices], digits[indices] = (
            starts[sorted_indices],
            digits[sorted_indices],
        )

        is_boundary[1:-1] |= digits[1:] != digits[:-1]
        shares_bucket = ~(is_boundary[:-1] & is_boundary[1:])
        starts = starts[shares_bucket]
        is_boundary = np.r_[is_boundary[:-1][shares_bucket], True]
    return Ragged(starts, np.flatnonzero(is_boundary))


class _ByteWindowLabeller:
    def __init__(self, texts: pa.Array):
        self._texts = Ragged.of_bytes(texts)
        self.bounds = self._texts.bounds

    def symbols(self) -> np.ndarray:
        return self._texts.values

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return self._texts.cut(starts, ends).to_binary()

    def label_windows(
        self, windows: Ragged, suffixes: np.ndarray, window_size: int
    ) -> np.ndarray:
        buckets = sort_suffixes(self._texts.values, windows.values, window_size)
        labels = np.arange(len(windows.values))
        window_by_offset = np.empty(len(self._texts.values), np.int32)
        window_by_offset[windows.values] = labels
        members = window_by_offset[buckets.values]
        labels[members] = np.repeat(members[buckets.bounds[:-1]], buckets.lengths)
        return labels


def _remove_bytes(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> Columns:
    utf8 = Ragged.of_bytes(texts)
    removal_mask = build_coverage_mask(utf8.bounds, starts, lengths)
    kept_bytes = utf8.where(~removal_mask)
    return {
        "n_bytes": utf8.lengths,
        "n_removed": utf8.lengths - kept_bytes.lengths,
        "removed_spans": list_spans(removal_mask, utf8.bounds),
        "kept_bytes": kept_bytes.to_binary(),
    }
