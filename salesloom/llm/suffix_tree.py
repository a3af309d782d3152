"""Word-level passage deduplication, using suffix trees partitioned by prefix.

``repeats`` groups the suffixes by prefix, extending the prefix until each group fits in memory. Each group is one
subtree of the corpus's sparse suffix tree, which a task builds independently. An internal node is a right-maximal
word sequence that occurs at all of its leaves. A second tree, built from the words preceding the leaves, extends it
to the left. Maximal repeats that are at least one window long are removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesloom.llm.ragged import Ragged, lengths_to_bounds, pair_ids, concat_ranges
from salesloom.llm.repeats import (
    GROUP_SIZE,
    RepeatSearchConfig,
    build_coverage_mask,
    list_spans,
    remove_repeats,
)
from salesloom.llm.tasks import Columns, make_text_udf

WINDOW_WORDS = 35

_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Adds n_words, n_removed, removed_spans (word offsets) and kept_text, the remaining words joined by single spaces.
    Words are split on ASCII whitespace and compared verbatim. All occurrences are removed, including the first, so
    duplicate rows end up empty. Nothing is removed from null, empty or short texts, and a null doc_id has no effect.
    ``group_size`` is the approximate maximum number of leaves per subtree; it does not affect the result.
    """
    prefix_lengths = sorted({max(window * thirds // 3, 1) for thirds in (1, 2)})
    config = RepeatSearchConfig(
        _WordWindowLabeller,
        window,
        prefix_lengths,
        spare_first=False,
        group_size=group_size,
    )
    return remove_repeats(docs, config, make_text_udf(lambda: _remove_words, _SCHEMA))


class SuffixTree:
    """A compact trie of suffixes, given as zero-padded rows of positive word IDs.

    ``leaves`` lists the suffixes from left to right. Internal nodes are stored in parallel arrays: ``depths`` is a
    node's depth in words, ``parent_depths`` is its parent's depth, and ``leaves[firsts:ends]`` are its leaves.
    """

    def __init__(self, suffixes: np.ndarray):
        big_endian = np.ascontiguousarray(suffixes, ">u4")
        self.leaves = np.argsort(
            big_endian.view(f"S{big_endian.itemsize * big_endian.shape[1]}").ravel()
        )
        sorted_suffixes = suffixes[self.leaves]
        in_common_prefix = np.logical_and.accumulate(
            (sorted_suffixes[:-1] == sorted_suffixes[1:]) & (sorted_suffixes[1:] > 0),
            axis=1,
        )
        # Length of the longest common prefix (LCP) of each leaf and the previous one.
        lcp = np.r_[0, in_common_prefix.sum(axis=1), 0]

        nodes = [np.empty((3, 0), int)]
        for depth in np.unique(lcp[lcp > 0]):
            bounds = np.flatnonzero(lcp < depth)
            intervals = np.unique(np.searchsorted(bounds, np.flatnonzero(lcp == depth)))
            nodes.append(
                np.array(
                    [
                        np.full(len(intervals), depth),
                        bounds[intervals - 1],
                        bounds[intervals],
                    ]
                )
            )
        self.depths, self.firsts, self.ends = np.hstack(nodes)
        self.parent_depths = np.maximum(lcp[self.firsts], lcp[self.ends])

    def ancestors(self, depth: int) -> np.ndarray:
        """Return the ID of each suffix's highest ancestor at ``depth`` or deeper, or -1 if that is the leaf itself."""
        if depth == 0:
            return np.zeros(len(self.leaves), int)
        nodes = np.flatnonzero((self.parent_depths < depth) & (depth <= self.depths))
        sizes = self.ends[nodes] - self.firsts[nodes]
        ancestors = np.full(len(self.leaves), -1)
        ancestors[self.leaves[concat_ranges(self.firsts[nodes], sizes)]] = np.repeat(
            nodes, sizes
        )
        return ancestors


class _WordWindowLabeller:
    def __init__(self, texts: pa.Array):
        self._words = Ragged.of_bytes(texts).words()
        self.bounds = self._words.bounds

    def symbols(self) -> np.ndarray:
        return self._words.hashes().values

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return self._words.texts.cut(
            self._words.starts[starts], self._words.ends[ends - 1]
        ).to_binary()

    def label_windows(
        self, windows: Ragged, suffixes: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Give equal windows the same label: they share a deep enough node in both the forward and backward trees."""
        read_words = partial(
            _read_words, self._words.ids().values.astype(np.uint32) + 1
        )
        forward_tree = SuffixTree(
            read_words(suffixes, self.bounds[1:] - suffixes, step=1)
        )
        backward_tree = SuffixTree(
            read_words(suffixes - 1, suffixes - self.bounds[:-1], step=-1)
        )

        leaves = windows.owners()
        left_lengths = suffixes[leaves] - windows.values
        labels = np.arange(len(leaves))
        for left_length in range(left_lengths.max() + 1):
            indices = np.flatnonzero(left_lengths == left_length)
            right = forward_tree.ancestors(window_size - left_length)[leaves[indices]]
            left = backward_tree.ancestors(left_length)[leaves[indices]]
            is_internal = (right >= 0) & (left >= 0)
            labels[indices[is_internal]] = indices[is_internal][
                pair_ids(right[is_internal], left[is_internal])
            ]
        return labels


def _read_words(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
) -> np.ndarray:
    offsets = np.arange(max(lengths.max(), 1))
    return words.take(starts[:, None] + step * offsets, mode="clip") * (
        offsets < lengths[:, None]
    )


def _remove_words(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> Columns:
    words = Ragged.of_bytes(texts).words()
    removal_mask = build_coverage_mask(words.bounds, starts, lengths)
    n_words = np.diff(words.bounds)
    n_removed = Ragged(removal_mask, words.bounds).sums(removal_mask)
    kept_words = pa.ListArray.from_arrays(
        lengths_to_bounds(n_words - n_removed), words.spellings().filter(~removal_mask)
    )
    return {
        "n_words": n_words,
        "n_removed": n_removed,
        "removed_spans": list_spans(removal_mask, words.bounds),
        "kept_text": pc.binary_join(
            kept_words, pa.scalar(b" ", pa.large_binary())
        ).view(pa.large_string()),
    }
