"""An inverted index that finds all items above a score threshold with block-max WAND."""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from operator import attrgetter

import numpy as np
import pandas as pd

from salesloom.llm.ragged import lengths_to_bounds, concat_ranges, find_run_bounds

POSTINGS_PER_BLOCK = 32

_EXHAUSTED = 2**62


class BlockMaxIndex:
    """Postings sorted by term and item, with the maximum weight per term and per block of postings."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = POSTINGS_PER_BLOCK,
    ):
        order = np.lexsort((items, terms))
        self.items = items[order]
        self.weights = weights[order]
        self.postings = find_run_bounds(terms[order])
        starts = self.postings[:-1]
        ends = self.postings[1:]
        self._terms = pd.Index(terms[order][starts])
        self.term_maxima = np.maximum.reduceat(self.weights, starts)

        n_blocks = (ends - starts + block_size - 1) // block_size
        block_starts = np.repeat(starts, n_blocks) + block_size * concat_ranges(
            np.zeros_like(n_blocks), n_blocks
        )
        self.blocks = lengths_to_bounds(n_blocks)
        self.block_maxima = np.maximum.reduceat(self.weights, block_starts)
        self.block_last_items = np.maximum.reduceat(self.items, block_starts)

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Return the ID of each term, or -1 for terms that are not in the index."""
        return self._terms.get_indexer(terms)

    def search(
        self, query: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (item, score) where the summed weights of the distinct term IDs reach the positive ``threshold``."""
        cursors = [_PostingCursor(self, term_id) for term_id in query.tolist()]
        while True:
            cursors.sort(key=attrgetter("item"))
            # No item before the pivot is in enough posting lists to reach the threshold.
            pivot_index = bisect_left(
                list(accumulate(cursor.maximum for cursor in cursors)), threshold
            )
            if (
                pivot_index == len(cursors)
                or (pivot := cursors[pivot_index].item) == _EXHAUSTED
            ):
                return
            active_cursors = [cursor for cursor in cursors if cursor.item <= pivot]
            block_maxima, last_items = zip(
                *(cursor.block_at(pivot) for cursor in active_cursors)
            )
            if sum(block_maxima) < threshold:
                # Skip ahead: no item can reach the threshold until a block ends or another posting list contributes.
                next_cursor_item = (
                    cursors[len(active_cursors)].item
                    if len(active_cursors) < len(cursors)
                    else _EXHAUSTED
                )
                target = min(min(last_items) + 1, next_cursor_item)
            elif cursors[0].item < pivot:
                target = pivot
            else:
                if (
                    score := sum(cursor.weight() for cursor in active_cursors)
                ) >= threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in active_cursors:
                cursor.advance(target)


class _PostingCursor:
    """A cursor over one term's posting list."""

    def __init__(self, index: BlockMaxIndex, term_id: int):
        self._index = index
        self._at, self._end = index.postings[term_id : term_id + 2].tolist()
        self._block, self._block_end = index.blocks[term_id : term_id + 2].tolist()
        self.maximum = index.term_maxima.item(term_id)
        self.item = index.items.item(self._at)

    def weight(self) -> float:
        return self._index.weights.item(self._at)

    def advance(self, item: int) -> None:
        """Advance to the first posting at or after ``item``."""
        self._at = bisect_left(self._index.items, item, self._at, self._end)
        self.item = (
            self._index.items.item(self._at) if self._at < self._end else _EXHAUSTED
        )

    def block_at(self, item: int) -> tuple[float, int]:
        """Return the maximum weight and last item of the block that would hold ``item``, without reading postings."""
        self._block = bisect_left(
            self._index.block_last_items, item, self._block, self._block_end
        )
        if self._block == self._block_end:
            return 0.0, _EXHAUSTED
        return self._index.block_maxima.item(
            self._block
        ), self._index.block_last_items.item(self._block)
