"""Shards of near-equal size that never separate equal texts: a minimax contiguous partition.

Groups of equal texts are laid on a line in the order of their digests. A binary search finds the smallest capacity
at which a greedy pass covers the line with the given number of shards, and the line is cut within that capacity.
All work on rows is done by built-in functions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.running_totals import add_running_totals
from salesloom.scratch import materialise, staging

SUMMARY_ROWS = 16_384

# A stretch that is looked at again is split at least this finely.
_MIN_SPLIT = 32


def assign_shards(
    docs: DataFrame, shards: int, summary_rows: int = SUMMARY_ROWS
) -> DataFrame:
    """The manifest of the shards: per document its doc_id, digest, size, text_crc32, shard and slot.

    The size is the text's UTF-8 bytes plus one for a separator. Slots count from 0 within a shard, by digest and
    doc_id. Null and empty texts form one group, repeated rows and null ids get a slot each, and other columns are
    ignored. Shards can stay empty if groups are few or very large. The search sees about ``summary_rows`` rows at
    a time; that number affects its speed, not its result.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    measured = docs.select(
        "doc_id",
        _digest().alias("digest"),
        (F.octet_length(_text_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(_text_bytes()).alias("text_crc32"),
    )
    with staging(docs.sparkSession) as stage:
        placed = materialise(
            add_running_totals(measured, ["digest", "doc_id"], "size", stage)
        )
        group_ends = stage(
            placed.groupBy("digest")
            .agg(
                F.max(F.col("offset") + F.col("size")).alias("end"),
                (F.max("position") + 1).alias("rows"),
            )
            .drop("digest")
        )
        cuts = _find_split_offsets(_GroupBoundaries(group_ends, summary_rows), shards)
        rows_before = dict(group_ends.where(F.col("end").isin(cuts)).collect())
    first_positions = F.lit([rows_before.get(cut, 0) for cut in [0, *cuts]])
    sharded = placed.withColumn("shard", _find_interval_index(F.col("offset"), cuts))
    slot = F.col("position") - first_positions[F.col("shard")]
    return sharded.withColumn("slot", slot).drop("position", "offset")


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write the documents to a new folder as Parquet, partitioned by ``shard`` and sorted by slot.

    A shard is a range of digests, so the texts are shuffled once and never joined with the manifest.
    """
    starts = sorted(
        manifest.groupBy("shard").agg(F.min("digest").alias("digest")).collect()
    )
    numbers = F.lit([start.shard for start in starts] or [0])
    sharded = docs.withColumn(
        "shard",
        numbers[
            _find_interval_index(_digest(), [start.digest for start in starts[1:]])
        ],
    )
    order = ["shard", _digest(), "doc_id"]
    sharded.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(
        "shard"
    ).parquet(path)


class _GroupBoundaries:
    """The places where a group ends, known only as finely as the search has needed.

    They are held as stretches, each from one such place to another. Between stretches there is none. Inside one,
    any offset is assumed to be such a place, and the stretch is noted as ``doubtful``.
    """

    def __init__(self, group_ends: DataFrame, summary_rows: int):
        self._group_ends = group_ends
        self._summary_rows = summary_rows
        first, last = group_ends.agg(F.min("end"), F.max("end")).first()
        self.length = last or 0
        self._stretches = [(0, 0), (first, last)] if last else [(0, 0)]
        self.doubtful: set[int] = set()

    def floor(self, offset: int) -> int:
        """The last place at or before ``offset``."""
        return self._nearest(
            bisect_right(self._stretches, offset, key=lambda stretch: stretch[0]) - 1,
            offset,
        )

    def ceiling(self, offset: int) -> int:
        """The first place at or after ``offset``."""
        return self._nearest(
            bisect_left(self._stretches, offset, key=lambda stretch: stretch[1]), offset
        )

    def refine(self) -> None:
        """Split the doubtful stretches, and the neighbours to which a cut may then move, with one aggregation."""
        reach = self._summary_rows // (2 * _MIN_SPLIT * len(self.doubtful))
        near = {
            index + step for index in self.doubtful for step in range(-reach, reach + 1)
        }
        # The first stretch is the start of the line, where no group ends.
        chosen = {index for index in near if 0 < index < len(self._stretches)}
        limits = []
        for index in sorted(chosen):
            first, last = self._stretches[index]
            limits += [first] * (index - 1 not in chosen) + [last + 1] * (
                index + 1 not in chosen
            )
        widths = [
            self._stretches[index][1] - self._stretches[index][0] for index in chosen
        ]
        cell = max(sum(widths) // max(self._summary_rows, _MIN_SPLIT * len(chosen)), 1)
        finer = (
            self._group_ends.where(_find_interval_index(F.col("end"), limits) % 2 == 1)
            .groupBy(F.col("end") - F.col("end") % cell)
            .agg(F.min("end").alias("first"), F.max("end").alias("last"))
        )
        others = [
            stretch
            for index, stretch in enumerate(self._stretches)
            if index not in chosen
        ]
        self._stretches = sorted(
            others + [(row.first, row.last) for row in finer.collect()]
        )

    def _nearest(self, index: int, offset: int) -> int:
        first, last = self._stretches[index]
        if first < offset < last:
            self.doubtful.add(index)
        return min(max(offset, first), last)


def _find_split_offsets(line: _GroupBoundaries, shards: int) -> list[int]:
    """The offsets at which the shards after the first begin.

    Assuming more places to cut can only lower the capacity. So once cuts within that capacity rest on no
    assumption, it is the true minimum.
    """
    while True:
        capacity = bisect_left(
            range(line.length),
            True,
            key=lambda size: _fits_greedily(line, shards, size),
        )
        line.doubtful.clear()
        cuts = _split_within_capacity(line, shards, capacity)
        if not line.doubtful:
            return cuts
        line.refine()


def _fits_greedily(line: _GroupBoundaries, shards: int, capacity: int) -> bool:
    covered = 0
    for _ in range(shards):
        covered = line.floor(covered + capacity)
    return covered == line.length


def _split_within_capacity(
    line: _GroupBoundaries, shards: int, capacity: int
) -> list[int]:
    """Cut between the greedy cuts from either end, as near to even shares as they allow, so no shard starves."""
    earliest = [line.length]
    for _ in range(shards - 1):
        earliest.append(line.ceiling(earliest[-1] - capacity))
    cuts = [0]
    for shards_left in range(shards, 1, -1):
        even = cuts[-1] + (line.length - cuts[-1]) // shards_left
        before = line.floor(even)
        after = line.ceiling(min(even + 1, line.length))
        nearest = (
            before if cuts[-1] < before and even - before < after - even else after
        )
        cuts.append(min(max(nearest, earliest.pop()), line.floor(cuts[-1] + capacity)))
    return cuts[1:]


def _find_interval_index(value: Column, limits: Sequence, first: int = 0) -> Column:
    """How many of the ascending ``limits`` are at or below ``value``, found by halving."""
    if not limits:
        return F.lit(first)
    middle = len(limits) // 2
    below = F.when(
        value < F.lit(limits[middle]),
        _find_interval_index(value, limits[:middle], first),
    )
    return below.otherwise(
        _find_interval_index(value, limits[middle + 1 :], first + middle + 1)
    )


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _digest() -> Column:
    return F.unhex(F.sha2(_text_bytes(), 256))
