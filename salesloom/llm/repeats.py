"""Find repeated windows in a corpus by partitioning its suffixes into groups that fit in memory.

Shuffling every suffix would multiply the corpus size by the window length. Instead, each window selects its
minimizer: of the suffixes starting inside it, the one with the lowest prefix hash. Equal windows select equal
prefixes, and adjacent windows usually select the same suffix, which is shuffled once with the text of all its windows.

Suffixes are counted and grouped by prefix. A prefix that occurs once cannot belong to a repeat, so its text is never
shuffled. Oversized groups are salted into parts that are searched separately. Each part passes its deduplicated
windows to the next level, where a longer prefix splits them further. Hashes are only used for partitioning; windows
are compared by text, so the result is exact.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, repeat
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.frames import (
    lean_staging,
    make_temp_column_name,
    row_key,
    with_struct_fields,
)
from salesloom.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    dense_ids,
    reduce_windows,
    concat_ranges,
    find_run_bounds,
    hash_windows,
)
from salesloom.llm.tasks import Columns, map_batches, map_groups, chunk_texts
from salesloom.scratch import Stage, materialise, staging

GROUP_SIZE = 2048

_WINDOWS_AT_ONCE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
_LAST_ID = 2**63 - 1

# A corpus location: a document and an offset within it, measured in units.
_PLACE = "doc_id bigint, key bigint, start int"
_SUFFIX_SCHEMA = f"{_PLACE}, prefix bigint, parts bigint, lead int, text binary"
_FINDING_SCHEMA = f"{_PLACE}, length int, text binary"


class Units(Protocol):
    """A batch of texts split into the units in which windows are measured, such as bytes or words."""

    bounds: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return an integer for each unit that is stable across batches."""

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each ``[start, end)`` span of units."""

    def label_windows(
        self, windows: Ragged, suffix_starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Return labels below the window count. Two windows share a label if and only if they are equal.

        Row ``i`` of ``windows`` holds the start offsets of those that selected the suffix at ``suffix_starts[i]``.
        """


class RepeatSearchConfig(NamedTuple):
    """Repeat search settings. ``prefix_lengths`` must ascend; later levels use the whole window as the prefix."""

    units: Callable[[pa.Array], Units]
    window: int
    prefix_lengths: Sequence[int]
    spare_first: bool
    group_size: int = GROUP_SIZE


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig, remove_spans: Callable[..., Column]
) -> DataFrame:
    """Find the spans covered by repeated windows and add the fields of ``remove_spans(text, starts, lengths)``.

    Spans are unordered and may overlap. Both arrays are null for a document with no repeated spans.
    """
    if config.window < 1 or config.group_size < 2:
        raise ValueError(
            "a window needs at least one unit, and a group room for two suffixes"
        )
    temp_col = make_temp_column_name("repeats")
    repeats = _find_repeats(docs, config).select(F.struct("*").alias(temp_col))
    join_condition = (_ordering_id() == F.col(temp_col)["doc_id"]) & (
        row_key() == F.col(temp_col)["key"]
    )
    joined = docs.join(repeats, join_condition, "left")
    return with_struct_fields(
        joined,
        remove_spans("text", F.col(f"{temp_col}.starts"), F.col(f"{temp_col}.lengths")),
    ).drop(temp_col)


def build_coverage_mask(
    bounds: np.ndarray, starts: pa.Array, lengths: pa.Array
) -> np.ndarray:
    """Return a mask of the units covered by at least one of their document's spans."""
    span_starts = Ragged.of_lists(starts)
    batch_offsets = span_starts.values + bounds[span_starts.owners()]
    depth = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(depth, batch_offsets, np.int32(1))
    np.add.at(depth, batch_offsets + Ragged.of_lists(lengths).values, np.int32(-1))
    return np.cumsum(depth, out=depth)[:-1] > 0


def list_spans(covered: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return each document's maximal runs of covered units as ``start`` and ``end`` (exclusive) offsets."""
    runs = Ragged(covered, bounds).tokens(covered)
    doc_offsets = np.repeat(bounds[:-1], np.diff(runs.bounds))
    spans = pa.StructArray.from_arrays(
        [runs.starts - doc_offsets, runs.ends - doc_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(runs.bounds, spans)


def _ordering_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST_ID))


def _find_repeats(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    passages = docs.select(
        _ordering_id().alias("doc_id"),
        row_key().alias("key"),
        F.lit(0).alias("start"),
        F.col("text").cast("binary"),
    )
    with lean_staging(docs.sparkSession) as stage:
        passages, span_dfs = _cap_duplicate_rows(passages, stage), []
        for prefix_length in chain(config.prefix_lengths, repeat(config.window)):
            results = _search_level(passages, config, prefix_length, stage)
            span_dfs.append(results.where(F.col("text").isNull()))
            passages = results.where(F.col("text").isNotNull()).drop("length")
            if passages.isEmpty():
                break
        by_document = reduce(DataFrame.union, span_dfs).groupBy("doc_id", "key")
        doc_spans = by_document.agg(
            F.collect_list(F.struct("start", "length")).alias("all")
        )
        return materialise(
            doc_spans.select(
                "doc_id",
                "key",
                F.col("all.start").alias("starts"),
                F.col("all.length").alias("lengths"),
            )
        )


def _cap_duplicate_rows(passages: DataFrame, stage: Stage) -> DataFrame:
    """Keep at most two copies of each row, which does not change the search results.

    Duplicate rows share a location, so salting a group would not separate them. IDs are counted first to avoid
    shuffling the texts when no ID occurs more than twice.
    """
    if passages.groupBy("doc_id").count().where("count > 2").isEmpty():
        return passages
    copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(2))))
    return stage(
        passages.groupBy(passages.columns)
        .count()
        .withColumn("count", copies)
        .drop("count")
    )


def _search_level(
    passages: DataFrame,
    config: RepeatSearchConfig,
    prefix_length: int,
    stage_output: Stage,
) -> DataFrame:
    """Run one search level. Rows with null text are repeated spans; the rest are passages for the next level."""
    passages = passages.withColumn("passage", F.xxhash64("key", "start"))
    with staging(passages.sparkSession) as stage:
        shared_prefixes = _find_shared_prefixes(passages, config, prefix_length, stage)
        extract_suffixes = partial(_extract_suffixes, config, prefix_length)
        suffixes = map_batches(
            passages.join(shared_prefixes, "passage"), extract_suffixes, _SUFFIX_SCHEMA
        )
        # The salt depends only on the suffix location, so partitioning is deterministic across task retries.
        group_key = F.hash(
            "prefix", F.pmod(F.xxhash64("key", F.col("start") + F.col("lead")), "parts")
        )
        salted = suffixes.withColumns(
            {"group": group_key, "is_part": F.col("parts") > 1}
        ).drop("prefix", "parts")
        return stage_output(
            map_groups(
                salted, "group", partial(_search_groups, config), _FINDING_SCHEMA
            )
        )


def _find_shared_prefixes(
    passages: DataFrame,
    config: RepeatSearchConfig,
    prefix_length: int,
    stage_output: Stage,
) -> DataFrame:
    """Return each passage's non-unique prefixes and the number of parts to split each prefix group into."""
    with staging(passages.sparkSession) as stage:
        list_prefixes = partial(_list_prefixes, config, prefix_length)
        prefixes = stage(
            map_batches(
                passages.select("passage", "text"),
                list_prefixes,
                "passage bigint, prefix bigint",
            )
        )
        counts = prefixes.groupBy("prefix").count().where("count > 1")
        groups = stage(
            counts.select(
                "prefix", F.ceil(F.col("count") / config.group_size).alias("parts")
            )
        )
        by_passage = prefixes.join(groups.hint("shuffle_hash"), "prefix").groupBy(
            "passage"
        )
        return stage_output(
            by_passage.agg(F.collect_set(F.struct("prefix", "parts")).alias("groups"))
        )


def _select_suffixes(
    units: Units, window_size: int, prefix_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of windows sharing a minimizer as (row, first start, window count, suffix start, prefix hash)."""
    symbols = Ragged(units.symbols(), units.bounds)
    is_valid_start = symbols.window_starts(window_size)
    for base in range(0, len(is_valid_start) - window_size + 1, _WINDOWS_AT_ONCE):
        hashes = hash_windows(
            symbols.values[base : base + _WINDOWS_AT_ONCE + window_size - 1],
            prefix_length,
        )
        # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
        ranks = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        argmins = (
            reduce_windows(ranks, window_size - prefix_length + 1, np.minimum)
            & _POSITION_MASK
        ).view(np.int64)
        argmins[~is_valid_start[base : base + len(argmins)]] = -1
        run_bounds = find_run_bounds(argmins)
        is_valid_run = argmins[run_bounds[:-1]] >= 0
        starts = run_bounds[:-1][is_valid_run]
        counts = np.diff(run_bounds)[is_valid_run]
        prefixes = hashes[argmins[starts]].view(np.int64)
        yield symbols.owner_of(base + starts), base + starts, counts, base + argmins[
            starts
        ], prefixes


def _list_prefixes(
    config: RepeatSearchConfig, prefix_length: int, passages: pa.RecordBatch
) -> Iterator[Columns]:
    for chunk in chunk_texts(passages["text"]):
        if selected := list(
            _select_suffixes(
                config.units(passages["text"][chunk]), config.window, prefix_length
            )
        ):
            rows, *_, prefixes = map(np.concatenate, zip(*selected))
            yield {"passage": passages["passage"][chunk].take(rows), "prefix": prefixes}


def _extract_suffixes(
    config: RepeatSearchConfig, prefix_length: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    for chunk in chunk_texts(batch["text"]):
        passages = batch[chunk]
        units = config.units(passages["text"])
        groups = passages["groups"].flatten().sort(by="prefix")
        shared_prefixes, part_counts = (
            groups.field("prefix").to_numpy(),
            groups.field("parts").to_numpy(),
        )
        for *runs, prefixes in _select_suffixes(units, config.window, prefix_length):
            idx = np.searchsorted(shared_prefixes, prefixes).clip(
                max=len(shared_prefixes) - 1
            )
            rows, starts, counts, suffix_starts, idx = (
                column[shared_prefixes[idx] == prefixes] for column in (*runs, idx)
            )
            yield {
                **_places(passages, units, rows, starts),
                "prefix": shared_prefixes[idx],
                "parts": part_counts[idx],
                "lead": suffix_starts - starts,
                "text": units.cut(starts, starts + counts + config.window - 1),
            }


def _search_groups(
    config: RepeatSearchConfig, suffixes: pa.RecordBatch
) -> Iterator[Columns]:
    suffixes = suffixes.sort_by(
        [(name, "ascending") for name in ("doc_id", "key", "start")]
    )
    units = config.units(suffixes["text"])
    windows = _list_windows(units, config.window)
    labels = _label_windows(config, suffixes)
    counts = windows.lengths

    indices = np.arange(len(labels))
    first_index_by_label = np.full(len(labels), len(labels))
    np.minimum.at(first_index_by_label, labels, indices)
    first_indices = first_index_by_label[labels]
    if config.spare_first:
        # Duplicate rows contain the same window at the same location, so neither counts as a repeat of the other.
        locations = concat_ranges(
            suffixes["key"].to_numpy() + suffixes["start"].to_numpy(), counts
        )
        is_repeat = locations != locations[first_indices]
    else:
        is_repeat = np.bincount(labels)[labels] > 1
    needs_next_level = (first_indices == indices) & np.repeat(
        suffixes["is_part"].to_numpy(zero_copy_only=False), counts
    )

    for mask, include_text in ((is_repeat, False), (needs_next_level, True)):
        runs = windows.tokens(mask)
        starts = windows.values[runs.starts]
        lengths = runs.ends - runs.starts + config.window - 1
        text = (
            units.cut(starts, starts + lengths)
            if include_text
            else pa.nulls(len(starts), pa.binary())
        )
        yield {
            **_places(suffixes, units, windows.owner_of(runs.starts), starts),
            "length": lengths,
            "text": text,
        }


def _list_windows(units: Units, size: int) -> Ragged:
    """Return the window start offsets for each text."""
    counts = np.diff(units.bounds) - size + 1
    return Ragged(concat_ranges(units.bounds[:-1], counts), lengths_to_bounds(counts))


def _label_windows(config: RepeatSearchConfig, suffixes: pa.RecordBatch) -> np.ndarray:
    """Label each window of the suffixes. Most texts are duplicates, so each distinct text is searched only once."""
    text_ids = dense_ids(suffixes["text"])
    distinct = suffixes.take(np.unique(text_ids, return_index=True)[1])
    units = config.units(distinct["text"])
    windows = _list_windows(units, config.window)
    labels = units.label_windows(
        windows, units.bounds[:-1] + distinct["lead"].to_numpy(), config.window
    )
    return labels[concat_ranges(windows.bounds[text_ids], windows.lengths[text_ids])]


def _places(
    passages: pa.RecordBatch, units: Units, rows: np.ndarray, positions: np.ndarray
) -> Columns:
    """Convert positions within a batch of passages to corpus locations."""
    starts = passages["start"].to_numpy()[rows] + positions - units.bounds[rows]
    return {
        "doc_id": passages["doc_id"].take(rows),
        "key": passages["key"].take(rows),
        "start": starts,
    }
