"""SimHash near-duplicate detection using a grid range join on the popcounts of fingerprint segments.

Each fingerprint is embedded as a point with one coordinate per segment: its number of set bits. Flipping a bit changes
one coordinate by one, so the Manhattan distance is a lower bound on the Hamming distance. The axes are distributed
round-robin over enough unit-cell grids that points within the threshold must fall in the same or adjacent cells of at
least one grid. Each cell is joined with its neighbours, and candidate pairs are filtered by Manhattan distance, then
verified by Hamming distance. The join has no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from salesloom.llm.frames import lean_staging, make_temp_column_name, row_key
from salesloom.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    concat_ranges,
    find_run_bounds,
    slice_by_weight,
)
from salesloom.llm.tasks import Columns, map_batches, map_groups, make_text_udf
from salesloom.scratch import Stage, materialise

SHINGLE_WORDS = 4

_BITS = 64
_HASH_SEED = 42
_PAIR_BATCH_SIZE = 2**18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


class GridJoinConfig(NamedTuple):
    """Grid join settings. ``max_distance`` is the inclusive Hamming threshold; the rest only affect performance.

    Narrower segments tighten the Manhattan bound. Cells with more than ``cell_rows`` entries are split across tasks.
    """

    max_distance: int = 4
    segment_bits: int = 2
    cell_rows: int = 8192


class Grid(NamedTuple):
    """A grid of unit cells over ``axes``. Each cell is joined with its neighbours along the first ``reach`` axes."""

    axes: list[int]
    reach: int


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: GridJoinConfig = GridJoinConfig(),
) -> DataFrame:
    """Return each row's doc_id, ``fingerprint`` and ``component_id``, the smallest doc_id in its connected component.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows each get a result.
    ``component_id`` is null only if every doc_id in the component is null. Other columns are ignored.
    """
    fingerprints = materialise(_fingerprint_rows(docs, shingle_words))
    clusters = _cluster_fingerprints(fingerprints, config).select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return fingerprints.join(clusters, "fingerprint").select(
        "member.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: GridJoinConfig = GridJoinConfig(),
) -> DataFrame:
    """Keep the row with the smallest doc_id in each connected component, unchanged. Only one is kept on a tie."""
    key_col = make_temp_column_name("member")
    clusters = _cluster_fingerprints(_fingerprint_rows(docs, shingle_words), config)
    leaders = clusters.where(F.col("member") == F.col("leader")).select(
        F.col("leader").alias(key_col)
    )
    # Match the join key type exactly so the join needs no cast and reuses the shuffle from dropDuplicates.
    deduplicated = docs.withColumn(
        key_col, _build_member_key().cast(leaders.schema[key_col].dataType)
    ).dropDuplicates([key_col])
    return deduplicated.join(leaders, key_col, "left_semi").drop(key_col)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a bitwise majority vote over the XXH64 hashes of the text's shingles.

    A shingle is a space-joined word n-gram with ASCII letters lowercased. A shorter text forms a single shingle.
    """
    return make_text_udf(
        lambda: partial(_compute_fingerprints, shingle_words), "bits bigint"
    )(text)["bits"]


def plan_grids(config: GridJoinConfig, n_points: int) -> list[Grid]:
    """Plan grids sized for ``n_points`` so that every pair within the threshold is a candidate in at least one.

    Points at distance two or more in every grid exceed the threshold. For an even threshold, distance one in the
    last grid is then enough to exceed it, so that grid needs no neighbour join. A grid whose expected cell size is
    too large is replaced by finer grids: the remaining axes are split into ``max_distance + 1`` subsets, so by the
    pigeonhole principle matching points agree on at least one whole subset.
    """
    segment_bits = config.segment_bits
    max_distance = config.max_distance
    if _BITS % segment_bits or not 0 <= max_distance < 2 * _BITS // segment_bits:
        raise ValueError(
            f"segments must divide {_BITS} bits and be more than half as many as the distance: {config}"
        )
    all_axes = list(range(_BITS // segment_bits))
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def refine(grid: Grid) -> list[Grid]:
        unused_axes = [axis for axis in all_axes if axis not in grid.axes]
        n_subsets = max_distance + 1
        expected_cell_size = (
            n_points * collision_prob ** len(grid.axes) * (1 + grid.reach)
        )
        remaining_pair_ratio = n_subsets * collision_prob ** (
            len(unused_axes) // n_subsets
        )
        if expected_cell_size <= config.cell_rows or remaining_pair_ratio > 0.5:
            return [grid]
        return [
            subgrid
            for i in range(n_subsets)
            for subgrid in refine(
                Grid(grid.axes + unused_axes[i::n_subsets], grid.reach)
            )
        ]

    axis_groups = [
        all_axes[i :: max_distance // 2 + 1] for i in range(max_distance // 2 + 1)
    ]
    coarse_grids = [
        Grid(axes, len(axes) if 2 * i < max_distance else 0)
        for i, axes in enumerate(axis_groups)
    ]
    return [subgrid for grid in coarse_grids for subgrid in refine(grid)]


def link_fingerprints(
    fingerprints: DataFrame, config: GridJoinConfig, stage: Stage
) -> DataFrame:
    """Return edges that connect matching distinct ``fingerprint`` values, without emitting every matching pair."""
    assign_cells = partial(
        _assign_grid_cells,
        plan_grids(config, fingerprints.count()),
        config.segment_bits,
    )
    entries = map_batches(
        fingerprints.select("fingerprint"),
        assign_cells,
        "cell bigint, fingerprint bigint, visits boolean",
    )
    part_counts = entries.groupBy("cell").agg(
        F.ceil(F.count("*") / config.cell_rows).alias("parts")
    )
    with_part_counts = entries.join(
        stage(part_counts.where("parts > 1")), "cell", "left"
    ).fillna({"parts": 1})

    # Large near-duplicate clusters skew any grid. Hash oversized cells into parts, with one tile per pair of parts.
    replicated = with_part_counts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    part_id = F.pmod(F.xxhash64("fingerprint"), "parts")
    tile_id = F.xxhash64(
        "cell", F.least(part_id, "other"), F.greatest(part_id, "other")
    )
    tiles = replicated.select(tile_id.alias("tile"), "fingerprint", "visits")
    return map_groups(tiles, "tile", partial(_join_tiles, config), EDGE_SCHEMA)


def _fingerprint_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        _build_member_key().alias("member"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )


def _build_member_key() -> Column:
    """Build a row identifier that sorts by doc_id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", row_key().alias("key")
    )


def _cluster_fingerprints(fingerprints: DataFrame, config: GridJoinConfig) -> DataFrame:
    """Return each distinct fingerprint with its smallest ``member`` and its component's smallest as ``leader``."""
    with lean_staging(fingerprints.sparkSession) as stage:
        distinct = stage(
            fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
        )
        roots = connected_components(link_fingerprints(distinct, config, stage), stage)
        with_roots = distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        with_roots = stage(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        leaders = with_roots.groupBy("root").agg(
            F.min("member").alias("leader"), F.count("*").alias("size")
        )
        with_leaders = with_roots.join(stage(leaders.where("size > 1")), "root", "left")
        return materialise(
            with_leaders.select(
                "fingerprint", "member", F.coalesce("leader", "member").alias("leader")
            )
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = Ragged.of_bytes(pc.ascii_lower(texts)).words()
    all_words = pa.ListArray.from_arrays([0, len(words.starts)], words.spellings())
    joined_text = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
        0
    ].as_py()
    offsets = lengths_to_bounds(words.ends - words.starts + 1)
    n_words = np.diff(words.bounds)

    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word_indices = concat_ranges(words.bounds[:-1], n_shingles)
    ends = (
        offsets[
            first_word_indices
            + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        ]
        - 1
    )
    shingles = (
        joined_text[start:end]
        for start, end in zip(offsets[first_word_indices].data, ends.data)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
        "<u8",
        len(first_word_indices),
    )

    bin_offsets = 256 * np.repeat(np.arange(len(texts)), n_shingles)
    byte_counts = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view("u1").reshape(-1, 8).T
    )
    votes = np.hstack(
        [counts.reshape(-1, 256) @ _BYTE_TO_BITS for counts in byte_counts]
    )
    return {
        "bits": np.packbits(2 * votes > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _compute_segment_counts(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Return the popcount embedding, with one row per fingerprint and one column per segment."""
    segments = fingerprints.view(np.uint64)[:, None] >> np.arange(
        0, _BITS, segment_bits, dtype=np.uint64
    )
    return np.bitwise_count(segments & np.uint64(2**segment_bits - 1)).astype(np.uint64)


def _assign_grid_cells(
    grids: list[Grid], segment_bits: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Assign each point to its cell in every grid.

    Points are also replicated to the next cell along each of the first ``reach`` axes, with ``visits`` set to true.
    """
    fingerprints = batch["fingerprint"].to_numpy()
    points = _compute_segment_counts(fingerprints, segment_bits)
    for grid_index, grid in enumerate(grids):
        coordinates = points[:, grid.axes]
        strides = len(grids) * np.uint64(segment_bits + 1) ** np.arange(
            len(grid.axes), dtype=np.uint64
        )
        cells = coordinates @ strides + grid_index
        rows, axes = np.nonzero(coordinates[:, : grid.reach] < segment_bits)
        yield {
            "cell": np.r_[cells, cells[rows] + strides[axes]].view(np.int64),
            "fingerprint": np.r_[fingerprints, fingerprints[rows]],
            "visits": np.arange(len(fingerprints) + len(rows)) >= len(fingerprints),
        }


def _join_tiles(config: GridJoinConfig, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Self-join each tile, comparing its own points with each other and with replicas from neighbouring cells."""
    batch = batch.sort_by([("tile", "ascending"), ("visits", "ascending")])
    fingerprints = batch["fingerprint"].to_numpy()
    tile_bounds = find_run_bounds(batch["tile"].to_numpy())
    # Unary-encode the counts so the Manhattan distance takes one XOR and one popcount.
    shifts = np.arange(0, _BITS, config.segment_bits, dtype=np.uint64)
    points = (
        ((1 << _compute_segment_counts(fingerprints, config.segment_bits)) - 1)
        << shifts
    ).sum(axis=1)

    probe_rows = np.flatnonzero(~batch["visits"].to_numpy(zero_copy_only=False))
    pair_counts = (
        np.repeat(tile_bounds[1:], np.diff(tile_bounds))[probe_rows] - probe_rows - 1
    )
    union_find = UnionFind(fingerprints)
    for chunk in slice_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(probe_rows[chunk], pair_counts[chunk])
        right = concat_ranges(probe_rows[chunk] + 1, pair_counts[chunk])
        in_range = np.bitwise_count(points[left] ^ points[right]) <= config.max_distance
        left = fingerprints[left[in_range]]
        right = fingerprints[right[in_range]]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= config.max_distance
        )
        union_find.link(left[is_match], right[is_match])
    yield union_find.links()
