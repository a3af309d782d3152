"""First-occurrence flags, ranks and row numbers, without sorting a whole table or a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.operators.joins import (
    can_broadcast,
    join_null_safe,
    lookup_join_null_safe,
)
from salesloom.schemas import BIGINT
from salesloom.scratch import Stage, materialise

_SEGMENT_COL = "_run"
_COUNTER_COL = "_tick"


def flag_first(
    df: DataFrame,
    key: str,
    position_col: str,
    group_cols: Sequence[str] = (),
    stage: Stage = materialise,
) -> DataFrame:
    """Add ``is_first``, true for the row with the lowest ``position_col`` per ``key``. Null keys compare equal.

    Only keys and positions are shuffled, and duplicates are combined map-side. The few duplicated keys are
    then joined back, so the full rows are not shuffled as long as those keys can be broadcast.
    """
    keys = [*group_cols, key]
    key_stats = df.groupBy(*keys).agg(
        F.min(position_col).alias("_first"), F.count("*").alias("_rows")
    )
    flagged_df = lookup_join_null_safe(
        df, stage(key_stats.where("_rows > 1").drop("_rows")), keys, "left"
    )
    return flagged_df.withColumn(
        "is_first", F.coalesce(F.col(position_col) == F.col("_first"), F.lit(True))
    ).drop("_first")


def flag_first_from_markers(
    df: DataFrame, position_col: str, marker_col: str
) -> DataFrame:
    """Return the data rows from a union of data and marker rows, with ``is_first`` true at the marked positions.

    A marker stores a position in ``marker_col``, which is null in data rows. Unlike a self-join, this scans
    ``df`` once. Positions are unique, so each window partition has one data row and at most one marker.
    """
    value_cols = [name for name in df.columns if name not in (position_col, marker_col)]
    # Pack the values into a struct so that a marker is shuffled and sorted as two fields instead of a row of nulls.
    payload = F.when(F.col(marker_col).isNull(), F.struct(*value_cols))
    keyed_df = df.select(
        F.coalesce(marker_col, position_col).alias(position_col), payload.alias("_row")
    )
    is_marker = F.col("_row").isNull()
    flagged_df = keyed_df.withColumn(
        "is_first", F.max(is_marker).over(Window.partitionBy(position_col))
    )
    return flagged_df.where(~is_marker).select(position_col, "_row.*", "is_first")


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    dimension: DataFrame,
) -> DataFrame:
    """Number each group's rows from 1, where a group has at most one row per row of ``dimension``.

    If ``dimension`` can be broadcast, every group fits in memory and a window function is sufficient.
    """
    if not can_broadcast(dimension):
        return number_rows(df, order_by, output_col, group_cols)
    return df.withColumn(
        output_col,
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast(BIGINT),
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    group_cols: Sequence[str] = (),
    stage: Stage = materialise,
) -> DataFrame:
    """Number rows from 1, globally or within groups of any size. ``order_by`` must have no ties."""
    sorted_df = _stage_sorted_partitions(df, [*group_cols, *order_by], stage)
    offsets = _compute_offsets(sorted_df, group_cols, [_SEGMENT_COL])
    # Without groups there is only one offset per partition to broadcast. With groups, no segment exceeds one partition.
    return _apply_offsets(
        sorted_df,
        offsets if group_cols else F.broadcast(offsets),
        group_cols,
        [_SEGMENT_COL],
        output_col,
    )


def number_and_lag(
    df: DataFrame,
    order_by: Sequence[Column | str],
    row_number_col: str,
    value_col: str,
    lag_col: str,
    stage: Stage = materialise,
) -> DataFrame:
    """Number rows like ``number_rows`` and add the previous row's ``value_col`` as ``lag_col``.

    The lag is computed within each sorted partition. Its first row gets the previous partition's last value
    through a broadcast join.
    """
    sorted_df = _stage_sorted_partitions(df, order_by, stage)
    segment_stats = sorted_df.groupBy(_SEGMENT_COL).agg(
        F.count("*").alias("_rows"), F.max_by(value_col, _COUNTER_COL).alias("_last")
    )
    segment_window = Window.orderBy(_SEGMENT_COL)
    row_window = Window.partitionBy(_SEGMENT_COL).orderBy(_COUNTER_COL)
    row_offset = F.sum("_rows").over(segment_window) - F.col("_rows")
    boundaries = segment_stats.withColumns(
        {"_rows": row_offset, "_last": F.lag("_last").over(segment_window)}
    )
    local_row_number = F.row_number().over(row_window)
    return sorted_df.join(F.broadcast(boundaries), _SEGMENT_COL).select(
        *df.columns,
        (F.col("_rows") + local_row_number).alias(row_number_col),
        F.when(local_row_number == 1, F.col("_last"))
        .otherwise(F.lag(value_col).over(row_window))
        .alias(lag_col),
    )


def add_file_order_metadata(df: DataFrame) -> DataFrame:
    """Record the read order of freshly scanned rows that have ``file_name`` and ``file_block_start`` columns."""
    return df.withColumn(_COUNTER_COL, F.monotonically_increasing_id())


def number_in_file_order(
    df: DataFrame, group_cols: Sequence[str] = (), stage: Stage = materialise
) -> DataFrame:
    """Convert materialised ``add_file_order_metadata`` output to a 1-based ``row_no``, globally or per group.

    Files are ordered by name length and then by name, so that ``part-10`` comes after ``part-9``.
    """
    keyed_df = df.withColumn("_name_length", F.length("file_name"))
    segment_cols = ["_name_length", "file_name", "file_block_start"]
    return _apply_offsets(
        keyed_df,
        F.broadcast(stage(_compute_offsets(keyed_df, group_cols, segment_cols))),
        group_cols,
        segment_cols,
        "row_no",
    )


def _stage_sorted_partitions(
    df: DataFrame, keys: Sequence[Column | str], stage: Stage
) -> DataFrame:
    """Range-partition, sort and materialise ``df``, so that Spark's randomly sampled range boundaries stay fixed."""
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stage(
        sorted_df.withColumns(
            {
                _SEGMENT_COL: F.spark_partition_id(),
                _COUNTER_COL: F.monotonically_increasing_id(),
            }
        )
    )


def _compute_offsets(
    df: DataFrame, group_cols: Sequence[str], segment_cols: Sequence[str]
) -> DataFrame:
    """Compute the offsets that convert each segment's consecutive counters to 1-based row numbers per group.

    A segment is a contiguous range of one group's rows processed by one task, and ``segment_cols`` define the
    segment order. The window processes only one row per segment.
    """
    segment_stats = df.groupBy(*group_cols, *segment_cols).agg(
        F.count("*").alias("_rows"), F.max(_COUNTER_COL).alias("_last_tick")
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy(*segment_cols)
    return segment_stats.select(
        *group_cols,
        *segment_cols,
        (F.sum("_rows").over(cumulative_window) - F.col("_last_tick")).alias("_shift"),
    )


def _apply_offsets(
    df: DataFrame,
    offsets: DataFrame,
    group_cols: Sequence[str],
    segment_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    joined_df = join_null_safe(df, offsets, [*group_cols, *segment_cols])
    return joined_df.withColumn(output_col, F.col(_COUNTER_COL) + F.col("_shift")).drop(
        *segment_cols, _COUNTER_COL, "_shift"
    )
