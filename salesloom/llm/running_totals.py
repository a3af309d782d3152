"""Global row numbers and running totals without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.scratch import Stage


def add_running_totals(
    df: DataFrame, order_by: Sequence[str], size_col: str, stage: Stage
) -> DataFrame:
    """Add ``position``, the zero-based row number, and ``offset``, the sum of ``size_col`` over preceding rows.

    Rows are ordered by ``order_by``. Ties are broken arbitrarily and may span partitions, so hot keys cause no skew.
    """
    sort_keys = [*order_by, "_tie"]
    with_tiebreaker = stage(df.withColumn("_tie", F.monotonically_increasing_id()))
    # Materialise the partitions to fix the range boundaries, which Spark chooses by random sampling.
    partitioned = stage(
        with_tiebreaker.repartitionByRange(*sort_keys).withColumn(
            "_run", F.spark_partition_id()
        )
    )

    # The unpartitioned window and the broadcast only handle one row per partition.
    totals = partitioned.groupBy("_run").agg(
        F.count("*").alias("_rows"), F.sum(size_col).alias("_size")
    )
    global_window = Window.orderBy("_run")
    offsets = totals.withColumns(
        {
            name: F.sum(name).over(global_window) - F.col(name)
            for name in ("_rows", "_size")
        }
    )

    local_window = (
        Window.partitionBy("_run")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(F.broadcast(offsets), "_run").select(
        *df.columns,
        (F.col("_rows") + F.row_number().over(local_window) - 1).alias("position"),
        (F.col("_size") + F.sum(size_col).over(local_window) - F.col(size_col)).alias(
            "offset"
        ),
    )
