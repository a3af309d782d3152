"""Partition sizing for stages that use far more memory than their input size suggests.

Adaptive query execution sizes partitions by compressed input and coalesces small ones down to one per core. A stage
that explodes its rows and keeps a wide aggregation buffer for each of them needs much smaller partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_TASKS_PER_SPLIT = 16
# Limits the overhead of empty tasks when there are few groups or a source has no size statistics.
_MAX_TASKS_PER_CORE = 128


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with input size. Each key must have few rows."""
    return (
        df.repartition(_estimate_task_count(df), *keys)
        if needs_more_tasks_than_cores(df)
        else df.repartition(*keys)
    )


def needs_more_tasks_than_cores(df: DataFrame) -> bool:
    """Return whether the input size of ``df`` requires more than one task per core."""
    return _estimate_task_count(df) > df.sparkSession.sparkContext.defaultParallelism


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df`` from plan statistics, without scanning them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def _estimate_task_count(df: DataFrame) -> int:
    spark = df.sparkSession
    target_tasks = (
        estimate_source_bytes(df)
        * _TASKS_PER_SPLIT
        // spark._jconf.filesMaxPartitionBytes()
        + 1
    )
    return min(
        target_tasks, _MAX_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
