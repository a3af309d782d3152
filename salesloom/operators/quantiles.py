"""Exact quantiles computed from histograms instead of a full sort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per factor of e in magnitude. Fewer than 200,000 buckets cover all amounts and unit counts.
_BUCKETS_PER_LOG_UNIT = 4096


def exact_quantiles(
    df: DataFrame, group_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the named quantiles of the non-null ``value`` column, with one row per low-cardinality ``group_col``.

    Quantile p lies at position ``p * (n - 1)`` of the ascending values, with linear interpolation.
    The first pass builds a fine-grained histogram to find the bucket containing each position. The second
    pass counts each distinct value in those buckets only. Both shuffle counts rather than input rows.
    """
    value = F.col("value")
    bucketed_df = df.withColumn(
        "slice",
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT),
    )

    bucket_counts = bucketed_df.groupBy(group_col, "slice").count()
    histogram = bucket_counts.withColumns(
        {
            "below": _count_preceding_rows(
                Window.partitionBy(group_col).orderBy("slice")
            ),
            "n": F.sum("count").over(Window.partitionBy(group_col)),
        }
    )
    positions = {
        name: (F.col("n") - 1) * probability
        for name, probability in probabilities.items()
    }
    ranks = F.array(
        *(
            round_fn(position)
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        )
    )
    target_buckets = histogram.where(F.exists(ranks, _contains_rank)).drop("count")

    # At most two buckets per group and quantile are broadcast.
    candidates = bucketed_df.join(F.broadcast(target_buckets), [group_col, "slice"])
    value_counts = candidates.groupBy(group_col, "slice", "below", "n", "value").count()
    bucket_window = Window.partitionBy(group_col, "slice").orderBy("value")
    ranked_df = value_counts.withColumn(
        "below", F.col("below") + _count_preceding_rows(bucket_window)
    )
    return ranked_df.groupBy(group_col).agg(
        *(_interpolate_at(position).alias(name) for name, position in positions.items())
    )


def _count_preceding_rows(window) -> Column:
    return F.sum("count").over(window) - F.col("count")


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("count"))


def _interpolate_at(position: Column) -> Column:
    lower, upper = (
        F.max(F.when(_contains_rank(round_fn(position)), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
