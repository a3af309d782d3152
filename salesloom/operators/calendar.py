"""Calendar dimension helpers. It has one row per month, so anything derived from it alone is safe to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOSED = "Y"


def is_closed() -> Column:
    return F.col("is_closed") == CLOSED


def last_closed_month(calendar: DataFrame) -> DataFrame:
    """Return a single-value DataFrame with the latest closed month, or null if none is closed."""
    return calendar.where(is_closed()).agg(
        F.max("month_key").alias("last_closed_month")
    )


def close_months(calendar: DataFrame, cutoff_month: int) -> DataFrame:
    """Flag every month up to and including ``cutoff_month`` as closed. Closed months are never reopened."""
    closed_flag = F.when(F.col("month_key") <= cutoff_month, CLOSED).otherwise(
        F.col("is_closed")
    )
    return calendar.withColumn("is_closed", closed_flag)


def list_months(df: DataFrame) -> list[int]:
    """Collect the sorted distinct month keys. As filter literals, they enable partition and row group pruning."""
    return sorted(df.agg(F.collect_set("month_key")).first()[0])


def join_calendar(
    df: DataFrame, calendar: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Add calendar attributes by ``month_key``. By default, rows outside the calendar are left out."""
    return df.join(
        F.broadcast(calendar.select("month_key", *attributes)), "month_key", how
    )


def cross_join_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct calendar periods, so that periods without data still get a row."""
    period_array = periods.agg(F.collect_set(F.struct(*periods.columns))).scalar()
    return df.withColumn("_periods", period_array).select(
        *df.columns, F.inline("_periods")
    )
