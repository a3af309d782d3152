"""Helpers for month keys (``year * 100 + month``), the time key of every fact table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.schemas import BIGINT, INT

MONTH_KEY_YEAR_STEP = 100


def to_month_key(date_col: str) -> Column:
    return (F.year(date_col) * MONTH_KEY_YEAR_STEP + F.month(date_col)).cast(BIGINT)


def month_of_year(month_key: Column) -> Column:
    return (month_key % MONTH_KEY_YEAR_STEP).cast(INT)


def months_between_keys(start: Column, end: Column) -> Column:
    """Return the number of months between two month keys; negative if ``end`` is before ``start``."""
    years = F.floor(end / MONTH_KEY_YEAR_STEP) - F.floor(start / MONTH_KEY_YEAR_STEP)
    return (years * 12 + month_of_year(end) - month_of_year(start)).cast(INT)


def month_keys(first: int, last: int) -> list[int]:
    """Return all month keys from ``first`` to ``last``, inclusive."""
    return [
        key for key in range(first, last + 1) if 1 <= key % MONTH_KEY_YEAR_STEP <= 12
    ]
