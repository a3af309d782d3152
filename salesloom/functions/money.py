"""Column expressions for invoice line metrics, totals and ratios.

Monetary amounts are aggregated as decimals, so totals are exact to the cent regardless of partitioning. Only
ratios are floating point. They are expressed as fractions and are null when undefined.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.schemas import LINE_MARGIN, TOTAL


def net_sales() -> Column:
    """Return gross sales minus discount and rebate, or null if any of them is null."""
    return F.col("gross_sales_eur") - F.col("discount_eur") - F.col("rebate_eur")


def cost_of_goods() -> Column:
    return F.col("units") * F.col("cogs_per_unit_eur")


def line_economics() -> dict[str, Column]:
    """Return net sales, COGS and gross margin columns for invoice lines that include the product's unit cost."""
    return {
        "net_sales_eur": net_sales(),
        "cogs_eur": cost_of_goods().cast(LINE_MARGIN),
        "gross_margin_eur": (net_sales() - cost_of_goods()).cast(LINE_MARGIN),
    }


def total(amount: Column | str) -> Column:
    """Sum an amount, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def coalesce_to_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def total_or_zero(amount: Column | str) -> Column:
    return coalesce_to_zero(F.sum(amount))


def sum_counts_or_zero(count: Column | str) -> Column:
    """Sum counts or units, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, since decimal division keeps only six places. Null for a null operand or a zero divisor."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def relative_change(value: Column | str, base: Column | str) -> Column:
    return ratio(_to_column(value) - _to_column(base), base)


def variance_flag(variance_col: str) -> Column:
    return F.when(F.col(variance_col) >= 0, "favourable").when(
        F.col(variance_col) < 0, "unfavourable"
    )


def traffic_light(actual_col: str, plan_col: str, tolerance: Decimal) -> Column:
    """Return green at or above plan, amber within ``tolerance`` below it, else red; null if the plan is null or zero.

    Compares amounts rather than their ratio, so that a value exactly at the threshold is amber.
    """
    planned = F.col(plan_col)
    variance = F.col(actual_col) - planned
    signed_variance = F.when(planned > 0, variance).when(planned < 0, -variance)
    return (
        F.when(signed_variance >= 0, "green")
        .when(signed_variance >= -F.abs(planned) * F.lit(tolerance), "amber")
        .when(signed_variance.isNotNull(), "red")
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
