"""Brand volume erosion after loss of exclusivity (LOE)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import to_month_key, months_between_keys
from salesloom.model import SalesModel
from salesloom.operators.calendar import cross_join_periods, is_closed
from salesloom.reports.views import aggregate_by_brand_month
from salesloom.schemas import INT

BASELINE_MONTHS = 6
MIN_POINTS = 6

# Decay rates are grid-searched in 2% steps. Rounding to the nearest grid rate shifts any point of a curve by at
# most 0.01 / e, so the best candidate's RMSE is within 0.004 of the optimum.
MAX_DECAY_RATE = 2.0
_MIN_DECAY_RATE = 1e-5
_RATE_STEP = 1.02


def loss_month() -> Column:
    """Return an aggregate expression for the earliest LOE month among a brand's products."""
    return F.min(to_month_key("loe_date")).alias("loss_month")


def erosion_curve(
    model: SalesModel, baseline_months: int = BASELINE_MONTHS
) -> DataFrame:
    """Return each brand's units per closed month from LOE onwards, indexed to its pre-LOE baseline."""
    closed_months = model.calendar.where(is_closed()).select("month_key")
    return index_to_baseline(
        aggregate_by_brand_month(model.sales, model.products),
        model.products,
        closed_months,
        baseline_months,
    )


def index_to_baseline(
    monthly_sales: DataFrame,
    products: DataFrame,
    months: DataFrame,
    baseline_months: int = BASELINE_MONTHS,
) -> DataFrame:
    """Index brand units in ``months`` to the pre-LOE average, treating months without sales as 0 units.

    The index is null where the baseline isn't positive. Brands without a baseline month are excluded.
    """
    brand_loe = products.groupBy("brand_name").agg(loss_month()).dropna()
    months_since_loe = F.col("months_since_loe")
    series = (
        cross_join_periods(brand_loe, months)
        .withColumn(
            "months_since_loe",
            months_between_keys(F.col("loss_month"), F.col("month_key")),
        )
        .where(months_since_loe >= -baseline_months)
        .join(
            monthly_sales.select("brand_name", "month_key", "units"),
            ["brand_name", "month_key"],
            "left",
        )
        .fillna(0, ["units"])
        .withColumn(
            "baseline_units",
            F.avg(F.when(months_since_loe < 0, F.col("units"))).over(
                Window.partitionBy("brand_name")
            ),
        )
    )
    units_index = F.when(
        F.col("baseline_units") > 0, F.col("units") / F.col("baseline_units")
    )
    return series.where(
        (months_since_loe >= 0) & F.col("baseline_units").isNotNull()
    ).select(
        "brand_name",
        "month_key",
        "months_since_loe",
        "units",
        "baseline_units",
        units_index.alias("units_index"),
    )


def remaining_share(months_since_loe: Column) -> Column:
    """Evaluate the fitted curve: exponential decay from 1 towards ``floor_share`` at ``decay_rate`` per month."""
    return 1 - (1 - F.col("floor_share")) * _decay_fraction(
        F.greatest(months_since_loe, F.lit(0))
    )


def fit_erosion(curves: DataFrame, by: Sequence[str] = ("brand_name",)) -> DataFrame:
    """Fit ``floor_share`` and ``decay_rate`` by least squares for each curve with at least ``MIN_POINTS`` points.

    For a given rate the optimal floor has a closed form, so the fit takes two aggregations: sums per curve and
    candidate rate, then the best rate per curve. The grid search cannot get stuck in a local minimum.
    """
    num_steps = math.ceil(math.log(MAX_DECAY_RATE / _MIN_DECAY_RATE, _RATE_STEP))
    candidates = (
        curves.where(F.col("units_index").isNotNull())
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(num_steps))))
        .withColumn(
            "decay_rate", MAX_DECAY_RATE * F.exp(F.col("step") * -math.log(_RATE_STEP))
        )
    )
    x = _decay_fraction(F.col("months_since_loe"))
    y = 1 - F.col("units_index")
    sum_xx = F.sum(x * x)
    sum_xy = F.sum(x * y)
    sum_yy = F.sum(y * y)
    amplitude = F.least(
        F.greatest(F.try_divide(sum_xy, sum_xx), F.lit(0.0)), F.lit(1.0)
    )
    squared_error = F.greatest(
        sum_yy - 2 * amplitude * sum_xy + amplitude * amplitude * sum_xx, F.lit(0.0)
    )
    fits = candidates.groupBy(*by, "decay_rate").agg(
        F.count("*").cast(INT).alias("point_count"),
        (1 - amplitude).alias("floor_share"),
        F.sqrt(squared_error / F.count("*")).alias("rmse"),
    )
    best_fit = F.min(
        F.struct("rmse", "decay_rate", "floor_share", "point_count")
    ).alias("best")
    return (
        fits.groupBy(*by)
        .agg(best_fit)
        .select(
            *by, "best.point_count", "best.floor_share", "best.decay_rate", "best.rmse"
        )
        .where(F.col("point_count") >= MIN_POINTS)
    )


def _decay_fraction(months_since_loe: Column) -> Column:
    return 1 - F.exp(-F.col("decay_rate") * months_since_loe)
