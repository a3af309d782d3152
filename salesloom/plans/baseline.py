"""Statistical baseline forecast of net sales per brand, used to benchmark the manual forecasts.

    net = brand level x market growth x therapeutic area seasonality x share remaining after loss of exclusivity (LOE)

A single brand's history is too short and noisy to estimate growth or seasonality, so both are pooled across
brands, as is erosion until a brand has its own fitted curve. The level is the brand's recent sales adjusted for
these three effects. All estimates use medians or interquartile means, so one-off orders need no outlier removal.

Brands with their own seasonal pattern, such as a tender every January and July, do not fit this model. They use a
seasonal naive forecast (same month, prior year) if it clearly outperformed the model over the last training year.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import (
    MONTH_KEY_YEAR_STEP,
    to_month_key,
    month_of_year,
    months_between_keys,
)
from salesloom.functions.money import coalesce_to_zero
from salesloom.model import SalesModel
from salesloom.operators.calendar import cross_join_periods
from salesloom.operators.frames import create_literal_df
from salesloom.plans.erosion import (
    fit_erosion,
    index_to_baseline,
    loss_month,
    remaining_share,
)
from salesloom.reports.views import aggregate_by_brand_month
from salesloom.scratch import materialise

_BRAND_MONTH = ["brand_name", "month_key"]


@dataclass(frozen=True)
class ForecastParams:
    # Half-life, in months, of the exponential weights used to estimate a brand's level.
    level_half_life: float = 3
    # A launch or a loss of exclusivity distorts a brand's sales for about this many months.
    settling_months: int = 18
    # Prior weight, in brand-months, that shrinks an area's seasonality towards the overall seasonality.
    season_prior: float = 20
    # A brand uses the seasonal naive forecast if its error is below this fraction of the model's error.
    last_year_margin: float = 0.75


def backtest(
    model: SalesModel,
    train_months: Sequence[int],
    test_months: Sequence[int],
    params: ForecastParams = ForecastParams(),
) -> DataFrame:
    """Fit on ``train_months`` and return predictions for ``test_months`` with actual and prior-year net sales."""
    required_months = {
        *train_months,
        *test_months,
        *(month - MONTH_KEY_YEAR_STEP for month in test_months),
    }
    sales = model.sales.where(
        F.col("month_key").between(min(required_months), max(required_months))
    )
    monthly_sales = materialise(aggregate_by_brand_month(sales, model.products))
    actuals = monthly_sales.select(
        *_BRAND_MONTH, F.col("net_sales_eur").alias("actual_net_eur")
    )
    prior_year = actuals.select(
        "brand_name", F.col("month_key") + MONTH_KEY_YEAR_STEP, "actual_net_eur"
    )
    return (
        predict(monthly_sales, model.products, train_months, test_months, params)
        .join(actuals, _BRAND_MONTH, "left")
        .join(
            prior_year.toDF(*_BRAND_MONTH, "prior_year_net_eur"), _BRAND_MONTH, "left"
        )
        .withColumns(
            {
                name: coalesce_to_zero(name)
                for name in ("actual_net_eur", "prior_year_net_eur")
            }
        )
    )


def predict(
    monthly_sales: DataFrame,
    products: DataFrame,
    train_months: Sequence[int],
    forecast_months: Sequence[int],
    params: ForecastParams = ForecastParams(),
) -> DataFrame:
    """Return ``predicted_net_eur`` per forecast month for every brand with sales in the training period.

    ``monthly_sales`` holds sales per brand and month; rows outside the consecutive ``train_months`` are ignored.
    """
    train_start = min(train_months)
    train_end = max(train_months)
    history = monthly_sales.where(F.col("month_key").between(train_start, train_end))
    timeline = materialise(
        _build_timeline(history, products, [*train_months, *forecast_months], train_end)
    )
    age, net = F.col("age"), F.col("net")

    def is_unaffected_by(event_col: str) -> Column:
        event_month = F.col(event_col)
        return (
            event_month.isNull()
            | (event_month > train_end)
            | (
                months_between_keys(event_month, F.lit(train_start))
                >= params.settling_months
            )
        )

    stable_history = timeline.where(
        (age <= 0) & is_unaffected_by("launch_month") & is_unaffected_by("loss_month")
    )
    trend = F.pow(F.lit(_estimate_yearly_growth(stable_history)), age / 12)
    seasonal_df = _with_seasonality(
        timeline, stable_history.withColumn("net", net / trend), params.season_prior
    )
    factors_df = _with_erosion(
        seasonal_df,
        index_to_baseline(
            history, products, _create_months_df(monthly_sales, train_months)
        ),
    )
    erosion_factor = remaining_share(
        months_between_keys(F.col("loss_month"), F.col("month_key"))
    )
    factors_df = factors_df.withColumn(
        "shape", trend * F.col("season") * F.coalesce(erosion_factor, F.lit(1.0))
    )

    # Estimate each month's level from earlier months only, so training errors reflect real forecast errors.
    brand_window = Window.partitionBy("brand_name")
    weight = F.pow(F.lit(2.0), age / params.level_half_life)
    observation = F.struct(
        F.try_divide(net, "shape").alias("value"), weight.alias("weight")
    )
    observations = F.collect_list(
        F.when((age <= 0) & (F.col("shape") > 0), observation)
    )
    observations_df = factors_df.withColumn(
        "seen",
        observations.over(
            brand_window.orderBy(age).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    modelled_df = observations_df.withColumn(
        "modelled", _weighted_interquartile_mean(F.col("seen")) * F.col("shape")
    )

    def sum_absolute_error(prediction_col: str) -> Column:
        is_comparable = (age > -12) & F.col("last_year").isNotNull()
        return F.sum(F.when(is_comparable, F.abs(F.col(prediction_col) - net))).over(
            brand_window
        )

    seasonal_naive = F.when(
        sum_absolute_error("last_year")
        < params.last_year_margin * sum_absolute_error("modelled"),
        F.col("last_year"),
    )
    prediction = F.coalesce(seasonal_naive, "modelled").alias("predicted_net_eur")
    return modelled_df.select(*_BRAND_MONTH, age, prediction).where(age > 0).drop("age")


def _build_timeline(
    history: DataFrame, products: DataFrame, months: Sequence[int], train_end: int
) -> DataFrame:
    """Build one row per brand and month from its first sale. ``age`` is 0 at ``train_end``, the last known month.

    ``last_year`` is the latest known ``net`` for the same calendar month in an earlier year.
    """
    attributes = products.groupBy("brand_name").agg(
        F.min("therapeutic_area").alias("area"),
        F.min(to_month_key("launch_date")).alias("launch_month"),
        loss_month(),
    )
    brands = (
        history.groupBy("brand_name")
        .agg(F.min("month_key").alias("first_sale"))
        .join(attributes, "brand_name")
    )
    month = F.col("month_key")
    net = F.when(month <= train_end, coalesce_to_zero("net_sales_eur").cast("double"))
    same_month_window = Window.partitionBy("brand_name", "month_of_year").orderBy(month)
    return (
        cross_join_periods(brands, _create_months_df(history, months))
        .where(month >= F.col("first_sale"))
        .join(history.select(*_BRAND_MONTH, "net_sales_eur"), _BRAND_MONTH, "left")
        .withColumns(
            {
                "age": months_between_keys(F.lit(train_end), month),
                "month_of_year": month_of_year(month),
                "net": net,
            }
        )
        .withColumn(
            "last_year",
            F.last("net", True).over(
                same_month_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )


def _estimate_yearly_growth(stable_history: DataFrame) -> float:
    """Return the median year-over-year sales ratio across brand-months, or 1 if there is not enough history."""
    positive_sales = stable_history.where((F.col("net") > 0) & (F.col("last_year") > 0))
    return (
        positive_sales.agg(_median(F.col("net") / F.col("last_year"))).first()[0] or 1.0
    )


def _with_seasonality(
    timeline: DataFrame, detrended: DataFrame, prior_weight: float
) -> DataFrame:
    """Add ``season``: the area's median seasonal index per calendar month, shrunk towards the overall index."""
    net = F.col("net")
    brand_median = _median(F.when(net > 0, net)).over(Window.partitionBy("brand_name"))
    normalised = detrended.withColumn("net", net / brand_median)
    overall = normalised.groupBy("month_of_year").agg(_median(net).alias("overall"))
    by_area = normalised.groupBy("area", "month_of_year").agg(
        _median(net).alias("own"), F.count(net).alias("cases")
    )
    joined = timeline.join(overall, "month_of_year", "left").join(
        by_area, ["area", "month_of_year"], "left"
    )
    blended_index = F.try_divide(
        F.col("cases") * F.col("own") + prior_weight * F.col("overall"),
        F.col("cases") + prior_weight,
    )
    return joined.withColumn("season", F.coalesce(blended_index, "overall", F.lit(1.0)))


def _weighted_interquartile_mean(weighted_values: Column) -> Column:
    """Return the weighted mean of the values in the weighted interquartile range, or 0 if there are none."""

    def accumulate(acc: Column, item: Column) -> Column:
        cumulative_share = acc["below"] + item["weight"] / acc["total"]
        iqr_share = F.greatest(
            F.least(cumulative_share, F.lit(0.75))
            - F.greatest(acc["below"], F.lit(0.25)),
            F.lit(0.0),
        )
        return acc.withField("below", cumulative_share).withField(
            "mean", acc["mean"] + 2 * iqr_share * item["value"]
        )

    total_weight = F.aggregate(
        weighted_values["weight"], F.lit(0.0), lambda acc, weight: acc + weight
    )
    initial_state = F.struct(
        total_weight.alias("total"), F.lit(0.0).alias("below"), F.lit(0.0).alias("mean")
    )
    return F.aggregate(F.sort_array(weighted_values), initial_state, accumulate)["mean"]


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5)


def _with_erosion(timeline: DataFrame, curves: DataFrame) -> DataFrame:
    """Add each brand's fitted erosion parameters, falling back to the fit of the median curve if available."""
    erosion_params = F.struct("floor_share", "decay_rate")
    brand_fits = fit_erosion(curves).select(
        "brand_name", erosion_params.alias("erosion")
    )
    median_curve = curves.groupBy("months_since_loe").agg(
        F.percentile_approx("units_index", 0.5).alias("units_index")
    )
    pooled_fit = fit_erosion(median_curve, by=[]).select(erosion_params).scalar()
    fitted = timeline.join(brand_fits, "brand_name", "left").withColumn(
        "erosion", F.coalesce("erosion", pooled_fit)
    )
    return fitted.select("*", "erosion.*")


def _create_months_df(reference_df: DataFrame, month_keys: Sequence[int]) -> DataFrame:
    return create_literal_df(
        reference_df.sparkSession,
        [{"month_key": key} for key in month_keys],
        "month_key bigint",
    )
