"""Compare plans with actuals and with other plan versions."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.dates import MONTH_KEY_YEAR_STEP
from salesloom.functions.money import (
    sum_counts_or_zero,
    coalesce_to_zero,
    relative_change,
    total,
    total_or_zero,
    traffic_light,
)
from salesloom.model import SalesModel
from salesloom.operators.calendar import CLOSED, join_calendar, is_closed
from salesloom.operators.frames import union_by_name
from salesloom.operators.joins import join_attributes, lookup_join
from salesloom.plans.versions import FORECAST_TYPE, union_plans, filter_versions
from salesloom.reports.measures import BUDGET, NET_SALES, evaluate
from salesloom.reports.views import actuals_at_plan_grain, aggregate_by_brand_month
from salesloom.schemas import INT, PLAN_CELL, TOTAL

# A shortfall of up to this fraction of the budget is amber; a larger one is red.
AMBER_TOLERANCE = Decimal("0.05")


def plan_variances(
    model: SalesModel, forecast_version: str, tolerance: Decimal = AMBER_TOLERANCE
) -> DataFrame:
    """Return actuals, budget and one forecast per brand, region and month, with variances and a traffic light."""
    measures = [NET_SALES, BUDGET, "forecast_eur"]
    group_cols = ["brand_name", "region", "month_key"]
    totals = evaluate(
        model,
        measures,
        group_cols,
        forecasts={"forecast_eur": forecast_version},
        keep_blank=True,
    )
    variances = {}
    for plan in ("budget", "forecast"):
        variances[f"{plan}_var_eur"] = F.col(NET_SALES) - F.col(f"{plan}_eur")
        variances[f"{plan}_var_pct"] = relative_change(NET_SALES, f"{plan}_eur")
    comparison = totals.withColumns(
        {**variances, "traffic_light": traffic_light(NET_SALES, BUDGET, tolerance)}
    )
    return comparison.withColumnRenamed(NET_SALES, "actual_eur")


def price_volume_variance(model: SalesModel) -> DataFrame:
    """Split each brand's budget variance over a year's closed months into volume, price and unplanned effects.

    Per SKU, the volume effect is the unit variance at the budgeted price, rounded to the cent, and the price
    effect is the remainder. The variance of a SKU without budgeted units is unplanned. The three effects sum
    exactly to the total variance.
    """
    measures = ["units", NET_SALES, "budget_units", BUDGET]
    sku_totals = evaluate(
        model, measures, ["year", "brand_name", "sku_code"], {"is_closed": [CLOSED]}
    )
    variance = coalesce_to_zero(NET_SALES) - coalesce_to_zero(BUDGET)
    unit_variance = F.coalesce("units", F.lit(0)) - F.col("budget_units")
    volume_effect = F.try_divide(
        unit_variance * coalesce_to_zero(BUDGET), F.col("budget_units")
    ).cast(TOTAL)
    return sku_totals.groupBy("year", "brand_name").agg(
        total_or_zero(NET_SALES).alias("actual_eur"),
        total_or_zero(BUDGET).alias(BUDGET),
        total_or_zero(volume_effect).alias("volume_effect_eur"),
        total_or_zero(variance - volume_effect).alias("price_effect_eur"),
        total_or_zero(F.when(volume_effect.isNull(), variance)).alias("unplanned_eur"),
    )


def coverage_gaps(model: SalesModel) -> DataFrame:
    """Count matched, plan-only and sold-only cells per registered version, over its year's closed months.

    Sold-only cells are the sales that a forecast snapshot of that version would omit.
    """
    closed_months = model.calendar.where(is_closed()).withColumnRenamed(
        "year", "plan_year"
    )
    versions = model.versions.select("version_name", "plan_year")
    actuals = join_calendar(
        actuals_at_plan_grain(model.sales, model.customers), closed_months, "plan_year"
    )
    sold = lookup_join(actuals, versions, "plan_year").withColumnRenamed(
        NET_SALES, "sold_net"
    )
    plan_rows = lookup_join(
        union_plans(model).dropna(subset=list(PLAN_CELL)), versions, "version_name"
    )
    planned = plan_rows.join(
        F.broadcast(closed_months), ["month_key", "plan_year"], "left_semi"
    )
    cells = (
        union_by_name([sold, planned])
        .groupBy("version_name", *PLAN_CELL)
        .agg(
            (F.count("source_sheet") > 0).alias("is_planned"),
            F.sum(NET_SALES).alias("plan_net"),
            F.sum("sold_net").alias("sold_net"),
        )
    )
    is_planned = F.col("is_planned")
    is_sold = F.col("sold_net").isNotNull()
    # Version rows are not counted as cells, but ensure that a version without cells still gets a row of zeros.
    return (
        union_by_name([cells, versions])
        .groupBy("version_name")
        .agg(
            F.count_if(is_planned & is_sold).alias("matched_cells"),
            F.count_if(is_planned & ~is_sold).alias("plan_only_cells"),
            F.count_if(~is_planned).alias("sold_only_cells"),
            total_or_zero(F.when(~is_sold, F.col("plan_net"))).alias(
                "plan_only_net_eur"
            ),
            total_or_zero(F.when(~is_planned, F.col("sold_net"))).alias(
                "sold_only_net_eur"
            ),
        )
    )


def forecast_revision(
    forecasts: DataFrame, old_version: str, new_version: str
) -> DataFrame:
    """Compare two forecast versions per SKU and territory, aggregated over all months."""
    keys = ["sku_code", "territory_code"]

    def value_for_version(version: str, column: str) -> Column:
        return F.when(F.col("version_name") == version, F.col(column))

    net_change = total_or_zero(
        value_for_version(new_version, NET_SALES)
    ) - total_or_zero(value_for_version(old_version, NET_SALES))
    change_type = (
        F.when(F.count(value_for_version(old_version, "version_name")) == 0, "added")
        .when(F.count(value_for_version(new_version, "version_name")) == 0, "dropped")
        .when(net_change > 0, "raised")
        .when(net_change < 0, "lowered")
        .otherwise("unchanged")
    )
    return (
        filter_versions(forecasts, old_version, new_version)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            total(value_for_version(old_version, NET_SALES)).alias("old_net_eur"),
            total(value_for_version(new_version, NET_SALES)).alias("new_net_eur"),
            net_change.alias("net_change_eur"),
            (
                sum_counts_or_zero(value_for_version(new_version, "units"))
                - sum_counts_or_zero(value_for_version(old_version, "units"))
            ).alias("units_change"),
            change_type.alias("change_type"),
        )
    )


def forecast_mape(model: SalesModel) -> DataFrame:
    """Compute each registered forecast's mean absolute percentage error (MAPE) per brand.

    Only plan-year months after the forecast's cutoff that have non-zero actuals are scored.
    """
    is_forecast = (F.col("version_type") == FORECAST_TYPE) & F.col(
        "cutoff_month"
    ).isNotNull()
    forecast_versions = model.versions.where(is_forecast).select(
        "version_name", "plan_year", "cutoff_month"
    )
    keys = ["version_name", "brand_name", "month_key"]

    after_first_cutoff = (
        F.col("month_key") > forecast_versions.agg(F.min("cutoff_month")).scalar()
    )
    actuals = aggregate_by_brand_month(
        model.sales.where(after_first_cutoff), model.products
    )
    actuals = actuals.withColumn(
        "plan_year", F.floor(F.col("month_key") / MONTH_KEY_YEAR_STEP).cast(INT)
    )
    eligible_actuals = (
        lookup_join(actuals, forecast_versions, "plan_year")
        .where((F.col("month_key") > F.col("cutoff_month")) & (F.col(NET_SALES) != 0))
        .select(*keys, F.col(NET_SALES).alias("actual"))
    )
    forecast_rows = model.forecasts.select(
        "version_name", "month_key", "sku_code", NET_SALES
    )
    predictions = (
        join_attributes(forecast_rows, model.products, "sku_code", "brand_name")
        .groupBy(*keys)
        .agg(F.sum(NET_SALES).alias("forecast"))
    )
    return (
        eligible_actuals.join(predictions, keys, "left")
        .groupBy("version_name", "brand_name")
        .agg(
            F.count("*").cast(INT).alias("months_scored"),
            total("actual").alias("actual_net_eur"),
            total_or_zero("forecast").alias("forecast_net_eur"),
            F.avg(F.abs(relative_change(coalesce_to_zero("forecast"), "actual"))).alias(
                "mape"
            ),
        )
    )
