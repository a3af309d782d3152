"""Union, audit, validate and load plan versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.money import coalesce_to_zero
from salesloom.model import SalesModel
from salesloom.operators.constraints import any_null
from salesloom.operators.frames import union_by_name
from salesloom.operators.joins import join_attributes, flag_key_exists, lookup_join
from salesloom.schemas import (
    BUDGET_SHEET,
    FORECAST_SHEET,
    PLAN_CELL,
    PLAN_COLUMNS,
    SNAPSHOT,
)
from salesloom.scratch import materialise
from salesloom.sources.warehouse import Warehouse

LOADED = "loaded"
BUDGET_TYPE = "Budget"
FORECAST_TYPE = "Forecast"


def union_plans(model: SalesModel) -> DataFrame:
    """Union all budget and forecast rows as is, tagging each with its ``source_sheet``."""
    sheets = {BUDGET_SHEET: model.budgets, FORECAST_SHEET: model.forecasts}
    return union_by_name(tag_source_sheet(plan, name) for name, plan in sheets.items())


def tag_source_sheet(plan: DataFrame, sheet_name: str) -> DataFrame:
    return plan.select(F.lit(sheet_name).alias("source_sheet"), *PLAN_COLUMNS)


def filter_versions(plan: DataFrame, *names: str) -> DataFrame:
    return plan.where(F.col("version_name").isin(list(names)))


def enrich_plan(plan: DataFrame, model: SalesModel) -> DataFrame:
    """Add brand and region to plan rows; each is null where its join key has no exact match."""
    with_brand = join_attributes(
        plan, model.products, "sku_code", "brand_name", how="left"
    )
    with_region = join_attributes(
        with_brand, model.territories, "territory_code", "region", how="left"
    )
    return with_region.select(*plan.columns, "brand_name", "region")


def latest_forecast(versions: DataFrame) -> str | None:
    """Return the name of the registered forecast with the latest cutoff."""
    forecasts = versions.where(F.col("version_type") == FORECAST_TYPE)
    return forecasts.agg(
        F.max_by("version_name", F.struct("cutoff_month", "version_name"))
    ).first()[0]


def audit_keys(plan: DataFrame) -> DataFrame:
    """Each version's rows and keys, and how many repeated keys disagree about their figures."""

    def has_conflicting_values(col_name: str) -> Column:
        return (F.count(col_name) > 0) & (
            (F.count(col_name) < F.count("*")) | (F.min(col_name) < F.max(col_name))
        )

    key_stats = plan.groupBy("version_name", *PLAN_CELL).agg(
        F.count("*").alias("copies"),
        (
            has_conflicting_values("units") | has_conflicting_values("net_sales_eur")
        ).alias("conflicting"),
    )
    return key_stats.groupBy("version_name").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.sum(F.col("copies") - 1).alias("surplus_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        F.count_if("conflicting").alias("conflicting_keys"),
    )


def validate_versions(
    plan: DataFrame, approved_versions: DataFrame, model: SalesModel
) -> DataFrame:
    """One row per version with its ``status``: unregistered, bad rows, repeated keys, or else loaded."""
    key_stats = plan.groupBy("version_name", *PLAN_CELL).agg(
        F.count("*").alias("copies"),
        F.count_if(any_null(PLAN_COLUMNS)).alias("incomplete"),
    )
    for key_col, dimension in zip(
        PLAN_CELL, (model.calendar, model.products, model.territories)
    ):
        key_stats = flag_key_exists(
            key_stats, key_col, dimension.select(key_col), f"known_{key_col}"
        )
    has_valid_keys = (
        F.col("known_month_key")
        & F.col("known_sku_code")
        & F.col("known_territory_code")
    )
    version_stats = key_stats.groupBy("version_name").agg(
        F.sum("copies").alias("rows_offered"),
        F.sum(
            F.when(has_valid_keys, F.col("incomplete")).otherwise(F.col("copies"))
        ).alias("bad_rows"),
        F.sum(F.col("copies") - 1).alias("surplus_rows"),
    )
    status = (
        F.when(~F.col("registered"), "unregistered")
        .when(F.col("bad_rows") > 0, "bad rows")
        .when(F.col("surplus_rows") > 0, "repeated keys")
        .otherwise(LOADED)
    )
    flagged_versions = flag_key_exists(
        version_stats,
        "version_name",
        approved_versions.select("version_name"),
        "registered",
    )
    return flagged_versions.select(
        "version_name", status.alias("status"), *version_stats.columns[1:]
    )


def load_versions(
    plan: DataFrame,
    approved_versions: DataFrame,
    model: SalesModel,
    warehouse: Warehouse,
) -> DataFrame:
    """Load valid versions and reject the rest, all-or-nothing per version. Each overwrites only its own rows.

    Versions are validated against ``approved_versions`` and the dimension tables of ``model``.
    Returns each version's validation result with its currently stored row count and net sales.
    """
    with warehouse.log.job("load_plan_versions") as run:
        validation_results = materialise(
            validate_versions(plan, approved_versions, model)
        )
        is_valid = F.col("status") == LOADED
        valid_versions = validation_results.where(is_valid).select("version_name")
        warehouse.fact_plan.replace_partitions(
            lookup_join(plan, valid_versions, "version_name", "left_semi")
        )
        loaded_count, rejected_count = validation_results.agg(
            F.count_if(is_valid), F.count_if(~is_valid)
        ).first()
        run.message = f"{loaded_count} versions loaded, {rejected_count} refused"
    stored_totals = (
        warehouse.fact_plan.read()
        .where(F.col("source_sheet") != SNAPSHOT)
        .groupBy("version_name")
        .agg(
            F.count("*").alias("rows_stored"),
            F.sum("net_sales_eur").alias("stored_net_eur"),
        )
    )
    report = validation_results.join(stored_totals, "version_name", "left").fillna(
        0, ["rows_stored"]
    )
    return report.withColumn("stored_net_eur", coalesce_to_zero("stored_net_eur"))
