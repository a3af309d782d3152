"""File exchange with the planning tool: export actuals and hierarchies, and import plan versions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.concurrency import run_concurrently
from salesloom.functions.money import total
from salesloom.model import SalesModel
from salesloom.operators.calendar import join_calendar, is_closed
from salesloom.operators.frames import union_by_name
from salesloom.operators.joins import join_attributes
from salesloom.plans.versions import BUDGET_TYPE, LOADED, load_versions
from salesloom.reports.views import ACTUAL, actuals_at_plan_grain
from salesloom.schemas import (
    BUDGET_SHEET,
    DIM_VERSION,
    FACT_PLAN,
    FORECAST_SHEET,
    PLAN_COLUMNS,
)
from salesloom.scratch import materialise
from salesloom.sources.csv_files import read_csv, write_csv
from salesloom.sources.warehouse import Warehouse

# The two files returned by the planning tool: version metadata, and the plan rows for all versions.
VERSIONS_FILE = "versions"
PLANS_FILE = "plans"


def export_actuals(model: SalesModel, folder: str) -> DataFrame:
    """Write closed-month actuals at plan grain to CSV and return the data read back from the export."""
    closed_sales = join_calendar(
        model.sales, model.calendar.where(is_closed()), how="left_semi"
    )
    return _export_csv(
        actuals_at_plan_grain(closed_sales, model.customers).drop("line_count"),
        f"{folder}/actuals",
    )


def export_to_planning(
    spark: SparkSession, model: SalesModel, folder: str
) -> dict[str, DataFrame]:
    """Export the actuals and the three planning hierarchies, and return the exported DataFrames by name."""
    hierarchies = {
        "products": model.products.select(
            "therapeutic_area", "brand_name", "sku_code", "sku_name", "status"
        ),
        "territories": model.territories.select(
            "country", "region", "territory_code", "territory_name"
        ),
        "calendar": model.calendar.select(
            "year", "quarter", "month_key", "month_name", "is_closed"
        ),
    }
    export_tasks = {
        name: partial(_export_csv, df, f"{folder}/{name}")
        for name, df in hierarchies.items()
    }
    export_tasks["actuals"] = partial(export_actuals, model, folder)
    return dict(zip(export_tasks, run_concurrently(spark, *export_tasks.values())))


def import_from_planning(
    folder: str, model: SalesModel, warehouse: Warehouse
) -> DataFrame:
    """Read the planning tool's two CSV files from ``folder`` and load them with ``load_returned_versions``."""
    returned_versions = read_csv(
        warehouse.spark, f"{folder}/{VERSIONS_FILE}", DIM_VERSION.schema
    )
    rows = read_csv(
        warehouse.spark, f"{folder}/{PLANS_FILE}", FACT_PLAN.schema[: len(PLAN_COLUMNS)]
    )
    return load_returned_versions(returned_versions, rows, model, warehouse)


def load_returned_versions(
    returned_versions: DataFrame,
    rows: DataFrame,
    model: SalesModel,
    warehouse: Warehouse,
) -> DataFrame:
    """Load and register the planning tool's valid versions, and return the load result for each version with rows.

    Budgets, forecasts and what-if scenarios are treated alike. A version is approved if its metadata is complete
    and has no conflicting entries. The tool's own copy of the actuals is always rejected, as is any name that
    differs only in case from another returned or registered name, because reports would count both.
    """
    returned_versions = returned_versions.distinct()
    other_registered_names = model.versions.select("version_name").join(
        returned_versions, "version_name", "left_anti"
    )
    name_groups = (
        returned_versions.select("version_name")
        .union(other_registered_names)
        .groupBy(F.upper("version_name"))
    )
    unambiguous_names = name_groups.agg(
        F.when(F.count("*") == 1, F.min("version_name")).alias("version_name")
    )
    is_plan = (F.col("version_type") != ACTUAL) & (
        F.upper("version_name") != ACTUAL.upper()
    )
    complete_versions = returned_versions.where(is_plan).dropna(subset=["plan_year"])
    approved_versions = materialise(
        complete_versions.join(unambiguous_names, "version_name", "left_semi")
    )

    source_sheet = F.when(F.col("version_type") == BUDGET_TYPE, BUDGET_SHEET).otherwise(
        FORECAST_SHEET
    )
    plan = join_attributes(
        rows, approved_versions, "version_name", "version_type", how="left"
    ).withColumn("source_sheet", source_sheet)
    load_results = load_versions(plan, approved_versions, model, warehouse)
    loaded_versions = load_results.where(F.col("status") == LOADED)
    warehouse.dim_version.upsert(
        approved_versions.join(loaded_versions, "version_name", "left_semi")
    )
    return load_results.join(
        approved_versions.select("version_name", "version_type"), "version_name", "left"
    )


def exchange_report(
    exports: Mapping[str, DataFrame], load_results: DataFrame
) -> DataFrame:
    """Report row counts and net sales transferred, with one row per exported file and per received version."""

    def summarise_export(name: str, rows: DataFrame) -> DataFrame:
        is_fact = "net_sales_eur" in rows.columns
        return rows.agg(
            F.lit("sent").alias("direction"),
            F.lit(name).alias("item"),
            F.lit("Actual" if is_fact else "Hierarchy").alias("item_type"),
            F.lit("exported").alias("status"),
            F.count("*").alias("rows_offered"),
            F.count("*").alias("rows_stored"),
            total(F.col("net_sales_eur") if is_fact else F.lit(None)).alias(
                "net_sales_eur"
            ),
        )

    import_summary = load_results.select(
        F.lit("received"),
        "version_name",
        "version_type",
        "status",
        "rows_offered",
        "rows_stored",
        "stored_net_eur",
    )
    return union_by_name(
        summarise_export(name, rows) for name, rows in exports.items()
    ).union(import_summary)


def _export_csv(rows: DataFrame, path: str) -> DataFrame:
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)
