"""One-off load of the workbook's historical data into a new warehouse."""

import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.concurrency import run_concurrently
from salesloom.functions.money import net_sales, total
from salesloom.model import SalesModel
from salesloom.operators.calendar import list_months
from salesloom.operators.constraints import LENGTH, any_null, count_violations
from salesloom.operators.frames import create_literal_df, union_by_name
from salesloom.operators.joins import join_attributes
from salesloom.plans.versions import union_plans
from salesloom.quality.cleaning import clean_rows, validate_sales, write_quarantine
from salesloom.reports.views import publish_views
from salesloom.schemas import (
    DIMENSIONS,
    FACTS,
    LINE_COLUMNS,
    QUARANTINE_SALES,
    TableSpec,
)
from salesloom.scratch import staged_apart, staging
from salesloom.sources.dataset import Dataset
from salesloom.sources.run_log import FAIL, OK
from salesloom.sources.warehouse import Warehouse

SKIPPED = "SKIPPED"
# Source name for the sales sheet's rejected rows in the quarantine table.
SALES_SHEET = "sales_raw"
LOAD_ORDER = (*DIMENSIONS, *FACTS, QUARANTINE_SALES)

_logger = logging.getLogger(__name__)


def build_dim_brand(products: DataFrame) -> DataFrame:
    """Count SKUs per brand and therapeutic area, flagging brands in multiple areas as key conflicts."""
    brand_areas = products.groupBy("brand_name", "therapeutic_area").agg(
        F.count("*").alias("sku_count")
    )
    conflicts = brand_areas.groupBy("brand_name").agg(
        (F.count("*") > 1).alias("key_conflict")
    )
    return brand_areas.join(conflicts, "brand_name")


def build_dimension_rows(model: SalesModel) -> dict[str, DataFrame]:
    """Return the source rows for each dimension table, moving therapeutic area from product to brand."""
    return {
        "dim_version": model.versions,
        "dim_calendar": model.calendar,
        "dim_brand": model.products.select("brand_name", "therapeutic_area").distinct(),
        "dim_product": model.products.drop("therapeutic_area"),
        "dim_territory": model.territories,
        "dim_customer": model.customers,
    }


def load_history(
    dataset: Dataset, warehouse: Warehouse, last_month: int | None = None
) -> dict[str, str]:
    """Clean the sales sheet, load dimensions and facts with ``load_tables``, then quarantine the rejected rows.

    If ``last_month`` is set, rows dated after it are also quarantined.
    """
    with staging(warehouse.spark) as stage:
        validated_df = validate_sales(
            dataset.raw_sales, dataset, last_month=last_month, stage=stage
        )
        is_rejected = F.col("reason").isNotNull()
        flags = {
            "rejected": is_rejected,
            "suspect": ~is_rejected & _is_invalid_sale(dataset.calendar),
        }
        with staged_apart(validated_df.withColumns(flags), *flags) as staged_df:
            cleaned_df = clean_rows(staged_df.where("NOT rejected"))
            statuses = load_tables(
                dataset,
                warehouse,
                cleaned_sales=cleaned_df,
                suspect_sales=cleaned_df.where("suspect"),
            )
            if FAIL in statuses.values():
                return {**statuses, QUARANTINE_SALES.name: SKIPPED}
            quarantine_sheet_rows(staged_df.where("rejected"), warehouse)
    warehouse.quarantine.publish()
    return {**statuses, QUARANTINE_SALES.name: OK}


def load_tables(
    source: SalesModel,
    warehouse: Warehouse,
    cleaned_sales: DataFrame | None = None,
    suspect_sales: DataFrame | None = None,
) -> dict[str, str]:
    """Create the warehouse, load dimensions and then facts, publish the views, and return each table's status.

    ``cleaned_sales`` overrides the source's sales and must have unique IDs. Unregistered plan versions are
    excluded. The first table to violate a key, foreign key or not-null constraint fails; it and all later
    tables are left unchanged. Only rows with new keys are inserted, so the load is idempotent and resumable.

    ``suspect_sales``, if given, must contain every cleaned sale that violates a constraint. Only those rows are
    validated, which avoids scanning the rest.
    """
    spark = warehouse.spark
    source_dfs = {
        **build_dimension_rows(source),
        "fact_sales": (source.sales if cleaned_sales is None else cleaned_sales).select(
            *LINE_COLUMNS
        ),
        "fact_plan": join_attributes(
            union_plans(source), source.versions, "version_name", how="left_semi"
        ),
        "fact_market": source.market,
    }
    warehouse.create()
    with staging(spark) as stage:
        # Stage the brands: deriving them shuffles the products, and three checks and a write reuse them.
        source_dfs["dim_brand"] = stage(source_dfs["dim_brand"])
        dfs_to_validate = (
            source_dfs
            if suspect_sales is None
            else {**source_dfs, "fact_sales": suspect_sales.select(*LINE_COLUMNS)}
        )
        statuses = _validate_in_dependency_order(
            spark,
            dfs_to_validate,
            unique=() if cleaned_sales is None else ["fact_sales"],
        )
        for specs in (DIMENSIONS, FACTS):
            valid_tables = [
                warehouse.table(spec) for spec in specs if statuses[spec.name] == OK
            ]
            run_concurrently(
                spark,
                *(
                    partial(table.insert_missing, source_dfs[table.spec.name])
                    for table in valid_tables
                )
            )
    register_tables_and_views(warehouse)
    return statuses


def register_tables_and_views(warehouse: Warehouse) -> None:
    """Register the eleven tables and two views for use with ``spark.sql``."""
    publish_tasks = (table.publish for table in warehouse.tables.values())
    run_concurrently(warehouse.spark, partial(publish_views, warehouse), *publish_tasks)


def store_screened_sales(
    raw_df: DataFrame, model: SalesModel, warehouse: Warehouse
) -> None:
    """Clean a sales sheet and write it to an empty warehouse's sales and quarantine tables without further checks.

    Used as a trial run before a migration: the result can be reconciled and checked even if the real load would fail.
    """
    with staging(warehouse.spark) as stage:
        validated_df = stage(validate_sales(raw_df, model))
        run_concurrently(
            warehouse.spark,
            partial(warehouse.fact_sales.append, clean_rows(validated_df)),
            partial(quarantine_sheet_rows, validated_df, warehouse),
        )


def quarantine_sheet_rows(validated_df: DataFrame, warehouse: Warehouse) -> None:
    write_quarantine(
        validated_df.withColumn("source_file", F.lit(SALES_SHEET)),
        [SALES_SHEET],
        warehouse.quarantine,
    )


def row_value_eur(spec: TableSpec) -> Column:
    """Return the expression for a row's EUR amount, or null if the table has no monetary value."""
    amount_by_table = {
        "fact_sales": net_sales(),
        "fact_plan": F.col("net_sales_eur"),
        "fact_market": F.col("market_value_eur"),
        "quarantine_sales": net_sales(),
    }
    return amount_by_table.get(spec.name, F.lit(None))


def build_load_report(warehouse: Warehouse, statuses: Mapping[str, str]) -> DataFrame:
    """Return each table's load status, current row count and EUR total."""
    table_entries = [
        {"table_name": spec.name, "load_order": order, "status": statuses[spec.name]}
        for order, spec in enumerate(LOAD_ORDER, start=1)
    ]
    # Add an uncounted placeholder row per table so that empty tables still appear in the report.
    dfs = [
        create_literal_df(
            warehouse.spark,
            table_entries,
            "table_name string, load_order int, status string",
        )
    ]
    for spec, entry in zip(LOAD_ORDER, table_entries):
        label_columns = (
            F.lit(value).alias(name)
            for name, value in {**entry, "stored": True}.items()
        )
        dfs.append(
            warehouse.read(spec).select(
                *label_columns, row_value_eur(spec).alias("value")
            )
        )
    by_table = union_by_name(dfs).groupBy(*table_entries[0])
    return by_table.agg(
        F.count("stored").alias("row_count"), total("value").alias("value_eur")
    )


def _is_invalid_sale(calendar: DataFrame) -> Column:
    """Return whether a cleaned row violates a ``fact_sales`` constraint. Cleaning already checked ID, SKU and customer."""
    return any_null(LINE_COLUMNS) | ~F.col("month_key").isin(list_months(calendar))


def _validate_in_dependency_order(
    spark: SparkSession, source_dfs: Mapping[str, DataFrame], unique: Collection[str]
) -> dict[str, str]:
    """Check each table's constraints and return its status, marking tables after the first failure as skipped.

    Parent tables are written first, so foreign keys can be checked against the parents' source rows.
    """

    def get_violation_counts(spec: TableSpec) -> dict[str, int]:
        violations = count_violations(
            source_dfs[spec.name], spec, source_dfs, check_key=spec.name not in unique
        ).collect()
        # Parquet strings have no length limit, so length violations do not fail the load.
        return {
            v.rule_name: v.violating_rows
            for v in violations
            if v.violating_rows and v.rule_name != LENGTH
        }

    specs = (*DIMENSIONS, *FACTS)
    results = run_concurrently(
        spark, *(partial(get_violation_counts, spec) for spec in specs)
    )
    statuses = dict.fromkeys((spec.name for spec in specs), SKIPPED)
    for spec, violation_counts in zip(specs, results):
        if violation_counts:
            _logger.warning(
                "%s is refused; violating rows per rule: %s",
                spec.name,
                violation_counts,
            )
            return {**statuses, spec.name: FAIL}
        statuses[spec.name] = OK
    return statuses
