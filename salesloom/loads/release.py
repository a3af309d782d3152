"""Insert late-arriving master data and reprocess the quarantined lines that depend on it."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.concurrency import run_concurrently
from salesloom.operators.calendar import join_calendar
from salesloom.operators.constraints import any_null
from salesloom.operators.joins import join_attributes, prefilter_by_batch_keys
from salesloom.quality.cleaning import (
    DUPLICATE_ID,
    FUTURE_DATE,
    NULL_DATE,
    UNKNOWN_CUSTOMER,
    UNKNOWN_SKU,
)
from salesloom.reports.slicing import get_distinct_brands
from salesloom.schemas import (
    BIGINT,
    INT,
    LINE_COLUMNS,
    TEXT,
    Field,
    TableSpec,
    nullable_field,
)
from salesloom.scratch import Stage, materialise, staging
from salesloom.sources.run_log import LOAD_JOB
from salesloom.sources.warehouse import Warehouse

RELEASED = "released"
NOT_STORABLE = "not storable"
ALREADY_STORED = "already stored"

# Audit table of released rows and the run that released them. The original rows stay in quarantine.
RELEASED_LINES = TableSpec(
    "released_lines",
    (
        Field("transaction_id", TEXT),
        nullable_field("source_file", TEXT),
        nullable_field("row_no", BIGINT),
        Field("run_id", INT),
    ),
    key=("transaction_id",),
)


def release_quarantine(
    warehouse: Warehouse,
    products: DataFrame,
    customers: DataFrame,
    last_month: int | None = None,
) -> DataFrame:
    """Add ``products`` and ``customers`` to the master data, revalidate quarantined rows and return their outcomes.

    The additions must have one row per code. A row is rejected if its code already exists or its territory is unknown.
    Released lines are appended to sales even in closed months, and never close a month. For duplicate transaction IDs,
    the line from the earliest loaded file is released. Lines rejected as future-dated are not released until their
    month is at or before ``last_month``. The job is idempotent, so it can safely be rerun or resumed.
    """
    with warehouse.log.job("release_quarantine") as run, staging(
        warehouse.spark
    ) as stage:
        addition_counts = _insert_master_additions(
            warehouse, products, customers, stage
        )
        outcomes = materialise(_revalidate_quarantine(warehouse, last_month))
        outcome_counts = dict(outcomes.groupBy("outcome").count().collect())
        if RELEASED in outcome_counts:
            released = outcomes.where(F.col("outcome") == RELEASED).withColumn(
                "run_id", F.lit(run.run_id)
            )
            # Write the audit record first, because a retry skips lines that are already in fact_sales.
            warehouse.table(RELEASED_LINES).insert_missing(released)
            # Drop source_file so these lines don't affect the reconciliation of the original file loads.
            warehouse.fact_sales.append(released.drop("source_file"))
        run.rows_read, run.rows_loaded = sum(
            outcome_counts.values()
        ), outcome_counts.get(RELEASED, 0)
        run.findings = addition_counts | outcome_counts
        addition_messages = (
            f"{count} {name}" for name, count in addition_counts.items()
        )
        run.message = ", ".join(
            [f"{run.rows_loaded} of {run.rows_read} lines released", *addition_messages]
        )
    return outcomes.drop("row_no")


def _insert_master_additions(
    warehouse: Warehouse, products: DataFrame, customers: DataFrame, stage: Stage
) -> dict[str, int]:
    """Insert the valid additions, parent tables first, and return the inserted and rejected row counts."""
    spark = warehouse.spark
    valid_customers = join_attributes(
        customers, warehouse.territories, "territory_code", how="left_semi"
    )
    new_products, new_customers = run_concurrently(
        spark,
        partial(
            stage, products.join(warehouse.dim_product.read(), "sku_code", "left_anti")
        ),
        partial(
            stage,
            valid_customers.join(warehouse.customers, "customer_code", "left_anti"),
        ),
    )
    warehouse.dim_brand.insert_missing(get_distinct_brands(new_products))
    counts = {}
    for name, table, input_df, new_df in (
        ("products", warehouse.dim_product, products, new_products),
        ("customers", warehouse.dim_customer, customers, new_customers),
    ):
        _, n_input, n_new = run_concurrently(
            spark, partial(table.append, new_df), input_df.count, new_df.count
        )
        counts |= {f"{name} added": n_new, f"{name} refused": n_input - n_new}
    return counts


def _revalidate_quarantine(warehouse: Warehouse, last_month: int | None) -> DataFrame:
    quarantine = warehouse.quarantine.read()
    load_order = (
        warehouse.log.successes(LOAD_JOB)
        .groupBy("source_file")
        .agg(F.max("run_id").alias("turn"))
    )
    df = join_attributes(quarantine, load_order, "source_file", "turn", how="left")
    df = join_attributes(
        df, warehouse.dim_product.read(), "sku_code", "brand_name", how="left"
    )
    df = join_attributes(
        df, warehouse.customers, "customer_code", "territory_code", how="left"
    )
    df = join_calendar(df, warehouse.calendar, "year", how="left")
    is_future_dated = (
        F.col("reason") == FUTURE_DATE
        if last_month is None
        else F.col("month_key") > last_month
    )
    rejection_reason = (
        F.when(F.col("reason") == DUPLICATE_ID, DUPLICATE_ID)
        .when(F.col("brand_name").isNull(), UNKNOWN_SKU)
        .when(F.col("territory_code").isNull(), UNKNOWN_CUSTOMER)
        .when(F.col("invoice_date").isNull(), NULL_DATE)
        .when(is_future_dated, FUTURE_DATE)
        .when(any_null([*LINE_COLUMNS, "year"]), NOT_STORABLE)
    )

    # Avoid key skew: each file has at most one valid line per ID, and each invalid row gets its own synthetic key.
    is_valid = F.col("obstacle").isNull()
    synthetic_key = F.concat_ws(" ", "source_file", "row_no", *LINE_COLUMNS)
    dedup_key = F.when(is_valid, F.col("transaction_id")).otherwise(synthetic_key)
    existing_ids = prefilter_by_batch_keys(
        warehouse.sales, quarantine, "transaction_id"
    ).select("transaction_id", F.lit(True))
    keyed_df = df.withColumn("obstacle", rejection_reason).withColumn(
        "id_key", dedup_key
    )
    dedup_window = Window.partitionBy("id_key").orderBy(
        ~is_valid, "turn", "source_file", "row_no"
    )
    is_duplicate = F.col("is_stored").isNotNull() | (
        F.row_number().over(dedup_window) > 1
    )
    outcome = F.coalesce(
        "obstacle", F.when(is_duplicate, ALREADY_STORED).otherwise(RELEASED)
    )
    classified_df = keyed_df.join(
        existing_ids.toDF("id_key", "is_stored"), "id_key", "left"
    ).withColumn("outcome", outcome)
    released_attributes = (
        F.when(F.col("outcome") == RELEASED, F.col(name)).alias(name)
        for name in ("brand_name", "territory_code")
    )
    return classified_df.select(
        "source_file",
        "row_no",
        *LINE_COLUMNS,
        "reason",
        "outcome",
        *released_attributes,
    )
