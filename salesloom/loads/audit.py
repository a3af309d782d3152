"""Audit reports for the monthly loads, built from the warehouse tables and the run log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.money import (
    net_sales,
    coalesce_to_zero,
    ratio,
    total,
    total_or_zero,
)
from salesloom.loads.gates import HEADER_MISMATCH
from salesloom.operators.calendar import (
    join_calendar,
    is_closed,
    last_closed_month,
    list_months,
)
from salesloom.operators.frames import create_literal_df, sum_by
from salesloom.operators.joins import join_attributes, prefilter_by_batch_keys
from salesloom.quality.cleaning import DUPLICATE_ID, FUTURE_DATE
from salesloom.reports.views import with_net_sales
from salesloom.sources.extracts import Extract
from salesloom.sources.run_log import LOAD_JOB, OK
from salesloom.sources.warehouse import Warehouse


def summarise_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row of control totals, which match between warehouses that ran the same loads."""
    sales = warehouse.sales
    return sales.agg(
        F.count("*").alias("sales_rows"),
        total_or_zero(net_sales()).alias("net_sales_eur"),
    ).select(
        "sales_rows",
        sales.agg(F.count_distinct("transaction_id")).scalar().alias("distinct_ids"),
        "net_sales_eur",
        warehouse.quarantine.read().agg(F.count("*")).scalar().alias("quarantine_rows"),
        last_closed_month(warehouse.calendar).scalar().alias("last_closed_month"),
    )


def reconcile_extracts(warehouse: Warehouse) -> DataFrame:
    """Reconcile each loaded file's row count and net sales against its stored, skipped and quarantined rows.

    Read and skipped totals come from the run log; the rest are aggregated from the tables. A file loaded more
    than once is reconciled against its latest load, including the interrupted attempts leading up to it.
    """
    file_window = Window.partitionBy("source_file").orderBy("run_id")
    latest_loads = (
        warehouse.log.successes(LOAD_JOB)
        .withColumn("load_before", F.lag("run_id", default=0).over(file_window))
        .withColumn("load_after", F.lead("run_id").over(file_window))
        .where(F.col("load_after").isNull())
    )
    totals_by_run = warehouse.sales.groupBy("source_file", "run_id").agg(
        *_count_and_net_aggregates("stored")
    )
    latest_load_totals = totals_by_run.join(
        latest_loads.select("source_file", "load_before"), "source_file"
    ).where("run_id > load_before")
    stored_totals = sum_by(
        latest_load_totals, ["source_file"], ["stored_rows", "stored_net_eur"]
    )
    quarantined_totals = (
        warehouse.quarantine.read()
        .groupBy("source_file")
        .agg(*_count_and_net_aggregates("quarantined"))
    )
    file_totals = (
        latest_loads.join(stored_totals, "source_file", "left")
        .join(quarantined_totals, "source_file", "left")
        .fillna(0, ["stored_rows", "quarantined_rows"])
        .withColumns(
            {
                name: coalesce_to_zero(name)
                for name in ("stored_net_eur", "quarantined_net_eur")
            }
        )
    )
    row_count_diff = F.expr("rows_read - quarantined_rows - rows_present - stored_rows")
    net_sales_diff = F.expr(
        "read_net_eur - quarantined_net_eur - present_net_eur - stored_net_eur"
    )
    return file_totals.select(
        "source_file",
        "read_net_eur",
        "quarantined_net_eur",
        "present_net_eur",
        "stored_rows",
        "stored_net_eur",
        net_sales_diff.alias("difference_eur"),
        ((net_sales_diff == 0) & (row_count_diff == 0)).alias("balanced"),
    )


def get_unresolved_rejects(warehouse: Warehouse) -> DataFrame:
    """Summarise quarantined invoices still missing from the sales table, by source and reason, for follow-up.

    An invoice found in several sources counts once, under the first source by name. Duplicates within a
    source are excluded, as are rows without an ID, which cannot be traced.
    """
    traceable_rejects = (
        warehouse.quarantine.read()
        .where(F.col("reason") != DUPLICATE_ID)
        .dropna(subset=["transaction_id"])
    )
    first_reject = F.min(
        F.struct("source_file", "reason", net_sales().alias("net"))
    ).alias("first")
    invoices = traceable_rejects.groupBy("transaction_id").agg(first_reject)
    missing_invoices = invoices.join(
        prefilter_by_batch_keys(warehouse.sales, traceable_rejects, "transaction_id"),
        "transaction_id",
        "left_anti",
    )
    return missing_invoices.groupBy("first.source_file", "first.reason").agg(
        F.count("*").alias("missing_invoices"),
        total_or_zero("first.net").alias("missing_net_eur"),
    )


def get_month_closings(warehouse: Warehouse) -> DataFrame:
    """Return each calendar month's closed flag, the file whose load closed it, and the last closed month."""
    calendar = warehouse.calendar
    closings = _read_closing_events(warehouse).select(
        "month_key", F.col("source_file").alias("closed_by")
    )
    return (
        calendar.select("month_key", "is_closed")
        .join(closings, "month_key", "left")
        .withColumn("last_closed_month", last_closed_month(calendar).scalar())
    )


def summarise_guarded_loads(
    warehouse: Warehouse, extracts: Sequence[Extract]
) -> DataFrame:
    """Return each logged load's failed check or status, any header mismatch, and the last closed month after it.

    ``rows_future`` counts the file's rows that were quarantined only for having a future date.
    """
    header_mismatches = [
        {"source_file": e.name, "gate": HEADER_MISMATCH, **e.misplaced._asdict()}
        for e in extracts
        if e.misplaced
    ]
    schema = "source_file string, gate string, column_position int, expected_name string, found_name string"
    future_row_counts = (
        warehouse.quarantine.read()
        .where(F.col("reason") == FUTURE_DATE)
        .groupBy("source_file")
        .count()
    )
    initial_last_closed = last_closed_month(
        warehouse.calendar.join(
            _read_closing_events(warehouse), "month_key", "left_anti"
        )
    )
    # The log has one row per file, so it is small enough for an unpartitioned window.
    running_last_closed = F.max(F.array_max("months_closed")).over(
        Window.orderBy("run_id")
    )
    return (
        warehouse.log.read()
        .where(F.col("job") == LOAD_JOB)
        .join(
            create_literal_df(warehouse.spark, header_mismatches, schema),
            ["source_file", "gate"],
            "left",
        )
        .join(future_row_counts, "source_file", "left")
        .select(
            "source_file",
            F.coalesce("gate", "status").alias("status"),
            "column_position",
            "expected_name",
            "found_name",
            "rows_loaded",
            "rows_quarantined",
            F.when(F.col("status") == OK, F.coalesce("count", F.lit(0))).alias(
                "rows_future"
            ),
            F.greatest(initial_last_closed.scalar(), running_last_closed).alias(
                "last_closed_month"
            ),
        )
    )


def compute_closed_month_restatement(warehouse: Warehouse, run_id: int) -> DataFrame:
    """Compute how one load changed each brand's net sales in months that were already closed."""
    later_closings = _read_closing_events(warehouse).where(F.col("run_id") >= run_id)
    previously_closed_months = warehouse.calendar.where(is_closed()).join(
        later_closings, "month_key", "left_anti"
    )
    is_late = F.col("run_id") == run_id
    sales = warehouse.sales
    restated_months = list_months(
        join_calendar(sales.where(is_late), previously_closed_months)
    )

    restated_sales = sales.where(
        F.col("month_key").isin(restated_months) & (F.col("run_id") <= run_id)
    )
    net = F.col("net_sales_eur")
    return (
        join_attributes(
            with_net_sales(restated_sales), warehouse.products, "sku_code", "brand_name"
        )
        .groupBy("month_key", "brand_name")
        .agg(
            F.count_if(is_late).alias("late_lines"),
            total_or_zero(F.when(~is_late, net)).alias("net_before_eur"),
            total(F.when(is_late, net)).alias("late_net_eur"),
            total(net).alias("net_after_eur"),
        )
        .where(F.col("late_lines") > 0)
        .withColumn("change_pct", ratio("late_net_eur", "net_before_eur"))
    )


def _count_and_net_aggregates(prefix: str) -> list[Column]:
    return [
        F.count("*").alias(f"{prefix}_rows"),
        F.sum(net_sales()).alias(f"{prefix}_net_eur"),
    ]


def _read_closing_events(warehouse: Warehouse) -> DataFrame:
    return warehouse.log.read().select(
        "run_id", "source_file", F.explode("months_closed").alias("month_key")
    )
