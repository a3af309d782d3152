"""Load jobs exposed as named queries over a directory of source tables.

The source directory is read-only. Each query runs its job against a new warehouse or workbook in the shared
scratch directory, with the received extracts written to a new inbox as CSV, and returns what the job stored.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.concurrency import run_concurrently
from salesloom.loads import (
    actuals,
    audit,
    history,
    migration,
    month_end,
    monthly,
    release,
    report_model,
    workbook,
)
from salesloom.loads.admission import LoadGuards
from salesloom.operators.frames import union_by_name
from salesloom.plans.versions import load_versions, union_plans
from salesloom.quality import profiling, reconciliation
from salesloom.sandbox import (
    clone_warehouse,
    new_database,
    new_inbox,
    new_warehouse,
    new_workbook,
)
from salesloom.schemas import LINE_COLUMNS, LINE_VALUES
from salesloom.scratch import materialise, new_work_path
from salesloom.sources import extracts
from salesloom.sources.archive import Archive
from salesloom.sources.csv_files import CsvSheets
from salesloom.sources.database import Database
from salesloom.sources.dataset import Dataset
from salesloom.sources.inbox import Inbox
from salesloom.sources.run_log import RunLog
from salesloom.sources.warehouse import Warehouse

SEPTEMBER = month_end.MonthEndConfig(
    202609, "erp_sales_202609.csv", old_forecast="FC 2026-Q2", new_forecast="FC 2026-Q3"
)
CURRENT_MONTH = 202611


def build_dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the brand dimension from the products, flagging brands that violate key uniqueness."""
    return history.build_dim_brand(Dataset(spark, data_dir).products)


def load_history_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the workbook's sheets into a new warehouse and return a load report per table."""
    return _run_history_load(Dataset(spark, data_dir))


def load_history_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the historical load from CSV exports of the workbook's sheets."""
    data = Dataset(spark, data_dir)
    return _run_history_load(
        CsvSheets(spark, _export_source_tables(data), data.versions)
    )


def export_source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight sheets as CSV, read them back and return checksums for every column."""
    exports = workbook.read_exports(
        spark, _export_source_tables(Dataset(spark, data_dir))
    )
    return profiling.column_checksums(exports).withColumnRenamed(
        "table_name", "export_name"
    )


def import_extracts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the extracts into the raw sales sheet, all or nothing per file, and return each file's status."""
    data = Dataset(spark, data_dir)
    inbox, book = run_concurrently(
        spark, partial(new_inbox, data), partial(new_workbook, spark, data.raw_sales)
    )
    return workbook.import_strict(inbox.extracts(), book)


def normalise_sku_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the stored sheet's SKU codes and return the changes."""
    return workbook.normalise_sku_codes(
        new_workbook(spark, Dataset(spark, data_dir).raw_sales)
    )


def refresh_enriched_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sorted, enriched sales sheet from the raw rows and return its derived columns."""
    data = Dataset(spark, data_dir)
    book = new_workbook(spark)
    workbook.refresh_enriched(data.raw_sales, data, book)
    return book.enriched.read().drop(*LINE_VALUES)


def check_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each extract's header for the required columns, by name and by position."""
    return extracts.check_headers(Dataset(spark, data_dir).extract_files)


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed invoice lines of every extract that has the required columns."""
    return _read_extract_records(Dataset(spark, data_dir)).select(
        "source_file", *LINE_COLUMNS
    )


def resent_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return re-sent extract lines whose values differ from the stored sales."""
    data = Dataset(spark, data_dir)
    return reconciliation.resent_line_changes(_read_extract_records(data), data.sales)


def archive_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every extract twice to demonstrate idempotency, and return the archive inventory."""
    data = Dataset(spark, data_dir)
    archive = Archive(spark, new_work_path(spark, "archive"))
    for _ in range(2):
        archive.store(data.extract_files, data.extract_lines)
    return archive.inventory()


def load_monthly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load September's extract and return the sales table."""
    inbox, warehouse = _setup_september_load(Dataset(spark, data_dir))
    monthly.load_extract(SEPTEMBER.extract, inbox, warehouse)
    return warehouse.sales.select(*LINE_COLUMNS)


def resume_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt September's load after the sales write, restart it, then rerun it."""
    inbox, warehouse = _setup_september_load(Dataset(spark, data_dir))
    with monthly.prepare_batch(
        inbox.extracts([SEPTEMBER.extract]), warehouse
    ) as interrupted_batch:
        interrupted_batch.append_sales()
    snapshots = []
    for attempt in ("restart", "repeat"):
        monthly.load_extract(SEPTEMBER.extract, inbox, warehouse)
        snapshots.append(
            materialise(
                audit.summarise_warehouse(warehouse).select(
                    F.lit(attempt).alias("attempt"), "*"
                )
            )
        )
    return union_by_name(snapshots)


def closed_month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late-arriving lines in September's extract restate closed months."""
    inbox, warehouse = _setup_september_load(Dataset(spark, data_dir))
    load_result = monthly.load_extract(SEPTEMBER.extract, inbox, warehouse)
    return audit.compute_closed_month_restatement(warehouse, load_result.run_id)


def merge_actuals_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the actuals table, then load and merge September's extract twice to demonstrate idempotency."""
    inbox, warehouse = _setup_september_load(Dataset(spark, data_dir))
    actuals.merge_actuals(warehouse)
    load_results = []
    for _ in range(2):
        load_results.append(monthly.load_extract(SEPTEMBER.extract, inbox, warehouse))
        actuals.merge_actuals(warehouse)
    return actuals.get_cell_changes_since(warehouse, load_results[0].run_id)


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run September's month-end close and return the full-year outlook by brand and region."""
    inbox, warehouse = _setup_september_load(Dataset(spark, data_dir))
    return month_end.close_month(SEPTEMBER, inbox, warehouse, strict=False)


def load_inbox_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extract in order of arrival and return the run log."""
    count_columns = ["rows_read", "rows_loaded", "rows_present", "rows_quarantined"]
    return (
        _load_backlog_warehouse(spark, data_dir)
        .log.read()
        .select("source_file", "run_id", "status", *count_columns)
    )


def load_inbox_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts with strict validation, rejecting lines after the current month, and return each file's status."""
    data = Dataset(spark, data_dir)
    pending_extracts = new_inbox(data).extracts()
    warehouse = clone_warehouse(data)
    monthly.load_extracts(
        pending_extracts, warehouse, LoadGuards(strict=True, last_month=CURRENT_MONTH)
    )
    return audit.summarise_guarded_loads(warehouse, pending_extracts)


def release_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extract, add late-arriving products and customers, and return each quarantined line's outcome."""
    data = Dataset(spark, data_dir)
    return release.release_quarantine(
        _load_backlog_warehouse(spark, data_dir),
        data.product_additions,
        data.customer_additions,
    )


def migrate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a warehouse loaded with the valid plan versions and every extract, and return the target's inventory."""
    data = Dataset(spark, data_dir)
    plan_warehouse = new_warehouse(spark)
    target = new_warehouse(spark)
    load_plans = partial(
        load_versions, union_plans(data), data.versions, data, plan_warehouse
    )
    source, _ = run_concurrently(
        spark, partial(_load_backlog_warehouse, spark, data_dir), load_plans
    )
    source.fact_plan.replace(plan_warehouse.fact_plan.read())
    return migration.migrate(source, target).inventory


def quarantine_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extract and return each quarantined line with its source file and rejection reason."""
    return (
        _load_backlog_warehouse(spark, data_dir)
        .quarantine.read()
        .select("source_file", *LINE_COLUMNS, "reason")
    )


def close_calendar_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extract and return the calendar with the file that closed each month."""
    return audit.get_month_closings(_load_backlog_warehouse(spark, data_dir))


def reconcile_inbox_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extract, then reconcile row counts and amounts for the accepted files."""
    return audit.reconcile_extracts(_load_backlog_warehouse(spark, data_dir))


def unresolved_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extract, then sum the net value of rejected lines that no file has corrected."""
    return audit.get_unresolved_rejects(_load_backlog_warehouse(spark, data_dir))


def replay_archived_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every extract, then replay the archive into a warehouse and summarise its state."""
    data = Dataset(spark, data_dir)
    archive = Archive(spark, new_work_path(spark, "archive"))
    warehouse = clone_warehouse(data)
    archive.store(data.extract_files, data.extract_lines)
    monthly.replay_archive(archive, warehouse)
    return audit.summarise_warehouse(warehouse)


def refresh_report_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reporting model's nine tables and check its eleven relationships."""
    tables = report_model.refresh_report_model(
        spark, Dataset(spark, data_dir), new_work_path(spark, "report-model")
    )
    return report_model.check_relationships(tables)


def _setup_september_load(data: Dataset) -> tuple[Inbox, Warehouse]:
    september_files = data.extract_files.where(
        F.col("source_file") == SEPTEMBER.extract
    )
    return new_inbox(data, september_files), clone_warehouse(data)


def _load_backlog_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    data = Dataset(spark, data_dir)
    warehouse = clone_warehouse(data)
    monthly.load_backlog(new_inbox(data), warehouse)
    return warehouse


def _read_extract_records(data: Dataset) -> DataFrame:
    return extracts.read_records(data.spark, new_inbox(data).extracts())


def _run_history_load(sheets: Dataset) -> DataFrame:
    warehouse = new_warehouse(sheets.spark)
    return history.build_load_report(warehouse, history.load_history(sheets, warehouse))


def _export_source_tables(data: Dataset) -> str:
    export_dir = new_work_path(data.spark, "exports")
    workbook.export_sheets(data, export_dir, RunLog(data.spark, export_dir))
    return export_dir
