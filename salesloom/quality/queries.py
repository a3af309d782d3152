"""Named profiling, cleaning and data quality queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from salesloom.loads import history
from salesloom.operators.constraints import count_violations
from salesloom.operators.frames import union_by_name
from salesloom.plans.versions import union_plans
from salesloom.quality import checks, cleaning, profiling, reconciliation
from salesloom.sandbox import new_warehouse
from salesloom.schemas import FACTS, LINE_COLUMNS, LINE_NUMBERS
from salesloom.sources.dataset import SHEET_EXPORTS, Dataset
from salesloom.sources.warehouse import Warehouse

RAW_SHEETS = ("sales_raw", "budget_sheet", "forecast_sheet", "market_sheet")


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the eight source sheets."""
    dataset = Dataset(spark, data_dir)
    return profiling.table_inventory(
        {name: dataset.inspect(name) for name in SHEET_EXPORTS}
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of every column in the raw sheets."""
    dataset = Dataset(spark, data_dir)
    return profiling.profile_nulls({name: dataset.inspect(name) for name in RAW_SHEETS})


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for the sales sheet's units and amounts."""
    return profiling.profile_numeric(Dataset(spark, data_dir).raw_sales, LINE_NUMBERS)


def profile_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quartiles for the sales sheet's units and amounts."""
    return profiling.profile_numeric_by_month(
        Dataset(spark, data_dir).raw_sales, LINE_NUMBERS
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for the sales sheet's ids and codes."""
    columns = ["transaction_id", *cleaning.CODE_COLUMNS]
    return profiling.profile_distinct(Dataset(spark, data_dir).raw_sales, columns)


def profile_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction ids, distinguishing exact duplicates from conflicting records."""
    return profiling.profile_duplicate_ids(Dataset(spark, data_dir).raw_sales)


def profile_code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lengths of raw SKU and customer codes; a rare length suggests padding or extra characters."""
    return profiling.profile_code_lengths(
        Dataset(spark, data_dir).raw_sales, cleaning.CODE_COLUMNS
    )


def profile_orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw codes missing from their master table, flagging those that match after normalisation."""
    dataset = Dataset(spark, data_dir)
    return profiling.profile_orphan_codes(dataset.raw_sales, dataset)


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales sheet's coverage month by month: gaps, open months and dates outside the calendar."""
    dataset = Dataset(spark, data_dir)
    return profiling.profile_dates(dataset.raw_sales, dataset.calendar)


def profile_history_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the data quality issues in the sales sheet."""
    dataset = Dataset(spark, data_dir)
    return profiling.profile_sales_sheet(dataset.raw_sales, dataset)


def clean_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales sheet's valid rows, with normalised codes and a month key."""
    return cleaning.clean_rows(_validate_sales_sheet(spark, data_dir)).select(
        "row_no", *LINE_COLUMNS
    )


def quarantine_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the sales sheet's rejected rows with their reasons, and return the quarantine table."""
    warehouse = new_warehouse(spark)
    history.quarantine_sheet_rows(_validate_sales_sheet(spark, data_dir), warehouse)
    return warehouse.quarantine.read().select("row_no", *LINE_COLUMNS, "reason")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and net sales of the sales sheet's rejected rows by reason and month."""
    return reconciliation.summarise_rejects(_validate_sales_sheet(spark, data_dir))


def sheet_to_warehouse_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each brand's net sales in the spreadsheet with its net sales after cleaning."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.sheet_to_warehouse_bridge(dataset.raw_sales, dataset)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the three raw fact sheets that would violate the warehouse's constraints in a SQL database."""
    dataset = Dataset(spark, data_dir)
    dimensions = history.build_dimension_rows(dataset)
    fact_dfs = (
        cleaning.add_month_key(dataset.raw_sales),
        union_plans(dataset),
        dataset.market,
    )
    return union_by_name(
        count_violations(df, spec, dimensions, loose_text=True)
        for df, spec in zip(fact_dfs, FACTS)
    )


def validate_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on the raw sales sheet and log the verdict."""
    dataset = Dataset(spark, data_dir)
    results_df = checks.check_sales(cleaning.add_month_key(dataset.raw_sales), dataset)
    return checks.log_check_results(
        results_df, new_warehouse(spark).log, "validate_raw_sales"
    )


def warehouse_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the sales sheet, then run the eleven checks on the warehouse tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_sandbox_warehouse(dataset)
    return checks.check_sales(
        warehouse.sales, dataset, warehouse.quarantine.read()
    ).drop("failed_checks")


def reconcile_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the sales sheet, then reconcile row counts, units and net sales against the source."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_sandbox_warehouse(dataset)
    return reconciliation.reconcile_load(
        dataset.raw_sales, warehouse.quarantine.read(), warehouse.sales
    )


def _validate_sales_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return cleaning.validate_sales(dataset.raw_sales, dataset)


def _load_sandbox_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = new_warehouse(dataset.spark)
    history.store_screened_sales(dataset.raw_sales, dataset, warehouse)
    return warehouse
