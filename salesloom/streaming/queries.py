"""Named queries for the streaming jobs. Each replays a full source table and returns the job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.sandbox import clone_warehouse
from salesloom.schemas import LINE_COLUMNS
from salesloom.scratch import new_work_path
from salesloom.sources.dataset import Dataset
from salesloom.streaming.budget import BudgetTracker
from salesloom.streaming.cleaning import QualityCounters, SalesCleaner
from salesloom.streaming.replay import replay_extracts, replay_rows


def stream_inbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines that the inbox stream adds to the stored sales, each with its source file."""
    dataset = Dataset(spark, data_dir)
    warehouse = clone_warehouse(dataset)
    replay_extracts(dataset.extract_files, dataset.extract_lines, warehouse)
    return warehouse.sales.where(F.col("source_file").isNotNull()).select(
        *LINE_COLUMNS, "source_file"
    )


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw sales sheet as a stream and return the outcome of each row."""
    dataset = Dataset(spark, data_dir)
    cleaner = SalesCleaner(spark, new_work_path(spark, "stream"), dataset)
    replay_rows(dataset.raw_sales, cleaner.start, in_order_of="row_no")
    return cleaner.outcomes()


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of returns, dirty codes and unknown codes, computed incrementally from raw rows."""
    dataset = Dataset(spark, data_dir)
    counters = QualityCounters(spark, new_work_path(spark, "stream"), dataset)
    replay_rows(dataset.raw_sales, counters.start)
    return counters.table.read()


def stream_budget_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net sales and budget variance per brand, computed incrementally from invoice lines."""
    dataset = Dataset(spark, data_dir)
    tracker = BudgetTracker(spark, new_work_path(spark, "stream"), dataset)
    replay_rows(dataset.sales, tracker.start)
    return tracker.table.read()
