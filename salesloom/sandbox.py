"""Temporary warehouses, workbooks, inboxes and databases.

They let jobs write output without modifying the source tables. Their files are stored in
the shared scratch directory.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from salesloom.loads.history import build_dimension_rows
from salesloom.loads.workbook import Workbook
from salesloom.operators.frames import conform_to_schema
from salesloom.plans.versions import union_plans
from salesloom.reports.slicing import get_distinct_brands
from salesloom.schemas import DIMENSIONS, FACTS, TableSpec
from salesloom.scratch import is_single_process, new_work_path
from salesloom.sources.database import SETTINGS_PREFIX, Database
from salesloom.sources.dataset import Dataset
from salesloom.sources.inbox import Inbox
from salesloom.sources.tables import Table
from salesloom.sources.warehouse import Warehouse


class _ClonedTable(Table):
    """A shallow clone that reads rows from a source DataFrame until they are overwritten."""

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, source_df: DataFrame
    ):
        super().__init__(spark, root, spec)
        self._origin = source_df

    def read(self) -> DataFrame:
        source_df = conform_to_schema(self._origin, self.spec)
        return source_df.union(super().read()) if self.is_written() else source_df

    def replace(self, rows: DataFrame) -> None:
        super().replace(rows)
        self._origin = self._no_rows()

    def replace_partitions(self, rows: DataFrame) -> None:
        super().replace_partitions(rows)
        partition = self._partition_value()
        self._origin = self._origin.where(
            partition.isNull() | ~partition.isin(list(self.partitions()))
        )


class _ClonedWarehouse(Warehouse):
    def __init__(
        self, spark: SparkSession, root: str, sources: Mapping[str, DataFrame]
    ):
        self._clones = {
            spec.name: _ClonedTable(spark, root, spec, sources[spec.name])
            for spec in DIMENSIONS + FACTS
        }
        super().__init__(spark, root)

    def table(self, spec: TableSpec) -> Table:
        return self._clones.get(spec.name) or super().table(spec)


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_path(spark, "warehouse"))


def clone_warehouse(dataset: Dataset) -> Warehouse:
    """Create a warehouse backed by the dataset's unmodified dimensions and facts, without copying data."""
    facts = {
        "fact_sales": dataset.sales,
        "fact_plan": union_plans(dataset),
        "fact_market": dataset.market,
    }
    sources = {
        **build_dimension_rows(dataset),
        "dim_brand": get_distinct_brands(dataset.products),
        **facts,
    }
    return _ClonedWarehouse(
        dataset.spark, new_work_path(dataset.spark, "warehouse"), sources
    )


def new_workbook(spark: SparkSession, sheet: DataFrame | None = None) -> Workbook:
    workbook = Workbook(spark, new_work_path(spark, "workbook"))
    if sheet is not None:
        workbook.sheet.append(sheet)
    return workbook


def new_inbox(dataset: Dataset, files: DataFrame | None = None) -> Inbox:
    """Create an inbox with the dataset's extracts as CSV, limited to ``files`` if given."""
    inbox = Inbox(dataset.spark, new_work_path(dataset.spark, "inbox"))
    inbox.deliver(
        dataset.extract_files if files is None else files, dataset.extract_lines
    )
    return inbox


def new_database(spark: SparkSession) -> Database:
    """Create an in-memory database with Spark's bundled Derby. It is embedded, so only this process can access it."""
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}.url to a database that every executor can reach"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(spark, f"jdbc:derby:memory:sales-{uuid.uuid4().hex};create=true")
