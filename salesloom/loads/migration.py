"""Migrate a live warehouse to a new location. No rows are cleaned or rejected; IDs and timestamps are preserved."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from salesloom import storage
from salesloom.concurrency import run_concurrently
from salesloom.errors import InputRejectedError
from salesloom.functions.money import total_or_zero
from salesloom.loads.history import register_tables_and_views, row_value_eur
from salesloom.operators.frames import union_by_name
from salesloom.schemas import DIMENSIONS, FACTS, QUARANTINE_SALES, TableSpec
from salesloom.scratch import materialise
from salesloom.sources.archive import RAW_EXTRACTS
from salesloom.sources.database import DatabaseModel
from salesloom.sources.run_log import ETL_LOG, FAIL, OK
from salesloom.sources.tables import Table
from salesloom.sources.warehouse import Warehouse

# Row count and EUR total of an empty table.
_EMPTY_METRICS = (0, 0)


class MigrationResult(dict[str, str]):
    """Migration status by table name, plus the target ``inventory`` used to determine the statuses."""

    def __init__(self, statuses: dict[str, str], inventory: DataFrame):
        super().__init__(statuses)
        self.inventory = inventory


class _ObservedSource(NamedTuple):
    """A table's source rows and the metrics observed while copying them."""

    spec: TableSpec
    rows: DataFrame
    seen: Observation | None


def migrate(old: Warehouse | DatabaseModel, new: Warehouse) -> MigrationResult:
    """Copy all eleven tables, plus the archive if the source is a ``Warehouse``, and publish the views.

    Returns each table's status: whether its row count and EUR total match the source exactly. Every table is
    fully overwritten, so a migration can be rerun or resumed until the new warehouse has run a job of its own.
    Its run IDs continue from the copied ones.

    File-based source tables are counted during the copy, and the target is read back once to build its inventory.
    """
    spark = new.spark
    if isinstance(old, Warehouse) and storage.qualify_path(
        spark, old.root
    ) == storage.qualify_path(spark, new.root):
        raise InputRejectedError("the old and the new warehouse are the same")
    if (
        not new.log.read()
        .join(old.read(ETL_LOG), ["run_id", "run_at"], "left_anti")
        .isEmpty()
    ):
        raise InputRejectedError(f"the warehouse at {new.root} has run jobs of its own")

    tables = list(new.tables.values())
    if isinstance(old, Warehouse) and old.archive.table.is_written():
        tables.append(new.archive.table)
    sources = run_concurrently(
        spark, *(partial(_copy_table, old, table) for table in tables)
    )

    inventory_df = materialise(inventory(new))
    table_totals = inventory_df.groupBy("table_name").agg(
        F.sum("row_count"), total_or_zero("value_eur")
    )
    target_metrics = dict.fromkeys(new.tables, _EMPTY_METRICS) | {
        name: (row_count, value) for name, row_count, value in table_totals.collect()
    }
    if new.archive.table in tables:
        target_metrics[RAW_EXTRACTS.name] = tuple(
            new.read(RAW_EXTRACTS).agg(*_build_table_metrics(RAW_EXTRACTS)).first()
        )
    statuses = run_concurrently(
        spark,
        *(
            partial(_verify_copy, source, target_metrics[source.spec.name])
            for source in sources
        ),
    )
    register_tables_and_views(new)
    return MigrationResult(
        {table.spec.name: status for table, status in zip(tables, statuses)},
        inventory_df,
    )


def inventory(warehouse: Warehouse) -> DataFrame:
    """Return row counts and any EUR totals per dimension, per fact and month, per quarantine source and per logged run."""

    def count_rows(spec: TableSpec, keys: list[str], *aggregates: Column) -> DataFrame:
        counts_df = (
            warehouse.read(spec)
            .groupBy(*keys)
            .agg(F.count("*").alias("row_count"), *aggregates)
        )
        return counts_df.withColumn("table_name", F.lit(spec.name))

    def count_and_sum(spec: TableSpec, key: str) -> DataFrame:
        return count_rows(
            spec, [key], total_or_zero(row_value_eur(spec)).alias("value_eur")
        )

    summaries = [count_rows(spec, []) for spec in DIMENSIONS] + [
        count_and_sum(spec, "month_key") for spec in FACTS
    ]
    summaries += [
        count_and_sum(QUARANTINE_SALES, "source_file"),
        count_rows(ETL_LOG, ["source_file", "run_id", "status"]),
    ]
    return union_by_name(summaries).select(
        "table_name",
        "month_key",
        "source_file",
        "row_count",
        "value_eur",
        "run_id",
        "status",
    )


def _copy_table(old: Warehouse | DatabaseModel, table: Table) -> _ObservedSource:
    source_df = old.read(table.spec)
    # Unlike a list of files, a database can change during the copy, so it is counted afterwards.
    observation = Observation() if isinstance(old, Warehouse) else None
    table.replace(
        source_df.observe(observation, *_build_table_metrics(table.spec))
        if observation
        else source_df
    )
    return _ObservedSource(table.spec, source_df, observation)


def _verify_copy(source: _ObservedSource, target_metrics: tuple) -> str:
    """Compare source and target metrics, rescanning the source if the observation cannot confirm a match.

    Spark may report no observed metrics for an empty table and can double-count a recomputed task.
    """
    if (
        source.seen
        and target_metrics != _EMPTY_METRICS
        and tuple(source.seen.get.values()) == target_metrics
    ):
        return OK
    return (
        OK
        if source.rows.agg(*_build_table_metrics(source.spec)).first() == target_metrics
        else FAIL
    )


def _build_table_metrics(spec: TableSpec) -> tuple[Column, Column]:
    return F.count("*").alias("row_count"), total_or_zero(row_value_eur(spec)).alias(
        "value_eur"
    )
