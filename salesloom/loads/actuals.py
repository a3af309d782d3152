"""A materialised table of actuals at plan grain, maintained by incremental merges instead of full rebuilds."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.operators.calendar import list_months
from salesloom.operators.frames import union_by_name
from salesloom.reports.views import actuals_at_plan_grain
from salesloom.schemas import BIGINT, INT, PLAN_CELL, TEXT, TOTAL, Field, TableSpec
from salesloom.scratch import staging
from salesloom.sources.warehouse import Warehouse

JOB = "merge_actuals"
_MEASURE_COLUMNS = ("line_count", "units", "net_sales_eur")

# ``first_run_id`` and ``last_run_id`` give the range of loads aggregated into each cell.
PLAN_ACTUALS = TableSpec(
    "plan_actuals",
    (
        Field("month_key", BIGINT),
        Field("sku_code", TEXT),
        Field("territory_code", TEXT),
        Field("line_count", BIGINT),
        Field("units", BIGINT),
        Field("net_sales_eur", TOTAL),
        Field("first_run_id", INT),
        Field("last_run_id", INT),
    ),
    key=PLAN_CELL,
    partition_by="month_key",
    sort_by=("sku_code",),
    rebalance=True,
)


def merge_actuals(warehouse: Warehouse) -> None:
    """Merge in the sales lines loaded since the last merge. The first merge builds the table.

    Only month partitions with new lines are rewritten. An interrupted merge is safe to retry: a load is never
    applied to the same cell twice, and a partition lost during the rewrite is recomputed from the sales lines.
    """
    table = warehouse.table(PLAN_ACTUALS)
    last_merge_run_id = warehouse.log.successes(JOB).agg(F.max("run_id")).first()[0]
    with warehouse.log.job(JOB) as run, staging(warehouse.spark) as stage:
        sales = warehouse.sales.where(F.col("run_id") < run.run_id)
        aggregate_by_load = partial(
            actuals_at_plan_grain, customers=warehouse.customers, also_by=["run_id"]
        )
        if last_merge_run_id is None:
            table.replace(_aggregate_cells(aggregate_by_load(sales)))
            run.message = "built"
            return

        is_new = F.col("run_id") >= last_merge_run_id
        increments = stage(aggregate_by_load(sales.where(is_new)))
        months = list_months(increments)
        run.message = f"{len(months)} months rewritten"
        if not months:
            return
        existing_cells = table.read().where(F.col("month_key").isin(months))
        with_last_run = increments.join(
            existing_cells.select(*PLAN_CELL, "last_run_id"), list(PLAN_CELL), "left"
        )
        unmerged = with_last_run.where(
            F.col("run_id") > F.coalesce("last_run_id", F.lit(-1))
        )
        in_missing_partition = F.col("month_key").isin(
            sorted(set(months) - set(list_months(existing_cells)))
        )
        table.replace_partitions(
            _aggregate_cells(
                union_by_name(
                    [
                        unmerged,
                        aggregate_by_load(sales.where(in_missing_partition & ~is_new)),
                    ]
                ),
                existing_cells,
            )
        )


def get_cell_changes_since(warehouse: Warehouse, run_id: int) -> DataFrame:
    """Return every stored cell, marked as inserted, updated or unchanged by the loads from ``run_id`` onwards."""
    action = (
        F.when(F.col("first_run_id") >= run_id, "inserted")
        .when(F.col("last_run_id") >= run_id, "updated")
        .otherwise("unchanged")
    )
    return (
        warehouse.table(PLAN_ACTUALS)
        .read()
        .select(*PLAN_CELL, *_MEASURE_COLUMNS, action.alias("merge_action"))
    )


def _aggregate_cells(increments: DataFrame, *existing_cells: DataFrame) -> DataFrame:
    with_run_range = increments.withColumns(
        {"first_run_id": F.col("run_id"), "last_run_id": F.col("run_id")}
    )
    return (
        union_by_name([with_run_range, *existing_cells])
        .groupBy(*PLAN_CELL)
        .agg(
            *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS),
            F.min("first_run_id").alias("first_run_id"),
            F.max("last_run_id").alias("last_run_id"),
        )
    )
