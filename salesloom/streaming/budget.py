"""Incrementally update monthly sales and budget variance per brand as invoice lines are posted."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesloom.functions.money import relative_change
from salesloom.model import SalesModel
from salesloom.operators.calendar import join_calendar
from salesloom.operators.joins import join_attributes
from salesloom.reports.measures import BUDGET, NET_SALES, evaluate
from salesloom.reports.views import aggregate_by_brand_month
from salesloom.schemas import (
    BIGINT,
    DOUBLE,
    TEXT,
    TOTAL,
    Field,
    TableSpec,
    nullable_field,
)
from salesloom.scratch import materialise
from salesloom.sources.dataset import SOURCE_SCHEMAS
from salesloom.sources.tables import Table
from salesloom.streaming import runner

BUDGET_TRACKING = TableSpec(
    "budget_tracking",
    (
        Field("brand_name", TEXT),
        Field("month_key", BIGINT),
        Field("line_count", BIGINT),
        Field("units", BIGINT),
        Field(NET_SALES, TOTAL),
        nullable_field(BUDGET, TOTAL),
        nullable_field("var_vs_budget_pct", DOUBLE),
    ),
    key=("brand_name", "month_key"),
)


class BudgetTracker:
    """Maintains the budget tracking table under ``root``. State holds one running total per brand and month.

    The master tables and budget are static, so the budget is aggregated once and reused across micro-batches.
    """

    def __init__(self, spark: SparkSession, root: str, model: SalesModel):
        self.spark = spark
        self.model = model
        self.table = Table(spark, root, BUDGET_TRACKING)
        self.checkpoint = f"{root}/checkpoints/{BUDGET_TRACKING.name}"

    def start(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        model = self.model
        sales_df = runner.landing_reader(
            self.spark, SOURCE_SCHEMAS["stored_sales"]
        ).parquet(landing_dir)
        sales_df = join_attributes(
            sales_df, model.customers, "customer_code", "territory_code"
        )
        sales_df = join_calendar(
            join_attributes(sales_df, model.territories, "territory_code"),
            model.calendar,
        )
        batch_handler = runner.upsert_into(self.table, self._against_budget)
        return runner.start(
            aggregate_by_brand_month(sales_df, model.products),
            batch_handler,
            self.checkpoint,
            interval,
        )

    def _against_budget(self, totals_df: DataFrame) -> DataFrame:
        joined_df = totals_df.join(self._budget, list(BUDGET_TRACKING.key), "left")
        return joined_df.withColumn(
            "var_vs_budget_pct", relative_change(NET_SALES, BUDGET)
        )

    @cached_property
    def _budget(self) -> DataFrame:
        return materialise(evaluate(self.model, [BUDGET], BUDGET_TRACKING.key))
