"""Streaming jobs that clean raw invoice rows and count data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesloom.concurrency import run_concurrently
from salesloom.functions.text import normalise_code
from salesloom.model import SalesModel
from salesloom.operators.frames import create_literal_df, union_by_name
from salesloom.operators.joins import can_broadcast, flag_key_exists
from salesloom.operators.ordering import flag_first_from_markers
from salesloom.quality.cleaning import (
    assign_reject_reasons,
    clean_rows,
    get_valid_codes,
    rejected_rows,
)
from salesloom.quality.profiling import anomaly_count_exprs
from salesloom.schemas import (
    BIGINT,
    DATE,
    INVOICE_LINE,
    TEXT,
    Field,
    TableSpec,
    nullable_field,
)
from salesloom.scratch import staging
from salesloom.sources.dataset import SOURCE_SCHEMAS
from salesloom.sources.tables import Table
from salesloom.streaming import runner

_ROW_FIELDS = (
    Field("batch_id", BIGINT),
    Field("row_no", BIGINT),
    *(nullable_field(f.name, f.type) for f in INVOICE_LINE),
)
STREAMED_SALES = TableSpec("streamed_sales", _ROW_FIELDS, partition_by="batch_id")
STREAMED_QUARANTINE = TableSpec(
    "streamed_quarantine",
    (*_ROW_FIELDS, Field("reason", TEXT)),
    partition_by="batch_id",
)

_COUNTERS = (
    "row_count",
    "return_rows",
    "padded_skus",
    "lower_case_skus",
    "unknown_skus",
    "unknown_customers",
)
QUALITY_COUNTERS = TableSpec(
    "quality_counters",
    (
        nullable_field("invoice_date", DATE),
        *(Field(name, BIGINT) for name in _COUNTERS),
    ),
    key=("invoice_date",),
)


class SalesCleaner:
    """Routes each raw row to the sales or quarantine table under ``root``. Rows must arrive in ``row_no`` order.

    The state store tracks the first row of each transaction ID, so duplicates are detected however late they
    arrive, without rereading earlier output. Each micro-batch writes its own partition in both tables. If
    ``last_month`` is set, rows dated after it are also rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: SalesModel,
        last_month: int | None = None,
    ):
        self.spark = spark
        self.model = model
        self.last_month = last_month
        self.sales = Table(spark, root, STREAMED_SALES)
        self.quarantine = Table(spark, root, STREAMED_QUARANTINE)
        self.checkpoint = f"{root}/checkpoints/{STREAMED_SALES.name}"

    def start(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        raw_df = _read_raw_sales_stream(self.spark, landing_dir)
        markers_df = (
            raw_df.groupBy("transaction_id")
            .agg(F.min("row_no").alias("first_row_no"))
            .drop("transaction_id")
        )
        # The sink receives one DataFrame per micro-batch, so union the rows with the stateful first-row markers.
        with runner.state_on_disk(self.spark):
            return runner.start(
                union_by_name([raw_df, markers_df]),
                self._store,
                self.checkpoint,
                interval,
            )

    def outcomes(self) -> DataFrame:
        """Return every row written so far with its outcome: the reject reason or ``clean``."""
        outcome = F.coalesce("reason", F.lit("clean")).alias("outcome")
        combined_df = union_by_name([self.sales.read(), self.quarantine.read()])
        return combined_df.select(
            "row_no", "transaction_id", "sku_code", "customer_code", outcome
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # The union rebinds the batch to the job's session, as the streaming session's shuffle partition count is fixed.
        rows_and_markers_df = create_literal_df(self.spark, [], batch_df.schema).union(
            batch_df
        )
        with staging(self.spark) as stage:
            flagged_df = flag_first_from_markers(
                rows_and_markers_df, "row_no", "first_row_no"
            )
            if not self._masters_fit():
                # A salted join may first scan for hot keys, so stage the batch to avoid recomputing it.
                flagged_df = stage(flagged_df)
            validated_df = stage(
                assign_reject_reasons(flagged_df, self.model, self.last_month)
            )
            output_df = validated_df.withColumn("batch_id", F.lit(batch_id))
            run_concurrently(
                self.spark,
                lambda: self.sales.replace_partitions(clean_rows(output_df)),
                lambda: self.quarantine.replace_partitions(rejected_rows(output_df)),
            )

    def _masters_fit(self) -> bool:
        """Return whether both valid-code lookups can be broadcast, including the flag column added for the join."""
        lookup_dfs = get_valid_codes(self.model).values()
        return all(
            can_broadcast(codes_df.toDF("code").withColumn("known", F.lit(True)))
            for codes_df in lookup_dfs
        )


class QualityCounters:
    """Maintains a table of row counts and data quality issue counts per invoice date under ``root``."""

    def __init__(self, spark: SparkSession, root: str, model: SalesModel):
        self.spark = spark
        self.model = model
        self.table = Table(spark, root, QUALITY_COUNTERS)
        self.checkpoint = f"{root}/checkpoints/{QUALITY_COUNTERS.name}"

    def start(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        sales_df = _read_raw_sales_stream(self.spark, landing_dir)
        for column, codes_df in get_valid_codes(self.model).items():
            sales_df = flag_key_exists(
                sales_df, normalise_code(column), codes_df, f"known_{column}"
            )
        daily_counts_df = sales_df.groupBy("invoice_date").agg(
            F.count("*").alias("row_count"),
            *anomaly_count_exprs(),
            F.count_if(~F.col("known_sku_code")).alias("unknown_skus"),
            F.count_if(~F.col("known_customer_code")).alias("unknown_customers"),
        )
        return runner.start(
            daily_counts_df, runner.upsert_into(self.table), self.checkpoint, interval
        )


def _read_raw_sales_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    return runner.landing_reader(spark, SOURCE_SCHEMAS["sales_raw"]).parquet(
        landing_dir
    )
