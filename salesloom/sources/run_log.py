"""An append-only log of all job runs, including failures."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from salesloom.operators.frames import create_literal_df
from salesloom.schemas import (
    BIGINT,
    INT,
    TEXT,
    TIMESTAMP,
    TOTAL,
    Field,
    TableSpec,
    nullable_field,
)
from salesloom.sources.tables import Table

OK = "OK"
FAIL = "FAIL"
MAX_MESSAGE_LENGTH = 255
LOAD_JOB = "load_extract"

ETL_LOG = TableSpec(
    "etl_log",
    (
        Field("run_id", INT),
        Field("run_at", TIMESTAMP),
        Field("run_by", TEXT),
        Field("job", TEXT),
        Field("status", TEXT),
        Field("message", TEXT, MAX_MESSAGE_LENGTH),
        nullable_field("source_file", TEXT),
        nullable_field("arrived_at", TIMESTAMP),
        nullable_field("rows_read", BIGINT),
        nullable_field("rows_loaded", BIGINT),
        nullable_field("rows_present", BIGINT),
        nullable_field("rows_quarantined", BIGINT),
        nullable_field("read_net_eur", TOTAL),
        nullable_field("present_net_eur", TOTAL),
        nullable_field("months_closed", ArrayType(BIGINT)),
        nullable_field("gate", TEXT),
        nullable_field("findings", MapType(TEXT, BIGINT)),
    ),
    key=("run_id",),
)


@dataclass
class Run:
    """One row of the run log. Each job populates the fields that apply to it.

    ``gate`` names the validation step that rejected a file. ``findings`` holds named counts, such as those of
    failed checks. Unlike ``message``, they are never truncated.
    """

    run_id: int
    job: str
    status: str = OK
    message: str = ""
    source_file: str | None = None
    arrived_at: datetime | None = None
    rows_read: int | None = None
    rows_loaded: int | None = None
    rows_present: int | None = None
    rows_quarantined: int | None = None
    read_net_eur: Decimal | None = None
    present_net_eur: Decimal | None = None
    months_closed: list[int] | None = None
    gate: str | None = None
    findings: dict[str, int] | None = None


class RunLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = Table(spark, root, ETL_LOG)

    def read(self) -> DataFrame:
        return self.table.read()

    def successes(self, job: str) -> DataFrame:
        return self.read().where((F.col("job") == job) & (F.col("status") == OK))

    def next_run_id(self) -> int:
        """Return the next run ID. All jobs share one sequence, starting at 1."""
        if not self.table.is_written():
            return 1
        return (self.read().agg(F.max("run_id")).first()[0] or 0) + 1

    def append(self, runs: Sequence[Run]) -> None:
        if not runs:
            return
        audit_fields = {
            "run_at": datetime.now(UTC),
            "run_by": self.spark.sparkContext.sparkUser(),
        }
        rows = [
            {**asdict(run), **audit_fields, "message": run.message[:MAX_MESSAGE_LENGTH]}
            for run in runs
        ]
        # Write a single file so that all of these runs are logged atomically.
        self.table.append(
            create_literal_df(self.spark, rows, ETL_LOG.schema).coalesce(1)
        )

    @contextmanager
    def job(self, name: str, source_file: str | None = None) -> Iterator[Run]:
        """Yield a ``Run`` and log it when the block exits. An exception is logged as a failure and re-raised."""
        run = Run(self.next_run_id(), name, source_file=source_file)
        try:
            yield run
        except Exception as error:
            self.append([Run(run.run_id, name, FAIL, str(error), source_file)])
            raise
        self.append([run])
