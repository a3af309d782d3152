"""Archive of raw extracts, retained so that any load can be replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.money import sum_counts_or_zero
from salesloom.operators.frames import union_by_name
from salesloom.operators.joins import lookup_join
from salesloom.schemas import BIGINT, TEXT, TIMESTAMP, Field, TableSpec, nullable_field
from salesloom.sources.tables import Table

# Each file's header row has a null ``line_id`` and stores the arrival timestamp.
RAW_EXTRACTS = TableSpec(
    "raw_extracts",
    (
        Field("source_file", TEXT),
        nullable_field("line_id", BIGINT),
        nullable_field("line_text", TEXT),
        nullable_field("arrived_at", TIMESTAMP),
    ),
    partition_by="source_file",
    sort_by=("line_id",),
)


def with_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Union ``lines`` with the header rows from ``files``. Headers have a null ``line_id``, so they sort first."""
    headers = files.select(
        "source_file", F.col("header_text").alias("line_text"), "arrived_at"
    )
    return union_by_name([headers, lines.select("source_file", "line_id", "line_text")])


class Archive:
    """Raw extracts exposed as two DataFrames: ``files`` (name, arrival time, header) and ``lines`` (data lines)."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = Table(spark, root, RAW_EXTRACTS)

    def store(self, files: DataFrame, lines: DataFrame) -> None:
        """Archive the files, overwriting only existing files with the same names."""
        matched_lines = lookup_join(
            lines, files.select("source_file"), "source_file", "left_semi"
        )
        self.table.replace_partitions(with_headers(files, matched_lines))

    @property
    def files(self) -> DataFrame:
        headers = self.table.read().where(F.col("line_id").isNull())
        return headers.select(
            "source_file", "arrived_at", F.col("line_text").alias("header_text")
        )

    @property
    def lines(self) -> DataFrame:
        return self.table.read().where(F.col("line_id").isNotNull()).drop("arrived_at")

    def read_file(self, file_name: str) -> DataFrame:
        """Return one file's lines in order, header first. Only that file's partition is scanned."""
        return (
            self.table.read()
            .where(F.col("source_file") == file_name)
            .orderBy("line_id")
            .select("line_text")
        )

    def inventory(self) -> DataFrame:
        """Return each archived file's header, and the count, total length, first and last of its data lines."""
        return (
            self.table.read()
            .groupBy("source_file")
            .agg(
                F.max(F.when(F.col("line_id").isNull(), F.col("line_text"))).alias(
                    "header_text"
                ),
                F.count("line_id").alias("line_count"),
                sum_counts_or_zero(
                    F.when(F.col("line_id").isNotNull(), F.length("line_text"))
                ).alias("char_count"),
                F.min_by("line_text", "line_id").alias("first_line"),
                F.max_by("line_text", "line_id").alias("last_line"),
            )
        )
