"""Readers for the billing system's CSV extracts, which have one record per line.

An extract is a single file or a folder of consecutive part files. Both are read in parallel. Lines are
read as text and then parsed, because Spark's CSV reader would apply one header to all files and does not
expose line order.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom import storage
from salesloom.functions.dates import to_month_key
from salesloom.functions.parsing import (
    parse_header_names,
    parse_amount,
    parse_date,
    parse_units,
    parse_csv_record,
)
from salesloom.operators.frames import create_literal_df, union_by_name
from salesloom.operators.ordering import add_file_order_metadata, number_in_file_order
from salesloom.schemas import LINE_AMOUNTS, LINE_COLUMNS
from salesloom.scratch import Stage, materialise

# The columns that every extract must have, in their default order.
REQUIRED_COLUMNS = (
    "Transaction_ID",
    "Invoice_Date",
    "SKU_Code",
    "Customer_Code",
    "Units",
    "Gross_Sales_EUR",
    "Discount_EUR",
    "Rebate_EUR",
)
DEFAULT_POSITIONS = tuple(range(1, len(REQUIRED_COLUMNS) + 1))

_TEXT_SCAN_SCHEMA = (
    "file_no int, line_text string, file_name string, file_block_start bigint"
)
_PARSERS = {
    "invoice_date": parse_date,
    "units": parse_units,
    **dict.fromkeys(LINE_AMOUNTS, parse_amount),
}
# Spark error conditions that indicate a problem with one file rather than with the cluster.
_FILE_ERRORS = ("FAILED_READ_FILE", "PATH_NOT_FOUND")

_logger = logging.getLogger(__name__)


class HeaderMismatch(NamedTuple):
    """A 1-based header position that does not hold the expected column name, ignoring case and padding."""

    column_position: int
    expected_name: str
    found_name: str | None

    def __str__(self) -> str:
        return f"column {self.column_position} should be {self.expected_name} but is {self.found_name or 'missing'}"


@dataclass(frozen=True)
class Extract:
    """An extract and its parsed header metadata.

    ``positions`` holds the 1-based position of each required column, or 0 if its exact name is missing.
    ``misplaced`` is the first mismatch with the default order, and ``defect`` is the reason the file is unreadable.
    """

    name: str
    path: str
    arrived_at: datetime
    header: str | None
    positions: tuple[int, ...]
    misplaced: HeaderMismatch | None
    defect: str | None = None

    @property
    def fault(self) -> str | None:
        """The reason the extract is rejected, or ``None`` if its records can be read."""
        missing_columns = [
            name
            for name, position in zip(REQUIRED_COLUMNS, self.positions)
            if not position
        ]
        return self.defect or (
            f"the header lacks {', '.join(missing_columns)}"
            if missing_columns
            else None
        )

    def by_position(self) -> "Extract":
        """Return a copy that maps fields to columns in the default order, ignoring the header."""
        return replace(self, positions=DEFAULT_POSITIONS)


def header_checks(names_column: str) -> Column:
    """Build one struct per required column with the name at its expected position and its exact-match position."""

    def check_column(expected_name: Column, index: Column) -> Column:
        found_name = F.nullif(F.get(names_column, index), F.lit(""))
        return F.struct(
            (index + 1).alias("column_position"),
            expected_name.alias("expected_name"),
            found_name.alias("found_name"),
            F.upper(F.trim(found_name))
            .eqNullSafe(F.upper(expected_name))
            .alias("position_ok"),
            F.array_position(names_column, expected_name).alias("found_position"),
        )

    return F.transform(F.lit(list(REQUIRED_COLUMNS)), check_column)


def check_headers(files_df: DataFrame) -> DataFrame:
    """Validate headers by position and by name, returning one row per file and required column."""
    headers_df = files_df.select(
        "source_file", parse_header_names("header_text").alias("names")
    )
    checks_df = headers_df.select("source_file", F.inline(header_checks("names")))
    return checks_df.withColumn("name_ok", F.col("found_position") > 0).drop(
        "found_position"
    )


def read_lines(
    spark: SparkSession, extracts: Sequence[Extract], stage: Stage = materialise
) -> DataFrame:
    """Read every line after the header as raw ``line_text`` and as typed invoice line columns.

    ``file_no`` indexes ``extracts`` and ``row_no`` is the line number. ``is_record`` is false for blank lines, and
    extracts with a ``fault`` are skipped. The result is staged once, so that all downstream steps see the same
    lines and line numbers.
    """
    layouts = [extract.positions for extract in extracts]
    scan_dfs = [
        _scan_extract(spark, extract, file_no)
        for file_no, extract in enumerate(extracts)
        if not extract.fault
    ]
    raw_df = add_file_order_metadata(
        union_by_name(scan_dfs or [create_literal_df(spark, [], _TEXT_SCAN_SCHEMA)])
    )
    lines_df = number_in_file_order(
        stage(_parse_lines(raw_df, layouts)), ["file_no"], stage
    ).where(F.col("row_no") > 1)
    source_file = _lookup_by_file_no(
        [extract.name for extract in extracts], "string"
    ).alias("source_file")
    return lines_df.select(
        "file_no", source_file, "row_no", "line_text", "is_record", *LINE_COLUMNS
    )


def to_invoice_lines(lines_df: DataFrame) -> DataFrame:
    """Filter the output of ``read_lines`` to invoice lines. IDs and codes keep their case and padding."""
    return lines_df.where("is_record").drop("line_text", "is_record")


def read_lines_skipping_corrupt_files(
    spark: SparkSession, extracts: Sequence[Extract], stage: Stage = materialise
) -> tuple[list[Extract], DataFrame]:
    """Call ``read_lines``; on failure, mark corrupt files with a ``defect`` and retry without them."""
    try:
        return list(extracts), read_lines(spark, extracts, stage)
    except (Py4JJavaError, PySparkException):
        checked_extracts = [
            extract if extract.fault else _check_readable(spark, extract)
            for extract in extracts
        ]
        if checked_extracts == list(extracts):
            raise
        return checked_extracts, read_lines(spark, checked_extracts, stage)


def read_records(spark: SparkSession, extracts: Sequence[Extract]) -> DataFrame:
    """Read typed invoice lines using each file's own header, and log a warning for each rejected file."""
    extracts, lines_df = read_lines_skipping_corrupt_files(spark, extracts)
    for extract in extracts:
        if extract.fault:
            _logger.warning("%s is refused: %s", extract.name, extract.fault)
    return to_invoice_lines(lines_df)


def _scan_extract(spark: SparkSession, extract: Extract, file_no: int) -> DataFrame:
    return spark.read.text(storage.escape_glob(extract.path), lineSep="\n").selectExpr(
        f"{file_no} AS file_no",
        "value AS line_text",
        "_metadata.file_name",
        "_metadata.file_block_start",
    )


def _check_readable(spark: SparkSession, extract: Extract) -> Extract:
    try:
        _scan_extract(spark, extract, 0).count()
    except (Py4JJavaError, PySparkException) as error:
        if not any(condition in str(error) for condition in _FILE_ERRORS):
            raise
        return replace(extract, defect="the file cannot be read to its end")
    return extract


def _parse_lines(lines_df: DataFrame, layouts: Sequence[Sequence[int]]) -> DataFrame:
    """Parse ``line_text`` into typed columns, given the positions of the required columns in each file."""
    num_fields = max([len(REQUIRED_COLUMNS), *map(max, layouts)])
    raw_line = F.col("line_text")
    line = F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)
    parsed_df = lines_df.withColumns(
        {"is_record": F.trim(line) != "", "record": parse_csv_record(line, num_fields)}
    )

    fields = F.array(
        *(f"record.{name}" for name in parsed_df.select("record.*").columns)
    )
    positions = {
        name.lower(): _lookup_by_file_no([layout[index] for layout in layouts], "int")
        for index, name in enumerate(REQUIRED_COLUMNS)
    }
    mapped_df = parsed_df.withColumns(
        {name: F.get(fields, position - 1) for name, position in positions.items()}
    )
    typed_df = mapped_df.withColumns(
        {name: parse(F.col(name)) for name, parse in _PARSERS.items()}
    )
    return typed_df.withColumn("month_key", to_month_key("invoice_date")).drop("record")


def _lookup_by_file_no(values: list, data_type: str) -> Column:
    return F.lit(values).cast(f"array<{data_type}>")[F.col("file_no")]
