"""Read and write UTF-8 CSV with a header row, preserving all values on a round trip."""

from collections import defaultdict
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salesloom import storage
from salesloom.functions.parsing import parse_date, parse_units
from salesloom.operators.frames import union_by_name
from salesloom.operators.ordering import add_file_order_metadata, number_in_file_order
from salesloom.schemas import DATE, INT
from salesloom.scratch import materialise
from salesloom.sources.dataset import SHEET_EXPORTS, SOURCE_SCHEMAS, Dataset

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}
# A sentinel that never occurs in the data. Using it as ``nullValue`` stops the reader from parsing "" as null.
_NO_NULL_MARKER = "\x00￿"
# Matches a complete single-line record. Excludes whitespace-only lines, which only one ``multiLine`` mode keeps.
_VALID_RECORD_PATTERN = (
    r'\A(?![\x00- ]++\z)(?:(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)(?:,|\z))++\z'
)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a CSV folder, overwriting any previous export. Nulls become empty fields; empty strings become ""."""
    if any(
        not entry.name.startswith("part-")
        for entry in storage.list_folder(rows.sparkSession, path)
    ):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    rows.write.options(**_CSV_OPTIONS, **whitespace_options).mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or malformed value."""
    return union_by_name(
        _scans(spark, path, schema=schema, enforceSchema=False, mode="FAILFAST")
    )


def _scans(spark: SparkSession, path: str, **options) -> list[DataFrame]:
    """Return separate scans for files with one record per line and files that need ``multiLine`` parsing.

    Files with one record per line can be split across tasks. A file whose quoted fields may span lines is
    unsplittable and must be read by a single task.
    """
    lines = spark.read.text(path)
    multiline_files = (
        lines.where(~F.col("value").rlike(_VALID_RECORD_PATTERN))
        .select("_metadata.file_path")
        .distinct()
    )
    multiline_paths = {
        unquote(urlsplit(row.file_path).path) for row in multiline_files.collect()
    }
    paths_by_mode = defaultdict(list)
    for uri in sorted(lines.inputFiles()):
        paths_by_mode[unquote(urlsplit(uri).path) in multiline_paths].append(
            storage.escape_glob(unquote(uri))
        )
    if len(paths_by_mode) < 2:
        paths_by_mode = {bool(multiline_paths): path}
    return [
        spark.read.csv(
            paths,
            **_CSV_OPTIONS,
            multiLine=is_multiline,
            nullValue=_NO_NULL_MARKER,
            **options,
        )
        for is_multiline, paths in paths_by_mode.items()
    ]


class CsvSheets(Dataset):
    """The eight source sheets, exported from a spreadsheet as CSV files or folders named ``export_<sheet>``.

    Columns are matched by name, ignoring case and order. Extra columns are dropped and malformed values become null.
    The sheets do not include a plan version table, so the caller supplies it.
    """

    def __init__(self, spark: SparkSession, folder: str, versions: DataFrame):
        super().__init__(spark, folder)
        self.versions = versions

    def inspect(self, name: str) -> DataFrame:
        return union_by_name(self._scans(name))

    def read(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(SOURCE_SCHEMAS[name])
        metadata_columns = ["_metadata.file_name", "_metadata.file_block_start"]
        raw_df = union_by_name(
            scan.select("*", *metadata_columns) for scan in self._scans(name)
        )
        raw_df = raw_df.toDF(*(column.strip().lower() for column in raw_df.columns))
        if "row_no" in schema.names and "row_no" not in raw_df.columns:
            raw_df = number_in_file_order(materialise(add_file_order_metadata(raw_df)))
        return raw_df.select(
            [_cast_column(field).alias(field.name) for field in schema]
        )

    def _scans(self, name: str) -> list[DataFrame]:
        path = f"{self.folder}/{SHEET_EXPORTS[name]}"
        return _scans(
            self.spark, path if storage.exists(self.spark, path) else f"{path}.csv"
        )


def _cast_column(field: StructField) -> Column:
    parser = {DATE: parse_date, INT: parse_units}.get(field.dataType)
    return (
        parser(F.col(field.name))
        if parser
        else F.col(field.name).try_cast(field.dataType)
    )
