"""Jobs on the raw sales sheet, for teams that still keep one: import, repair, enrich and export.

Unlike the warehouse, the sheet stores uncleaned rows.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.concurrency import run_concurrently
from salesloom.errors import InputRejectedError
from salesloom.functions.money import line_economics
from salesloom.loads import gates
from salesloom.model import SalesModel
from salesloom.operators.frames import create_literal_df
from salesloom.operators.joins import join_attributes, lookup_join
from salesloom.operators.ordering import number_and_lag, number_rows
from salesloom.quality.cleaning import add_month_key
from salesloom.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    INVOICE_LINE,
    LINE_MARGIN,
    LINE_NET,
    TEXT,
    Field,
    TableSpec,
    nullable_field,
)
from salesloom.scratch import Stage, materialise, staging
from salesloom.sources.csv_files import read_csv, write_csv
from salesloom.sources.dataset import SHEET_EXPORTS, SOURCE_SCHEMAS, Dataset
from salesloom.sources.extracts import (
    Extract,
    read_lines_skipping_corrupt_files,
    to_invoice_lines,
)
from salesloom.sources.run_log import FAIL, OK, Run, RunLog
from salesloom.sources.tables import Table

APPENDED = "appended"

_NULLABLE_LINE_FIELDS = tuple(
    nullable_field(column.name, column.type) for column in INVOICE_LINE
)
_ROW_NO = Field("row_no", BIGINT)
_LOOKUP_COLUMNS = (
    "brand_name",
    "therapeutic_area",
    "channel",
    "territory_code",
    "region",
    "sales_rep",
)

SALES_SHEET = TableSpec(
    "sales_raw",
    (_ROW_NO, *(field for field in _NULLABLE_LINE_FIELDS if field.name != "month_key")),
)
IMPORT_STAGING = TableSpec(
    "import_staging",
    (
        Field("file_no", INT),
        Field("source_file", TEXT),
        _ROW_NO,
        *_NULLABLE_LINE_FIELDS,
    ),
)
ENRICHED_SHEET = TableSpec(
    "sales_enriched",
    (
        _ROW_NO,
        Field("sort_position", BIGINT),
        *_NULLABLE_LINE_FIELDS,
        *(nullable_field(name, TEXT) for name in _LOOKUP_COLUMNS),
        nullable_field("net_sales_eur", LINE_NET),
        nullable_field("cogs_eur", LINE_MARGIN),
        nullable_field("gross_margin_eur", LINE_MARGIN),
        Field("is_duplicate", BOOLEAN),
    ),
)


class Workbook:
    """The stored sales sheet, its derived tables and their run log, under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.sheet = Table(spark, root, SALES_SHEET)
        self.import_staging = Table(spark, root, IMPORT_STAGING)
        self.enriched = Table(spark, root, ENRICHED_SHEET)
        self.log = RunLog(spark, root)


@dataclass(frozen=True)
class ImportOutcome:
    """Import result for one file. A metric is ``None`` if the file was rejected before that check."""

    source_file: str
    status: str
    data_rows: int
    bad_rows: int | None = None
    min_month: int | None = None
    max_month: int | None = None
    existing_rows: int | None = None


_IMPORT_OUTCOME = (
    "source_file string, status string, data_rows bigint, bad_rows bigint, min_month bigint, "
    "max_month bigint, existing_rows bigint"
)


def import_strict(
    extracts: Sequence[Extract], workbook: Workbook, allow_overlap: bool = False
) -> DataFrame:
    """Append each extract to the sheet on an all-or-nothing basis and return one outcome per file.

    Columns are mapped by position. A file is rejected if it is empty, its header is out of order, a record
    lacks an id, a date or units, or (unless ``allow_overlap``) the sheet already has rows in its month range.
    Validation needs only row counts per file and month, so all files are read and appended in one batch.
    """
    spark = workbook.spark
    with staging(spark) as stage:
        extracts, lines = read_lines_skipping_corrupt_files(
            spark, [extract.by_position() for extract in extracts], stage
        )
        workbook.import_staging.replace(to_invoice_lines(lines))
    staged = workbook.import_staging.read()

    incoming_stats = staged.groupBy(
        "file_no", F.when(gates.has_required_fields(), F.col("month_key"))
    ).count()
    existing_stats = (
        add_month_key(workbook.sheet.read())
        .groupBy("month_key")
        .agg(F.count("*"), F.max("row_no"))
    )
    file_months, sheet_months = run_concurrently(
        spark, incoming_stats.collect, existing_stats.collect
    )

    sheet_counts = Counter(
        {month: count for month, count, _ in sheet_months if month is not None}
    )
    outcomes = []
    for file_no, extract in enumerate(extracts):
        file_counts = {
            month: count
            for source_file_no, month, count in file_months
            if source_file_no == file_no
        }
        outcomes.append(
            _validate_import(extract, file_counts, sheet_counts, allow_overlap)
        )
        if outcomes[-1].status == APPENDED:
            sheet_counts.update(file_counts)

    accepted = [
        file_no
        for file_no, outcome in enumerate(outcomes)
        if outcome.status == APPENDED
    ]
    if accepted:
        last_row_no = max((row_no for *_, row_no in sheet_months), default=0)
        with staging(spark) as stage:
            new_rows = number_rows(
                staged.where(F.col("file_no").isin(accepted)),
                ["file_no", "row_no"],
                "n",
                stage=stage,
            )
            workbook.sheet.append(
                new_rows.withColumn("row_no", F.col("n") + last_row_no)
            )
    _log_imports(extracts, outcomes, workbook.log)
    return create_literal_df(spark, map(asdict, outcomes), _IMPORT_OUTCOME)


def _validate_import(
    extract: Extract,
    file_counts: Mapping[int | None, int],
    sheet_counts: Mapping[int, int],
    allow_overlap: bool,
) -> ImportOutcome:
    """Validate one file. ``file_counts`` counts its valid rows by month and its invalid rows under ``None``."""
    data_rows = sum(file_counts.values())
    bad_rows = file_counts.get(None, 0)
    months = [month for month in file_counts if month is not None]
    min_month = min(months, default=None)
    max_month = max(months, default=None)
    overlap_count = sum(
        count
        for month, count in sheet_counts.items()
        if months and min_month <= month <= max_month
    )
    failed_check = gates.find_first_failed_check(
        extract, data_rows, bad_rows, overlaps=overlap_count > 0 and not allow_overlap
    )
    if failed_check in (gates.UNREADABLE, gates.NO_DATA_ROWS, gates.HEADER_MISMATCH):
        return ImportOutcome(extract.name, failed_check, data_rows)
    existing_rows = None if bad_rows else overlap_count
    return ImportOutcome(
        extract.name,
        failed_check or APPENDED,
        data_rows,
        bad_rows,
        min_month,
        max_month,
        existing_rows,
    )


def _log_imports(
    extracts: Sequence[Extract], outcomes: Sequence[ImportOutcome], log: RunLog
) -> None:
    runs = []
    for run_id, (extract, outcome) in enumerate(
        zip(extracts, outcomes), start=log.next_run_id()
    ):
        run = Run(
            run_id,
            "import_strict",
            OK,
            APPENDED,
            extract.name,
            rows_read=outcome.data_rows,
        )
        if outcome.status == APPENDED:
            runs.append(replace(run, rows_loaded=outcome.data_rows))
        else:
            message = gates.describe_failed_check(outcome.status, extract)
            runs.append(replace(run, status=FAIL, message=message, gate=outcome.status))
    log.append(runs)


def normalise_sku_codes(workbook: Workbook) -> DataFrame:
    """Upper-case the sheet's SKU codes and trim ASCII spaces. Return the codes that changed."""
    with workbook.log.job("normalise_sku_codes") as run:
        sheet = workbook.sheet.read()
        normalised_sku = F.upper(F.trim("sku_code"))
        changed_rows = sheet.where(normalised_sku != F.col("sku_code")).select(
            "row_no", "sku_code", normalised_sku
        )
        changes = materialise(
            changed_rows.toDF("row_no", "old_sku_code", "new_sku_code")
        )
        count = changes.count()
        if count:
            workbook.sheet.replace(sheet.withColumn("sku_code", normalised_sku))
        run.message = f"{count} codes changed"
    return changes


def refresh_enriched(raw_df: DataFrame, model: SalesModel, workbook: Workbook) -> None:
    """Rebuild the enriched sheet from ``raw_df`` and overwrite the stored table. Empty input is rejected."""
    with workbook.log.job("refresh_enriched") as run, staging(workbook.spark) as stage:
        run.rows_read = raw_df.count()
        if not run.rows_read:
            raise InputRejectedError("the sales sheet is empty")
        workbook.enriched.replace(enrich_sheet(raw_df, model, stage))
        run.message = f"{run.rows_read} rows enriched"


def enrich_sheet(
    raw_df: DataFrame, model: SalesModel, stage: Stage = materialise
) -> DataFrame:
    """Add a date-ordered row number, spreadsheet-style lookups, net sales, cost and margin to every raw row.

    Lookups are case-insensitive but whitespace-sensitive, and return nulls for unmatched keys. ``is_duplicate``
    compares each id with the previous row only, so it misses most duplicates on other dates.
    """
    date_order = [
        F.asc_nulls_last("invoice_date"),
        F.asc_nulls_last("transaction_id"),
        "row_no",
    ]
    df = number_and_lag(
        raw_df, date_order, "sort_position", "transaction_id", "previous_id", stage
    )
    df = _lookup_case_insensitive(
        df,
        model.products,
        "sku_code",
        "brand_name",
        "therapeutic_area",
        "cogs_per_unit_eur",
    )
    df = _lookup_case_insensitive(
        df, model.customers, "customer_code", "channel", "territory_code"
    )
    df = join_attributes(
        df, model.territories, "territory_code", "region", "sales_rep", how="left"
    )
    is_duplicate = (F.col("transaction_id") == F.col("previous_id")).eqNullSafe(True)
    enriched = add_month_key(df).withColumns(
        {**line_economics(), "is_duplicate": is_duplicate}
    )
    return enriched.select(ENRICHED_SHEET.columns)


def _lookup_case_insensitive(
    df: DataFrame, master: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Left join ``attributes`` ignoring key case. If master keys differ only in case, use the smallest."""
    upper_key = F.upper(key).alias("folded")
    lookup_df = master.groupBy(upper_key).agg(
        F.min_by(F.struct(*attributes), key).alias("entry")
    )
    return lookup_join(
        df.select("*", upper_key),
        lookup_df.select("folded", "entry.*"),
        "folded",
        "left",
    ).drop("folded")


def export_sheets(sheets: Dataset, folder: str, log: RunLog) -> None:
    """Write each of the eight sheets to its own CSV export in ``folder``, overwriting any previous export."""
    with log.job("export_sheets") as run:
        writes = (
            partial(write_csv, sheets.read(name), f"{folder}/{export}")
            for name, export in SHEET_EXPORTS.items()
        )
        run_concurrently(sheets.spark, *writes)
        run.message = f"{len(SHEET_EXPORTS)} sheets exported to {folder}"


def read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the CSV exports in ``folder`` with their source schemas, keyed by export name."""
    return {
        export: read_csv(spark, f"{folder}/{export}", SOURCE_SCHEMAS[name])
        for name, export in SHEET_EXPORTS.items()
    }
