"""Validate a batch of extracts with the same outcome as loading them sequentially.

A valid row is *present* if its transaction ID already exists in the warehouse or in an earlier accepted file,
and *new* otherwise. The whole file is rejected if a new row is incomplete or outside the calendar, or if a
present ID belongs to a month outside the file's own month range, which indicates ID reuse.

Rows are joined to the stored IDs once, regardless of the number of files. After that, validating all files
is a single aggregation that does not shuffle individual rows.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.money import net_sales, total_or_zero
from salesloom.loads.gates import (
    describe_failed_check,
    find_first_failed_check,
    has_required_fields,
)
from salesloom.operators.calendar import join_calendar, list_months
from salesloom.operators.constraints import any_null
from salesloom.schemas import LINE_COLUMNS
from salesloom.sources.extracts import Extract


@dataclass(frozen=True)
class LoadGuards:
    """Optional validation settings for a load.

    ``strict`` maps fields by position and enables file-level checks: each file must have data rows, the expected
    header and no row missing an ID, date or units. Its month range must not overlap existing sales unless
    ``allow_overlap`` is set. Rows dated after ``last_month`` are quarantined, so they do not close any month.
    """

    strict: bool = False
    allow_overlap: bool = False
    last_month: int | None = None

    @property
    def refuses_overlap(self) -> bool:
        return self.strict and not self.allow_overlap


@dataclass(frozen=True)
class FileStats:
    """Statistics for one file, given the files accepted before it. The defaults describe an empty file."""

    rows_read: int = 0
    rows_new: int = 0
    rows_present: int = 0
    rows_rejected: int = 0
    read_net_eur: Decimal = Decimal(0)
    present_net_eur: Decimal = Decimal(0)
    last_month: int | None = None
    incomplete: int = 0
    outside_calendar: int = 0
    reuses_ids: bool = False
    bad_rows: int = 0
    months: Collection[int] = ()
    new_months: Collection[int] = ()

    @property
    def faults(self) -> list[str]:
        checks = {
            f"{self.incomplete} new lines lack a required value": self.incomplete,
            f"{self.outside_calendar} new lines are dated outside the calendar": self.outside_calendar,
            "an id is already stored in a month outside the file's span": self.reuses_ids,
        }
        return [message for message, failed in checks.items() if failed]


@dataclass(frozen=True)
class ValidationResult:
    """Validation outcome for one file. The file is accepted if ``refusal`` is empty."""

    tally: FileStats
    refusal: str
    gate: str | None = None


def match_existing_ids(
    validated_df: DataFrame,
    sales: DataFrame,
    calendar: DataFrame,
    last_run_ids: Mapping[str, int],
) -> DataFrame:
    """Annotate each valid row with the month its ID is stored in and the ID's occurrences in earlier files.

    ``last_run_ids`` maps each file to the run ID of its last successful load, or 0. Rows written from that file
    by a later run come from an interrupted load. They are not inserted again, but they count as new.

    A file has at most one valid row per ID, and each rejected row gets a unique synthetic key. The join
    and the window therefore share one partitioning with no skew, however often an ID is duplicated.
    """
    synthetic_key = F.concat_ws(" ", "file_no", "row_no")
    keyed_df = validated_df.withColumn(
        "id_key",
        F.coalesce(F.when(_is_clean(), F.col("transaction_id")), synthetic_key),
    )
    existing_df = sales.select(
        "transaction_id", "month_key", _interrupted_load_file(last_run_ids)
    ).toDF("id_key", "stored_month", "left_by")
    occurrence = F.when(
        _is_clean() & F.col("transaction_id").isNotNull(),
        F.struct("file_no", "month_key"),
    )
    earlier_files_window = (
        Window.partitionBy("id_key")
        .orderBy("file_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matched_df = keyed_df.join(existing_df, "id_key", "left").withColumn(
        "offers", F.collect_list(occurrence).over(earlier_files_window)
    )
    return join_calendar(matched_df.drop("id_key"), calendar, "year", how="left")


def get_stored_months(
    sales: DataFrame, matched_df: DataFrame, last_run_ids: Mapping[str, int]
) -> list[int]:
    """Return the months in the range of ``matched_df`` that have sales, ignoring rows from interrupted loads."""
    min_month, max_month = map(
        F.lit, matched_df.agg(F.min("month_key"), F.max("month_key")).first()
    )
    return list_months(
        sales.where(
            F.col("month_key").between(min_month, max_month)
            & _interrupted_load_file(last_run_ids).isNull()
        )
    )


def resolve_file_acceptance(
    matched_df: DataFrame,
    extracts: Sequence[Extract],
    guards: LoadGuards = LoadGuards(),
    stored_months: Collection[int] = (),
) -> list[ValidationResult]:
    """Return the validation result for each file.

    ``stored_months`` is the result of ``get_stored_months``, needed when overlaps are rejected.

    Starts by assuming that all files are accepted and revalidates until the results converge. Each result depends
    only on earlier files, so every pass finalises at least one more. Two or three passes are typical.
    """
    accepted_files = {
        file_no for file_no, extract in enumerate(extracts) if not extract.fault
    }
    while True:
        stats_by_file, loaded_months, results = (
            _compute_file_stats(matched_df, accepted_files),
            set(stored_months),
            [],
        )
        for file_no, extract in enumerate(extracts):
            results.append(
                _validate_extract(
                    extract,
                    stats_by_file.get(file_no, FileStats()),
                    guards,
                    loaded_months,
                )
            )
            if not results[-1].refusal:
                loaded_months.update(results[-1].tally.new_months)
        passing_files = {
            file_no for file_no, result in enumerate(results) if not result.refusal
        }
        # No file depends on the last one, so a change in its result needs no further pass.
        if passing_files ^ accepted_files <= {len(extracts) - 1}:
            return results
        accepted_files = passing_files


def select_new_lines(
    matched_df: DataFrame, accepted_files: Collection[int]
) -> DataFrame:
    """Return the rows to insert into the warehouse from the accepted files."""
    return matched_df.where(
        F.col("file_no").isin(list(accepted_files))
        & _is_clean()
        & _existing_month_key(accepted_files).isNull()
    )


def _validate_extract(
    extract: Extract,
    stats: FileStats,
    guards: LoadGuards,
    loaded_months: Collection[int],
) -> ValidationResult:
    if guards.strict:
        month_range = range(
            min(stats.months, default=0), max(stats.months, default=-1) + 1
        )
        overlaps = guards.refuses_overlap and any(
            month in month_range for month in loaded_months
        )
        if failed_check := find_first_failed_check(
            extract, stats.rows_read, stats.bad_rows, overlaps
        ):
            return ValidationResult(
                stats, describe_failed_check(failed_check, extract), failed_check
            )
    return ValidationResult(stats, extract.fault or "; ".join(stats.faults))


def _interrupted_load_file(last_run_ids: Mapping[str, int]) -> Column:
    """Return a stored row's source file if an interrupted load wrote the row, otherwise null."""
    last_run_id_map = F.map_from_arrays(
        F.lit(list(last_run_ids)), F.lit(list(last_run_ids.values()))
    ).cast("map<string,int>")
    return F.when(
        F.col("run_id") > last_run_id_map[F.col("source_file")], F.col("source_file")
    )


def _compute_file_stats(
    matched_df: DataFrame, accepted_files: Collection[int]
) -> dict[int, FileStats]:
    existing_month = F.col("held_month")
    is_present = existing_month.isNotNull() & ~F.col("left_by").eqNullSafe(
        F.col("source_file")
    )
    is_new = _is_clean() & ~is_present
    valid_row_month = F.when(_is_clean(), F.col("month_key"))
    is_out_of_range = (F.min(existing_month) < F.min(valid_row_month)) | (
        F.max(existing_month) > F.max(valid_row_month)
    )
    by_file = matched_df.withColumn(
        "held_month", F.when(_is_clean(), _existing_month_key(accepted_files))
    ).groupBy("file_no")
    stats_struct = F.struct(
        F.count("*").alias("rows_read"),
        F.count_if(is_new).alias("rows_new"),
        F.count_if(is_present).alias("rows_present"),
        F.count("reason").alias("rows_rejected"),
        total_or_zero(net_sales()).alias("read_net_eur"),
        total_or_zero(F.when(is_present, net_sales())).alias("present_net_eur"),
        F.max(valid_row_month).alias("last_month"),
        F.count_if(is_new & any_null(LINE_COLUMNS)).alias("incomplete"),
        F.count_if(is_new & F.col("year").isNull()).alias("outside_calendar"),
        is_out_of_range.eqNullSafe(True).alias("reuses_ids"),
        F.count_if(~has_required_fields()).alias("bad_rows"),
        F.collect_set("month_key").alias("months"),
        F.collect_set(F.when(is_new, F.col("month_key"))).alias("new_months"),
    )
    return {
        file_no: FileStats(**stats.asDict())
        for file_no, stats in by_file.agg(stats_struct).collect()
    }


def _existing_month_key(accepted_files: Collection[int]) -> Column:
    """Return the month in which the row's ID exists once the preceding ``accepted_files`` are loaded."""
    accepted_occurrences = F.filter(
        "offers", lambda occurrence: occurrence["file_no"].isin(sorted(accepted_files))
    )
    return F.coalesce("stored_month", F.get(accepted_occurrences, 0)["month_key"])


def _is_clean() -> Column:
    return F.col("reason").isNull()
