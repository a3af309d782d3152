"""File-level validation checks for strict imports and loads. Any failure rejects the whole file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.operators.constraints import any_null
from salesloom.sources.extracts import Extract

# Check names, in evaluation order.
UNREADABLE = "unreadable"
NO_DATA_ROWS = "no data rows"
HEADER_MISMATCH = "header mismatch"
BAD_ROWS = "bad rows"
PERIOD_OVERLAP = "period overlap"


def find_first_failed_check(
    extract: Extract, row_count: int, bad_row_count: int, overlaps: bool
) -> str | None:
    checks = {
        UNREADABLE: extract.defect,
        NO_DATA_ROWS: not row_count,
        HEADER_MISMATCH: extract.misplaced,
        BAD_ROWS: bad_row_count,
        PERIOD_OVERLAP: overlaps,
    }
    return next((check for check, failed in checks.items() if failed), None)


def describe_failed_check(check: str, extract: Extract) -> str:
    """Build the run log message for a failed check. A header mismatch reports the first mismatched column."""
    detail = {UNREADABLE: extract.defect, HEADER_MISMATCH: extract.misplaced}.get(check)
    return f"{check}: {detail}" if detail else check


def has_required_fields() -> Column:
    """Return whether a row has a transaction ID, an invoice date and units."""
    return (F.trim("transaction_id") != "").eqNullSafe(True) & ~any_null(
        ["invoice_date", "units"]
    )
