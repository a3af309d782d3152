"""Parse the string fields of a CSV extract into typed columns. Invalid values become null instead of failing the job.

Each parser validates the format first, because Spark's casts also accept padding, exponents and partial dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom.schemas import AMOUNT, INT

_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_NAMED_MONTH_DATE = r"^\d\d-[A-Za-z]{3}-(?!0000)\d{4}\z"
_DECIMAL = r"^-?(\d++\.?\d*+|\.\d++)\z"
_WHOLE_NUMBER = r"^-?(\d++(\.0*+)?|\.0++)\z"
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD_AFTER_COMMA = rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*)"
_QUOTED = r'(?s)^"(.*)"\z'

# Spark's CSV parser fails the whole job on a line with more fields than this, even if they are unused.
_MAX_FIELDS = 20480


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date formatted like ``2026-09-01`` or ``01-Sep-2026``."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date")).when(
        text.rlike(_NAMED_MONTH_DATE), F.try_to_date(text, "dd-MMM-yyyy")
    )


def parse_units(text: Column) -> Column:
    """Parse an integer; ``3.0`` becomes 3 and ``3.5`` becomes null."""
    return F.when(
        text.rlike(_WHOLE_NUMBER), text.try_cast("decimal(10,0)").try_cast(INT)
    )


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal, rounding half up to cents."""
    return F.when(text.rlike(_DECIMAL), text.try_cast(AMOUNT))


def parse_csv_record(line: Column, n_fields: int) -> Column:
    """Parse the first ``n_fields`` fields of a line into a struct of strings. Empty and missing fields are null."""
    schema_ddl = ", ".join(f"field_{position} string" for position in range(n_fields))
    truncated_line = F.regexp_replace(
        line, rf"(?s)^((?:(?:{_QUOTED_FIELD})?+[^,]*+,){{{n_fields}}}).*", "$1"
    )
    safe_line = F.when(F.octet_length(line) < _MAX_FIELDS, line).otherwise(
        truncated_line
    )
    return F.from_csv(safe_line, schema_ddl, {"escape": '"'})


def parse_header_names(header_col: str) -> Column:
    """Split a header line of any length into column names, removing the byte-order mark and enclosing quotes."""
    line = F.regexp_replace(header_col, "^\ufeff|\r\\z", "")
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA))
    return F.coalesce(F.transform(fields, _unquote), F.array())


def _unquote(field: Column) -> Column:
    unquoted = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(_QUOTED), unquoted).otherwise(field)
