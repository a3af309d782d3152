"""Column expressions for normalising and comparing codes and names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

BUDGET_PREFIX = "budget"

# Every character with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(col_name: str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes plain spaces only."""
    text = F.col(col_name)
    # Fast path: nearly all codes start and end with a visible ASCII character, which is much cheaper to check.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalise_code(col_name: str) -> Column:
    """Trim and uppercase a code to match the master data format. Nulls are preserved."""
    return F.upper(strip_white_space(col_name))


def is_padded(col_name: str) -> Column:
    return ~F.col(col_name).eqNullSafe(strip_white_space(col_name))


def has_lower_case(col_name: str) -> Column:
    return ~F.col(col_name).eqNullSafe(F.upper(col_name))


def is_budget_name() -> Column:
    """Check whether a plan row's version name starts with "budget", ignoring case."""
    return F.lower("version_name").startswith(BUDGET_PREFIX)


def fold_case_and_accents(col_name: str) -> Column:
    """Return a case- and accent-insensitive comparison key.

    An ICU collation would also treat different space characters as equal and ignore control characters.
    """
    accented_letters, base_letters = _build_accent_mapping()
    lowered = F.lower(col_name)
    unaccented = F.regexp_replace(
        F.translate(lowered, accented_letters, base_letters), r"\p{M}", ""
    )
    is_ascii = F.octet_length(col_name) == F.length(col_name)
    return F.when(is_ascii, lowered).otherwise(unaccented)


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the accented lowercase Latin, Greek and Cyrillic letters and their corresponding base letters."""
    letters = (chr(code_point) for code_point in range(0xC0, 0x2000))
    base_by_letter = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in letters
        if letter.islower()
    }
    accent_map = {
        letter: base for letter, base in base_by_letter.items() if base != letter
    }
    return "".join(accent_map), "".join(accent_map.values())
