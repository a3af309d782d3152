"""Relational integrity constraints, checked with one scan and one distinct key count."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.text import fold_case_and_accents
from salesloom.operators.frames import typed_columns
from salesloom.operators.joins import flag_key_exists
from salesloom.schemas import TEXT, TableSpec

NOT_NULL = "not null"
LENGTH = "length"
PRIMARY_KEY = "primary key"
FOREIGN_KEY_RULES = {
    "version_name": "version",
    "month_key": "month",
    "brand_name": "brand",
    "sku_code": "sku",
    "territory_code": "territory",
    "customer_code": "customer",
}


def any_null(columns: Iterable[str]) -> Column:
    return _any(F.col(name).isNull() for name in columns)


def count_violations(
    rows: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    loose_text: bool = False,
    check_key: bool = True,
) -> DataFrame:
    """Return one row per table constraint, with the number of ``rows`` that violate it.

    ``parents`` maps names to the tables that the foreign keys reference. With ``loose_text``, key comparison is
    case- and accent-insensitive, as under the default collation of many SQL databases. Disable ``check_key``
    to avoid a shuffle when the primary key is known to be unique.
    """
    text_columns = {column.name for column in spec.fields if column.type == TEXT}

    def normalise_key(name: str) -> Column:
        return (
            fold_case_and_accents(name)
            if loose_text and name in text_columns
            else F.col(name)
        )

    typed_df = rows.withColumns(typed_columns(rows, spec))
    violations = {
        NOT_NULL: any_null(column.name for column in spec.fields if column.required),
        LENGTH: _any(
            F.length(column.name) > column.max_length
            for column in spec.fields
            if column.max_length
        ),
    }
    flagged_df = typed_df
    for name, parent in spec.parents.items():
        parent_keys = parents[parent].select(normalise_key(name))
        flagged_df = flag_key_exists(
            flagged_df,
            normalise_key(name),
            parent_keys.distinct() if loose_text else parent_keys,
            f"known_{name}",
        )
        violations[FOREIGN_KEY_RULES[name]] = F.col(name).isNotNull() & ~F.col(
            f"known_{name}"
        )
    counts = flagged_df.agg(
        *(F.count_if(condition).alias(rule) for rule, condition in violations.items())
    )
    row_results = counts.unpivot([], list(violations), "rule_name", "violating_rows")

    duplicate_count = F.count("*") - F.count_distinct(
        *(normalise_key(name) for name in spec.key)
    )
    key_result = typed_df.where(~any_null(spec.key)).agg(
        F.lit(PRIMARY_KEY), duplicate_count
    )
    return (row_results.union(key_result) if check_key else row_results).select(
        F.lit(spec.name).alias("table_name"), "*"
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
