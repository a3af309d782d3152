"""Cleaning and validation rules for invoice lines.

Codes are normalised first. A row is then rejected for the first rule it fails, so every row is either valid
or quarantined with a single reason. Returns, future dates and missing amounts are accepted by default.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.dates import to_month_key
from salesloom.functions.text import normalise_code
from salesloom.model import SalesModel
from salesloom.operators.joins import flag_key_exists
from salesloom.operators.ordering import flag_first
from salesloom.scratch import Stage, materialise
from salesloom.sources.tables import Table

CODE_COLUMNS = ("sku_code", "customer_code")

# Reject reasons, in order of precedence.
DUPLICATE_ID = "duplicate transaction_id"
UNKNOWN_SKU = "sku not in dim_product"
UNKNOWN_CUSTOMER = "customer not in dim_customer"
NULL_DATE = "null invoice_date"
FUTURE_DATE = "invoice_date after the last allowed month"


def get_valid_codes(model: SalesModel) -> dict[str, DataFrame]:
    """Return a DataFrame of valid values for each code column."""
    return {
        "sku_code": model.products.select("sku_code"),
        "customer_code": model.customers.select("customer_code"),
    }


def normalise_codes(df: DataFrame) -> DataFrame:
    return df.withColumns({name: normalise_code(name) for name in CODE_COLUMNS})


def add_month_key(df: DataFrame) -> DataFrame:
    return df.withColumn("month_key", to_month_key("invoice_date"))


def flag_known_codes(df: DataFrame, model: SalesModel) -> DataFrame:
    """Add ``known_sku_code`` and ``known_customer_code``, flagging exact matches in the master tables."""
    for name, valid_codes_df in get_valid_codes(model).items():
        df = flag_key_exists(df, name, valid_codes_df, f"known_{name}")
    return df


def validate_sales(
    raw_df: DataFrame,
    model: SalesModel,
    partition_by: Sequence[str] = (),
    last_month: int | None = None,
    stage: Stage = materialise,
) -> DataFrame:
    """Return all rows with normalised codes, a ``month_key`` and a reject ``reason`` (null for valid rows).

    Rows that share an id are rejected as duplicates, except the one with the lowest ``row_no``. If that row
    fails another rule, no row with that id is valid. With ``partition_by``, duplicates are detected within
    each group, e.g. per file. With ``last_month``, rows dated after that month key are also rejected.
    """
    return assign_reject_reasons(
        flag_first(raw_df, "transaction_id", "row_no", partition_by, stage),
        model,
        last_month,
    )


def assign_reject_reasons(
    flagged_df: DataFrame, model: SalesModel, last_month: int | None = None
) -> DataFrame:
    """Apply the ``validate_sales`` rules to rows that already have an ``is_first`` flag."""
    df = add_month_key(flag_known_codes(normalise_codes(flagged_df), model))
    reason = (
        F.when(~F.col("is_first"), DUPLICATE_ID)
        .when(~F.col("known_sku_code"), UNKNOWN_SKU)
        .when(~F.col("known_customer_code"), UNKNOWN_CUSTOMER)
        .when(F.col("invoice_date").isNull(), NULL_DATE)
    )
    if last_month is not None:
        reason = reason.when(F.col("month_key") > last_month, FUTURE_DATE)
    return df.withColumn("reason", reason).drop(
        "is_first", "known_sku_code", "known_customer_code"
    )


def clean_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col("reason").isNull()).drop("reason")


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col("reason").isNotNull())


def write_quarantine(
    validated_df: DataFrame, source_files: Sequence[str], quarantine: Table
) -> None:
    """Overwrite the quarantine partitions for ``source_files``, clearing any that no longer have rejected rows."""
    quarantine.empty_partitions(source_files)
    rejected_df = rejected_rows(validated_df).where(
        F.col("source_file").isin(list(source_files))
    )
    quarantine.replace_partitions(
        rejected_df.withColumn("loaded_at", F.current_timestamp())
    )
