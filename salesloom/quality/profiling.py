"""Data profiling for raw sheets before they are loaded. Profiling never modifies or drops source rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from salesloom.functions.dates import to_month_key
from salesloom.functions.money import sum_counts_or_zero, ratio, total
from salesloom.functions.text import has_lower_case, is_padded, normalise_code
from salesloom.model import SalesModel
from salesloom.operators.frames import union_by_name
from salesloom.operators.joins import flag_key_exists, lookup_join
from salesloom.operators.partitioning import repartition_by_keys
from salesloom.operators.quantiles import exact_quantiles
from salesloom.quality.cleaning import add_month_key, get_valid_codes, flag_known_codes
from salesloom.schemas import BIGINT, DATE, INT, LINE_VALUES, TEXT, TOTAL
from salesloom.scratch import materialise

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Relative standard error of an approximate distinct count.
DISTINCT_ERROR = 0.0125

ColumnProfiler = Callable[[StructField], list[Column]]


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type and null count of every column, using one scan per table."""

    def profile_column(field: StructField) -> list[Column]:
        return [
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
        ]

    return _describe_tables(tables, profile_column)


def column_checksums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column control totals for verifying that a copy of a table matches its source."""

    def profile_column(field: StructField) -> list[Column]:
        is_text = field.dataType == TEXT
        is_date = field.dataType == DATE
        value = F.nullif(F.col(field.name), F.lit("")) if is_text else F.col(field.name)
        number_sum = (
            total(value) if isinstance(field.dataType, NumericType) else F.lit(None)
        )
        return [
            F.count("*").alias("row_count"),
            F.count(value).alias("filled_cells"),
            (F.sum(F.length(value)) if is_text else F.lit(None))
            .cast(BIGINT)
            .alias("text_chars"),
            number_sum.cast(TOTAL).alias("number_sum"),
            (F.min(value) if is_date else F.lit(None)).cast(DATE).alias("min_date"),
            (F.max(value) if is_date else F.lit(None)).cast(DATE).alias("max_date"),
        ]

    return _describe_tables(tables, profile_column)


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact interpolated quartiles."""

    def profile_column(field: StructField) -> list[Column]:
        return [
            F.count(field.name).alias("value_count"),
            ratio(F.sum(field.name), F.count(field.name)).alias("mean"),
            F.stddev_samp(field.name).alias("std_dev"),
            F.min(field.name).cast("double").alias("min_value"),
            F.max(field.name).cast("double").alias("max_value"),
        ]

    stats_df = _describe_columns(df.select(*columns), profile_column)
    quartiles_df = exact_quantiles(
        _unpivot_non_null(df, columns, "double"), "column_name", QUARTILES
    )
    return stats_df.join(quartiles_df, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def profile_numeric_by_month(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact count, min and max, plus approximate quartiles, per column and month in a single scan."""
    unpivoted_df = _unpivot_non_null(add_month_key(df), columns, "double", "month_key")
    stats_df = unpivoted_df.groupBy("column_name", "month_key").agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.percentile_approx("value", list(QUARTILES.values()), QUANTILE_ACCURACY).alias(
            "quartiles"
        ),
        F.max("value").alias("max_value"),
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return stats_df.select(
        "column_name", "month_key", "value_count", "min_value", *quartiles, "max_value"
    )


def profile_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null count and approximate distinct count without shuffling the values."""

    def profile_column(field: StructField) -> list[Column]:
        estimate = F.approx_count_distinct(field.name, DISTINCT_ERROR)
        return [
            F.count(field.name).alias("value_count"),
            estimate.alias("distinct_estimate"),
        ]

    return _describe_columns(df.select(*columns), profile_column)


def profile_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Return each duplicate transaction id with its number of distinct row variants and invoice dates.

    The first scan counts only id hashes, so full rows are compared only for duplicate hashes. Those rows are
    aggregated by variant and then by date to handle skew: even an id covering a third of the sheet reduces
    to a small number of rows.
    """
    hashed_df = raw_df.where(F.col("transaction_id").isNotNull()).withColumn(
        "id_hash", F.xxhash64("transaction_id")
    )
    duplicate_hashes_df = materialise(
        hashed_df.groupBy("id_hash").count().where("count > 1").select("id_hash")
    )
    variants_df = (
        lookup_join(hashed_df, duplicate_hashes_df, "id_hash", "left_semi")
        .groupBy("transaction_id", *LINE_VALUES)
        .agg(
            F.count("*").alias("copies"),
            F.min("row_no").alias("first"),
            F.max("row_no").alias("last"),
        )
    )
    daily_counts_df = variants_df.groupBy("transaction_id", "invoice_date").agg(
        F.sum("copies").alias("copies"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.count("*").alias("variants"),
    )
    grouped_by_id = repartition_by_keys(daily_counts_df, ["transaction_id"]).groupBy(
        "transaction_id"
    )
    return grouped_by_id.agg(
        F.sum("copies").alias("row_count"),
        F.min("first").alias("first_row_no"),
        F.max("last").alias("last_row_no"),
        F.sum("variants").alias("variant_count"),
        F.count("invoice_date").alias("date_count"),
    ).where(F.col("row_count") > 1)


def profile_code_lengths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distribution of string lengths in each column, ranked by descending frequency."""
    lengths_df = _unpivot_non_null(
        df.select([F.length(name).alias(name) for name in columns]), columns, "int"
    )
    counts_df = lengths_df.groupBy(
        "column_name", F.col("value").alias("code_length")
    ).agg(F.count("*").alias("row_count"))
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.desc("row_count"), "code_length"
    )
    return counts_df.withColumn("frequency_rank", F.row_number().over(frequency_window))


def profile_orphan_codes(raw_df: DataFrame, model: SalesModel) -> DataFrame:
    """Return raw codes missing from their master table, flagging those that match after normalisation."""

    def find_orphan_codes(name: str, valid_codes_df: DataFrame) -> DataFrame:
        orphans_df = (
            raw_df.groupBy(name)
            .agg(F.count("*").alias("row_count"))
            .join(valid_codes_df, name, "left_anti")
        )
        return flag_key_exists(
            orphans_df, normalise_code(name), valid_codes_df, "is_repairable"
        ).select(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_code"),
            "row_count",
            is_padded(name).alias("is_padded"),
            has_lower_case(name).alias("is_lower_case"),
            "is_repairable",
        )

    return union_by_name(
        find_orphan_codes(name, valid_codes_df)
        for name, valid_codes_df in get_valid_codes(model).items()
    )


def profile_dates(raw_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Rows and days per month, including calendar months without rows and months outside the calendar."""
    daily_counts_df = add_month_key(raw_df.groupBy("invoice_date").count())
    return (
        union_by_name([daily_counts_df, calendar_df.select("month_key", "is_closed")])
        .groupBy("month_key")
        .agg(
            sum_counts_or_zero("count").alias("row_count"),
            F.count("invoice_date").cast(INT).alias("day_count"),
            F.min("invoice_date").alias("min_date"),
            F.max("invoice_date").alias("max_date"),
            F.max("is_closed").alias("is_closed"),
        )
    )


def profile_sales_sheet(raw_df: DataFrame, model: SalesModel) -> DataFrame:
    """Return a one-row summary of the data quality issues in the raw sales sheet."""
    summary_df = flag_known_codes(raw_df, model).agg(
        F.count("*").alias("row_count"),
        *anomaly_count_exprs(),
        F.count_if(~F.col("known_sku_code")).alias("unknown_sku_rows"),
        F.count_if(~F.col("known_customer_code")).alias("unknown_customer_rows"),
        F.min("invoice_date").alias("min_date"),
        F.max("invoice_date").alias("max_date"),
        F.count_distinct(to_month_key("invoice_date")).alias("month_count"),
    )
    # Count distinct ids in a separate aggregation so that only the ids are shuffled.
    distinct_id_count = raw_df.agg(F.count_distinct("transaction_id")).scalar()
    surplus_row_count = (F.col("row_count") - F.col("distinct_ids")).alias(
        "surplus_rows"
    )
    profile_df = summary_df.withColumn("distinct_ids", distinct_id_count)
    return profile_df.select(
        "row_count", "distinct_ids", surplus_row_count, *summary_df.columns[1:]
    )


def anomaly_count_exprs() -> list[Column]:
    """Build aggregate expressions that count returns, padded SKUs and lower-case SKUs in raw rows."""
    return [
        F.count_if(F.col("units") < 0).alias("return_rows"),
        F.count_if(is_padded("sku_code")).alias("padded_skus"),
        F.count_if(has_lower_case("sku_code")).alias("lower_case_skus"),
    ]


def _unpivot_non_null(
    df: DataFrame, columns: Sequence[str], data_type: str, *id_columns: str
) -> DataFrame:
    """Unpivot ``columns`` into one row per non-null value."""
    typed_df = df.select(
        *id_columns, *(F.col(name).cast(data_type) for name in columns)
    )
    return typed_df.unpivot(
        list(id_columns), list(columns), "column_name", "value"
    ).where(F.col("value").isNotNull())


def _describe_columns(df: DataFrame, profiler: ColumnProfiler) -> DataFrame:
    """Return one row of statistics per column from a single aggregation, even if ``df`` is empty."""
    profiles = [
        F.struct(F.lit(field.name).alias("column_name"), *profiler(field))
        for field in df.schema
    ]
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def _describe_tables(
    tables: Mapping[str, DataFrame], profiler: ColumnProfiler
) -> DataFrame:
    return union_by_name(
        _describe_columns(df, profiler).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
