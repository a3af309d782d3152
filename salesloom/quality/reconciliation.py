"""Source-to-target reconciliation of row counts and amounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.money import net_sales, total_or_zero
from salesloom.model import SalesModel
from salesloom.operators.frames import union_by_name, sum_by
from salesloom.operators.joins import lookup_join, prefilter_by_batch_keys
from salesloom.quality.cleaning import normalise_codes, rejected_rows, validate_sales
from salesloom.schemas import LINE_NET, LINE_VALUES


def reconcile_load(
    source_df: DataFrame, quarantine_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Check that source totals minus quarantined totals equal stored totals for rows, units and net sales."""
    metrics = {"rows": F.lit(1), "units": F.col("units"), "net_sales_eur": net_sales()}
    inputs = {
        "source_value": source_df,
        "quarantined_value": quarantine_df,
        "stored_value": stored_df,
    }
    sum_exprs = [total_or_zero(expr).alias(name) for name, expr in metrics.items()]
    totals_df = union_by_name(
        df.agg(*sum_exprs).unpivot([], list(metrics), "metric", value_column)
        for value_column, df in inputs.items()
    )
    difference = (
        F.col("source_value") - F.col("quarantined_value") - F.col("stored_value")
    )
    return sum_by(totals_df, ["metric"], inputs).withColumns(
        {"difference": difference, "is_match": difference == 0}
    )


def summarise_rejects(validated_df: DataFrame) -> DataFrame:
    """Return the count and net sales of rejected rows by reason and month, with the total count per reason."""
    grouped_rejects = rejected_rows(validated_df).groupBy("reason", "month_key")
    summary_df = grouped_rejects.agg(
        F.count("*").alias("rejected_rows"),
        total_or_zero(net_sales()).alias("net_sales_eur"),
    )
    return summary_df.withColumn(
        "reason_rows", F.sum("rejected_rows").over(Window.partitionBy("reason"))
    )


def sheet_to_warehouse_bridge(raw_df: DataFrame, model: SalesModel) -> DataFrame:
    """Reconcile each brand's net sales in the spreadsheet with its net sales after cleaning.

    A spreadsheet lookup is case-insensitive but fails on padded codes, and it includes rows that cleaning rejects.
    Sales attributed to a brand only in the warehouse are reported as recovered; those only in the sheet, as removed.
    """
    validated_df = validate_sales(
        raw_df.withColumn("sheet_sku", F.upper("sku_code")), model
    )
    stored_sku = F.when(F.col("reason").isNull(), F.col("sku_code")).alias("stored_sku")
    sku_totals_df = validated_df.groupBy("sheet_sku", stored_sku).agg(
        F.sum(net_sales()).alias("net")
    )
    for prefix in ("sheet", "stored"):
        brands_df = model.products.select("sku_code", "brand_name").toDF(
            f"{prefix}_sku", f"{prefix}_brand"
        )
        sku_totals_df = lookup_join(sku_totals_df, brands_df, f"{prefix}_sku", "left")

    matched_brands = F.array_distinct(
        F.array_compact(F.array("sheet_brand", "stored_brand"))
    )
    in_sheet, in_warehouse = (
        F.col("brand_name").eqNullSafe(F.col(column))
        for column in ("sheet_brand", "stored_brand")
    )
    bridge_conditions = {
        "sheet_net_eur": in_sheet,
        "recovered_net_eur": ~in_sheet,
        "removed_net_eur": ~in_warehouse,
        "warehouse_net_eur": in_warehouse,
    }
    return (
        sku_totals_df.withColumn("brand_name", F.explode(matched_brands))
        .groupBy("brand_name")
        .agg(
            *(
                total_or_zero(F.when(condition, F.col("net"))).alias(name)
                for name, condition in bridge_conditions.items()
            )
        )
    )


def resent_line_changes(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return re-sent lines that differ from the stored line. Loads are insert-only and never apply these changes."""
    values_struct = F.struct(*LINE_VALUES, net_sales().cast(LINE_NET).alias("net"))
    normalised_df = normalise_codes(batch_df).where(F.col("transaction_id").isNotNull())
    deduplicated_df = normalised_df.groupBy("source_file", "transaction_id").agg(
        F.min_by(values_struct, "row_no").alias("sent")
    )
    stored_df = prefilter_by_batch_keys(stored_df, batch_df, "transaction_id")
    joined_df = deduplicated_df.join(
        stored_df.select("transaction_id", values_struct.alias("stored")),
        "transaction_id",
    )
    changed_columns = [
        F.when(~F.col("sent")[name].eqNullSafe(F.col("stored")[name]), name)
        for name in LINE_VALUES
    ]
    return joined_df.select(
        "source_file",
        "transaction_id",
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        F.col("stored.net").alias("stored_net_eur"),
        F.col("sent.net").alias("sent_net_eur"),
    ).where(F.col("changed_columns") != "")
