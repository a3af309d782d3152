"""The two reporting views, and the control totals that reconcile them with the sales fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.money import (
    sum_counts_or_zero,
    line_economics,
    net_sales,
    total,
    total_or_zero,
)
from salesloom.model import SalesModel
from salesloom.operators.calendar import join_calendar, list_months
from salesloom.operators.frames import union_by_name
from salesloom.operators.joins import join_attributes
from salesloom.operators.ordering import rank_within_groups
from salesloom.reports.measures import evaluate
from salesloom.schemas import INT, LINE_COLUMNS, LINE_NUMBERS, PLAN_CELL, PLAN_COLUMNS

ACTUAL = "Actual"
SALES_ENRICHED_VIEW = "v_sales_enriched"
BUDGET_VS_ACTUAL_VIEW = "v_bva"

_PRODUCT_ATTRIBUTES = ("sku_name", "brand_name", "therapeutic_area")
_CUSTOMER_ATTRIBUTES = ("customer_name", "channel", "territory_code")
_TERRITORY_ATTRIBUTES = ("territory_name", "region", "country", "sales_rep")


def sales_enriched(model: SalesModel) -> DataFrame:
    """Enrich invoice lines with dimension attributes, net sales, COGS and margin, dropping unmatched lines.

    Dimensions keep no history (SCD Type 1), so each line uses the current unit cost and customer territory.
    """
    lines = join_attributes(
        model.sales.select(*LINE_COLUMNS),
        model.customers,
        "customer_code",
        *_CUSTOMER_ATTRIBUTES,
    )
    lines = join_attributes(
        lines, model.products, "sku_code", *_PRODUCT_ATTRIBUTES, "cogs_per_unit_eur"
    )
    lines = join_attributes(
        lines, model.territories, "territory_code", *_TERRITORY_ATTRIBUTES
    )
    return join_calendar(lines, model.calendar, "year", "quarter").select(
        *("transaction_id", "invoice_date", "month_key", "year", "quarter"),
        *("sku_code", *_PRODUCT_ATTRIBUTES),
        *("customer_code", *_CUSTOMER_ATTRIBUTES, *_TERRITORY_ATTRIBUTES),
        *LINE_NUMBERS,
        *(expr.alias(name) for name, expr in line_economics().items()),
    )


def with_net_sales(sales: DataFrame) -> DataFrame:
    return sales.withColumn("net_sales_eur", net_sales())


def line_total_exprs() -> list[Column]:
    """Build line count, units and net sales aggregates for ``with_net_sales`` output. Sums are net of returns."""
    return [
        F.count("*").alias("line_count"),
        F.sum("units").alias("units"),
        total("net_sales_eur").alias("net_sales_eur"),
    ]


def actuals_at_plan_grain(
    sales: DataFrame,
    customers: DataFrame,
    also_by: Sequence[str] = (),
    keep_unknown: bool = False,
) -> DataFrame:
    """Aggregate sales by month, SKU, customer territory and any extra sales columns in ``also_by``.

    Lines with unknown customers are dropped, or grouped under a null territory if ``keep_unknown`` is set.
    """
    how = "left" if keep_unknown else "inner"
    lines = join_attributes(
        with_net_sales(sales), customers, "customer_code", "territory_code", how=how
    )
    return lines.groupBy(*PLAN_CELL, *also_by).agg(*line_total_exprs())


def aggregate_by_brand_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by brand and month, dropping lines with unknown SKUs."""
    lines = join_attributes(with_net_sales(sales), products, "sku_code", "brand_name")
    return lines.groupBy("brand_name", "month_key").agg(*line_total_exprs())


def budget_vs_actual(model: SalesModel) -> DataFrame:
    """Union all budget and forecast rows, unchanged, with the actuals as an additional version."""
    actuals = actuals_at_plan_grain(model.sales, model.customers).withColumn(
        "version_name", F.lit(ACTUAL)
    )
    return union_by_name(
        df.select(*PLAN_COLUMNS) for df in (actuals, model.budgets, model.forecasts)
    )


def publish_views(model: SalesModel) -> None:
    """Register both temp views for ``spark.sql``. They only see files that exist now, so republish after a load."""
    sales_enriched(model).createOrReplaceTempView(SALES_ENRICHED_VIEW)
    budget_vs_actual(model).createOrReplaceTempView(BUDGET_VS_ACTUAL_VIEW)


def control_totals(model: SalesModel) -> DataFrame:
    """Compute row count, units and net sales for the sales fact table and each view's actuals in a single scan."""
    actuals = actuals_at_plan_grain(model.sales, model.customers, keep_unknown=True)
    actuals = join_attributes(
        actuals, model.products, "sku_code", "brand_name", how="left"
    )
    actuals = join_attributes(
        actuals, model.territories, "territory_code", "region", how="left"
    )
    actuals = join_calendar(actuals, model.calendar, "year", how="left")
    matches_dimensions = (
        F.col("brand_name").isNotNull()
        & F.col("region").isNotNull()
        & F.col("year").isNotNull()
    )

    def aggregate_layer(name: str, condition: Column, row_count: Column) -> Column:
        return F.struct(
            F.lit(name).alias("layer"),
            sum_counts_or_zero(F.when(condition, row_count)).alias("row_count"),
            sum_counts_or_zero(F.when(condition, F.col("units"))).alias("units"),
            total_or_zero(F.when(condition, F.col("net_sales_eur"))).alias(
                "net_sales_eur"
            ),
        ).alias(name)

    layers = actuals.agg(
        aggregate_layer("fact", F.lit(True), F.col("line_count")),
        aggregate_layer("enriched", matches_dimensions, F.col("line_count")),
        aggregate_layer("actual", F.col("territory_code").isNotNull(), F.lit(1)),
    )
    is_match = (F.col("units") == F.col("fact.units")) & (
        F.col("net_sales_eur") == F.col("fact.net_sales_eur")
    )
    return (
        layers.select("fact", F.inline(F.array(*layers.columns)))
        .withColumn("matches_fact", is_match)
        .drop("fact")
    )


def monthly_totals(model: SalesModel, first_month: int | None = None) -> DataFrame:
    """Return the enriched view's monthly line count, units and net sales, optionally starting at ``first_month``."""
    filters = {}
    if first_month is not None:
        filters["month_key"] = [
            month for month in list_months(model.calendar) if month >= first_month
        ]
    return evaluate(
        model, ["line_count", "units", "net_sales_eur"], ["month_key"], filters
    )


def version_totals(model: SalesModel) -> DataFrame:
    """Return row count and net sales for each version in the budget-versus-actual view, ranked by name."""
    by_version = budget_vs_actual(model).groupBy("version_name")
    totals = by_version.agg(
        F.count("*").alias("row_count"), total("net_sales_eur").alias("net_sales_eur")
    )
    version_names = union_by_name(
        plan.select("version_name") for plan in (model.budgets, model.forecasts)
    )
    ranked = rank_within_groups(
        totals, [], ["version_name"], "sort_rank", version_names
    )
    return ranked.withColumn("sort_rank", F.col("sort_rank").cast(INT))
