"""Named report queries over a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.money import variance_flag
from salesloom.reports import kpis, pages, views
from salesloom.reports.measures import (
    BUDGET,
    LEVEL,
    MATCHED_BUDGET,
    NET_SALES,
    NET_SALES_YTD,
    REPORT_MEASURES,
    evaluate,
    build_subtotal_groupings,
)
from salesloom.reports.pages import VARIANCE
from salesloom.reports.slicing import Filters
from salesloom.sources.dataset import Dataset

_SALES_AGAINST_BUDGET_AND_MARKET = (
    NET_SALES,
    BUDGET,
    "market_value_eur",
    "market_share_pct",
    VARIANCE,
)

FIRST_HALF_INSTITUTIONAL = {
    "year": [2026],
    "quarter": ["Q1", "Q2"],
    "status": ["Active"],
    "channel": ["Hospital", "Tender"],
}
RECENT_ACTIVE_PRODUCTS = {"year": [2025, 2026], "status": ["Active"]}


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored invoice line enriched with dimension attributes, net sales, cost and margin."""
    return views.sales_enriched(Dataset(spark, data_dir))


def actuals_at_plan_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, units and net sales to the plan grain: month, SKU and territory."""
    dataset = Dataset(spark, data_dir)
    return views.actuals_at_plan_grain(dataset.sales, dataset.customers)


def budget_vs_actual_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals at plan grain and all budget and forecast rows in long format."""
    return views.budget_vs_actual(Dataset(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals of both reporting views with the sales fact table."""
    return views.control_totals(Dataset(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, units and net sales per month, for validating each load."""
    return views.monthly_totals(Dataset(spark, data_dir))


def version_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count and net sales for each plan version and for actuals."""
    return views.version_totals(Dataset(spark, data_dir))


def market_share_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales as a share of market value by brand, territory and month."""
    measures = [NET_SALES, "market_value_eur", "market_share_pct"]
    return evaluate(
        Dataset(spark, data_dir),
        measures,
        ["brand_name", "territory_code", "month_key"],
    )


def market_share_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's share of market volume by region and quarter."""
    measures = ["units", "market_units", "unit_share_pct"]
    return evaluate(
        Dataset(spark, data_dir), measures, ["year", "quarter", "brand_name", "region"]
    )


def net_sales_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date net sales per SKU and territory, carried forward through months with no sales."""
    by = ["sku_code", "territory_code", "month_key"]
    return evaluate(Dataset(spark, data_dir), [NET_SALES, NET_SALES_YTD], by)


def budget_variance_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly budget variance per SKU and territory, computed over months with sales."""
    measures = [NET_SALES, BUDGET, MATCHED_BUDGET, VARIANCE]
    measures_df = evaluate(
        Dataset(spark, data_dir), measures, ["year", "sku_code", "territory_code"]
    )
    return measures_df.withColumn("variance_flag", variance_flag(VARIANCE))


def channel_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's yearly sales with the total budget and market, which have no channel dimension."""
    return evaluate(
        Dataset(spark, data_dir), _SALES_AGAINST_BUDGET_AND_MARKET, ["year", "channel"]
    )


def sliced_measures(
    spark: SparkSession, data_dir: str, filters: Filters = FIRST_HALF_INSTITUTIONAL
) -> DataFrame:
    """Return sales, budget and market measures by brand and country, using the filters that apply to each fact."""
    by = ["brand_name", "country"]
    return evaluate(
        Dataset(spark, data_dir), _SALES_AGAINST_BUDGET_AND_MARKET, by, filters
    )


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nine report measures by month, brand and region, with subtotals over brand, region and both."""
    totals = build_subtotal_groupings(["brand_name", "region"], always=["month_key"])
    by = ["month_key", "brand_name", "region"]
    return evaluate(Dataset(spark, data_dir), REPORT_MEASURES, by, totals=totals)


def evaluate_any_selection(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = REPORT_MEASURES,
    by: Sequence[str] = ("year", "quarter", "therapeutic_area", "channel"),
    filters: Filters = RECENT_ACTIVE_PRODUCTS,
    totals: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Build an ad hoc pivot table. By default every prefix of ``by`` gets a subtotal, as in a rollup.

    The ``grouped_by`` column lists each row's grouping attributes.
    """
    if totals is None:
        totals = [by[:depth] for depth in reversed(range(len(by)))]
    measures_df = evaluate(
        Dataset(spark, data_dir), measures, by, filters, totals, with_level=True
    )
    labels = F.lit([",".join(grouping) for grouping in (by, *totals)])
    return measures_df.select(labels[F.col(LEVEL)].alias("grouped_by"), *by, *measures)


def brand_region_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, units, net sales and mean line value by brand, region and month."""
    measures = ["line_count", "units", NET_SALES, "mean_line_eur"]
    return evaluate(
        Dataset(spark, data_dir), measures, ["brand_name", "region", "month_key"]
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return YTD sales, margin, market share and variance for every combination of year, month and region."""
    return pages.overview_kpis(Dataset(spark, data_dir))


def budget_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales, full-year budget and variance for every combination of year, month and region."""
    return pages.budget_kpis(Dataset(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net sales and budget, per region and overall."""
    return pages.monthly_trend(Dataset(spark, data_dir))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly net sales, margin, market share and budget variance per region."""
    return pages.region_performance(Dataset(spark, data_dir))


def brand_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by budget variance within each year, worst first, and include a total row."""
    return pages.brand_variance(Dataset(spark, data_dir))


def brand_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by yearly net sales, with a drill-down to SKU names."""
    return pages.brand_sku_sales(Dataset(spark, data_dir))


def slicer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and region slicer options in display order."""
    return pages.slicer_members(Dataset(spark, data_dir))


def product_hierarchy_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly units, net sales and margin at every level of the product hierarchy."""
    return kpis.product_hierarchy_margin(Dataset(spark, data_dir))


def geography_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for all sixteen combinations of geography level and calendar level."""
    return kpis.geography_calendar_totals(Dataset(spark, data_dir))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's yearly net sales and margin, with its sales share and rank within its territory."""
    return kpis.customer_scorecard(Dataset(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten brands by net sales, per region and overall."""
    return kpis.top_brands(Dataset(spark, data_dir))


def average_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales per unit by SKU, channel and month, and its ratio to the list price."""
    return kpis.average_selling_price(Dataset(spark, data_dir))


def gross_to_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounts and rebates as a share of gross sales, by quarter, brand and channel."""
    return kpis.gross_to_net(Dataset(spark, data_dir))


def sales_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume, value and rate of returns per SKU and month."""
    return kpis.sales_returns(Dataset(spark, data_dir).sales)


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth in monthly net sales by brand and region."""
    return kpis.yoy_growth(Dataset(spark, data_dir))


def sales_per_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly net sales per territory and sales rep, including vacant territories."""
    return kpis.sales_per_rep(Dataset(spark, data_dir))


def run_rate_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's annualized year-to-date sales with its full-year budget."""
    return kpis.run_rate_vs_budget(Dataset(spark, data_dir))


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct purchasing customers per brand, quarter and year, with totals."""
    return kpis.active_customers(Dataset(spark, data_dir))
