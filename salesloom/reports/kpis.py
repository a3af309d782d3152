"""Commercial KPIs and drill-downs.

Sales-only KPIs join just the dimensions they report on, and drop only the lines with no match in those dimensions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import MONTH_KEY_YEAR_STEP, month_of_year
from salesloom.functions.money import (
    cost_of_goods,
    net_sales,
    ratio,
    relative_change,
    total,
)
from salesloom.model import SalesModel
from salesloom.operators.calendar import join_calendar, cross_join_periods, is_closed
from salesloom.operators.joins import join_attributes, join_null_safe
from salesloom.operators.ordering import rank_within_groups
from salesloom.reports.measures import BUDGET, NET_SALES, evaluate
from salesloom.reports.views import line_total_exprs, with_net_sales
from salesloom.schemas import BIGINT, INT, LINE_AMOUNTS

# 2^13 registers per sketch give a standard error of about 1.1 percent.
SKETCH_BITS = 13

_PRODUCT_LEVELS = {"therapeutic_area": "area", "brand_name": "brand", "sku_code": "sku"}
_GEOGRAPHY = ("country", "region", "territory_code")
_TIME = ("year", "quarter", "month_key")


def product_hierarchy_margin(model: SalesModel) -> DataFrame:
    """Return yearly units, net sales and margin by SKU, brand, therapeutic area and overall.

    Products with no cost contribute to net sales but not to margin.
    """
    lines_df = join_calendar(with_net_sales(model.sales), model.calendar, "year")
    sku_df = lines_df.groupBy("year", "sku_code").agg(*line_total_exprs())
    sku_df = join_attributes(
        sku_df,
        model.products,
        "sku_code",
        "therapeutic_area",
        "brand_name",
        "cogs_per_unit_eur",
    )
    hierarchy = list(_PRODUCT_LEVELS)
    grouped = sku_df.groupingSets(
        [["year", *level] for level in _prefixes(hierarchy)], "year", *hierarchy
    )
    level_labels = F.lit([*reversed(_PRODUCT_LEVELS.values()), "total"])
    agg_df = grouped.agg(
        level_labels[F.bit_count(F.grouping_id())].alias("level"),
        F.sum("units").alias("units"),
        total(NET_SALES).alias(NET_SALES),
        total(F.col(NET_SALES) - cost_of_goods()).alias("gross_margin_eur"),
    )
    margin_pct = ratio("gross_margin_eur", NET_SALES).alias("gross_margin_pct")
    return agg_df.select(
        "year", "level", *hierarchy, "units", NET_SALES, "gross_margin_eur", margin_pct
    )


def geography_calendar_totals(model: SalesModel) -> DataFrame:
    """Return line count, units and net sales for every combination of geography level and calendar level."""
    monthly_df = join_attributes(
        _aggregate_by_territory_and_month(model),
        model.territories,
        "territory_code",
        "country",
        "region",
    )
    grouping_sets = [
        [*geo_cols, *time_cols]
        for geo_cols in _prefixes(_GEOGRAPHY)
        for time_cols in _prefixes(_TIME)
    ]
    return monthly_df.groupingSets(grouping_sets, *_GEOGRAPHY, *_TIME).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        total(NET_SALES).alias(NET_SALES),
    )


def sales_per_rep(model: SalesModel) -> DataFrame:
    """Return yearly net sales per territory with its sales rep's total, which is null for vacant territories."""
    keys = ["year", "territory_code"]
    yearly_sales_df = (
        _aggregate_by_territory_and_month(model)
        .groupBy(*keys)
        .agg(total(NET_SALES).alias(NET_SALES))
    )
    territories_df = model.territories.select("territory_code", "sales_rep")
    has_rep = F.col("sales_rep").isNotNull()
    rep_window = Window.partitionBy("year", "sales_rep")
    return (
        cross_join_periods(territories_df, model.calendar.select("year"))
        .join(yearly_sales_df, keys, "left")
        .withColumn("rep_net_eur", F.when(has_rep, F.sum(NET_SALES).over(rep_window)))
        .withColumn(
            "rep_territories", F.when(has_rep, F.count("*").over(rep_window).cast(INT))
        )
    )


def customer_scorecard(model: SalesModel) -> DataFrame:
    """Return each customer's yearly sales and margin, with its sales share and rank within its territory."""
    group_cols = ["year", "territory_code"]
    measures = ["units", NET_SALES, "gross_margin_eur", "gross_margin_pct"]
    customer_sales_df = evaluate(
        model, measures, ["year", "customer_code", "territory_code", "channel"]
    )
    order_by = [F.desc(NET_SALES), "customer_code"]
    ranked_df = rank_within_groups(
        customer_sales_df, group_cols, order_by, "territory_rank", model.customers
    )
    shares_df = _with_share_of_sales(ranked_df, group_cols, "territory_share_pct")
    return shares_df.select(
        *customer_sales_df.columns, "territory_share_pct", "territory_rank"
    )


def top_brands(model: SalesModel, count: int = 10) -> DataFrame:
    """Return each year's top ``count`` brands by net sales, per region and overall (null region)."""
    group_cols = ["year", "region"]
    brand_sales_df = evaluate(
        model, [NET_SALES], [*group_cols, "brand_name"], totals=[["year", "brand_name"]]
    )
    # Spark applies the rank limit in each task before the shuffle, so no task sorts a whole window partition.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc(NET_SALES), "brand_name"
    )
    return (
        _with_share_of_sales(brand_sales_df, group_cols, "share_of_sales_pct")
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .where(F.col("sales_rank") <= count)
        .select(
            *group_cols, "sales_rank", "brand_name", NET_SALES, "share_of_sales_pct"
        )
    )


def average_selling_price(model: SalesModel) -> DataFrame:
    """Return net sales per unit by SKU, channel and month, and its ratio to the list price."""
    keys = ["sku_code", "channel", "month_key"]
    lines_df = join_attributes(
        with_net_sales(model.sales), model.customers, "customer_code", "channel"
    )
    agg_df = lines_df.groupBy(*keys).agg(*line_total_exprs())
    price = ratio(NET_SALES, "units")
    return join_attributes(agg_df, model.products, "sku_code", "list_price_eur").select(
        *keys,
        "units",
        NET_SALES,
        price.alias("asp_eur"),
        ratio(price, "list_price_eur").alias("price_to_list_pct")
    )


def gross_to_net(model: SalesModel) -> DataFrame:
    """Return discounts and rebates as a share of gross sales, by quarter, brand and channel."""
    lines_df = join_attributes(model.sales, model.customers, "customer_code", "channel")
    lines_df = join_attributes(lines_df, model.products, "sku_code", "brand_name")
    lines_df = join_calendar(lines_df, model.calendar, "year", "quarter")
    deductions = F.col("discount_eur") + F.col("rebate_eur")
    return (
        lines_df.groupBy("year", "quarter", "brand_name", "channel")
        .agg(*(total(amount).alias(amount) for amount in LINE_AMOUNTS))
        .withColumns(
            {
                NET_SALES: net_sales(),
                "gross_to_net_pct": ratio(deductions, "gross_sales_eur"),
            }
        )
    )


def sales_returns(sales_df: DataFrame) -> DataFrame:
    """Compute the volume, value and rate of returns (lines with negative units) for each SKU and month with any."""
    units = F.col("units")
    grouped = with_net_sales(sales_df).groupBy("sku_code", "month_key")
    returned_units = F.sum(F.when(units < 0, units))
    return grouped.agg(
        F.count("*").alias("line_count"),
        F.count_if(units < 0).alias("return_lines"),
        returned_units.alias("returned_units"),
        total(F.when(units < 0, F.col(NET_SALES))).alias("returned_net_eur"),
        F.sum(units).alias("net_units"),
        ratio(-returned_units, F.sum(F.when(units > 0, units))).alias("return_rate"),
    ).where(F.col("return_lines") > 0)


def yoy_growth(
    model: SalesModel, by: Sequence[str] = ("brand_name", "region")
) -> DataFrame:
    """Return monthly net sales with year-over-year growth, which is null if the prior-year month had no sales."""
    prior_year_window = (
        Window.partitionBy(*by)
        .orderBy("month_key")
        .rangeBetween(-MONTH_KEY_YEAR_STEP, -MONTH_KEY_YEAR_STEP)
    )
    return (
        evaluate(model, [NET_SALES], [*by, "month_key"])
        .withColumn("prior_net_eur", F.sum(NET_SALES).over(prior_year_window))
        .withColumn("yoy_growth_pct", relative_change(NET_SALES, "prior_net_eur"))
    )


def run_rate_vs_budget(model: SalesModel) -> DataFrame:
    """Annualize each brand's YTD net sales as of the last closed month and compare with its full-year budget."""
    closed_months_df = model.calendar.where(is_closed())
    month, year = closed_months_df.agg(
        F.max("month_key"), F.max_by("year", "month_key")
    ).first()
    as_of = F.lit(month).cast(BIGINT)
    monthly_df = evaluate(
        model, [NET_SALES, BUDGET], ["brand_name", "month_key"], {"year": [year]}
    )
    brand_totals_df = monthly_df.groupBy("brand_name").agg(
        total(F.when(F.col("month_key") <= as_of, F.col(NET_SALES))).alias(
            "ytd_net_eur"
        ),
        total(BUDGET).alias("full_year_budget_eur"),
    )
    run_rate = ratio(F.col("ytd_net_eur") * 12, month_of_year(as_of))
    return brand_totals_df.dropna(
        how="all", subset=["ytd_net_eur", "full_year_budget_eur"]
    ).select(
        "brand_name",
        as_of.alias("as_of_month"),
        "ytd_net_eur",
        run_rate.alias("run_rate_eur"),
        "full_year_budget_eur",
        relative_change(run_rate, "full_year_budget_eur").alias("gap_pct"),
    )


def active_customers(model: SalesModel) -> DataFrame:
    """Estimate distinct purchasing customers per year, quarter and brand; a null quarter or brand marks a total.

    Builds one HyperLogLog sketch per quarter and brand. Totals merge the sketches, so each total counts
    a customer only once.
    """
    keys = ["year", "quarter", "brand_name"]
    purchases_df = model.sales.where(F.col("units") > 0).withColumn(
        "account", F.xxhash64("customer_code")
    )
    lines_df = join_attributes(purchases_df, model.products, "sku_code", "brand_name")
    sketches_df = (
        join_calendar(lines_df, model.calendar, "year", "quarter")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("account", SKETCH_BITS).alias("accounts"),
        )
    )
    grouping_sets = [keys, ["year", "quarter"], ["year", "brand_name"], ["year"]]
    return sketches_df.groupingSets(grouping_sets, *keys).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("customers_estimate"),
    )


def _aggregate_by_territory_and_month(model: SalesModel) -> DataFrame:
    lines_df = join_attributes(
        with_net_sales(model.sales), model.customers, "customer_code", "territory_code"
    )
    monthly_df = lines_df.groupBy("territory_code", "month_key").agg(
        *line_total_exprs()
    )
    return join_calendar(monthly_df, model.calendar, "year", "quarter")


def _with_share_of_sales(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's share of its group's net sales, without shuffling the whole group to one task.

    The broadcast table has just one row per calendar year and sales territory or region.
    """
    totals_df = df.groupBy(*group_cols).agg(F.sum(NET_SALES).alias("_group_net"))
    joined_df = join_null_safe(df, F.broadcast(totals_df), group_cols)
    return joined_df.select(
        *df.columns, ratio(NET_SALES, "_group_net").alias(output_col)
    )


def _prefixes(hierarchy: Sequence[str]) -> list[Sequence[str]]:
    return [hierarchy[:depth] for depth in range(len(hierarchy) + 1)]
