"""Tables for the management report's overview page, budget page and slicers.

Page tables are filtered by the user's ``Selection``. A null month, region or brand marks a total row.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.money import variance_flag
from salesloom.model import SalesModel
from salesloom.operators.calendar import cross_join_periods
from salesloom.operators.frames import create_literal_df, union_by_name
from salesloom.operators.joins import join_null_safe
from salesloom.operators.ordering import rank_within_groups
from salesloom.reports.measures import (
    BUDGET,
    LEVEL,
    NET_SALES,
    NET_SALES_YTD,
    evaluate,
    build_subtotal_groupings,
)
from salesloom.reports.slicing import CALENDAR, TERRITORY, Filters, apply_filters
from salesloom.schemas import INT

VARIANCE = "var_vs_budget_pct"


@dataclass(frozen=True)
class Selection:
    """The state of the three slicers. ``None`` selects everything; ``month`` is a month key."""

    year: int | None = None
    month: int | None = None
    regions: Collection[str] | None = None

    @property
    def filters(self) -> Filters:
        period_values = {"year": self.year, "month_key": self.month}
        period_filters = {
            name: [value] for name, value in period_values.items() if value is not None
        }
        return (
            period_filters
            if self.regions is None
            else {**period_filters, "region": self.regions}
        )

    @property
    def all_months(self) -> "Selection":
        return replace(self, month=None)


DEFAULT_SELECTION = Selection()


def overview_kpis(
    model: SalesModel, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the four overview KPIs for each combination of year, month and region in the selection."""
    measures = [NET_SALES_YTD, "gross_margin_pct", "market_share_pct", VARIANCE]
    return _with_variance_flag(
        _filter_selected_month(
            _evaluate_filter_combinations(model, measures, selection), selection
        )
    )


def budget_kpis(
    model: SalesModel, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the budget page KPIs for each filter combination in the selection. Only the budget ignores the month."""
    kpis_df = _evaluate_filter_combinations(
        model, [NET_SALES, BUDGET, VARIANCE], selection
    )
    year_budget = F.max(F.when(F.col("month_key").isNull(), F.col(BUDGET)))
    full_year_budget = year_budget.over(Window.partitionBy("year", "region")).alias(
        "full_year_budget_eur"
    )
    result_df = kpis_df.select(
        "year", "month_key", "region", NET_SALES, full_year_budget, VARIANCE
    )
    return _with_variance_flag(_filter_selected_month(result_df, selection))


def monthly_trend(
    model: SalesModel, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return monthly net sales and budget, per region and overall. Both pages chart this without the month filter."""
    month_cols = ["month_key", "year", "month_start"]
    monthly_df = evaluate(
        model,
        [NET_SALES, BUDGET],
        [*month_cols, "region"],
        selection.all_months.filters,
        [month_cols],
    )
    return monthly_df.select(
        "month_key", "region", "year", "month_start", NET_SALES, BUDGET
    )


def region_performance(
    model: SalesModel, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Rank regions with sales by yearly net sales, highest first, with their margin, market share and variance."""
    measures = [NET_SALES, "gross_margin_pct", "market_share_pct", VARIANCE]
    return _build_ranking(
        model, measures, "region", model.territories, F.desc(NET_SALES), selection
    )


def brand_variance(
    model: SalesModel, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return yearly net sales and budget variance for brands with sales, ranked worst variance first."""
    order_by = F.asc_nulls_last(VARIANCE)
    return _build_ranking(
        model, [NET_SALES, VARIANCE], "brand_name", model.products, order_by, selection
    )


def brand_sku_sales(
    model: SalesModel, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Rank brands by net sales within each year, and SKU names within each brand."""
    brand_keys = ["year", "brand_name"]
    sales_df = evaluate(
        model, [NET_SALES], [*brand_keys, "sku_name"], selection.filters, [brand_keys]
    )
    hierarchy_df = sales_df.withColumn(
        "parent", F.when(F.col("sku_name").isNotNull(), F.col("brand_name"))
    )
    order_by = [F.desc(NET_SALES), "brand_name", "sku_name"]
    ranked_df = rank_within_groups(
        hierarchy_df, ["year", "parent"], order_by, "sort_rank", model.products
    )
    return ranked_df.select(*sales_df.columns, F.col("sort_rank").cast(INT))


def slicer_members(model: SalesModel) -> DataFrame:
    """Return the year, month and region slicer options in display order. Months sort by date, not by name."""
    calendar_df = model.calendar

    def build_options(
        slicer: str, df: DataFrame, label_col: str, sort_key: Column
    ) -> DataFrame:
        grouped = df.groupBy(
            F.lit(slicer).alias("slicer"),
            F.col(label_col).cast("string").alias("label"),
        )
        return grouped.agg(F.min(sort_key).alias("place"))

    options_df = union_by_name(
        [
            build_options("year", calendar_df, "year", F.col("year")),
            build_options(
                "month", calendar_df, "month_name", F.unix_date("month_start")
            ),
            build_options("region", model.territories, "region", F.lit(0)),
        ]
    )
    rank_window = Window.partitionBy("slicer").orderBy("place", "label")
    return options_df.select(
        "slicer", "label", F.row_number().over(rank_window).alias("sort_rank")
    )


def _build_ranking(
    model: SalesModel,
    measures: Sequence[str],
    attribute: str,
    dimension_df: DataFrame,
    order_by: Column,
    selection: Selection,
) -> DataFrame:
    """Rank the ``attribute`` values that have sales within each year, and include an unranked yearly total."""
    measures_df = evaluate(
        model,
        measures,
        ["year", attribute],
        selection.filters,
        [["year"]],
        with_level=True,
    )
    with_sales_df = _with_variance_flag(measures_df.where(F.col(NET_SALES).isNotNull()))
    ranked_df = rank_within_groups(
        with_sales_df, ["year", LEVEL], [order_by, attribute], "sort_rank", dimension_df
    )
    return ranked_df.withColumn(
        "sort_rank", F.when(F.col(LEVEL) == 0, F.col("sort_rank").cast(INT))
    ).drop(LEVEL)


def _evaluate_filter_combinations(
    model: SalesModel, measures: Sequence[str], selection: Selection
) -> DataFrame:
    """Evaluate measures by year, month and region, including month and region totals and combinations with no data."""
    filters = selection.all_months.filters
    keys = ["year", "month_key", "region"]
    measures_df = evaluate(
        model,
        measures,
        keys,
        filters,
        build_subtotal_groupings(["month_key", "region"], always=["year"]),
    )

    months_df = apply_filters(model.calendar, filters, CALENDAR)
    periods_df = months_df.select(
        "year", F.explode(F.array("month_key", F.lit(None))).alias("month_key")
    )
    regions_df = (
        apply_filters(model.territories, filters, TERRITORY).select("region").distinct()
    )
    null_region_df = create_literal_df(
        regions_df.sparkSession, [{"region": None}], "region string"
    )
    combinations_df = cross_join_periods(
        regions_df.union(null_region_df), periods_df
    ).select(*keys)
    return join_null_safe(combinations_df, measures_df, keys, "left")


def _filter_selected_month(df: DataFrame, selection: Selection) -> DataFrame:
    return (
        df
        if selection.month is None
        else df.where(F.col("month_key") == selection.month)
    )


def _with_variance_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("variance_flag", variance_flag(VARIANCE))
