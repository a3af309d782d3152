"""Evaluate sales, plan and market measures together for any grouping, filters and subtotals.

The fact tables have different grains, so they are never joined at row level. Each is scanned once and aggregated,
the aggregates are unioned, and ratios are computed last from the sums in each detail or total row.
A *shared* fact cannot be broken down by one of the grouping attributes, and is aggregated separately.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.money import ratio, relative_change, total
from salesloom.functions.text import is_budget_name
from salesloom.model import SalesModel
from salesloom.operators.calendar import cross_join_periods, list_months
from salesloom.operators.frames import union_by_name, sum_by
from salesloom.operators.joins import can_broadcast, lookup_join_null_safe
from salesloom.operators.partitioning import (
    repartition_by_keys,
    needs_more_tasks_than_cores,
)
from salesloom.reports.slicing import (
    ATTRIBUTES,
    CALENDAR,
    CUSTOMER,
    PRODUCT,
    Filters,
    Slice,
    filter_names,
    apply_filters,
)

NET_SALES = "net_sales_eur"
# Includes every version with a budget name, so two budgets for the same year are summed.
BUDGET = "budget_eur"
# Budget for only the months in which the group has sales, so open months don't show as a shortfall.
MATCHED_BUDGET = "matched_budget_eur"
# Net sales from January through the group's latest selected month, including months that are filtered out.
NET_SALES_YTD = "net_sales_ytd_eur"

SALES_SUMS = (
    "line_count",
    "units",
    "gross_sales_eur",
    "discount_eur",
    "rebate_eur",
    NET_SALES,
    "gross_margin_eur",
)
MARKET_SUMS = ("market_units", "market_value_eur")
BUDGET_SUMS = {"budget_units": "units", BUDGET: NET_SALES}

RATIOS: Mapping[str, tuple[Callable[[str, str], Column], str, str]] = {
    "gross_margin_pct": (ratio, "gross_margin_eur", NET_SALES),
    "market_share_pct": (ratio, NET_SALES, "market_value_eur"),
    "unit_share_pct": (ratio, "units", "market_units"),
    "asp_eur": (ratio, NET_SALES, "units"),
    "mean_line_eur": (ratio, NET_SALES, "line_count"),
    "var_vs_budget_pct": (relative_change, NET_SALES, MATCHED_BUDGET),
}
MEASURES = (
    *SALES_SUMS,
    *MARKET_SUMS,
    *BUDGET_SUMS,
    MATCHED_BUDGET,
    NET_SALES_YTD,
    *RATIOS,
)

# The nine measures that the report pages are built from.
REPORT_MEASURES = (
    NET_SALES,
    "units",
    "gross_margin_eur",
    "market_value_eur",
    BUDGET,
    "gross_margin_pct",
    "market_share_pct",
    NET_SALES_YTD,
    "var_vs_budget_pct",
)

LEVEL = "level"
_MONTH_COL = "_month"
_YEAR_COL = "_year"
_IN_PERIOD_COL = "_in_period"

Grouping = Sequence[str]
Levels = Mapping[int, Grouping]


@dataclass(frozen=True)
class _Fact:
    rows: DataFrame
    figures: Sequence[str]
    ignores: Sequence[Sequence[str]] = ()

    def reached(self, attributes: Grouping) -> list[str]:
        return [
            name
            for name in attributes
            if not any(name in dimension for dimension in self.ignores)
        ]


def build_subtotal_groupings(
    cube_cols: Grouping, always: Grouping = ()
) -> list[Grouping]:
    """Return the grouping sets that include ``always`` and omit at least one of ``cube_cols``."""
    return [
        (*always, *subset)
        for size in reversed(range(len(cube_cols)))
        for subset in combinations(cube_cols, size)
    ]


def evaluate(
    model: SalesModel,
    measures: Sequence[str],
    by: Grouping = (),
    filters: Filters | None = None,
    totals: Sequence[Grouping] = (),
    forecasts: Mapping[str, str | None] | None = None,
    keep_blank: bool = False,
    with_level: bool = False,
) -> DataFrame:
    """Compute ``measures`` grouped by the ``by`` attributes, returning one row per group.

    ``totals`` lists coarser grouping sets to add; the attributes they omit are null. ``with_level`` adds a
    column that is 0 for detail rows and n for the n-th total, to distinguish totals from null attribute values.
    ``forecasts`` maps additional measure names to the forecast version whose net sales they report.
    A sum over no rows is null. Rows whose measures are all null are dropped unless ``keep_blank`` is set.
    """
    filters = filters or {}
    forecasts = forecasts or {}
    _check_names(measures, [*MEASURES, *forecasts], "measure")
    _check_names([*by, *filters], ATTRIBUTES, "attribute")
    _check_names(
        [name for grouping in totals for name in grouping], by, "attribute of a total"
    )

    levels = dict(enumerate([by, *totals]))
    dim_cols = [name for name in by if name not in CALENDAR]
    sum_cols = list(
        dict.fromkeys(operand for name in measures for operand in _operands(name))
    )
    with_ytd = NET_SALES_YTD in sum_cols
    periods_df = _periods(
        model.calendar, filters, filter_names(by, CALENDAR), levels, with_ytd
    )
    months_df = periods_df.select(F.col(_MONTH_COL).alias("month_key"))
    model_slice = Slice(
        model,
        by,
        filters,
        list_months(months_df) if filter_names(filters, CALENDAR) else None,
    )

    facts = list(_iter_required_facts(model_slice, sum_cols, forecasts))
    shared_facts = [fact for fact in facts if fact.reached(dim_cols) != dim_cols]
    replicated_cols = {
        name
        for fact in shared_facts
        for name in fact.figures
        if keep_blank or name in measures
    }
    dfs = [
        _replicate_across_members(fact, model_slice, levels, periods_df)
        for fact in shared_facts
        if replicated_cols & {*fact.figures}
    ]
    if groupable_facts := [
        fact for fact in facts if fact.reached(dim_cols) == dim_cols
    ]:
        dfs.append(
            _sum_cells(groupable_facts, shared_facts, sum_cols, by, levels, periods_df)
        )
    agg_df = union_by_name(dfs)
    if len(dfs) > 1:
        agg_df = sum_by(agg_df, [LEVEL, *by], filter_names(sum_cols, agg_df.columns))
    for fact in shared_facts:
        if replicated_cols.isdisjoint(fact.figures) and filter_names(
            fact.figures, sum_cols
        ):
            # Only groups with sales need a denominator, so left join it instead of generating extra rows.
            denominators_df = _aggregate_shared_fact(fact, by, levels, periods_df)
            agg_df = lookup_join_null_safe(
                agg_df, denominators_df, [LEVEL, *fact.reached(by)], "left"
            )
    result_df = agg_df.select(
        *([LEVEL] if with_level else []), *by, *map(_measure_expr, measures)
    )
    return (
        result_df if keep_blank else result_df.dropna(how="all", subset=list(measures))
    )


def _check_names(names: Sequence[str], valid_names: Sequence[str], kind: str) -> None:
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
            )


def _operands(measure: str) -> Sequence[str]:
    return RATIOS[measure][1:] if measure in RATIOS else [measure]


def _measure_expr(name: str) -> Column:
    if name not in RATIOS:
        return F.col(name)
    formula, *operands = RATIOS[name]
    return formula(*operands).alias(name)


def _iter_required_facts(
    model_slice: Slice, sum_cols: Sequence[str], forecasts: Mapping[str, str]
) -> Iterator[_Fact]:
    """Yield the facts needed to compute ``sum_cols``. Other fact tables are never read."""
    model = model_slice.model
    required_cols = set(sum_cols)
    if NET_SALES_YTD in required_cols:
        required_cols |= {NET_SALES}
    if MATCHED_BUDGET in required_cols:
        required_cols |= {NET_SALES, BUDGET}

    if measure_cols := filter_names(SALES_SUMS, required_cols):
        yield _Fact(model_slice.sales(measure_cols), measure_cols)
    if measure_cols := filter_names(BUDGET_SUMS, required_cols):
        budget_df = model_slice.plan(
            model.budgets.where(is_budget_name()),
            {name: BUDGET_SUMS[name] for name in measure_cols},
        )
        yield _Fact(budget_df, measure_cols, [CUSTOMER])
    for name in filter_names(forecasts, required_cols):
        forecast_df = model.forecasts.where(F.col("version_name") == forecasts[name])
        yield _Fact(
            model_slice.plan(forecast_df, {name: NET_SALES}), [name], [CUSTOMER]
        )
    if measure_cols := filter_names(MARKET_SUMS, required_cols):
        yield _Fact(model_slice.market(measure_cols), measure_cols, [PRODUCT, CUSTOMER])


def _sum_cells(
    facts: list[_Fact],
    shared_facts: list[_Fact],
    sum_cols: Sequence[str],
    by: Grouping,
    levels: Levels,
    periods_df: DataFrame,
) -> DataFrame:
    """Aggregate the ``facts`` that support every grouping attribute, plus any matched budget from ``shared_facts``."""
    dim_cols = [name for name in by if name not in CALENDAR]
    with_ytd = NET_SALES_YTD in sum_cols
    measure_cols = [name for fact in facts for name in fact.figures]
    monthly_df = _build_monthly_facts(facts, by, levels, sum_first=with_ytd)
    if MATCHED_BUDGET in sum_cols or (with_ytd and len(levels) > 1):
        monthly_df = sum_by(monthly_df, [LEVEL, *dim_cols, _MONTH_COL], measure_cols)
    for fact in shared_facts:
        if MATCHED_BUDGET in sum_cols and BUDGET in fact.figures:
            join_keys = [LEVEL, *fact.reached(dim_cols), _MONTH_COL]
            monthly_df = lookup_join_null_safe(
                monthly_df,
                sum_by(_build_monthly_facts([fact], by, levels), join_keys, [BUDGET]),
                join_keys,
                "left",
            )
    if with_ytd and dim_cols:
        # Repartition while each group has one row per month and fact, to avoid a shuffle after the YTD join fans out.
        monthly_df = repartition_by_keys(monthly_df, dim_cols)

    joined_df = monthly_df.join(F.broadcast(periods_df), [LEVEL, _MONTH_COL])
    agg_cols = filter_names(sum_cols, [*measure_cols, MATCHED_BUDGET, NET_SALES_YTD])
    return joined_df.groupBy(LEVEL, *by).agg(
        *(_sum_over_period(name).alias(name) for name in agg_cols)
    )


def _aggregate_shared_fact(
    fact: _Fact, by: Grouping, levels: Levels, periods_df: DataFrame
) -> DataFrame:
    """Aggregate a fact's measures by level, period and the grouping attributes that apply to it."""
    joined_df = _build_monthly_facts([fact], by, levels).join(
        F.broadcast(periods_df.where(_IN_PERIOD_COL)), [LEVEL, _MONTH_COL]
    )
    agg_exprs = (_sum_over_period(name).alias(name) for name in fact.figures)
    return joined_df.groupBy(LEVEL, *fact.reached(by)).agg(*agg_exprs)


def _replicate_across_members(
    fact: _Fact, model_slice: Slice, levels: Levels, periods_df: DataFrame
) -> DataFrame:
    """Repeat a fact's unallocated totals for each member of a grouping dimension that doesn't apply to it.

    Every generated row is a result row. The members are repartitioned across tasks and the totals are the lookup
    side of the join; the sides are swapped if the totals are too large to broadcast.
    """
    agg_df = _aggregate_shared_fact(fact, model_slice.by, levels, periods_df)
    level_dfs = []
    period_keys = [LEVEL, *filter_names(model_slice.by, CALENDAR)]
    for level, grouping in levels.items():
        level_df = agg_df.where(F.col(LEVEL) == level)
        level_periods_df = periods_df.where(F.col(LEVEL) == level).select(period_keys)
        for dimension in fact.ignores:
            if filter_names(grouping, dimension):
                members_df, parent_cols = model_slice.members(dimension, grouping)
                num_partitions = int(
                    members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
                )
                member_periods_df = cross_join_periods(
                    members_df.repartition(num_partitions, *members_df.columns),
                    level_periods_df,
                )
                left_df, lookup_df = (
                    (member_periods_df, level_df)
                    if can_broadcast(level_df)
                    else (level_df, member_periods_df)
                )
                level_df = lookup_join_null_safe(
                    left_df, lookup_df, [*period_keys, *parent_cols]
                )
        level_dfs.append(level_df)
    return union_by_name(level_dfs)


def _build_monthly_facts(
    facts: list[_Fact], by: Grouping, levels: Levels, sum_first: bool = False
) -> DataFrame:
    """Union facts that support the same grouping attributes, keeping the month, and expand them to every level."""
    dim_cols = [name for name in facts[0].reached(by) if name not in CALENDAR]
    group_cols = [*dim_cols, _MONTH_COL]
    with_totals = len(levels) > 1
    fact_dfs = [
        fact.rows.select(*dim_cols, F.col("month_key").alias(_MONTH_COL), *fact.figures)
        for fact in facts
    ]
    if with_totals or sum_first:
        # Pre-aggregate, since each row is about to be replicated.
        fact_dfs = [
            sum_by(df, group_cols, fact.figures) for df, fact in zip(fact_dfs, facts)
        ]
    df = union_by_name(fact_dfs)
    if with_totals and needs_more_tasks_than_cores(df):
        # A task holds its groups once per level, so keep partitions small and merge all facts into one row per group.
        df = sum_by(
            repartition_by_keys(df, group_cols),
            group_cols,
            [name for fact in facts for name in fact.figures],
        )
    return _expand_grouping_levels(df, dim_cols, levels)


def _expand_grouping_levels(
    df: DataFrame, attributes: Grouping, levels: Levels
) -> DataFrame:
    """Replicate each row once per grouping level, setting the attributes that the level omits to null."""
    levels_by_attribute = {
        name: [level for level in levels if name in levels[level]]
        for name in attributes
    }
    level_expr = (
        F.explode(F.lit(list(levels))) if len(levels) > 1 else F.lit(min(levels))
    )
    return df.withColumn(LEVEL, level_expr).withColumns(
        {
            name: F.when(F.col(LEVEL).isin(level_ids), F.col(name))
            for name, level_ids in levels_by_attribute.items()
        }
    )


def _periods(
    calendar_df: DataFrame,
    filters: Filters,
    attributes: Grouping,
    levels: Levels,
    with_ytd: bool,
) -> DataFrame:
    """Map each month to its own period at every level and, if ``with_ytd``, to the YTD periods that include it.

    The result has at most thirteen rows per calendar month and level.
    """
    month_year_cols = [
        F.col("month_key").alias(_MONTH_COL),
        F.col("year").alias(_YEAR_COL),
    ]
    selected_df = apply_filters(calendar_df, filters, CALENDAR).select(
        *attributes, *month_year_cols
    )
    periods_df = _expand_grouping_levels(selected_df, attributes, levels).withColumn(
        _IN_PERIOD_COL, F.lit(True)
    )
    if not with_ytd:
        return periods_df
    period_ends_df = periods_df.groupBy(LEVEL, *attributes).agg(
        F.max(_MONTH_COL).alias("_end"),
        F.max_by(_YEAR_COL, _MONTH_COL).alias(_YEAR_COL),
    )
    ytd_df = period_ends_df.join(
        F.broadcast(calendar_df.select(*month_year_cols)), _YEAR_COL
    ).where(F.col(_MONTH_COL) <= F.col("_end"))
    return periods_df.unionByName(
        ytd_df.drop("_end").withColumn(_IN_PERIOD_COL, F.lit(False))
    )


def _sum_over_period(name: str) -> Column:
    in_period = F.col(_IN_PERIOD_COL)
    if name == NET_SALES_YTD:
        return total(F.when(~in_period, F.col(NET_SALES)))
    if name == MATCHED_BUDGET:
        return total(F.when(in_period & F.col(NET_SALES).isNotNull(), F.col(BUDGET)))
    period_value = F.when(in_period, F.col(name))
    return total(period_value) if name.endswith("_eur") else F.sum(period_value)
