from collections import defaultdict
from itertools import product
from operator import itemgetter

import pytest

from salesloom.reports import pages, slicing, views
from salesloom.reports.measures import REPORT_MEASURES, evaluate
from salesloom.sources.dataset import Dataset
from tests.compare import assert_same_rows
from tests.tables import sale


@pytest.fixture
def model(dataset):
    """North has an Alpha sale in January and a return in March; South has Beta sales in January and February."""
    budget = [("KA", "TN", 1, 100), ("KB", "TS", 1, 50)]
    return dataset(
        stored_sales=[
            sale("X1", "2026-01-10", "KA", "CN", 10, 100, 5, 5),
            sale("X2", "2026-01-11", "KB", "CS", 5, 50),
            sale("X6", "2026-03-05", "KA", "CN", -2, -20),
            sale("X7", "2026-02-07", "KB", "CS", 6, 60),
        ],
        budget_sheet=[
            ("Budget 2026", month, *row)
            for month in range(202601, 202605)
            for row in budget
        ],
        market_sheet=[(202601, "Alpha", "TN", 1, 1000), (202601, "Beta", "TS", 1, 500)],
    )


def test_total_matches_budget_on_its_own_sales_months(model):
    measures = [
        "net_sales_eur",
        "gross_margin_eur",
        "budget_eur",
        "matched_budget_eur",
        "var_vs_budget_pct",
    ]
    assert_same_rows(
        evaluate(model, measures, ["region"], totals=[()]).collect(),
        [
            ("North", 70, 38, 400, 200, -0.65),
            ("South", 110, None, 200, 100, 0.1),
            (None, 180, 38, 600, 450, -0.6),
        ],
    )


def test_ytd_carries_forward_and_includes_months_before_filter(model):
    north_ytd = dict(
        evaluate(
            model, ["net_sales_ytd_eur"], ["month_key"], {"region": ["North"]}
        ).collect()
    )
    assert north_ytd == {
        202601: 90,
        202602: 90,
        **dict.fromkeys(range(202603, 202613), 70),
    }
    february_df = evaluate(
        model, ["net_sales_eur", "net_sales_ytd_eur"], filters={"month_key": [202602]}
    )
    assert february_df.collect() == [(60, 200)]


@pytest.mark.parametrize(
    ("filters", "market"),
    [
        ({"sku_code": ["KA"]}, 1500),
        ({"city": [None]}, 1500),
        ({"brand_name": ["Alpha"]}, 1000),
    ],
)
def test_only_brand_and_territory_filters_propagate_to_market(model, filters, market):
    assert evaluate(model, ["market_share_pct"], filters=filters).first()[
        0
    ] == pytest.approx(70 / market)


def test_grouping_level_distinguishes_null_member_from_total(model):
    result_df = evaluate(model, ["units"], ["sales_rep"], totals=[()], with_level=True)
    assert_same_rows(
        result_df.collect(), [(0, "Rep One", 8), (0, None, 11), (1, None, 19)]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"measures": ["profit"]},
        {"by": ["colour"]},
        {"filters": {"colour": []}},
        {"totals": [["year"]]},
    ],
)
def test_rejects_unknown_measures_and_attributes(model, arguments):
    with pytest.raises(ValueError, match="unknown"):
        evaluate(model, **{"measures": ["units"], **arguments})


def test_pages_apply_slicer_filters(model):
    march_north = pages.Selection(2026, 202603, ["North"])
    assert_same_rows(
        pages.region_performance(model, march_north)
        .select("region", "net_sales_eur", "sort_rank")
        .collect(),
        [("North", -20, 1), (None, -20, None)],
    )
    assert_same_rows(
        pages.brand_variance(model, march_north).drop("year", "sort_rank").collect(),
        [("Alpha", -20, -1.2, "unfavourable"), (None, -20, -1.2, "unfavourable")],
    )
    assert {
        row.net_sales_ytd_eur
        for row in pages.overview_kpis(model, march_north).collect()
    } == {70}


def test_trend_and_full_year_budget_ignore_month_filter(model):
    march_north = pages.Selection(2026, 202603, ["North"])
    trend_df = pages.monthly_trend(model, march_north).where("region IS NULL")
    assert {row.month_key: row.net_sales_eur for row in trend_df.collect()} == {
        202601: 90,
        202602: None,
        202603: -20,
        202604: None,
    }
    kpis_df = pages.budget_kpis(model, march_north).select(
        "net_sales_eur", "full_year_budget_eur"
    )
    assert kpis_df.collect() == [(-20, 400)] * 2


def test_monthly_totals_start_at_first_month(model):
    assert sorted(views.monthly_totals(model, first_month=202602).collect()) == [
        (202602, 1, 6, 60),
        (202603, 1, -2, -20),
    ]


SELECTIONS = [
    ([], {}, []),
    (["brand_name", "channel"], {"sku_code": ["K2"]}, [["channel"]]),
    (["quarter"], {"is_closed": ["Y"], "channel": ["Hospital", "Retail"]}, [[]]),
    (
        ["brand_name", "sku_name"],
        {"year": [2026], "country": ["Sudland"]},
        [["sku_name"], ["brand_name"]],
    ),
    (
        ["year", "sales_rep", "city"],
        {"status": ["Active", None]},
        [["year", "sales_rep"], ["city"]],
    ),
    (
        ["month_name", "status", "region", "channel"],
        {"quarter": ["Q2"]},
        [["status", "channel"], ["region"]],
    ),
]


@pytest.mark.parametrize(("by", "filters", "totals"), SELECTIONS)
def test_measures_match_reference_implementation(
    spark, awkward_dir, by, filters, totals
):
    model = Dataset(spark, awkward_dir)
    reference = ReferenceMeasures(model, filters)
    expected = [
        (level, *map(cell.get, by), *values)
        for level, grouping in enumerate([by, *totals])
        for cell in reference.cells(grouping)
        if (values := reference.measures(cell)) != (None,) * len(REPORT_MEASURES)
    ]
    assert expected
    assert_same_rows(
        evaluate(
            model, REPORT_MEASURES, by, filters, totals, with_level=True
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("by", "filters", "totals"),
    [(["brand_name", "customer_code"], {}, []), SELECTIONS[-1]],
)
def test_ratios_selected_without_denominators_match_reference(
    spark, awkward_dir, by, filters, totals
):
    model = Dataset(spark, awkward_dir)
    measures = ["net_sales_eur", "market_share_pct", "var_vs_budget_pct"]
    reference = ReferenceMeasures(model, filters)
    select_measures = itemgetter(*map(REPORT_MEASURES.index, measures))
    expected = [
        (level, *map(cell.get, by), *values)
        for level, grouping in enumerate([by, *totals])
        for cell in reference.cells(grouping)
        if (values := select_measures(reference.measures(cell))) != (None, None, None)
    ]
    assert_same_rows(
        evaluate(model, measures, by, filters, totals, with_level=True).collect(),
        expected,
    )


class ReferenceMeasures:
    """Reference implementation of the nine measures that filters dimensions and sums facts one cell at a time."""

    def __init__(self, model: Dataset, filters: dict):
        def to_dicts(df) -> list[dict]:
            return [row.asDict() for row in df.collect()]

        self.filters = filters
        self.sales = to_dicts(model.sales)
        self.market = to_dicts(model.market)
        self.products = to_dicts(model.products)
        self.budgets = [
            row
            for row in to_dicts(model.budgets)
            if (row["version_name"] or "").lower()[:6] == "budget"
        ]
        self.calendar = to_dicts(model.calendar)
        self.territories = to_dicts(model.territories)
        self.customers = to_dicts(
            model.customers.join(model.territories, "territory_code")
        )
        self.all_customers = to_dicts(model.customers)
        self.brands = to_dicts(slicing.get_distinct_brands(model.products))

    def cells(self, grouping: list[str]) -> list[dict]:
        keys_by_dimension = [
            {
                tuple((name, row[name]) for name in grouping if name in row)
                for row in self._chosen(members, {})
            }
            for members in (
                self.calendar,
                self._items(grouping),
                self._places(grouping),
            )
        ]
        return [dict(sum(parts, ())) for parts in product(*keys_by_dimension)]

    def measures(self, cell: dict) -> tuple:
        months = {row["month_key"] for row in self._chosen(self.calendar, cell)}
        costs = {
            row["sku_code"]: row["cogs_per_unit_eur"]
            for row in self._chosen(self.products, cell)
        }
        customers = {row["customer_code"] for row in self._chosen(self.customers, cell)}
        territories = {
            row["territory_code"] for row in self._chosen(self.territories, cell)
        }
        brands = {row["brand_name"] for row in self._chosen(self.brands, cell)}
        ytd_months = {
            row["month_key"]
            for row in self.calendar
            if 0 <= max(months) - row["month_key"] < 12
        }

        fact_values = defaultdict(list)
        for line in self.sales:
            if line["sku_code"] in costs and line["customer_code"] in customers:
                net = (
                    line["gross_sales_eur"] - line["discount_eur"] - line["rebate_eur"]
                )
                cost = costs[line["sku_code"]]
                fact_values["ytd"] += [net] * (line["month_key"] in ytd_months)
                if line["month_key"] in months:
                    fact_values["net"].append(net)
                    fact_values["units"].append(line["units"])
                    fact_values["margin"].append(
                        None if cost is None else net - line["units"] * cost
                    )
                    fact_values["selling months"].append(line["month_key"])
        for row in self.budgets + self.market:
            if row["month_key"] in months and row["territory_code"] in territories:
                if row.get("sku_code") in costs:
                    fact_values["budget"].append(row["net_sales_eur"])
                    fact_values["matched"] += [row["net_sales_eur"]] * (
                        row["month_key"] in fact_values["selling months"]
                    )
                if row.get("brand_name") in brands:
                    fact_values["market"].append(row["market_value_eur"])

        net, units, margin, market, budget, matched_budget, ytd = (
            _sum(fact_values[name])
            for name in ("net", "units", "margin", "market", "budget", "matched", "ytd")
        )
        variance = (
            _ratio(net - matched_budget, matched_budget) if matched_budget else None
        )
        return (
            net,
            units,
            margin,
            market,
            budget,
            _ratio(margin, net),
            _ratio(net, market),
            ytd,
            variance,
        )

    def _items(self, grouping: list[str]) -> list[dict]:
        return (
            self.products
            if slicing.filter_names(grouping, slicing.PRODUCT)
            else self.products + self.brands
        )

    def _places(self, grouping: list[str]) -> list[dict]:
        if not slicing.filter_names(grouping, slicing.CUSTOMER):
            return self.territories
        return (
            self.customers
            if slicing.filter_names([*grouping, *self.filters], slicing.TERRITORY)
            else self.all_customers
        )

    def _chosen(self, members: list[dict], cell: dict) -> list[dict]:
        conditions = [
            *self.filters.items(),
            *((name, [value]) for name, value in cell.items()),
        ]
        return [
            row
            for row in members
            if all(row[name] in values for name, values in conditions if name in row)
        ]


def _sum(values: list):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def _ratio(numerator, denominator) -> float | None:
    return (
        float(numerator) / float(denominator)
        if numerator is not None and denominator
        else None
    )
