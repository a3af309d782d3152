"""Test the commercial KPIs against hand-calculated results. Accounting periods are closed through February 2026."""

import pytest

from salesloom.catalogue import QUERIES
from tests.compare import assert_same_rows
from tests.tables import MASTERS, calendar, product, sale, write_tables

# Net sales: Alpha has 80 in January 2025, 120 in December, 90 in January 2026 and a return of 20 in February.
# Beta has 70.
CASE = {
    **MASTERS,
    "calendar_months": calendar(202501, 202612, closed_through=202602),
    "product_master": [
        product("KA", "Alpha", loe_date="2026-01-20"),
        product("KB", "Beta"),
    ],
    "territory_master": [
        *MASTERS["territory_master"],
        ("TW", "Coast", "North", "Norland", "Rep One", None),
    ],
    "plan_versions": [("FC 2026-Q2", "Forecast", 2026, 202512)],
    "stored_sales": [
        sale("X1", "2025-01-10", "KA", "CN", 8, 80),
        sale("X2", "2025-12-10", "KA", "CN", 12, 120),
        sale("X3", "2026-01-10", "KA", "CN", 10, 100, discount=6),
        sale("X4", "2026-01-31", "KA", "CN", 0, 0, rebate=4),
        sale("X5", "2026-02-10", "KA", "CN", -2, -20),
        sale("X6", "2026-02-10", "KB", "CS", 5, 70),
    ],
    "budget_sheet": [
        ("Budget 2026", 202601, "KA", "TN", 1, 100),
        ("Budget 2026", 202612, "KA", "TN", 1, 500),
        ("budget extra", 202602, "KB", "TS", 1, 72),
    ],
    "forecast_sheet": [
        ("FC 2026-Q1", 202601, "KA", "TN", 9, 100),
        ("FC 2026-Q1", 202601, "KA", "TW", 1, 5),
        ("FC 2026-Q2", 202601, "KA", "TN", 7, 72),
        ("FC 2026-Q2", 202602, "KB", "TS", 5, 70),
    ],
    "market_sheet": [(202601, "Alpha", "TN", 30, 1), (202603, "Alpha", "TW", 10, 1)],
}

EXPECTED = {
    # The late rebate has no units but lowers January's price: 90 / 10, against a list price of 10.
    "average_selling_price": [
        ("KA", "Hospital", 202501, 8, 80, 10.0, 1.0),
        ("KA", "Hospital", 202512, 12, 120, 10.0, 1.0),
        ("KA", "Hospital", 202601, 10, 90, 9.0, 0.9),
        ("KA", "Hospital", 202602, -2, -20, 10.0, 1.0),
        ("KB", "Retail", 202602, 5, 70, 14.0, 1.4),
    ],
    # The return reduces the quarter's gross sales: (6 + 4) / 80.
    "gross_to_net": [
        (2025, "Q1", "Alpha", "Hospital", 80, 0, 0, 80, 0.0),
        (2025, "Q4", "Alpha", "Hospital", 120, 0, 0, 120, 0.0),
        (2026, "Q1", "Alpha", "Hospital", 80, 6, 4, 70, 0.125),
        (2026, "Q1", "Beta", "Retail", 70, 0, 0, 70, 0.0),
    ],
    # Alpha is 10% below budget; Beta is less than 5% below.
    "plan_variances": [
        ("Alpha", "North", 202501, 80, *[None] * 7),
        ("Alpha", "North", 202512, 120, *[None] * 7),
        ("Alpha", "North", 202601, 90, 100, 72, -10, -0.1, 18, 0.25, "red"),
        ("Alpha", "North", 202602, -20, *[None] * 7),
        ("Alpha", "North", 202612, None, 500, *[None] * 6),
        ("Beta", "South", 202602, 70, 72, 70, -2, -2 / 72, 0, 0.0, "amber"),
    ],
    # Alpha's error is 18 / 90 in January and 100% in February, which has no forecast.
    "forecast_mape": [
        ("FC 2026-Q2", "Alpha", 2, 70, 72, 0.6),
        ("FC 2026-Q2", "Beta", 1, 70, 70, 0.0),
    ],
    "forecast_revision": [
        ("KA", "TN", 100, 72, -28, -2, "lowered"),
        ("KA", "TW", 5, None, -5, -1, "dropped"),
        ("KB", "TS", None, 70, 70, 5, "added"),
    ],
    # Only January has prior-year sales to compare with: (90 - 80) / 80.
    "yoy_growth": [
        ("Alpha", "North", 202501, 80, None, None),
        ("Alpha", "North", 202512, 120, None, None),
        ("Alpha", "North", 202601, 90, 80, 0.125),
        ("Alpha", "North", 202602, -20, None, None),
        ("Beta", "South", 202602, 70, None, None),
    ],
    # Market units include March and the Coast territory, although neither has sales: 8 / 40.
    "market_share_by_units": [
        (2025, "Q1", "Alpha", "North", 8, None, None),
        (2025, "Q4", "Alpha", "North", 12, None, None),
        (2026, "Q1", "Alpha", "North", 8, 40, 0.2),
        (2026, "Q1", "Beta", "South", 5, None, None),
    ],
    # The baseline is 2 units per month: 12 units sold from July to December.
    "loe_erosion_curve": [
        ("Alpha", 202601, 0, 10, 2.0, 5.0),
        ("Alpha", 202602, 1, -2, 2.0, -1.0),
    ],
    "sales_per_rep": [
        (2025, "TN", "Rep One", 200, 200, 2),
        (2025, "TW", "Rep One", None, 200, 2),
        (2025, "TS", None, None, None, None),
        (2026, "TN", "Rep One", 70, 70, 2),
        (2026, "TW", "Rep One", None, 70, 2),
        (2026, "TS", None, 70, None, None),
    ],
    # The run rate uses both elapsed months, even for Beta, which has sales in only one: 70 / 2 * 12.
    "run_rate_vs_budget": [
        ("Alpha", 202602, 70, 420.0, 600, -0.3),
        ("Beta", 202602, 70, 420.0, 72, 348 / 72),
    ],
    # The brands tie in 2026, so brand name is the tiebreaker.
    "top_brands": [
        (2025, None, 1, "Alpha", 200, 1.0),
        (2025, "North", 1, "Alpha", 200, 1.0),
        (2026, None, 1, "Alpha", 70, 0.5),
        (2026, None, 2, "Beta", 70, 0.5),
        (2026, "North", 1, "Alpha", 70, 1.0),
        (2026, "South", 1, "Beta", 70, 1.0),
    ],
    "brand_region_consolidation": [
        ("Alpha", "North", 202501, 1, 8, 80, 80.0),
        ("Alpha", "North", 202512, 1, 12, 120, 120.0),
        ("Alpha", "North", 202601, 2, 10, 90, 45.0),
        ("Alpha", "North", 202602, 1, -2, -20, -20.0),
        ("Beta", "South", 202602, 1, 5, 70, 70.0),
    ],
}


@pytest.fixture(scope="module")
def case_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("kpis"), CASE)


@pytest.mark.parametrize("name", EXPECTED)
def test_kpis_match_hand_calculated_values(spark, case_dir, name):
    assert_same_rows(QUERIES[name](spark, case_dir).collect(), EXPECTED[name])
