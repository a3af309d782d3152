"""Test fitted models and approximate aggregates against grid search, exact counts and held-out months."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesloom.catalogue import QUERIES
from salesloom.functions.dates import month_keys
from salesloom.plans import baseline, erosion
from salesloom.plans.sql import BRAND_MONTHS, LOE_EROSION_CURVE
from salesloom.quality import profiling
from salesloom.quality.sql import SORTED_NUMBERS_BY_MONTH
from salesloom.reports.sql import EXACT_ACTIVE_CUSTOMERS
from salesloom.sources.dataset import Dataset
from tests.compare import assert_same_rows, run_sql
from tests.tables import calendar, product, sale

TRAINING = month_keys(202401, 202602)
HELD_OUT = month_keys(202603, 202608)


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, test_data, awkward_dir, empty_dir) -> str:
    return {"large": f"{test_data}/sf0.1", "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]


def monthly_sales(sku: str, months: list[int], values: list[int]) -> list[tuple]:
    days = [f"{month // 100}-{month % 100:02}-15" for month in months]
    return [
        sale(f"{sku}{day}", day, sku, "CN", value, value)
        for day, value in zip(days, values, strict=True)
    ]


def test_erosion_fit_recovers_known_curve(dataset):
    units = [10_000] * 6 + [
        int(10_000 * (0.3 + 0.7 * math.exp(-0.25 * t))) for t in range(18)
    ]
    data = dataset(
        calendar_months=calendar(202401, 202512, closed_through=202512),
        product_master=[
            product("KA", "Alpha", loe_date="2024-07-20"),
            product("KB", "Beta", loe_date="2025-09-01"),
        ],
        stored_sales=[
            row
            for sku in ("KA", "KB")
            for row in monthly_sales(sku, month_keys(202401, 202512), units)
        ],
    )
    (fit,) = erosion.fit_erosion(erosion.erosion_curve(data)).collect()
    assert (fit.brand_name, fit.point_count) == ("Alpha", 18)
    assert (fit.floor_share, fit.decay_rate, fit.rmse) == pytest.approx(
        (0.3, 0.25, 0), abs=0.004
    )


def test_erosion_fit_is_as_accurate_as_grid_search(spark, data_dir):
    points = defaultdict(list)
    for brand, _, months_since_loe, _, _, index in run_sql(data_dir, LOE_EROSION_CURVE):
        if index is not None:
            points[brand].append((months_since_loe, index))
    fits = QUERIES["fit_loe_erosion"](spark, data_dir).collect()
    assert {fit.brand_name: fit.point_count for fit in fits} == {
        b: len(p) for b, p in points.items() if len(p) >= 6
    }

    def rmse(floor, rate, elapsed_months, observed):
        return np.sqrt(
            np.mean(
                (floor + (1 - floor) * np.exp(-rate * elapsed_months) - observed) ** 2,
                axis=-1,
            )
        )

    floors = np.linspace(0, 1, 101)[:, None, None]
    rates = 2 * np.linspace(0, 1, 301)[None, :, None] ** 2
    for fit in fits:
        elapsed_months, observed = np.array(points[fit.brand_name]).T
        assert 0 <= fit.floor_share <= 1 and 0 <= fit.decay_rate <= 2
        assert fit.rmse == pytest.approx(
            rmse(fit.floor_share, fit.decay_rate, elapsed_months, observed), abs=1e-7
        )
        assert fit.rmse <= rmse(floors, rates, elapsed_months, observed).min() + 0.001


def test_baseline_covers_all_brands_and_beats_seasonal_naive_on_holdout(
    spark, data_dir
):
    net_sales = {
        (brand, month): value
        for brand, month, _, value in run_sql(data_dir, f"FROM {BRAND_MONTHS}")
    }
    brands = {brand for brand, month in net_sales if month in TRAINING}
    rows = QUERIES["fit_sales_baseline"](spark, data_dir).collect()
    assert_same_rows(
        [
            (row.brand_name, row.month_key, row.actual_net_eur, row.prior_year_net_eur)
            for row in rows
        ],
        [
            (b, m, net_sales.get((b, m), 0), net_sales.get((b, m - 100), 0))
            for b in brands
            for m in HELD_OUT
        ],
    )
    assert all(math.isfinite(row.predicted_net_eur) for row in rows)
    if len(brands) >= 200:
        model_error = sum(
            abs(row.predicted_net_eur - float(row.actual_net_eur)) for row in rows
        )
        assert model_error <= 0.8 * float(
            sum(abs(row.prior_year_net_eur - row.actual_net_eur) for row in rows)
        )


def test_baseline_learns_trend_and_seasonality(dataset):
    months = [*TRAINING, *HELD_OUT]
    values = [
        int(10_000 * 1.01**t * (1 + 0.3 * math.sin(2 * math.pi * t / 12)))
        for t in range(len(months))
    ]
    rows = baseline.backtest(
        dataset(stored_sales=monthly_sales("KA", months, values)), TRAINING, HELD_OUT
    ).collect()
    assert [row.predicted_net_eur for row in sorted(rows)] == pytest.approx(
        values[-6:], rel=0.03
    )


@pytest.mark.parametrize("day", ["2025-07-01", "2026-02-01"])
def test_baseline_is_robust_to_single_outlier(dataset, day):
    sales = [
        *monthly_sales("KA", TRAINING, [100] * 26),
        *monthly_sales("KB", TRAINING, [1000] * 26),
    ]
    data = dataset(stored_sales=[*sales, sale("TENDER", day, "KA", "CN", 1, 1_000_000)])
    for row in baseline.backtest(data, TRAINING, HELD_OUT).collect():
        expected, tolerance = (100, 0.5) if row.brand_name == "Alpha" else (1000, 0.1)
        assert row.predicted_net_eur == pytest.approx(expected, rel=tolerance)


def test_baseline_preserves_semiannual_seasonality(dataset):
    tender_months = [month for month in TRAINING if month % 100 in (1, 7)]
    sales = [
        *monthly_sales("KA", tender_months, [1000] * 5),
        *monthly_sales("KB", TRAINING, [100] * 26),
    ]
    sales += monthly_sales("KC", TRAINING, [50] * 26)
    products = [product("KA", "Alpha"), product("KB", "Beta"), product("KC", "Gamma")]
    rows = sorted(
        baseline.backtest(
            dataset(stored_sales=sales, product_master=products), TRAINING, HELD_OUT
        ).collect()
    )
    assert [row.predicted_net_eur for row in rows] == pytest.approx(
        [0, 0, 0, 0, 1000, 0] + [100] * 6 + [50] * 6
    )


def test_baseline_beats_seasonal_naive_with_only_quarter_end_sales(spark, test_data):
    data = Dataset(spark, f"{test_data}/sf0.1")
    data.sales = data.sales.where("month_key % 100 % 3 = 0")
    error_exprs = (
        F.expr(f"sum(abs({name} - actual_net_eur))")
        for name in ("predicted_net_eur", "prior_year_net_eur")
    )
    model_error, naive_error = (
        baseline.backtest(data, TRAINING, HELD_OUT).agg(*error_exprs).first()
    )
    assert model_error <= 0.8 * float(naive_error)


def test_holdout_sales_do_not_leak_into_predictions(spark, sample_dir):
    full_data = Dataset(spark, sample_dir)
    training_data = Dataset(spark, sample_dir)
    training_data.sales = full_data.sales.where(F.col("month_key").isin(TRAINING))
    predictions = [
        baseline.backtest(data, TRAINING, HELD_OUT)
        .select("brand_name", "month_key", "predicted_net_eur")
        .collect()
        for data in (full_data, training_data)
    ]
    assert predictions[0]
    assert_same_rows(*predictions)


def test_active_customer_estimates_are_within_tolerance(spark, data_dir):
    exact = {row[:3]: row[3:] for row in run_sql(data_dir, EXACT_ACTIVE_CUSTOMERS)}
    estimated = {
        row[:3]: row[3:]
        for row in QUERIES["active_customers_approx"](spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (line_count, customer_count) in exact.items():
        assert estimated[key] == (
            line_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark, data_dir):
    estimates = QUERIES["profile_distinct_approx"](spark, data_dir).collect()
    assert len(estimates) == 3
    for name, value_count, estimate in estimates:
        ((count, distinct_count),) = run_sql(
            data_dir, f"SELECT count({name}), count(DISTINCT {name}) FROM sales_raw"
        )
        assert (value_count, estimate) == (
            count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        )

    raw_df = Dataset(spark, data_dir).raw_sales
    doubled_profile_df = profiling.profile_distinct(
        raw_df.union(raw_df), [row.column_name for row in estimates]
    )
    assert doubled_profile_df.collect() == [
        (name, 2 * value_count, estimate) for name, value_count, estimate in estimates
    ]


def test_quartile_rank_error_is_within_one_percent(spark, data_dir):
    exact = {
        (name, month): values
        for name, month, values in run_sql(data_dir, SORTED_NUMBERS_BY_MONTH)
    }
    rows = QUERIES["profile_numeric_approx"](spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        values = exact[row.column_name, row.month_key]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.min_value <= row.p25 <= row.p50 <= row.p75 <= row.max_value
        for name, fraction in profiling.QUARTILES.items():
            assert bisect_left(values, row[name]) <= (fraction + 0.01) * len(values) + 1
            assert (
                bisect_right(values, row[name]) >= (fraction - 0.01) * len(values) - 1
            )
