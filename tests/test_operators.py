import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesloom.operators import joins
from salesloom.operators.constraints import count_violations
from salesloom.operators.frames import (
    conform_to_schema,
    create_literal_df,
    standardise_columns,
)
from salesloom.operators.joins import (
    MAX_BROADCAST_SETTING,
    can_broadcast,
    lookup_join,
    prefilter_by_batch_keys,
)
from salesloom.operators.ordering import flag_first, number_and_lag, number_rows
from salesloom.operators.quantiles import exact_quantiles
from salesloom.schemas import DIM_CALENDAR, FACT_MARKET
from tests.compare import assert_same_rows

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """A third of the rows share key 0, a sixth have a null key, and the rest are spread over a thousand keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 1000)
    return spark.range(NUM_ROWS).select("id", key.alias("key"))


@pytest.fixture
def fixed_partitions(setting, large_masters):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "32")


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, large_masters, how):
    master_df = spark.range(500).selectExpr("id AS key", "-id AS label")
    assert not can_broadcast(master_df)
    assert_same_rows(
        lookup_join(skewed, master_df, "key", how).collect(),
        skewed.join(master_df, "key", how).collect(),
    )


@pytest.mark.parametrize(
    "other_column", ["id AS row_no", "id AS amount", "'exact copy' AS note"]
)
def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, skewed, fixed_partitions, other_column
):
    df = skewed.selectExpr("key", other_column)
    master_df = spark.range(500).selectExpr("id AS key", "-id AS label")
    assert max_partition_size(df.join(master_df, "key", "left")) >= NUM_ROWS / 3
    assert max_partition_size(lookup_join(df, master_df, "key", "left")) < NUM_ROWS / 10


def test_can_broadcast_measures_tables_above_auto_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    session.conf.set(MAX_BROADCAST_SETTING, "1000000")
    assert can_broadcast(session.range(1000).join(session.range(1000), "id"))
    assert can_broadcast(session.range(10_000))
    assert not can_broadcast(
        session.range(10_000).selectExpr("repeat('x', 100) AS name")
    )
    assert not can_broadcast(session.range(100_000))


def test_can_broadcast_caches_measured_size(spark, monkeypatch):
    session, measured_dfs = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    monkeypatch.setattr(
        joins, "_measured_bytes", lambda df: measured_dfs.append(df) or 1
    )
    assert all(can_broadcast(session.range(size)) for size in (4321, 4321, 4322))
    assert len(measured_dfs) == 2


def test_salted_lookup_replicates_only_hot_keys_for_small_input(
    spark, skewed, fixed_partitions
):
    plan = (
        lookup_join(skewed, spark.range(10_000).selectExpr("id AS key"), "key")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert re.search(
        r"explode\(sequence\(0, .*CASE WHEN xxhash64\(key", plan.toString()
    )


@pytest.mark.parametrize(
    ("limit", "most_kept"),
    [(1_000_000, 1503), (64_000, 1700), (64, 20_003), (0, 20_003)],
)
def test_prefilter_keeps_all_matching_ids_at_any_broadcast_limit(
    spark, limit, most_kept
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    session.conf.set(MAX_BROADCAST_SETTING, str(limit))

    def create_ids_df(start: int, end: int, *extra_ids: str | None):
        hashed_df = session.range(start, end).selectExpr("md5(string(id)) AS id")
        return hashed_df.union(
            create_literal_df(
                session, [{"id": value} for value in extra_ids], "id string"
            )
        )

    stored_df = create_ids_df(0, 20_000, "", "x", "y")
    batch_df = create_ids_df(18_500, 22_000, "", "x", None)
    candidates_df = prefilter_by_batch_keys(stored_df, batch_df, "id")
    assert (
        candidates_df.join(batch_df, "id").count() == 1502
        and candidates_df.count() <= most_kept
    )


def test_flag_first_marks_first_row_per_key_without_skew(skewed, fixed_partitions):
    flagged_df = flag_first(skewed, "key", "id")
    first_id_by_key = {}
    for row in skewed.collect():
        first_id_by_key.setdefault(row.key, row.id)
    assert {row.id for row in flagged_df.collect() if row.is_first} == set(
        first_id_by_key.values()
    )
    assert flagged_df.count() == NUM_ROWS
    assert max_partition_size(flagged_df.where("NOT is_first")) < NUM_ROWS / 20


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_row_numbers_match_sort_order(skewed, fixed_partitions, groups):
    expected, group_counts = {}, {}
    for row in sorted(skewed.collect(), key=lambda row: (-(row.id % 7), row.id)):
        group = row.key if groups else None
        expected[row.id] = group_counts[group] = group_counts.get(group, 0) + 1
    numbered_df = number_rows(skewed, [(F.col("id") % 7).desc(), "id"], "n", groups)
    assert {row.id: row.n for row in numbered_df.collect()} == expected


def test_lag_crosses_partition_boundaries(skewed, fixed_partitions):
    sorted_rows = sorted(skewed.collect(), key=lambda row: -row.id)
    expected = [
        (*row, i + 1, sorted_rows[i - 1].key if i else None)
        for i, row in enumerate(sorted_rows)
    ]
    assert (
        sorted(
            number_and_lag(skewed, [F.desc("id")], "n", "key", "before").collect(),
            reverse=True,
        )
        == expected
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    samples = {
        "single": [5.0],
        "pair": [-1.0, 9_999_999_999.99],
        "one slice": [1_000_000 + cents / 100 for cents in range(101)],
        "mostly zero": [0.0] * 500 + [rng.gauss(0, 1) for _ in range(300)],
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(3, 4) for _ in range(2002)],
    }
    quantiles = {"lowest": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "highest": 1.0}
    rows = [
        {"series": name, "value": value}
        for name, values in samples.items()
        for value in values
    ]
    actual_df = exact_quantiles(
        create_literal_df(spark, rows, "series string, value double"),
        "series",
        quantiles,
    )
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in samples.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_sheets_conform_to_schema_by_column_name(spark):
    sheet_df = spark.sql(
        "SELECT 'Q1' AS Quarter, '202601' AS ` Month_Key `, 'x' AS Brand, 2026 AS YEAR, "
        "'2026-01-01' AS month_start, 'Jan-2026' AS month_name, 'P01' AS fiscal_period"
    )
    standardised_df = standardise_columns(sheet_df)
    assert standardised_df.columns[:4] == ["quarter", "month_key", "brand_name", "year"]
    month = conform_to_schema(standardised_df, DIM_CALENDAR).first()
    assert (list(month.asDict()), month.month_key, month.is_closed) == (
        DIM_CALENDAR.columns,
        202601,
        "N",
    )
    with pytest.raises(ValueError, match="quarter"):
        conform_to_schema(standardised_df.drop("quarter"), DIM_CALENDAR)


@pytest.mark.parametrize(
    ("loose_text", "repeated", "unknown_brands"), [(False, 0, 2), (True, 1, 1)]
)
def test_constraints_support_exact_and_loose_text_matching(
    dataset, loose_text, repeated, unknown_brands
):
    data = dataset(
        market_sheet=[
            (202601, "Alpha", "TN", 1, 1),
            (202601, "ÁLPHA", "TN", 1, 1),
            (202601, "Alpha ", "TN", 1, None),
            (209901, None, "TOO LONG", 1, 1),
            (209901, None, "TOO LONG", 1, 1),
        ]
    )
    parent_tables = {
        "dim_calendar": data.calendar,
        "dim_brand": data.products,
        "dim_territory": data.territories,
    }
    violations = count_violations(
        data.market, FACT_MARKET, parent_tables, loose_text
    ).collect()
    assert {row.rule_name: row.violating_rows for row in violations} == {
        "not null": 3,
        "length": 2,
        "primary key": repeated,
        "month": 2,
        "brand": unknown_brands,
        "territory": 2,
    }
