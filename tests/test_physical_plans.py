"""Regression tests for table scans, joins and shuffles in executed physical plans."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from salesloom.catalogue import QUERIES
from salesloom.loads.workbook import enrich_sheet
from salesloom.operators.joins import prefilter_by_batch_keys
from salesloom.plans.forecasts import freeze_actuals
from salesloom.reports import pages
from salesloom.reports.measures import evaluate
from salesloom.sources.dataset import Dataset
from tests.tables import build_populated_warehouse

SALES_REPORTS = [
    *(
        name
        for name, query in QUERIES.items()
        if ".reports." in query.__module__ and name != "slicer_members"
    ),
    "fit_loe_erosion",
    "forecast_mape",
    "plan_coverage_gaps",
    "plan_variances",
    "price_volume_variance",
]


@pytest.fixture(autouse=True)
def whole_paths(setting):
    setting("spark.sql.maxMetadataStringLength", "2000")


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, excluding the AQE initial plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def iter_join_output_counts(node) -> Iterator[int]:
    """Yield the output row count of each join at or below a node of an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_join_output_counts(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_join_output_counts(node.plan())
    elif "Join" in node.nodeName():
        yield node.metrics().apply("numOutputRows").value()
    for i in range(node.children().size()):
        yield from iter_join_output_counts(node.children().apply(i))


def find_table_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan parquet .*/{table}\b.*", plan)


@pytest.mark.parametrize("name", SALES_REPORTS)
def test_report_scans_sales_once_without_python_udfs(spark, sample_dir, name):
    plan = executed_plan(QUERIES[name](spark, sample_dir))
    (scan,) = find_table_scans(plan, "stored_sales")
    assert ("transaction_id" in scan) == (name == "sales_enriched")
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)


def test_enrichment_avoids_shuffle_with_broadcastable_masters(spark, sample_dir):
    assert "ShuffleQueryStage" not in executed_plan(
        QUERIES["sales_enriched"](spark, sample_dir)
    )


def test_large_masters_are_not_broadcast(spark, sample_dir, large_masters):
    plan = executed_plan(QUERIES["sales_enriched"](spark, sample_dir))
    assert re.findall(r"BroadcastHashJoin \[(\w+)#", plan) == ["month_key"]


def test_top_brands_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        executed_plan(QUERIES["top_brands"](spark, sample_dir)),
    )


def test_slicers_prune_partitions_by_month_and_version(spark, sample_dir):
    warehouse = build_populated_warehouse(Dataset(spark, sample_dir))
    plan = executed_plan(
        pages.region_performance(warehouse, pages.Selection(month=202603))
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*month_key#\w+ = 202603",
        find_table_scans(plan, "fact_sales")[0],
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*budget.*EqualTo\(month_key,202603\)",
        find_table_scans(plan, "fact_plan")[0],
    )


def test_hot_forecast_key_triggers_aqe_skew_join(
    spark, sample_dir, large_masters, setting
):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    data = Dataset(spark, sample_dir)
    hot_key_df = spark.range(30_000, numPartitions=8).selectExpr(
        "'FC'", "202601", "'PK000001'", "'TR01'", "id", "id"
    )
    assert "skew=true" in executed_plan(
        freeze_actuals(data.forecasts.union(hot_key_df), data, {"FC next": 202608})
    )


def test_stored_ids_are_prefiltered_with_broadcast_semi_join(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    plan = executed_plan(
        prefilter_by_batch_keys(
            data.sales, data.sales.where("month_key = 202608"), "transaction_id"
        )
    )
    assert (
        re.search(r"BroadcastHashJoin .* LeftSemi", plan)
        and "SortMergeJoin" not in plan
    )


def test_joins_avoid_customer_by_brand_fan_out(spark, test_data):
    data = Dataset(spark, f"{test_data}/sf0.01")
    df = evaluate(
        data,
        ["net_sales_eur", "market_share_pct", "var_vs_budget_pct"],
        ["brand_name", "customer_code"],
    )
    df.collect()
    assert (
        0
        < max(iter_join_output_counts(df._jdf.queryExecution().executedPlan()))
        <= data.sales.count()
    )


def test_clean_sales_lines_avoids_shuffle(spark, sample_dir):
    assert "ShuffleQueryStage" not in executed_plan(
        QUERIES["clean_sales_lines"](spark, sample_dir)
    )


def test_enrich_sheet_avoids_self_join_on_sort_position(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    assert not re.search(
        r"(Exchange|Join) .*sort_position",
        executed_plan(enrich_sheet(data.raw_sales, data)),
    )
