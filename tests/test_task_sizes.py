"""Tests for reports on tables that are large relative to the file split size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesloom.catalogue import QUERIES
from salesloom.operators.partitioning import (
    needs_more_tasks_than_cores,
    estimate_source_bytes,
)
from salesloom.reports import sql
from salesloom.sources.dataset import Dataset
from tests.compare import assert_matches_sql
from tests.tables import product, sale


@pytest.fixture
def small_splits(spark, setting):
    """Reduce the file split size so that the given sales require about two tasks per core."""

    def reduce_split_size(sales_df) -> None:
        cores = spark.sparkContext.defaultParallelism
        setting(
            "spark.sql.files.maxPartitionBytes",
            str(8 * estimate_source_bytes(sales_df) // cores),
        )
        assert needs_more_tasks_than_cores(sales_df)

    return reduce_split_size


@pytest.mark.parametrize("name", ["measure_cube", "net_sales_ytd"])
def test_more_brands_increase_task_count_not_task_size(
    spark, dataset, small_splits, name
):
    def build_dataset(num_brands: int) -> Dataset:
        return dataset(
            product_master=[product(f"K{i}", f"Brand {i}") for i in range(num_brands)],
            stored_sales=[
                sale(f"X{i}", "2026-11-10", f"K{i}", "CN", 1, i)
                for i in range(num_brands)
            ],
        )

    def count_rows_per_partition(data: Dataset) -> list[int]:
        return list(
            Counter(
                QUERIES[name](spark, data.folder)
                .select(F.spark_partition_id())
                .collect()
            ).values()
        )

    small_data = build_dataset(1000)
    large_data = build_dataset(4000)
    small_splits(small_data.sales)
    small_counts = count_rows_per_partition(small_data)
    large_counts = count_rows_per_partition(large_data)
    assert sum(large_counts) > 3.9 * sum(small_counts)
    assert max(large_counts) < 2 * max(small_counts)


@pytest.mark.parametrize(
    "name", ["measure_cube", "evaluate_any_selection", "brand_variance"]
)
def test_reports_match_sql_with_small_splits(spark, awkward_dir, small_splits, name):
    small_splits(Dataset(spark, awkward_dir).sales)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, getattr(sql, name.upper())
    )
