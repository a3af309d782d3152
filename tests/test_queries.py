"""Compare each named query with its reference SQL, where one exists."""

from importlib import import_module

import pytest

from salesloom.catalogue import QUERIES
from tests.compare import assert_matches_sql


def _get_reference_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), name.upper(), None)


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}

# Queries that must return rows, or zeros instead of nulls, even on empty input.
NONEMPTY_ON_EMPTY_INPUT = [
    "constraint_violations",
    "control_totals",
    "export_source_csv",
    "load_history_warehouse",
    "profile_history_sheet",
    "profile_nulls",
    "profile_numeric",
    "reconcile_history_load",
    "refresh_report_model",
    "resume_monthly_load",
    "table_inventory",
    "warehouse_quality_checks",
]

# One query per join or ranking strategy that changes when the master tables are too large to broadcast.
MASTER_SIZE_DEPENDENT_QUERIES = [
    "brand_sku_sales",
    "clean_sales_lines",
    "customer_scorecard",
    "evaluate_any_selection",
    "refresh_enriched_sheet",
    "region_performance",
    "sales_enriched",
    "stream_quality_counters",
    "version_totals",
]


def test_only_approximate_and_model_queries_lack_reference_sql():
    assert all(
        name.endswith("_approx") or name.startswith("fit_")
        for name in QUERIES.keys() - REFERENCE_SQL.keys()
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", NONEMPTY_ON_EMPTY_INPUT)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, REFERENCE_SQL[name])


@pytest.mark.usefixtures("large_masters")
@pytest.mark.parametrize("name", MASTER_SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_masters(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, REFERENCE_SQL[name]
    )
