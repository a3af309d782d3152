from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from salesloom.quality.profiling import profile_duplicate_ids

# Synthetic rows of (transaction ID, date, units).
DUPLICATE_ROWS = [
    *[("copy", "2026-01-10", 1)] * 2,
    *[
        ("edit", "2026-01-10", 1),
        ("edit", "2026-01-10", 2),
        ("edit", "2026-02-10", 2),
        ("edit", None, 2),
    ],
    *[("void", None, None)] * 2,
]
NON_DUPLICATE_ROWS = [
    (transaction_id, "2026-01-10", 1)
    for transaction_id in (
        None,
        None,
        "COPY",
        "copy ",
        *(f"S{n:03}" for n in range(500)),
    )
]
EXPECTED_PROFILE = [
    ("copy", 2, 0, 1, 1, 1),
    ("edit", 4, 2, 5, 4, 2),
    ("void", 2, 6, 7, 1, 0),
]


@pytest.fixture
def sheet(dataset):
    rows = [
        (row_no, transaction_id, sale_date, "KA", "CN", units, 1, 0, 0)
        for row_no, (transaction_id, sale_date, units) in enumerate(
            DUPLICATE_ROWS + NON_DUPLICATE_ROWS
        )
    ]
    return dataset(sales_raw=rows).raw_sales


def iter_aggregate_group_counts(node) -> Iterator[int]:
    """Yield the group count (output rows) of each aggregate at or below a node of an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_aggregate_group_counts(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_aggregate_group_counts(node.plan())
    elif "Aggregate" in node.nodeName():
        yield node.metrics().apply("numOutputRows").value()
    for i in range(node.children().size()):
        yield from iter_aggregate_group_counts(node.children().apply(i))


def test_only_rows_with_duplicate_ids_are_aggregated(sheet):
    profile_df = profile_duplicate_ids(sheet)
    assert sorted(profile_df.collect()) == EXPECTED_PROFILE
    assert max(
        iter_aggregate_group_counts(profile_df._jdf.queryExecution().executedPlan())
    ) <= len(DUPLICATE_ROWS)


def test_profile_is_unchanged_without_broadcast_join(sheet, large_masters):
    assert sorted(profile_duplicate_ids(sheet).collect()) == EXPECTED_PROFILE


def test_hash_collisions_do_not_merge_distinct_ids(sheet, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    assert sorted(profile_duplicate_ids(sheet).collect()) == EXPECTED_PROFILE
