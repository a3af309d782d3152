"""Streaming results must be independent of micro-batch boundaries, restarts and batch replays."""

import shutil
from datetime import date

import pytest

from salesloom import scratch
from salesloom.quality import cleaning
from salesloom.sources.dataset import Dataset
from salesloom.streaming import sql
from salesloom.streaming.budget import BudgetTracker
from salesloom.streaming.cleaning import QualityCounters, SalesCleaner
from salesloom.streaming.replay import replay_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.streams import remove_last_commit
from tests.tables import sale
from tests.test_cleaning import EXPECTED_REJECTION_REASONS, RAW_SALES


@pytest.fixture
def feed_with_a_crash(dataset, tmp_path):
    """Run a job on two input files, replaying the first batch to simulate crash recovery."""

    def run_with_restart(job, table: str, first_rows: list, second_rows: list) -> None:
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        shutil.copy(
            f"{dataset(**{table: first_rows}).folder}/{table}.parquet",
            landing_dir / "first.parquet",
        )
        job.start(str(landing_dir)).awaitTermination()
        remove_last_commit(job.checkpoint)
        shutil.copy(
            f"{dataset(**{table: second_rows}).folder}/{table}.parquet",
            landing_dir / "second.parquet",
        )
        job.start(str(landing_dir)).awaitTermination()

    return run_with_restart


def test_cleaning_deduplicates_across_batches_and_restarts(
    spark, dataset, tmp_path, feed_with_a_crash
):
    cleaner = SalesCleaner(spark, str(tmp_path / "out"), dataset())
    null_id_rows = [
        (row_no, None, "2026-01-01", "KA", "CN", 1, 1, 0, 0) for row_no in (0, 10)
    ]
    feed_with_a_crash(
        cleaner,
        "sales_raw",
        [null_id_rows[0], *RAW_SALES[:4]],
        [*RAW_SALES[4:], null_id_rows[1]],
    )
    expected = {
        **dict.fromkeys(range(10), "clean"),
        **EXPECTED_REJECTION_REASONS,
        10: cleaning.DUPLICATE_ID,
    }
    assert sorted(cleaner.outcomes().select("row_no", "outcome").collect()) == list(
        expected.items()
    )
    assert cleaner.sales.read().count() == 5


def test_cleaning_stages_each_row_once(spark, dataset, tmp_path, monkeypatch):
    staged_counts = []
    write_and_read = scratch._write_and_read

    def write_and_read_spy(*args):
        staged_df = write_and_read(*args)
        staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(scratch, "_write_and_read", write_and_read_spy)
    data = dataset(sales_raw=RAW_SALES)
    replay_rows(
        data.raw_sales,
        SalesCleaner(spark, str(tmp_path), data).start,
        "row_no",
        deliveries=1,
    )
    assert staged_counts == [len(RAW_SALES)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_cleaning_handles_null_ids_exact_duplicates_and_empty_batch(
    spark, dataset, tmp_path, feed_with_a_crash, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    cleaner = SalesCleaner(spark, str(tmp_path / "out"), dataset())
    null_rows = [(row_no, *[None] * 8) for row_no in (20, 21)]
    unnumbered_row = (None, *RAW_SALES[0][1:])
    feed_with_a_crash(
        cleaner,
        "sales_raw",
        [],
        [
            RAW_SALES[0],
            RAW_SALES[0],
            RAW_SALES[2],
            RAW_SALES[2],
            *null_rows,
            unnumbered_row,
        ],
    )
    expected_duplicates = [
        (row_no, cleaning.DUPLICATE_ID) for row_no in (3, 3, 21, None)
    ]
    assert_same_rows(
        cleaner.outcomes().select("row_no", "outcome").collect(),
        [(1, "clean"), (1, "clean"), (20, cleaning.UNKNOWN_SKU), *expected_duplicates],
    )


def test_quality_counters_count_each_row_exactly_once(
    spark, dataset, tmp_path, feed_with_a_crash
):
    counters = QualityCounters(spark, str(tmp_path / "out"), dataset())
    undated_row = RAW_SALES[6]
    dirty_row = RAW_SALES[1]
    feed_with_a_crash(
        counters,
        "sales_raw",
        [undated_row, dirty_row],
        [(20, None, None, "kz", None, -1, 1, 0, 0)],
    )
    assert_same_rows(
        counters.table.read().collect(),
        [(None, 2, 1, 0, 1, 1, 1), (date(2026, 1, 11), 1, 0, 1, 1, 0, 0)],
    )


def test_late_arriving_sale_counts_in_its_event_month(
    spark, dataset, tmp_path, feed_with_a_crash
):
    data = dataset(budget_sheet=[("Budget 2026", 202601, "KA", "TN", 1, 100)])
    tracker = BudgetTracker(spark, str(tmp_path / "out"), data)
    first_rows = [
        sale("X1", "2026-01-10", "KA", "CN", 9, 90),
        sale("X2", "2026-12-01", "KB", "CS", 1, 5),
    ]
    feed_with_a_crash(
        tracker,
        "stored_sales",
        first_rows,
        [sale("X3", "2026-01-02", "KA", "CN", 2, 20)],
    )
    assert_same_rows(
        tracker.table.read().collect(),
        [
            ("Alpha", 202601, 2, 11, 110, 100, 0.1),
            ("Beta", 202612, 1, 1, 5, None, None),
        ],
    )


@pytest.mark.parametrize("deliveries", [1, 5])
def test_cleaning_is_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path, deliveries
):
    data = Dataset(spark, awkward_dir)
    cleaner = SalesCleaner(spark, str(tmp_path), data)
    replay_rows(data.raw_sales, cleaner.start, "row_no", deliveries)
    assert cleaner.quarantine.read().select("batch_id").distinct().count() == deliveries
    assert_matches_sql(cleaner.outcomes(), awkward_dir, sql.STREAM_CLEAN_SALES)
