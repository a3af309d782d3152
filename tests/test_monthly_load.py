import gzip
import os
from pathlib import Path

import pytest

from salesloom import storage
from salesloom.loads import actuals, monthly
from salesloom.loads.admission import LoadGuards
from salesloom.loads.audit import (
    compute_closed_month_restatement,
    summarise_guarded_loads,
    reconcile_extracts,
    get_unresolved_rejects,
)
from salesloom.reports.views import actuals_at_plan_grain
from salesloom.sources.inbox import Inbox
from salesloom.sources.run_log import RunLog
from salesloom.streaming.ingest import watch_inbox
from salesloom.streaming.replay import replay_extracts
from tests.streams import remove_last_commit
from tests.tables import (
    HEADER,
    EDGE_CASE_FILE_NAMES,
    make_extract_tables,
    product,
    sale,
    build_populated_warehouse,
)

STORED_SALES = [
    sale("S1", "2026-01-10", "KA", "CN", 1, 10),
    sale("S2", "2026-02-10", "KB", "CS", 1, 20),
]

# Each file's load status depends on the previous one: b is accepted only because a is rejected, and so on.
EXTRACT_SEQUENCE = {
    "a": ["A,2026-03-01,KA,CN,1,1,0,0", "B,2026-03-01,KA,CN,1,,0,0"],
    "b": [
        "A,2026-04-01,KA,CN,1,2,0,0",
        "B,2026-03-01,KA,CN,1,2,0,0",
        "R,2026-04-01,KZ,CN,1,2,0,0",
    ],
    "c": ["A,2026-05-01,KA,CN,1,3,0,0", "C,2026-05-01,KA,CN,1,3,0,0"],
    "d": ["C,2026-06-01,KA,CN,1,4,0,0"],
}
EXPECTED_SEQUENCE_CONTENTS = {
    "sales": [("A", 2), ("B", 2), ("C", 4), ("S1", 10), ("S2", 20)],
    "quarantine": [("b.csv", 4, "R")],
    "closed": 6,
    "archive": [("b.csv", 3), ("d.csv", 1)],
}
EXPECTED_SEQUENCE_STATUSES = [
    ("a.csv", "FAIL"),
    ("b.csv", "OK"),
    ("c.csv", "FAIL"),
    ("d.csv", "OK"),
]


@pytest.fixture
def warehouse(dataset):
    return build_populated_warehouse(dataset(stored_sales=STORED_SALES))


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path))


def deliver_files(inbox: Inbox, **files: list[str]) -> None:
    """Write CSV files to the inbox, each with a modification time 30 days after the latest existing file."""
    for name, lines in files.items():
        folder = Path(inbox.folder)
        latest_mtime = max(
            (path.stat().st_mtime for path in folder.iterdir()), default=1e9
        )
        (folder / f"{name}.csv").write_text("\n".join([HEADER, *lines]))
        os.utime(folder / f"{name}.csv", (latest_mtime + 30 * 86400,) * 2)


def collect_warehouse_contents(warehouse) -> dict:
    return {
        "sales": sorted(
            warehouse.sales.select("transaction_id", "gross_sales_eur").collect()
        ),
        "quarantine": sorted(
            warehouse.quarantine.read()
            .select("source_file", "row_no", "transaction_id")
            .collect()
        ),
        "closed": warehouse.calendar.where("is_closed = 'Y'").count(),
        "archive": sorted(
            warehouse.archive.inventory().select("source_file", "line_count").collect()
        ),
    }


def collect_load_statuses(warehouse) -> list:
    return sorted(warehouse.log.read().select("source_file", "status").collect())


def summarise_run(run) -> tuple:
    return (
        run.status,
        run.rows_read,
        run.rows_loaded,
        run.rows_present,
        run.rows_quarantined,
    )


def test_load_is_idempotent_and_insert_only(inbox, warehouse):
    calendar_before = sorted(warehouse.calendar.drop("is_closed").collect())
    deliver_files(
        inbox,
        march=[
            "N1,2026-03-01, ka ,cn,-1,-5,0,0",
            "N1,2026-03-02,KA,CN,1,6,0,0",
            "",
            "S2,2026-02-10,KB,CS,,99,0,0",
            "N2,2026-02-28,KB,CS,1,7,0,0",
        ],
    )
    assert summarise_run(monthly.load_extract("march.csv", inbox, warehouse)) == (
        "OK",
        4,
        2,
        1,
        1,
    )
    assert summarise_run(monthly.load_extract("march.csv", inbox, warehouse)) == (
        "OK",
        4,
        0,
        3,
        1,
    )
    assert collect_warehouse_contents(warehouse) == {
        "sales": [("N1", -5), ("N2", 7), ("S1", 10), ("S2", 20)],
        "quarantine": [("march.csv", 3, "N1")],
        "closed": 3,
        "archive": [("march.csv", 5)],
    }
    assert sorted(warehouse.calendar.drop("is_closed").collect()) == calendar_before
    assert compute_closed_month_restatement(warehouse, run_id=1).collect() == [
        (202602, "Beta", 1, 20, 7, 27, 0.35)
    ]
    assert [row.balanced for row in reconcile_extracts(warehouse).collect()] == [True]


def test_rejected_files_only_update_run_log(inbox, warehouse):
    contents_before = collect_warehouse_contents(warehouse)
    valid_line = "G,2026-03-01,KA,CN,1,1,0,0"
    rejected_line = "R,,KA,CN,1,1,0,0"
    deliver_files(
        inbox,
        no_amount=[valid_line, rejected_line, "N,2026-03-01,KA,CN,1,soon,0,0"],
        no_id=[valid_line, ",2026-03-01,KA,CN,1,1,0,0"],
        far_ahead=[valid_line, "N,2062-03-01,KA,CN,1,1,0,0"],
        old_id=[valid_line, "S1,2026-03-01,KA,CN,1,1,0,0"],
    )
    Path(inbox.folder, "short.csv").write_text(HEADER.removesuffix(",Rebate_EUR"))
    runs = [
        *monthly.load_backlog(inbox, warehouse),
        monthly.load_extract("absent.csv", inbox, warehouse),
    ]

    assert [(run.run_id, run.message) for run in runs] == [
        (1, "1 new lines lack a required value"),
        (2, "1 new lines lack a required value"),
        (3, "1 new lines are dated outside the calendar"),
        (4, "an id is already stored in a month outside the file's span"),
        (5, "the header lacks Rebate_EUR"),
        (6, "the file is not in the inbox"),
    ]
    assert [summarise_run(run) for run in warehouse.log.read().collect()] == [
        ("FAIL", None, None, None, None)
    ] * 6
    assert collect_warehouse_contents(warehouse) == contents_before


def test_malformed_lines_are_quarantined_without_failing_load(inbox, warehouse):
    # Synthetic test data: invalid bytes, malformed quotes, oversized fields and out-of-range dates.
    malformed = [
        b"\xff\xfe\x00,2026-03-01,K\xe9\xe9,\xa0CN\xc3,1,1,0,0",
        b'Q1,"2026-03-01,KA',
        b'Q2"x,"a"b,"',
        b"W" + b"," * 50_000,
        b"L,2026-03-01," + b"x " * 500_000,
        b"D1,0001-01-01,KZ,CN," + b"9" * 500 + b"," + b"9" * 500,
        b"D2,10-Oct-1582,KZ,CN,1,0." + b"0" * 500 + b"1",
        b"D3,01-Xyz-2026,KA,CN,1,1,0,0",
    ]
    Path(inbox.folder, "a.csv").write_bytes(
        b"\n".join([HEADER.encode(), *malformed, b"G,2026-03-01,KA,CN,1,1,0,0"])
    )
    assert summarise_run(monthly.load_extract("a.csv", inbox, warehouse)) == (
        "OK",
        9,
        1,
        0,
        8,
    )


@pytest.mark.parametrize(
    "load", [monthly.load_backlog, lambda *args: watch_inbox(*args).awaitTermination()]
)
def test_corrupt_file_does_not_block_other_files(inbox, warehouse, load):
    def make_csv(prefix: str, count: int = 1) -> bytes:
        return "\n".join(
            [HEADER, *(f"{prefix}{n},2026-03-01,KA,CN,1,1,0,0" for n in range(count))]
        ).encode()

    # Synthetic test data: an uncompressed file named .gz, a truncated gzip file and a file with CR line endings.
    files = {
        "a.csv": make_csv("A"),
        "b.csv.gz": make_csv("B"),
        "c.csv.gz": gzip.compress(make_csv("C", 100_000))[:-5000],
        "d.csv": make_csv("D").replace(b"\n", b"\r"),
        "e.csv.gz": gzip.compress(make_csv("E")),
    }
    for name, data in files.items():
        Path(inbox.folder, name).write_bytes(data)
    for _ in range(2):
        load(inbox, warehouse)
    assert collect_load_statuses(warehouse) == list(
        zip(files, ["OK", "FAIL", "FAIL", "FAIL", "OK"])
    )
    assert sorted(row.transaction_id for row in warehouse.sales.collect()) == [
        "A0",
        "E0",
        "S1",
        "S2",
    ]


def test_load_preserves_edge_case_file_names(dataset, warehouse):
    lines_by_file = {
        name: [HEADER, f"X{n},2026-03-01,KA,CN,1,1,0,0", "R"]
        for n, name in enumerate(EDGE_CASE_FILE_NAMES)
    }
    data = dataset(**make_extract_tables(lines_by_file))
    replay_extracts(data.extract_files, data.extract_lines, warehouse, deliveries=1)
    assert collect_load_statuses(warehouse) == [
        (name, "OK") for name in sorted(EDGE_CASE_FILE_NAMES)
    ]
    assert collect_warehouse_contents(warehouse)["quarantine"] == [
        (name, 3, "R") for name in sorted(EDGE_CASE_FILE_NAMES)
    ]


def test_date_limit_quarantines_future_row_without_closing_its_month(
    inbox, warehouse, monkeypatch
):
    deliver_files(inbox, a=["A,2026-03-01,KA,CN,1,1,0,0", "B,2026-12-03,KA,CN,1,1,0,0"])
    (run,) = monthly.load_backlog(
        inbox, warehouse, guards=LoadGuards(last_month=202603)
    )
    assert (summarise_run(run), run.months_closed) == (("OK", 2, 1, 0, 1), [202603])

    monkeypatch.setattr(
        storage,
        "first_line",
        lambda *_: pytest.fail("a file that was tried is opened again"),
    )
    assert monthly.load_backlog(inbox, warehouse) == []


def test_strict_load_rejects_each_file_at_first_failed_check(inbox, warehouse):
    deliver_files(
        inbox,
        empty=[],
        bad=["A,2026-03-01,KA,CN,1,1,0,0", "B,soon,KZ,CN,1,1,0,0"],
        stored=["A,2026-03-01,KA,CN,1,1,0,0", "B,2026-02-01,KZ,CN,1,1,0,0"],
        unpriced=["A,2026-03-01,KA,CN,1,,0,0"],
        good=[
            "A,2026-03-01,KA,CN,1,1,0,0",
            "B,2026-12-01,KA,CN,1,1,0,0",
            "C,2026-03-01,KZ,CN,1,1,0,0",
        ],
        again=["D,2026-03-02,KA,CN,1,1,0,0"],
    )
    Path(inbox.folder, "renamed.csv").write_text(
        f"{HEADER.replace('Units', 'Qty')}\nE,2026-04-01,KA,CN,1,1,0,0"
    )
    Path(inbox.folder, "small.csv").write_text(
        f"{HEADER.lower()}\nE,2026-04-01,KA,CN,1,1,0,0"
    )
    runs = monthly.load_backlog(
        inbox, warehouse, guards=LoadGuards(strict=True, last_month=202611)
    )
    assert runs[6].message == "header mismatch: column 5 should be Units but is Qty"
    nulls = (None,) * 3
    assert {
        row[0]: row[1:]
        for row in summarise_guarded_loads(warehouse, inbox.extracts()).collect()
    } == {
        "empty.csv": ("no data rows", *nulls, *nulls, 202602),
        "bad.csv": ("bad rows", *nulls, *nulls, 202602),
        "stored.csv": ("period overlap", *nulls, *nulls, 202602),
        "unpriced.csv": ("FAIL", *nulls, *nulls, 202602),
        "good.csv": ("OK", *nulls, 1, 2, 1, 202603),
        "again.csv": ("period overlap", *nulls, *nulls, 202603),
        "renamed.csv": ("header mismatch", 5, "Units", "Qty", *nulls, 202603),
        "small.csv": ("OK", *nulls, 1, 0, 0, 202604),
    }
    assert (
        monthly.load_extract(
            "again.csv", inbox, warehouse, LoadGuards(strict=True, allow_overlap=True)
        ).rows_loaded
        == 1
    )


def test_strict_load_retry_excludes_own_rows_from_overlap_check(inbox, warehouse):
    deliver_files(inbox, d=EXTRACT_SEQUENCE["d"])
    with monthly.prepare_batch(
        inbox.extracts(), warehouse, LoadGuards(strict=True)
    ) as batch:
        batch.append_sales()
    assert summarise_run(
        monthly.load_extract("d.csv", inbox, warehouse, LoadGuards(strict=True))
    ) == ("OK", 1, 1, 0, 0)


def test_corrected_file_is_reloaded_and_clears_only_its_own_rejects(inbox, warehouse):
    deliver_files(
        inbox, a=["A,2026-03-01,KZ,CN,1,1,0,0"], b=["B,2026-03-01,KZ,CN,1,1,0,0"]
    )
    assert [run.months_closed for run in monthly.load_backlog(inbox, warehouse)] == [
        [],
        [],
    ]
    assert monthly.load_backlog(inbox, warehouse) == []

    deliver_files(inbox, a=["A,2026-03-01,KA,CN,1,1,0,0"])
    assert [summarise_run(run) for run in monthly.load_backlog(inbox, warehouse)] == [
        ("OK", 1, 1, 0, 0)
    ]
    assert collect_warehouse_contents(warehouse)["quarantine"] == [("b.csv", 2, "B")]


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_batch_load_matches_sequential_load(
    inbox, warehouse, monkeypatch, files_per_batch
):
    monkeypatch.setattr(monthly, "FILES_PER_BATCH", files_per_batch)
    deliver_files(inbox, **EXTRACT_SEQUENCE)
    runs = monthly.load_backlog(inbox, warehouse)
    assert [(run.run_id, run.months_closed) for run in runs] == [
        (1, None),
        (2, [202603, 202604]),
        (3, None),
        (4, [202605, 202606]),
    ]
    assert (
        collect_warehouse_contents(warehouse),
        collect_load_statuses(warehouse),
    ) == (EXPECTED_SEQUENCE_CONTENTS, EXPECTED_SEQUENCE_STATUSES)


@pytest.mark.parametrize("steps_done", [1, 2, 3])
def test_retry_completes_interrupted_backlog_load(inbox, warehouse, steps_done):
    deliver_files(inbox, **EXTRACT_SEQUENCE)
    with monthly.prepare_batch(inbox.extracts(), warehouse) as batch:
        for step in batch.steps[:steps_done]:
            step()
    monthly.load_backlog(inbox, warehouse)
    assert (
        collect_warehouse_contents(warehouse),
        collect_load_statuses(warehouse),
    ) == (EXPECTED_SEQUENCE_CONTENTS, EXPECTED_SEQUENCE_STATUSES)
    assert sorted(
        reconcile_extracts(warehouse).select("stored_rows", "balanced").collect()
    ) == [(1, True), (2, True)]


def test_retry_completes_partial_write(inbox, warehouse, monkeypatch):
    deliver_files(inbox, b=EXTRACT_SEQUENCE["b"])
    original_append = warehouse.fact_sales.append
    with monkeypatch.context() as patch, monthly.prepare_batch(
        inbox.extracts(), warehouse
    ) as batch:
        patch.setattr(
            warehouse.fact_sales,
            "append",
            lambda df: original_append(df.where("month_key = 202603")),
        )
        batch.append_sales()
    monthly.load_backlog(inbox, warehouse)
    assert collect_warehouse_contents(warehouse)["sales"] == [
        ("A", 2),
        ("B", 2),
        ("S1", 10),
        ("S2", 20),
    ]
    assert reconcile_extracts(warehouse).select(
        "stored_rows", "balanced"
    ).collect() == [(2, True)]


def test_storage_failure_is_logged_and_file_stays_pending(
    inbox, warehouse, monkeypatch
):
    def raise_storage_error(_df):
        raise OSError("storage is down")

    deliver_files(inbox, d=EXTRACT_SEQUENCE["d"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.dim_calendar, "replace", raise_storage_error)
        monthly.load_backlog(inbox, warehouse)
    monthly.load_backlog(inbox, warehouse)
    assert collect_load_statuses(warehouse) == [("d.csv", "FAIL"), ("d.csv", "OK")]
    assert collect_warehouse_contents(warehouse)["closed"] == 6


def test_reconciliation_detects_one_cent_difference(inbox, warehouse):
    deliver_files(inbox, d=EXTRACT_SEQUENCE["d"])
    monthly.load_backlog(inbox, warehouse)
    sales_df = warehouse.sales
    warehouse.fact_sales.replace(
        sales_df.withColumn("rebate_eur", sales_df.rebate_eur + 0.01)
    )
    assert [
        (float(row.difference_eur), row.balanced)
        for row in reconcile_extracts(warehouse).collect()
    ] == [(0.01, False)]


def test_archive_replays_into_another_warehouse(dataset, inbox, warehouse):
    deliver_files(inbox, **EXTRACT_SEQUENCE)
    monthly.load_backlog(inbox, warehouse)
    rebuilt = build_populated_warehouse(dataset(stored_sales=STORED_SALES))
    monthly.replay_archive(warehouse.archive, rebuilt)
    assert collect_warehouse_contents(rebuilt) == EXPECTED_SEQUENCE_CONTENTS
    assert [row.line_text for row in rebuilt.archive.read_file("b.csv").collect()] == [
        HEADER,
        *EXTRACT_SEQUENCE["b"],
    ]


def test_replay_loads_quarantined_rows_after_product_is_added(
    dataset, inbox, warehouse
):
    deliver_files(inbox, b=EXTRACT_SEQUENCE["b"])
    monthly.load_backlog(inbox, warehouse)
    assert get_unresolved_rejects(warehouse).collect() == [
        ("b.csv", "sku not in dim_product", 1, 2)
    ]

    warehouse.dim_product.insert_missing(
        dataset(product_master=[product("KZ", "Alpha")]).products
    )
    assert [
        summarise_run(run)
        for run in monthly.replay_archive(warehouse.archive, warehouse)
    ] == [("OK", 3, 1, 2, 0)]
    assert warehouse.quarantine.read().isEmpty()


def test_inbox_stream_loads_each_file_exactly_once_across_restarts(inbox, warehouse):
    deliver_files(inbox, a=EXTRACT_SEQUENCE["a"], b=EXTRACT_SEQUENCE["b"])
    watch_inbox(inbox, warehouse).awaitTermination()
    remove_last_commit(f"{warehouse.root}/checkpoints/inbox")
    deliver_files(inbox, c=EXTRACT_SEQUENCE["c"], d=EXTRACT_SEQUENCE["d"])
    watch_inbox(inbox, warehouse).awaitTermination()
    assert (
        collect_warehouse_contents(warehouse),
        collect_load_statuses(warehouse),
    ) == (EXPECTED_SEQUENCE_CONTENTS, EXPECTED_SEQUENCE_STATUSES)


def test_inbox_stream_loads_files_as_they_arrive(
    spark, inbox, warehouse, tmp_path_factory
):
    staging_inbox = Inbox(spark, str(tmp_path_factory.mktemp("sender")))
    deliver_files(staging_inbox, b=EXTRACT_SEQUENCE["b"], d=EXTRACT_SEQUENCE["d"])
    query = watch_inbox(inbox, warehouse, interval="100 milliseconds")
    try:
        for expected_runs, name in enumerate(["b.csv", "d.csv"], start=1):
            Path(staging_inbox.folder, name).rename(Path(inbox.folder, name))
            # Call twice: the first call may return based on a directory listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert len(collect_load_statuses(warehouse)) == expected_runs
    finally:
        query.stop()
    assert collect_warehouse_contents(warehouse) == EXPECTED_SEQUENCE_CONTENTS


def test_inbox_stream_logs_zero_byte_file_as_failed(inbox, warehouse):
    Path(inbox.folder, "nothing.csv").touch()
    watch_inbox(inbox, warehouse).awaitTermination()
    assert collect_load_statuses(warehouse) == [("nothing.csv", "FAIL")]


@pytest.mark.parametrize("lost_months", [[], ["202602"]])
def test_merge_rewrites_only_changed_partitions_and_recovers_on_retry(
    inbox, warehouse, monkeypatch, lost_months
):
    table = warehouse.table(actuals.PLAN_ACTUALS)
    actuals.merge_actuals(warehouse)
    january_files = sorted(Path(table.path, "month_key=202601").iterdir())
    deliver_files(
        inbox, march=["N1,2026-03-01,KA,CN,1,5,0,0", "N2,2026-02-28,KB,CS,1,7,0,0"]
    )
    run = monthly.load_extract("march.csv", inbox, warehouse)

    with monkeypatch.context() as patch:
        patch.setattr(RunLog, "append", lambda _log, _runs: None)
        actuals.merge_actuals(warehouse)
    table.empty_partitions(lost_months)
    actuals.merge_actuals(warehouse)

    changes_df = actuals.get_cell_changes_since(warehouse, run.run_id)
    expected_df = actuals_at_plan_grain(warehouse.sales, warehouse.customers)
    assert sorted(changes_df.drop("merge_action").collect()) == sorted(
        expected_df.collect()
    )
    assert [row.merge_action for row in sorted(changes_df.collect())] == [
        "unchanged",
        "updated",
        "inserted",
    ]
    assert sorted(Path(table.path, "month_key=202601").iterdir()) == january_files
