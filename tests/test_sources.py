"""Tests for tables, scratch storage, CSV I/O and extracts. All malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from salesloom import scratch, storage
from salesloom.errors import UnreadableFileError
from salesloom.operators.frames import create_literal_df
from salesloom.sandbox import new_inbox
from salesloom.schemas import INT, TEXT, Field, TableSpec, nullable_field
from salesloom.sources.archive import Archive
from salesloom.sources.csv_files import CsvSheets, read_csv, write_csv
from salesloom.sources.extracts import read_lines, read_records
from salesloom.sources.inbox import Inbox
from salesloom.sources.run_log import RunLog
from salesloom.sources.tables import VersionedFolder, Table
from tests.compare import assert_same_rows
from tests.tables import HEADER, EDGE_CASE_FILE_NAMES, extracts, make_extract_tables

NOTES = TableSpec(
    "notes",
    (nullable_field("topic", TEXT), Field("n", INT)),
    key=("topic",),
    partition_by="topic",
)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_literal_df(
        spark, [dict(zip(NOTES.columns, row)) for row in rows], NOTES.schema
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), NOTES)


def test_new_table_is_empty_with_declared_schema(table):
    table.create()
    assert (table.read().collect(), table.read().schema) == ([], NOTES.schema)


def test_replace_can_read_from_same_table(table, notes):
    table.append(notes(("a", 1)))
    for _ in range(3):
        table.replace(table.read().withColumn("n", F.col("n") * 2))
    assert table.read().collect() == [("a", 8)]


def test_read_snapshot_is_isolated_from_later_replacements(table, notes):
    table.replace(notes(("a", 1)))
    snapshot_df = table.read()
    for i in range(3):
        table.replace(notes(("b", i)))
    assert (snapshot_df.collect(), table.read().collect()) == ([("a", 1)], [("b", 2)])


def test_writer_deletes_only_its_own_generations_beyond_retention_limit(
    spark, tmp_path
):
    for num_replacements in (1, 6):
        writer = VersionedFolder(spark, str(tmp_path), kept=2)
        for _ in range(num_replacements):
            with writer.replacing():
                pass
    assert sorted(path.name[-1] for path in tmp_path.glob("generation-*")) == list(
        "1567"
    )
    assert VersionedFolder(spark, str(tmp_path)).live.endswith("generation-7")


def test_failed_replace_leaves_table_unchanged(table, notes):
    table.append(notes(("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(table.read().withColumn("n", F.raise_error(F.lit("disk full"))))
    assert table.read().collect() == [("a", 1)]
    table.replace(notes(("b", 2)))
    assert table.read().collect() == [("b", 2)]


def test_append_ignores_task_output_from_crashed_write(table, notes):
    notes(("a", 1)).write.partitionBy("topic").parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000"
    )
    assert table.read().isEmpty()
    table.append(notes(("a", 1)))
    assert table.read().collect() == [("a", 1)]


def test_partitions_are_replaced_and_emptied_independently(table, notes):
    table.append(notes(("007", 1), ("50% of a/b: c", 2), ("kept", 3)))
    table.replace_partitions(notes(("007", 4)))
    table.empty_partitions(["50% of a/b: c", "absent"])
    assert sorted(table.read().collect()) == [("007", 4), ("kept", 3)]


def test_upsert_matches_null_keys(table, notes):
    table.upsert(notes((None, 1), ("a", 2)))
    table.upsert(notes((None, 3), ("b", 4)))
    assert_same_rows(table.read().collect(), [(None, 3), ("a", 2), ("b", 4)])


def test_run_log_assigns_sequential_ids_and_records_failures(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    with log.job("first") as run:
        run.rows_read = 7
    with pytest.raises(RuntimeError), log.job("second") as run:
        run.rows_read = 7
        raise RuntimeError("x" * 1000)
    assert sorted(
        log.read().select("run_id", "job", "status", "rows_read", "message").collect()
    ) == [
        (1, "first", "OK", 7, ""),
        (2, "second", "FAIL", None, "x" * 255),
    ]


def test_staging_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    materialised_df = scratch.materialise(spark.range(3))
    with scratch.staging(spark) as stage:
        staged_file = Path(
            stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists() and staged_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not staged_file.exists()
    assert materialised_df.count() == 3


def test_new_work_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_work_path(cluster_session, "stage")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " a\t",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "#x",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "é€😀",
    ]
    df = create_literal_df(
        spark,
        [{"a": a, "b": b} for a in values for b in values] * 2,
        "a string, b string",
    )
    path = str(tmp_path / "export")
    write_csv(df.limit(3), path)
    write_csv(df, path)
    assert_same_rows(read_csv(spark, path, df.schema).collect(), df.collect())


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path / "swapped.csv"), "a int, b int").collect()


def test_spreadsheet_export_columns_are_resolved_by_name(spark, tmp_path):
    lines = [
        f"\ufeffNote,{HEADER}",
        "late,X2,05-Mar-2026,ka,CN,3.0,1.5,0,0",
        ",X1,soon,KA,CN,,1,0,0",
    ]
    (tmp_path / "export_sales_raw.csv").write_bytes("\r\n".join(lines).encode())
    assert sorted(
        CsvSheets(spark, str(tmp_path), versions=None).raw_sales.collect()
    ) == [
        (1, "X2", date(2026, 3, 5), "ka", "CN", 3, Decimal("1.50"), 0, 0),
        (2, "X1", None, "KA", "CN", None, 1, 0, 0),
    ]


def test_csv_file_is_split_across_tasks_unless_multiline(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "8000")
    csv_dir = tmp_path / "100% [sheets]" / "export_sales_raw"
    csv_dir.mkdir(parents=True)
    for name, quoted_field in (("a.csv", '"x, ""y"""'), ("b 1.csv", '"x\n""y"""')):
        (csv_dir / name).write_text(
            "\n".join(
                [HEADER, *(f"{name[0]}{n},,{quoted_field},,,,," for n in range(1500))]
            )
        )

    schema = ", ".join(f"{name} string" for name in HEADER.split(","))
    df = read_csv(spark, storage.escape_glob(str(csv_dir)), schema).withColumn(
        "task", F.spark_partition_id()
    )
    task_counts = dict(df.groupBy("SKU_Code").agg(F.count_distinct("task")).collect())
    assert task_counts['x, "y"'] > 3 and task_counts['x\n"y"'] == 1

    csv_dir.parent.rename(tmp_path / "sheets")
    sheet_df = CsvSheets(
        spark, str(tmp_path / "sheets"), versions=None
    ).raw_sales.select("row_no", "transaction_id")
    assert sorted(sheet_df.collect()) == list(
        enumerate((f"{name}{n}" for name in "ab" for n in range(1500)), start=1)
    )


def test_each_extract_is_parsed_using_its_own_header(spark, tmp_path, caplog):
    reordered_header = "Units,Note,Rebate_EUR,Discount_EUR,Gross_Sales_EUR,Customer_Code,SKU_Code,Invoice_Date,Transaction_ID"
    (tmp_path / "a.csv").write_bytes(
        f"\ufeff{HEADER}\r\nX1,2026-03-01, ka,CN,1,9,2,1\r\n\r\nX2\r\n".encode()
    )
    (tmp_path / "b.csv").write_text(
        f'{reordered_header}\n3.0,"a, ""b""",1,2,9,CN,KA,02-Mar-2026,"X3",extra'
    )
    (tmp_path / "c.csv").write_text(
        f"{HEADER.replace('Units', 'units')}\nX4,2026-03-01,KA,CN,1,9,2,1\n"
    )
    (tmp_path / "d.csv").touch()
    (tmp_path / "_still-arriving.csv").write_text(f"{HEADER}\nX5")

    records_df = read_records(spark, Inbox(spark, str(tmp_path)).extracts()).drop(
        "file_no"
    )
    assert sorted(records_df.collect()) == [
        ("a.csv", 2, "X1", date(2026, 3, 1), 202603, " ka", "CN", 1, 9, 2, 1),
        ("a.csv", 4, "X2", *[None] * 8),
        ("b.csv", 2, "X3", date(2026, 3, 2), 202603, "KA", "CN", 3, 9, 2, 1),
    ]
    assert "c.csv is refused: the header lacks Units\n" in caplog.text
    assert "d.csv is refused" in caplog.text


def test_line_numbers_are_preserved_across_splits_and_part_files(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "700")
    setting("spark.sql.files.openCostInBytes", "1")
    (tmp_path / "whole.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 2001))
    )
    (tmp_path / "pieces.csv").mkdir()
    for part in range(12):
        line_numbers = range(part**2 + 1, (part + 1) ** 2 + 1)
        (tmp_path / "pieces.csv" / f"part-{part}").write_text(
            "".join(f"{line_no}\n" for line_no in line_numbers)
        )

    lines = read_lines(
        spark,
        [extract.by_position() for extract in Inbox(spark, str(tmp_path)).extracts()],
    ).collect()
    assert len(lines) == 1999 + 143
    assert all(line.row_no == int(line.line_text) for line in lines)


def test_large_extract_is_written_as_ordered_part_files(spark, dataset, setting):
    setting("spark.sql.adaptive.enabled", "false")
    data_lines = [f"X{i}" for i in range(500)]
    inbox = new_inbox(dataset(**extracts(z_first=[HEADER, *data_lines], a_second=[])))
    inbox_extracts = inbox.extracts()
    assert [extract.name for extract in inbox_extracts] == [
        "z_first.csv",
        "a_second.csv",
    ]
    assert Path(inbox_extracts[0].path).is_dir() and inbox_extracts[0].header == HEADER
    assert [
        line.line_text for line in sorted(read_lines(spark, inbox_extracts).collect())
    ] == data_lines


def test_edge_case_file_names_are_preserved_and_stay_inside_inbox(spark, dataset):
    inbox = new_inbox(
        dataset(
            **make_extract_tables(
                {name: [HEADER, f"X{len(name)}"] for name in EDGE_CASE_FILE_NAMES}
            )
        )
    )
    assert len(list(Path(inbox.folder).glob("[!.]*"))) == len(EDGE_CASE_FILE_NAMES)
    records_df = read_records(spark, inbox.extracts()).select(
        "source_file", "transaction_id"
    )
    assert sorted(records_df.collect()) == [
        (name, f"X{len(name)}") for name in sorted(EDGE_CASE_FILE_NAMES)
    ]


@pytest.mark.parametrize(
    "content",
    [b"a,b\r1,2\r" * 500_000, b"x" * 5_000_000],
    ids=["CR line ends", "no line end"],
)
def test_first_line_rejects_oversized_header(spark, tmp_path, content):
    (tmp_path / "a.csv").write_bytes(content)
    with pytest.raises(UnreadableFileError):
        storage.first_line(spark, str(tmp_path / "a.csv"))


def test_rearchiving_file_replaces_only_that_file(spark, dataset, tmp_path):
    archive = Archive(spark, str(tmp_path))
    for tables in (
        extracts(a=["old", "1", "1", ""], b=["head", " x "]),
        extracts(a=[]),
    ):
        data = dataset(**tables)
        archive.store(data.extract_files, data.extract_lines)
    assert sorted(archive.inventory().collect()) == [
        ("a.csv", None, 0, 0, None, None),
        ("b.csv", "head", 1, 3, " x ", " x "),
    ]
    assert archive.read_file("b.csv").collect() == [("head",), (" x ",)]
