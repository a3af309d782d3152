import pytest

from salesloom.errors import InputRejectedError
from salesloom.loads import workbook
from salesloom.sandbox import new_inbox, new_workbook
from salesloom.sources.dataset import SHEET_EXPORTS, Dataset
from salesloom.sources.run_log import RunLog
from tests.compare import assert_same_rows
from tests.tables import HEADER, extracts


def row(
    row_no: int,
    transaction_id: str | None,
    sale_date: str | None,
    sku: str | None = "KA",
) -> tuple:
    return row_no, transaction_id, sale_date, sku, "CN", 2, 10, 0, 0


@pytest.mark.parametrize(
    ("allow_overlap", "last_status"), [(False, "period overlap"), (True, "appended")]
)
def test_strict_import_is_atomic_per_file(spark, dataset, allow_overlap, last_status):
    data = dataset(
        sales_raw=[row(40, "OLD", "2026-02-28")],
        **extracts(
            blank=[HEADER, "  "],
            swapped=[
                HEADER.replace("SKU_Code,Customer_Code", "Customer_Code,SKU_Code"),
                "W,2026-03-01",
            ],
            broken=[HEADER, "B1,2026-03-01,KA,CN,1", " ,2026-09-01,KA,CN,1"],
            good=[
                HEADER.lower().replace(",", ", "),
                "G2,2026-05-01,ka,??,1",
                "G1,2026-03-01,KA,CN,1",
            ],
            late=[HEADER, "L1,2026-04-01,KA,CN,1", "L2,2026-06-01,KA,CN,1"],
        ),
    )
    book = new_workbook(spark, data.raw_sales)
    assert workbook.import_strict(
        new_inbox(data).extracts(), book, allow_overlap
    ).collect() == [
        ("blank.csv", "no data rows", 0, None, None, None, None),
        ("swapped.csv", "header mismatch", 1, None, None, None, None),
        ("broken.csv", "bad rows", 2, 1, 202603, 202603, None),
        ("good.csv", "appended", 2, 0, 202603, 202605, 0),
        ("late.csv", last_status, 2, 0, 202604, 202606, 1),
    ]
    expected_rows = [
        (40, "OLD", "KA"),
        (41, "G2", "ka"),
        (42, "G1", "KA"),
        (43, "L1", "KA"),
        (44, "L2", "KA"),
    ]
    stored_df = book.sheet.read().select("row_no", "transaction_id", "sku_code")
    assert sorted(stored_df.collect()) == expected_rows[: 5 if allow_overlap else 3]
    logged_statuses = [run.status for run in sorted(book.log.read().collect())]
    assert logged_statuses == [
        "FAIL",
        "FAIL",
        "FAIL",
        "OK",
        "OK" if allow_overlap else "FAIL",
    ]


def test_sku_normalisation_trims_only_spaces_and_is_idempotent(spark, dataset):
    codes = [" ka ", "KA\t", "  ", None, "KA"]
    data = dataset(
        sales_raw=[row(row_no, "X", None, code) for row_no, code in enumerate(codes)]
    )
    book = new_workbook(spark, data.raw_sales)
    assert sorted(workbook.normalise_sku_codes(book).collect()) == [
        (0, " ka ", "KA"),
        (2, "  ", ""),
    ]
    assert workbook.normalise_sku_codes(book).isEmpty()
    assert [record.sku_code for record in sorted(book.sheet.read().collect())] == [
        "KA",
        "KA\t",
        "",
        None,
        "KA",
    ]
    assert [run.message for run in sorted(book.log.read().collect())] == [
        "2 codes changed",
        "0 codes changed",
    ]


def test_enrichment_flags_adjacent_duplicates_and_preserves_output_on_empty_input(
    spark, dataset
):
    data = dataset(
        sales_raw=[
            row(1, "B", "2026-01-02", "ka"),
            row(2, "B", "2026-01-01", "KA "),
            row(3, "A", "2026-01-01"),
            row(4, "A", "2026-01-03"),
            row(5, None, None),
            row(6, None, None),
        ]
    )
    book = new_workbook(spark)
    workbook.refresh_enriched(data.raw_sales, data, book)
    with pytest.raises(InputRejectedError):
        workbook.refresh_enriched(data.raw_sales.limit(0), data, book)

    enriched_df = book.enriched.read().select(
        "sort_position", "row_no", "gross_margin_eur", "is_duplicate"
    )
    assert sorted(enriched_df.collect()) == [
        (1, 3, 2, False),
        (2, 2, None, False),
        (3, 1, 2, True),
        (4, 4, 2, False),
        (5, 5, 2, False),
        (6, 6, 2, False),
    ]
    assert [
        (run.status, run.rows_read) for run in sorted(book.log.read().collect())
    ] == [("OK", 6), ("FAIL", None)]


def test_exports_overwrite_previous_output_and_match_source_sheets(
    spark, dataset, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    source_data = Dataset(spark, awkward_dir)
    log = RunLog(spark, output_dir)
    workbook.export_sheets(dataset(), output_dir, log)
    workbook.export_sheets(source_data, output_dir, log)
    exports = workbook.read_exports(spark, output_dir)
    for sheet_name, export_name in SHEET_EXPORTS.items():
        assert_same_rows(
            exports[export_name].collect(), source_data.read(sheet_name).collect()
        )
    assert log.successes("export_sheets").count() == 2
