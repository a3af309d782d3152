import pytest
from pyspark.sql import functions as F

from salesloom.loads.history import quarantine_sheet_rows
from salesloom.quality import checks, cleaning
from salesloom.quality.reconciliation import reconcile_load
from salesloom.sandbox import new_warehouse
from salesloom.sources.run_log import RunLog

RAW_SALES = [
    (1, "X1", "2026-01-10", "KA", "CN", 10, 100, 5, 5),
    (2, "X2", "2026-01-11", "kb ", "\tcs", 5, 50, 0, 0),
    (3, "X1", "2026-02-01", "KA", "CN", 1, 10, 0, 0),
    (4, "X3", "2026-01-12", "KZ", "CZ", 1, 10, 0, 0),
    (5, "X3", "2026-01-12", "KA", "CN", 1, 10, 0, 0),
    (6, "X4", "2026-01-13", "KA", None, 1, 10, 0, 0),
    (7, "X5", None, "KA", "CN", 1, 10, 0, 0),
    (8, "X6", "2026-03-05", "KA", "CN", -2, -20, 0, 0),
    (9, "X7", "2026-02-07", "KB", "CS", 6, 60, 0, 0),
]
EXPECTED_REJECTION_REASONS = {
    3: cleaning.DUPLICATE_ID,
    4: cleaning.UNKNOWN_SKU,
    5: cleaning.DUPLICATE_ID,
    6: cleaning.UNKNOWN_CUSTOMER,
    7: cleaning.NULL_DATE,
}


@pytest.fixture
def data(dataset):
    return dataset(sales_raw=RAW_SALES[::-1])


@pytest.fixture
def screened(data):
    return cleaning.validate_sales(data.raw_sales, data)


def collect_rejection_reasons(validated_df) -> dict[int, str]:
    return {
        row.row_no: row.reason for row in cleaning.rejected_rows(validated_df).collect()
    }


def test_rejection_reason_is_first_failed_rule(screened):
    assert collect_rejection_reasons(screened) == EXPECTED_REJECTION_REASONS
    clean_df = cleaning.clean_rows(screened).select(
        "row_no", "sku_code", "customer_code", "month_key"
    )
    assert sorted(clean_df.collect()) == [
        (1, "KA", "CN", 202601),
        (2, "KB", "CS", 202601),
        (8, "KA", "CN", 202603),
        (9, "KB", "CS", 202602),
    ]


def test_future_dates_are_rejected_when_last_month_is_set(data):
    validated_df = cleaning.validate_sales(data.raw_sales, data, last_month=202602)
    assert collect_rejection_reasons(validated_df) == {
        **EXPECTED_REJECTION_REASONS,
        8: cleaning.FUTURE_DATE,
    }


def test_cleaning_is_idempotent(data, screened):
    clean_df = cleaning.clean_rows(screened)
    recleaned_df = cleaning.clean_rows(cleaning.validate_sales(clean_df, data)).select(
        clean_df.columns
    )
    assert sorted(recleaned_df.collect()) == sorted(clean_df.collect())


def test_quarantine_sheet_rows_is_idempotent(spark, screened):
    warehouse = new_warehouse(spark)
    for _ in range(2):
        quarantine_sheet_rows(screened, warehouse)
    quarantined_rows = warehouse.quarantine.read().collect()
    assert sorted(row.row_no for row in quarantined_rows) == sorted(
        EXPECTED_REJECTION_REASONS
    )
    assert all(
        row.source_file == "sales_raw" and row.loaded_at for row in quarantined_rows
    )


def test_reconciliation_detects_missing_row(data, screened):
    rejected_df = cleaning.rejected_rows(screened)
    clean_df = cleaning.clean_rows(screened)
    assert sorted(reconcile_load(data.raw_sales, rejected_df, clean_df).collect()) == [
        ("net_sales_eur", 230, 50, 180, 0, True),
        ("rows", 9, 5, 4, 0, True),
        ("units", 24, 5, 19, 0, True),
    ]
    partial_load_metrics = reconcile_load(
        data.raw_sales, rejected_df, clean_df.where("row_no != 9")
    ).collect()
    assert {
        row.metric: row.difference for row in partial_load_metrics if not row.is_match
    } == {
        "rows": 1,
        "units": 6,
        "net_sales_eur": 60,
    }


def test_checks_fail_on_raw_sales_and_pass_on_clean_closed_months(
    spark, data, screened
):
    log = new_warehouse(spark).log
    raw_checks_df = checks.log_check_results(
        checks.check_sales(cleaning.add_month_key(data.raw_sales), data), log, "raw"
    )
    assert [row.check_value for row in sorted(raw_checks_df.collect())] == [
        9,
        2,
        2,
        3,
        1,
        1,
        1,
        1,
        1,
        1,
    ]

    closed_sales_df = cleaning.clean_rows(screened).where("month_key <= 202602")
    checks.log_check_results(checks.check_sales(closed_sales_df, data), log, "clean")
    failed, passed = sorted(log.read().collect())
    assert (failed.status, passed.status, passed.message) == ("FAIL", "OK", "PASS")
    assert failed.message.startswith(
        "repeated or missing ids: 2; unknown SKUs: 2; unknown customers: 3"
    )
    assert failed.message.endswith("rows outside the calendar: 1")


def test_every_failing_check_is_logged_with_untruncated_count(spark, dataset, tmp_path):
    data = dataset()
    log = RunLog(spark, str(tmp_path))
    checks_df = checks.check_sales(data.sales, data).where("status != 'INFO'")
    failing_df = checks_df.withColumns(
        {"status": F.lit("CHECK"), "check_value": F.lit(9_876_543_210)}
    )
    checks.log_check_results(failing_df, log, "validate")
    assert list(log.read().first().findings.values()) == [9_876_543_210] * 8
