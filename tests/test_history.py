import pytest

from salesloom.loads import history, migration, sql
from salesloom.reports import pages
from salesloom.sandbox import new_database, new_warehouse
from salesloom.scratch import staged_apart
from salesloom.sources.database import DatabaseModel
from salesloom.sources.dataset import Dataset
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import MASTERS, product
from tests.test_cleaning import RAW_SALES

SHEETS = {
    "sales_raw": RAW_SALES,
    "budget_sheet": [
        ("Budget 2026", 202601, "KA", "TN", 1, 100),
        ("Budget draft", None, "??", "TN", 1, 1),
    ],
    "forecast_sheet": [("FC 1", 202602, "KA", "TN", 1, 70)],
    "market_sheet": [(202601, "Alpha", "TN", 1, 1000)],
}
EXPECTED_ROW_COUNTS = [2, 12, 2, 2, 2, 2, 4, 2, 1, 5]


def load(sheets, warehouse) -> list:
    report_df = history.build_load_report(
        warehouse, history.load_history(sheets, warehouse)
    )
    return sorted(report_df.collect(), key=lambda row: row.load_order)


def test_history_load_is_idempotent_and_supports_reports(spark, dataset):
    sheets = dataset(**SHEETS)
    warehouse = new_warehouse(spark)
    first_report = load(sheets, warehouse)
    assert [(row.status, row.row_count) for row in first_report] == [
        ("OK", count) for count in EXPECTED_ROW_COUNTS
    ]
    assert [row.value_eur for row in first_report] == [None] * 6 + [180, 170, 1000, 50]
    assert load(sheets, warehouse) == first_report

    assert "therapeutic_area" not in warehouse.dim_product.read().columns
    assert (
        spark.table("etl_log").count(),
        spark.table("quarantine_sales").count(),
    ) == (0, 5)
    areas_df = spark.sql(
        "SELECT therapeutic_area, sum(net_sales_eur) FROM v_sales_enriched GROUP BY ALL"
    )
    assert areas_df.collect() == [("Pain", 180)]
    versions_df = spark.sql(
        "SELECT version_name, sum(net_sales_eur) FROM v_bva GROUP BY ALL"
    )
    assert dict(versions_df.collect()) == {
        "Actual": 180,
        "Budget 2026": 100,
        "FC 1": 70,
    }
    assert_same_rows(
        pages.region_performance(warehouse)
        .select("region", "market_share_pct", "var_vs_budget_pct")
        .collect(),
        [("North", 0.07, -0.3), ("South", None, None), (None, 0.18, 0.8)],
    )


def test_sql_warehouse_report_matches_before_and_after_migration(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    database = new_database(spark)
    warehouse = new_warehouse(spark)
    data.budgets = data.budgets.join(data.versions, "version_name", "left_semi")
    facts = {
        "fact_sales": data.sales,
        "fact_plan": data.budgets.union(data.forecasts),
        "fact_market": data.market,
    }
    for name, df in {**history.build_dimension_rows(data), **facts}.items():
        database.write(df.toDF(*(column.upper() for column in df.columns)), name)

    source_model = DatabaseModel(database)
    assert set(migration.migrate(source_model, warehouse).values()) == {"OK"}
    for model in (source_model, warehouse):
        assert_same_rows(
            pages.region_performance(model).collect(),
            pages.region_performance(data).collect(),
        )


@pytest.mark.parametrize(
    ("sheet", "bad_row", "failing_table"),
    [
        ("product_master", product("KC", "Alpha", area="Eye"), "dim_brand"),
        ("customer_master", ("CX", "Shop", "Retail", "TX", None), "dim_customer"),
        ("sales_raw", (10, "X8", "2062-01-01", "KA", "CN", 1, 1, 0, 0), "fact_sales"),
        ("forecast_sheet", ("Budget 2026", 202601, "KA", "TN", 2, 2), "fact_plan"),
        ("market_sheet", (202602, "Alpha", "TN", None, 1), "fact_market"),
    ],
)
def test_load_stops_at_first_invalid_table(
    spark, dataset, sheet, bad_row, failing_table
):
    tables = {**MASTERS, **SHEETS}
    report = load(
        dataset(**{**tables, sheet: [*tables[sheet], bad_row]}), new_warehouse(spark)
    )
    failed_index = [row.table_name for row in report].index(failing_table)
    assert [(row.status, row.row_count) for row in report] == [
        *(("OK", count) for count in EXPECTED_ROW_COUNTS[:failed_index]),
        ("FAIL", 0),
        *[("SKIPPED", 0)] * (len(report) - failed_index - 1),
    ]


def test_date_limit_quarantines_out_of_range_row_instead_of_failing(spark, dataset):
    sheets = dataset(
        **{
            **SHEETS,
            "sales_raw": [*RAW_SALES, (10, "X8", "2062-01-01", "KA", "CN", 1, 1, 0, 0)],
        }
    )
    warehouse = new_warehouse(spark)
    assert set(history.load_history(sheets, warehouse, last_month=202612).values()) == {
        "OK"
    }
    assert warehouse.quarantine.read().where("transaction_id = 'X8'").count() == 1


def test_validation_and_quarantine_do_not_scan_valid_sales(spark, dataset, monkeypatch):
    rows_scanned = {}
    count_violations = history.count_violations
    write_quarantine = history.write_quarantine

    def record_rows_scanned(name, df):
        plan = df.select("*")._jdf.queryExecution().sparkPlan()
        leaves = plan.collectLeaves()
        scans = [leaves.apply(index) for index in range(leaves.size())]
        for scan in scans:
            scan.executeColumnar().count()
        rows_scanned[name] = sum(
            scan.metrics().apply("numOutputRows").value() for scan in scans
        )

    def spy_count_violations(df, spec, *args, **kwargs):
        record_rows_scanned(spec.name, df)
        return count_violations(df, spec, *args, **kwargs)

    def spy_write_quarantine(df, *args):
        record_rows_scanned("quarantine_sales", df)
        write_quarantine(df, *args)

    monkeypatch.setattr(history, "count_violations", spy_count_violations)
    monkeypatch.setattr(history, "write_quarantine", spy_write_quarantine)
    sheets = dataset(
        **SHEETS, product_master=[*MASTERS["product_master"], product("KC", "Alpha")]
    )
    assert set(history.load_history(sheets, new_warehouse(spark)).values()) == {"OK"}
    assert (
        rows_scanned["fact_sales"],
        rows_scanned["quarantine_sales"],
        rows_scanned["dim_brand"],
    ) == (0, 5, 2)


def test_violation_counts_cover_cleaned_rows_and_exclude_rejects(
    spark, dataset, caplog
):
    invalid_rows = [
        (10, None, "2026-01-01", "KA", "CN", 1, 1, 0, 0),
        (11, None, "2026-01-01", "KA", "CN", 1, 1, 0, 0),
        (12, "X8", "2026-01-01", "KA", "CN", None, 1, 0, 0),
        (13, "X9", "2062-01-01", "KA", "CN", 1, 1, 0, None),
        (14, "X9", "2062-01-01", "KA", "CN", 1, None, 0, 0),
        (15, "XA", None, None, None, None, None, None, None),
    ]
    sheets = dataset(**{**SHEETS, "sales_raw": [*RAW_SALES, *invalid_rows]})
    warehouse = new_warehouse(spark)
    report_df = history.build_load_report(
        warehouse, history.load_history(sheets, warehouse)
    )
    assert (
        "fact_sales is refused; violating rows per rule: {'not null': 3, 'month': 1}"
        in caplog.text
    )
    assert_matches_sql(report_df, sheets.folder, sql.LOAD_HISTORY_WAREHOUSE)


@pytest.mark.parametrize("count", [0, 6])
def test_partitioned_staging_preserves_schema_and_rows(spark, count):
    df = spark.range(count).selectExpr(
        "nullif(id % 3, 2) = 1 AS flag", "id % 3 AS value"
    )
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    with staged_apart(df, "flag") as staged_df:
        assert staged_df.dtypes == df.dtypes
        assert_same_rows(staged_df.collect(), df.collect())
        assert (
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
            == original_max_writers
        )
