from datetime import datetime

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from salesloom.errors import InputRejectedError
from salesloom.loads import migration, monthly
from salesloom.loads.admission import LoadGuards
from salesloom.loads.audit import reconcile_extracts
from salesloom.loads.release import RELEASED_LINES, release_quarantine
from salesloom.sandbox import new_database, new_inbox, new_warehouse
from salesloom.schemas import DIMENSIONS, FACT_MARKET, FACTS
from salesloom.sources.database import DatabaseModel
from salesloom.sources.tables import Table
from tests.compare import assert_same_rows
from tests.tables import HEADER, extracts, product, sale, build_populated_warehouse


@pytest.fixture
def data(dataset):
    """Dataset with two extracts that arrive in reverse file name order."""
    first_lines = [
        "A,2026-03-01,KZ,CN,1,1,0,0",
        "A,2026-03-01,KA,CN,1,2,0,0",
        "S1,2026-03-01,KZ,CN,1,3,0,0",
    ]
    second_lines = [
        "A,2026-03-01,KZ,CN,1,4,0,0",
        "B,2026-01-01,KA,CZ,1,5,0,0",
        "C,2026-03-01,KA,CX,1,6,0,0",
    ]
    second_lines += [
        "D,,KZ,CN,1,7,0,0",
        "E,2026-03-01,KZ,CN,,8,0,0",
        "F,2026-12-01,KA,CN,1,9,0,0",
    ]
    return dataset(
        stored_sales=[sale("S1", "2026-01-10", "KA", "CN", 1, 10)],
        budget_sheet=[("Draft", None, "KZ", "TN", 1, 1)] * 2,
        product_additions=[product("KZ", "Zeta"), product("KA", "Other")],
        customer_additions=[
            ("CZ", "New", "Retail", "TS", None),
            ("CX", "Lost", "Retail", "TX", None),
        ],
        **extracts(z=[HEADER, *first_lines], a=[HEADER, *second_lines]),
    )


@pytest.fixture
def warehouse(data):
    warehouse = build_populated_warehouse(data)
    monthly.load_backlog(
        new_inbox(data), warehouse, guards=LoadGuards(last_month=202603)
    )
    return warehouse


def test_quarantined_lines_are_released_once_when_master_data_is_added_or_month_is_allowed(
    data, warehouse
):
    outcomes_df = release_quarantine(
        warehouse, data.product_additions, data.customer_additions
    )
    assert [row[-3:] for row in outcomes_df.orderBy("gross_sales_eur").collect()] == [
        ("released", "Zeta", "TN"),
        ("duplicate transaction_id", None, None),
        ("already stored", None, None),
        ("already stored", None, None),
        ("released", "Alpha", "TS"),
        ("customer not in dim_customer", None, None),
        ("null invoice_date", None, None),
        ("not storable", None, None),
        ("invoice_date after the last allowed month", None, None),
    ]
    release_quarantine(
        warehouse, data.product_additions, data.customer_additions, last_month=202612
    )
    assert sorted(row.gross_sales_eur for row in warehouse.sales.collect()) == [
        1,
        5,
        9,
        10,
    ]
    expected_released = [
        ("A", "z.csv", 2, 3),
        ("B", "a.csv", 3, 3),
        ("F", "a.csv", 7, 4),
    ]
    assert sorted(warehouse.read(RELEASED_LINES).collect()) == expected_released
    assert warehouse.quarantine.read().count() == 9
    assert sorted(row.brand_name for row in warehouse.products.collect()) == [
        "Alpha",
        "Beta",
        "Zeta",
    ]
    assert sorted(warehouse.log.read().collect())[2].message == (
        "2 of 9 lines released, 1 products added, 1 products refused, 1 customers added, 1 customers refused"
    )
    assert all(row.balanced for row in reconcile_extracts(warehouse).collect())


def test_migration_is_idempotent_and_continues_run_id_sequence(spark, data, warehouse):
    target = new_warehouse(spark)
    for _ in range(2):
        assert set(migration.migrate(warehouse, target).values()) == {"OK"}
    for table in [*warehouse.tables.values(), warehouse.archive.table]:
        assert_same_rows(target.read(table.spec).collect(), table.read().collect())
    assert spark.table("v_sales_enriched").count() == 1

    assert monthly.load_extract("absent.csv", new_inbox(data), target).run_id == 3
    for invalid_target in (target, warehouse):
        with pytest.raises(InputRejectedError):
            migration.migrate(warehouse, invalid_target)


@pytest.fixture
def untidy(spark, dataset):
    """A warehouse with null keys, null amounts and duplicate rows. Its sales table is written but empty."""
    market_rows = [(202601, "Alpha", "TN", 1, 10)] * 2 + [
        (None, None, None, None, 5),
        (202602, "Beta", "TS", 1, None),
    ]
    data = dataset(market_sheet=market_rows)
    warehouse = new_warehouse(spark)
    warehouse.fact_market.append(data.market)
    warehouse.fact_sales.append(data.sales)
    return warehouse


def test_migration_reads_source_and_target_once_each(spark, untidy, monkeypatch):
    target = new_warehouse(spark)
    original_read = Table.read
    source_rows_read = spark.sparkContext.accumulator(0)
    target_rows_read = spark.sparkContext.accumulator(0)

    def read_with_counter(table):
        counter = (
            source_rows_read if table.path.startswith(untidy.root) else target_rows_read
        )
        count_row_udf = F.udf(
            lambda: counter.add(1) or True, "boolean"
        ).asNondeterministic()
        return (
            original_read(table).where(count_row_udf())
            if table.spec == FACT_MARKET
            else original_read(table)
        )

    monkeypatch.setattr(Table, "read", read_with_counter)
    result = migration.migrate(untidy, target)
    assert set(result.values()) == {"OK"} and source_rows_read.value == 4
    monthly_totals_df = result.inventory.where("row_count > 0").select(
        "month_key", "row_count", "value_eur"
    )
    assert_same_rows(
        monthly_totals_df.collect(), [(202601, 2, 20), (202602, 1, 0), (None, 1, 5)]
    )
    assert target_rows_read.value == 4


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.where("market_value_eur IS NOT NULL"),
        lambda df: df.withColumn("market_value_eur", F.expr("market_value_eur + 0.01")),
        lambda df: df.limit(0),
    ],
    ids=["a row", "cents", "all rows"],
)
def test_migration_fails_reconciliation_when_target_differs_from_source(
    spark, untidy, monkeypatch, damage
):
    original_replace = Table.replace

    def faulty_replace(table, df):
        original_replace(table, damage(df) if table.spec == FACT_MARKET else df)

    monkeypatch.setattr(Table, "replace", faulty_replace)
    statuses = migration.migrate(untidy, new_warehouse(spark))
    assert [name for name, status in statuses.items() if status != "OK"] == [
        "fact_market"
    ]


def test_migration_tolerates_double_counting_from_recomputed_tasks(
    spark, untidy, monkeypatch
):
    monkeypatch.setattr(Observation, "get", {"row_count": 8, "value_eur": 50})
    assert set(migration.migrate(untidy, new_warehouse(spark)).values()) == {"OK"}


def test_migration_from_database_includes_quarantine_and_run_log(spark, warehouse):
    database = new_database(spark)
    target = new_warehouse(spark)
    for spec in (*DIMENSIONS, *FACTS):
        database.write(
            warehouse.read(spec).drop("source_sheet", "source_file", "run_id"),
            spec.name,
        )
    quarantine_df = warehouse.quarantine.read().drop("row_no")
    database.write(quarantine_df, "quarantine_sales")
    run = (41, datetime(2026, 3, 2, 6), "old.csv", "FAIL", "no such file")
    log_schema = "run_id int, run_at timestamp, source_file string, status string, message string"
    log_df = spark.createDataFrame([run], log_schema)
    database.write(log_df, "etl_log")

    assert set(migration.migrate(DatabaseModel(database), target).values()) == {"OK"}
    assert_same_rows(
        target.quarantine.read().drop("row_no").collect(), quarantine_df.collect()
    )
    assert (
        target.log.read().select(log_df.columns).collect() == [run]
        and target.log.next_run_id() == 42
    )
