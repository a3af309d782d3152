from pathlib import Path

from pyspark.sql import functions as F

from salesloom.sandbox import clone_warehouse
from tests.compare import assert_same_rows
from tests.tables import sale, build_populated_warehouse


def test_clone_matches_stored_warehouse_without_modifying_source(dataset):
    data = dataset(
        stored_sales=[sale("S1", "2026-01-10", "KA", "CN", 1, 10)],
        forecast_sheet=[
            (name, 202601, "KA", "TN", 1, 1) for name in ("FC 1", "FC 1", "FC 2", None)
        ],
    )
    original_contents = {
        path: path.read_bytes() for path in Path(data.folder).iterdir()
    }
    clone = clone_warehouse(data)
    reference = build_populated_warehouse(data)
    for warehouse in (clone, reference):
        warehouse.fact_sales.append(
            data.sales.withColumn("transaction_id", F.lit("S2"))
        )
        warehouse.dim_calendar.replace(warehouse.calendar.where("quarter = 'Q1'"))
        warehouse.fact_plan.replace_partitions(
            warehouse.forecasts.where("version_name = 'FC 1'").distinct()
        )

    for name, table in reference.tables.items():
        assert_same_rows(clone.tables[name].read().collect(), table.read().collect())
    assert {
        path: path.read_bytes() for path in Path(data.folder).iterdir()
    } == original_contents
