"""Small source tables for tests. All names and figures are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesloom.concurrency import run_concurrently
from salesloom.functions.dates import month_keys
from salesloom.loads.history import build_dimension_rows
from salesloom.plans.versions import union_plans
from salesloom.sandbox import new_warehouse
from salesloom.sources.dataset import SOURCE_SCHEMAS, Dataset
from salesloom.sources.extracts import REQUIRED_COLUMNS
from salesloom.sources.warehouse import Warehouse

HEADER = ",".join(REQUIRED_COLUMNS)
EDGE_CASE_FILE_NAMES = [
    "_resend.csv",
    "erp_2026-10-01T08:00.csv",
    "late.csv.gz",
    "../outside",
    "~2e é=*.csv",
]


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every source table as Parquet, empty by default. Dates may be ISO strings and amounts any numeric type."""
    for name, ddl in SOURCE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            {
                column.name: _coerce(value, column.type)
                for column, value in zip(schema, row, strict=True)
            }
            for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _coerce(value, arrow_type: pa.DataType):
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return date.fromisoformat(value)
    return value


def build_populated_warehouse(data: Dataset) -> Warehouse:
    """Create a warehouse and write the dataset's dimensions, sales and plans to its tables."""
    warehouse = new_warehouse(data.spark)
    table_dfs = {
        **build_dimension_rows(data),
        "fact_sales": data.sales,
        "fact_plan": union_plans(data),
    }
    run_concurrently(
        data.spark,
        *(partial(warehouse.tables[name].append, df) for name, df in table_dfs.items()),
    )
    return warehouse


def calendar_month(month_key: int, is_closed: str) -> tuple:
    start = date(month_key // 100, month_key % 100, 1)
    quarter = f"Q{(start.month + 2) // 3}"
    period = f"FY{start.year}-P{start.month:02}"
    return month_key, start, f"{start:%b-%Y}", start.year, quarter, period, is_closed


def calendar(first_month: int, last_month: int, closed_through: int) -> list[tuple]:
    return [
        calendar_month(key, "Y" if key <= closed_through else "N")
        for key in month_keys(first_month, last_month)
    ]


def product(
    sku: str, brand: str, cost=None, area="Pain", loe_date=None, status="Active"
) -> tuple:
    return (
        sku,
        f"{brand} {sku}",
        brand,
        area,
        None,
        "2010-01-01",
        loe_date,
        10,
        cost,
        status,
    )


def sale(
    transaction_id: str,
    sale_date: str,
    sku: str,
    customer: str,
    units: int,
    gross,
    discount=0,
    rebate=0,
) -> tuple:
    return (
        transaction_id,
        sale_date,
        int(sale_date[:4] + sale_date[5:7]),
        sku,
        customer,
        units,
        gross,
        discount,
        rebate,
    )


def extracts(**files: Sequence[str]) -> dict[str, list[tuple]]:
    """Build both extract tables from ``<name>.csv`` files in arrival order. Each file's first line is its header."""
    return make_extract_tables({f"{name}.csv": lines for name, lines in files.items()})


def make_extract_tables(
    lines_by_file: Mapping[str, Sequence[str]],
) -> dict[str, list[tuple]]:
    start = datetime(2026, 4, 1, tzinfo=UTC)
    lines = [
        (name, line) for name, content in lines_by_file.items() for line in content[1:]
    ]
    return {
        "extract_files": [
            (name, start + timedelta(days=day_offset), content[0] if content else None)
            for day_offset, (name, content) in enumerate(lines_by_file.items())
        ],
        "extract_lines": [(3 * i, *line) for i, line in enumerate(lines)],
    }


MASTERS = {
    "calendar_months": calendar(202601, 202612, closed_through=202602),
    "product_master": [product("KA", "Alpha", cost=4), product("KB", "Beta")],
    "customer_master": [
        ("CN", "Clinic", "Hospital", "TN", None),
        ("CS", "Shop", "Retail", "TS", "Port"),
    ],
    "territory_master": [
        ("TN", "Uplands", "North", "Norland", "Rep One", None),
        ("TS", "Lowlands", "South", "Norland", None, None),
    ],
    "plan_versions": [
        ("Budget 2026", "Budget", 2026, None),
        ("FC 1", "Forecast", 2026, 202601),
    ],
}
