"""Schemas, keys and constraints of the warehouse tables.

Parquet does not enforce constraints, so loads validate them before writing (see ``operators.constraints``).
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
UNIT_PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
LINE_NET = DecimalType(14, 2)
CELL_TOTAL = DecimalType(18, 2)
LINE_MARGIN = DecimalType(22, 2)
TOTAL = DecimalType(38, 2)


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` applies when the input lacks the column; it never replaces nulls."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = True
    default: object = None


def nullable_field(
    name: str, data_type: DataType, max_length: int | None = None
) -> Field:
    return Field(name, data_type, max_length, required=False)


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, primary key, foreign keys (column to parent table) and storage layout.

    ``rebalance`` is for tables whose input is not clustered by partition. It shuffles rows by partition before
    writing and splits skewed partitions, so tasks do not each write a small file to every partition.

    ``partition_kind`` is a SQL expression that prefixes the value in a partition's name. This keeps rows of
    different kinds from overwriting each other and distinguishes an empty string from null.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    partition_kind: str | None = None
    sort_by: tuple[str, ...] = ()
    rebalance: bool = False

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.fields]
        )


DIM_VERSION = TableSpec(
    "dim_version",
    (
        Field("version_name", TEXT, 20),
        Field("version_type", TEXT, 10),
        Field("plan_year", INT),
        nullable_field("cutoff_month", BIGINT),
    ),
    key=("version_name",),
)

DIM_CALENDAR = TableSpec(
    "dim_calendar",
    (
        Field("month_key", BIGINT),
        Field("month_start", DATE),
        Field("month_name", TEXT, 8),
        Field("year", INT),
        Field("quarter", TEXT, 2),
        Field("fiscal_period", TEXT, 10),
        Field("is_closed", TEXT, 1, default="N"),
    ),
    key=("month_key",),
)

DIM_BRAND = TableSpec(
    "dim_brand",
    (Field("brand_name", TEXT, 30), Field("therapeutic_area", TEXT, 20)),
    key=("brand_name",),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    (
        Field("sku_code", TEXT, 10),
        Field("sku_name", TEXT, 60),
        Field("brand_name", TEXT, 30),
        nullable_field("form_strength", TEXT, 30),
        nullable_field("launch_date", DATE),
        nullable_field("loe_date", DATE),
        nullable_field("list_price_eur", UNIT_PRICE),
        nullable_field("cogs_per_unit_eur", UNIT_PRICE),
        nullable_field("status", TEXT, 10),
    ),
    key=("sku_code",),
    parents={"brand_name": "dim_brand"},
)

DIM_TERRITORY = TableSpec(
    "dim_territory",
    (
        Field("territory_code", TEXT, 5),
        Field("territory_name", TEXT, 30),
        Field("region", TEXT, 12),
        Field("country", TEXT, 12),
        nullable_field("sales_rep", TEXT, 40),
        nullable_field("rep_start_date", DATE),
    ),
    key=("territory_code",),
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        Field("customer_code", TEXT, 6),
        Field("customer_name", TEXT, 80),
        Field("channel", TEXT, 20),
        Field("territory_code", TEXT, 5),
        nullable_field("city", TEXT, 30),
    ),
    key=("customer_code",),
    parents={"territory_code": "dim_territory"},
)

INVOICE_LINE = (
    Field("transaction_id", TEXT, 12),
    Field("invoice_date", DATE),
    Field("month_key", BIGINT),
    Field("sku_code", TEXT, 10),
    Field("customer_code", TEXT, 6),
    Field("units", INT),
    Field("gross_sales_eur", AMOUNT),
    Field("discount_eur", AMOUNT, default=0),
    Field("rebate_eur", AMOUNT, default=0),
)
LINE_COLUMNS = tuple(column.name for column in INVOICE_LINE)
LINE_AMOUNTS = ("gross_sales_eur", "discount_eur", "rebate_eur")
LINE_NUMBERS = ("units", *LINE_AMOUNTS)
LINE_VALUES = ("invoice_date", "sku_code", "customer_code", *LINE_NUMBERS)

# ``source_file`` and ``run_id`` record load lineage. Historical rows have a null file and run ID 0.
FACT_SALES = TableSpec(
    "fact_sales",
    (
        *INVOICE_LINE,
        nullable_field("source_file", TEXT),
        Field("run_id", INT, default=0),
    ),
    key=("transaction_id",),
    parents={
        "month_key": "dim_calendar",
        "sku_code": "dim_product",
        "customer_code": "dim_customer",
    },
    partition_by="month_key",
    sort_by=("sku_code",),
    rebalance=True,
)

# Source of a plan row: one of the two manually entered sheets, or a generated forecast snapshot.
BUDGET_SHEET = "budget"
FORECAST_SHEET = "forecast"
SNAPSHOT = "snapshot"

PLAN_CELL = ("month_key", "sku_code", "territory_code")
PLAN_COLUMNS = ("version_name", *PLAN_CELL, "units", "net_sales_eur")

# The numeric types are wider than manually entered plans need because forecast snapshots store aggregated actuals.
FACT_PLAN = TableSpec(
    "fact_plan",
    (
        Field("version_name", TEXT, 20),
        Field("month_key", BIGINT),
        Field("sku_code", TEXT, 10),
        Field("territory_code", TEXT, 5),
        Field("units", BIGINT),
        Field("net_sales_eur", CELL_TOTAL),
        Field("source_sheet", TEXT),
    ),
    key=("version_name", *PLAN_CELL),
    parents={
        "version_name": "dim_version",
        "month_key": "dim_calendar",
        "sku_code": "dim_product",
        "territory_code": "dim_territory",
    },
    partition_by="version_name",
    partition_kind=f"if(source_sheet = '{SNAPSHOT}', '{SNAPSHOT}', 'typed')",
    sort_by=("month_key",),
)

FACT_MARKET = TableSpec(
    "fact_market",
    (
        Field("month_key", BIGINT),
        Field("brand_name", TEXT, 30),
        Field("territory_code", TEXT, 5),
        Field("market_units", INT),
        Field("market_value_eur", AMOUNT),
    ),
    key=("month_key", "brand_name", "territory_code"),
    parents={
        "month_key": "dim_calendar",
        "brand_name": "dim_brand",
        "territory_code": "dim_territory",
    },
)

# ``row_no`` is the rejected record's row number in its sheet, or its line number in its file.
QUARANTINE_SALES = TableSpec(
    "quarantine_sales",
    (
        Field("source_file", TEXT),
        Field("row_no", BIGINT),
        *(nullable_field(column.name, column.type) for column in INVOICE_LINE),
        Field("reason", TEXT),
        Field("loaded_at", TIMESTAMP),
    ),
    partition_by="source_file",
)

# In dependency order: parent tables precede the tables that reference them.
DIMENSIONS = (
    DIM_VERSION,
    DIM_CALENDAR,
    DIM_BRAND,
    DIM_PRODUCT,
    DIM_TERRITORY,
    DIM_CUSTOMER,
)
FACTS = (FACT_SALES, FACT_PLAN, FACT_MARKET)
