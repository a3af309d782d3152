"""The source tables: workbook sheets, previously stored sales and newly received data."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators.frames import standardise_columns

_PLAN_SHEET_SCHEMA = (
    "version string, month_key bigint, sku_code string, territory_code string, units int, "
    "net_sales_eur decimal(12,2)"
)
_LINE_MEASURES_SCHEMA = "units int, gross_sales_eur decimal(12,2), discount_eur decimal(12,2), rebate_eur decimal(12,2)"

SOURCE_SCHEMAS = {
    "calendar_months": (
        "month_key bigint, month_start date, month_name string, year int, quarter string, "
        "fiscal_period string, is_closed string"
    ),
    "product_master": (
        "sku_code string, sku_name string, brand string, therapeutic_area string, form_strength string, "
        "launch_date date, loe_date date, list_price_eur decimal(10,2), cogs_per_unit_eur decimal(10,2), "
        "status string"
    ),
    "customer_master": (
        "customer_code string, customer_name string, channel string, territory_code string, city string"
    ),
    "territory_master": (
        "territory_code string, territory_name string, region string, country string, sales_rep string, "
        "rep_start_date date"
    ),
    "sales_raw": (
        "row_no bigint, transaction_id string, invoice_date date, sku_code string, customer_code string, "
        + _LINE_MEASURES_SCHEMA
    ),
    "budget_sheet": _PLAN_SHEET_SCHEMA,
    "forecast_sheet": _PLAN_SHEET_SCHEMA,
    "market_sheet": (
        "month_key bigint, brand string, territory_code string, market_units int, "
        "market_value_eur decimal(12,2)"
    ),
    "plan_versions": "version_name string, version_type string, plan_year int, cutoff_month bigint",
    "stored_sales": (
        "transaction_id string, invoice_date date, month_key bigint, sku_code string, customer_code string, "
        + _LINE_MEASURES_SCHEMA
    ),
    "extract_files": "source_file string, arrived_at timestamp, header_text string",
    "extract_lines": "line_id bigint, source_file string, line_text string",
}
SOURCE_SCHEMAS["product_additions"] = SOURCE_SCHEMAS["product_master"]
SOURCE_SCHEMAS["customer_additions"] = SOURCE_SCHEMAS["customer_master"]
SOURCE_SCHEMAS["returned_versions"] = SOURCE_SCHEMAS["plan_versions"]
SOURCE_SCHEMAS["returned_plan_rows"] = _PLAN_SHEET_SCHEMA

# The workbook's eight sheets, in order, mapped to the names of their CSV exports.
SHEET_EXPORTS = {
    "calendar_months": "export_calendar",
    "product_master": "export_products",
    "customer_master": "export_customers",
    "territory_master": "export_territories",
    "sales_raw": "export_sales_raw",
    "budget_sheet": "export_budget",
    "forecast_sheet": "export_forecast",
    "market_sheet": "export_market",
}


def _standardised_table_property(name: str) -> cached_property:
    return cached_property(lambda dataset: standardise_columns(dataset.read(name)))


class Dataset:
    """A read-only folder with one ``<name>.parquet`` per source table.

    Implements ``SalesModel``: the attributes expose the tables with the warehouse's column names.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema and source column names."""
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def inspect(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for profiling."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    sales = _standardised_table_property("stored_sales")
    budgets = _standardised_table_property("budget_sheet")
    forecasts = _standardised_table_property("forecast_sheet")
    market = _standardised_table_property("market_sheet")
    products = _standardised_table_property("product_master")
    customers = _standardised_table_property("customer_master")
    territories = _standardised_table_property("territory_master")
    calendar = _standardised_table_property("calendar_months")
    versions = _standardised_table_property("plan_versions")
    raw_sales = _standardised_table_property("sales_raw")
    extract_files = _standardised_table_property("extract_files")
    extract_lines = _standardised_table_property("extract_lines")
    product_additions = _standardised_table_property("product_additions")
    customer_additions = _standardised_table_property("customer_additions")
    returned_versions = _standardised_table_property("returned_versions")
    returned_plan_rows = _standardised_table_property("returned_plan_rows")
