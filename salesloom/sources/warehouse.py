"""The warehouse: six dimensions, three fact tables, a quarantine table, a run log and an archive under one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom import schemas, storage
from salesloom.errors import InputRejectedError
from salesloom.schemas import BUDGET_SHEET, SNAPSHOT
from salesloom.sources.archive import Archive
from salesloom.sources.run_log import RunLog
from salesloom.sources.tables import Table


class Warehouse:
    """A Parquet-backed ``SalesModel`` whose properties read the current table contents on each access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.dim_version = self.table(schemas.DIM_VERSION)
        self.dim_calendar = self.table(schemas.DIM_CALENDAR)
        self.dim_brand = self.table(schemas.DIM_BRAND)
        self.dim_product = self.table(schemas.DIM_PRODUCT)
        self.dim_territory = self.table(schemas.DIM_TERRITORY)
        self.dim_customer = self.table(schemas.DIM_CUSTOMER)
        self.fact_sales = self.table(schemas.FACT_SALES)
        self.fact_plan = self.table(schemas.FACT_PLAN)
        self.fact_market = self.table(schemas.FACT_MARKET)
        self.quarantine = self.table(schemas.QUARANTINE_SALES)
        self.log = RunLog(spark, root)
        self.archive = Archive(spark, root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open an existing warehouse. Raises if there is none, so that a mistyped path does not read as empty."""
        warehouse = cls(spark, root)
        if not storage.exists(spark, warehouse.fact_sales.path):
            raise InputRejectedError(f"there is no warehouse at {root}")
        return warehouse

    def table(self, spec: schemas.TableSpec) -> Table:
        return Table(self.spark, self.root, spec)

    def read(self, spec: schemas.TableSpec) -> DataFrame:
        return self.table(spec).read()

    @property
    def tables(self) -> dict[str, Table]:
        """All eleven tables keyed by name, with parent tables first."""
        specs = (
            *schemas.DIMENSIONS,
            *schemas.FACTS,
            schemas.QUARANTINE_SALES,
            self.log.table.spec,
        )
        return {spec.name: self.table(spec) for spec in specs}

    def create(self) -> None:
        """Create any missing tables as empty tables."""
        for table in self.tables.values():
            table.create()

    @property
    def sales(self) -> DataFrame:
        return self.fact_sales.read()

    @property
    def budgets(self) -> DataFrame:
        return self.fact_plan.read().where(F.col("source_sheet") == BUDGET_SHEET)

    @property
    def forecasts(self) -> DataFrame:
        """Snapshots and manually entered forecasts.

        Manually entered rows that share a snapshot's version name remain stored but are excluded.
        """
        source_sheet = F.col("source_sheet")
        is_superseded = (source_sheet != SNAPSHOT) & F.col("version_name").isin(
            self.snapshot_names()
        ).eqNullSafe(True)
        return self.fact_plan.read().where(
            (source_sheet != BUDGET_SHEET) & ~is_superseded
        )

    def snapshot_names(self) -> list[str]:
        """Return the snapshot version names from the partition listing, without reading any data."""
        partitions = (value.partition(" ") for value in self.fact_plan.partitions())
        return [name for kind, _, name in partitions if kind == SNAPSHOT]

    @property
    def market(self) -> DataFrame:
        return self.fact_market.read()

    @property
    def products(self) -> DataFrame:
        return self.dim_product.read().join(self.dim_brand.read(), "brand_name", "left")

    @property
    def customers(self) -> DataFrame:
        return self.dim_customer.read()

    @property
    def territories(self) -> DataFrame:
        return self.dim_territory.read()

    @property
    def calendar(self) -> DataFrame:
        return self.dim_calendar.read()

    @property
    def versions(self) -> DataFrame:
        return self.dim_version.read()
