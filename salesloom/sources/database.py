"""JDBC access to an external SQL database."""

import os
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from salesloom import schemas
from salesloom.functions.text import is_budget_name
from salesloom.operators.frames import (
    conform_to_schema,
    create_literal_df,
    standardise_columns,
)
from salesloom.sources.run_log import ETL_LOG, LOAD_JOB

SETTINGS_PREFIX = "spark.salesloom.jdbc"
PASSWORD_VARIABLE = "SALESLOOM_DB_PASSWORD"

# Partition columns for parallel JDBC reads of the tables that grow over time.
_PARTITION_COLUMNS = {
    "dim_product": "sku_code",
    "dim_customer": "customer_code",
    "fact_sales": "invoice_date",
    "fact_plan": "month_key",
    "fact_market": "month_key",
    "quarantine_sales": "transaction_id",
}
_MAX_PREFIX_LENGTH = 12
# Wider string columns are large objects (LOBs), which some databases cannot compare.
_MAX_COMPARABLE_LENGTH = 32_000


@dataclass(frozen=True)
class Database:
    """A JDBC client that reads and writes in parallel over at most ``connections`` connections."""

    spark: SparkSession
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = 8
    batch_rows: int = 5000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Create a client from ``spark.salesloom.jdbc.url``, ``.user``, ``.class`` and ``.connections``.

        Returns ``None`` if no URL is set. The password is read from the environment, so that it is never
        written to a configuration file.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)

        if not get_setting("url"):
            return None
        password = os.environ.get(PASSWORD_VARIABLE)
        connections = int(get_setting("connections") or cls.connections)
        return cls(
            spark,
            get_setting("url"),
            get_setting("user"),
            password,
            get_setting("class"),
            connections,
        )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the numeric, date or string column ``split_by``.

        Spark pushes filters down to the database.
        """
        reader = self.spark.read.format("jdbc").options(
            **self._options(table), fetchsize=self.batch_rows
        )
        unpartitioned_df = reader.load()
        if split_by is None:
            return unpartitioned_df
        if unpartitioned_df.select(split_by).schema[0].dataType == schemas.TEXT:
            return reader.jdbc(
                self.url, table, predicates=self._text_ranges(table, split_by)
            )
        column = self.column_list(table, [split_by])
        ((lower_bound, upper_bound),) = self._rows(
            f"SELECT MIN({column}), MAX({column}) FROM {table}"
        )
        if lower_bound is None:
            return unpartitioned_df
        partition_options = {
            "partitionColumn": split_by,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }
        return reader.options(**partition_options).load()

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.read(f"({statement}) answer")

    def has_table(self, table: str) -> bool:
        with self._connection() as connection:
            get_tables = connection.getMetaData().getTables
            return any(
                get_tables(connection.getCatalog(), None, name, None).next()
                for name in (table, table.upper())
            )

    def create(
        self, table: str, template_df: DataFrame, widths: Mapping[str, int]
    ) -> None:
        """Create a table with the schema of ``template_df`` if it does not exist.

        The string columns in ``widths`` are created as ``VARCHAR`` so that they can be compared and indexed.
        """
        column_types = ", ".join(
            f"{name} VARCHAR({width})" for name, width in widths.items()
        )
        self._writer(template_df.limit(0), table).option(
            "createTableColumnTypes", column_types
        ).mode("append").save()

    def widths(self, table: str) -> dict[str, int]:
        """Return each column's maximum length or numeric precision, keyed by lowercase column name."""
        with self._connection() as connection:
            metadata = (
                connection.createStatement()
                .executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
                .getMetaData()
            )
            column_indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(index).lower(): metadata.getPrecision(index)
                for index in column_indexes
            }

    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        """Insert rows in batches. A missing table is created with the database's default column types."""
        self._writer(df, table).mode(mode).save()

    def count(self, table: str) -> int:
        return int(self._rows(f"SELECT COUNT(*) FROM {table}")[0][0])

    def column_list(self, table: str, columns: Sequence[str]) -> str:
        """Return ``columns`` as comma-separated quoted identifiers, in the case used by the table."""
        actual_names = {name.lower(): name for name in self.read(table).columns}
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return ", ".join(f"{quote}{actual_names[name]}{quote}" for name in columns)

    def execute(self, statement: str) -> int:
        """Run one statement in its own transaction and return the number of affected rows."""
        with self._connection() as connection:
            return connection.createStatement().executeLargeUpdate(statement)

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            **self._options(table), batchsize=self.batch_rows
        )

    def _text_ranges(self, table: str, column_name: str) -> list[str]:
        """Build predicates that partition a table evenly by string prefix. Each row matches exactly one."""
        column = self.column_list(table, [column_name])
        if self.widths(table)[column_name] > _MAX_COMPARABLE_LENGTH:
            column = f"CAST({column} AS CHAR({_MAX_PREFIX_LENGTH}))"
        for length in range(1, _MAX_PREFIX_LENGTH + 1):
            prefix_query = f"SELECT SUBSTR({column}, 1, {length}) AS head FROM {table}"
            prefix_counts = self._rows(
                f"SELECT head, COUNT(*) FROM ({prefix_query}) cut GROUP BY head ORDER BY head"
            )
            if len(prefix_counts) >= 4 * self.connections:
                break
        row_offsets = [0, *accumulate(int(count) for _, count in prefix_counts)]
        target_offsets = (
            row_offsets[-1] * i / self.connections for i in range(1, self.connections)
        )
        splits = sorted(
            {bisect_left(row_offsets, offset) for offset in target_offsets}
            - {0, len(prefix_counts)}
        )
        upper_bounds = [
            f"{column} < '{prefix_counts[i][0]}'"
            for i in splits
            if (prefix_counts[i][0] or "").isalnum()
        ]
        predicates = [
            " AND ".join(
                [
                    bound,
                    *(f"NOT {previous_bound}" for previous_bound in upper_bounds[:i]),
                ]
            )
            for i, bound in enumerate([*upper_bounds, f"{column} IS NOT NULL"])
        ]
        return [f"{predicates[0]} OR {column} IS NULL", *predicates[1:]]

    def _rows(self, query: str) -> list[list[str | None]]:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            rows = []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append([result_set.getString(index) for index in column_indexes])
            return rows

    @contextmanager
    def _connection(self) -> Iterator:
        driver_manager = getattr(self.spark._jvm, "java.sql.DriverManager")
        with closing(
            driver_manager.getConnection(self.url, self.user, self.password)
        ) as connection:
            yield connection

    def _options(self, table: str) -> dict[str, object]:
        options = {
            "url": self.url,
            "dbtable": table,
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
            "numPartitions": self.connections,
        }
        return {name: value for name, value in options.items() if value is not None}


class DatabaseModel:
    """A ``SalesModel`` backed by a SQL database that uses the warehouse's table names.

    Reports can run on it directly, and ``loads.migration.migrate`` migrates it to Parquet. The quarantine table,
    the run log and the columns that only this library writes are optional.
    """

    def __init__(self, database: Database):
        self._database = database
        self.calendar = self.read(schemas.DIM_CALENDAR)
        self.products = self.read(schemas.DIM_PRODUCT).join(
            self.read(schemas.DIM_BRAND), "brand_name", "left"
        )
        self.customers = self.read(schemas.DIM_CUSTOMER)
        self.territories = self.read(schemas.DIM_TERRITORY)
        self.versions = self.read(schemas.DIM_VERSION)
        self.sales = self.read(schemas.FACT_SALES)
        self.market = self.read(schemas.FACT_MARKET)
        plan_df = self.read(schemas.FACT_PLAN)
        self.budgets = plan_df.where(F.col("source_sheet") == schemas.BUDGET_SHEET)
        self.forecasts = plan_df.where(F.col("source_sheet") != schemas.BUDGET_SHEET)

    def read(self, spec: schemas.TableSpec) -> DataFrame:
        """Read any of the eleven tables and conform it to the warehouse schema."""
        if spec in (schemas.QUARANTINE_SALES, ETL_LOG) and not self._database.has_table(
            spec.name
        ):
            return create_literal_df(self._database.spark, [], spec.schema)
        df = standardise_columns(
            self._database.read(spec.name, _PARTITION_COLUMNS.get(spec.name))
        )
        defaults = {
            "source_sheet": F.when(is_budget_name(), schemas.BUDGET_SHEET).otherwise(
                schemas.FORECAST_SHEET
            ),
            "job": F.lit(LOAD_JOB),
            "run_by": F.lit(None),
            "row_no": F.lit(None),
        }
        missing_columns = defaults.keys() & set(spec.columns) - set(df.columns)
        return conform_to_schema(
            df.withColumns({name: defaults[name] for name in missing_columns}), spec
        )
