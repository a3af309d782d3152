"""Helpers to create, union and reshape DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesloom.schemas import TableSpec

# Maps sheet headers to warehouse column names where they differ.
WAREHOUSE_NAMES = {"brand": "brand_name", "version": "version_name"}


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame. Arrow embeds the rows in the query plan, so no Python worker is needed."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(df: DataFrame, keys: Iterable[str], measures: Iterable[str]) -> DataFrame:
    """Group by ``keys`` and sum each measure, keeping its column name."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def standardise_columns(sheet: DataFrame) -> DataFrame:
    """Rename a sheet's headers to the warehouse's column names."""
    names = [name.strip().lower() for name in sheet.columns]
    names = [WAREHOUSE_NAMES.get(name, name) for name in names]
    return sheet if names == sheet.columns else sheet.toDF(*names)


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select, order and cast columns to match the table schema."""
    return df.select(
        [column.alias(name) for name, column in typed_columns(df, spec).items()]
    )


def typed_columns(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Return a cast expression for each table column. Columns missing from ``df`` use their defaults."""
    input_cols = set(df.columns)
    missing = [
        f.name
        for f in spec.fields
        if f.name not in input_cols and f.required and f.default is None
    ]
    if missing:
        raise ValueError(f"{spec.name} needs the columns {', '.join(missing)}")
    return {
        f.name: (F.col(f.name) if f.name in input_cols else F.lit(f.default)).cast(
            f.type
        )
        for f in spec.fields
    }
