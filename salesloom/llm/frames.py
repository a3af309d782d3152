"""Helpers for temporary columns and staging files that leave the caller's DataFrame unchanged."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.scratch import Stage, staging

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = make_temp_column_name("fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def make_temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def row_key() -> Column:
    """Return a hash key that distinguishes documents with the same or a null ``doc_id``. Duplicate rows share a key."""
    return F.xxhash64("doc_id", "text")


@contextmanager
def lean_staging(spark: SparkSession) -> Iterator[Stage]:
    """Open a ``staging`` context in which Spark deletes each step's shuffle files once the step is materialised.

    Otherwise the files remain until the next garbage collection, and a multi-step job needs disk space for all of them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with staging(spark) as stage:
            yield stage
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
