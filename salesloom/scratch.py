"""Scratch space on the cluster's shared storage.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached data, they survive
executor loss, and downstream reads benefit from column pruning.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from salesloom import storage

Stage = Callable[[DataFrame], DataFrame]

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage."""
    return f"{_get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder on shared storage."""
    return storage.temporary_folder(spark, _get_shared_root(spark), "scratch")


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back to avoid recomputation. The files are not deleted automatically."""
    spark = rows.sparkSession
    return _write_and_read(spark, rows, new_work_path(spark, "stage"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialise`` whose files are deleted when the context exits."""
    with scratch_folder(spark) as folder:
        yield lambda rows: _write_and_read(spark, rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def staged_apart(rows: DataFrame, *flag_columns: str) -> Iterator[DataFrame]:
    """Yield a staged copy of ``rows`` partitioned by the boolean ``flag_columns`` to enable partition pruning.

    Each task keeps a writer open for every flag combination it encounters, which avoids a sort or shuffle.
    """
    spark = rows.sparkSession
    with scratch_folder(spark) as folder:
        previous_max_writers = spark.conf.get(_OPEN_FILES)
        # Each flag is true, false or null. Add one because Spark falls back to sorting once it reaches the limit.
        spark.conf.set(_OPEN_FILES, 3 ** len(flag_columns) + 1)
        try:
            rows.write.partitionBy(*flag_columns).parquet(f"{folder}/rows")
        finally:
            spark.conf.set(_OPEN_FILES, previous_max_writers)
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows").select(
            rows.columns
        )


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="salesloom-")
