"""Typed Parquet tables whose writes can be retried after a failure. Assumes a single writer at a time."""

import secrets
from collections import deque
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from salesloom import storage
from salesloom.operators.frames import conform_to_schema, create_literal_df
from salesloom.operators.joins import join_null_safe
from salesloom.schemas import TableSpec

RETAINED_GENERATIONS = 24


class VersionedFolder:
    """A folder of numbered generations that supports atomic full overwrites.

    New data is written to a new generation and committed with one marker file. Readers never see a partial write,
    a failed write leaves the previous generation live, and the new data may be derived from the old.

    A reader stays valid for at least ``kept`` overwrites. Beyond that, a writer that overwrites repeatedly, such as
    a stream, deletes its own older generations. Those from earlier runs are left to the storage retention policy.
    """

    def __init__(
        self, spark: SparkSession, root: str, kept: int = RETAINED_GENERATIONS
    ):
        self.spark = spark
        self.root = root
        self._kept = kept
        self._seen = 0
        self._made: deque[storage.OwnedFolder] = deque()

    @property
    def live(self) -> str:
        return self._generation(self.switches)

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield the next generation's path, and commit it if the block exits without an error."""
        generation = self.switches + 1
        if not storage.exists(self.spark, self._generation(generation)):
            self._made.append(
                storage.OwnedFolder(self.spark, self._generation(generation))
            )
        yield self._generation(generation)
        storage.create_marker(self.spark, self._marker(generation))
        while len(self._made) > self._kept + 1:
            self._made.popleft().remove()

    @property
    def switches(self) -> int:
        """The number of committed overwrites. Exponential search finds the latest marker without a folder listing."""
        latest_generation, step = self._seen, 1
        while step:
            if storage.exists(self.spark, self._marker(latest_generation + step)):
                latest_generation = latest_generation + step
                step = step * 2
            else:
                step //= 2
        self._seen = latest_generation
        return latest_generation

    def _generation(self, generation: int) -> str:
        return f"{self.root}/generation-{generation}"

    def _marker(self, generation: int) -> str:
        return f"{self.root}/switches/{generation}"


class Table:
    """A Parquet table in its own folder under ``root``. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = VersionedFolder(spark, f"{root}/{spec.name}")

    @property
    def path(self) -> str:
        return self._folder.live

    def create(self) -> None:
        storage.make_folder(self.spark, self.path)

    def is_written(self) -> bool:
        return storage.count_entries(self.spark, self.path) > 0

    def read(self) -> DataFrame:
        if not self.is_written():
            return self._no_rows()
        stored_df = (
            self.spark.read.schema(self.spec.schema)
            .parquet(self.path)
            .select(self.spec.columns)
        )
        if self.spec.partition_kind is None:
            return stored_df
        partition_column = self.spec.partition_by
        return stored_df.withColumn(
            partition_column,
            F.substr(partition_column, F.instr(partition_column, " ") + 1),
        )

    def publish(self) -> None:
        """Register the currently stored rows as a temporary view named after the table."""
        self.read().createOrReplaceTempView(self.spec.name)

    def append(self, df: DataFrame) -> None:
        # Hadoop commits every finished task it finds under the application attempt ID, which is 0 for all Spark
        # jobs. A random ID prevents this append from committing output left behind by one that crashed.
        attempt_id = 1 + secrets.randbelow(2**31 - 1)
        self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        ).mode("append").parquet(self.path)

    def insert_missing(self, df: DataFrame) -> None:
        """Append the rows whose key is not already in the table."""
        self.append(df.join(self.read(), list(self.spec.key), "left_anti"))

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the whole table. ``df`` may be derived from the table itself."""
        with self._folder.replacing() as path:
            self._writer(df).mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).parquet(path)

    def upsert(self, df: DataFrame) -> None:
        """Update rows with a matching key and insert the rest. Rewrites the whole table."""
        updates_df = conform_to_schema(df, self.spec)
        unchanged_df = join_null_safe(
            self.read(), updates_df.select(*self.spec.key), self.spec.key, "left_anti"
        )
        self.replace(unchanged_df.unionByName(updates_df).hint("rebalance"))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def empty_partitions(self, values: Collection[str]) -> None:
        """Truncate the given partitions, which ``replace_partitions`` cannot do."""
        for value, path in self.partitions().items():
            if value in values:
                self._no_rows().drop(self.spec.partition_by).write.mode(
                    "overwrite"
                ).parquet(path)

    def partitions(self) -> dict[str, str]:
        """Map each stored partition value, as a string, to its folder path."""
        folders = storage.list_folder(self.spark, self.path)
        return {
            unquote(folder.name.partition("=")[2]): folder.path for folder in folders
        }

    def _partition_value(self) -> Column:
        value = F.col(self.spec.partition_by)
        kind = self.spec.partition_kind
        return value if kind is None else F.concat(F.expr(kind), F.lit(" "), value)

    def _no_rows(self) -> DataFrame:
        return create_literal_df(self.spark, [], self.spec.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        typed_df = conform_to_schema(df, self.spec)
        partition_column = self.spec.partition_by
        if partition_column is None:
            return typed_df.write
        if self.spec.partition_kind is not None:
            typed_df = typed_df.withColumn(partition_column, self._partition_value())
        if self.spec.rebalance:
            typed_df = typed_df.hint("rebalance", partition_column)
        return typed_df.sortWithinPartitions(
            partition_column, *self.spec.sort_by
        ).write.partitionBy(partition_column)
