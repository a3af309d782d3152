"""Shared helpers for reading landing directories and starting streaming queries.

No streaming job uses a watermark, because late-arriving invoice lines must never be dropped.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from salesloom.scratch import staging
from salesloom.sources.tables import Table

# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def landing_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a recursive stream reader that reads each file once. Files must land atomically, via a rename."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Trigger a micro-batch every ``interval``, or process all available data and stop if no interval is given.

    Spark retries the last micro-batch after a failure, so ``batch_handler`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(batch_handler).trigger(**trigger).start()


def upsert_into(
    table: Table, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that upserts updated running totals. They are not deltas, so retries are idempotent."""

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        with staging(table.spark) as stage:
            table.upsert(transform(stage(updates_df)))

    return upsert_batch


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, keeping state off the executor heap."""
    previous_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY)
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, previous_provider)
