"""Replay stored data through a stream in several deliveries to backfill its tables and state.

The stream is stopped after each delivery and resumed from its checkpoint for the next.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesloom import storage
from salesloom.scratch import new_work_path
from salesloom.sources.inbox import Inbox, list_arrivals
from salesloom.sources.warehouse import Warehouse
from salesloom.streaming.ingest import watch_inbox

DEFAULT_NUM_DELIVERIES = 3


def replay_rows(
    df: DataFrame,
    start_query: Callable[[str], StreamingQuery],
    in_order_of: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Deliver ``df`` to a new landing directory, calling ``start_query`` with that path after each delivery.

    Rows are range-partitioned into deliveries by the ``in_order_of`` column if given, otherwise hash-partitioned.
    """
    spark = df.sparkSession
    work_dir = new_work_path(spark, "replay")
    pending_dir = f"{work_dir}/pending"
    landing_dir = f"{work_dir}/landing"
    df.withColumn(
        "delivery", _delivery_index(df, in_order_of, deliveries)
    ).write.partitionBy("delivery").parquet(pending_dir)
    storage.make_folder(spark, landing_dir)
    for index in range(deliveries):
        if storage.exists(spark, f"{pending_dir}/delivery={index}"):
            storage.move(
                spark, f"{pending_dir}/delivery={index}", f"{landing_dir}/{index}"
            )
            start_query(landing_dir).awaitTermination()


def replay_extracts(
    files_df: DataFrame,
    lines_df: DataFrame,
    warehouse: Warehouse,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay archived extracts through a new inbox in arrival order and load them into ``warehouse``."""
    inbox = Inbox(warehouse.spark, new_work_path(warehouse.spark, "inbox"))
    file_names = [name for _, name in list_arrivals(files_df)]
    delivery_size = max(math.ceil(len(file_names) / deliveries), 1)
    for offset in range(0, len(file_names), delivery_size):
        inbox.deliver(
            files_df.where(
                F.col("source_file").isin(file_names[offset : offset + delivery_size])
            ),
            lines_df,
        )
        watch_inbox(inbox, warehouse).awaitTermination()


def _delivery_index(df: DataFrame, in_order_of: str | None, deliveries: int) -> Column:
    if in_order_of is None or deliveries == 1:
        return F.pmod(F.hash(*df.columns), F.lit(deliveries))
    quantiles = [index / deliveries for index in range(1, deliveries)]
    boundaries = (
        df.agg(F.percentile_approx(in_order_of, quantiles, 100)).first()[0] or []
    )
    return sum(
        ((F.col(in_order_of) > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
