"""Streaming ingestion of extract files from the inbox."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesloom import storage
from salesloom.loads.admission import LoadGuards
from salesloom.loads.monthly import load_backlog
from salesloom.sources.inbox import Inbox, decode_file_name
from salesloom.sources.warehouse import Warehouse
from salesloom.streaming import runner

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_inbox(
    inbox: Inbox,
    warehouse: Warehouse,
    interval: str | None = None,
    guards: LoadGuards = LoadGuards(),
) -> StreamingQuery:
    """Load each new extract exactly once. Rejected files are logged and don't stop the stream.

    Only file names are streamed, because an extract must be validated as a whole, against its own header and in
    line order. The checkpoint identifies new files, and the run log identifies those already done in a retried batch.
    The file source skips names it has seen, so a correction resent under the same name needs ``load_backlog``.
    """
    spark = inbox.spark
    storage.make_folder(spark, inbox.folder)
    relative_path = F.substr(
        "path", F.lit(len(storage.qualify_path(spark, inbox.folder)) + 2)
    )
    files_df = (
        runner.landing_reader(spark, _BINARY_FILE_SCHEMA)
        .format("binaryFile")
        .load(inbox.folder)
    )
    file_names_df = files_df.select(
        F.substring_index(relative_path, "/", 1).alias("source_file")
    )

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        file_names = {
            decode_file_name(row.source_file) for row in batch_df.distinct().collect()
        }
        # A zero-byte file triggers a micro-batch but produces no row in it.
        load_backlog(inbox, warehouse, file_names | inbox.empty_files(), guards)

    return runner.start(
        file_names_df, load_batch, f"{warehouse.root}/checkpoints/inbox", interval
    )
