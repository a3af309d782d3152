"""Helpers for running NumPy kernels on Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from salesloom.llm.ragged import find_run_bounds, slice_by_weight

CHUNK_BYTES = 2**19

Columns = Mapping[str, np.ndarray | pa.Array | list]


def make_text_udf(
    make_kernel: Callable[[], Callable[..., Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and any additional columns, and returns a struct of ``schema``.

    Each task calls ``make_kernel`` once. The kernel receives the columns as Arrow arrays, in chunks of about
    ``chunk_bytes`` that never split a text, and returns one array per field.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            columns = batch.flatten()
            for chunk in chunk_texts(columns[0], chunk_bytes):
                yield _to_record_batch(
                    kernel(*(column[chunk] for column in columns)), arrow_schema
                ).to_struct_array()

    # The UDF is deterministic, but marking it nondeterministic stops the optimiser from re-evaluating it for a filter.
    udf = F.arrow_udf(apply, result_type).asNondeterministic()
    return lambda *columns: udf(F.struct(*columns))


def map_batches(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch of ``rows``, producing any number of rows with the given ``schema``."""
    return _map_partitions(
        rows,
        lambda batches: (out for batch in batches for out in kernel(batch)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but rows with the same integer ``key`` are contiguous and in the same batch.

    Each batch holds many groups, which is efficient for small groups. The caller must split oversized groups first.
    """

    def process_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = find_run_bounds(batch[key].to_numpy())[-2]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield from kernel(batch[:last_group_start])
        for batch in pending:
            yield from kernel(batch)

    return _map_partitions(
        rows.repartition(key).sortWithinPartitions(key), process_complete_groups, schema
    )


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return slice_by_weight(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), chunk_bytes
    )


def _map_partitions(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in kernel(batches)
        ),
        schema,
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )
