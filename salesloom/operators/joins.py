"""Skew-tolerant joins of facts to master data, where one key may account for a third of the rows."""

from collections import deque
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesloom.operators.partitioning import estimate_source_bytes
from salesloom.schemas import TEXT

MAX_BROADCAST_SETTING = "spark.salesloom.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 256 * 2**20

# Bounds on the salting replication factor. The replicated master targets about an eighth of the fact table's size.
_FEWEST_COPIES = 16
_MOST_COPIES = 1024
# Row identifier columns in order of preference: a transaction id is unique only in stored sales.
_ROW_IDS = ("row_no", "line_id", "transaction_id")

# Hash table overhead per row and per value, excluding string contents.
_ROW_BYTES = 40
_VALUE_BYTES = 12

_SALT = "_salt"
_KEY = "_key"

_size_cache: deque[tuple[tuple, int]] = deque(maxlen=256)


def can_broadcast(master: DataFrame) -> bool:
    """Return whether ``master`` is small enough to broadcast. Always false if the session disables broadcasting.

    A master table is no larger than its source files, so it qualifies immediately if those are within Spark's
    auto-broadcast threshold. Otherwise it is measured and compared with ``spark.salesloom.maxBroadcastBytes``:
    scanning a few million customers is cheap compared with the sales shuffle it may avoid.
    """
    spark = master.sparkSession
    threshold = _get_broadcast_threshold(spark)
    if threshold < 0:
        return False
    input_bytes = estimate_source_bytes(master)
    return (
        input_bytes <= spark._jconf.autoBroadcastJoinThreshold()
        or _get_cached_size(master, input_bytes) <= threshold
    )


def lookup_join(
    rows: DataFrame, master: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a much smaller ``master`` table, handling key skew.

    A master that passes the size check is broadcast, so ``rows`` are not shuffled. A larger one is replicated
    for a salted join, which spreads a hot key over many tasks and also works for streams. If ``rows`` is too
    small to justify full replication, hot keys are detected first and only those are salted.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if can_broadcast(master):
        return rows.join(F.broadcast(master), key, how)
    num_partitions = int(master.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replication_factor = (
        _FEWEST_COPIES
        if rows.isStreaming
        else estimate_source_bytes(rows) // (8 * estimate_source_bytes(master) + 1)
    )
    if replication_factor >= _FEWEST_COPIES:
        num_salts = F.lit(min(replication_factor, _MOST_COPIES))
    elif hot_key_hashes := _find_hot_key_hashes(
        rows, key, min(num_partitions, _MOST_COPIES)
    ):
        num_salts = F.when(
            F.xxhash64(key).isin(hot_key_hashes), _MOST_COPIES
        ).otherwise(1)
    else:
        return rows.join(master, key, how)
    salted_master = master.repartition(num_partitions).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _add_salt(rows, num_salts).join(salted_master, [key, _SALT], how).drop(_SALT)


def join_attributes(
    rows: DataFrame, master: DataFrame, key: str, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Join the given attributes from ``master``. By default, unmatched rows are dropped."""
    return lookup_join(rows, master.select(key, *attributes), key, how)


def flag_key_exists(
    rows: DataFrame, value: Column | str, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``value`` exists in ``keys_df``. Nulls never match.

    ``keys_df`` must have a single column with no duplicates.
    """
    keyed_df = rows.withColumn(_KEY, F.col(value) if isinstance(value, str) else value)
    lookup_df = keys_df.toDF(_KEY).withColumn(flag_col, F.lit(True))
    return lookup_join(keyed_df, lookup_df, _KEY, "left").select(
        *rows.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def prefilter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``stored`` to rows whose ``key`` may be in ``batch``, without shuffling ``stored``.

    Joining with the result is equivalent to joining with all of ``stored``, but a monthly load avoids shuffling
    years of history. Each batch key sets three bits in one word of a blocked Bloom filter, sized to fit the
    broadcast threshold. The false positive rate rises as the filter fills up.
    """
    num_words = _get_broadcast_threshold(stored.sparkSession) // (
        _ROW_BYTES + 2 * _VALUE_BYTES
    )
    if num_words < 1:
        return stored
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    word_index = F.pmod(key_hash, F.lit(num_words))
    bloom_filter = batch.groupBy(word_index.alias(_KEY)).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    all_bits_set = F.col("_bits").bitwiseAND(bitmask) == bitmask
    return stored.join(
        F.broadcast(bloom_filter),
        (word_index == F.col(_KEY)) & all_bits_set,
        "left_semi",
    )


def lookup_join_null_safe(
    rows: DataFrame, master: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` on a composite key with null-safe equality."""
    composite_key = F.struct(*keys)
    return lookup_join(
        rows.withColumn(_KEY, composite_key),
        master.withColumn(_KEY, composite_key).drop(*keys),
        _KEY,
        how,
    ).drop(_KEY)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so that null keys (as in total rows) match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ),
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, or a negative value if the session disables broadcasting."""
    if spark._jconf.autoBroadcastJoinThreshold() < 0:
        return -1
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)))


def _find_hot_key_hashes(rows: DataFrame, key: str, max_keys: int) -> list[int]:
    """Return up to ``max_keys`` key hashes, covering every key found in more than ``1 / max_keys`` of the rows."""
    return (
        rows.select(F.xxhash64(key).alias(_KEY))
        .freqItems([_KEY], support=1 / max_keys)
        .first()[0]
    )


def _add_salt(rows: DataFrame, count: Column) -> DataFrame:
    """Add a deterministic salt in ``[0, count)``, so that task retries don't drop or duplicate rows."""
    id_col = next((name for name in _ROW_IDS if name in rows.columns), None)
    if id_col:
        salt_source = F.xxhash64(id_col)
    else:
        # Rows without an id may be exact duplicates. Sort them so that round-robin salting is deterministic.
        rows, salt_source = (
            rows.sortWithinPartitions(*rows.columns),
            F.monotonically_increasing_id(),
        )
    return rows.withColumn(_SALT, F.pmod(salt_source, count).cast("int"))


def _get_cached_size(master: DataFrame, input_bytes: int) -> int:
    """Return the measured size of ``master`` in bytes, cached by application, query plan and input size."""
    cache_key = (
        master.sparkSession.sparkContext.applicationId,
        master.semanticHash(),
        input_bytes,
    )
    size = dict(_size_cache.copy()).get(cache_key)
    if size is None:
        size = _measured_bytes(master)
        _size_cache.append((cache_key, size))
    return size


def _measured_bytes(rows: DataFrame) -> int:
    rows = rows.select(
        [
            f"{c.name}.*" if isinstance(c.dataType, StructType) else c.name
            for c in rows.schema
        ]
    )
    text_size_aggs = [
        F.sum(F.octet_length(column.name))
        for column in rows.schema
        if column.dataType == TEXT
    ]
    row_count, *text_bytes = rows.agg(F.count("*"), *text_size_aggs).first()
    return row_count * (_ROW_BYTES + _VALUE_BYTES * len(rows.columns)) + sum(
        size or 0 for size in text_bytes
    )
