"""Join large DataFrames to lookup tables when the join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType

BROADCAST_BYTES = 32 * 1024 * 1024
BITMAP_WORDS = 1 << 20

# Cap the number of salted keys to bound the size of their broadcast. Any other key holds at most
# 1 / MAX_HOT_KEYS of the rows, and is joined without salting.
MAX_HOT_KEYS = 10_000
SLICE_ROWS = 100_000


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a flat lookup ``table`` that is unique by ``keys``.

    The table is broadcast if its estimated size is small; otherwise the hot keys are salted.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``table_bytes`` to reuse
    an existing ``estimate_size_bytes`` result for the table.
    """
    if (
        estimate_size_bytes(table) if table_bytes is None else table_bytes
    ) <= BROADCAST_BYTES:
        return df.join(broadcast(table), list(keys), how)
    return salted_join(df, table, keys, how)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``. Assumes no heavy key skew.

    If ``keys`` is estimated to be small, it is broadcast to filter ``df`` without a shuffle.
    """
    can_broadcast = estimate_size_bytes(keys) <= BROADCAST_BYTES
    return df.join(
        broadcast(keys) if can_broadcast else keys, keys.columns, "left_semi"
    )


def bloom_filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows that match ``keys`` on its columns (null-safe), plus some false positives.

    ``df`` is never shuffled, regardless of the number of keys: each key sets one bit in a broadcast
    bitmap of at most ``BITMAP_WORDS`` 64-bit words. ``df`` may be a streaming DataFrame.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, BITMAP_WORDS)
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate a flat table's in-memory size: 16 bytes per value and per row, plus string data."""
    row_bytes = lit(16 * (len(table.columns) + 1)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Shuffle-join with each hot key split into salt buckets of about ``SLICE_ROWS`` rows.

    Only the lookup rows of hot keys are replicated, once per bucket. The salt hashes row content
    and input partition id, so exact duplicates are spread too, and task retries are deterministic.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    hot_keys = (
        df.groupBy(key_hash)
        .agg(ceil(count("*") / SLICE_ROWS).alias("_slices"))
        .filter(col("_slices") > 1)
        .orderBy(desc("_slices"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )

    def with_bucket_count(input_df: DataFrame) -> DataFrame:
        joined = input_df.select("*", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.fillna(1, ["_slices"])

    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salt_hash = xxhash64(spark_partition_id(), *atomic_columns).alias("_draw")
    salted = with_bucket_count(df.select("*", salt_hash)).select(
        *df.columns, pmod("_draw", "_slices").alias("_slice")
    )
    replicated = with_bucket_count(table).select(
        *table.columns, explode(sequence(lit(0), col("_slices") - 1)).alias("_slice")
    )
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")
