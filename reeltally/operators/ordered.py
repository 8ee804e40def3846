"""Distributed row numbering and running aggregates over ordered data.

A regular window sorts each group in a single task. These operators split the ordered rows into
chunks, process the chunks in parallel, and propagate each chunk's aggregate to later chunks.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from reeltally.functions.literals import array_literal
from reeltally.storage.scratch import materialize

CHUNK_COLUMN = "_chunk"

SortOrder = Sequence[Column | str]


def with_range_chunks(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order`` into similarly sized chunks, identified by ``CHUNK_COLUMN``.

    Range boundaries are sampled, so the result is checkpointed to give downstream steps and
    retried tasks the same chunks.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(CHUNK_COLUMN, spark_partition_id())
    )


def with_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add a zero-based global row number. ``order`` must be a total ordering.

    Range partitioning uses the full sort key, so even if a third of the rows tie on the first
    column, they are spread over many tasks. Only one count per shuffle partition is collected.
    """
    chunks = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                CHUNK_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    chunk_stats = (
        chunks.groupBy(CHUNK_COLUMN).agg(count("*"), F.min(output_col)).collect()
    )
    chunk_stats.sort()
    offsets = [0] * (chunk_stats[-1][CHUNK_COLUMN] + 1 if chunk_stats else 0)
    start_rows = accumulate((row_count for _, row_count, _ in chunk_stats), initial=0)
    for (chunk_id, _, first_id), start_row in zip(chunk_stats, start_rows):
        offsets[chunk_id] = start_row - first_id
    offset = get(array_literal(offsets, "bigint"), col(CHUNK_COLUMN))
    return chunks.withColumn(output_col, col(output_col) + offset).drop(CHUNK_COLUMN)


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    chunk_id: Column,
    agg_func: Callable[[str], Column],
    **columns: Column,
) -> DataFrame:
    """Add the aggregate of each of ``columns`` over the preceding rows with the same ``keys``.

    ``agg_func`` must be able to merge its own partial results, like ``F.sum`` or ``F.max``. The
    result is null for a group's first row. ``chunk_id`` must be non-decreasing along ``order``.
    Each window partition holds only one chunk of a group, or one partial aggregate per chunk.
    """
    chunked = df.withColumns({CHUNK_COLUMN: chunk_id, **columns})
    frame_bounds = (Window.unboundedPreceding, -1)
    chunk_window = (
        Window.partitionBy(*keys).orderBy(CHUNK_COLUMN).rowsBetween(*frame_bounds)
    )
    prefix_aggregates = (
        chunked.groupBy(*keys, CHUNK_COLUMN)
        .agg(*[agg_func(name).alias(name) for name in columns])
        .withColumns({name: agg_func(name).over(chunk_window) for name in columns})
        .dropna(how="all", subset=list(columns))
        .withColumn("_carried", lit(True))
    )
    row_window = (
        Window.partitionBy(*keys, CHUNK_COLUMN)
        .orderBy(asc_nulls_last("_carried"), *order)
        .rowsBetween(*frame_bounds)
    )
    return (
        chunked.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(row_window) for name in columns})
        .filter(col("_carried").isNull())
        .drop(CHUNK_COLUMN, "_carried")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    size: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``size`` rows of each group, numbered from 1.

    For sizes up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only ``size``
    rows per group in each map task before the shuffle, so a hot key doesn't overload one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= size)
