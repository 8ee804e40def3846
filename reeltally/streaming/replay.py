"""Replay a stored table through a streaming job, to backfill the job's tables or to test it."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, rand, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from reeltally.storage.folders import Folder
from reeltally.storage.scratch import create_scratch_folder, scratch_store
from reeltally.storage.snapshots import Snapshot, SnapshotStore

# Target number of rows per replay slice, subject to the limits on the number of slices.
SLICE_ROWS = 2_000_000_000
MIN_SLICES, MAX_SLICES = 2, 256

# Approximate number of rows sampled to estimate slice boundaries. Affects only the slice sizes.
BOUNDARY_SAMPLE_SIZE = 20_000

# A slice is written as at least one file per core, unless files would have fewer rows than this.
MIN_FILE_ROWS = 10_000

StartJob = Callable[[DataFrame, SnapshotStore], StreamingQuery]


def replay(
    table: DataFrame,
    order_key: Column,
    start_job: StartJob,
    store: SnapshotStore | None = None,
    **source_options: str,
) -> Snapshot:
    """Run a job over all rows of a table, by default in a new store, and return the final snapshot.

    Rows are range-partitioned into slices by ``order_key``, which must be a non-null integer. All
    slices are written in one pass, then moved to the source folder one at a time in ascending
    order. The job is started for each slice and resumes from its checkpoint, as it would under a
    scheduler. ``source_options`` can split a slice into smaller micro-batches, whose order is not
    guaranteed.
    """
    spark = table.sparkSession
    store = store or scratch_store(spark, "stream")
    staging = create_scratch_folder(spark, "replay")
    pending_dir = staging.child("waiting")
    source_dir = staging.child("inbox")
    try:
        slice_ids = _write_slices(table, order_key, pending_dir)
        source_dir.create()
        reader = spark.readStream.schema(table.schema)
        reader = reader.options(recursiveFileLookup=True, **source_options)
        for slice_id in slice_ids:
            staging.rename(f"waiting/slice={slice_id}", f"inbox/{slice_id}")
            start_job(reader.parquet(source_dir.path), store).awaitTermination()
    finally:
        staging.remove()
    return store.latest()


def replay_events(events: DataFrame, start_job: StartJob) -> Snapshot:
    """Replay rating events in ``dumped_at`` order."""
    return replay(events, unix_seconds("dumped_at"), start_job)


def replay_topic(
    records: DataFrame,
    start_job: StartJob,
    store: SnapshotStore | None = None,
    **options: str,
) -> Snapshot:
    """Replay topic records in offset order within each partition."""
    return replay(records, col("msg_offset"), start_job, store, **options)


def _write_slices(table: DataFrame, order_key: Column, folder: Folder) -> list[int]:
    """Write similarly sized ``order_key`` ranges to ``slice=<id>`` and return the sorted IDs."""
    row_count = table.count()
    if not row_count:
        # Write an empty slice so that the job still runs one batch and creates its tables.
        table.write.parquet(folder / "slice=0")
        return [0]

    num_slices = min(max(math.ceil(row_count / SLICE_ROWS), MIN_SLICES), MAX_SLICES)
    sample = table.select(
        when(rand(seed=0) * row_count < BOUNDARY_SAMPLE_SIZE, order_key).alias("probe")
    )
    quantiles = percentile_approx(
        "probe", [n / num_slices for n in range(1, num_slices)]
    )
    boundaries = sorted(set(sample.agg(quantiles).first()[0]))

    num_cores = table.sparkSession.sparkContext.defaultParallelism
    (
        table.withColumn("slice", _bucket_index(order_key, boundaries))
        .write.option(
            "maxRecordsPerFile",
            max(row_count // (num_slices * num_cores), MIN_FILE_ROWS),
        )
        .parquet(folder.path, partitionBy="slice")
    )
    return sorted(
        int(name.removeprefix("slice=")) for name in folder.names() if "=" in name
    )


def _bucket_index(value: Column, boundaries: Sequence[int], before: int = 0) -> Column:
    """Build a binary search expression that counts the sorted boundaries below ``value``."""
    if not boundaries:
        return lit(before)
    middle = len(boundaries) // 2
    lower = _bucket_index(value, boundaries[:middle], before)
    upper = _bucket_index(value, boundaries[middle + 1 :], before + middle + 1)
    return when(value <= boundaries[middle], lower).otherwise(upper)
