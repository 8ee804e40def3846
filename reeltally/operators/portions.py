"""Iterate over a table one partition at a time, without a full scan for each partition."""

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame

from reeltally.functions.clock import DAY
from reeltally.storage.scratch import create_scratch_folder

_EPOCH = date(1970, 1, 1)


def portions(df: DataFrame, partition_key: Column) -> Iterator[tuple[int, DataFrame]]:
    """Yield each value of the integer ``partition_key`` with its rows, in ascending order.

    The rows are staged as partitioned Parquet in a single pass. The yielded DataFrames are only
    readable until the iteration ends, when the staging folder is removed.
    """
    spark = df.sparkSession
    staging = create_scratch_folder(df.sparkSession, "portions")
    try:
        df.withColumn("portion", partition_key).write.parquet(
            staging.path, partitionBy="portion"
        )
        partition_values = (
            name.removeprefix("portion=") for name in staging.names() if "=" in name
        )
        for value in sorted(map(int, partition_values)):
            yield value, spark.read.schema(df.schema).parquet(
                staging / f"portion={value}"
            )
    finally:
        staging.remove()


def split_by_dump_day(events: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each UTC date of ``dumped_at`` with its events, in chronological order."""
    for epoch_day, daily_events in portions(events, DAY.number("dumped_at")):
        yield _EPOCH + timedelta(days=epoch_day), daily_events
