"""Intermediate tables for multi-pass operators, stored in the cluster's shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reeltally.storage.folders import OwnedFolder
from reeltally.storage.scratch import create_scratch_folder, write_table

_PASS_SETTINGS = {
    # AQE only optimises a skewed join if both sides come straight from a shuffle, so operators
    # materialize an aggregate before joining it back to its source rows.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each pass ends by writing a table, so its shuffle files can be cleaned up afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Tasks process slices of a few MB, so larger Arrow batches would only be held in memory twice.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


class Workspace:
    """Truncates lineage by writing tables, so losing an executor only reruns its active tasks."""

    def __init__(self, folder: OwnedFolder):
        self._folder = folder
        self._tables: dict[str, OwnedFolder] = {}

    def path(self, name: str) -> str:
        """Return a path for temporary files that are deleted with the workspace."""
        return self._folder / name

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a table and read it back, replacing any earlier table of that name."""
        previous_folder = self._tables.get(name)
        self._tables[name] = OwnedFolder(self._folder, name)
        saved_df = write_table(df, self._tables[name].path)
        if previous_folder:
            previous_folder.remove()
        return saved_df


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Checkpoint any result that must outlive it."""
    folder = create_scratch_folder(spark, purpose)
    original_conf = {name: spark.conf.get(name) for name in _PASS_SETTINGS}
    for name, value in _PASS_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield Workspace(folder)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
        folder.remove()
