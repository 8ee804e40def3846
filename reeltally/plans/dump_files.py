"""Dump file maintenance jobs: parsing, listing, cleanup and retraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    octet_length,
    when,
)

from reeltally.concurrency import run_concurrently
from reeltally.operators.aggregate import MOVIE_KEY, roll_up_totals, aggregate_ratings
from reeltally.operators.joins import lookup_join
from reeltally.operators.merge import STATE_COLUMNS, retract_totals
from reeltally.plans import state
from reeltally.plans.cycle import restore_dumps
from reeltally.sources.dump_formats import parse_flush_time, parse_legacy_lines
from reeltally.sources.spool import Spool
from reeltally.sources.tables import read_table, read_tables
from reeltally.sources.text_files import is_hidden
from reeltally.storage.folders import Folder
from reeltally.storage.lease import single_run
from reeltally.storage.scratch import materialize, resolve_output_path, write_table
from reeltally.storage.snapshots import Snapshot, SnapshotStore

RETRACTED_FILES_TABLE = "retracted_files"
LAST_RETRACTION = "last_retraction"


def describe_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the flush time, line and rating counts, size and earliest ``applied_at`` per visible file."""
    file_stats = (
        parse_legacy_lines(lines.filter(~is_hidden()))
        .groupBy("file_name")
        .agg(
            parse_flush_time().alias("flushed_at"),
            count("*").alias("line_count"),
            count_if(col("status") == "ok").alias("rating_count"),
            F.sum(octet_length("line_text") + 1).alias("byte_count"),
        )
    )
    applied_files = manifest.groupBy("file_name").agg(
        F.min("applied_at").alias("applied_at")
    )
    return file_stats.join(applied_files, "file_name", "left")


def drain_with_report(
    spool: Spool, manifest: DataFrame, processed_lists_dir: Folder
) -> DataFrame:
    """Drain a spool and report the outcome for each file in the spool or the manifest.

    The ``outcome`` is ``deleted``, ``missing`` (not found in the spool), ``hidden`` or ``kept``.
    """
    deleted_files = spool.drain(manifest, processed_lists_dir).withColumn(
        "deleted", lit(True)
    )
    outcome = (
        when(col("deleted"), "deleted")
        .when(~col("still_there"), "missing")
        .when(is_hidden(), "hidden")
        .otherwise("kept")
    )
    line_count = when(outcome == "missing", 0).otherwise(col("line_count"))
    return (
        spool.inventory()
        .join(manifest.select("file_name").distinct(), "file_name", "full")
        .join(deleted_files, "file_name", "left")
        .fillna(False, ["still_there"])
        .withColumns({"outcome": outcome, "line_count": line_count})
        .select("file_name", "outcome", "line_count", "still_there")
    )


def filter_by_file_names(df: DataFrame, file_names: DataFrame) -> DataFrame:
    """Return the rows whose ``file_name`` appears in ``file_names``."""
    return lookup_join(
        df, file_names.select("file_name").distinct(), ["file_name"], "left_semi"
    )


def retract_files(store: SnapshotStore, records: DataFrame) -> Snapshot:
    """Retract the parsed records of incorrectly applied dumps from the averages.

    Retracted files are recorded in the same commit, so none is retracted twice. They stay in the
    manifest, so no cycle reapplies them. Per-movie results are written to ``last_retraction``.
    """
    with single_run(store.root):
        draft = store.begin()
        if RETRACTED_FILES_TABLE in draft.tables:
            records = lookup_join(
                records, draft.read(RETRACTED_FILES_TABLE), ["file_name"], "left_anti"
            )
        file_totals = materialize(aggregate_ratings(records, "file_name", *MOVIE_KEY))
        movie_totals = roll_up_totals(
            file_totals.filter(col("rating_count") > 0), *MOVIE_KEY
        )
        movies = retract_totals(draft.read(state.AVERAGES_TABLE), movie_totals)
        affected = materialize(movies.filter(isnotnull("retracted")))
        results = affected.select(
            "movie_id", "retracted", "refused", "avg_rating", "cnt"
        )
        run_concurrently(
            draft.spark,
            lambda: draft.amend(
                state.AVERAGES_TABLE, affected.select(STATE_COLUMNS), ["movie_id"]
            ),
            lambda: draft.replace(LAST_RETRACTION, results),
            lambda: draft.append(
                RETRACTED_FILES_TABLE, file_totals.select("file_name").distinct()
            ),
        )
        return draft.commit()


def scan_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the visible legacy dumps into a typed row with its source and status."""
    lines = read_table(spark, data_dir, "dump_lines").filter(~is_hidden())
    return parse_legacy_lines(lines).drop("line_text")


def dump_file_manifest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a table with each dump file's flush time, size, counts and ``applied_at`` timestamp."""
    file_stats = describe_files(
        *read_tables(spark, data_dir, "dump_lines", "applied_files")
    )
    return write_table(file_stats, resolve_output_path(spark, out, "manifest"))


def drain_dump_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Restore the dump files to a spool, delete the applied ones, and report each file's outcome."""
    return drain_with_report(
        restore_dumps(spark, data_dir),
        read_table(spark, data_dir, "applied_files"),
        Folder(spark, resolve_output_path(spark, out, "processed")),
    )


def retract_applied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract every dump file listed in ``applied_files`` and return the affected movies."""
    lines, applied_files = read_tables(spark, data_dir, "dump_lines", "applied_files")
    records = parse_legacy_lines(
        filter_by_file_names(lines.filter(~is_hidden()), applied_files)
    )
    store = state.create_scratch_store(spark, data_dir, state.AVERAGES_TABLE)
    return retract_files(store, records).read(LAST_RETRACTION)
