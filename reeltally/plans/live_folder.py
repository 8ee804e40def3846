"""Simulate cycles on a dump folder that the collector is still appending to."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, shiftright

from reeltally.operators.aggregate import MOVIE_KEY, aggregate_by_movie
from reeltally.operators.joins import lookup_join
from reeltally.operators.ordered import with_preceding_aggregate
from reeltally.plans import state
from reeltally.plans.cycle import PROCESSED_LISTS_DIR, merge_dumps
from reeltally.plans.repairs import LINE_CHUNK_BITS
from reeltally.sources.dump_folder import DumpFolder
from reeltally.sources.growing_dumps import GrowingDumpFolder
from reeltally.sources.spool import Spool, encode_spool_name, decode_spool_name
from reeltally.sources.tables import read_tables
from reeltally.sources.text_files import is_hidden
from reeltally.storage.lease import single_run
from reeltally.storage.scratch import materialize, resolve_output_path
from reeltally.storage.snapshots import Snapshot, SnapshotStore

DRILL_CYCLES = 3


def summarise_pending_ratings(snapshot: Snapshot, dumps: DumpFolder) -> DataFrame:
    """Return, per file, the ``new_lines`` a cycle would commit and the rating totals it would merge."""
    record_counts = materialize(
        dumps.read(state.read_manifest(snapshot))
        .groupBy("file_name", *MOVIE_KEY, "rating")
        .agg(count("*").alias("copies"))
    )
    totals = aggregate_by_movie(record_counts, "file_name", copies="copies")
    matched_totals = lookup_join(
        totals, snapshot.read(state.AVERAGES_TABLE).select(MOVIE_KEY), MOVIE_KEY
    )
    sum_columns = {
        "new_lines": "copies",
        "rating_count": "rating_count",
        "cents_sum": "cents_sum",
    }
    return (
        record_counts.unionByName(matched_totals, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*[F.sum(column).alias(name) for name, column in sum_columns.items()])
    )


def cycle_live_folder(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run three cycles on growing dump files and report the results per cycle and file.

    Pending files with an even line count start with only their first half. The rest is appended at
    the worst-case point, between the first commit and its drain. Drained files are archived in ``out``.
    """
    lines, applied_files = read_tables(spark, data_dir, "dump_lines", "applied_files")
    growing_files = materialize(
        lines.filter(~is_hidden())
        .groupBy("file_name")
        .agg(count("*").alias("length"))
        .filter(col("length") % 2 == 0)
        .join(applied_files, "file_name", "left_anti")
    )
    lines = lookup_join(lines, growing_files, ["file_name"], "left")
    is_growing = isnotnull("length")
    chunk_id = shiftright("line_no", LINE_CHUNK_BITS)
    indexed = with_preceding_aggregate(
        lines, ["file_name"], ["line_no"], chunk_id, F.sum, earlier=lit(1)
    )
    spool = Spool(spark)
    spool.restore(
        indexed.filter(~is_growing | (2 * coalesce("earlier", lit(0)) < col("length")))
    )

    initial_draft = state.create_scratch_store(
        spark, data_dir, state.AVERAGES_TABLE
    ).begin()
    initial_draft.replace(
        state.MANIFEST_TABLE, applied_files.withColumn("file_name", encode_spool_name())
    )
    root = initial_draft.commit().store.root
    archive_path = resolve_output_path(spark, out, "archive")
    inventory = spool.inventory()
    reports = []
    for cycle_no in range(1, DRILL_CYCLES + 1):
        dumps = GrowingDumpFolder(spark, spool.folder.path, archive_path)
        with single_run(root):
            draft = SnapshotStore(spark, root.path).begin()
            summary = summarise_pending_ratings(draft, dumps)
            merge_dumps(draft, dumps)
            committed = draft.commit()
            if cycle_no == 1:
                spool.restore(lines.filter(is_growing))
            dumps.drain(state.read_manifest(committed), root.child(PROCESSED_LISTS_DIR))
        files_at_start = inventory.filter("still_there")
        inventory = spool.inventory()
        summary = summary.withColumn("file_name", decode_spool_name("file_name"))
        files = inventory.join(files_at_start, "file_name", "left_semi").join(
            summary, "file_name", "left"
        )
        reports.append(files.withColumn("cycle_no", lit(cycle_no)))

    rating_sum = (col("cents_sum").cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    report = (
        reduce(DataFrame.union, reports).fillna(0).withColumn("rating_sum", rating_sum)
    )
    return report.select(
        "cycle_no",
        "file_name",
        "new_lines",
        "rating_count",
        "rating_sum",
        "still_there",
    )
