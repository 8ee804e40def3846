"""Watch the dump folder and incrementally update rating statistics as new files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, xxhash64
from pyspark.sql.streaming import StreamingQuery

from reeltally.concurrency import run_concurrently
from reeltally.functions.ratings import is_usable
from reeltally.operators.aggregate import (
    MOVIE_KEY,
    roll_up_totals,
    aggregate_by_movie,
    with_rounded_stats,
)
from reeltally.plans import state
from reeltally.plans.cycle import PROCESSED_LISTS_DIR
from reeltally.sources.dump_folder import DumpFolder
from reeltally.sources.spool import Spool
from reeltally.sources.tables import read_table
from reeltally.sources.topics import with_default_trigger_limit
from reeltally.storage.scratch import scratch_store
from reeltally.storage.snapshots import Draft, Snapshot, SnapshotStore
from reeltally.streaming.runner import start_batches

TOTALS = "dump_totals"
TOTALS_SCHEMA = "movie_id bigint, title string, rating_count bigint, cents_sum bigint, cents_squares bigint"
UNCOUNTED_RECORDS = "uncounted_dump_records"


def start_dump_watcher(
    dumps: DumpFolder, store: SnapshotStore, interval: str | None = None
) -> StreamingQuery:
    """Add each new file's valid ratings to ``dump_totals`` and quarantine its invalid records.

    Source files are cleaned up right after their batch commits. Spark's built-in ``cleanSource``
    would lag one batch behind and leave the last batch's files in place.
    """

    def process_batch(draft: Draft, records: DataFrame) -> None:
        counts = dumps.tally(records)
        run_concurrently(
            draft.spark,
            lambda: _add_to_totals(draft, counts.records),
            lambda: draft.quarantine(
                UNCOUNTED_RECORDS, counts.records.filter(~is_usable())
            ),
            lambda: draft.append(state.MANIFEST_TABLE, counts.files),
        )

    def clean_up_files(snapshot: Snapshot) -> None:
        dumps.drain(
            state.read_manifest(snapshot), store.root.child(PROCESSED_LISTS_DIR)
        )

    records = dumps.read_stream(**with_default_trigger_limit())
    return start_batches(
        records, store, process_batch, interval, after_commit=clean_up_files
    )


def read_dump_stats(snapshot: Snapshot) -> DataFrame:
    """Return the cumulative count, mean and sample standard deviation per movie ID and title."""
    stats = with_rounded_stats(snapshot.read(TOTALS, TOTALS_SCHEMA))
    return stats.select(*MOVIE_KEY, "rating_count", "mean_rating", "std_rating")


def stream_dump_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the dump files in two halves, run the watcher on each, and return its statistics."""
    lines = read_table(spark, data_dir, "dump_lines")
    file_hash = xxhash64("file_name")
    file_names = lines.select("file_name").distinct()
    median_hash = file_names.agg(percentile_approx(file_hash, 0.5)).first()[0] or 0
    spool = Spool(spark)
    store = scratch_store(spark, "stream")
    for file_filter in (file_hash <= median_hash, file_hash > median_hash):
        spool.restore(lines.filter(file_filter))
        start_dump_watcher(spool, store).awaitTermination()
    return read_dump_stats(store.latest())


def _add_to_totals(draft: Draft, records: DataFrame) -> None:
    stored_totals = draft.look_up(
        TOTALS, records.select("movie_id").distinct(), TOTALS_SCHEMA
    )
    new_totals = aggregate_by_movie(records, copies="copies")
    draft.upsert(
        TOTALS,
        roll_up_totals(new_totals.unionByName(stored_totals), *MOVIE_KEY),
        key=MOVIE_KEY,
    )
