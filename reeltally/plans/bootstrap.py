"""Bootstrap the service from bulk CSV files and refresh its catalogue from later exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, least, struct, when

from reeltally import schemas
from reeltally.concurrency import run_concurrently
from reeltally.frames import conform_to_schema
from reeltally.operators.merge import STATE_COLUMNS, with_rounding_remainder
from reeltally.operators.reports import TOP_MOVIES_REPORT, select_report_rows
from reeltally.plans import state
from reeltally.sources.bulk_files import (
    LINE_KEY,
    BulkLoadResult,
    load_averages,
    load_ranks,
)
from reeltally.sources.tables import read_table
from reeltally.storage.lease import single_run
from reeltally.storage.scratch import scratch_store
from reeltally.storage.snapshots import Draft, Snapshot, SnapshotStore

TOP_MOVIES_TABLE = TOP_MOVIES_REPORT.name
AVERAGE_REJECTS_TABLE = "rejected_average_lines"
RANK_REJECTS_TABLE = "rejected_rank_lines"

# Columns an export may overwrite. A stored movie's rating aggregates are always preserved.
CATALOGUE_COLUMNS = ("title", "release_year")


def write_averages(draft: Draft, lines: DataFrame) -> DataFrame:
    """Load average files as the draft's averages, and quarantine the rejected lines."""
    return _write_load(
        draft, load_averages(lines), state.AVERAGES_TABLE, AVERAGE_REJECTS_TABLE
    )


def write_ranks(draft: Draft, lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Load rank files as the draft's ranks, and quarantine invalid lines and unknown movies."""
    return _write_load(
        draft, load_ranks(lines, movies), state.RANKS_TABLE, RANK_REJECTS_TABLE
    )


def bootstrap(
    store: SnapshotStore, average_lines: DataFrame, rank_lines: DataFrame
) -> Snapshot:
    """Commit the initial averages, ranks and top-ten table, unless the store already has averages."""
    with single_run(store.root):
        draft = store.begin()
        if state.AVERAGES_TABLE in draft.tables:
            return store.latest()
        averages = write_averages(draft, average_lines)
        ranks = write_ranks(draft, rank_lines, averages)
        top_movies = select_report_rows(averages, ranks, [TOP_MOVIES_REPORT])
        draft.replace(
            TOP_MOVIES_TABLE, conform_to_schema(top_movies, schemas.TOP_MOVIES_SCHEMA)
        )
        return draft.commit()


def upsert_catalogue_export(averages: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert an export's new movies and metadata into the averages, adding each row's ``outcome``."""

    def pack_as_struct(movies: DataFrame, name: str) -> DataFrame:
        return with_rounding_remainder(movies).select(
            "movie_id", struct(*STATE_COLUMNS).alias(name)
        )

    stored = col("stored")
    exported = col("exported")
    merged_cols = {name: coalesce(stored, exported)[name] for name in STATE_COLUMNS}
    merged_cols.update(
        {name: coalesce(exported[name], stored[name]) for name in CATALOGUE_COLUMNS}
    )
    is_unchanged = least(
        *[merged_cols[name].eqNullSafe(stored[name]) for name in CATALOGUE_COLUMNS]
    )
    outcome = (
        when(stored.isNull(), "inserted")
        .when(exported.isNull(), "absent")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        pack_as_struct(averages, "stored")
        .join(pack_as_struct(export, "exported"), "movie_id", "full")
        .select(
            *[column.alias(name) for name, column in merged_cols.items()],
            outcome.alias("outcome")
        )
    )


def apply_export(store: SnapshotStore, lines: DataFrame) -> Snapshot:
    """Atomically upsert the average files of a catalogue export into the current averages."""
    with single_run(store.root):
        export = load_averages(lines)
        draft = store.begin()
        refreshed = BulkLoadResult(
            upsert_catalogue_export(draft.read(state.AVERAGES_TABLE), export.rows),
            export.rejects,
        )
        _write_load(draft, refreshed, state.AVERAGES_TABLE, AVERAGE_REJECTS_TABLE)
        return draft.commit()


def average_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the average files without loading them, and return each rejected line and its reason."""
    rejects = load_averages(read_table(spark, data_dir, "avg_csv_lines")).rejects
    return rejects.select(*LINE_KEY, "reason")


def load_average_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the average files into a new store, and return the committed table."""
    draft = scratch_store(spark, "averages").begin()
    write_averages(draft, read_table(spark, data_dir, "avg_csv_lines"))
    return state.read_averages(draft.commit())


def load_rank_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the rank files and the averages table they reference, and return the rank table."""
    draft = scratch_store(spark, "ranks").begin()
    movies = load_averages(read_table(spark, data_dir, "avg_csv_lines")).rows
    rank_lines = read_table(spark, data_dir, "rank_csv_lines")
    write_ranks(draft, rank_lines, draft.replace(state.AVERAGES_TABLE, movies))
    return state.read_ranks(draft.commit())


def bootstrap_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new store from the bulk files, and return its initial top-ten table."""
    snapshot = bootstrap(
        scratch_store(spark, "bootstrap"),
        read_table(spark, data_dir, "avg_csv_lines"),
        read_table(spark, data_dir, "rank_csv_lines"),
    )
    return snapshot.read(TOP_MOVIES_TABLE)


def refresh_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the average files as a catalogue export, and return every movie with its ``outcome``."""
    store = state.create_scratch_store(spark, data_dir, state.AVERAGES_TABLE)
    snapshot = apply_export(store, read_table(spark, data_dir, "avg_csv_lines"))
    return snapshot.read(state.AVERAGES_TABLE).select(
        *schemas.AVERAGES_SCHEMA.names, "outcome"
    )


def _write_load(
    draft: Draft, load_result: BulkLoadResult, table: str, rejects_table: str
) -> DataFrame:
    written_rows, _ = run_concurrently(
        draft.spark,
        lambda: draft.replace(table, load_result.rows),
        lambda: draft.quarantine(rejects_table, load_result.rejects),
    )
    return written_rows
