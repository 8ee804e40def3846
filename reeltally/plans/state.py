"""Read and update the service's state in a snapshot store. Shared by all cycle types."""

from pyspark.sql import DataFrame, SparkSession

from reeltally import schemas
from reeltally.concurrency import run_concurrently
from reeltally.operators.aggregate import aggregate_by_movie
from reeltally.operators.merge import merge_changed_movies
from reeltally.operators.ranking import (
    deduplicate_ranks,
    rerank,
    build_standings,
    surplus_rank_rows,
)
from reeltally.operators.reports import build_reports
from reeltally.rules import DEFAULT_POLICY, RankingPolicy
from reeltally.sources.report_files import write_report_files
from reeltally.sources.tables import TABLES, table_path
from reeltally.storage.folders import Folder
from reeltally.storage.scratch import materialize, scratch_store
from reeltally.storage.snapshots import Draft, Snapshot, SnapshotStore

AVERAGES_TABLE = "avg_ratings"
RANKS_TABLE = "movie_ranks"
MANIFEST_TABLE = "applied_files"
DUPLICATE_RANKS_TABLE = "surplus_rank_rows"

_UNIQUE_RANKS_KEY = "rank_folders_known_unique"


def register_external_tables(
    store: SnapshotStore, data_dir: str, *names: str
) -> SnapshotStore:
    """Register and commit tables from ``data_dir`` in a store. They are never copied or modified."""
    draft = store.begin()
    for name in names:
        draft.adopt(name, table_path(data_dir, name), TABLES[name])
    draft.commit()
    return store


def create_scratch_store(
    spark: SparkSession, data_dir: str, *names: str
) -> SnapshotStore:
    """Create a scratch store whose first snapshot contains the named tables from ``data_dir``."""
    return register_external_tables(scratch_store(spark, "state"), data_dir, *names)


def read_averages(state: Snapshot) -> DataFrame:
    """Read the stored averages, excluding the rounding remainder."""
    return state.read(AVERAGES_TABLE).select(schemas.AVERAGES_SCHEMA.names)


def read_ranks(state: Snapshot) -> DataFrame:
    """Read the stored ranks, excluding the ``outcome`` column from the last ranking."""
    return state.read(RANKS_TABLE).select(schemas.RANKS_SCHEMA.names)


def read_manifest(state: Snapshot) -> DataFrame:
    """Read the manifest of dump files already applied to the state."""
    return state.read(MANIFEST_TABLE, if_missing=schemas.MANIFEST_SCHEMA)


def read_deduplicated_ranks(state: Snapshot) -> DataFrame:
    """Read one rank row per movie, skipping deduplication if ``update_ranks`` wrote the table."""
    ranks = read_ranks(state)
    return ranks if _ranks_are_deduplicated(state) else deduplicate_ranks(ranks)


def read_standings(state: Snapshot) -> DataFrame:
    """Return each stored movie's average, count, rank and latest rank change."""
    return build_standings(read_averages(state), read_deduplicated_ranks(state))


def merge_ratings(draft: Draft, ratings: DataFrame, copies: str | None = None) -> None:
    """Merge the valid ``ratings`` that match a stored movie into the draft's averages."""
    merge_movie_totals(draft, aggregate_by_movie(ratings, copies=copies))


def merge_movie_totals(draft: Draft, totals: DataFrame) -> DataFrame:
    """Update each movie that has new ratings in ``totals`` and return the updated rows."""
    return draft.amend(
        AVERAGES_TABLE,
        merge_changed_movies(draft.read(AVERAGES_TABLE), totals),
        ["movie_id"],
    )


def update_ranks(
    draft: Draft,
    policy: RankingPolicy = DEFAULT_POLICY,
    previous: DataFrame | None = None,
) -> None:
    """Rank the draft's averages and write the rank table, including each row's ``outcome``.

    Rank changes are relative to ``previous``, which defaults to the draft's own ranks. Duplicate
    and null-id rows in the old table are quarantined.
    """
    old_ranks = read_ranks(draft)
    averages = draft.read(AVERAGES_TABLE)
    previous = read_deduplicated_ranks(draft) if previous is None else previous

    def write_ranks() -> None:
        draft.replace(
            RANKS_TABLE,
            rerank(previous, averages, policy.threshold, policy.insert_missing),
        )

    if _ranks_are_deduplicated(draft):
        write_ranks()
    else:
        run_concurrently(
            draft.spark,
            write_ranks,
            lambda: draft.append(DUPLICATE_RANKS_TABLE, surplus_rank_rows(old_ranks)),
        )
    draft.notes[_UNIQUE_RANKS_KEY] = list(draft.tables[RANKS_TABLE].parts)


def publish(
    state: Snapshot, folder: Folder, policy: RankingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Write the three report files from a single committed snapshot and return their rows."""
    reports = build_reports(read_averages(state), read_ranks(state), policy.report_size)
    reports = materialize(reports)
    write_report_files(reports, folder)
    return reports


def _ranks_are_deduplicated(state: Snapshot) -> bool:
    return state.notes.get(_UNIQUE_RANKS_KEY) == list(state.tables[RANKS_TABLE].parts)
