"""Batch jobs over a table of decoded ratings: statistics, merges and rejected ratings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from reeltally import schemas
from reeltally.concurrency import run_concurrently
from reeltally.functions.ratings import is_valid_rating
from reeltally.operators import merge
from reeltally.operators.aggregate import (
    MOVIE_KEY,
    aggregate_by_movie,
    aggregate_ratings,
    with_rounded_stats,
)
from reeltally.operators.joins import bloom_filter_by_keys
from reeltally.operators.portions import split_by_dump_day
from reeltally.plans import state
from reeltally.sources.tables import read_table, read_tables
from reeltally.storage.lease import single_run
from reeltally.storage.scratch import resolve_output_path, write_table
from reeltally.storage.snapshots import Snapshot, SnapshotStore

UNUSABLE_RATINGS_TABLE = "unusable_ratings"
WRITTEN_MOVIES_TABLE = "written_movies"

_LAST_BATCH_KEY = "last_upserted_batch"
_LAST_DAY_KEY = "last_committed_day"


def upsert_batch(store: SnapshotStore, ratings: DataFrame, batch_no: int) -> Snapshot:
    """Upsert a batch on ``movie_id`` alone, inserting unknown movies so no valid rating is dropped.

    Rows without an id or a valid rating are quarantined. Batch numbers must strictly increase;
    otherwise the batch is treated as already applied and skipped.
    """
    with single_run(store.root):
        draft = store.begin()
        if _LAST_BATCH_KEY in draft.notes and batch_no <= draft.notes[_LAST_BATCH_KEY]:
            return store.latest()
        flagged = ratings.withColumn("reason", merge.invalid_rating_reason())
        averages = merge.upsert_totals(
            draft.read(state.AVERAGES_TABLE), aggregate_by_movie(ratings)
        )
        run_concurrently(
            draft.spark,
            lambda: draft.replace(state.AVERAGES_TABLE, averages),
            lambda: draft.quarantine(
                UNUSABLE_RATINGS_TABLE, flagged.filter(isnotnull("reason"))
            ),
        )
        draft.notes[_LAST_BATCH_KEY] = batch_no
        return draft.commit()


def commit_day(store: SnapshotStore, ratings: DataFrame, day: date) -> Snapshot:
    """Merge one day's ratings, writing only the affected movies.

    Their ids are logged in ``written_movies``. Days must be committed in order; a day on or before
    the last committed day is treated as already applied and skipped.
    """
    with single_run(store.root):
        draft = store.begin()
        if _LAST_DAY_KEY in draft.notes and day <= date.fromisoformat(
            draft.notes[_LAST_DAY_KEY]
        ):
            return store.latest()
        updated_movies = state.merge_movie_totals(draft, aggregate_by_movie(ratings))
        draft.append(
            WRITTEN_MOVIES_TABLE,
            updated_movies.select("movie_id", lit(day).alias("day")),
        )
        draft.notes[_LAST_DAY_KEY] = day.isoformat()
        return draft.commit()


def commit_changed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit each day separately, and return the averages with write counts and last write dates."""
    root = state.create_scratch_store(spark, data_dir, state.AVERAGES_TABLE).root.path
    events = read_table(spark, data_dir, "rating_events").select(
        *MOVIE_KEY, "rating", "dumped_at"
    )
    for day, ratings in split_by_dump_day(events):
        commit_day(SnapshotStore(spark, root), ratings, day)
    snapshot = SnapshotStore(spark, root).latest()
    write_stats = (
        snapshot.read(WRITTEN_MOVIES_TABLE, if_missing="movie_id bigint, day date")
        .groupBy("movie_id")
        .agg(count("*").alias("times_written"), F.max("day").alias("last_written"))
    )
    averages = snapshot.read(state.AVERAGES_TABLE).select(
        "movie_id", "avg_rating", "cnt"
    )
    return averages.join(write_stats, "movie_id", "left").fillna(0, ["times_written"])


def batch_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, sample standard deviation and count of valid ratings per movie id and title."""
    totals = aggregate_ratings(read_table(spark, data_dir, "rating_events"), *MOVIE_KEY)
    stats = with_rounded_stats(totals)
    return stats.select(*MOVIE_KEY, "mean_rating", "std_rating", "rating_count")


def touched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows for exactly the movies referenced by the batch."""
    averages, events = read_tables(spark, data_dir, "avg_ratings", "rating_events")
    return merge.filter_referenced_movies(averages, events)


def unmatched_ratings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the ratings that a merge would drop, with the reason, so they can be corrected."""
    averages, events = read_tables(spark, data_dir, "avg_ratings", "rating_events")
    # Anti-join the distinct keys first, so only candidate rejects are joined to the catalogue.
    unmatched_keys = (
        events.select(MOVIE_KEY).distinct().join(averages, MOVIE_KEY, "left_anti")
    )
    candidates = bloom_filter_by_keys(
        events.filter(is_valid_rating()), unmatched_keys
    ).union(events.filter(~is_valid_rating()))
    rejects = merge.find_unmergeable_ratings(
        candidates.select("event_id", *MOVIE_KEY, "rating"), averages
    )
    return write_table(
        rejects.hint("rebalance"), resolve_output_path(spark, out, "unmatched")
    )


def merge_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored movies with the batch merged in, without writing anything."""
    averages, events = read_tables(spark, data_dir, "avg_ratings", "rating_events")
    return merge.merge_totals(averages, aggregate_by_movie(events)).select(
        schemas.AVERAGES_SCHEMA.names
    )


def merge_ratings_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated movies merged with the legacy logic, for migration reconciliation."""
    averages, events = read_tables(spark, data_dir, "avg_ratings", "rating_events")
    return merge.merge_totals_legacy(averages, aggregate_by_movie(events))


def merge_ratings_with_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's count, mean and standard deviation after merging the batch."""
    averages, events = read_tables(spark, data_dir, "avg_ratings", "rating_events")
    return merge.merge_totals_with_spread(averages, aggregate_by_movie(events))


def upsert_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch on ``movie_id`` alone, and return every movie with its ``outcome``."""
    store = state.create_scratch_store(spark, data_dir, state.AVERAGES_TABLE)
    snapshot = upsert_batch(
        store, read_table(spark, data_dir, "rating_events"), batch_no=1
    )
    return snapshot.read(state.AVERAGES_TABLE).select(
        *schemas.AVERAGES_SCHEMA.names, "outcome"
    )
