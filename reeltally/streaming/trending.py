"""Find the most-rated movies in two-hour windows that slide every half hour.

Late ratings are never dropped, so every movie's counts must be retained indefinitely. Sliding
windows in Spark's state store would hold each count four times, with a random read and write for
each. Instead, a batch appends its half-hour counts to a table, and only the affected windows are
re-aggregated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, desc, explode, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.clock import CYCLE
from reeltally.functions.ratings import is_usable_with_timestamp
from reeltally.operators.ordered import top_per_group
from reeltally.rules import REPORT_SIZE
from reeltally.sources.tables import read_tables
from reeltally.storage.scratch import materialize
from reeltally.storage.snapshots import Draft, SnapshotStore
from reeltally.streaming.replay import replay_events
from reeltally.streaming.runner import start_batches

TRENDING = "trending_movies"

# Partial aggregates: one row per movie, half hour and batch. Sum the rows to get the totals.
COUNTS = "half_hour_counts"

# Window length in half-hour cycles.
WINDOW_CYCLES = 4

_CANDIDATE_COLUMNS = ["window_start", "movie_id", "rating_count", "mean_rating"]


def half_hour_counts(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the rating count and sum per catalogue movie and event-time ``cycle``."""
    return (
        ratings.filter(is_usable_with_timestamp())
        .groupBy("movie_id", CYCLE.number("sent_at").alias("cycle"))
        .agg(count("*").alias("rating_count"), F.sum("rating").alias("rating_sum"))
        .join(catalogue, "movie_id", "left_semi")
    )


def filter_overlapping_counts(
    stored_counts: DataFrame, new_counts: DataFrame
) -> DataFrame:
    """Return the stored counts that may share a window with a new count for the same movie.

    The batch's overall time range is pushed down to the scan, so older files aren't read.
    """
    cycle, margin = col("cycle"), WINDOW_CYCLES - 1
    bounds = [
        (F.min(cycle) - margin).alias("earliest"),
        (F.max(cycle) + margin).alias("latest"),
    ]
    return (
        stored_counts.filter(cycle.between(*new_counts.agg(*bounds).first()))
        .join(new_counts.groupBy("movie_id").agg(*bounds), "movie_id")
        .filter(cycle.between(col("earliest"), col("latest")))
        .select(stored_counts.columns)
    )


def aggregate_changed_windows(counts: DataFrame) -> DataFrame:
    """Return the rating count and mean for each movie and window that has an ``is_new`` row."""
    start_cycles = array(*[col("cycle") - offset for offset in range(WINDOW_CYCLES)])
    return (
        # Repartition before the explode to shuffle each count once instead of four times.
        counts.repartition("movie_id")
        .withColumn("first_cycle", explode(start_cycles))
        .groupBy("movie_id", CYCLE.start(col("first_cycle")).alias("window_start"))
        .agg(
            F.sum("rating_count").alias("rating_count"),
            (F.sum("rating_sum") / F.sum("rating_count")).alias("mean_rating"),
            bool_or("is_new").alias("changed"),
        )
        .filter("changed")
        .select(_CANDIDATE_COLUMNS)
    )


def start_trending(
    ratings: DataFrame,
    store: SnapshotStore,
    catalogue: DataFrame,
    interval: str | None = None,
    size: int = REPORT_SIZE,
) -> StreamingQuery:
    """Maintain the ``size`` most-rated catalogue movies per window in ``trending_movies``.

    Counts only increase, so a window's new top N can only come from its previous top N and the
    movies updated in this batch. Its other movies don't need to be ranked again.
    """

    def upsert_trending(draft: Draft, batch: DataFrame) -> None:
        stored_counts = draft.read(COUNTS) if COUNTS in draft.tables else None
        new_counts = draft.append(COUNTS, half_hour_counts(batch, catalogue))
        counts = new_counts.withColumn("is_new", lit(True))
        if stored_counts is None:
            top_movies = _top_movies_per_window(aggregate_changed_windows(counts), size)
        else:
            overlapping = filter_overlapping_counts(
                stored_counts, new_counts
            ).withColumn("is_new", lit(False))
            candidates = _top_movies_per_window(
                aggregate_changed_windows(counts.unionByName(overlapping)), size
            )
            top_movies = _top_movies_per_window(
                _merge_with_published(candidates, draft.read(TRENDING)), size
            )
        updates = top_movies.join(catalogue, "movie_id").select(
            "window_start", "place", "movie_id", "title", "rating_count", "mean_rating"
        )
        draft.upsert(TRENDING, updates, key=["window_start", "place"])

    return start_batches(ratings, store, upsert_trending, interval)


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating events and return the ten most-rated movies per two-hour window."""
    catalogue, events = read_tables(spark, data_dir, "avg_ratings", "rating_events")
    snapshot = replay_events(
        events.select("movie_id", "rating", "sent_at", "dumped_at"),
        lambda ratings, store: start_trending(ratings, store, catalogue),
    )
    return snapshot.read(TRENDING)


def _top_movies_per_window(candidates: DataFrame, size: int) -> DataFrame:
    return top_per_group(
        candidates, ["window_start"], [desc("rating_count"), "movie_id"], size
    )


def _merge_with_published(candidates: DataFrame, published: DataFrame) -> DataFrame:
    """Merge candidates with their windows' published rows, keeping each movie's latest values."""
    candidates = materialize(candidates.select(_CANDIDATE_COLUMNS))
    previous_top = published.join(candidates, "window_start", "left_semi").select(
        _CANDIDATE_COLUMNS
    )
    return (
        candidates.union(previous_top)
        .groupBy("window_start", "movie_id")
        .agg(
            F.max("rating_count").alias("rating_count"),
            max_by("mean_rating", "rating_count").alias("mean_rating"),
        )
    )
