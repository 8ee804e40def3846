"""Alert on runs of consecutive very low ratings for a movie, a sign of review bombing.

Ratings must arrive in ``dumped_at`` and ``event_id`` order across micro-batches. A low rating's run
ID is the number of non-low ratings before it (gaps and islands). This running count can be computed
in parallel, whereas a stateful function would have to process a heavily rated movie in one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    shiftright,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from reeltally.concurrency import run_concurrently
from reeltally.functions.ratings import is_usable
from reeltally.operators.ordered import (
    CHUNK_COLUMN,
    with_range_chunks,
    with_preceding_aggregate,
)
from reeltally.sources.tables import read_table
from reeltally.storage.scratch import materialize
from reeltally.storage.snapshots import Draft, SnapshotStore
from reeltally.streaming.replay import replay_events
from reeltally.streaming.runner import start_batches

ALERTS = "low_rating_streaks"

# Per-movie state: the number of reported streaks that have ended, and the open run, if any.
PROGRESS = "streak_progress"
PROGRESS_SCHEMA = (
    "movie_id bigint, ended_streaks bigint, first struct<dumped_at: timestamp, event_id: bigint>, "
    "ended_at timestamp, rating_count bigint"
)

LOW_RATING = 1
MIN_STREAK_RATINGS = 5

# Streaks are numbered in chunks of 2 ** RUN_CHUNK_BITS runs.
RUN_CHUNK_BITS = 16

_ARRIVAL_ORDER = ["dumped_at", "event_id"]


def summarize_deliveries(ratings: DataFrame) -> DataFrame:
    """Count each delivery's low (``lows``) and other (``breaks``) ratings and add range chunks."""
    is_low = col("rating") <= LOW_RATING
    deliveries = (
        ratings.filter(is_usable())
        .groupBy("movie_id", *_ARRIVAL_ORDER)
        .agg(count_if(is_low).alias("lows"), count_if(~is_low).alias("breaks"))
    )
    return with_range_chunks(deliveries, ["movie_id", *_ARRIVAL_ORDER])


def advance_streaks(
    deliveries: DataFrame, progress: DataFrame, min_ratings: int = MIN_STREAK_RATINGS
) -> tuple[DataFrame, DataFrame]:
    """Return the alerts and updated progress for a batch's movies, given their prior progress."""
    movies = deliveries.groupBy("movie_id").agg(F.sum("breaks").alias("open_run"))
    movies = materialize(
        movies.join(progress, "movie_id", "left").fillna(0, ["ended_streaks"])
    )
    runs = materialize(_find_low_rating_runs(deliveries, movies))
    streaks = runs.filter(col("rating_count") >= min_ratings)

    streak_counts = streaks.groupBy("movie_id").agg(count("*").alias("streaks"))
    open_streaks = (col("rating_count") >= min_ratings).eqNullSafe(True).cast("long")
    ended_streaks = col("ended_streaks") + coalesce("streaks", lit(0)) - open_streaks
    new_progress = (
        movies.select("movie_id", "ended_streaks", col("open_run").alias("run"))
        .join(runs, ["movie_id", "run"], "left")
        .join(streak_counts, "movie_id", "left")
        .withColumn("ended_streaks", ended_streaks)
        .select(progress.columns)
    )
    return _build_alerts(streaks, movies), new_progress


def start_streak_alerts(
    ratings: DataFrame, store: SnapshotStore, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``low_rating_streaks``, updating open streaks as they grow."""

    def upsert_streaks(draft: Draft, batch: DataFrame) -> None:
        deliveries = summarize_deliveries(batch)
        stored_progress = draft.look_up(
            PROGRESS, deliveries.select("movie_id").distinct(), PROGRESS_SCHEMA
        )
        alerts, new_progress = advance_streaks(deliveries, stored_progress)
        run_concurrently(
            draft.spark,
            lambda: draft.upsert(ALERTS, alerts, key=["movie_id", "streak_no"]),
            lambda: draft.upsert(PROGRESS, new_progress, key=["movie_id"]),
        )

    return start_batches(ratings, store, upsert_streaks, interval)


def stream_low_rating_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating events and return all runs of five or more very low ratings."""
    events = read_table(spark, data_dir, "rating_events").select(
        "movie_id", "rating", *_ARRIVAL_ORDER
    )
    return replay_events(events, start_streak_alerts).read(ALERTS)


def _find_low_rating_runs(deliveries: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each run of low ratings in the batch. Run 0 continues the previously open run."""
    columns = ["movie_id", "run", "first", "ended_at", "rating_count"]
    open_runs = (
        movies.filter(isnotnull("first")).withColumn("run", lit(0)).select(columns)
    )
    new_low_ratings = (
        with_preceding_aggregate(
            deliveries,
            ["movie_id"],
            _ARRIVAL_ORDER,
            col(CHUNK_COLUMN),
            F.sum,
            run=col("breaks"),
        )
        .filter(col("lows") > 0)
        .select(
            "movie_id",
            coalesce("run", lit(0)),
            struct(*_ARRIVAL_ORDER),
            "dumped_at",
            "lows",
        )
    )
    return (
        open_runs.union(new_low_ratings)
        .groupBy("movie_id", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("ended_at").alias("ended_at"),
            F.sum("rating_count").alias("rating_count"),
        )
    )


def _build_alerts(streaks: DataFrame, movies: DataFrame) -> DataFrame:
    """Build one alert per streak, continuing the numbering from each movie's ended streaks."""
    seed_rows = movies.select("movie_id", lit(-1), "ended_streaks").toDF(
        "movie_id", "run", "tally"
    )
    rows = streaks.withColumn("tally", lit(1)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    chunk = shiftright(col("run") + 1, RUN_CHUNK_BITS)
    running_counts = with_preceding_aggregate(
        rows, ["movie_id"], ["run"], chunk, F.sum, before=col("tally")
    )
    return running_counts.filter(col("run") >= 0).select(
        "movie_id",
        (col("before") + 1).cast("int").alias("streak_no"),
        col("first.event_id").alias("first_event_id"),
        col("first.dumped_at").alias("started_at"),
        "ended_at",
        "rating_count",
    )
