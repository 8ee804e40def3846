"""Burst detection: find sessions in which a movie receives many ratings in quick succession.

Spark's session windows would either drop late ratings or rewrite all sessions in every batch, and
they sort a movie's ratings in a single task. Instead, ratings are pre-aggregated into time buckets
as long as the session gap, so a bucket never spans two sessions. The buckets are then merged with
the stored sessions as intervals.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.clock import MICROS, Period, micros_between
from reeltally.functions.ratings import is_usable_with_timestamp
from reeltally.sources.tables import read_table
from reeltally.storage.scratch import materialize
from reeltally.storage.snapshots import Draft, Snapshot, SnapshotStore
from reeltally.streaming.replay import replay_events
from reeltally.streaming.runner import start_batches

# All sessions are kept, since a late rating can still turn a short one into a burst.
SESSIONS = "rating_sessions"
SESSIONS_SCHEMA = (
    "movie_id bigint, first_sent timestamp, last_sent timestamp, rating_count bigint, "
    "rating_sum double"
)

SESSION_GAP = Period(5 * 60)
MIN_BURST_RATINGS = 10


def bucket_ratings(ratings: DataFrame, pause: Period) -> DataFrame:
    """Aggregate ratings into one partial session per movie and time bucket of length ``pause``."""
    return (
        ratings.filter(is_usable_with_timestamp())
        .groupBy("movie_id", pause.number("sent_at").alias("cell"))
        .agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            count("*").alias("rating_count"),
            F.sum("rating").alias("rating_sum"),
        )
        .drop("cell")
    )


def compute_session_updates(
    buckets: DataFrame, sessions: DataFrame, pause: Period
) -> DataFrame:
    """Return the sessions that new buckets start or extend.

    Rows are keyed by ``movie_id`` and ``first_sent``. A stored session that is merged into an
    earlier one is returned as a tombstone with a count of 0.
    """
    max_gap_micros = pause.seconds * MICROS
    time_ranges = buckets.groupBy("movie_id").agg(
        F.min("first_sent").alias("earliest"), F.max("last_sent").alias("latest")
    )
    nearby_sessions = (
        sessions.filter(col("rating_count") > 0)
        .join(time_ranges, "movie_id")
        .filter(micros_between("last_sent", "earliest") <= max_gap_micros)
        .filter(micros_between("latest", "first_sent") <= max_gap_micros)
    )
    intervals = buckets.select(*sessions.columns, lit(True).alias("is_new"))
    return _merge_sessions(
        intervals.union(nearby_sessions.select(*sessions.columns, lit(False))),
        max_gap_micros,
    )


def read_nearby_sessions(
    snapshot: Snapshot, buckets: DataFrame, pause: Period
) -> DataFrame:
    """Read the stored sessions of the buckets' movies within ``pause`` of their time range.

    The time filter prunes older files.
    """
    bounds = unix_micros(F.min("first_sent")), unix_micros(F.max("last_sent"))
    earliest, latest = (value or 0 for value in buckets.agg(*bounds).first())
    gap = pause.seconds * MICROS
    since, until = (
        timestamp_micros(lit(micros)) for micros in (earliest - gap, latest + gap)
    )
    in_range = (col("last_sent") >= since) & (col("first_sent") <= until)
    return snapshot.look_up(
        SESSIONS, buckets.select("movie_id").distinct(), SESSIONS_SCHEMA, in_range
    )


def start_burst_detector(
    ratings: DataFrame,
    store: SnapshotStore,
    interval: str | None = None,
    pause: Period = SESSION_GAP,
) -> StreamingQuery:
    """Start a query that maintains ``rating_sessions``. Use ``read_bursts`` to get the bursts."""

    def upsert_sessions(draft: Draft, batch: DataFrame) -> None:
        buckets = materialize(bucket_ratings(batch, pause))
        updates = compute_session_updates(
            buckets, read_nearby_sessions(draft, buckets, pause), pause
        )
        draft.upsert(SESSIONS, updates, key=["first_sent", "movie_id"])

    return start_batches(ratings, store, upsert_sessions, interval)


def read_bursts(snapshot: Snapshot, min_ratings: int = MIN_BURST_RATINGS) -> DataFrame:
    """Return open and closed sessions of at least ``min_ratings`` ratings, with their mean."""
    bursts = snapshot.read(SESSIONS, SESSIONS_SCHEMA).filter(
        col("rating_count") >= min_ratings
    )
    mean = col("rating_sum") / col("rating_count")
    return bursts.withColumn("mean_rating", mean).drop("rating_sum")


def stream_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating events and return the bursts of ten or more ratings."""
    events = read_table(spark, data_dir, "rating_events")
    ratings = events.select("movie_id", "rating", "sent_at", "dumped_at")
    return read_bursts(replay_events(ratings, start_burst_detector))


def _merge_sessions(intervals: DataFrame, max_gap_micros: int) -> DataFrame:
    window = Window.partitionBy("movie_id").orderBy("first_sent", "is_new")
    previous_max_end = F.max("last_sent").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = isnull("reached") | (
        micros_between("reached", "first_sent") > max_gap_micros
    )
    session_start = F.max(when(is_session_start, col("first_sent"))).over(window)
    needs_tombstone = ~col("is_new") & (col("first_sent") != col("start"))
    is_live = col("key") == col("start")
    return (
        intervals.withColumn("reached", previous_max_end)
        .withColumn("start", session_start)
        .withColumn(
            "key", explode(array("start", when(needs_tombstone, col("first_sent"))))
        )
        .filter(isnotnull("key"))
        .groupBy("movie_id", "key")
        .agg(
            F.max("last_sent").alias("last_sent"),
            F.sum(when(is_live, col("rating_count")).otherwise(0)).alias(
                "rating_count"
            ),
            F.sum(when(is_live, col("rating_sum"))).alias("rating_sum"),
            bool_or(col("is_new") | ~is_live).alias("changed"),
        )
        .filter("changed")
        .drop("changed")
        .withColumnRenamed("key", "first_sent")
    )
