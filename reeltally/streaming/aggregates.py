"""Streaming rating aggregations. There is no watermark, so late ratings always update their group.

Spark pre-aggregates ratings map-side and keeps one state row per group. Only the groups updated by
a micro-batch are written to the result tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, when
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.clock import CYCLE
from reeltally.functions.ratings import is_usable_with_timestamp
from reeltally.operators.aggregate import MOVIE_KEY, aggregate_by_movie
from reeltally.operators.joins import bloom_filter_by_keys
from reeltally.operators.merge import add_ratings
from reeltally.sources.tables import read_table, read_tables
from reeltally.storage.snapshots import Draft, SnapshotStore
from reeltally.streaming.replay import replay_events
from reeltally.streaming.runner import start_updates

RUNNING_AVERAGES = "running_averages"
WINDOW_STATS = "window_stats"


def start_running_averages(
    ratings: DataFrame,
    store: SnapshotStore,
    averages: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each rated movie's current average into the ``running_averages`` table.

    ``averages`` is the baseline from before the stream's first rating. The state holds exact
    totals since then, so rounding errors do not accumulate across batches.
    """

    def upsert_averages(draft: Draft, totals_df: DataFrame) -> None:
        rating_count = col("rating_count")
        merged_df = add_ratings(
            averages.join(totals_df, MOVIE_KEY), rating_count, col("cents_sum")
        )
        updates_df = merged_df.select(
            "movie_id", "avg_rating", "cnt", rating_count.alias("new_ratings")
        )
        draft.upsert(RUNNING_AVERAGES, updates_df, key=["movie_id"])

    # Filter out unknown IDs and mistyped titles, which would otherwise stay in state indefinitely.
    filtered_df = bloom_filter_by_keys(ratings, averages.select(MOVIE_KEY))
    return start_updates(
        aggregate_by_movie(filtered_df), store, upsert_averages, interval
    )


def start_window_stats(
    ratings: DataFrame, store: SnapshotStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert count, mean and stddev per movie and half-hour event window into ``window_stats``."""
    has_zero_variance = (count("*") > 1) & (F.min("rating") == F.max("rating"))
    stats_df = (
        ratings.filter(is_usable_with_timestamp())
        .groupBy(CYCLE.floor("sent_at").alias("window_start"), "movie_id")
        .agg(
            count("*").alias("rating_count"),
            avg("rating").alias("mean_rating"),
            when(has_zero_variance, 0.0)
            .otherwise(stddev_samp("rating"))
            .alias("std_rating"),
        )
    )

    def upsert_stats(draft: Draft, updates_df: DataFrame) -> None:
        draft.upsert(WINDOW_STATS, updates_df, key=["window_start", "movie_id"])

    return start_updates(stats_df, store, upsert_stats, interval)


def stream_running_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating events, and return each rated movie's last published average."""
    averages_df, events_df = read_tables(
        spark, data_dir, "avg_ratings", "rating_events"
    )
    final_snapshot = replay_events(
        events_df.select(*MOVIE_KEY, "rating", "dumped_at"),
        lambda ratings, store: start_running_averages(ratings, store, averages_df),
    )
    return final_snapshot.read(RUNNING_AVERAGES)


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating events, and return statistics per movie and half-hour window."""
    events_df = read_table(spark, data_dir, "rating_events")
    ratings_df = events_df.select("movie_id", "rating", "sent_at", "dumped_at")
    return replay_events(ratings_df, start_window_stats).read(WINDOW_STATS)
