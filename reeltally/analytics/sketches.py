"""Approximate analytics using bounded-size sketches, for when exact results are not required."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    size,
    xxhash64,
)

from reeltally.functions.clock import (
    DAY,
    MICROS,
    day_number_to_date,
    micros_between,
    utc_day,
)
from reeltally.functions.literals import array_literal
from reeltally.functions.ratings import is_usable
from reeltally.sources.tables import read_table
from reeltally.storage.scratch import materialize, resolve_output_path, write_table

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% and use at most 16 kB.
REACH_PRECISION = 14

# Tracking this many ids keeps a frequent-items sketch's error below 0.04% of its input rows.
TRACKED_MOVIES = 8000
SKETCH_SHARDS = 64

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

DELAY_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}
POPULARITY_STEPS = 100


def build_daily_movie_sketches(events: DataFrame) -> DataFrame:
    """Return the valid rating count and a HyperLogLog sketch of movie ids per ``day`` number."""
    return (
        events.filter(is_usable())
        .groupBy(DAY.number("dumped_at").alias("day"))
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_agg("movie_id", REACH_PRECISION).alias("movies"),
        )
    )


def estimate_distinct_movies(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling three-day and cumulative distinct movie counts from daily sketches.

    Unpartitioned windows are safe here because there is only one small row per calendar day.
    """
    by_day = Window.orderBy("day")
    offsets = {
        "movies_day": 0,
        "movies_3_days": -2,
        "movies_to_date": Window.unboundedPreceding,
    }
    estimates = {
        name: hll_sketch_estimate(
            hll_union_agg("movies").over(by_day.rangeBetween(start, 0))
        )
        for name, start in offsets.items()
    }
    dump_day = day_number_to_date(col("day")).alias("dump_day")
    return sketches.withColumns(estimates).select(dump_day, "rating_count", *estimates)


def estimate_most_rated(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Estimate counts for movies with approximately ``min_share`` or more of all valid ratings.

    Ids are hash-partitioned across a fixed number of frequent-items sketches. Each movie belongs to
    exactly one shard, so the sketches are finalized in parallel without merging across shards.
    """
    top_k = f"approx_top_k(movie_id, {min(int(1 / min_share) + 1, TRACKED_MOVIES)}, {TRACKED_MOVIES})"
    shards = materialize(
        events.filter(is_usable())
        .groupBy(pmod(xxhash64("movie_id"), lit(SKETCH_SHARDS)).alias("shard"))
        .agg(count("*").alias("rows"), expr(top_k).alias("top"))
    )
    total_count = shards.agg(F.sum("rows")).first()[0] or 0
    return (
        shards.select(inline("top").alias("movie_id", "estimated_count"))
        .filter(col("estimated_count") >= min_share * total_count)
        .withColumn("total_count", lit(total_count).cast("long"))
    )


def estimate_delay_quantiles(events: DataFrame) -> DataFrame:
    """Return the daily exact maximum and approximate quantiles of send-to-dump delay in seconds."""
    delay = micros_between("sent_at", "dumped_at") / MICROS
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(isnotnull("sent_at"))
        .groupBy(utc_day("dumped_at").alias("dump_day"))
        .agg(
            count("*").alias("row_count"),
            F.max(delay).alias("max_delay"),
            *[
                quantiles[position].alias(name)
                for position, name in enumerate(DELAY_QUANTILES)
            ],
        )
    )


def estimate_popularity_percentiles(averages: DataFrame) -> DataFrame:
    """Estimate the fraction of movies with fewer ratings than each movie, to within 0.006.

    The rating count distribution is approximated by the midpoint of each percentile bucket.
    """
    movies = averages.filter(col("cnt") >= 0).select("movie_id", "cnt")
    midpoints = [(step + 0.5) / POPULARITY_STEPS for step in range(POPULARITY_STEPS)]
    quantiles = percentile_approx("cnt", midpoints, QUANTILE_ACCURACY)
    quantiles = array_literal(movies.agg(quantiles).first()[0] or [], "bigint")
    num_below = size(F.filter(quantiles, lambda quantile: quantile < col("cnt")))
    return movies.withColumn("share_below", num_below / POPULARITY_STEPS)


def approx_movie_reach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate the number of distinct movies rated."""
    sketches = build_daily_movie_sketches(read_table(spark, data_dir, "rating_events"))
    return estimate_distinct_movies(
        write_table(sketches, resolve_output_path(spark, out, "reach"))
    )


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all movies with at least 0.2% of the ratings, and none with less than 0.1%."""
    return estimate_most_rated(read_table(spark, data_dir, "rating_events"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the ingestion delay from sender to dump file."""
    return estimate_delay_quantiles(read_table(spark, data_dir, "rating_events"))


def approx_popularity_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's percentile rank by rating count, to evaluate the ranking threshold."""
    return estimate_popularity_percentiles(read_table(spark, data_dir, "avg_ratings"))
