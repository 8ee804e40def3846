"""Aggregate ratings into compact, additive totals.

Every merge starts with this aggregation. Totals are combined map-side, so even a movie with a third
of all ratings shuffles only one row per task, and contributes a single row to downstream joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, lit, min_by, struct, when

from reeltally.functions.exact import divide_half_up, sample_std_half_up
from reeltally.functions.ratings import is_usable, rating_cents, star
from reeltally.rules import STARS, MAX_TITLE_LENGTH

# Join key: a rating must match a stored movie's id and title exactly.
MOVIE_KEY = ["movie_id", "title"]

TOTAL_COLUMNS = ["rating_count", "cents_sum", "cents_squares"]

STAR_COLUMNS = [f"stars_{number}" for number in STARS]


def aggregate_ratings(
    ratings: DataFrame, *keys: Column | str, copies: str | None = None
) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` per group. Groups with no valid ratings get count 0 and null sums.

    If a row represents several identical ratings, ``copies`` names the column holding their count.
    """
    cents = col("_cents")
    weight = col(copies) if copies else lit(1)
    return (
        ratings.withColumn("_cents", rating_cents())
        .groupBy(*keys)
        .agg(
            F.sum(when(cents.isNotNull(), weight).otherwise(0)).alias("rating_count"),
            F.sum(cents * weight).alias("cents_sum"),
            F.sum(cents * cents * weight).alias("cents_squares"),
        )
    )


def aggregate_by_movie(
    ratings: DataFrame, *extra_keys: Column | str, copies: str | None = None
) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` for each movie id and title that has a valid rating."""
    return aggregate_ratings(
        ratings.filter(is_usable()), *MOVIE_KEY, *extra_keys, copies=copies
    )


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum ``TOTAL_COLUMNS`` by coarser grouping keys."""
    return totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    )


def usual_title() -> Column:
    """Return an aggregate over totals that selects the most-rated title of valid length."""
    has_valid_length = length("title").between(1, MAX_TITLE_LENGTH)
    return F.min(
        when(has_valid_length, struct((-col("rating_count")).alias("rarity"), "title"))
    )["title"]


def with_mean_cents(totals: DataFrame) -> DataFrame:
    """Add ``mean_cents``, the mean rating to the nearest cent."""
    mean = divide_half_up(col("cents_sum"), col("rating_count"))
    return totals.withColumn("mean_cents", mean)


def with_rounded_stats(totals: DataFrame) -> DataFrame:
    """Add ``mean_rating`` and ``std_rating``, exact and rounded half up to two decimals."""
    count, total, sum_squares = map(col, TOTAL_COLUMNS)
    return totals.withColumns(
        {
            "mean_rating": divide_half_up(total, count) / 100,
            "std_rating": sample_std_half_up(count, total, sum_squares) / 100,
        }
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Count the occurrences (``times``) of each valid rating per movie id."""
    usable = ratings.filter(is_usable())
    return usable.groupBy("movie_id", "rating").agg(F.count("*").alias("times"))


def star_counts(ratings: DataFrame) -> DataFrame:
    """Count valid ratings per movie id, in total (``rating_count``) and in ``STAR_COLUMNS``."""
    per_star = [
        count_if(star() == n).alias(name) for n, name in zip(STARS, STAR_COLUMNS)
    ]
    usable = ratings.filter(is_usable())
    return usable.groupBy("movie_id").agg(F.count("*").alias("rating_count"), *per_star)


def first_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the row with the earliest ``dumped_at``.

    Duplicates within one dump are identical, so each column can be aggregated independently. That
    lets Spark prune unused columns and combine large numbers of redeliveries before the shuffle.
    """
    earliest = [
        min_by(c, "dumped_at").alias(c) for c in events.columns if c != "event_id"
    ]
    return events.groupBy("event_id").agg(*earliest)
