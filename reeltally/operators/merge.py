"""Merge rating totals into the stored running averages, or retract them.

Alongside the two-decimal average, the state stores the rounding remainder in ``spare_cents``, so the
underlying ratings sum to exactly ``avg_rating * cnt`` plus that remainder. No precision is lost, so
the final averages don't depend on how the ratings are batched or ordered.

A merge adjusts the average by the batch's total deviation from it, divided by the new count. This
equals the count-weighted mean but never multiplies by the stored count, avoiding 64-bit overflow.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from reeltally.functions.exact import (
    cents_to_decimal,
    decimal_to_cents,
    divide_half_up,
    scaled_deviation,
    wide,
)
from reeltally.functions.ratings import is_valid_rating
from reeltally.operators.aggregate import (
    MOVIE_KEY,
    TOTAL_COLUMNS,
    usual_title,
    with_mean_cents,
)
from reeltally.operators.joins import lookup_join
from reeltally.rules import MAX_RATING, MIN_RATING
from reeltally.schemas import AVERAGES_SCHEMA

STATE_COLUMNS = [*AVERAGES_SCHEMA.names, "spare_cents"]


def stored_weight() -> Column:
    """Return the stored average's rating count, or 0 if that count is null or negative."""
    return greatest("cnt", lit(0))


def with_rounding_remainder(averages: DataFrame) -> DataFrame:
    """Default ``spare_cents`` to 0, treating externally supplied averages as exact."""
    if "spare_cents" in averages.columns:
        return averages.fillna(0, ["spare_cents"])
    return averages.withColumn("spare_cents", lit(0).cast("long"))


def add_ratings(movies: DataFrame, count: Column, cents_sum: Column) -> DataFrame:
    """Update each stored row with ``count`` additional ratings that total ``cents_sum``.

    Rows whose ``count`` is null or zero are unchanged. A null average with a positive stored count
    stays null.
    """
    return _apply_updated_stats(
        _with_updated_stats(movies, count, cents_sum), count > 0
    )


def merge_totals(averages: DataFrame, totals: DataFrame) -> DataFrame:
    """Merge a batch's totals by movie id and title, and return all stored movies."""
    movies = averages.join(totals, MOVIE_KEY, "left")
    return add_ratings(movies, col("rating_count"), col("cents_sum")).select(
        STATE_COLUMNS
    )


def merge_changed_movies(averages: DataFrame, totals: DataFrame) -> DataFrame:
    """Merge like ``merge_totals``, but return only the rows that the batch changes."""
    movies = averages.join(totals, MOVIE_KEY)
    return add_ratings(movies, col("rating_count"), col("cents_sum")).select(
        STATE_COLUMNS
    )


def upsert_totals(averages: DataFrame, totals: DataFrame) -> DataFrame:
    """Upsert totals by movie id alone, and report each row's ``outcome``.

    An inserted movie gets the most frequent title of valid length among its ratings.
    """
    totals_by_id = totals.groupBy("movie_id").agg(
        F.sum("rating_count").alias("rating_count"),
        F.sum("cents_sum").alias("cents_sum"),
        usual_title().alias("usual_title"),
    )
    is_new = col("stored").isNull()
    title = when(is_new, col("usual_title")).otherwise(col("title"))
    outcome = (
        when(is_new, "inserted")
        .when(col("rating_count") > 0, "updated")
        .otherwise("kept")
    )
    movies = (
        averages.withColumn("stored", lit(True))
        .join(totals_by_id, "movie_id", "full")
        .withColumns({"title": title, "outcome": outcome})
    )
    merged = add_ratings(movies, col("rating_count"), col("cents_sum"))
    return merged.select(*STATE_COLUMNS, "outcome")


def retract_totals(averages: DataFrame, totals: DataFrame) -> DataFrame:
    """Subtract the given totals from the averages, and return all stored movies.

    ``retracted`` is the movie's rating count in ``totals``, or null if absent. ``refused`` flags
    movies left unchanged because the retraction would leave no ratings or an invalid average.
    """
    count = col("rating_count")
    can_retract = (
        col("_new_cents").between(100 * MIN_RATING, 100 * MAX_RATING).eqNullSafe(True)
    )
    movies = (
        _with_updated_stats(
            averages.join(totals, MOVIE_KEY, "left"), -count, -col("cents_sum")
        )
        .withColumn("refused", count.isNotNull() & ~can_retract)
        .withColumn("retracted", count)
    )
    return _apply_updated_stats(movies, can_retract).select(
        *STATE_COLUMNS, "retracted", "refused"
    )


def legacy_merge_average(
    average: Column, weight: Column, batch_mean: Column, count: Column
) -> Column:
    """Return the legacy system's merged average in cents, given a pre-rounded ``batch_mean``."""
    return divide_half_up((batch_mean - average) * count, weight + count, plus=average)


def merge_totals_legacy(averages: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the rated movies merged with the legacy logic, which never increments ``cnt``."""
    count = col("rating_count")
    batch_mean = col("mean_cents")
    weight = when(col("cnt") >= 0, col("cnt"))
    merged = legacy_merge_average(
        decimal_to_cents(col("avg_rating")), weight, batch_mean, count
    )
    return averages.join(with_mean_cents(totals), MOVIE_KEY).select(
        "movie_id",
        "rating_count",
        cents_to_decimal(batch_mean).alias("mean_rating"),
        (weight + count).alias("new_count"),
        cents_to_decimal(merged).alias("avg_rating"),
        "cnt",
    )


def merge_totals_with_spread(averages: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each rated movie's merged count, and unrounded mean and sample standard deviation.

    Adds the two groups' sums of squared deviations, plus a term for the difference between their
    means (Chan, Golub and LeVeque, 1979), so the historical ratings aren't needed.
    """
    count, cents_sum, sum_squares = map(col, TOTAL_COLUMNS)
    weight = stored_weight()
    new_count = weight + count
    old_mean = when(weight > 0, col("avg_rating").cast("double")).otherwise(0.0)
    old_std = when(weight > 1, col("rating_std").cast("double")).otherwise(0.0)
    batch_mean = cents_sum / count / 100
    squared_deviations = (
        (weight - 1) * old_std**2
        + scaled_deviation(wide(count), wide(cents_sum), wide(sum_squares)).cast(
            "double"
        )
        / count
        / 100**2
        + (old_mean - batch_mean) ** 2 * weight * count / new_count
    )
    return averages.join(totals, MOVIE_KEY).select(
        "movie_id",
        new_count.alias("cnt"),
        ((old_mean * weight + cents_sum / 100) / new_count).alias("mean_rating"),
        sqrt(try_divide(squared_deviations, new_count - 1)).alias("rating_std"),
    )


def filter_referenced_movies(averages: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the stored movies whose id occurs in ``ratings``."""
    return averages.join(ratings.select("movie_id").distinct(), "movie_id", "left_semi")


def invalid_rating_reason() -> Column:
    """Return the reason a rating fails validation, or null if it is valid."""
    return when(~is_valid_rating(), "bad_rating").when(
        col("movie_id").isNull(), "no_movie_id"
    )


def with_mismatch_reason(ratings: DataFrame, averages: DataFrame) -> DataFrame:
    """Add the ``stored_title`` for each rating's movie id, and the ``mismatch`` reason, if any.

    The reason is ``unknown_movie`` if the id isn't stored, or ``title_mismatch``.
    """
    catalogue = averages.select(
        "movie_id", col("title").alias("stored_title"), lit(True).alias("_stored")
    )
    title_matches = (col("title") == col("stored_title")).eqNullSafe(True)
    mismatch = when(isnull("_stored"), "unknown_movie").when(
        ~title_matches, "title_mismatch"
    )
    joined = lookup_join(ratings, catalogue, ["movie_id"], "left")
    return joined.select(*ratings.columns, "stored_title", mismatch.alias("mismatch"))


def find_unmergeable_ratings(ratings: DataFrame, averages: DataFrame) -> DataFrame:
    """Return the ratings that a merge rejects, each with its ``reason`` and ``stored_title``."""
    reason = coalesce(invalid_rating_reason(), "mismatch").alias("reason")
    classified = with_mismatch_reason(ratings, averages).select(
        *ratings.columns, reason, "stored_title"
    )
    return classified.filter(isnotnull("reason"))


def _with_updated_stats(
    movies: DataFrame, count: Column, cents_sum: Column
) -> DataFrame:
    """Compute each row's new count and average. The average is null if no ratings would remain."""
    has_ratings = col("cnt") > 0
    stored_cents = when(has_ratings, decimal_to_cents(col("avg_rating"))).otherwise(0)
    remainder = when(has_ratings, col("spare_cents")).otherwise(0)
    old_cents, excess, new_count = map(col, ("_old_cents", "_excess", "_new_count"))
    return (
        with_rounding_remainder(movies)
        .withColumns(
            {"_old_cents": stored_cents, "_new_count": stored_weight() + count}
        )
        .withColumn("_excess", remainder + cents_sum - old_cents * count)
        .withColumn("_new_cents", divide_half_up(excess, new_count, plus=old_cents))
    )


def _apply_updated_stats(movies: DataFrame, condition: Column) -> DataFrame:
    """Apply the result of ``_with_updated_stats`` to the rows that satisfy ``condition``."""
    temp_columns = ("_old_cents", "_new_cents", "_excess", "_new_count")
    old_cents, new_cents, excess, new_count = map(col, temp_columns)
    updates = {
        "avg_rating": cents_to_decimal(new_cents),
        "cnt": new_count,
        "spare_cents": excess - (new_cents - old_cents) * new_count,
    }
    return movies.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    ).drop(*temp_columns)
