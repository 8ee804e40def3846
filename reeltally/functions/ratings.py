"""Column expressions for validating ratings and converting them to cents or stars."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnan, least, lit, rint, when

from reeltally.functions.exact import decimal_to_cents
from reeltally.rules import MAX_RATING, MIN_RATING


def is_valid_rating(column: str = "rating") -> Column:
    """Check whether a rating is within the valid range. Return false for null and NaN."""
    return col(column).isNotNull() & col(column).between(MIN_RATING, MAX_RATING)


def is_usable() -> Column:
    """Check whether a row has a movie id and a valid rating."""
    return col("movie_id").isNotNull() & is_valid_rating()


def is_usable_with_timestamp() -> Column:
    """Check whether a row has a movie id, a valid rating and a ``sent_at`` timestamp."""
    return is_usable() & col("sent_at").isNotNull()


def rating_cents(column: str = "rating") -> Column:
    """Convert a rating to cents, rounding its decimal value half up. Return null if invalid.

    The double nearest to 2.675 is slightly below it, so values near a rounding tie are cast to
    decimal first. All others take the much faster floating-point path.
    """
    scaled = col(column) * 100
    rounded = rint(scaled)
    cents = when(F.abs(scaled - rounded) < 0.49, rounded.cast("long")).otherwise(
        decimal_to_cents(col(column).cast("decimal(3,2)"))
    )
    return when(is_valid_rating(column), cents)


def star(column: str = "rating") -> Column:
    """Round a valid rating up to an integer number of stars."""
    return ceil(column).cast("int")


def score_to_stars(column: str) -> Column:
    """Clamp a raw score to the rating range and round it up. Return null for null and NaN."""
    score = col(column)
    clamped = greatest(least(score, lit(MAX_RATING)), lit(MIN_RATING))
    return when(score.isNotNull() & ~isnan(score), ceil(clamped).cast("double"))
