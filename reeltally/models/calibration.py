"""Isotonic calibration from the average shown to a sender to the expected rating."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from reeltally.functions.exact import cents_to_decimal
from reeltally.functions.ratings import is_valid_rating, rating_cents
from reeltally.sources.tables import read_table
from reeltally.storage.scratch import materialize


def calibration_curve(events: DataFrame) -> DataFrame:
    """Return the mean rating and its least-squares isotonic fit per two-decimal ``shown_rating``.

    Fitting the group means (at most 501), weighted by count, is equivalent to fitting all rows.
    """
    level_means = materialize(
        events.filter(is_valid_rating() & is_valid_rating("old_rating"))
        .groupBy(rating_cents("old_rating").cast("double").alias("shown_cents"))
        .agg(count("*").alias("rating_count"), avg("rating").alias("mean_rating"))
    )
    isotonic = IsotonicRegression(
        featuresCol="shown_cents",
        labelCol="mean_rating",
        weightCol="rating_count",
        predictionCol="expected_rating",
    )
    shown_rating = cents_to_decimal(col("shown_cents")).alias("shown_rating")
    fitted = isotonic.fit(level_means).transform(level_means)
    return fitted.select(shown_rating, "rating_count", "mean_rating", "expected_rating")


def calibrate_old_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected rating for each average shown to senders."""
    return calibration_curve(read_table(spark, data_dir, "rating_events"))
