"""Forecast each movie's rating count for the next day.

The previous day's count is a good predictor for high-volume movies, but mostly noise for low-volume
ones. Several models are therefore validated on the last training days, and each popularity bucket
uses the one with the lowest absolute error.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    least,
    lit,
    log2,
    shiftright,
    sort_array,
    when,
)

from reeltally.functions.clock import DAY
from reeltally.functions.literals import array_literal
from reeltally.functions.ratings import is_usable
from reeltally.sources.tables import read_table
from reeltally.storage.scratch import materialize

# Candidate models: exponentially weighted moving averages of all earlier days with these daily
# decay factors (0 repeats the previous day), and the median of the last week.
DECAY_FACTORS = (0.0, 0.4, 0.7, 0.9)
MEDIAN_DAYS = 7

VALIDATION_DAYS = 3

# A movie's popularity bucket is log2(smoothed daily count + 1) / 2, rounded down.
POPULARITY_BUCKETS = 33


def daily_counts(events: DataFrame) -> DataFrame:
    """Count the usable ``ratings`` per movie and ``day``, the day number of ``dumped_at``."""
    grouped = events.filter(is_usable()).groupBy(
        "movie_id", DAY.number("dumped_at").alias("day")
    )
    return grouped.agg(count("*").alias("ratings"))


def forecast_day(counts: DataFrame, target_day: int) -> DataFrame:
    """Return each known movie's ``previous_count`` and ``forecast``, using only earlier days."""
    history = counts.filter(col("day") < target_day)
    first_day = history.agg(coalesce(F.min("day"), lit(target_day - 1))).first()[0]

    validation_days = range(
        max(target_day - VALIDATION_DAYS, first_day + 1), target_day
    )
    errors = [
        F.sum(F.abs(col("options")[n] - col("actual")))
        for n in range(len(DECAY_FACTORS) + 1)
    ]
    bucket_errors = (
        _candidate_forecasts(history, first_day, validation_days)
        .groupBy("popularity")
        .agg(*errors)
    )
    best_models = [0] * POPULARITY_BUCKETS
    for bucket, *model_errors in bucket_errors.collect():
        rounded_errors = [round(error, 3) for error in model_errors]
        best_models[bucket] = rounded_errors.index(min(rounded_errors))

    model_index = get(array_literal(best_models, "int"), col("popularity"))
    return _candidate_forecasts(
        history, first_day, range(target_day, target_day + 1)
    ).select(
        "movie_id", "previous_count", get("options", model_index).alias("forecast")
    )


def backtest_volume_forecast(events: DataFrame) -> DataFrame:
    """Forecast the last day of the events from the earlier days, and add its ``actual_count``."""
    counts = materialize(daily_counts(events))
    last_day = counts.agg(F.max("day")).first()[0] or 0
    return (
        forecast_day(counts, last_day)
        .join(counts.filter(col("day") == last_day), "movie_id", "left")
        .withColumn("actual_count", coalesce("ratings", lit(0)))
        .select("movie_id", "previous_count", "actual_count", "forecast")
    )


def forecast_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each movie's next-day rating count, backtested on the last day."""
    return backtest_volume_forecast(read_table(spark, data_dir, "rating_events"))


def _candidate_forecasts(
    history: DataFrame, first_day: int, target_days: range
) -> DataFrame:
    """Return each model's forecast and the ``actual`` count per target day and known movie."""
    lag = col("target") - col("day")
    history_days = col("target") - first_day

    def count_at_lag(lag_days: int) -> Column:
        return F.sum(when(lag == lag_days, col("ratings")).otherwise(0))

    def ewma(decay: float) -> Column:
        weighted_sum = F.sum(when(lag > 0, col("ratings") * F.pow(lit(decay), lag - 1)))
        return F.round(
            weighted_sum * (1 - decay) / (1 - F.pow(lit(decay), history_days)), 6
        )

    recent_counts = array(
        *[count_at_lag(lag_days) for lag_days in range(1, MEDIAN_DAYS + 1)]
    )
    window_size = least(history_days, lit(MEDIAN_DAYS)).cast("int")
    median = get(
        sort_array(F.slice(recent_counts, 1, window_size)),
        shiftright(window_size - 1, 1),
    )
    return (
        history.withColumn("target", explode(array_literal(target_days, "bigint")))
        .groupBy("movie_id", "target")
        .agg(
            array(*map(ewma, DECAY_FACTORS), median).alias("options"),
            (log2(ewma(DECAY_FACTORS[-1]) + 1) / 2).cast("int").alias("popularity"),
            count_at_lag(1).alias("previous_count"),
            count_at_lag(0).alias("actual"),
        )
        .filter(isnotnull("popularity"))
    )
