"""Per-movie statistics on incoming ratings. Ratings are matched by movie id only."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from reeltally.functions.clock import DAY, HOUR, MICROS, Period, micros_between
from reeltally.functions.exact import decimal_to_cents
from reeltally.functions.ratings import (
    is_usable,
    is_usable_with_timestamp,
    rating_cents,
    star,
)
from reeltally.operators.aggregate import STAR_COLUMNS, rating_histogram
from reeltally.operators.ordered import with_preceding_aggregate
from reeltally.rules import MIN_RATING, STARS
from reeltally.sources.tables import read_table, read_tables


def compute_rating_distribution(events: DataFrame) -> DataFrame:
    """Compute each movie's star histogram, modal star and exact, uninterpolated quartiles."""
    sentinel_rating = lit(MIN_RATING - 1.0)
    running_totals = _sweep_running_totals(
        rating_histogram(events),
        [
            {"at": sentinel_rating, "total": col("times")},
            {"at": col("rating"), "passed": col("times")},
        ],
    ).filter(col("at") > sentinel_rating)
    frequency = col("passed_change")

    def compute_quartile(quartile_number: int) -> Column:
        reaches_quartile = (col("passed") + frequency) * 4 >= col(
            "total"
        ) * quartile_number
        return F.min(when(reaches_quartile, col("at")))

    star_counts = [
        F.sum(when(star("at") == star_value, frequency).otherwise(0))
        for star_value in STARS
    ]
    modal_star = (
        array_position(array(*star_counts), greatest(*star_counts)) - 1 + MIN_RATING
    )
    return running_totals.groupBy("movie_id").agg(
        F.sum(frequency).alias("rating_count"),
        *[count.alias(name) for count, name in zip(star_counts, STAR_COLUMNS)],
        modal_star.cast("int").alias("top_star"),
        compute_quartile(1).alias("q1_rating"),
        compute_quartile(2).alias("median_rating"),
        compute_quartile(3).alias("q3_rating"),
    )


def compute_huber_means(events: DataFrame, delta: float = 1.0) -> DataFrame:
    """Compute each movie's Huber mean, at which residuals clipped to +/- ``delta`` sum to zero.

    The sum is decreasing and piecewise linear, with breakpoints at each rating +/- ``delta``. One
    sweep over the breakpoints finds the segment that crosses zero and solves it in closed form.
    If the sum is zero over an entire segment, its midpoint is used.
    """
    rating = col("rating")
    frequency = col("times")
    histogram = rating_histogram(events)
    # ``near`` counts ratings within delta; ``balance`` counts outliers above minus outliers below.
    running_totals = _sweep_running_totals(
        histogram,
        [
            {"at": lit(MIN_RATING - 2 * delta), "balance": frequency},
            {
                "at": rating - delta,
                "balance": -frequency,
                "near": frequency,
                "near_sum": rating * frequency,
            },
            {
                "at": rating + delta,
                "balance": -frequency,
                "near": -frequency,
                "near_sum": -rating * frequency,
            },
        ],
    )
    position = col("at")
    inlier_count = col("near")
    outlier_balance = col("balance")
    root = try_divide(col("near_sum") + outlier_balance * delta, inlier_count)
    is_zero_before = (inlier_count == 0) & (outlier_balance == 0)
    is_zero_after = (inlier_count + col("near_change") == 0) & (
        outlier_balance + col("balance_change") == 0
    )
    solutions = running_totals.groupBy("movie_id").agg(
        coalesce(
            avg(when(is_zero_before | is_zero_after, position)),
            min_by(root, when(root <= position + 1e-12, position)),
        ).alias("solution")
    )
    summary = histogram.groupBy("movie_id").agg(
        F.sum(frequency).alias("rating_count"),
        (F.sum(rating * frequency) / F.sum(frequency)).alias("mean_rating"),
        F.min(rating).alias("lowest"),
        F.max(rating).alias("highest"),
    )
    clamped_mean = least(greatest("solution", "lowest"), "highest")
    return summary.join(solutions, "movie_id").select(
        "movie_id", "rating_count", "mean_rating", clamped_mean.alias("robust_mean")
    )


def compute_trailing_averages(events: DataFrame, hours: int = 24) -> DataFrame:
    """Compute each movie's rolling count and mean over ``hours``, for each hour it was rated."""
    trailing_window = (
        Window.partitionBy("movie_id").orderBy("hour").rangeBetween(1 - hours, 0)
    )
    trailing_count = F.sum("hour_count").over(trailing_window)
    return (
        events.filter(is_usable_with_timestamp())
        .groupBy("movie_id", HOUR.number("sent_at").alias("hour"))
        .agg(F.count("*").alias("hour_count"), F.sum("rating").alias("hour_sum"))
        .select(
            "movie_id",
            HOUR.start(col("hour")).alias("hour_start"),
            "hour_count",
            trailing_count.alias("day_count"),
            (F.sum("hour_sum").over(trailing_window) / trailing_count).alias(
                "day_mean"
            ),
        )
    )


def compute_decayed_means(events: DataFrame, half_life: Period = DAY) -> DataFrame:
    """Compute each movie's exponentially weighted mean, with age measured from its latest rating.

    Weights halve every ``half_life``. Ratings are first weighted relative to the start of their own
    period, which needs no per-movie lookup and cannot overflow. Only the per-period sums are then
    rescaled, which avoids a join on individual ratings.
    """

    def compute_weight(reference_time: Column | str, timestamp: Column | str) -> Column:
        return F.pow(
            2.0,
            micros_between(reference_time, timestamp) / (half_life.seconds * MICROS),
        )

    weight = compute_weight(half_life.floor("sent_at"), "sent_at")
    decay_factor = compute_weight("last_sent", "period_start")
    weight_sum = F.sum(col("weights") * decay_factor)
    return (
        events.filter(is_usable_with_timestamp())
        .groupBy("movie_id", half_life.floor("sent_at").alias("period_start"))
        .agg(
            F.count("*").alias("rating_count"),
            F.max("sent_at").alias("last_sent"),
            F.sum(weight).alias("weights"),
            F.sum(weight * col("rating")).alias("weighted"),
        )
        .withColumn(
            "last_sent", F.max("last_sent").over(Window.partitionBy("movie_id"))
        )
        .groupBy("movie_id")
        .agg(
            F.sum("rating_count").alias("rating_count"),
            F.max("last_sent").alias("last_sent"),
            # The latest rating has weight 1, but floating-point error can leave the sum just below.
            greatest(weight_sum, lit(1.0)).alias("weight_sum"),
            (F.sum(col("weighted") * decay_factor) / weight_sum).alias("decayed_mean"),
        )
    )


def detect_rating_shifts(
    averages: DataFrame, events: DataFrame, min_ratings: int = 30, z_threshold: int = 3
) -> DataFrame:
    """Find movies whose new mean is over ``z_threshold`` standard errors from the stored average.

    The test compares squared values in cents, so a score of exactly ``z_threshold`` is not flagged.
    """
    batch_stats = (
        events.filter(is_usable())
        .withColumn("cents", rating_cents())
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.sum("cents").alias("cents_sum"),
            F.sum((col("rating") - col("cents") / 100) * 100).alias("cent_fractions"),
        )
    )
    count = col("rating_count")
    stddev = decimal_to_cents(col("rating_std")).cast("double")
    expected_sum = decimal_to_cents(col("avg_rating")) * count
    deviation = col("cents_sum") - expected_sum + col("cent_fractions")
    return (
        averages.filter(col("rating_std") > 0)
        .join(batch_stats.filter(count >= min_ratings), "movie_id")
        .filter(deviation * deviation > stddev * stddev * count * z_threshold**2)
        .select(
            "movie_id",
            "avg_rating",
            "rating_count",
            ((col("cents_sum") + col("cent_fractions")) / (count * 100)).alias(
                "batch_mean"
            ),
            (deviation / (stddev * sqrt(count))).alias("z_score"),
            when(deviation > 0, "up").otherwise("down").alias("direction"),
        )
    )


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's star histogram, modal star and quartiles."""
    return compute_rating_distribution(read_table(spark, data_dir, "rating_events"))


def robust_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's Huber mean, which limits the influence of outliers."""
    return compute_huber_means(read_table(spark, data_dir, "rating_events"))


def trailing_day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and mean over the trailing 24 hours."""
    return compute_trailing_averages(read_table(spark, data_dir, "rating_events"))


def decayed_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's exponentially weighted mean rating, with a half-life of one day."""
    return compute_decayed_means(read_table(spark, data_dir, "rating_events"))


def rating_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag movies whose new ratings differ significantly from the stored average, by z-test."""
    return detect_rating_shifts(
        *read_tables(spark, data_dir, "avg_ratings", "rating_events")
    )


def _sweep_running_totals(
    histogram: DataFrame, changes: list[dict[str, Column]]
) -> DataFrame:
    """Compute per-movie running totals with a sweep line over ascending rating values.

    Each histogram row emits all ``changes``: a position ``at``, and increments to named totals at
    that position. The result has a row per movie and position, with each total just before that
    position and its ``<name>_change``. Positions are bucketed into thousandths of a star, so a
    movie with many distinct ratings is still distributed across many tasks.
    """
    total_names = sorted({name for change in changes for name in change} - {"at"})
    points = [
        struct(*[change.get(name, lit(0)).alias(name) for name in ["at", *total_names]])
        for change in changes
    ]
    increments = (
        histogram.select("movie_id", inline(array(*points)))
        .groupBy("movie_id", "at")
        .agg(*[F.sum(name).alias(f"{name}_change") for name in total_names])
    )
    totals = {name: col(f"{name}_change") for name in total_names}
    return with_preceding_aggregate(
        increments, ["movie_id"], ["at"], floor(col("at") * 1000), F.sum, **totals
    )
