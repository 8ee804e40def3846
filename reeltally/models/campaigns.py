"""Detection of coordinated rating campaigns, so their ratings can be excluded from the merge.

A campaign appears as time windows in which a movie gets far more extreme ratings than its baseline
traffic predicts, and in which they also make up a larger share of its ratings than usual. The
second condition avoids flagging a movie that simply became popular. Half-hour slots are scored
first. Unflagged slots are then rescored in longer windows to detect slow campaigns.

The baseline is estimated per movie: its ratings per unit of site activity, and its shares of
extreme ratings, with a prior derived from its stored mean and standard deviation. It is estimated
twice, the second time without the flagged windows, so that a campaign can't inflate the baseline.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from reeltally.functions.clock import CYCLE
from reeltally.functions.ratings import is_valid_rating, is_usable
from reeltally.operators.aggregate import MOVIE_KEY, aggregate_by_movie
from reeltally.operators.joins import lookup_join, estimate_size_bytes
from reeltally.operators.merge import add_ratings
from reeltally.sources.tables import read_tables
from reeltally.storage.scratch import materialize

# A rating is extreme if it is at most BOTTOM_RATING or above TOP_RATING.
BOTTOM_RATING, TOP_RATING = 1, 4
CAMPAIGN_DIRECTIONS = ("down", "up")

# Pseudo-count of the prior (from the stored mean and standard deviation) in the baseline shares.
STORED_WEIGHT = 20


@dataclass(frozen=True)
class CampaignThresholds:
    """Thresholds for campaign detection.

    A window is flagged if its extreme ratings reach ``min_surge`` times the expected count, their
    share exceeds the baseline by ``min_share_rise``, and their Poisson log-likelihood ratio reaches
    ``min_score``. The share's binomial log-likelihood ratio must also reach ``min_share_score``,
    since small samples are noisy. Consecutive flagged windows form a campaign if they have at least
    ``min_ratings`` extreme ratings. ``window_slots`` lists the window sizes in half-hour slots.
    """

    min_surge: float = 4.0
    min_share_rise: float = 0.15
    min_score: float = 12.0
    min_share_score: float = 6.0
    min_ratings: int = 15
    window_slots: tuple[int, ...] = (1, 6, 48)


DEFAULT_THRESHOLDS = CampaignThresholds()


def find_campaigns(
    averages: DataFrame,
    events: DataFrame,
    thresholds: CampaignThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per campaign: movie, direction, time range, size, expected size and score."""
    slots = materialize(
        events.filter(is_usable())
        .groupBy("movie_id", _time_slot().alias("slot"))
        .agg(
            count("*").alias("ratings"),
            *[
                count_if(_direction() == direction).alias(direction)
                for direction in CAMPAIGN_DIRECTIONS
            ],
        )
    )
    # Measure activity as distinct movies rated, so a spike for one movie doesn't inflate it.
    activity = materialize(slots.groupBy("slot").agg(count("*").alias("activity")))
    total_activity = activity.agg(F.sum("activity")).first()[0] or 0
    activity_bytes = estimate_size_bytes(activity)
    candidates = _find_candidate_movies(averages, slots, thresholds)
    slots = materialize(slots.join(candidates, "movie_id"))
    flagged_dfs = []
    for width in thresholds.window_slots:
        window_start = (col("slot") - pmod("slot", width)).alias("start")
        windows = slots.groupBy(*candidates.columns, window_start).agg(
            *[F.sum(name).alias(name) for name in ("ratings", *CAMPAIGN_DIRECTIONS)]
        )
        window_activity = activity.groupBy(window_start).agg(
            F.sum("activity").alias("activity")
        )
        scored = lookup_join(
            windows, window_activity, ["start"], table_bytes=activity_bytes
        )
        scored = scored.withColumns(
            {"suspicion": lit(None), "end": col("start") + width}
        )
        for _ in range(2):
            scored = _flag_suspicious_windows(scored, total_activity, thresholds)
        flagged = scored.filter(isnotnull("suspicion"))
        flagged = materialize(
            flagged.select("movie_id", "start", "end", "ratings", "suspicion.*")
        )
        slots = (
            slots.select("*", window_start)
            .join(flagged, ["movie_id", "start"], "anti")
            .drop("start")
        )
        flagged_dfs.append(flagged)

    window_spec = Window.partitionBy("movie_id", "direction").orderBy("start", "end")
    previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        reduce(DataFrame.union, flagged_dfs)
        .withColumn("after_pause", col("start") > previous_end)
        .withColumn("run", count_if("after_pause").over(window_spec))
        .groupBy("movie_id", "direction", "run")
        .agg(
            CYCLE.start(F.min("start")).alias("started_at"),
            CYCLE.start(F.max("end")).alias("ended_at"),
            F.sum("ratings").alias("rating_count"),
            F.sum("extreme").alias("extreme_count"),
            F.sum("expected").alias("expected_count"),
            F.sum("score").alias("score"),
        )
        .filter(col("extreme_count") >= thresholds.min_ratings)
        .drop("run")
    )


def flag_campaign_ratings(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add ``held_back``: whether a rating matches a campaign's movie, direction and time range."""
    slots = sequence(CYCLE.number("started_at"), CYCLE.number("ended_at") - 1)
    campaign_slots = campaigns.select(
        "movie_id",
        "direction",
        explode(slots).alias("slot"),
        lit(True).alias("attacked"),
    )
    keyed = events.withColumns({"direction": _direction(), "slot": _time_slot()})
    joined = lookup_join(
        keyed, materialize(campaign_slots), ["movie_id", "direction", "slot"], "left"
    )
    return joined.select(*events.columns, isnotnull("attacked").alias("held_back"))


def compute_campaign_impact(
    averages: DataFrame, events: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return merged averages with and without campaigns for each targeted movie in ``averages``."""
    held_back = col("held_back")
    movies = (
        aggregate_by_movie(flag_campaign_ratings(events, campaigns), "held_back")
        .groupBy(MOVIE_KEY)
        .agg(
            F.sum(when(~held_back, col("rating_count"))).alias("clean_count"),
            F.sum(when(~held_back, col("cents_sum"))).alias("clean_cents"),
            F.sum(when(held_back, col("rating_count"))).alias("held_count"),
            F.sum(when(held_back, col("cents_sum"))).alias("held_cents"),
        )
        .filter(col("held_count") > 0)
        .join(averages, MOVIE_KEY)
    )
    clean = add_ratings(movies, col("clean_count"), col("clean_cents"))
    clean = clean.withColumns(
        {"clean_rating": col("avg_rating"), "clean_cnt": col("cnt")}
    )
    attacked = add_ratings(clean, col("held_count"), col("held_cents"))
    return attacked.withColumnRenamed("avg_rating", "attacked_rating").select(
        "movie_id", "held_count", "clean_rating", "clean_cnt", "attacked_rating"
    )


def detect_rating_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect coordinated rating campaigns as anomalies against each movie's baseline traffic."""
    return find_campaigns(*read_tables(spark, data_dir, "avg_ratings", "rating_events"))


def merge_without_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how excluding campaign ratings changes the averages of the targeted movies."""
    averages, events = read_tables(spark, data_dir, "avg_ratings", "rating_events")
    return compute_campaign_impact(averages, events, find_campaigns(averages, events))


def _time_slot() -> Column:
    return CYCLE.number(coalesce("sent_at", "dumped_at"))


def _direction() -> Column:
    rating = when(is_valid_rating(), col("rating"))
    return when(rating <= BOTTOM_RATING, "down").when(rating > TOP_RATING, "up")


def _find_candidate_movies(
    averages: DataFrame, slots: DataFrame, thresholds: CampaignThresholds
) -> DataFrame:
    """Return the movies with enough extreme ratings for a campaign, and their prior shares."""
    shares = [
        _expected_extreme_share(direction).alias(f"stored_{direction}")
        for direction in CAMPAIGN_DIRECTIONS
    ]
    return (
        slots.groupBy("movie_id")
        .agg(greatest(*map(F.sum, CAMPAIGN_DIRECTIONS)).alias("extreme"))
        .filter(col("extreme") >= thresholds.min_ratings)
        .join(averages, "movie_id", "left")
        .select("movie_id", *shares)
    )


def _expected_extreme_share(direction: str) -> Column:
    """Estimate the share of extreme ratings from the stored mean and std, or defaults if null."""
    mean = coalesce(col("avg_rating").cast("double"), lit(3.0))
    std = greatest(coalesce(col("rating_std").cast("double"), lit(1.5)), lit(0.5))
    margin = (
        BOTTOM_RATING + 0.5 - mean if direction == "down" else mean - TOP_RATING - 0.5
    )
    # A logistic curve with this slope approximates the normal CDF to within 0.01.
    return 1 / (1 + exp(-1.702 * margin / std))


def _flag_suspicious_windows(
    windows: DataFrame, total_activity: int, thresholds: CampaignThresholds
) -> DataFrame:
    """Score each window against a leave-one-out baseline of the movie's unflagged windows."""
    movie_window = Window.partitionBy("movie_id")
    is_unflagged = isnull("suspicion")

    def sum_other_windows(column: str, condition: Column) -> Column:
        value = when(condition, col(column)).otherwise(0)
        return F.sum(value).over(movie_window) - value

    activity = col("activity")
    baseline_ratings = col("normal_ratings")
    baseline_cols = {
        f"normal_{name}": sum_other_windows(name, is_unflagged)
        for name in ("ratings", *CAMPAIGN_DIRECTIONS)
    }
    baseline_cols["normal_activity"] = (
        total_activity - activity - sum_other_windows("activity", ~is_unflagged)
    )
    expected_ratings = try_divide(
        (baseline_ratings + 1.0) * activity, col("normal_activity")
    )

    def score_direction(direction: str) -> Column:
        extreme = col(direction)
        smoothed_count = col(f"normal_{direction}") + STORED_WEIGHT * col(
            f"stored_{direction}"
        )
        share = greatest(smoothed_count / (baseline_ratings + STORED_WEIGHT), lit(0.01))
        expected = expected_ratings * share
        score = extreme * log(extreme / expected) - (extreme - expected)
        other = col("ratings") - extreme
        binomial_mean = col("ratings") * share
        share_score = extreme * log(extreme / binomial_mean) + coalesce(
            other * log(try_divide(other, col("ratings") - binomial_mean)), lit(0.0)
        )
        is_suspicious = (
            (extreme >= expected * thresholds.min_surge)
            & (extreme / col("ratings") >= share + thresholds.min_share_rise)
            & (score >= thresholds.min_score)
            & (share_score >= thresholds.min_share_score)
        )
        metrics = struct(
            score.alias("score"),
            lit(direction).alias("direction"),
            extreme.alias("extreme"),
            expected.alias("expected"),
        )
        return when(is_suspicious, metrics)

    top_anomaly = greatest(*map(score_direction, CAMPAIGN_DIRECTIONS))
    return windows.withColumns(baseline_cols).withColumn("suspicion", top_anomaly)
