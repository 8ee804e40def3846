"""A model of the probability that a rating is four stars or more.

The model uses hierarchically smoothed rates. The average shown to the sender is bucketed by whole
star and then by tenth of a star, and a per-movie offset is added. Each estimate is shrunk toward
its parent when it has few ratings, so rare levels and new movies get stable predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    when,
)

from reeltally.functions.clock import DAY
from reeltally.functions.literals import array_literal
from reeltally.functions.ratings import is_valid_rating, is_usable
from reeltally.operators.aggregate import first_deliveries
from reeltally.operators.joins import lookup_join
from reeltally.rules import MAX_RATING
from reeltally.sources.tables import read_tables
from reeltally.storage.scratch import (
    materialize,
    resolve_output_path,
    create_scratch_folder,
    write_table,
)
from reeltally.storage.snapshots import SnapshotStore

HIGH_RATING = 4

# Levels are 0.1-star buckets. Ratings with no known average get their own level and star bucket.
UNKNOWN_LEVEL = 10 * (MAX_RATING + 1)

# Pseudo-counts that shrink the star, level and movie estimates toward their parent estimates.
STAR_PULL, LEVEL_PULL, MOVIE_PULL = 1, 30, 50

_MOVIES = "movie_offsets"
_LEVEL_RATES = "level_rates"


@dataclass(frozen=True)
class HighRatingModel:
    """A rate per level, and a table of each movie's ``stored_level`` and ``offset``."""

    level_rates: list[float]
    movies: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, averages: DataFrame) -> HighRatingModel:
        """Train on usable ratings. A missing ``old_rating`` falls back to the stored average."""
        stored_levels = averages.select(
            "movie_id", _rating_bucket("avg_rating").alias("stored_level")
        )
        movie_level_counts = materialize(
            ratings.groupBy(
                "movie_id", _rating_bucket("old_rating").alias("seen_level")
            )
            .agg(F.count("*").alias("ratings"), count_if(_is_high()).alias("high"))
            .join(stored_levels, "movie_id", "left")
            .select("movie_id", _level().alias("level"), "ratings", "high")
        )
        level_counts = (
            movie_level_counts.groupBy("level")
            .agg(F.sum("ratings"), F.sum("high"))
            .collect()
        )
        level_rates = _smoothed_rates(
            {level: (count, high) for level, count, high in level_counts}
        )

        expected = col("ratings") * _lookup_rate(level_rates, col("level"))
        offset = F.sum(col("high") - expected) / (F.sum("ratings") + MOVIE_PULL)
        offsets = movie_level_counts.groupBy("movie_id").agg(
            F.round(offset, 9).alias("offset")
        )
        return cls(level_rates, stored_levels.join(offsets, "movie_id", "full"))

    @classmethod
    def load(cls, store: SnapshotStore) -> HighRatingModel:
        """Load the model from the store's latest snapshot."""
        snapshot = store.latest()
        return cls(snapshot.notes[_LEVEL_RATES], snapshot.read(_MOVIES))

    def save(self, store: SnapshotStore) -> None:
        """Commit the model as the store's next version."""
        transaction = store.begin()
        transaction.replace(_MOVIES, self.movies)
        transaction.notes[_LEVEL_RATES] = self.level_rates
        transaction.commit()

    def score(self, ratings: DataFrame) -> DataFrame:
        """Add a ``probability`` column. Requires ``movie_id`` and ``old_rating``; allows nulls."""
        raw_score = _lookup_rate(self.level_rates, _level()) + coalesce(
            "offset", lit(0.0)
        )
        probability = least(greatest(raw_score, lit(0.0)), lit(1.0))
        return (
            lookup_join(ratings, self.movies, ["movie_id"], "left")
            .withColumn("seen_level", _rating_bucket("old_rating"))
            .select(*ratings.columns, probability.alias("probability"))
        )


def predict_high_ratings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train on all days but the last, save the model, and score the last day's events with it."""
    averages, events = read_tables(spark, data_dir, "avg_ratings", "rating_events")
    day = DAY.number("dumped_at").alias("day")
    usable_events = first_deliveries(events).filter(is_usable())
    ratings = usable_events.select("event_id", "movie_id", "rating", "old_rating", day)
    ratings = write_table(ratings, create_scratch_folder(spark, "examples").path)
    last_day = ratings.agg(F.max("day")).first()[0]

    store = SnapshotStore(spark, resolve_output_path(spark, out, "high-rating-model"))
    HighRatingModel.fit(ratings.filter(col("day") < last_day), averages).save(store)
    scored = HighRatingModel.load(store).score(ratings.filter(col("day") == last_day))
    return scored.select(
        "event_id", "movie_id", _is_high().alias("is_high"), "probability"
    )


def _is_high() -> Column:
    return col("rating") >= HIGH_RATING


def _rating_bucket(column: str) -> Column:
    return when(is_valid_rating(column), floor(col(column) * 10).cast("int"))


def _level() -> Column:
    return coalesce("seen_level", "stored_level", lit(UNKNOWN_LEVEL))


def _lookup_rate(level_rates: list[float], level: Column) -> Column:
    return get(array_literal(level_rates, "double"), level)


def _smoothed_rates(level_counts: dict[int, tuple[int, int]]) -> list[float]:
    """Compute a smoothed rate for every level from the observed (total, high) rating counts."""

    def smooth_rate(levels: range, prior: float, prior_weight: int) -> float:
        count, high = map(
            sum, zip(*(level_counts.get(level, (0, 0)) for level in levels))
        )
        return (high + prior_weight * prior) / (count + prior_weight)

    all_levels = range(UNKNOWN_LEVEL + 1)
    overall_rate = smooth_rate(all_levels, 0.5, STAR_PULL)
    star_rates = [
        smooth_rate(range(start, start + 10), overall_rate, STAR_PULL)
        for start in all_levels[::10]
    ]
    return [
        smooth_rate(range(level, level + 1), star_rates[level // 10], LEVEL_PULL)
        for level in all_levels
    ]
