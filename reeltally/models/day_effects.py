"""Mean movie ratings adjusted for day effects.

The model is rating = overall mean + movie effect + day effect, with a ridge penalty on all effects.
Given the day effects, each movie effect has a closed form. Substituting it leaves a linear system
in the day effects alone, solved by conjugate gradients with one pass over the movies per iteration.
Only vectors with one value per calendar day are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    inline,
    lit,
    struct,
)

from reeltally.functions.clock import DAY
from reeltally.functions.literals import array_literal
from reeltally.functions.ratings import is_usable_with_timestamp
from reeltally.sources.tables import read_table
from reeltally.storage.scratch import materialize

# Convergence tolerance: the maximum absolute residual for any day, in stars per rating.
TOLERANCE = 1e-13


def day_adjusted_means(events: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return each movie's raw mean and ``adjusted_mean`` (overall mean plus movie effect)."""
    movies = materialize(
        events.filter(is_usable_with_timestamp())
        .groupBy("movie_id", DAY.number("sent_at").alias("day"))
        .agg(count("*").alias("ratings"), F.sum("rating").alias("total"))
        .groupBy("movie_id")
        .agg(
            F.sum("ratings").alias("rating_count"),
            F.sum("total").alias("rating_sum"),
            collect_list(struct("day", "ratings", "total")).alias("days"),
        )
    )
    ratings = col("ratings")
    penalised_count = col("rating_count") + penalty
    days, counts, totals, movie_sums, movie_counts = _sum_by_day(
        movies,
        ratings,
        col("total"),
        ratings / penalised_count * col("rating_sum"),
        ratings / penalised_count * col("rating_count"),
    )
    overall_mean = float(totals.sum() / max(counts.sum(), 1))

    def matvec(day_effects: np.ndarray) -> np.ndarray:
        with_effects = movies.withColumn(
            "mood", _sum_day_effects(days, day_effects) / penalised_count
        )
        return (counts + penalty) * day_effects - _sum_by_day(
            with_effects, ratings * col("mood")
        )[1]

    rhs = totals - overall_mean * counts - (movie_sums - overall_mean * movie_counts)
    day_effects = _conjugate_gradients(matvec, rhs, scale=counts + penalty)
    residual_sum = (
        col("rating_sum")
        - overall_mean * col("rating_count")
        - _sum_day_effects(days, day_effects)
    )
    return movies.select(
        "movie_id",
        "rating_count",
        (col("rating_sum") / col("rating_count")).alias("mean_rating"),
        (overall_mean + residual_sum / penalised_count).alias("adjusted_mean"),
    )


def day_adjusted_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating, adjusted for day effects."""
    return day_adjusted_means(read_table(spark, data_dir, "rating_events"))


def _sum_by_day(movies: DataFrame, *values: Column) -> np.ndarray:
    """Return the sorted day numbers, followed by each value's per-day sums across movies."""
    daily_sums = (
        movies.select("*", inline("days")).groupBy("day").agg(*map(F.sum, values))
    )
    return (
        np.array(sorted(daily_sums.collect()), dtype=float)
        .reshape(-1, 1 + len(values))
        .T
    )


def _sum_day_effects(days: np.ndarray, day_effects: np.ndarray) -> Column:
    """Sum the day effects over a movie's ratings."""
    day_numbers = array_literal(days.astype(int).tolist(), "bigint")
    effects = array_literal(day_effects.tolist(), "double")

    def add_day_effect(acc: Column, day: Column) -> Column:
        position = array_position(day_numbers, day["day"]).cast("int")
        return acc + day["ratings"] * element_at(effects, position)

    return aggregate("days", lit(0.0), add_day_effect)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Solve the positive definite ``matvec(x) = rhs`` with diagonal preconditioner ``scale``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / scale
    for _ in range(10 * len(rhs) + 10):
        if np.abs(residual / scale).max(initial=0) <= TOLERANCE:
            return solution
        product = matvec(direction)
        squared_norm = residual @ (residual / scale)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / scale + residual @ (residual / scale) / squared_norm * direction
        )
    raise ArithmeticError("the day effects did not converge")
