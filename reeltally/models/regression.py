"""Ridge regression of a new rating on the average shown to the user and on movie features."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, log1p

from reeltally.frames import literal_frame
from reeltally.functions.ratings import is_valid_rating, is_usable
from reeltally.sources.tables import read_tables

COEFFICIENTS_SCHEMA = "term string, coefficient double, train_rows bigint, rmse double"
TERMS = ["intercept", "old_rating", "rating_std", "log_count", "decades"]


def fit_ridge_regression(
    averages: DataFrame, events: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Return one row per term with its fitted coefficient. The intercept isn't penalised.

    Solves the normal equations exactly from the Gram matrix, which is computed in one pass.
    """
    num_rows, gram = _compute_gram_matrix(averages, events)
    if not num_rows:
        return literal_frame(events.sparkSession, [], COEFFICIENTS_SCHEMA)
    penalty_matrix = np.diag([0.0] + [penalty] * (len(TERMS) - 1))
    coefficients = np.linalg.solve(gram[:-1, :-1] + penalty_matrix, gram[:-1, -1])
    residual_weights = np.append(-coefficients, 1)
    rmse = float(np.sqrt(max(residual_weights @ gram @ residual_weights, 0) / num_rows))
    rows = [
        (term, float(value), num_rows, rmse) for term, value in zip(TERMS, coefficients)
    ]
    return literal_frame(events.sparkSession, rows, COEFFICIENTS_SCHEMA)


def fit_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress ratings on the displayed average, standard deviation, count and release year."""
    return fit_ridge_regression(
        *read_tables(spark, data_dir, "avg_ratings", "rating_events")
    )


def _compute_gram_matrix(
    averages: DataFrame, events: DataFrame
) -> tuple[int, np.ndarray]:
    """Return the training row count and the Gram matrix of the terms, with the rating last.

    Each column is the product of an event-level factor and a movie-level factor. The event-level
    factors are pre-aggregated per movie, so the join processes only one row per movie.
    """
    one = lit(1.0)
    event_factors = {"one": one, "old": col("old_rating"), "new": col("rating")}
    factors = [
        ("one", one),
        ("old", one),
        ("one", col("rating_std").cast("double")),
        ("one", log1p("cnt")),
        ("one", (col("release_year") - 2000) / 10),
        ("new", one),
    ]
    event_sums = [
        F.sum(event_factors[a] * event_factors[b]).alias(f"{a}_{b}")
        for a, b in combinations_with_replacement(sorted(event_factors), 2)
    ]
    movies = (
        events.filter(is_usable() & is_valid_rating("old_rating"))
        .groupBy("movie_id")
        .agg(count("*").alias("rows"), *event_sums)
        .join(averages, "movie_id")
        .filter(isnotnull("rating_std") & (col("cnt") >= 0) & (col("release_year") > 0))
    )
    sums = [
        F.sum(col("_".join(sorted([event_a, event_b]))) * movie_a * movie_b)
        for (event_a, movie_a), (event_b, movie_b) in combinations_with_replacement(
            factors, 2
        )
    ]
    num_rows, *upper_triangle = movies.agg(F.sum("rows"), *sums).first()
    gram = np.zeros((len(factors), len(factors)))
    if num_rows:
        upper_indices = np.triu_indices_from(gram)
        gram[upper_indices] = gram.T[upper_indices] = upper_triangle
    return num_rows or 0, gram
