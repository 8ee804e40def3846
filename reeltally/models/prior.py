"""Fit the prior star counts (pseudo-counts) used to smooth each movie's ratings.

They are the parameters of a Dirichlet-multinomial distribution over all movies' star counts. Its
likelihood depends only on how many movies have each count of each star (Minka, 2000), so Spark
aggregates the ratings into that frequency table once. Each Newton step is then one pass over it,
which sums the log likelihood and its derivatives for all candidates of all starting points.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode

from reeltally.frames import literal_frame
from reeltally.models.special import digamma, log_gamma, trigamma
from reeltally.operators.aggregate import STAR_COLUMNS, star_counts
from reeltally.rules import STARS
from reeltally.sources.tables import read_table
from reeltally.storage.scratch import materialize

PRIOR_SCHEMA = "star int, rating_count bigint, pseudo_count double"
LOWEST, HIGHEST = 0.0001, 1000.0

# The likelihood may not be concave, so the optimiser starts from several prior concentrations.
INITIAL_CONCENTRATIONS = (3, 0.05, 300)
MAX_STEPS = 200
# Convergence tolerance: stop after a step whose predicted log-likelihood gain per movie is smaller.
MIN_GAIN = 1e-12

_STEP_LENGTHS = 0.5 ** np.arange(16)[:, None]


def count_frequencies(events: DataFrame) -> DataFrame:
    """Count the ``movies`` per ``slot`` (star index, with the total last) and non-zero ``count``."""
    counts = posexplode(array(*STAR_COLUMNS, "rating_count")).alias("slot", "count")
    nonzero_counts = star_counts(events).select(counts).filter(col("count") > 0)
    return nonzero_counts.groupBy("slot", "count").agg(count("*").alias("movies"))


def rating_prior(events: DataFrame) -> DataFrame:
    """Return the rating count and maximum-likelihood ``pseudo_count`` of each observed star."""
    frequencies = materialize(count_frequencies(events))
    totals = frequencies.groupBy("slot").agg(
        F.sum(col("count") * col("movies")), F.sum("movies")
    )
    totals = sorted(totals.collect())
    if not totals:
        return literal_frame(events.sparkSession, [], PRIOR_SCHEMA)
    slots, rating_counts, movie_counts = map(np.array, zip(*totals))
    initial_alphas = np.outer(
        INITIAL_CONCENTRATIONS, rating_counts[:-1] / rating_counts[-1]
    )
    best = max(
        _maximise_likelihood(frequencies, slots, movie_counts[-1], initial_alphas),
        key=lambda point: point.value,
    )
    rows = zip(
        (STARS[slot] for slot in slots[:-1]),
        rating_counts.tolist(),
        best.alpha.tolist(),
    )
    return literal_frame(events.sparkSession, list(rows), PRIOR_SCHEMA)


def fit_rating_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pseudo-counts used to smooth movies with few ratings."""
    return rating_prior(read_table(spark, data_dir, "rating_events"))


class _LikelihoodPoint(NamedTuple):
    """The log likelihood per movie at ``alpha``, its rounding error, and derivatives per slot."""

    alpha: np.ndarray
    value: float
    error: float
    first: np.ndarray
    second: np.ndarray

    def slope(self) -> np.ndarray:
        return self.alpha * (self.first[:-1] + self.first[-1])

    def newton_step(self) -> np.ndarray:
        """Return the Newton step in log-parameter space, projected onto the parameter bounds."""
        alpha = self.alpha
        second = self.second
        gradient = self.slope()
        hessian = np.outer(alpha, alpha) * (
            np.diag(second[:-1]) + second[-1]
        ) + np.diag(gradient)

        def violates_bounds(direction: np.ndarray) -> np.ndarray:
            return ((alpha <= LOWEST) & (direction < 0)) | (
                (alpha >= HIGHEST) & (direction > 0)
            )

        free = ~violates_bounds(gradient)
        step = np.zeros_like(alpha)
        while free.any() and np.abs(gradient[free]).max() > 1e-13:
            # Use absolute eigenvalues so the step is an ascent direction even at saddle points.
            eigvals, eigvecs = np.linalg.eigh(hessian[np.ix_(free, free)])
            step[free] = eigvecs @ (
                eigvecs.T @ gradient[free] / np.maximum(np.abs(eigvals), 1e-10)
            )
            if not violates_bounds(step).any():
                return step / max(1.0, np.abs(step).max())
            free = free & ~violates_bounds(step)
            step = np.zeros_like(alpha)
        return step


def _maximise_likelihood(
    table: DataFrame, slots: np.ndarray, num_movies: int, initial_alphas: np.ndarray
) -> list[_LikelihoodPoint]:
    active, converged = (
        _evaluate_likelihood(table, slots, num_movies, initial_alphas),
        [],
    )
    for _ in range(MAX_STEPS):
        line_searches, active = [(point, point.newton_step()) for point in active], []
        trial_alphas = [
            point.alpha * np.exp(_STEP_LENGTHS * step) for point, step in line_searches
        ]
        trial_points = iter(
            _evaluate_likelihood(table, slots, num_movies, np.vstack(trial_alphas))
        )
        for point, step in line_searches:
            candidates = [next(trial_points) for _ in _STEP_LENGTHS]
            accepted = next(
                (p for p in candidates if p.value >= point.value - point.error), point
            )
            (active if point.slope() @ step > MIN_GAIN else converged).append(accepted)
        if not active:
            return converged
    raise RuntimeError(f"the prior did not converge in {MAX_STEPS} steps")


def _evaluate_likelihood(
    table: DataFrame, slots: np.ndarray, num_movies: int, alphas: np.ndarray
) -> list[_LikelihoodPoint]:
    """Evaluate the log likelihood at each row of ``alphas``, subtracting the last slot's terms."""
    alphas = alphas.clip(LOWEST, HIGHEST)
    priors = np.column_stack([alphas, alphas.sum(axis=1)])

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot_idx = np.searchsorted(slots, batch["slot"].to_numpy())
            signed_shares = (
                np.where(slot_idx == len(slots) - 1, -1, 1)
                * batch["movies"].to_numpy()
                / num_movies
            )
            weights = signed_shares[:, None] * (
                slot_idx[:, None] == np.arange(len(slots))
            )
            posteriors = priors[:, slot_idx] + batch["count"].to_numpy()
            terms = [
                f(posteriors) - f(priors)[:, slot_idx]
                for f in (log_gamma, digamma, trigamma)
            ]
            errors = 1e-13 * (posteriors + 100) @ np.abs(weights)
            sums = np.stack(
                [errors, *(term @ weights for term in terms)], axis=1
            ).reshape(-1)
            yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    partial_sums = table.mapInArrow(compute_partial_sums, "place long, part double")
    sums = (
        partial_sums.groupBy("place")
        .agg(F.sum("part").alias("sum"))
        .toArrow()
        .sort_by("place")
    )
    sums = sums["sum"].to_numpy().reshape(len(alphas), 4, -1)
    return [
        _LikelihoodPoint(alpha, values.sum(), errors.sum(), first, second)
        for alpha, (errors, values, first, second) in zip(alphas, sums)
    ]
