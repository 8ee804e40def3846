"""Estimation of a movie's latent scores, before senders clamp them and round them up to stars.

Each star rating is an interval-censored observation of a normally distributed score. Spark
aggregates each movie to its six star counts, and tasks then fit movies in vectorised batches.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf, struct

from reeltally.models.special import log_normal_between, log_normal_density
from reeltally.operators.aggregate import STAR_COLUMNS, star_counts
from reeltally.rules import STARS
from reeltally.sources.tables import read_table

# Star k covers scores between edges k and k + 1. The outer edges are effectively infinite.
STAR_BIN_EDGES = np.array([-1e30, *STARS[:-1], 1e30])

# With fewer distinct star values, the likelihood has no unique maximum.
MIN_DISTINCT_STARS = 3

MAX_STEPS = 200


def estimate_latent_scores(events: DataFrame, min_ratings: int = 30) -> DataFrame:
    """Fit ``score_mean`` and ``score_std`` by maximum likelihood for movies with enough ratings."""

    @pandas_udf("score_mean double, score_std double")
    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            fit_scores(counts.to_numpy(float)), columns=["score_mean", "score_std"]
        )

    distinct_stars = sum((col(name) > 0).cast("int") for name in STAR_COLUMNS)
    return (
        star_counts(events)
        .where(
            (col("rating_count") >= min_ratings)
            & (distinct_stars >= MIN_DISTINCT_STARS)
        )
        .withColumn("fit", fit(struct(*STAR_COLUMNS)))
        .select("movie_id", "rating_count", "fit.*")
    )


def fit_scores(counts: np.ndarray) -> np.ndarray:
    """Estimate the latent mean and standard deviation for each row of star counts.

    The log-likelihood is concave in mean / std and 1 / std (Burridge, 1981), so Newton's method
    with step halving converges to its unique maximum.
    """
    shares = counts / counts.sum(axis=1, keepdims=True)
    midpoints = np.array(STARS) - 0.5
    mean = shares @ midpoints
    std = np.sqrt(shares @ midpoints**2 - mean**2 + 0.1)
    params = np.column_stack([mean / std, 1 / std])

    unconverged = np.arange(len(params))
    for _ in range(MAX_STEPS):
        previous = params[unconverged]
        params[unconverged] = updated = _newton_step(shares[unconverged], previous)
        change = (
            np.abs(_mean_and_std(updated) - _mean_and_std(previous)) * updated[:, 1:]
        )
        unconverged = unconverged[change.max(axis=1, initial=0) > 1e-9]
        if not unconverged.size:
            return _mean_and_std(params)
    raise RuntimeError(
        f"the fit of star counts {counts[unconverged[0]]} did not converge"
    )


def fit_latent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latent score mean and standard deviation of each movie with enough ratings."""
    return estimate_latent_scores(read_table(spark, data_dir, "rating_events"))


def _mean_and_std(params: np.ndarray) -> np.ndarray:
    return np.column_stack([params[:, 0] / params[:, 1], 1 / params[:, 1]])


def _standardise_edges(params: np.ndarray) -> np.ndarray:
    return STAR_BIN_EDGES * params[:, 1:] - params[:, :1]


def _log_probabilities(params: np.ndarray) -> np.ndarray:
    edges = _standardise_edges(params)
    return log_normal_between(edges[:, :-1], edges[:, 1:])


def _newton_step(shares: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Take one Newton step per movie, halving it until the likelihood does not decrease."""
    edges = _standardise_edges(params)
    log_probs = _log_probabilities(params)
    edge_jacobian = np.column_stack([-np.ones_like(STAR_BIN_EDGES), STAR_BIN_EDGES])
    bin_grads, curvature = 0.0, 0.0
    for sign, side in ((-1, slice(None, -1)), (1, slice(1, None))):
        density = sign * np.exp(log_normal_density(edges[:, side]) - log_probs)
        jacobian = edge_jacobian[side]
        bin_grads = bin_grads + density[:, :, None] * jacobian
        curvature = curvature + np.einsum(
            "ms,si,sj->mij", shares * density * edges[:, side], jacobian, jacobian
        )
    gradient = np.einsum("ms,msi->mi", shares, bin_grads)
    information = curvature + np.einsum("ms,msi,msj->mij", shares, bin_grads, bin_grads)
    step = np.linalg.solve(information, gradient[:, :, None])[:, :, 0]

    # Limit the step so that 1 / std stays positive.
    step /= np.maximum(1, -step[:, 1:] / (0.9 * params[:, 1:]))
    current_loglik = (shares * log_probs).sum(axis=1)
    pending = np.arange(len(params))
    for _ in range(50):
        trial_loglik = (
            shares[pending] * _log_probabilities((params + step)[pending])
        ).sum(axis=1)
        pending = pending[~(trial_loglik >= current_loglik[pending] - 1e-13)]
        if not pending.size:
            break
        step[pending] /= 2
    return params + step
