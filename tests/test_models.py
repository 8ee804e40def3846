"""Validate models against reference solutions, optimality conditions and holdout baselines."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reeltally import schemas
from reeltally.models import (
    calibration,
    campaigns,
    day_effects,
    high_ratings,
    latent_scores,
    prior,
    profiles,
    regression,
    special,
    volume,
)
from reeltally.sources.tables import read_table
from tests.support import (
    assert_rows,
    at,
    event,
    movie,
    collect_sorted_rows,
    sql_frame,
    load_valid_events,
)

log_gamma = np.vectorize(math.lgamma, otypes=[float])


def count_stars_per_movie(data_dir: str) -> pd.DataFrame:
    events = load_valid_events(data_dir)
    return pd.crosstab(events.movie_id, events.star).reindex(
        columns=range(6), fill_value=0
    )


def assert_optimal_prior(counts: np.ndarray, alpha: np.ndarray) -> None:
    def log_likelihood(a):
        per_star = (log_gamma(counts + a) - log_gamma(a)).sum()
        return (
            per_star
            - (log_gamma(counts.sum(axis=1) + a.sum()) - log_gamma(a.sum())).sum()
        )

    assert ((alpha >= 0.0001) & (alpha <= 1000)).all()
    fitted_log_likelihood = log_likelihood(alpha)
    for direction in [*np.eye(len(alpha)), np.ones(len(alpha))]:
        for step in (-5, -0.5, -0.001, 0.001, 0.5, 5):
            perturbed_alpha = (alpha * np.exp(step * direction)).clip(0.0001, 1000)
            assert log_likelihood(perturbed_alpha) <= fitted_log_likelihood + 1e-7


def test_prior_maximises_likelihood(spark, any_dir):
    counts = count_stars_per_movie(any_dir)
    result = collect_sorted_rows(prior.fit_rating_prior(spark, any_dir))
    assert [row[:2] for row in result] == [
        row for row in counts.sum().items() if row[1]
    ]
    if result:
        assert_optimal_prior(counts.to_numpy(), np.array([row[2] for row in result]))


@pytest.mark.parametrize(
    "counts",
    [
        [[4]],
        [[1, 0], [1, 0], [0, 1]],
        [[6, 3, 1]] * 5,
        [[9, 0, 0], [0, 7, 0], [0, 0, 8], [5, 0, 0]],
        [[3000, 3001], [3001, 200], [2, 9]],
    ],
    ids=[
        "one star",
        "single ratings",
        "identical movies",
        "unanimous movies",
        "large counts",
    ],
)
def test_prior_handles_degenerate_data(frame, counts):
    rows = [
        event(0, movie_id, 2.0 * bucket)
        for movie_id, histogram in enumerate(counts)
        for bucket, count in enumerate(histogram)
        for _ in range(count)
    ]
    result = collect_sorted_rows(
        prior.rating_prior(frame(rows, schemas.RATING_EVENTS_SCHEMA))
    )
    assert [row[0] for row in result] == [0, 2, 4][: len(counts[0])]
    assert_optimal_prior(np.array(counts), np.array([row[2] for row in result]))


def test_count_frequencies_distinguishes_large_counts(spark):
    events = spark.range(20_001).selectExpr("id % 2 AS movie_id", "4D AS rating")
    assert_rows(
        prior.count_frequencies(events).where("slot = 4"),
        [(4, 10_000, 1), (4, 10_001, 1)],
    )


@pytest.mark.parametrize(
    ("model", "job"),
    [
        (prior, prior.fit_rating_prior),
        (profiles, profiles.cluster_rating_profiles),
        (latent_scores, latent_scores.fit_latent_scores),
    ],
)
def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch, model, job):
    monkeypatch.setattr(model, "MAX_STEPS", 1)
    with pytest.raises(Exception, match="did not converge"):
        job(spark, sample_dir).collect()


def test_special_functions_match_standard_library():
    x = np.geomspace(1e-4, 1e12, 300)
    z = np.linspace(-8, 30, 1000)
    assert special.log_gamma(x) == pytest.approx(log_gamma(x), rel=1e-14, abs=1e-13)
    tails = [math.log(math.erfc(value / math.sqrt(2)) / 2) for value in z]
    assert special.log_normal_between(z, z + 1e30) == pytest.approx(
        tails, rel=1e-13, abs=1e-13
    )


def star_probabilities(mean: float, std: float) -> np.ndarray:
    cdf = [
        0,
        *(math.erfc((mean - edge) / std / math.sqrt(2)) / 2 for edge in range(5)),
        1,
    ]
    survival = [
        1,
        *(math.erfc((edge - mean) / std / math.sqrt(2)) / 2 for edge in range(5)),
        0,
    ]
    return np.where(np.arange(6) <= mean, np.diff(cdf), -np.diff(survival))


def assert_optimal_scores(counts: np.ndarray, mean: float, std: float) -> None:
    def log_likelihood(mu, sigma):
        return counts[counts > 0] @ np.log(star_probabilities(mu, sigma)[counts > 0])

    step = 1e-4 * max(std, 1) ** 2
    for dm, ds in [(1, 0), (0, 1), (1, 1), (1, -1)]:
        perturbed = max(
            log_likelihood(mean + s * dm * step, std + s * ds * step) for s in (-1, 1)
        )
        assert perturbed <= log_likelihood(mean, std)


def test_latent_scores_maximise_likelihood(spark, any_dir):
    star_counts = count_stars_per_movie(any_dir)
    result = collect_sorted_rows(latent_scores.fit_latent_scores(spark, any_dir))
    star_counts = star_counts[
        (star_counts.sum(axis=1) >= 30) & ((star_counts > 0).sum(axis=1) >= 3)
    ]
    assert [row[:2] for row in result] == list(star_counts.sum(axis=1).items())
    for counts, (_, _, mean, std) in zip(star_counts.to_numpy(), result):
        assert_optimal_scores(counts, mean, std)


def test_latent_scores_handle_skewed_histograms():
    counts = (
        np.random.default_rng(8).choice([0, 0, 1, 30, 1000], (300, 6)).astype(float)
    )
    counts = np.vstack([counts[(counts > 0).sum(axis=1) >= 3], [1, 0, 0, 0, 1e6, 1]])
    for histogram, (mean, std) in zip(counts, latent_scores.fit_scores(counts)):
        assert_optimal_scores(histogram, mean, std)
    assert np.isfinite(
        latent_scores.fit_scores(np.array([[1, 0, 0, 0, 1e12, 1]]))
    ).all()


def test_latent_scores_recover_known_distribution():
    probabilities = np.diff([0, *map(NormalDist(4.6, 1.3).cdf, range(5)), 1])
    assert latent_scores.fit_scores(np.array([probabilities]))[0] == pytest.approx(
        [4.6, 1.3]
    )


def test_regression_matches_direct_ridge_solution(spark, any_dir):
    data = sql_frame(
        any_dir,
        """SELECT 1, old_rating, rating_std::DOUBLE, ln(1 + cnt), (release_year - 2000) / 10, rating
           FROM rating_events JOIN avg_ratings USING (movie_id)
           WHERE rating BETWEEN 0 AND 5 AND old_rating BETWEEN 0 AND 5
             AND rating_std IS NOT NULL AND cnt >= 0 AND release_year > 0""",
    ).to_numpy(float)
    features = data[:, :5]
    ratings = data[:, 5]
    expected = []
    if len(data):
        coefs = np.linalg.lstsq(
            np.vstack([features, np.eye(5)[1:]]), [*ratings, 0, 0, 0, 0]
        )[0]
        rmse = math.sqrt(np.mean((features @ coefs - ratings) ** 2))
        expected = [
            (term, coef, len(data), rmse) for term, coef in zip(regression.TERMS, coefs)
        ]
    assert_rows(
        regression.fit_rating_regression(spark, any_dir), expected, tolerance=1e-8
    )


def test_calibration_matches_isotonic_max_min_formula(spark, any_dir):
    levels = sql_frame(
        any_dir,
        """SELECT old_rating::VARCHAR::DECIMAL(3, 2) AS shown, count(*) AS n, sum(rating) AS total
           FROM rating_events WHERE rating BETWEEN 0 AND 5 AND old_rating BETWEEN 0 AND 5
           GROUP BY ALL ORDER BY shown""",
    )
    cum_counts, cum_totals = (
        np.append(0, levels[name].cumsum()) for name in ("n", "total")
    )

    def fit_isotonic(k: int) -> float:
        sums = cum_totals[k + 1 :] - cum_totals[: k + 1, None]
        means = sums / (cum_counts[k + 1 :] - cum_counts[: k + 1, None])
        return means.min(axis=1).max()

    expected = [
        (shown, n, total / n, fit_isotonic(k))
        for k, shown, n, total in levels.itertuples()
    ]
    assert_rows(calibration.calibrate_old_rating(spark, any_dir), expected)


def test_day_effects_match_dense_solution(spark, any_dir):
    events = load_valid_events(any_dir).dropna(subset="sent_at")
    events = events.assign(
        day=events.sent_at.dt.date, rest=events.rating - events.rating.mean()
    )
    counts = pd.crosstab(events.movie_id, events.day).to_numpy()
    system = np.block(
        [
            [np.diag(counts.sum(axis=1) + 10), counts],
            [counts.T, np.diag(counts.sum(axis=0) + 10)],
        ]
    )
    by_movie = events.groupby("movie_id")
    effects = np.linalg.solve(
        system, [*by_movie.rest.sum(), *events.groupby("day").rest.sum()]
    )
    expected = [
        (movie_id, len(ratings), ratings.mean(), events.rating.mean() + effect)
        for (movie_id, ratings), effect in zip(by_movie.rating, effects)
    ]
    assert_rows(day_effects.day_adjusted_movie_means(spark, any_dir), expected)


def test_clusters_are_consistent_and_no_worse_than_mean_star_quintiles(spark, any_dir):
    star_counts = count_stars_per_movie(any_dir)
    star_counts = star_counts[star_counts.sum(axis=1) >= 30]
    shares = star_counts.div(star_counts.sum(axis=1), axis=0).astype(float)

    def squared_distances(labels) -> pd.Series:
        return ((shares - shares.groupby(np.array(labels)).transform("mean")) ** 2).sum(
            axis=1
        )

    result = collect_sorted_rows(profiles.cluster_rating_profiles(spark, any_dir))
    assert [row[:2] for row in result] == list(star_counts.sum(axis=1).items())
    labels = [row[2] for row in result]
    assert set(labels) <= set(range(5))
    assert [row[3] for row in result] == pytest.approx(
        list(squared_distances(labels)), abs=1e-12
    )
    ranks = (star_counts @ np.arange(6) / star_counts.sum(axis=1)).rank(
        method="first"
    ) - 1
    assert (
        squared_distances(labels).sum()
        <= squared_distances(5 * ranks // len(star_counts)).sum() + 1e-12
    )


def test_identical_profiles_share_a_cluster(frame):
    rows = [event(0, n, 5.0 * (n % 2)) for n in range(9) for _ in range(30 + n)]
    result = collect_sorted_rows(
        profiles.profile_clusters(frame(rows, schemas.RATING_EVENTS_SCHEMA))
    )
    assert len({(movie_id % 2, cluster) for movie_id, _, cluster, _ in result}) == 2
    assert [row[3] for row in result] == [0.0] * 9


def test_high_rating_holdout_brier_score_is_within_baseline_tolerance(spark, any_dir):
    events = sql_frame(
        any_dir,
        """SELECT event_id, movie_id, rating >= 4 AS high,
                  epoch_us(dumped_at) // 86400000000 AS day,
                  CASE WHEN old_rating BETWEEN 0 AND 5 THEN floor(old_rating) ELSE -1 END AS band
           FROM (SELECT DISTINCT ON (event_id) * FROM rating_events ORDER BY event_id, dumped_at)
           WHERE movie_id IS NOT NULL AND rating BETWEEN 0 AND 5 ORDER BY event_id""",
    )
    train = events[events.day < events.day.max()]
    test = events[events.day == events.day.max()]
    result = collect_sorted_rows(high_ratings.predict_high_ratings(spark, any_dir))
    assert [row[:3] for row in result] == list(
        zip(test.event_id, test.movie_id, test.high)
    )
    probabilities = np.array([row[3] for row in result])
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    baseline = test.band.map(train.groupby("band").high.mean()).fillna(
        train.high.mean()
    )
    excess_loss = (probabilities - test.high) ** 2 - (baseline - test.high) ** 2
    assert excess_loss.sum() <= 0.015 * len(test)


def test_holdout_ratings_do_not_leak_into_predictions(spark, make_data):
    def predict_probabilities(training, rating):
        holdout = [
            event(10 + n, n, rating, old=None, dumped=at(days=1)) for n in (1, 2)
        ]
        data_dir = make_data(rating_events=training + holdout, avg_ratings=[movie(1)])
        return [
            row[3]
            for row in collect_sorted_rows(
                high_ratings.predict_high_ratings(spark, data_dir)
            )
        ]

    training = [event(1, rating=5.0), event(2, rating=4.0), event(3, rating=1.0)]
    assert predict_probabilities(training, 5.0) == predict_probabilities(training, 0.0)
    assert predict_probabilities([], 5.0) == [0.5, 0.5]


def test_forecast_error_is_within_tolerance_of_previous_day_baseline(spark, any_dir):
    events = load_valid_events(any_dir)
    result = collect_sorted_rows(volume.forecast_rating_volume(spark, any_dir))
    age = events.dumped_at.max().floor("D") - events.dumped_at.dt.floor("D")
    counts = pd.crosstab(events.movie_id, age.dt.days)
    counts_with_history = counts[counts.loc[:, counts.columns > 0].any(axis=1)]
    expected = counts_with_history.reindex(columns=[1, 0], fill_value=0)
    assert [row[:3] for row in result] == list(expected.itertuples(name=None))
    assert all(0 <= row[3] < math.inf for row in result)
    error = sum(abs(forecast - actual) for _, _, actual, forecast in result)
    assert error <= 1.2 * sum(
        abs(previous - actual) for _, previous, actual, _ in result
    )


def test_target_day_does_not_leak_into_forecasts(spark, awkward_dir):
    counts = volume.daily_counts(read_table(spark, awkward_dir, "rating_events"))
    target_day = counts.agg(F.max("day")).first()[0]
    history = counts.where(col("day") < target_day)
    assert_rows(
        volume.forecast_day(counts, target_day),
        volume.forecast_day(history, target_day),
    )


def test_distinguishes_campaigns_from_organic_spikes(frame):
    rng = np.random.default_rng(9)

    def make_events(movie_id, count, start, end, stars):
        times = rng.uniform(start, end, count)
        return [
            event(0, movie_id, float(rng.choice(stars)), sent=at(time))
            for time in times
        ]

    organic_stars = [1, 2, 3, 3, 3, 4, 4, 4, 4, 5]
    rows = [
        row
        for n in range(40)
        for row in make_events(n, 3000 if n < 2 else 60, 0, 2880, organic_stars)
    ]
    rows += make_events(5, 300, 600, 660, organic_stars)
    attacks = make_events(1, 200, 900, 930, [5]) + make_events(
        7, 150, 1200, 1290, [0, 1]
    )
    events = frame(rows + attacks, schemas.RATING_EVENTS_SCHEMA)
    averages = frame([movie(n) for n in range(30)], schemas.AVERAGES_SCHEMA)

    detected = campaigns.find_campaigns(averages, events).cache()
    assert_rows(
        detected.select("movie_id", "direction", "started_at", "ended_at"),
        [(1, "up", at(900), at(930)), (7, "down", at(1200), at(1290))],
    )
    inflated, deflated = sorted(
        campaigns.compute_campaign_impact(averages, events, detected).collect()
    )
    assert (
        200 <= inflated.held_count <= 210
        and inflated.clean_rating < inflated.attacked_rating
    )
    assert (
        150 <= deflated.held_count <= 152
        and deflated.clean_rating > deflated.attacked_rating + 1
    )


def test_detects_slow_campaign_and_ignores_sustained_organic_traffic(frame):
    rng = np.random.default_rng(10)

    def make_events(movie_id, count, start_day, end_day, stars):
        days = rng.uniform(start_day, end_day, count)
        return [
            event(0, movie_id, float(rng.choice(stars)), sent=at(days=day))
            for day in days
        ]

    organic_stars = [1, 2, 3, 3, 3, 4, 4, 4, 4, 5]
    rows = [row for n in range(20) for row in make_events(n, 200, 0, 8, organic_stars)]
    rows += make_events(3, 200, 4, 6, [0]) + make_events(5, 600, 4, 5.5, organic_stars)
    averages = frame([movie(n) for n in range(20)], schemas.AVERAGES_SCHEMA)
    detected = campaigns.find_campaigns(
        averages, frame(rows, schemas.RATING_EVENTS_SCHEMA)
    )
    low_ratings = [row for row in rows if row[1] == 3 and row[3] <= 1]
    attack_and_noise_count = sum(
        at(days=4) <= row[5] < at(days=6) for row in low_ratings
    )
    ((*campaign, _, extreme_count, _, _),) = collect_sorted_rows(detected)
    assert (
        campaign == [3, "down", at(days=4), at(days=6)]
        and extreme_count == attack_and_noise_count
    )


def test_merge_without_campaigns_handles_empty_input(spark, empty_dir):
    assert campaigns.merge_without_campaigns(spark, empty_dir).count() == 0
