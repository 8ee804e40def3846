"""Tests for sketches, sampling and search algorithms against exact brute-force results."""

import math
import tracemalloc
import weakref
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from reeltally import schemas
from reeltally.analytics import audits, movie_stats, sampling, sketches, titles
from reeltally.operators.sql import utc_day
from reeltally.sources.tables import read_table
from tests.support import (
    assert_rows,
    at,
    edit_distance,
    event,
    movie,
    collect_sorted_rows,
    run_sql,
    sql_frame,
    load_valid_events,
)


def test_approx_reach_is_within_five_percent(spark, any_dir):
    events = load_valid_events(any_dir)
    result = collect_sorted_rows(sketches.approx_movie_reach(spark, any_dir))
    assert [row[:2] for row in result] == list(
        events.groupby("dump_day").size().items()
    )
    for day, _, *estimates in result:
        for estimate, lookback_days in zip(estimates, (0, 2, 10_000)):
            exact = events[
                events.dump_day.between(day - timedelta(lookback_days), day)
            ].movie_id.nunique()
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def assert_heavy_hitters(result, counts):
    total = counts.sum()
    estimates = {row[0]: row[1] for row in result}
    assert all(row[2] == total for row in result)
    assert set(counts[counts >= 0.002 * total].index) <= set(estimates)
    for movie_id, estimate in estimates.items():
        assert counts[movie_id] >= 0.001 * total
        assert abs(estimate - counts[movie_id]) <= 0.001 * total


def test_approx_most_rated_finds_heavy_hitters(spark, any_dir):
    result = collect_sorted_rows(sketches.approx_most_rated(spark, any_dir))
    assert_heavy_hitters(result, load_valid_events(any_dir).movie_id.value_counts())


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCH_SHARDS", 2)
    row_id = col("id")
    movie_id = (
        when(row_id % 500 == 0, -1).when(row_id % 1100 == 1, -2).otherwise(row_id)
    )
    events = spark.range(400_000).select(
        movie_id.alias("movie_id"),
        lit(3.0).alias("rating"),
        lit(at()).alias("dumped_at"),
    )
    counts = events.toArrow()["movie_id"].to_pandas().value_counts()
    assert_heavy_hitters(
        collect_sorted_rows(sketches.estimate_most_rated(events)), counts
    )
    reach = sketches.estimate_distinct_movies(
        sketches.build_daily_movie_sketches(events)
    ).first()
    assert reach.movies_day == pytest.approx(len(counts), rel=0.05)


def test_delay_quantiles_are_within_rank_error_bound(spark, any_dir):
    delays = sql_frame(
        any_dir,
        f"""SELECT {utc_day("dumped_at")} AS day,
                   (epoch_us(dumped_at) - epoch_us(sent_at)) / 1e6 AS delay
            FROM rating_events WHERE sent_at IS NOT NULL ORDER BY delay""",
    )
    result = collect_sorted_rows(sketches.approx_delay_quantiles(spark, any_dir))
    assert len(result) == delays.day.nunique()
    for day, count, max_delay, *estimates in result:
        exact = delays[delays.day == day].delay.to_numpy()
        assert (count, max_delay) == (len(exact), exact[-1])
        assert estimates == sorted(estimates)
        for estimate, q in zip(estimates, (0.5, 0.9, 0.99)):
            min_rank = max(math.floor((q - 0.002) * count), 1)
            max_rank = math.ceil((q + 0.002) * count)
            assert exact[min_rank - 1] <= estimate <= exact[max_rank - 1]


def test_popularity_percentile_is_within_one_percentage_point(spark, any_dir):
    counts = sql_frame(
        any_dir, "SELECT cnt FROM avg_ratings WHERE cnt >= 0 ORDER BY cnt"
    ).cnt
    result = (
        sketches.approx_popularity_percentile(spark, any_dir)
        .toPandas()
        .sort_values("cnt")
    )
    assert list(result.cnt) == list(counts)
    assert result.share_below.is_monotonic_increasing
    exact = np.searchsorted(counts, counts) / max(len(counts), 1)
    assert list(result.share_below) == pytest.approx(exact, abs=0.01)


def test_samples_are_complete_unbiased_and_independent_of_row_order(spark, any_dir):
    events = sql_frame(
        any_dir,
        """SELECT event_id, movie_id, rating, count(*) OVER (PARTITION BY movie_id) AS population,
                  (row_number() OVER (PARTITION BY movie_id ORDER BY event_id) - 0.5) / population
                      AS position
           FROM (SELECT DISTINCT ON (event_id) * FROM rating_events ORDER BY event_id, dumped_at)
           WHERE movie_id IS NOT NULL AND rating BETWEEN 0 AND 5""",
    )
    sample = collect_sorted_rows(sampling.sample_ratings_per_movie(spark, any_dir))
    sampled_events = events[events.event_id.isin([row[0] for row in sample])]
    assert_rows(sample, sampled_events.drop(columns="position").itertuples(index=False))
    assert (
        sampled_events.groupby("movie_id")
        .size()
        .equals(events.groupby("movie_id").size().clip(upper=20))
    )
    positions = sampled_events[sampled_events.population > 20].position
    assert abs((positions - 0.5).sum()) <= 1.5 * math.sqrt(len(positions))

    shuffled = read_table(spark, any_dir, "rating_events").repartition(
        5, F.hash("sent_at")
    )
    assert_rows(sampling.sample_per_movie(shuffled), sample)


def test_bootstrap_intervals_match_normal_approximation(spark, any_dir):
    ratings_by_movie = load_valid_events(any_dir).groupby("movie_id").rating
    result = collect_sorted_rows(sampling.resampled_mean_intervals(spark, any_dir))
    assert [row[:2] for row in result] == [
        row for row in ratings_by_movie.size().items() if row[1] >= 30
    ]
    mismatches = 0
    for movie_id, count, mean, low, high in result:
        ratings = ratings_by_movie.get_group(movie_id)
        assert mean == pytest.approx(ratings.mean())
        assert ratings.min() <= low <= high <= ratings.max()
        std_error = ratings.std(ddof=0) / math.sqrt(count)
        mismatches += (
            max(abs(mean - 1.96 * std_error - low), abs(mean + 1.96 * std_error - high))
            > 0.8 * std_error
        )
    assert mismatches <= math.ceil(len(result) / 100)
    assert_rows(
        sampling.resampled_mean_intervals(spark, any_dir), result, tolerance=1e-14
    )


def test_bootstrap_intervals_preserve_sub_cent_precision(frame, monkeypatch):
    monkeypatch.setattr(sampling, "CHUNK_VALUES", 7)
    ratings_by_movie = [np.repeat([3.001, 3.004], 20), np.linspace(2, 2.004, 300)]
    rows = [
        event(0, movie_id, rating)
        for movie_id, ratings in enumerate(ratings_by_movie)
        for rating in ratings
    ]
    result = collect_sorted_rows(
        sampling.bootstrap_mean_intervals(frame(rows, schemas.RATING_EVENTS_SCHEMA))
    )
    for ratings, (*_, low, high) in zip(ratings_by_movie, result, strict=True):
        std_error = ratings.std() / math.sqrt(len(ratings))
        expected = [
            ratings.mean() - 1.96 * std_error,
            ratings.mean() + 1.96 * std_error,
        ]
        assert [low, high] == pytest.approx(expected, abs=0.4 * std_error)


def test_bootstrap_task_limits_resampled_sums_held_in_memory(spark, monkeypatch):
    original_resample = sampling._resample
    live_refs = []

    def tracking_resample(*args):
        sums = original_resample(*args)
        live_refs[:] = [
            *(ref for ref in live_refs if ref() is not None),
            weakref.ref(sums),
        ]
        if len(live_refs) > 600:
            raise MemoryError("the sums of earlier movies pile up")
        return sums

    monkeypatch.setattr(sampling, "_resample", tracking_resample)
    events = spark.range(1500 * 30).selectExpr(
        "id div 30 AS movie_id", "id % 5 + 0.5D AS rating"
    )
    result = collect_sorted_rows(sampling.bootstrap_mean_intervals(events))
    assert [row[:3] for row in result] == [
        (movie_id, 30, 2.5) for movie_id in range(1500)
    ]
    assert all(low < mean < high for *_, mean, low, high in result)


def test_full_chunk_resampling_uses_bounded_memory_and_matches_single_draw():
    chunk_sizes = np.array([10_000, 30_000])
    values = np.linspace(0, 5, 10_000)
    frequencies = np.full(10_000, 3)
    tracemalloc.start()
    try:
        sums = sampling._resample(7, 1, chunk_sizes, values, frequencies, 1001)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 16 * 2**20
    draw_counts = np.random.default_rng(7).multinomial(40_000, [0.25, 0.75], 1001)[:, 1]
    expected = (
        np.random.default_rng([7, 2]).multinomial(draw_counts, frequencies / 30_000)
        @ values
    )
    assert sums == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(("resamples", "level"), [(1000, 0.95), (201, 0.5), (200, 1.0)])
def test_bootstrap_bounds_match_quantiles_of_resampled_means(frame, resamples, level):
    ratings = np.sqrt(np.linspace(0, 25, 32))
    events = frame(
        [event(0, 7, rating) for rating in ratings], schemas.RATING_EVENTS_SCHEMA
    )
    means = (
        np.random.default_rng([7, 1]).multinomial(32, [1 / 32] * 32, resamples)
        @ ratings
        / 32
    )
    low, high = np.quantile(means, [(1 - level) / 2, (1 + level) / 2])
    result = sampling.bootstrap_mean_intervals(events, resamples=resamples, level=level)
    assert_rows(result, [(7, 32, ratings.mean(), low, high)], tolerance=1e-12)


def huber_by_bisection(ratings: np.ndarray) -> float:
    endpoints = []
    for margin in (1e-9, -1e-9):
        low, high = -1.0, 6.0
        for _ in range(45):
            mid = (low + high) / 2
            root_above_mid = (ratings - mid).clip(-1, 1).sum() > margin
            low, high = (mid, high) if root_above_mid else (low, mid)
        endpoints.append(low)
    return sum(endpoints) / 2


def test_robust_means_match_bisection_reference(spark, any_dir):
    expected = [
        (movie_id, len(ratings), ratings.mean(), huber_by_bisection(ratings.to_numpy()))
        for movie_id, ratings in load_valid_events(any_dir).groupby("movie_id").rating
    ]
    assert_rows(
        movie_stats.robust_movie_means(spark, any_dir), expected, tolerance=1e-7
    )


def test_robust_means_handle_small_samples_and_high_precision_ratings(frame):
    rng = np.random.default_rng(7)
    ratings_by_movie = [
        [0, 5],
        [0, 4, 4, 4],
        [0.1] * 7,
        [1, 3],
        [0.1, 2.1],
        [0.7, 2.7, 2.7, 0.7],
    ]
    ratings_by_movie += [
        rng.uniform(0, 5, rng.integers(1, 7)).round(rng.choice([1, 9]))
        for _ in range(300)
    ]
    rows = [
        event(0, movie_id, float(r))
        for movie_id, ratings in enumerate(ratings_by_movie)
        for r in ratings
    ]
    result = collect_sorted_rows(
        movie_stats.compute_huber_means(frame(rows, schemas.RATING_EVENTS_SCHEMA))
    )
    assert [row[3] for row in result[:3]] == [2.5, 11 / 3, 0.1]
    expected = [
        huber_by_bisection(np.array(ratings, dtype=float))
        for ratings in ratings_by_movie
    ]
    assert [row[3] for row in result] == pytest.approx(expected, abs=1e-7)


def test_shift_of_exactly_three_standard_errors_does_not_alert(frame):
    averages = frame(
        [movie(n, avg="3.00", std="0.20") for n in (1, 2, 3)], schemas.AVERAGES_SCHEMA
    )
    rows = [event(0, 1, 3.1), event(0, 2, 2.9), event(0, 3, 3.1001)] * 36
    alerts = movie_stats.detect_rating_shifts(
        averages, frame(rows, schemas.RATING_EVENTS_SCHEMA)
    )
    assert_rows(alerts.select("movie_id", "z_score", "direction"), [(3, 3.003, "up")])


def test_audit_flags_stddev_only_above_theoretical_maximum(frame):
    # Ratings 0 and 5 have a sample standard deviation of 3.54; with many such pairs it nears 2.50.
    cases = [(2, "3.54"), (2, "3.57"), (10**6, "2.50"), (10**6, "2.53"), (1, "9.00")]
    rows = [
        movie(n, avg="2.50", cnt=cnt, std=std) for n, (cnt, std) in enumerate(cases)
    ]
    findings = audits.audit_catalogue(
        frame([*rows, movie(4, "x" * 256)], schemas.AVERAGES_SCHEMA)
    )
    assert_rows(
        findings,
        [
            ("impossible_spread", 1),
            ("impossible_spread", 3),
            ("repeated_id", 4),
            ("long_title", 4),
        ],
    )


def test_fuzzy_title_matches_equal_brute_force_results(spark, any_dir):
    unknown_sql = """SELECT title, count(*) FROM rating_events ANTI JOIN avg_ratings USING (movie_id)
                 WHERE length(title) BETWEEN 5 AND 255 GROUP BY ALL"""
    catalogue_sql = """SELECT row_number() OVER (ORDER BY cnt DESC NULLS LAST, movie_id), movie_id, title
                FROM avg_ratings WHERE title IS NOT NULL"""
    catalogue = [
        (n, m, t.lower(), set(t.lower()))
        for n, m, t in collect_sorted_rows(run_sql(any_dir, catalogue_sql))
    ]
    expected = []
    for title, count in collect_sorted_rows(run_sql(any_dir, unknown_sql)):
        text, chars = title.lower(), set(title.lower())
        candidates = (
            (edit_distance(text, candidate_text), popularity_rank, movie_id)
            for popularity_rank, movie_id, candidate_text, candidate_chars in catalogue
            if abs(len(candidate_text) - len(text)) <= 2
            and len(chars ^ candidate_chars) <= 4
        )
        distance, _, movie_id = min(candidates, default=(3, 0, 0))
        expected.append(
            (title, count, *((movie_id, distance) if distance <= 2 else (None, None)))
        )
    assert_rows(titles.match_unknown_titles(spark, any_dir), expected)
