"""Tests for the history and leaderboard jobs against hand-computed results for three movies.

Movie 1 starts at 4.00 from 4 ratings, movie 2 at 3.00 from 3, and movie 3 at 5.00 from 1. A movie
needs at least three ratings to be ranked. New ratings arrive in three cycles:

* day 0, 00:00: movie 1 is rated 0 twice, and its average falls to 16 / 6 = 2.67;
* day 0, 01:00: movie 3 is rated 2, and its average falls to 7 / 2 = 3.50;
* day 1, 00:00: movie 1 is rated 5 twice (26 / 8 = 3.25); movie 3 is rated 1 (8 / 3 = 2.67).
"""

from decimal import Decimal as D

import pytest

from reeltally import schemas
from reeltally.analytics import history, leaderboards
from reeltally.rules import RankingPolicy
from tests.support import assert_rows, at, event, movie

TOP_ONE = RankingPolicy(threshold=2, report_size=1)
DAY_0, DAY_1 = at().date(), at(days=1).date()


@pytest.fixture
def averages(frame):
    movies = [(1, "4.00", 4, 1994), (2, "3.00", 3, 1994), (3, "5.00", 1, 1999)]
    rows = [
        movie(movie_id, avg=avg, cnt=cnt, year=year)
        for movie_id, avg, cnt, year in movies
    ]
    return frame(rows, schemas.AVERAGES_SCHEMA)


@pytest.fixture
def tables(frame, averages):
    ratings = [(1, 0, 4, at()), (1, 0, 4, at()), (3, 2, 5, at(60))]
    ratings += [(1, 5, 4, at(days=1)), (1, 5, 2.67, at(days=1)), (3, 1, 5, at(days=1))]
    rows = [
        event(event_id, movie_id, float(rating), old=float(old_avg), sent=ts, dumped=ts)
        for event_id, (movie_id, rating, old_avg, ts) in enumerate(ratings)
    ]
    return averages, frame(rows, schemas.RATING_EVENTS_SCHEMA)


def test_builds_scd2_history_of_averages(tables):
    assert_rows(
        history.build_average_versions(*tables),
        [
            (1, at(30), at(30, 1), 2, D("2.67"), 6),
            (1, at(30, 1), None, 2, D("3.25"), 8),
            (3, at(90), at(30, 1), 1, D("3.50"), 2),
            (3, at(30, 1), None, 1, D("2.67"), 3),
        ],
    )


def test_sender_lag_detects_stale_averages(tables, monkeypatch):
    monkeypatch.setattr(history, "CYCLE_CHUNK_BITS", 2)
    assert_rows(
        history.compute_sender_lag(*tables),
        [(1, 4, 1, D("1.33")), (3, 2, 1, D("1.50"))],
    )


def test_computes_daily_rankings(tables):
    assert_rows(
        history.compute_daily_rankings(*tables, threshold=2),
        [
            (DAY_0, 2, D("3.00"), 0, None),
            (DAY_0, 1, D("2.67"), 1, None),
            (DAY_1, 1, D("3.25"), 0, 1),
            (DAY_1, 2, D("3.00"), 1, -1),
            (DAY_1, 3, D("2.67"), 2, None),
        ],
    )


def test_finds_top_n_streaks(tables):
    streaks = history.find_top_n_streaks(*tables, TOP_ONE)
    assert_rows(streaks, [(2, at(), at(60), 2, 0), (1, at(days=1), at(days=1), 1, 0)])


def test_finds_rating_that_crosses_ranking_threshold(tables):
    assert_rows(
        history.find_qualifying_ratings(*tables, threshold=2),
        [(3, 1, 5, at(days=1), 3)],
    )


def test_computes_legacy_drift_from_stale_counts(tables):
    # (2.67 * 4 + 10) / 6 = 3.45, and (3.50 * 1 + 1) / 2 = 2.25.
    assert_rows(
        history.compute_legacy_drift(*tables),
        [
            (1, 2, D("3.45"), D("3.25"), D("0.20")),
            (3, 2, D("2.25"), D("2.67"), D("-0.42")),
        ],
    )


def test_ranks_top_movies_per_release_year(averages):
    assert_rows(
        leaderboards.rank_by_release_year(
            averages, RankingPolicy(threshold=0, report_size=1)
        ),
        [(1994, 0, 1, "T", D("4.00"), 1), (1999, 0, 3, "T", D("5.00"), 0)],
    )


def test_bayesian_average_shrinks_toward_global_mean(averages):
    # The global mean is 30 / 8 = 3.75, so a prior weight of 4 adds 15 to each movie's rating sum.
    ranking = leaderboards.rank_by_bayesian_average(averages, prior_weight=4).drop(
        "avg_rating", "cnt"
    )
    assert_rows(ranking, [(3, D("4"), 0), (1, D("3.875"), 1), (2, D("3.428571"), 2)])


def test_era_rollup_aggregates_by_year_decade_and_overall(tables):
    assert_rows(
        leaderboards.build_era_rollup(*tables, threshold=2),
        [
            ("year", 1990, 1994, 2, 2, 25 / 7, 4, 2.5),
            ("year", 1990, 1999, 1, 0, 5.0, 2, 1.5),
            ("decade", 1990, None, 3, 2, 3.75, 6, 13 / 6),
            ("all", None, None, 3, 2, 3.75, 6, 13 / 6),
        ],
    )
