"""DuckDB SQL fragments for the merge, ranking and report rules.

The ``sql`` modules are reference implementations of the jobs, written for clarity rather than
scale. They are only used by the tests, to verify job output.
"""


def round_half_up(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, ties away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"({denominator})::HUGEINT"
    return f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)))"


def cents(value: str) -> str:
    """Return SQL that converts a number to hundredths, rounding its decimal string half up."""
    return f"(TRY_CAST(({value})::VARCHAR AS DECIMAL(12, 2)) * 100)::HUGEINT"


def cents_to_average(average_cents: str) -> str:
    return f"(({average_cents})::DECIMAL(12, 0) * 0.01)::DECIMAL(3, 2)"


def period(timestamp: str, seconds: int) -> str:
    """Return SQL that truncates a timestamp to the start of its UTC period."""
    return f"to_timestamp(floor(epoch_us({timestamp}) / {seconds}e6) * {seconds})"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def merged_average(count: str, total: str) -> str:
    """Return SQL for stored movie ``a``'s average after ``count`` ratings totalling ``total`` cents."""
    stored_total = (
        f"CASE WHEN a.cnt > 0 THEN {cents('a.avg_rating')} * a.cnt ELSE 0 END"
    )
    new_average = cents_to_average(
        round_half_up(f"{stored_total} + {total}", f"greatest(a.cnt, 0) + {count}")
    )
    return f"CASE WHEN {count} > 0 THEN {new_average} ELSE a.avg_rating END"


def merged_count(count: str) -> str:
    """Return SQL for stored movie ``a``'s rating count after adding ``count`` ratings."""
    return f"(CASE WHEN {count} > 0 THEN greatest(a.cnt, 0) + {count} ELSE a.cnt END)::BIGINT"


def counted(ratings: str) -> str:
    """Return SQL for the valid ratings that match a stored movie, with their value in ``cents``."""
    return f"""(
        SELECT r.*, {cents("r.rating")} AS cents
        FROM {ratings} r JOIN avg_ratings a ON a.movie_id = r.movie_id AND a.title = r.title
        WHERE r.rating BETWEEN 0 AND 5)"""


def totals(ratings: str) -> str:
    """Return SQL for the count ``n`` and ``total`` cents of valid ratings per stored movie."""
    return f"""(
        SELECT movie_id, count(*) AS n, sum(cents) AS total FROM {counted(ratings)} GROUP BY 1)"""


def merged(ratings: str) -> str:
    """Return SQL for the stored averages after merging ``ratings``."""
    return f"""(
        SELECT a.movie_id, a.title, {merged_average("n", "total")} AS avg_rating, a.rating_std,
               {merged_count("n")} AS cnt, a.release_year
        FROM avg_ratings a LEFT JOIN {totals(ratings)} t USING (movie_id))"""


def rounded_stats(ratings: str) -> str:
    """Return SQL for the count, mean and sample stddev (two decimals) per movie id and title."""
    scaled_variance = "4 * (n * squares - total * total) // nullif(n * (n - 1), 0)"
    return f"""(
        SELECT movie_id, title, n AS rating_count, {round_half_up("total", "n")} / 100 AS mean_rating,
               floor((floor(sqrt({scaled_variance})) + 1) / 2) / 100 AS std_rating
        FROM (SELECT movie_id, title, count(c) AS n, sum(c) AS total, sum(c * c) AS squares
              FROM (SELECT *, CASE WHEN rating BETWEEN 0 AND 5 THEN {cents("rating")} END AS c
                    FROM {ratings})
              GROUP BY ALL))"""


RANKING_ORDER = "avg_rating DESC NULLS LAST, movie_id"

VALID_EVENTS = """(
    SELECT * FROM rating_events WHERE movie_id IS NOT NULL AND rating BETWEEN 0 AND 5)"""

TIMESTAMPED_EVENTS = f"(SELECT * FROM {VALID_EVENTS} WHERE sent_at IS NOT NULL)"

DEDUPLICATED_RANKS = """(
    SELECT * FROM movie_ranks WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY movie_rank NULLS LAST, rank_diff NULLS LAST) = 1)"""


def ranked_movies(averages: str) -> str:
    """Return SQL for the qualifying movies with their ``new_rank``."""
    return f"""(
        SELECT *, (row_number() OVER (ORDER BY {RANKING_ORDER}) - 1)::INT AS new_rank
        FROM {averages} WHERE cnt > 5000)"""


def ranking_per_period(seconds: int) -> str:
    """Return SQL for the full ranking at the end of each ``dumped_at`` period that has events."""
    period_start = period("dumped_at", seconds)
    return f"""(
        WITH periods AS (
            SELECT start, row_number() OVER (ORDER BY start) AS step
            FROM (SELECT DISTINCT {period_start} AS start FROM rating_events)),
        added AS (
            SELECT movie_id, {period_start} AS start, count(*) AS n, sum(cents) AS total
            FROM {counted("rating_events")} GROUP BY ALL),
        so_far AS (
            SELECT a.*, p.*, sum(n) OVER w AS n, sum(total) OVER w AS total
            FROM avg_ratings a JOIN periods p ON true LEFT JOIN added USING (movie_id, start)
            WINDOW w AS (PARTITION BY a.movie_id ORDER BY step))
        SELECT *, (row_number() OVER (PARTITION BY step ORDER BY {RANKING_ORDER}) - 1)::INT AS new_rank
        FROM (SELECT movie_id, start, step, {merged_average("n", "total")} AS avg_rating
              FROM so_far a WHERE {merged_count("n")} > 5000))"""


def reranked(averages: str) -> str:
    """Return SQL for the rank table after reranking ``averages``."""
    return f"""(
        SELECT movie_id, coalesce(new_rank, r.movie_rank) AS movie_rank,
               CASE WHEN new_rank IS NULL THEN rank_diff
                    ELSE r.movie_rank - new_rank END AS rank_diff
        FROM {DEDUPLICATED_RANKS} r LEFT JOIN {ranked_movies(averages)} USING (movie_id))"""


def standings_after(ratings: str) -> str:
    """Return SQL for every movie's average, count and rank columns after one merge and rerank."""
    return f"""
        WITH merged AS {merged(ratings)}
        SELECT movie_id, avg_rating, cnt, movie_rank, rank_diff
        FROM merged LEFT JOIN {reranked("merged")} USING (movie_id)"""


def reports(averages: str, ranks: str) -> str:
    """Return SQL for the union of the three reports."""
    report_specs = [
        ("top_10_movies", "movie_rank NULLS FIRST", "NULL::INT"),
        ("top_10_trending", "r.rank_diff DESC NULLS LAST", "r.rank_diff"),
        ("bot_10_trending", "r.rank_diff NULLS FIRST", "r.rank_diff"),
    ]
    return " UNION ALL ".join(
        f"""(SELECT '{name}' AS report,
                    row_number() OVER (ORDER BY {order}, movie_id)::INT AS place,
                    title, avg_rating, release_year, {rank_diff} AS rank_diff
             FROM {averages} a JOIN {ranks} r USING (movie_id) QUALIFY place <= 10)"""
        for name, order, rank_diff in report_specs
    )
