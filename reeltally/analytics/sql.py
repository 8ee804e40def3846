"""DuckDB reference queries over the input tables, used to test the exact analytics jobs."""

from reeltally.operators.sql import (
    TIMESTAMPED_EVENTS,
    VALID_EVENTS,
    cents_to_average,
    cents,
    counted,
    round_half_up,
    merged,
    merged_average,
    merged_count,
    ranked_movies,
    period,
    ranking_per_period,
    utc_day,
)

_CYCLE_TOTALS = f"""(
    SELECT movie_id, {period("dumped_at", 1800)} AS start, count(*) AS n, sum(cents) AS total
    FROM {counted("rating_events")} GROUP BY ALL)"""

AVERAGE_VERSIONS = f"""
    SELECT movie_id, start + INTERVAL 30 MINUTE AS valid_from,
           next_start + INTERVAL 30 MINUTE AS valid_to, n AS added,
           {merged_average("all_n", "all_total")} AS avg_rating, {merged_count("all_n")} AS cnt
    FROM (SELECT *, lead(start) OVER w AS next_start, sum(n) OVER w AS all_n,
                 sum(total) OVER w AS all_total
          FROM {_CYCLE_TOTALS} WINDOW w AS (PARTITION BY movie_id ORDER BY start))
         JOIN avg_ratings a USING (movie_id)"""

SENDER_LAG = f"""
    WITH versions AS ({AVERAGE_VERSIONS}),
    claims AS (
        SELECT * FROM rating_events WHERE old_rating BETWEEN 0 AND 5 AND sent_at IS NOT NULL),
    gaps AS (
        SELECT c.movie_id, abs({cents("c.old_rating")} - 100 * CASE
                   WHEN v.movie_id IS NULL THEN a.avg_rating ELSE v.avg_rating END) AS gap
        FROM claims c JOIN avg_ratings a ON a.movie_id = c.movie_id
             ASOF LEFT JOIN versions v ON v.movie_id = c.movie_id AND c.sent_at >= v.valid_from)
    SELECT movie_id, count(*) AS checked, count(*) FILTER (gap > 0) AS stale,
           (max(gap)::BIGINT * 0.01)::DECIMAL(4, 2) AS max_gap
    FROM gaps WHERE gap IS NOT NULL GROUP BY ALL"""

DAILY_RANKINGS = f"""
    SELECT {utc_day("start")} AS dump_day, movie_id, avg_rating, new_rank AS movie_rank,
           lag(new_rank) OVER (PARTITION BY movie_id ORDER BY step) - new_rank AS rank_diff
    FROM {ranking_per_period(86400)}"""

TOP_N_STREAKS = f"""
    SELECT movie_id, min(start) AS first_cycle, max(start) AS last_cycle, count(*) AS cycles,
           min(new_rank) AS best_rank
    FROM (SELECT *, step - row_number() OVER (PARTITION BY movie_id ORDER BY step) AS spell
          FROM {ranking_per_period(1800)} WHERE new_rank < 10)
    GROUP BY movie_id, spell"""

QUALIFYING_RATINGS = f"""
    SELECT movie_id, greatest(cnt, 0) AS start_cnt, event_id, dumped_at AS crossed_at,
           start_cnt + count(*) OVER (PARTITION BY movie_id) AS final_cnt
    FROM {counted("rating_events")} JOIN avg_ratings USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY dumped_at, event_id)
            = 5001 - start_cnt"""

_LEGACY_STEP = round_half_up(
    f"r.average * r.cnt + {round_half_up('c.total', 'c.n')} * c.n", "r.cnt + c.n"
)

LEGACY_DRIFT = f"""
    WITH RECURSIVE cycles AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY start) AS step
        FROM {_CYCLE_TOTALS}),
    replay AS (
        SELECT movie_id, cnt, 0::BIGINT AS step, {cents("avg_rating")} AS average
        FROM avg_ratings WHERE cnt > 0 AND avg_rating IS NOT NULL
        UNION ALL
        SELECT r.movie_id, r.cnt, c.step, {_LEGACY_STEP}
        FROM replay r JOIN cycles c ON c.movie_id = r.movie_id AND c.step = r.step + 1)
    SELECT movie_id, cycles, legacy_rating, avg_rating AS exact_rating,
           (legacy_rating - avg_rating)::DECIMAL(4, 2) AS drift
    FROM (SELECT movie_id, max(step) AS cycles,
                 {cents_to_average("arg_max(average, step)")} AS legacy_rating
          FROM replay WHERE step > 0 GROUP BY movie_id)
         JOIN {merged("rating_events")} USING (movie_id)"""

_STAR_COUNTS = ", ".join(f"count(*) FILTER (star = {n}) AS stars_{n}" for n in range(6))

RATING_DISTRIBUTIONS = f"""
    SELECT movie_id, count(*) AS rating_count, {_STAR_COUNTS},
           first(star ORDER BY same_star DESC, star) AS top_star,
           max(rating) FILTER (k = ceil(n / 4)) AS q1_rating,
           max(rating) FILTER (k = ceil(n / 2)) AS median_rating,
           max(rating) FILTER (k = ceil(3 * n / 4)) AS q3_rating
    FROM (SELECT *, ceil(rating)::INT AS star, count(*) OVER (PARTITION BY movie_id) AS n,
                 count(*) OVER (PARTITION BY movie_id, ceil(rating)::INT) AS same_star,
                 row_number() OVER (PARTITION BY movie_id ORDER BY rating) AS k
          FROM {VALID_EVENTS})
    GROUP BY movie_id"""

TRAILING_AVERAGES = f"""
    SELECT movie_id, hour_start, hour_count, (sum(hour_count) OVER w)::BIGINT AS day_count,
           sum(total) OVER w / day_count AS day_mean
    FROM (SELECT movie_id, {period("sent_at", 3600)} AS hour_start, count(*) AS hour_count,
                 sum(rating) AS total
          FROM {TIMESTAMPED_EVENTS} GROUP BY ALL)
    WINDOW w AS (PARTITION BY movie_id ORDER BY epoch(hour_start) RANGE 23 * 3600 PRECEDING)"""

DECAYED_MEANS = f"""
    SELECT movie_id, count(*) AS rating_count, max(sent_at) AS last_sent, sum(weight) AS weight_sum,
           sum(weight * rating) / sum(weight) AS decayed_mean
    FROM (SELECT *, 0.5 ** ((max(epoch_us(sent_at)) OVER (PARTITION BY movie_id)
                             - epoch_us(sent_at)) / 86400e6) AS weight
          FROM {TIMESTAMPED_EVENTS})
    GROUP BY movie_id"""

RATING_SHIFTS = f"""
    SELECT movie_id, avg_rating, count(*) AS rating_count, avg(rating) AS batch_mean,
           (batch_mean - avg_rating) * sqrt(rating_count) / rating_std AS z_score,
           CASE WHEN z_score > 0 THEN 'up' ELSE 'down' END AS direction
    FROM {VALID_EVENTS} JOIN avg_ratings USING (movie_id) WHERE rating_std > 0
    GROUP BY movie_id, avg_rating, rating_std
    HAVING rating_count >= 30 AND round(abs(z_score), 10) > 3"""

RELEASE_YEAR_RANKING = f"""
    SELECT release_year,
           (row_number() OVER (PARTITION BY release_year ORDER BY new_rank) - 1)::INT AS year_rank,
           movie_id, title, avg_rating, new_rank AS movie_rank
    FROM {ranked_movies("avg_ratings")} WHERE release_year IS NOT NULL QUALIFY year_rank < 10"""

BAYESIAN_RANKING = f"""
    WITH used AS (
        SELECT *, {cents("avg_rating")} * cnt AS total FROM avg_ratings
        WHERE cnt > 0 AND avg_rating BETWEEN 0 AND 5),
    overall AS (SELECT {round_half_up("sum(total)", "sum(cnt)")} AS mean FROM used)
    SELECT *, (row_number() OVER (ORDER BY score DESC, movie_id) - 1)::INT AS score_rank
    FROM (SELECT movie_id, avg_rating, cnt,
                 ({round_half_up("(total + 5000 * (FROM overall)) * 10000", "cnt + 5000")}::BIGINT
                  * 0.000001)::DECIMAL(7, 6) AS score
          FROM used)"""

ERA_ROLLUP = f"""
    SELECT ['year', 'decade', NULL, 'all'][grouping(decade, release_year) + 1] AS grain, decade,
           release_year, count(*) AS movie_count, count(*) FILTER (cnt > 5000) AS ranked_count,
           sum(avg_rating::DOUBLE * weight) / sum(weight) AS stored_mean,
           coalesce(sum(n), 0)::BIGINT AS new_count, sum(total) / sum(n) AS new_mean
    FROM (SELECT *, (floor(release_year / 10) * 10)::INT AS decade,
                 CASE WHEN cnt > 0 AND avg_rating IS NOT NULL THEN cnt END AS weight
          FROM avg_ratings)
         LEFT JOIN (SELECT movie_id, count(*) AS n, sum(rating) AS total
                    FROM {VALID_EVENTS} GROUP BY ALL) USING (movie_id)
    GROUP BY ROLLUP (decade, release_year)"""

CATALOGUE_FINDINGS = """
    SELECT 'repeated_id' AS finding, movie_id FROM avg_ratings GROUP BY ALL HAVING count(*) > 1
    UNION SELECT 'no_title', movie_id FROM avg_ratings WHERE title IS NULL
    UNION SELECT 'long_title', movie_id FROM avg_ratings WHERE length(title) > 255
    UNION SELECT 'bad_count', movie_id FROM avg_ratings WHERE (cnt >= 0) IS NOT TRUE
    UNION SELECT 'lost_average', movie_id FROM avg_ratings WHERE avg_rating IS NULL AND cnt > 0
    UNION SELECT 'impossible_average', movie_id FROM avg_ratings
          WHERE avg_rating NOT BETWEEN 0 AND 5
    UNION SELECT 'impossible_spread', movie_id FROM avg_ratings
          WHERE rating_std < 0 OR avg_rating BETWEEN 0 AND 5 AND cnt > 1
            AND (rating_std - 0.01) * (rating_std - 0.01) * (cnt::HUGEINT - 1)
                > (5.01 - avg_rating) * (avg_rating + 0.01) * cnt::HUGEINT"""

RANK_FINDINGS = """
    WITH named AS (SELECT * FROM movie_ranks WHERE movie_id IS NOT NULL),
    findings (finding, movie_id) AS (
        SELECT 'null_id', movie_id FROM movie_ranks WHERE movie_id IS NULL
        UNION SELECT 'repeated_id', movie_id FROM named GROUP BY movie_id HAVING count(*) > 1
        UNION SELECT 'unknown_movie', movie_id FROM named ANTI JOIN avg_ratings USING (movie_id)
        UNION SELECT 'stale', movie_id FROM named JOIN avg_ratings USING (movie_id)
              WHERE (cnt > 5000) IS NOT TRUE
        UNION SELECT 'unlisted', movie_id FROM avg_ratings ANTI JOIN named USING (movie_id)
              WHERE cnt > 5000
        UNION SELECT 'null_rank', movie_id FROM named WHERE movie_rank IS NULL
        UNION SELECT 'shared_rank', movie_id FROM named WHERE movie_rank IN (
              SELECT movie_rank FROM named GROUP BY ALL HAVING count(DISTINCT movie_id) > 1))
    SELECT *, (SELECT count(*) FROM movie_ranks r WHERE r.movie_id IS NOT DISTINCT FROM f.movie_id)
                  AS rank_rows
    FROM findings f"""

RANK_CORRELATION = """
    WITH movies AS (
        SELECT movie_id, avg_rating, min(movie_rank)::BIGINT AS place
        FROM avg_ratings JOIN movie_ranks USING (movie_id)
        WHERE cnt > 5000 AND avg_rating IS NOT NULL AND movie_rank IS NOT NULL GROUP BY ALL),
    pairs AS (
        SELECT sign(a.avg_rating - b.avg_rating) AS by_average, sign(b.place - a.place) AS by_rank
        FROM movies a JOIN movies b ON a.movie_id < b.movie_id)
    SELECT (SELECT count(*) FROM movies) AS movie_count,
           count(*) FILTER (by_average * by_rank > 0) AS concordant,
           count(*) FILTER (by_average * by_rank < 0) AS discordant,
           count(*) FILTER (by_rank = 0) AS tied_rank,
           count(*) FILTER (by_average = 0) AS tied_average,
           (concordant - discordant)
               / nullif(sqrt((count(*) - tied_rank)::DOUBLE * (count(*) - tied_average)), 0) AS tau
    FROM pairs"""

DAILY_VIOLATIONS = f"""
    SELECT {utc_day("dumped_at")} AS dump_day, count(*) AS row_count,
           count(*) FILTER (movie_id IS NULL) AS null_ids,
           count(*) FILTER (coalesce(title, '') = '') AS empty_titles,
           count(*) FILTER (length(title) > 255) AS long_titles,
           count(*) FILTER (rating IS NULL OR isnan(rating)) AS missing_ratings,
           count(*) FILTER (NOT isnan(rating) AND rating NOT BETWEEN 0 AND 5) AS out_of_range,
           count(*) FILTER (rating BETWEEN 0 AND 5 AND rating <> floor(rating)) AS fractional,
           count(*) FILTER (dumped_at > sent_at + INTERVAL 30 MINUTE) AS late,
           count(*) FILTER (delivery > 1) AS repeats
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY dumped_at) AS delivery
          FROM rating_events)
    GROUP BY ALL"""

MISSING_OFFSETS = """
    SELECT topic_partition, lag(msg_offset) OVER w + 1 AS first_missing,
           msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
           lag(sent_at) OVER w AS sent_before, sent_at AS sent_after
    FROM review_messages WINDOW w AS (PARTITION BY topic_partition ORDER BY msg_offset)
    QUALIFY missing_count > 0"""


def _title_key(title: str) -> str:
    return rf"trim(regexp_replace(lower({title}), '[ \t\n\r]+', ' ', 'g'), ' ')"


RECOVERED_AVERAGES = f"""
    WITH repaired AS (
        SELECT e.movie_id, a.title, rating, e.title <> a.title AS was_lost
        FROM {VALID_EVENTS} e JOIN avg_ratings a ON a.movie_id = e.movie_id
        WHERE {_title_key("e.title")} = {_title_key("a.title")})
    SELECT movie_id, recovered, strict.avg_rating AS strict_rating, lenient.avg_rating, lenient.cnt
    FROM (SELECT movie_id, count(*) AS recovered FROM repaired WHERE was_lost GROUP BY ALL)
         JOIN {merged("rating_events")} strict USING (movie_id)
         JOIN {merged("repaired")} lenient USING (movie_id)"""

DUPLICATE_TITLES = f"""
    SELECT {_title_key("title")} AS title_key,
           count(*) AS movie_count, count(DISTINCT release_year) AS year_count,
           first(movie_id ORDER BY cnt DESC NULLS LAST, movie_id) AS main_movie_id,
           coalesce(sum(weight), 0)::BIGINT AS pooled_cnt,
           {cents_to_average(round_half_up("sum(average * weight)", "sum(weight)"))} AS pooled_rating
    FROM (SELECT *, {cents("avg_rating")} AS average,
                 CASE WHEN cnt > 0 AND avg_rating IS NOT NULL THEN cnt END AS weight
          FROM avg_ratings)
    GROUP BY title_key HAVING title_key <> '' AND movie_count > 1"""

ALIAS_GROUPS = """
    WITH RECURSIVE carried AS MATERIALIZED (
        SELECT movie_id, title FROM rating_events WHERE movie_id IS NOT NULL
        UNION SELECT movie_id, title FROM avg_ratings),
    links AS MATERIALIZED (
        SELECT DISTINCT a.movie_id AS a, b.movie_id AS b
        FROM carried a JOIN carried b USING (title) WHERE title <> ''),
    reached (movie_id, origin) AS (
        SELECT movie_id, movie_id FROM carried
        UNION SELECT b, origin FROM reached JOIN links ON a = movie_id WHERE origin < b)
    SELECT movie_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM reached GROUP BY movie_id"""
