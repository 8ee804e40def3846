"""Batch DuckDB reference queries that tests compare with the streaming jobs' final output."""

from reeltally.operators.sql import (
    TIMESTAMPED_EVENTS,
    VALID_EVENTS,
    merged,
    period,
    ranking_per_period,
    rounded_stats,
    standings_after,
    totals,
)
from reeltally.sources.sql import ACCEPTED_MESSAGES, DECODED_MESSAGES, PARSED_DUMP_LINES

COLLECTED_RATINGS = (
    f"SELECT movie_id, title, rating, old_rating FROM {ACCEPTED_MESSAGES}"
)

# Exclude rank_diff, which depends on the micro-batch boundaries.
STANDINGS_AFTER_MESSAGES = (
    f"SELECT * EXCLUDE (rank_diff) FROM ({standings_after(ACCEPTED_MESSAGES)})"
)

RUNNING_AVERAGES = f"""
    SELECT movie_id, avg_rating, cnt, n AS new_ratings
    FROM {merged("rating_events")} JOIN {totals("rating_events")} USING (movie_id)"""

HALF_HOUR_STATISTICS = f"""
    SELECT {period("sent_at", 1800)} AS window_start, movie_id, count(*) AS rating_count,
           avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating
    FROM {TIMESTAMPED_EVENTS} GROUP BY ALL"""

TRENDING_MOVIES = f"""
    SELECT window_start,
           (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id))::INT
               AS place,
           movie_id, title, count(*) AS rating_count, avg(rating) AS mean_rating
    FROM (SELECT movie_id, a.title, rating,
                 {period("sent_at", 1800)} - to_minutes(unnest([0, 30, 60, 90])) AS window_start
          FROM {TIMESTAMPED_EVENTS} JOIN avg_ratings a USING (movie_id))
    GROUP BY window_start, movie_id, title QUALIFY place <= 10"""

RATING_BURSTS = f"""
    WITH paused AS (
        SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY movie_id ORDER BY sent_at)
                            + INTERVAL 5 MINUTE AS after_pause
        FROM {TIMESTAMPED_EVENTS})
    SELECT movie_id, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
           count(*) AS rating_count, avg(rating) AS mean_rating
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY movie_id ORDER BY sent_at)
                        AS burst
          FROM paused)
    GROUP BY movie_id, burst HAVING rating_count >= 10"""

LOW_RATING_STREAKS = f"""
    WITH streaks AS (
        SELECT movie_id, run, first(event_id ORDER BY dumped_at, event_id) AS first_event_id,
               min(dumped_at) AS started_at, max(dumped_at) AS ended_at, count(*) AS rating_count
        FROM (SELECT *, count(*) FILTER (rating > 1) OVER (
                            PARTITION BY movie_id ORDER BY dumped_at, event_id) AS run
              FROM {VALID_EVENTS})
        WHERE rating <= 1 GROUP BY movie_id, run HAVING rating_count >= 5)
    SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY run))::INT AS streak_no,
           first_event_id, started_at, ended_at, rating_count
    FROM streaks"""

DISTINCT_MESSAGES = """
    SELECT DISTINCT topic_partition, msg_offset, sent_at, payload FROM review_messages"""

LATE_MESSAGES = f"""
    SELECT topic_partition, msg_offset, sent_at,
           max(sent_at) OVER (PARTITION BY topic_partition ORDER BY msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
           (epoch_us(newest_before) - epoch_us(sent_at)) // 1000000 AS late_seconds
    FROM ({DISTINCT_MESSAGES}) QUALIFY sent_at < newest_before - INTERVAL 30 MINUTE"""

HOURLY_TOPIC_HEALTH = f"""
    SELECT topic_partition, {period("sent_at", 3600)} AS hour_start, count(*) AS deliveries,
           count(reason) AS rejected, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
           min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
    FROM {DECODED_MESSAGES} GROUP BY ALL"""

DUMP_STATISTICS = (
    f"SELECT * FROM {rounded_stats(PARSED_DUMP_LINES)} WHERE rating_count > 0"
)

# Commit boundaries are unspecified, so commit numbers are excluded.
CONSUMED_MESSAGES = f"""
    SELECT DISTINCT topic_partition, msg_offset, reason IS NULL AS accepted
    FROM {DECODED_MESSAGES}"""

TOP_TEN_MOVES = f"""
    WITH timed AS MATERIALIZED (
        SELECT *, max(sent_at) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS reached
        FROM {DECODED_MESSAGES}),
    rating_events AS MATERIALIZED (
        SELECT movie_id, title, rating,
               coalesce(reached, (SELECT min(reached) FROM timed), to_timestamp(0)) AS dumped_at
        FROM timed WHERE reason IS NULL
        UNION ALL SELECT NULL, NULL, NULL, to_timestamp(-1e11)),
    lists AS MATERIALIZED (SELECT * FROM {ranking_per_period(1800)} WHERE new_rank < 10),
    places AS (
        SELECT step, movie_id, earlier.new_rank + 1 AS old_place, lists.new_rank + 1 AS new_place
        FROM (SELECT * REPLACE (step + 1 AS step) FROM lists) earlier
             FULL JOIN lists USING (step, movie_id))
    SELECT start AS cycle_start, movie_id, title,
           CASE WHEN old_place IS NULL THEN 'entered' WHEN new_place IS NULL THEN 'left'
                WHEN new_place < old_place THEN 'climbed' ELSE 'fell' END AS move,
           old_place, new_place
    FROM places JOIN (SELECT DISTINCT step, start FROM lists) USING (step)
         JOIN avg_ratings USING (movie_id)
    WHERE step > 1 AND old_place IS DISTINCT FROM new_place"""
