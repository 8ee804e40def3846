"""DuckDB reference queries that compute the batch jobs' expected results from the input tables, for tests."""

from reeltally.operators.sql import (
    RANKING_ORDER,
    DEDUPLICATED_RANKS,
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
    reports,
    reranked,
    rounded_stats,
    standings_after,
    totals,
    utc_day,
)
from reeltally.sources.sql import (
    ACCEPTED_MESSAGES,
    VALIDATED_AVERAGE_LINES,
    DECODED_MESSAGES,
    ENDS_RECORD,
    LOADED_AVERAGES,
    LOADED_RANKS,
    NAMED_REVIEWS,
    PARSED_DUMP_LINES,
    STARTS_RECORD,
    parse_dump_lines,
)

FAULTY_AVERAGE_LINES = f"""
    SELECT file_name, line_no, reason FROM {VALIDATED_AVERAGE_LINES} WHERE reason IS NOT NULL"""

BULK_LOADED_AVERAGES = f"SELECT * FROM {LOADED_AVERAGES}"

BULK_LOADED_RANKS = f"SELECT * FROM {LOADED_RANKS}"

FIRST_TOP_TEN = f"""
    SELECT title, avg_rating::DECIMAL(5, 2) AS avg_rating, release_year, movie_rank
    FROM {LOADED_AVERAGES} JOIN {LOADED_RANKS} USING (movie_id)
    ORDER BY movie_rank NULLS FIRST, movie_id LIMIT 10"""

REFRESHED_CATALOGUE = f"""
    WITH export AS {LOADED_AVERAGES}
    SELECT *, 'inserted' AS outcome FROM export ANTI JOIN avg_ratings USING (movie_id)
    UNION ALL
    SELECT *, 'absent' FROM avg_ratings ANTI JOIN export USING (movie_id)
    UNION ALL
    SELECT movie_id, coalesce(e.title, a.title), a.avg_rating, a.rating_std, a.cnt,
           coalesce(e.release_year, a.release_year),
           CASE WHEN coalesce(e.title, a.title) IS DISTINCT FROM a.title
                  OR coalesce(e.release_year, a.release_year) IS DISTINCT FROM a.release_year
                THEN 'updated' ELSE 'unchanged' END
    FROM avg_ratings a JOIN export e USING (movie_id)"""

BATCH_STATISTICS = f"""
    SELECT movie_id, title, mean_rating, std_rating, rating_count
    FROM {rounded_stats("rating_events")}"""

REFERENCED_MOVIES = "SELECT * FROM avg_ratings SEMI JOIN rating_events USING (movie_id)"

UNMERGEABLE_RATINGS = """
    SELECT event_id, e.movie_id, e.title, rating,
           CASE WHEN (rating BETWEEN 0 AND 5) IS NOT TRUE THEN 'bad_rating'
                WHEN e.movie_id IS NULL THEN 'no_movie_id'
                WHEN a.movie_id IS NULL THEN 'unknown_movie'
                WHEN (e.title = a.title) IS NOT TRUE THEN 'title_mismatch' END AS reason,
           a.title AS stored_title
    FROM rating_events e LEFT JOIN avg_ratings a ON a.movie_id = e.movie_id
    WHERE reason IS NOT NULL"""

AVERAGES_AFTER_EVENTS = f"SELECT * FROM {merged('rating_events')}"

LEGACY_AVERAGES = f"""
    SELECT movie_id, n AS rating_count, {cents_to_average("mean")} AS mean_rating, w + n AS new_count,
           {cents_to_average(round_half_up(cents("avg_rating") + " * w + mean * n", "w + n"))} AS avg_rating,
           cnt
    FROM (SELECT *, {round_half_up("total", "n")} AS mean, CASE WHEN cnt >= 0 THEN cnt END AS w
          FROM avg_ratings JOIN {totals("rating_events")} USING (movie_id))"""

POOLED_MEAN_AND_STD = f"""
    WITH batch AS (
        SELECT movie_id, count(*) AS n, avg(cents) / 100 AS m,
               var_pop(cents) * count(*) / 10000 AS deviations
        FROM {counted("rating_events")} GROUP BY ALL),
    paired AS (
        SELECT *, greatest(cnt, 0) AS w, avg_rating::DOUBLE AS a,
               CASE WHEN cnt = 1 THEN 0 ELSE rating_std::DOUBLE END AS s
        FROM batch JOIN avg_ratings USING (movie_id))
    SELECT movie_id, w + n AS cnt,
           CASE WHEN w = 0 THEN m ELSE (a * w + m * n) / (w + n) END AS mean_rating,
           sqrt(CASE WHEN w = 0 THEN deviations
                     ELSE (w - 1) * s * s + deviations + (a - m) ** 2 * w * n / (w + n) END
                / nullif(w + n - 1, 0)) AS rating_std
    FROM paired"""

AVERAGES_WITH_NEW_MOVIES = f"""
    WITH batch AS (
        SELECT movie_id, count(*) AS n, sum({cents("rating")}) AS total
        FROM {VALID_EVENTS} GROUP BY ALL),
    usual AS (
        SELECT movie_id, title FROM {VALID_EVENTS} WHERE length(title) BETWEEN 1 AND 255
        GROUP BY movie_id, title
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, title) = 1)
    SELECT coalesce(a.movie_id, b.movie_id) AS movie_id,
           CASE WHEN a.movie_id IS NULL THEN u.title ELSE a.title END AS title,
           {merged_average("n", "total")} AS avg_rating, rating_std,
           {merged_count("n")} AS cnt, release_year,
           CASE WHEN a.movie_id IS NULL THEN 'inserted'
                WHEN n > 0 THEN 'updated' ELSE 'kept' END AS outcome
    FROM avg_ratings a FULL JOIN batch b ON a.movie_id = b.movie_id
         LEFT JOIN usual u ON u.movie_id = b.movie_id"""

RANKING_PREVIEW = f"""
    SELECT movie_id, title, avg_rating, cnt, movie_rank AS stored_rank, new_rank,
           movie_rank - new_rank AS rank_diff
    FROM {ranked_movies("avg_ratings")} LEFT JOIN {DEDUPLICATED_RANKS} USING (movie_id)"""

UPDATED_RANKS = f"SELECT * FROM {reranked('avg_ratings')}"

UPSERTED_RANKS = f"""
    SELECT coalesce(r.movie_id, n.movie_id) AS movie_id,
           coalesce(new_rank, r.movie_rank) AS movie_rank,
           CASE WHEN new_rank IS NULL THEN rank_diff ELSE r.movie_rank - new_rank END AS rank_diff,
           CASE WHEN new_rank IS NULL THEN 'kept'
                WHEN r.movie_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM {DEDUPLICATED_RANKS} r
         FULL JOIN {ranked_movies(merged("rating_events"))} n ON r.movie_id = n.movie_id"""

STORED_REPORTS = reports("avg_ratings", "movie_ranks")

AVERAGES_AFTER_DUMPS = f"SELECT * FROM {merged(PARSED_DUMP_LINES)}"

REPORTS_AFTER_DUMPS = f"""
    WITH merged AS {merged(PARSED_DUMP_LINES)}, ranks AS {reranked("merged")}
    SELECT * FROM ({reports("merged", "ranks")})"""

STANDINGS_AFTER_PENDING_DUMPS = standings_after(
    f"(SELECT * FROM {PARSED_DUMP_LINES} ANTI JOIN applied_files USING (file_name))"
)

TYPED_DUMP_LINES = f"SELECT * EXCLUDE (line_text) FROM {PARSED_DUMP_LINES}"

DUMP_FILE_SUMMARIES = rf"""
    SELECT file_name,
           try_strptime(regexp_extract(file_name, '^ratings_dump_([0-9]{{14}})\.csv$', 1) || '+00',
                        '%Y%m%d%H%M%S%z') AS flushed_at,
           count(*) AS line_count, count(*) FILTER (status = 'ok') AS rating_count,
           sum(strlen(line_text) + 1)::BIGINT AS byte_count,
           (SELECT min(applied_at) FROM applied_files m WHERE m.file_name = d.file_name)
               AS applied_at
    FROM {PARSED_DUMP_LINES} d GROUP BY file_name"""

DRAIN_OUTCOMES = """
    SELECT file_name,
           CASE WHEN lines IS NULL THEN 'missing' WHEN file_name[1] IN ('_', '.') THEN 'hidden'
                WHEN listed THEN 'deleted' ELSE 'kept' END AS outcome,
           coalesce(lines, 0) AS line_count, outcome IN ('hidden', 'kept') AS still_there
    FROM (SELECT file_name, count(*) AS lines FROM dump_lines GROUP BY ALL)
         FULL JOIN (SELECT DISTINCT file_name, true AS listed FROM applied_files)
         USING (file_name)"""

_APPLIED_DUMP_LINES = f"""(
    SELECT * FROM {PARSED_DUMP_LINES} SEMI JOIN applied_files USING (file_name))"""

AVERAGES_AFTER_RETRACTION = f"""
    WITH attempted AS (
        SELECT *, {round_half_up(cents("avg_rating") + " * cnt - total", "cnt - n")} AS remaining,
               (cnt - n >= 1 AND remaining BETWEEN 0 AND 500) IS NOT TRUE AS refused
        FROM avg_ratings JOIN {totals(_APPLIED_DUMP_LINES)} USING (movie_id))
    SELECT movie_id, n AS retracted, refused,
           CASE WHEN refused THEN avg_rating ELSE {cents_to_average("remaining")} END AS avg_rating,
           CASE WHEN refused THEN cnt ELSE cnt - n END AS cnt
    FROM attempted"""

STANDINGS_AFTER_ALL_CYCLES = f"""
    WITH moves AS (
        SELECT movie_id, new_rank,
               lag(new_rank, 1, movie_rank) OVER w - new_rank AS climbed
        FROM {ranking_per_period(1800)} JOIN {DEDUPLICATED_RANKS} USING (movie_id)
        WINDOW w AS (PARTITION BY movie_id ORDER BY step)
        QUALIFY lead(step) OVER w IS NULL)
    SELECT movie_id, avg_rating, cnt, coalesce(new_rank, movie_rank) AS movie_rank,
           CASE WHEN new_rank IS NULL THEN rank_diff ELSE climbed END AS rank_diff
    FROM {merged("rating_events")} LEFT JOIN {DEDUPLICATED_RANKS} USING (movie_id)
         LEFT JOIN moves USING (movie_id)"""

STANDINGS_AFTER_EVENTS = standings_after("rating_events")

ARCHIVE_DAYS = f"""
    WITH archive AS (
        SELECT *, {utc_day("coalesce(sent_at, dumped_at)")} AS sent_day FROM rating_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY dumped_at) = 1)
    SELECT sent_day, count(*) AS event_count, count(DISTINCT movie_id) AS movie_count,
           count(*) FILTER ({utc_day("dumped_at")} > sent_day) AS late_count,
           coalesce(sum(rating) FILTER (rating BETWEEN 0 AND 5), 0) AS rating_sum
    FROM archive GROUP BY ALL"""

LABELLED_RATINGS = f"""
    SELECT strftime(make_timestamp(epoch_us({period("dumped_at", 1800)})), '%Y%m%d%H%M%S')
               AS dump_label,
           movie_id, title, rating, old_rating
    FROM rating_events"""

ACCEPTED_DELIVERIES = f"""
    SELECT topic_partition, msg_offset, sent_at, movie_id, title, rating, old_rating
    FROM {ACCEPTED_MESSAGES}"""

DEAD_LETTERS = f"""
    SELECT topic_partition, msg_offset, reason, count(*) AS deliveries, payload
    FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL GROUP BY ALL"""

PUBLISHED_VALUES = """
    SELECT movie_id, a.title, ceil(greatest(least(rating, 5), 0)) AS rating,
           a.avg_rating::DOUBLE AS old_rating
    FROM rating_events JOIN avg_ratings a USING (movie_id) WHERE NOT isnan(rating)"""

DUMP_LINE_OUTCOMES = f"""
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (status = 'ok' AND d.title = a.title) AS counted,
           count(*) FILTER (status = 'malformed') AS malformed,
           count(*) FILTER (status = 'out_of_range') AS out_of_range,
           count(*) FILTER (status = 'ok' AND a.movie_id IS NULL) AS unknown_movie,
           count(a.movie_id) FILTER (status = 'ok' AND d.title IS DISTINCT FROM a.title)
               AS title_mismatch
    FROM {PARSED_DUMP_LINES} d LEFT JOIN avg_ratings a ON a.movie_id = d.movie_id
    GROUP BY ALL"""

_RUNS_OF_MALFORMED_LINES = f"""(
    WITH pieces AS (
        SELECT *, {STARTS_RECORD} OR lag({ENDS_RECORD}) OVER w OR lag(line_no) OVER w < line_no - 1
                      AS begins
        FROM {PARSED_DUMP_LINES} WHERE status = 'malformed'
        WINDOW w AS (PARTITION BY file_name ORDER BY line_no))
    SELECT file_name, min(line_no) AS line_no,
           string_agg(line_text, chr(10) ORDER BY line_no) AS line_text
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY file_name ORDER BY line_no) AS run
          FROM pieces)
    GROUP BY file_name, run)"""

REASSEMBLED_RECORDS = f"""
    SELECT file_name, line_no, len(string_split(line_text, chr(10))) AS line_count, status,
           movie_id, title, rating, old_rating
    FROM {parse_dump_lines(_RUNS_OF_MALFORMED_LINES)} WHERE status <> 'malformed'"""

REVIEW_TITLE_MATCHES = f"""
    WITH judged AS (
        SELECT r.*, ids,
               CASE WHEN (rating BETWEEN 0 AND 5) IS NOT TRUE THEN 'bad_rating'
                    WHEN ids IS NULL THEN 'unknown_title'
                    WHEN len(ids) > 1 THEN 'ambiguous_title' ELSE 'converted' END AS outcome
        FROM {NAMED_REVIEWS} r
             LEFT JOIN (SELECT title, list(movie_id) AS ids FROM avg_ratings GROUP BY ALL)
             USING (title))
    SELECT * EXCLUDE (ids, outcome), CASE WHEN outcome = 'converted' THEN ids[1] END AS movie_id,
           outcome
    FROM judged"""

DAILY_WRITES = f"""
    SELECT movie_id, avg_rating, cnt, count(DISTINCT day) AS times_written, max(day) AS last_written
    FROM {merged("rating_events")}
         LEFT JOIN (SELECT movie_id, {utc_day("dumped_at")} AS day FROM {counted("rating_events")})
         USING (movie_id)
    GROUP BY ALL"""

LIVE_FOLDER_CYCLES = f"""
    WITH lines AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY file_name) AS n,
               row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place,
               CASE WHEN n % 2 = 0 AND 2 * place > n THEN 2 ELSE 1 END AS cycle_no
        FROM {PARSED_DUMP_LINES} ANTI JOIN applied_files USING (file_name)),
    files AS (
        SELECT file_name, unnest([1, 2, 3]) AS cycle_no,
               CASE WHEN file_name[1] IN ('_', '.') THEN 4 ELSE coalesce(last, 1) END AS cleared_in
        FROM (SELECT DISTINCT file_name FROM dump_lines)
             LEFT JOIN (SELECT file_name, max(cycle_no) AS last FROM lines GROUP BY ALL)
             USING (file_name))
    SELECT cycle_no, file_name, coalesce(taken, 0) AS new_lines, coalesce(n, 0) AS rating_count,
           (coalesce(total, 0)::DECIMAL(16, 0) * 0.01)::DECIMAL(18, 2) AS rating_sum,
           cycle_no < cleared_in AS still_there
    FROM files
         LEFT JOIN (SELECT file_name, cycle_no, count(*) AS taken FROM lines GROUP BY ALL)
         USING (file_name, cycle_no)
         LEFT JOIN (SELECT file_name, cycle_no, count(*) AS n, sum(cents) AS total
                    FROM {counted("lines")} GROUP BY ALL)
         USING (file_name, cycle_no)
    WHERE cycle_no <= cleared_in"""

SEEDED_MOVIES = f"""
    WITH titles AS (
        SELECT movie_id, first(title ORDER BY n DESC, title) AS title
        FROM (SELECT movie_id, title, count(*) AS n FROM {VALID_EVENTS} GROUP BY ALL)
        WHERE length(title) BETWEEN 1 AND 255 GROUP BY ALL),
    retitled AS (
        SELECT movie_id, translate(t.title, chr(10) || chr(13), '  ') AS title, rating
        FROM {VALID_EVENTS} LEFT JOIN titles t USING (movie_id))
    SELECT *, (row_number() OVER (ORDER BY cnt <= 5000, {RANKING_ORDER}) - 1)::INT AS movie_rank
    FROM (SELECT movie_id, title, mean_rating::DECIMAL(3, 2) AS avg_rating,
                 std_rating::DECIMAL(3, 2) AS rating_std, rating_count AS cnt
          FROM {rounded_stats("retitled")})"""
