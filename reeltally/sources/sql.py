"""DuckDB SQL fragments that parse the file and message formats, used as a reference in tests."""

from reeltally.operators.sql import cents

_INTEGER = "[+-]?[0-9]+"
_DECIMAL = rf"{_INTEGER}(?:\.[0-9]+)?"
_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def _cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {sql_type}) END"


def _cast_average(expr: str) -> str:
    cents_expr = cents(_cast_if_matches(expr, _DECIMAL, "VARCHAR"))
    return (
        f"CASE WHEN abs({cents_expr}) < 1000 THEN TRY_CAST({expr} AS DECIMAL(3, 2)) END"
    )


def _parse_csv_fields(table: str, num_fields: int) -> str:
    line_pattern = f"^{','.join([_FIELD] * num_fields)}$"
    raw_fields = ", ".join(
        f"regexp_extract(line_text, '{line_pattern}', {i + 1})"
        for i in range(num_fields)
    )
    return f"""(
        SELECT file_name, line_no, regexp_matches(line_text, '{line_pattern}') AS well_formed,
               [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
                FOR x IN [{raw_fields}]] AS f
        FROM {table} WHERE line_no <> 1)"""


STARTS_RECORD = f"""regexp_matches(line_text, '^{_INTEGER},"')"""
ENDS_RECORD = f"""regexp_matches(line_text, '",{_DECIMAL},{_DECIMAL}$')"""


def parse_dump_lines(table: str) -> str:
    """Return SQL that parses lines of non-hidden files into legacy record fields and a status."""
    record_pattern = f'(?s)^({_INTEGER}),"(.*)",({_DECIMAL}),({_DECIMAL})$'
    return f"""(
        SELECT file_name, line_no, line_text,
               CASE WHEN id IS NULL THEN 'malformed'
                    WHEN TRY_CAST(p.rating AS DOUBLE) BETWEEN 0 AND 5 THEN 'ok'
                    ELSE 'out_of_range' END AS status,
               id AS movie_id,
               CASE WHEN id IS NOT NULL THEN p.title END AS title,
               CASE WHEN id IS NOT NULL THEN TRY_CAST(p.rating AS DOUBLE) END AS rating,
               CASE WHEN id IS NOT NULL THEN TRY_CAST(p.old AS DOUBLE) END AS old_rating
        FROM (SELECT *,
                     regexp_extract(line_text, '{record_pattern}', ['id', 'title', 'rating', 'old']) AS p,
                     TRY_CAST(p['id'] AS BIGINT) AS id
              FROM {table} WHERE file_name[1] NOT IN ('_', '.')))"""


PARSED_DUMP_LINES = parse_dump_lines("dump_lines")

VALIDATED_AVERAGE_LINES = f"""(
    WITH typed AS (
        SELECT *, {_cast_if_matches("f[1]", _INTEGER, "BIGINT")} AS movie_id, f[2] AS title,
               {_cast_average("f[3]")} AS avg_rating, {_cast_average("f[4]")} AS rating_std,
               {_cast_if_matches("f[5]", _INTEGER, "BIGINT")} AS cnt,
               {_cast_if_matches("f[6]", _INTEGER, "INT")} AS release_year
        FROM {_parse_csv_fields("avg_csv_lines", 6)}),
    judged AS (
        SELECT *, CASE WHEN NOT well_formed THEN 'bad_shape'
                       WHEN movie_id IS NULL THEN 'bad_id'
                       WHEN f[3] IS NOT NULL AND avg_rating IS NULL
                         OR f[4] IS NOT NULL AND rating_std IS NULL
                         OR f[5] IS NOT NULL AND cnt IS NULL
                         OR f[6] IS NOT NULL AND release_year IS NULL THEN 'bad_number'
                       WHEN length(title) > 255 THEN 'long_title' END AS fault
        FROM typed)
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER (
                  PARTITION BY movie_id, fault ORDER BY file_name, line_no) > 1
              THEN 'duplicate_id' END) AS reason
    FROM judged)"""

LOADED_AVERAGES = f"""(
    SELECT movie_id, title, avg_rating, rating_std, cnt, release_year
    FROM {VALIDATED_AVERAGE_LINES} WHERE reason IS NULL)"""

LOADED_RANKS = f"""(
    SELECT {_cast_if_matches("f[1]", _INTEGER, "BIGINT")} AS movie_id,
           {_cast_if_matches("f[2]", _INTEGER, "INT")} AS movie_rank,
           {_cast_if_matches("f[3]", _INTEGER, "INT")} AS rank_diff
    FROM {_parse_csv_fields("rank_csv_lines", 3)}
    WHERE well_formed
      AND (f[1] IS NULL OR movie_id IN (SELECT a.movie_id FROM {LOADED_AVERAGES} a))
      AND (f[2] IS NULL OR movie_rank IS NOT NULL) AND (f[3] IS NULL OR rank_diff IS NOT NULL))"""

# DuckDB's JSON reader accepts NaN, Infinity and trailing commas, so check for them explicitly
# after masking the payload's string literals.
_PAYLOAD_WITHOUT_STRINGS = r"""regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
_LENIENT_JSON = r"(?i)nan|inf|,\s*[\]}]"
_NUMBER = f"{_DECIMAL}(?:[eE][+-]?[0-9]+)?"

DECODED_MESSAGES = f"""(
    WITH parsed AS (
        SELECT *, CASE WHEN json_valid(payload)
                        AND NOT regexp_matches({_PAYLOAD_WITHOUT_STRINGS}, '{_LENIENT_JSON}')
                       THEN payload END AS j
        FROM review_messages),
    typed AS (
        SELECT *, {_cast_if_matches("(j ->> '$.movie_id')", _INTEGER, "BIGINT")} AS movie_id,
               CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j ->> '$.title' END AS title,
               {_cast_if_matches("(j ->> '$.rating')", _NUMBER, "DOUBLE")} AS rating,
               {_cast_if_matches("(j ->> '$.old_rating')", _NUMBER, "DOUBLE")} AS old_rating
        FROM parsed)
    SELECT * EXCLUDE (j),
           CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN (j ->> '$.movie_id') IS NULL OR (j ->> '$.title') IS NULL
                  OR (j ->> '$.rating') IS NULL OR (j ->> '$.old_rating') IS NULL
                     THEN 'missing_field'
                WHEN movie_id IS NULL OR title IS NULL
                  OR (isfinite(rating) AND isfinite(old_rating)) IS NOT TRUE THEN 'bad_type'
                WHEN rating NOT BETWEEN 0 AND 5 THEN 'out_of_range' END AS reason
    FROM typed)"""

ACCEPTED_MESSAGES = f"(SELECT * FROM {DECODED_MESSAGES} WHERE reason IS NULL)"

NAMED_REVIEWS = f"""(
    WITH incomplete AS MATERIALIZED (
        SELECT * FROM {DECODED_MESSAGES} WHERE reason = 'missing_field'),
    scored AS (
        SELECT *, {_cast_if_matches("(payload ->> '$.review_score')", _NUMBER, "DOUBLE")} AS score
        FROM incomplete)
    SELECT topic_partition, msg_offset, sent_at, payload ->> '$.movie_name' AS title,
           CASE WHEN isfinite(score) THEN score END AS rating
    FROM scored
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload, '$.movie_name') END = 'VARCHAR')"""
