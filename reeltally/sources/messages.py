"""The JSON rating message: ``{"rating": 4.0, "old_rating": 3.52, "movie_id": 7, "title": "..."}``."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, VariantType

from reeltally.frames import compute_once
from reeltally.functions.ratings import is_valid_rating
from reeltally.functions.text import matches, parse_as, parse_finite
from reeltally.schemas import RATINGS_SCHEMA, build_schema

# Message fields, in serialisation order.
PAYLOAD_FIELDS = ["rating", "old_rating", "movie_id", "title"]

# Nearly all messages match this pattern: fields in order, short numbers and a title without
# escapes. Extracting their values as substrings is several times faster than parsing the JSON.
FAST_PATH_PATTERN = (
    r'\{"rating": ?[0-9]\.[0-9]{1,9}+, ?"old_rating": ?[0-9]\.[0-9]{1,9}+, ?'
    r'"movie_id": ?[1-9][0-9]{0,17}+, ?"title": ?"[^"\\\x00-\x1f]*+"\}'
)

# Spark's JSON parser ignores trailing content after the first value. To detect it, each payload is
# wrapped in an array with an end marker as the second element. The marker and the array's key are
# random, so a payload can neither forge the marker nor inject another array with the same key.
_ITEMS, _END_MARKER, _MISTYPED = (f"m{uuid.uuid4().hex}" for _ in range(3))

# All payload fields are read as strings because numbers may be quoted.
_MESSAGE_SCHEMA = build_schema(
    **dict.fromkeys(PAYLOAD_FIELDS, StringType()), **{_END_MARKER: BooleanType()}
)
_ENVELOPE_SCHEMA = build_schema(
    **{_ITEMS: ArrayType(_MESSAGE_SCHEMA)}, unreadable=StringType()
)
_NAMED_REVIEW_SCHEMA = build_schema(movie_name=VariantType(), review_score=StringType())
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
    **dict.fromkeys(["maxNumLen", "maxNestingDepth", "maxStringLen"], str(2**31 - 1)),
}

# The parser's key length limit isn't configurable. This pattern matches every JSON string and
# captures its content, unless it is a well-formed key of at least this length.
_LONG_KEY_THRESHOLD = 1000
_STRING_OR_LONG_KEY_PATTERN = (
    rf'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}}){{{_LONG_KEY_THRESHOLD},}}+"(?=\s*+:)'
    r'|(?s)"((?:[^"\\]++|\\.?)*+)(?:"|\z)'
)


def encode_payload() -> Column:
    """Serialise the four payload columns as a JSON message, including null fields."""
    return to_json(struct(*PAYLOAD_FIELDS), {"ignoreNullFields": "false"})


def decode_messages(df: DataFrame) -> DataFrame:
    """Parse ``payload``, adding the four typed rating columns and a rejection ``reason``.

    The reason is null for a valid message, and otherwise the first of these that applies:

    * ``not_json``: the payload isn't exactly one strict JSON object;
    * ``missing_field``: a top-level field is missing or null;
    * ``bad_type``: the title isn't a string, the id isn't a 64-bit integer, or a rating isn't a
      finite number (numeric strings are accepted);
    * ``out_of_range``: the rating is outside the valid range.

    Malformed payloads never raise an error. Supports batch and streaming DataFrames.
    """
    payload = coalesce("payload", lit(""))
    prefix = lit(f'{{"{_ITEMS}":[')
    suffix = lit(f',{{"{_END_MARKER}":true}}]}}')
    wrapped = concat(prefix, _normalise_payload(payload), suffix)
    envelope = when(
        ~matches(payload, FAST_PATH_PATTERN),
        from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    message = when(isnull("_json"), _parse_fast_path(col("payload"))).otherwise(
        _extract_envelope_fields("_json")
    )
    decoded_df = compute_once(df.withColumn("_json", envelope), _message=message)

    reason = (
        when(isnotnull("fault"), col("fault"))
        .when(greatest(*map(isnull, PAYLOAD_FIELDS)), "bad_type")
        .when(~is_valid_rating(), "out_of_range")
    )
    return decoded_df.select(*df.columns, "_message.*").select(
        *df.columns, *RATINGS_SCHEMA.names, reason.alias("reason")
    )


def decode_named_reviews(df: DataFrame) -> DataFrame:
    """Decode the records that aren't rating messages but have a ``movie_name``.

    Some producers use this alternative format: ``{"movie_name": "...", "review_score": 3.5}``.
    Replaces ``payload`` with ``title`` and ``rating``; the rating is null for a non-numeric score.
    """
    payload = col("payload")
    # Prefilter to the few payloads that contain the key, or Unicode escapes that could encode it.
    candidates_df = df.filter(payload.rlike(r"movie_name|\\u00[5-7]"))
    incomplete_df = decode_messages(candidates_df).filter(
        col("reason") == "missing_field"
    )
    reviews_df = compute_once(
        incomplete_df, _review=from_json(payload, _NAMED_REVIEW_SCHEMA)
    )
    return reviews_df.select(
        *df.drop("payload").columns,
        _string_or_null(col("_review.movie_name")).alias("title"),
        parse_finite(col("_review.review_score")).alias("rating"),
    ).filter(isnotnull("title"))


def _string_or_null(variant: Column) -> Column:
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def _parse_fast_path(payload: Column) -> Column:
    """Extract the fields from a payload that matches ``FAST_PATH_PATTERN``."""

    def extract_number(position: int) -> Column:
        return substring_index(substring_index(payload, ",", position), ":", -1)

    return struct(
        extract_number(1).cast("double").alias("rating"),
        extract_number(2).cast("double").alias("old_rating"),
        extract_number(3).cast("long").alias("movie_id"),
        substring_index(substring_index(payload, '"', -2), '"', 1).alias("title"),
        lit(None).cast("string").alias("fault"),
    )


def _normalise_payload(payload: Column) -> Column:
    """Rewrite a payload so Spark parses it correctly, without changing whether it is valid JSON.

    Overlong keys, which can only belong to extra fields, become empty strings. Read as a string,
    the title 1984 would equal "1984", so a non-string title is replaced with a sentinel and moved
    to an extra field. So are arrays and objects in numeric fields, which the parser then skips.
    """
    *numeric_keys, title_key = map(_json_key_pattern, PAYLOAD_FIELDS)
    bad_type_pattern = rf'[{{,]\s*+(?:{title_key}\s*+:\s*+(?!["n])|(?:{"|".join(numeric_keys)})\s*+:\s*+(?=[\[{{]))'
    without_long_keys = regexp_replace(payload, _STRING_OR_LONG_KEY_PATTERN, '"$1"')
    payload = when(
        octet_length(payload) > _LONG_KEY_THRESHOLD, without_long_keys
    ).otherwise(payload)
    return regexp_replace(payload, bad_type_pattern, f'$0"{_MISTYPED}","":')


def _json_key_pattern(name: str) -> str:
    """Build a regex for a JSON key in which any character may be written as a Unicode escape."""
    return '"' + "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name) + '"'


def _extract_envelope_fields(envelope_col: str) -> Column:
    """Extract an envelope's fields (null if mistyped) and any higher-priority error as ``fault``."""
    items = col(envelope_col)[_ITEMS]
    message = get(items, 0)
    end_marker = get(items, 1)[_END_MARKER]
    is_malformed = (
        isnotnull(f"{envelope_col}.unreadable") | message.isNull() | end_marker.isNull()
    )
    has_missing_field = greatest(*[message[name].isNull() for name in PAYLOAD_FIELDS])
    return struct(
        parse_finite(message["rating"]).alias("rating"),
        parse_finite(message["old_rating"]).alias("old_rating"),
        parse_as(message["movie_id"], LongType()).alias("movie_id"),
        when(message["title"] != _MISTYPED, message["title"]).alias("title"),
        when(is_malformed, "not_json")
        .when(has_missing_field, "missing_field")
        .alias("fault"),
    )
