"""Bulk-load averages and ranks from CSV files.

Each physical line is validated independently against the declared schema. Spark's CSV reader isn't
used because it silently repairs malformed quoting and can't report which line it rejected.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reeltally.frames import compute_once
from reeltally.functions.text import matches, parse_as
from reeltally.operators.joins import lookup_join
from reeltally.rules import MAX_TITLE_LENGTH
from reeltally.schemas import AVERAGES_SCHEMA, FILE_LINES_SCHEMA, RANKS_SCHEMA
from reeltally.storage.scratch import materialize

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'

LINE_KEY = ["file_name", "line_no"]
REJECT_COLUMNS = [*FILE_LINES_SCHEMA.names, "reason"]


@dataclass(frozen=True)
class BulkLoadResult:
    """The valid, typed ``rows`` of a bulk load and its ``rejects``, each with a reason."""

    rows: DataFrame
    rejects: DataFrame


def validate_lines(
    lines: DataFrame, schema: StructType, id_required: bool
) -> DataFrame:
    """Parse each non-header line into the schema's columns and add a rejection ``reason``.

    The schema's first column is the id. ``reason`` is ``bad_shape``, ``bad_id``, ``bad_number``,
    or null for a valid line.
    """
    line = col("line_text")
    well_formed = matches(line, ",".join([f"(?:{CSV_FIELD_PATTERN})"] * len(schema)))
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({CSV_FIELD_PATTERN}),"), 1
    )
    split_df = compute_once(
        lines.filter(col("line_no") != 1), fields=when(well_formed, raw_fields)
    )
    unquoted = [
        _unquote(get("fields", i)).alias(name) for i, name in enumerate(schema.names)
    ]
    split_df = compute_once(split_df, texts=struct(*unquoted))

    raw_values = col("texts")
    typed_df = compute_once(
        split_df, **{c.name: parse_as(raw_values[c.name], c.dataType) for c in schema}
    )
    bad_id, *bad_values = (
        raw_values[name].isNotNull() & isnull(name) for name in schema.names
    )
    reason = (
        when(isnull("fields"), "bad_shape")
        .when(isnull(schema.names[0]) if id_required else bad_id, "bad_id")
        .when(reduce(or_, bad_values), "bad_number")
    )
    return typed_df.withColumn("reason", reason).drop("fields", "texts")


def load_averages(lines: DataFrame) -> BulkLoadResult:
    """Parse average files, enforcing the maximum title length and the primary key.

    Valid lines are deduplicated by id, keeping the first by file name and line number. To avoid
    skew on hot ids, that line is found by aggregation and the duplicates by an anti join on
    ``LINE_KEY``.
    """
    long_title_reason = when(length("title") > MAX_TITLE_LENGTH, "long_title")
    validated_df = validate_lines(lines, AVERAGES_SCHEMA, id_required=True)
    validated_df = materialize(
        validated_df.withColumn("reason", coalesce("reason", long_title_reason))
    )
    valid_df = validated_df.filter(isnull("reason"))
    deduplicated_df = (
        valid_df.groupBy("movie_id")
        .agg(F.min(struct(*LINE_KEY, *AVERAGES_SCHEMA.names[1:])).alias("line"))
        .select("movie_id", "line.*")
    )
    duplicates_df = valid_df.join(deduplicated_df, LINE_KEY, "left_anti").withColumn(
        "reason", lit("duplicate_id")
    )
    rejects_df = validated_df.filter(isnotnull("reason")).unionByName(duplicates_df)
    return BulkLoadResult(
        deduplicated_df.select(AVERAGES_SCHEMA.names), rejects_df.select(REJECT_COLUMNS)
    )


def load_ranks(lines: DataFrame, movies: DataFrame) -> BulkLoadResult:
    """Parse rank files, enforcing the foreign key to ``movies``. Allows null and duplicate ids."""
    known_ids = movies.select("movie_id", lit(True).alias("known"))
    unknown_movie_reason = when(
        isnotnull("movie_id") & isnull("known"), "unknown_movie"
    )
    validated_df = lookup_join(
        validate_lines(lines, RANKS_SCHEMA, id_required=False),
        known_ids,
        ["movie_id"],
        "left",
    )
    validated_df = materialize(
        validated_df.withColumn("reason", coalesce("reason", unknown_movie_reason))
    )
    return BulkLoadResult(
        validated_df.filter(isnull("reason")).select(RANKS_SCHEMA.names),
        validated_df.filter(isnotnull("reason")).select(REJECT_COLUMNS),
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unescaped).otherwise(field)
    )
