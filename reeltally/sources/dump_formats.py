"""The two dump file formats. Both are headerless: movie_id, title, rating, old_rating.

*Legacy* dumps quote the title without escaping it, so CSV readers can't parse them and titles
with line breaks are lost. *Lossless* dumps are standard CSV and preserve every value.
"""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    regexp_extract,
    struct,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from reeltally.frames import compute_once
from reeltally.functions.clock import label_to_time
from reeltally.functions.ratings import is_valid_rating
from reeltally.functions.text import INTEGER, PLAIN_DECIMAL, matches
from reeltally.rules import RECORDS_PER_DUMP
from reeltally.schemas import RATINGS_SCHEMA

# Dump files are named ratings_dump_<yyyyMMddHHmmss>.csv, using their flush timestamp.
DUMP_PREFIX = "ratings_dump_"

# Patterns for the text before the title, the text after it, and a complete legacy record.
LEGACY_START_PATTERN = f'{INTEGER},"'
LEGACY_END_PATTERN = f'",{PLAIN_DECIMAL},{PLAIN_DECIMAL}'
LEGACY_LINE_PATTERN = f"{LEGACY_START_PATTERN}.*{LEGACY_END_PATTERN}"

# Quotes are doubled, nothing is trimmed, null is an empty field and an empty title is "".
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_flush_time(file_name_col: str = "file_name") -> Column:
    """Parse the flush timestamp from a dump file name, or return null if the name doesn't match."""
    return label_to_time(
        regexp_extract(file_name_col, rf"\A{DUMP_PREFIX}([0-9]{{14}})\.csv\z", 1)
    )


def parse_legacy_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the rating columns and add a ``status``.

    The status is ``ok``, ``out_of_range`` or ``malformed``; malformed lines get null values. The
    title is everything between the first and last quote, which preserves unescaped inner quotes.
    """
    line = col("line_text")
    movie_id = substring_index(line, ",", 1)
    ratings = substring_index(line, ",", -2)
    title_length = length(line) - length(movie_id) - length(ratings) - len(',"",')
    raw_values = {
        "movie_id": movie_id,
        "title": line.substr(length(movie_id) + 3, title_length),
        "rating": substring_index(ratings, ",", 1),
        "old_rating": substring_index(line, ",", -1),
    }
    values = [
        raw_values[field.name].try_cast(field.dataType).alias(field.name)
        for field in RATINGS_SCHEMA
    ]
    parsed_df = compute_once(
        lines, _record=when(matches(line, LEGACY_LINE_PATTERN), struct(*values))
    )
    well_formed = col("_record.movie_id").isNotNull()
    return parsed_df.select(
        *lines.columns,
        _status(well_formed, "_record.rating"),
        *[
            when(well_formed, col("_record")[name]).alias(name)
            for name in RATINGS_SCHEMA.names
        ],
    )


def write_lossless(
    ratings: DataFrame,
    path: str,
    records_per_file: int = RECORDS_PER_DUMP,
    by: str | None = None,
) -> None:
    """Write lossless dumps to a new path, optionally partitioned by the column ``by``."""
    partition_columns = [by] if by else []
    writer = ratings.select(
        *RATINGS_SCHEMA.names, *partition_columns
    ).write.partitionBy(partition_columns)
    writer.options(**LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=records_per_file).csv(path)


def read_lossless(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    by: str | None = None,
) -> DataFrame:
    """Read lossless dumps, adding the same ``status`` column as ``parse_legacy_lines``.

    Malformed records have null values and keep their ``line_text``, which is otherwise null.
    """
    extra_columns = ["line_text", by] if by else ["line_text"]
    schema = StructType(
        [*RATINGS_SCHEMA, *(StructField(name, StringType()) for name in extra_columns)]
    )
    # Spark replaces empty fields with ``nullValue``, then converts every field equal to it to null.
    # With the default ``nullValue``, empty titles would become null too.
    options = {"nullValue": uuid.uuid4().hex, "columnNameOfCorruptRecord": "line_text"}
    records = (
        reader.schema(schema)
        .options(**LOSSLESS_CSV_OPTIONS, **options, multiLine=True)
        .csv(path)
    )
    # Spark only validates the fields a query uses. Packing them in a struct validates them all.
    well_formed = isnull("line_text")
    validated_df = compute_once(
        records, _record=when(well_formed, struct(*RATINGS_SCHEMA.names))
    )
    return validated_df.select(
        "_record.*", *extra_columns, _status(well_formed, "_record.rating")
    )


def _status(well_formed: Column, rating_col: str) -> Column:
    status = when(~well_formed, "malformed").when(is_valid_rating(rating_col), "ok")
    return status.otherwise("out_of_range").alias("status")
