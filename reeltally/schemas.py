"""Schemas for the files and tables that the service reads and stores."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TOPIC_RECORDS_SCHEMA = build_schema(
    topic_partition=LongType(),
    msg_offset=LongType(),
    sent_at=TimestampType(),
    payload=StringType(),
)

RATINGS_SCHEMA = build_schema(
    movie_id=LongType(),
    title=StringType(),
    rating=DoubleType(),
    old_rating=DoubleType(),
)

RATING_EVENTS_SCHEMA = build_schema(
    event_id=LongType(),
    movie_id=LongType(),
    title=StringType(),
    rating=DoubleType(),
    old_rating=DoubleType(),
    sent_at=TimestampType(),
    dumped_at=TimestampType(),
)

AVERAGES_SCHEMA = build_schema(
    movie_id=LongType(),
    title=StringType(),
    avg_rating=DecimalType(3, 2),
    rating_std=DecimalType(3, 2),
    cnt=LongType(),
    release_year=IntegerType(),
)

RANKS_SCHEMA = build_schema(
    movie_id=LongType(),
    movie_rank=IntegerType(),
    rank_diff=IntegerType(),
)

TOP_MOVIES_SCHEMA = build_schema(
    title=StringType(),
    avg_rating=DecimalType(5, 2),
    release_year=IntegerType(),
    movie_rank=IntegerType(),
)

MANIFEST_SCHEMA = build_schema(
    file_name=StringType(),
    byte_count=LongType(),
    applied_at=TimestampType(),
)

# Text file contents, one row per physical line; ``line_no`` is 1-based.
FILE_LINES_SCHEMA = build_schema(
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)
