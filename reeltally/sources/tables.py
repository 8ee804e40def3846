"""Read input tables from a data directory with one ``<name>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from reeltally import schemas

TABLES = {
    "rating_events": schemas.RATING_EVENTS_SCHEMA,
    "review_messages": schemas.TOPIC_RECORDS_SCHEMA,
    "avg_ratings": schemas.AVERAGES_SCHEMA,
    "movie_ranks": schemas.RANKS_SCHEMA,
    "applied_files": schemas.MANIFEST_SCHEMA,
    "dump_lines": schemas.FILE_LINES_SCHEMA,
    "avg_csv_lines": schemas.FILE_LINES_SCHEMA,
    "rank_csv_lines": schemas.FILE_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]
