"""Long-term archive of rating events, deduplicated and partitioned by the day they were sent."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, StructField, StructType

from reeltally.functions.clock import DAY, utc_day
from reeltally.functions.ratings import is_valid_rating
from reeltally.operators.aggregate import first_deliveries
from reeltally.operators.portions import split_by_dump_day
from reeltally.schemas import RATING_EVENTS_SCHEMA
from reeltally.sources.tables import read_table
from reeltally.storage.folders import Folder
from reeltally.storage.scratch import resolve_output_path

ARCHIVED_EVENTS_SCHEMA = StructType(
    [*RATING_EVENTS_SCHEMA, StructField("sent_day", DateType())]
)


class RatingArchive:
    """An append-only Parquet table partitioned by ``sent_day``."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self.folder.create()

    def read(self) -> DataFrame:
        """Read all archived events. Filtering on ``sent_day`` enables partition pruning."""
        return self.folder.spark.read.schema(ARCHIVED_EVENTS_SCHEMA).parquet(
            self.folder.path
        )

    def load(self, events: DataFrame) -> None:
        """Append the first delivery of each event that isn't archived yet.

        Late-arriving rows are appended as new files in their earlier partition. The load is
        idempotent, so rerunning it also recovers from a partial failure. A redelivery may have a
        different ``sent_at``, so ids are checked across all partitions, within the batch's id range.
        """
        min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
        archived = self.read().filter(col("event_id").between(min_id, max_id))
        (
            first_deliveries(events.select(RATING_EVENTS_SCHEMA.names))
            .join(archived, "event_id", "left_anti")
            .withColumn("sent_day", utc_day(coalesce("sent_at", "dumped_at")))
            # Most rows share a day; rebalance to split that skewed partition and coalesce small ones.
            .hint("rebalance", "sent_day")
            .write.parquet(self.folder.path, mode="append", partitionBy="sent_day")
        )

    def load_day(self, events: DataFrame, dump_day: date) -> None:
        """Load the events dumped on one UTC day. Days must be loaded in chronological order."""
        start = _start_of_day(dump_day)
        end = _start_of_day(dump_day + timedelta(days=1))
        self.load(events.filter((col("dumped_at") >= start) & (col("dumped_at") < end)))

    def backfill(self, events: DataFrame, before: date) -> None:
        """Load all days prior to ``before`` in a single pass, with the same result as daily loads."""
        self.load(events.filter(col("dumped_at") < _start_of_day(before)))

    def summary(self) -> DataFrame:
        """Return the event, distinct movie and late event counts and the valid rating sum per day."""
        return (
            self.read()
            .groupBy("sent_day")
            .agg(
                count("*").alias("event_count"),
                count_distinct("movie_id").alias("movie_count"),
                count_if(utc_day("dumped_at") > col("sent_day")).alias("late_count"),
                F.sum(when(is_valid_rating(), col("rating")).otherwise(0.0)).alias(
                    "rating_sum"
                ),
            )
        )


def compact_rating_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive the rating events one dump day at a time, and return the archive summary."""
    archive = RatingArchive(spark, resolve_output_path(spark, out, "archive"))
    for day, events in split_by_dump_day(read_table(spark, data_dir, "rating_events")):
        archive.load_day(events, day)
    return archive.summary()


def _start_of_day(day: date) -> Column:
    return DAY.start(unix_date(lit(day)))
