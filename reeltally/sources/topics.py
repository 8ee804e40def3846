"""Read and write the review topic, backed by Kafka or by a Parquet folder that emulates it."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from reeltally.frames import conform_to_schema
from reeltally.rules import REVIEW_TOPIC
from reeltally.schemas import TOPIC_RECORDS_SCHEMA
from reeltally.storage.folders import Folder

# Topic partitions are few and skewed, so split their offset ranges into tasks of at most this many
# records. By default, Spark reads each partition's entire micro-batch in a single task.
MAX_RECORDS_PER_TASK = 500_000

# Default micro-batch limits (records for Kafka, bytes for a folder), overridable through options.
# Any remaining backlog is deferred to the next micro-batch.
MAX_RECORDS_PER_TRIGGER = 100_000_000
MAX_BYTES_PER_TRIGGER = 2 << 30


class Topic(Protocol):
    """A log of text messages."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records from the earliest offset, using ``TOPIC_RECORDS_SCHEMA``."""

    def publish(self, messages_df: DataFrame) -> None:
        """Append each row's ``payload`` as one keyless UTF-8 message."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or security settings.
    """

    servers: str
    name: str = REVIEW_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(MAX_RECORDS_PER_TASK),
            "maxOffsetsPerTrigger": str(MAX_RECORDS_PER_TRIGGER),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        values_df = messages_df.select(col("payload").alias("value"))
        values_df.write.format("kafka").options(**self.sink_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic using ``TOPIC_RECORDS_SCHEMA``, with file source ``options``."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        return spark.read.schema(TOPIC_RECORDS_SCHEMA).parquet(self._created(spark))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(TOPIC_RECORDS_SCHEMA).options(
            **with_default_trigger_limit(self.options)
        )
        return reader.parquet(self._created(spark))

    def publish(self, messages_df: DataFrame) -> None:
        """Append to a new topic partition per task, keeping positions unique without a shuffle."""
        max_partition = (
            self.read(messages_df.sparkSession).agg(F.max("topic_partition")).first()[0]
        )
        next_partition = 0 if max_partition is None else max_partition + 1
        # The lower 33 bits of monotonically_increasing_id() hold the row index within a task.
        metadata_cols = {
            "topic_partition": spark_partition_id() + lit(next_partition).cast("long"),
            "msg_offset": monotonically_increasing_id().bitwiseAND(2**33 - 1),
            "sent_at": current_timestamp(),
        }
        conform_to_schema(
            messages_df.withColumns(metadata_cols), TOPIC_RECORDS_SCHEMA
        ).write.parquet(self.path, "append")

    def _created(self, spark: SparkSession) -> str:
        Folder(spark, self.path).create()
        return self.path


def with_default_trigger_limit(
    options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Return file source options, adding a default micro-batch size limit if none is set."""
    options = dict(options or {})
    if not {"maxfilespertrigger", "maxbytespertrigger"} & set(map(str.lower, options)):
        options["maxBytesPerTrigger"] = str(MAX_BYTES_PER_TRIGGER)
    return options


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``TOPIC_RECORDS_SCHEMA``."""
    return kafka_df.select(
        col("partition").cast("long").alias("topic_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("value").cast("string").alias("payload"),
    )


def open_topic(uri: str, options: Mapping[str, str] | None = None) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port][/name]``, or else a folder topic."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(
            parts.netloc, parts.path.strip("/") or REVIEW_TOPIC, options or {}
        )
    return FolderTopic(uri, options or {})
