"""Review topic monitoring jobs: deduplication, late message detection and hourly health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    shiftright,
)
from pyspark.sql.streaming import StreamingQuery

from reeltally.concurrency import run_concurrently
from reeltally.functions.clock import HOUR, MICROS, micros_between
from reeltally.functions.exact import quotient
from reeltally.operators.joins import lookup_join
from reeltally.operators.offsets import (
    MESSAGE_KEY,
    deduplicate_messages,
    with_preceding_max,
)
from reeltally.rules import CYCLE_SECONDS
from reeltally.schemas import TOPIC_RECORDS_SCHEMA
from reeltally.sources.messages import decode_messages
from reeltally.sources.tables import read_table
from reeltally.storage.scratch import materialize
from reeltally.storage.snapshots import Draft, Snapshot, SnapshotStore
from reeltally.streaming.replay import replay_topic
from reeltally.streaming.runner import start_batches, start_updates

MESSAGES = "messages"
LATE_MESSAGES = "late_messages"
TOPIC_HEALTH = "topic_health"

# Bitmap of delivered messages: ``bits`` covers the 64 offsets starting at 64 * ``word``.
DELIVERED = "delivered_offsets"
DELIVERED_SCHEMA = "topic_partition bigint, word bigint, bits bigint"
# A batch reads one range of bitmap words per partition. Above this limit, partitions share a range.
OFFSET_RANGES = 32

# The highest offset and latest event time seen so far in each partition.
HIGH_WATER_MARKS = "high_water_marks"
HIGH_WATER_MARKS_SCHEMA = (
    "topic_partition bigint, last_offset bigint, newest_sent timestamp"
)


def read_delivered_bitmap(snapshot: Snapshot, word_keys: DataFrame) -> DataFrame:
    """Look up the stored ``bits`` of the given bitmap words, scanning only their offset ranges."""
    partition = col("topic_partition")
    word = col("word")
    bound_exprs = F.min(partition), F.max(partition), F.min(word), F.max(word)
    in_range = lit(False)
    for _, *bounds in (
        word_keys.groupBy(pmod(partition, OFFSET_RANGES)).agg(*bound_exprs).collect()
    ):
        in_range |= partition.between(*bounds[:2]) & word.between(*bounds[2:])
    return snapshot.look_up(DELIVERED, word_keys, DELIVERED_SCHEMA, in_range)


def start_deduplicator(
    records: DataFrame, store: SnapshotStore, interval: str | None = None
) -> StreamingQuery:
    """Append each message to ``messages`` exactly once, no matter how late it is redelivered.

    Deduplication state can never expire, so it is stored as one bit per message, whereas Spark's
    streaming ``dropDuplicates`` would keep a row. Duplicates within a batch are combined before
    the shuffle.
    """
    key = ["topic_partition", "word"]
    word = shiftright("msg_offset", 6)
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("msg_offset", 64).cast("int")
    )

    def append_new_messages(draft: Draft, batch: DataFrame) -> None:
        deliveries = batch.select(*TOPIC_RECORDS_SCHEMA.names, word.alias("word"))
        stored_bitmap = read_delivered_bitmap(
            draft, materialize(deliveries.select(key).distinct())
        )
        new_messages = (
            deliveries.distinct()
            .join(stored_bitmap, key, "left")
            .fillna(0, ["bits"])
            .filter(col("bits").bitwiseAND(bitmask) == 0)
        )
        appended = draft.append(
            MESSAGES, new_messages.select(TOPIC_RECORDS_SCHEMA.names)
        )
        bitmap_rows = stored_bitmap.union(
            appended.select("topic_partition", word, bitmask)
        )
        draft.upsert(
            DELIVERED, bitmap_rows.groupBy(key).agg(bit_or("bits").alias("bits")), key
        )

    return start_batches(records, store, append_new_messages, interval)


def start_late_diverter(
    records: DataFrame,
    store: SnapshotStore,
    interval: str | None = None,
    allowed_seconds: int = CYCLE_SECONDS,
) -> StreamingQuery:
    """Start a query that appends late messages to ``late_messages``.

    A message is late if it was sent more than ``allowed_seconds`` before a message at a lower
    offset in its partition.

    As on any topic, first deliveries must arrive in offset order within a partition. An offset at
    or below the high-water mark is then a redelivery, so the state is just one row per partition.
    """

    def append_late(draft: Draft, batch: DataFrame) -> None:
        high_water_marks = draft.read(HIGH_WATER_MARKS, HIGH_WATER_MARKS_SCHEMA)
        messages = lookup_join(
            deduplicate_messages(batch), high_water_marks, ["topic_partition"], "left"
        )
        is_new = isnull("last_offset") | (col("msg_offset") > col("last_offset"))
        messages = materialize(messages.filter(is_new))

        lateness_micros = micros_between("sent_at", "newest_before")
        late_messages = (
            with_preceding_max(messages, newest_in_batch=col("sent_at"))
            .withColumn("newest_before", greatest("newest_in_batch", "newest_sent"))
            .filter(lateness_micros > allowed_seconds * MICROS)
            .select(*MESSAGE_KEY, "sent_at", "newest_before")
            .withColumn("late_seconds", quotient(lateness_micros, lit(MICROS)))
        )
        by_partition = high_water_marks.union(
            messages.select(*MESSAGE_KEY, "sent_at")
        ).groupBy("topic_partition")
        new_high_water_marks = by_partition.agg(
            *[F.max(name).alias(name) for name in high_water_marks.columns[1:]]
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append(LATE_MESSAGES, late_messages),
            lambda: draft.replace(HIGH_WATER_MARKS, new_high_water_marks),
        )

    return start_batches(
        records.select(*MESSAGE_KEY, "sent_at"), store, append_late, interval
    )


def start_health_monitor(
    records: DataFrame, store: SnapshotStore, interval: str | None = None
) -> StreamingQuery:
    """Track deliveries, rejects, bytes and offsets per partition and hour in ``topic_health``."""
    metrics = (
        decode_messages(records)
        .groupBy("topic_partition", HOUR.floor("sent_at").alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            count("reason").alias("rejected"),
            coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
        )
    )

    def upsert_metrics(draft: Draft, updates: DataFrame) -> None:
        draft.upsert(TOPIC_HEALTH, updates, key=["topic_partition", "hour_start"])

    return start_updates(metrics, store, upsert_metrics, interval)


def stream_deduplicated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the review topic and return the deduplicated messages."""
    records = read_table(spark, data_dir, "review_messages")
    return replay_topic(records, start_deduplicator).read(MESSAGES)


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the review topic and return the messages that are more than one cycle late."""
    records = read_table(spark, data_dir, "review_messages").drop("payload")
    return replay_topic(records, start_late_diverter).read(LATE_MESSAGES)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the review topic and return its hourly metrics per partition."""
    records = read_table(spark, data_dir, "review_messages")
    return replay_topic(records, start_health_monitor).read(TOPIC_HEALTH)
