"""Collector job that ingests raw review topic messages into dump files for the update cycle."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from reeltally.frames import cached
from reeltally.functions.clock import LABEL_FORMAT
from reeltally.rules import RECORDS_PER_DUMP
from reeltally.schemas import RATINGS_SCHEMA, TOPIC_RECORDS_SCHEMA
from reeltally.sources.dump_folder import DumpFolder
from reeltally.sources.dump_formats import DUMP_PREFIX, write_lossless
from reeltally.sources.messages import decode_messages
from reeltally.sources.tables import read_table
from reeltally.sources.topics import with_default_trigger_limit
from reeltally.storage.folders import Folder, OwnedFolder
from reeltally.storage.scratch import resolve_output_path
from reeltally.storage.snapshots import Draft, Snapshot, SnapshotStore
from reeltally.streaming.replay import replay_topic
from reeltally.streaming.runner import start_batches

REJECTED_MESSAGES = "rejected_messages"

_LAST_FLUSH_KEY = "last_flush"


def decode_for_outputs(records: DataFrame) -> DataFrame:
    """Decode messages, keeping the large raw payload only for rows that will be quarantined."""
    rejected_payload = when(isnotnull("reason"), col("payload"))
    return decode_messages(records).withColumn("payload", rejected_payload)


def quarantine_messages(draft: Draft, decoded: DataFrame) -> DataFrame:
    """Quarantine rejected messages with their offset and reason, and return the accepted ones."""
    rejected = decoded.filter(isnotnull("reason"))
    draft.quarantine(
        REJECTED_MESSAGES, rejected.select(*TOPIC_RECORDS_SCHEMA.names, "reason")
    )
    return decoded.filter(isnull("reason")).drop("payload", "reason")


def write_flush(
    draft: Draft,
    decoded: DataFrame,
    dumps: Folder,
    records_per_file: int = RECORDS_PER_DUMP,
) -> None:
    """Quarantine rejected messages and write the accepted ones to a hidden staging folder."""
    staging = OwnedFolder(
        dumps, f"_{DUMP_PREFIX}{datetime.now(UTC).strftime(LABEL_FORMAT)}"
    )
    write_lossless(quarantine_messages(draft, decoded), staging.path, records_per_file)
    draft.notes[_LAST_FLUSH_KEY] = staging.name


def publish_flush(snapshot: Snapshot, dumps: Folder) -> None:
    """Publish a committed snapshot's dump files by renaming their staging folder. Idempotent."""
    staging_name = snapshot.notes.get(_LAST_FLUSH_KEY)
    if staging_name and dumps.exists(staging_name):
        dumps.rename(staging_name, staging_name.removeprefix("_"))


def start_collector(
    records: DataFrame,
    store: SnapshotStore,
    dumps: Folder,
    interval: str | None = None,
    records_per_file: int = RECORDS_PER_DUMP,
) -> StreamingQuery:
    """Flush the accepted ratings of every micro-batch, however few, to lossless dump files.

    Each flush creates a folder ``ratings_dump_<yyyyMMddHHmmss>-<id>``. It is staged under a hidden
    name, committed together with the batch's rejected messages, and only then renamed. Readers
    therefore never see a partial dump, and a failure at any point neither loses nor duplicates a
    delivery.
    """

    def flush(draft: Draft, batch: DataFrame) -> None:
        with cached(decode_for_outputs(batch)) as decoded:
            write_flush(draft, decoded, dumps, records_per_file)

    return start_batches(
        records, store, flush, interval, lambda snapshot: publish_flush(snapshot, dumps)
    )


def ingest_review_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the review topic through the collector and return the ratings in its dump files."""
    dumps = DumpFolder(spark, resolve_output_path(spark, out, "dumps"), lossless=True)
    replay_topic(
        read_table(spark, data_dir, "review_messages"),
        lambda records, store: start_collector(records, store, dumps.folder),
        **with_default_trigger_limit(),
    )
    return dumps.read().select(RATINGS_SCHEMA.names)
