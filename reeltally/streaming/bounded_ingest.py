"""A collector that works off a backlog in commits of a bounded number of distinct messages.

A source can limit a micro-batch by offsets or bytes, but a file may hold any number of messages.
So each micro-batch is cut further, in offset order, and every commit records the offsets that it
reached. These, not Spark's batch numbers, tell a restarted job what is left, and they also weed
out redeliveries. As on any topic, a partition's messages must first arrive in offset order.
"""

from contextlib import closing

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from reeltally.concurrency import run_concurrently
from reeltally.functions.exact import quotient
from reeltally.operators.joins import lookup_join
from reeltally.operators.offsets import MESSAGE_KEY
from reeltally.operators.ordered import with_global_row_number
from reeltally.operators.portions import portions
from reeltally.rules import RECORDS_PER_DUMP
from reeltally.sources.tables import read_table
from reeltally.storage.folders import Folder
from reeltally.storage.lease import in_turn
from reeltally.storage.scratch import resolve_output_path
from reeltally.storage.snapshots import Draft, Snapshot, SnapshotStore
from reeltally.streaming.ingest import decode_for_outputs, publish_flush, write_flush
from reeltally.streaming.replay import replay_topic
from reeltally.streaming.runner import start_query

CONSUMED_MESSAGES = "taken_messages"
CONSUMED_MESSAGES_SCHEMA = (
    "topic_partition bigint, msg_offset bigint, accepted boolean, commit_no bigint"
)
COMMITTED_OFFSETS = "reached_offsets"
COMMITTED_OFFSETS_SCHEMA = "topic_partition bigint, last_offset bigint"

_COMMIT_COUNT_KEY = "message_commits"


class CommitLimitReached(RuntimeError):
    """The job made as many commits as it was allowed to. Started again, it goes on from there."""


def start_bounded_collector(
    records: DataFrame,
    store: SnapshotStore,
    dumps: Folder,
    interval: str | None = None,
    max_messages: int = RECORDS_PER_DUMP,
    last_commit: int | None = None,
) -> StreamingQuery:
    """Take each message once, at most ``max_messages`` to a commit, and flush each commit's dumps.

    ``taken_messages`` tells which commit took each message and whether it was accepted. With
    ``last_commit``, the query ends with ``CommitLimitReached`` after the commit of that number.
    """

    def work_off(batch: DataFrame, _: int) -> None:
        with in_turn(store.root):
            publish_flush(store.latest(), dumps)
            reached = store.latest().read(COMMITTED_OFFSETS, COMMITTED_OFFSETS_SCHEMA)
            is_new = isnull("last_offset") | (col("msg_offset") > col("last_offset"))
            waiting = lookup_join(batch, reached, ["topic_partition"], "left").filter(
                is_new
            )
            queue = with_global_row_number(
                waiting.drop("last_offset").distinct(), MESSAGE_KEY[::-1], "place"
            )
            turn = quotient(col("place"), lit(max_messages))
            with closing(portions(decode_for_outputs(queue), turn)) as commits:
                for _, messages in commits:
                    committed = _commit(store.begin(), messages, dumps)
                    publish_flush(committed, dumps)
                    if committed.notes[_COMMIT_COUNT_KEY] == last_commit:
                        raise CommitLimitReached(f"stopped after commit {last_commit}")

    return start_query(records, "append", store, work_off, interval)


def consume_topic_backlog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Work off the review topic in bounded commits, with a stop after the first; list them."""
    dumps = Folder(spark, resolve_output_path(spark, out, "dumps"))

    def start_after_a_stop(records: DataFrame, store: SnapshotStore) -> StreamingQuery:
        if not store.latest().version:
            try:
                start_bounded_collector(
                    records, store, dumps, last_commit=1
                ).awaitTermination()
            except StreamingQueryException as error:
                if CommitLimitReached.__name__ not in str(error):
                    raise
        return start_bounded_collector(records, store, dumps)

    final = replay_topic(
        read_table(spark, data_dir, "review_messages"), start_after_a_stop
    )
    return final.read(CONSUMED_MESSAGES, CONSUMED_MESSAGES_SCHEMA)


def _commit(draft: Draft, messages: DataFrame, dumps: Folder) -> Snapshot:
    number = draft.notes[_COMMIT_COUNT_KEY] = draft.notes.get(_COMMIT_COUNT_KEY, 0) + 1
    outcome = {"accepted": isnull("reason"), "commit_no": lit(number).cast("long")}
    taken = messages.withColumns(outcome).select(*MESSAGE_KEY, *outcome)
    offsets = draft.read(COMMITTED_OFFSETS, COMMITTED_OFFSETS_SCHEMA).union(
        messages.select(MESSAGE_KEY)
    )
    reached = offsets.groupBy("topic_partition").agg(
        F.max("last_offset").alias("last_offset")
    )
    run_concurrently(
        draft.spark,
        lambda: write_flush(draft, messages, dumps),
        lambda: draft.append(CONSUMED_MESSAGES, taken),
        lambda: draft.replace(COMMITTED_OFFSETS, reached),
    )
    return draft.commit()
