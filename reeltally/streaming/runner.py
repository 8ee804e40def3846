"""Write a stream's micro-batches to a snapshot store with exactly-once semantics."""

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltally.storage.lease import in_turn
from reeltally.storage.scratch import materialize
from reeltally.storage.snapshots import Draft, Snapshot, SnapshotStore

ApplyBatch = Callable[[Draft, DataFrame], None]

# Late ratings are never dropped, so aggregation state is unbounded. RocksDB keeps it on disk.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_ID = "stream_query_id"
_LAST_BATCH = "last_stream_batch"

# Session config is shared by all threads, so queries that set temporary values start one at a time.
_SESSION_CONF_LOCK = threading.Lock()

log = logging.getLogger(__name__)


def start_batches(
    stream: DataFrame,
    store: SnapshotStore,
    apply_batch: ApplyBatch,
    interval: str | None = None,
    after_commit: Callable[[Snapshot], object] | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to a draft with ``apply_batch`` and commits it.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    skipped. ``after_commit`` still runs again in that case and must be idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = apply_once(store, batch, batch_id, apply_batch)
        if after_commit:
            after_commit(snapshot)

    return start_query(stream, "append", store, process_batch, interval)


def start_updates(
    aggregation: DataFrame,
    store: SnapshotStore,
    apply_batch: ApplyBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Like ``start_batches``, but for a streaming aggregation: batches hold the updated groups."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates Spark's state store. It must happen in full, and only once,
        # even if the batch is then skipped or read twice. Caching doesn't guarantee that.
        apply_once(store, materialize(updates), batch_id, apply_batch)

    with _SESSION_CONF_LOCK, _temporary_conf_defaults(
        aggregation.sparkSession, ROCKSDB_STATE_CONF
    ):
        return start_query(aggregation, "update", store, process_batch, interval)


def stop_after_one_batch(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query with a processing-time trigger to commit its first batch, then stop it."""
    try:
        while query.isActive and not query.lastProgress:
            query.awaitTermination(0.1)
    finally:
        query.stop()
    return query


def apply_once(
    store: SnapshotStore, batch: DataFrame, batch_id: int, apply_batch: ApplyBatch
) -> Snapshot:
    """Commit a micro-batch unless it is already committed, and return the latest snapshot."""
    with in_turn(store.root):
        draft = store.begin()
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if draft.notes.setdefault(_QUERY_ID, query_id) != query_id:
            raise RuntimeError(
                f"{store.root.path} was fed under another checkpoint; its batch numbers don't apply"
            )
        if batch_id <= draft.notes.get(_LAST_BATCH, -1):
            log.info(
                "skipping batch %d, which %s holds already", batch_id, store.root.path
            )
            return store.latest()
        apply_batch(draft, batch)
        draft.notes[_LAST_BATCH] = batch_id
        return draft.commit()


def start_query(
    stream: DataFrame,
    output_mode: str,
    store: SnapshotStore,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query triggered every ``interval``, or ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.root / "checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a starting query can copy them."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
