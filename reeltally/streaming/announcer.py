"""Publish the movies that enter, leave or move within the top N in each half-hour window.

A micro-batch may span many windows, for example after an outage. A single query plan computes the
top N at the end of every window, so no intermediate rank change is lost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnull, lit, now
from pyspark.sql.streaming import StreamingQuery

from reeltally.analytics.history import find_top_n_changes
from reeltally.concurrency import run_concurrently
from reeltally.functions.clock import CYCLE
from reeltally.operators.offsets import with_preceding_max
from reeltally.plans import state
from reeltally.rules import CYCLE_SECONDS, DEFAULT_POLICY, RankingPolicy
from reeltally.sources.messages import decode_messages
from reeltally.sources.tables import read_table
from reeltally.storage.scratch import materialize
from reeltally.storage.snapshots import Draft, SnapshotStore
from reeltally.streaming.replay import replay
from reeltally.streaming.runner import start_batches, stop_after_one_batch
from reeltally.streaming.service import apply_messages

RANK_MOVES = "rank_moves"
CYCLE_INTERVAL = f"{CYCLE_SECONDS // 60} minutes"

_LAST_PUBLISHED_KEY = "last_announced_half_hour"


def with_half_hour(records_df: DataFrame) -> DataFrame:
    """Add ``half_hour``, the running maximum window number within each topic partition.

    The value never decreases in offset order: late records and records without a timestamp get
    the partition's current window. It is null before the partition's first timestamped record.
    """
    event_window = CYCLE.number("sent_at")
    windowed_df = with_preceding_max(records_df, half_hour=event_window)
    return windowed_df.withColumn("half_hour", greatest("half_hour", event_window))


def start_rank_publisher(
    records_df: DataFrame,
    store: SnapshotStore,
    interval: str | None = CYCLE_INTERVAL,
    policy: RankingPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Update averages and ranks, and publish the top-N changes for each half-hour window.

    By default, runs indefinitely on a half-hour processing-time trigger. Changes are appended to
    ``rank_moves`` in the same commit as the resulting ranks and tagged with its ``version``, so
    each is published exactly once. ``store`` must already contain averages and ranks.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        messages_df = materialize(
            decode_messages(with_half_hour(batch_df)).select(
                "half_hour", "movie_id", "title", "rating", "reason"
            )
        )
        min_window, max_window = messages_df.agg(
            F.min("half_hour"), F.max("half_hour")
        ).first()
        start_window = max(min_window or 0, draft.notes.get(_LAST_PUBLISHED_KEY, 0))
        effective_at = CYCLE.start(greatest("half_hour", lit(start_window)))
        ratings_df = messages_df.filter(isnull("reason")).withColumn(
            "dumped_at", effective_at
        )
        baseline_df = draft.read(state.AVERAGES_TABLE)
        audit_cols = {"version": lit(draft.version).cast("long"), "announced_at": now()}

        def write_rank_changes() -> None:
            draft.append(
                RANK_MOVES,
                find_top_n_changes(baseline_df, ratings_df, policy).withColumns(
                    audit_cols
                ),
            )

        run_concurrently(
            draft.spark,
            write_rank_changes,
            lambda: apply_messages(draft, batch_df, policy),
        )
        draft.notes[_LAST_PUBLISHED_KEY] = max(start_window, max_window or 0)

    return start_batches(records_df, store, process_batch, interval)


def stream_live_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the review topic through the rank publisher, and return each window's rank changes.

    Topic partitions advance together in event time. The query never terminates on its own, so it
    is stopped after committing all available records and restarted for the next batch.
    """
    records_df = materialize(
        with_half_hour(read_table(spark, data_dir, "review_messages"))
    )
    min_window = records_df.agg(F.min("half_hour")).first()[0] or 0
    final_snapshot = replay(
        records_df,
        coalesce("half_hour", lit(min_window)),
        lambda stream_df, store: stop_after_one_batch(
            start_rank_publisher(stream_df.drop("half_hour"), store)
        ),
        state.create_scratch_store(
            spark, data_dir, state.AVERAGES_TABLE, state.RANKS_TABLE
        ),
    )
    return final_snapshot.read(RANK_MOVES).drop("version", "announced_at")
