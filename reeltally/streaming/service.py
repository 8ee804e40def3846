"""End-to-end streaming pipeline from raw messages to averages, ranks and published reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltally.concurrency import run_concurrently
from reeltally.frames import cached
from reeltally.operators.merge import find_unmergeable_ratings
from reeltally.plans import state
from reeltally.rules import DEFAULT_POLICY, RankingPolicy
from reeltally.sources.tables import read_table
from reeltally.storage.folders import Folder
from reeltally.storage.scratch import resolve_output_path
from reeltally.storage.snapshots import Draft, SnapshotStore
from reeltally.streaming.ingest import decode_for_outputs, quarantine_messages
from reeltally.streaming.replay import replay_topic
from reeltally.streaming.runner import start_batches

UNMATCHED_RATINGS = "unmatched_ratings"


def apply_messages(draft: Draft, records: DataFrame, policy: RankingPolicy) -> None:
    """Merge a batch of messages into the draft, update ranks, and quarantine unmergeable rows."""
    averages = draft.read(state.AVERAGES_TABLE)
    with cached(decode_for_outputs(records)) as decoded:
        ratings = quarantine_messages(draft, decoded)

        def merge_and_rank() -> None:
            state.merge_ratings(draft, ratings)
            state.update_ranks(draft, policy)

        def quarantine_unmatched() -> None:
            draft.quarantine(
                UNMATCHED_RATINGS, find_unmergeable_ratings(ratings, averages)
            )

        run_concurrently(draft.spark, merge_and_rank, quarantine_unmatched)


def start_service(
    records: DataFrame,
    store: SnapshotStore,
    reports: Folder,
    interval: str | None = None,
    policy: RankingPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """After every micro-batch, commit averages and ranks atomically and refresh the report files.

    ``store`` must already contain the averages and ranks tables.
    """
    return start_batches(
        records,
        store,
        lambda draft, batch: apply_messages(draft, batch, policy),
        interval,
        after_commit=lambda snapshot: state.publish(snapshot, reports, policy),
    )


def stream_reviews_to_ranks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the review topic through the full pipeline and return the final standings."""
    reports = Folder(spark, resolve_output_path(spark, out, "reports"))
    snapshot = replay_topic(
        read_table(spark, data_dir, "review_messages"),
        lambda records, store: start_service(records, store, reports),
        state.create_scratch_store(
            spark, data_dir, state.AVERAGES_TABLE, state.RANKS_TABLE
        ),
    )
    return state.read_standings(snapshot)
