"""Catch up on any number of overdue half-hourly cycles from a table of decoded ratings.

The backlog isn't processed cycle by cycle. Merges are additive, so one merge gives the final
averages. Counts never decrease, so a movie ranked in one cycle is ranked in all later ones, and
only the last two rankings affect the rank table. Any backlog therefore costs one pass over its
ratings and two rankings.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reeltally.concurrency import run_concurrently
from reeltally.functions.clock import CYCLE
from reeltally.operators.aggregate import MOVIE_KEY, roll_up_totals, aggregate_by_movie
from reeltally.operators.merge import merge_totals
from reeltally.operators.ranking import rerank
from reeltally.plans import state
from reeltally.rules import DEFAULT_POLICY, RankingPolicy
from reeltally.sources.tables import read_table
from reeltally.storage.folders import Folder
from reeltally.storage.lease import single_run
from reeltally.storage.scratch import materialize, resolve_output_path
from reeltally.storage.snapshots import Draft, Snapshot, SnapshotStore

LAST_CYCLE_KEY = "last_finished_cycle"


def catch_up(
    store: SnapshotStore,
    events: DataFrame,
    output: Folder,
    complete_until: datetime | None = None,
    policy: RankingPolicy = DEFAULT_POLICY,
) -> Snapshot:
    """Run all cycles after the last completed one, and publish the reports.

    A cycle is a 30-minute UTC window on ``dumped_at``. If events are still arriving, pass a
    watermark as ``complete_until``: cycles that end after it are deferred to the next run.
    """
    with single_run(store.root):
        draft = store.begin()
        pending = events
        if LAST_CYCLE_KEY in draft.notes:
            last_completed = CYCLE.number(
                lit(datetime.fromisoformat(draft.notes[LAST_CYCLE_KEY]))
            )
            pending = pending.filter(
                col("dumped_at") >= CYCLE.start(last_completed + 1)
            )
        if complete_until is not None:
            pending = pending.filter(
                col("dumped_at") < CYCLE.floor(lit(complete_until))
            )
        cycle = CYCLE.number("dumped_at")
        first_cycle, last_cycle = pending.agg(F.min(cycle), F.max(cycle)).first()
        snapshot = (
            store.latest()
            if last_cycle is None
            else _run_cycles(draft, pending, first_cycle, last_cycle, policy)
        )
        state.publish(snapshot, output, policy)
        return snapshot


def run_scheduled_cycles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Catch up on all cycles of the rating events, and return the final standings."""
    store = state.create_scratch_store(
        spark, data_dir, state.AVERAGES_TABLE, state.RANKS_TABLE
    )
    output = Folder(spark, resolve_output_path(spark, out, "reports"))
    events = read_table(spark, data_dir, "rating_events")
    return state.read_standings(catch_up(store, events, output))


def _run_cycles(
    draft: Draft,
    events: DataFrame,
    first_cycle: int,
    last_cycle: int,
    policy: RankingPolicy,
) -> Snapshot:
    averages = draft.read(state.AVERAGES_TABLE)
    ranks = state.read_deduplicated_ranks(draft)
    in_last_cycle = (CYCLE.number("dumped_at") == last_cycle).alias("in_last_cycle")
    totals = materialize(aggregate_by_movie(events, in_last_cycle))

    def compute_ranks_before_last_cycle() -> DataFrame:
        if first_cycle == last_cycle:
            return ranks
        merged = merge_totals(averages, totals.filter(~col("in_last_cycle")))
        return rerank(ranks, merged, policy.threshold, policy.insert_missing)

    def merge_all_cycles() -> None:
        state.merge_movie_totals(draft, roll_up_totals(totals, *MOVIE_KEY))

    previous_ranks, _ = run_concurrently(
        draft.spark, compute_ranks_before_last_cycle, merge_all_cycles
    )
    state.update_ranks(draft, policy, previous_ranks)
    draft.notes[LAST_CYCLE_KEY] = datetime.fromtimestamp(
        last_cycle * CYCLE.seconds, UTC
    ).isoformat()
    return draft.commit()
