"""The update cycle: ingest dump files, update averages and ranks, and publish reports.

A cycle can be interrupted at any point and resubmitted. Averages, ranks, the manifest of applied
files and the quarantine tables change in one atomic commit. Nothing is visible before the commit,
and the remaining steps, draining and publishing, are both idempotent.
"""

import logging
import re
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reeltally.concurrency import run_concurrently
from reeltally.functions.clock import LABEL_FORMAT
from reeltally.operators.merge import find_unmergeable_ratings
from reeltally.plans import state
from reeltally.rules import CYCLE_SECONDS, DEFAULT_POLICY, RankingPolicy
from reeltally.sources.dump_folder import DumpFolder
from reeltally.sources.spool import Spool
from reeltally.sources.tables import read_table
from reeltally.storage.folders import Folder
from reeltally.storage.lease import single_run
from reeltally.storage.scratch import resolve_output_path
from reeltally.storage.snapshots import Draft, SnapshotStore

REJECTED_RECORDS_TABLE = "rejected_dump_records"
PROCESSED_LISTS_DIR = "processed"

_LAST_LABEL_KEY = "last_cycle_label"

log = logging.getLogger(__name__)


def merge_dumps(draft: Draft, dumps: DumpFolder) -> None:
    """Merge the dump files that aren't in the draft's manifest yet into its averages.

    Every rejected record is quarantined with its reason and occurrence count.
    """
    applied_files = (
        state.read_manifest(draft) if state.MANIFEST_TABLE in draft.tables else None
    )
    dump_counts = dumps.tally(dumps.read(applied_files))
    averages = draft.read(state.AVERAGES_TABLE)

    def quarantine_rejects() -> None:
        reason = when(col("status") != "ok", col("status")).otherwise(col("reason"))
        rejects = find_unmergeable_ratings(dump_counts.records, averages).withColumn(
            "reason", reason
        )
        draft.quarantine(REJECTED_RECORDS_TABLE, rejects.drop("status"))

    run_concurrently(
        draft.spark,
        lambda: state.merge_ratings(draft, dump_counts.records, copies="copies"),
        quarantine_rejects,
        lambda: draft.append(state.MANIFEST_TABLE, dump_counts.files),
    )


def current_cycle_label() -> str:
    """Return the label of the current half-hour cycle."""
    now = int(datetime.now(UTC).timestamp())
    return datetime.fromtimestamp(now - now % CYCLE_SECONDS, UTC).strftime(LABEL_FORMAT)


@dataclass(frozen=True)
class UpdateCycle:
    """The update job for one deployment's state store, dump folder and report output folder."""

    store: SnapshotStore
    dumps: DumpFolder
    output: Folder
    policy: RankingPolicy = DEFAULT_POLICY

    def run(self, label: str) -> DataFrame:
        """Merge, rank, commit, drain and publish, then return the report rows.

        ``label`` is the cycle timestamp as yyyyMMddHHmmss. A cycle at or before the last committed
        one isn't reapplied, so resubmitting it doesn't reset ``rank_diff``.
        """
        if not re.fullmatch("[0-9]{14}", label):
            raise ValueError(f"cycle label {label!r} is not of the form yyyyMMddHHmmss")
        with single_run(self.store.root):
            snapshot = self.store.latest()
            if label > snapshot.notes.get(_LAST_LABEL_KEY, ""):
                draft = self.store.resume(label) or self.write_averages(label)
                state.update_ranks(draft, self.policy)
                draft.notes[_LAST_LABEL_KEY] = label
                snapshot = draft.commit()
            else:
                log.info(
                    "cycle %s is committed already; only draining and publishing", label
                )
            self.dumps.drain(
                state.read_manifest(snapshot), self.output.child(PROCESSED_LISTS_DIR)
            )
            return state.publish(snapshot, self.output, self.policy)

    def write_averages(self, label: str) -> Draft:
        """Perform the expensive merge step of ``run`` and checkpoint it so a restart can skip it."""
        draft = self.store.begin()
        merge_dumps(draft, self.dumps)
        draft.park(label)
        return draft


def restore_dumps(spark: SparkSession, data_dir: str) -> Spool:
    """Recreate the dump files from the ``dump_lines`` table in ``data_dir``."""
    spool = Spool(spark)
    spool.restore(read_table(spark, data_dir, "dump_lines"))
    return spool


def merge_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all dump files into the stored averages, and return the committed table."""
    draft = state.create_scratch_store(spark, data_dir, state.AVERAGES_TABLE).begin()
    merge_dumps(draft, restore_dumps(spark, data_dir))
    return state.read_averages(draft.commit())


def run_update_cycle(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run one full cycle, treating all dump files as new, and return the three reports."""
    store = state.create_scratch_store(
        spark, data_dir, state.AVERAGES_TABLE, state.RANKS_TABLE
    )
    output = Folder(spark, resolve_output_path(spark, out, "reports"))
    return UpdateCycle(store, restore_dumps(spark, data_dir), output).run(
        current_cycle_label()
    )


def resume_interrupted_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: stop a cycle after writing averages, restart it, then resubmit it.

    Each attempt reopens the store, so it sees only persisted state. Returns the final standings,
    which match those of a single uninterrupted cycle over the unapplied files.
    """
    root = state.create_scratch_store(
        spark, data_dir, state.AVERAGES_TABLE, state.RANKS_TABLE, state.MANIFEST_TABLE
    ).root
    dumps = restore_dumps(spark, data_dir)
    label = current_cycle_label()

    def create_cycle() -> UpdateCycle:
        return UpdateCycle(
            SnapshotStore(spark, root.path), dumps, root.child("reports")
        )

    create_cycle().write_averages(label)
    create_cycle().run(label)
    create_cycle().run(label)
    return state.read_standings(create_cycle().store.latest())
