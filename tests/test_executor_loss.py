"""Tests that job results are unchanged when executors lose shuffle output and cached blocks."""

import pytest

from reeltally.operators.ordered import with_global_row_number
from reeltally.plans import cycle
from reeltally.plans.sql import REPORTS_AFTER_DUMPS
from reeltally.storage.snapshots import SnapshotStore
from reeltally.streaming import ingest
from reeltally.streaming.sql import COLLECTED_RATINGS
from tests.support import assert_matches_sql, assert_rows


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by unregistering all shuffle output and removing cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in list(jsc.getPersistentRDDs().keySet()):
        block_manager.master().removeRdd(rdd_id, True)


def test_global_row_numbers_are_stable_after_executor_loss(spark, as_if_large):
    numbered = with_global_row_number(
        spark.range(5000).selectExpr("-id AS value"), ["value"], "number"
    )
    simulate_executor_loss(spark)
    assert_rows(
        numbered, [(row_number - 4999, row_number) for row_number in range(5000)]
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(cycle.run_update_cycle, REPORTS_AFTER_DUMPS, id="cycle"),
        pytest.param(ingest.ingest_review_stream, COLLECTED_RATINGS, id="collector"),
    ],
)
def test_job_tolerates_executor_loss_after_each_write(
    spark, awkward_dir, monkeypatch, job, sql
):
    original_write_part = SnapshotStore.write_part

    def write_part_with_executor_loss(*args):
        folder = original_write_part(*args)
        simulate_executor_loss(spark)
        return folder

    monkeypatch.setattr(SnapshotStore, "write_part", write_part_with_executor_loss)
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)
