import threading

import pytest

from reeltally.concurrency import run_concurrently


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=60)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(5)) == [
        3,
        5,
    ]


def test_steps_inherit_caller_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "cycles")
    try:
        pools = run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.scheduler.pool")
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert pools == ["cycles"]


def test_exception_propagates_only_after_other_steps_finish(spark):
    counts = []

    def fail():
        raise InterruptedError("stopped by the test")

    with pytest.raises(InterruptedError):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(7).count()))
    assert counts == [7]
