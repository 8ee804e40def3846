"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions in a thread pool and return their results in input order.

    While one action is planning, committing or waiting on its last task, the others keep the
    executors busy. Their jobs inherit the caller's job group and scheduler pool. Errors are raised
    only after all actions have finished, so no writes are in progress when the caller resumes.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions), thread_name_prefix="reeltally") as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
    return [future.result() for future in futures]
