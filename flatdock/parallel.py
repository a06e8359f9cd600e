"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENCY = 8


def run_together(spark: SparkSession, actions: Iterable[Callable[[], object]]) -> None:
    """Run the actions concurrently to use cores that would otherwise be idle.

    A failed action does not cancel the others. Its error is raised after all have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        # Each thread gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
