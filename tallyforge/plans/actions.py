"""Concurrent execution of a job's independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run actions concurrently so that a final stage with low parallelism does not leave the cluster idle.

    Results are returned in input order. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(len(actions), 8))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
