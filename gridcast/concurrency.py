"""Helpers for submitting independent Spark jobs concurrently.

Boosting runs many short jobs in sequence, so a single fit leaves most of a cluster idle. Worker
threads inherit the caller's job group, so cancelling the group also cancels their jobs.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Apply ``func`` to each item on up to ``max_workers`` threads, preserving input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> tuple[Any, ...]:
    """Run all tasks concurrently and return their results in input order."""
    return tuple(map_concurrently(spark, lambda task: task(), tasks, len(tasks)))
