"""Submit independent Spark jobs concurrently so that small jobs do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` for every item under the caller's job group, and return results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_jobs_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run the given jobs concurrently, and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
