"""Submit independent Spark jobs concurrently so that small jobs do not block each other."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_MAX_WORKERS = 16

Item, Result = TypeVar("Item"), TypeVar("Result")


def map_in_threads(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = DEFAULT_MAX_WORKERS,
) -> list[Result]:
    """Map ``func`` over items in threads that inherit the caller's job group and scheduler pool."""
    items = list(items)
    results = [None] * len(items)
    n_threads = min(max_workers, len(items))

    def run_worker(offset: int) -> None:
        results[offset::n_threads] = [func(item) for item in items[offset::n_threads]]

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_worker), offset)
            for offset in range(n_threads)
        ]
    for future in futures:
        future.result()
    return results
