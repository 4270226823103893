"""Helpers for running independent Spark jobs concurrently and choosing partition counts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8
ROWS_PER_TASK = 500_000


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a bounded thread pool and return the results in order.

    The threads only block on Spark jobs. They inherit the caller's job group, so cancelling the
    caller's jobs cancels theirs too.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


class InFlightTracker:
    """Thread-safe tracker of in-flight work items, used to limit concurrency."""

    def __init__(self) -> None:
        self._under_way: list = []
        self._eased = Condition()

    def __reduce__(self) -> tuple[type, tuple]:
        """Pickle as an empty tracker, because locks cannot be serialized to executors."""
        return type(self), ()

    @contextmanager
    def adding(
        self, item: Item, has_capacity: Callable[[Sequence[Item]], bool]
    ) -> Iterator[None]:
        """Block until there is capacity, then track ``item`` until the ``with`` block exits."""
        with self._eased:
            self._eased.wait_for(lambda: has_capacity(self._under_way))
            self._under_way.append(item)
        try:
            yield
        finally:
            with self._eased:
                self._under_way.remove(item)
                self._eased.notify_all()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Adaptive query execution coalesces partitions by byte size. Steps that explode rows or are
    expensive per row explicitly repartition to this number instead.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count for an in-memory step, keeping partition size bounded."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(min_partitions, math.ceil(n_rows / ROWS_PER_TASK))
