"""Submit independent Spark jobs concurrently so small jobs can use cores left idle by large ones."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to all items concurrently, raising the first error after all calls finish."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(func), item)
            for item in items
        ]
    return [future.result() for future in futures]
