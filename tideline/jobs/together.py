"""Run independent parts of a job concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tideline.sources.scratch import scratch_scope

_Part = TypeVar("_Part")
_Result = TypeVar("_Result")


def run_concurrently(
    spark: SparkSession, func: Callable[[_Part], _Result], items: Collection[_Part]
) -> list[_Result]:
    """Apply ``func`` to all items concurrently, so that small stages do not leave executors idle.

    Each call's scratch space is removed when it finishes, so ``func`` must write out any data it returns.
    """

    def run_in_scratch_scope(item: _Part) -> _Result:
        with scratch_scope():
            return func(item)

    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Wrapping once per item gives each thread its own copy of the job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_scratch_scope), item)
            for item in items
        ]
        return [future.result() for future in futures]
