"""Run independent job steps concurrently to use cores that would otherwise be idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def side_by_side(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the steps concurrently and return their results in order.

    Exceptions are raised only after all steps have finished. Steps inherit the caller's scratch scope
    and Spark job group, so cancelling a job cancels them too.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
