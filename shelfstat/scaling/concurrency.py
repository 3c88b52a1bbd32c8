"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run the steps in a thread pool and return their results keyed by name.

    A report's final stage has few tasks, so other reports can use the idle cores. Steps inherit
    the caller's job group and scratch scope. If a step fails, its exception is raised after all
    steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(copy_context().run), step
            )
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
