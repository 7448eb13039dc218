"""Run independent Spark jobs concurrently. A small batch leaves most cores idle, so its writes run in parallel."""

import contextvars
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[Future]:
    """Run ``action`` in a background thread that inherits the caller's job group and scratch directory tracking.

    Both the action and the ``with`` block finish before an exception from either propagates.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            contextvars.copy_context().run, inheritable_thread_target(spark)(action)
        )
        yield future
    future.result()
