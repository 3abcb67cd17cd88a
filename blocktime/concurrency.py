"""Helpers for running Spark jobs concurrently and cancelling them on timeout."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8
_CANCEL_INTERVAL_SECONDS = 0.5


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Waits for every job to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently[Key, Result](
    spark: SparkSession, job: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``job`` for each distinct key using :func:`run_concurrently` and return the results by key."""
    distinct_keys = list(dict.fromkeys(keys))
    return dict(
        zip(
            distinct_keys,
            run_concurrently(spark, *(partial(job, key) for key in distinct_keys)),
            strict=True,
        )
    )


@contextmanager
def time_limit(spark: SparkSession, seconds: int) -> Iterator[None]:
    """Cancel the block's Spark jobs after ``seconds``, causing it to raise. Pass 0 to disable the timeout."""
    tag = uuid.uuid4().hex
    finished = threading.Event()

    def cancel_on_timeout() -> None:
        finished.wait(seconds or None)
        # Keep cancelling: a query runs as a series of jobs, and a single cancellation could fall between two.
        while not finished.wait(_CANCEL_INTERVAL_SECONDS):
            spark.sparkContext.cancelJobsWithTag(tag)

    spark.sparkContext.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        spark.sparkContext.removeJobTag(tag)
