"""Helpers for config overrides and fault injection: mid-write shutdowns and executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from blocktime.storage.folder import HadoopFolder


class SimulatedShutdown(RuntimeError):
    """Raised to simulate an application shutdown."""


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a separate session so its config and temporary views do not leak into other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


@contextmanager
def stop_while_writing(
    table: str, raised: type[Exception] = SimulatedShutdown
) -> Iterator[None]:
    """Inject a failure between writing a table's new files and committing them, and expect the block to raise."""
    original_create_text = HadoopFolder.create_text

    def fail_or_commit(folder: HadoopFolder, *args: str) -> None:
        if folder.uri.endswith(f"/{table}"):
            raise SimulatedShutdown(table)
        original_create_text(folder, *args)

    with mock.patch.object(HadoopFolder, "create_text", fail_or_commit), pytest.raises(
        raised
    ):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all executor-local state: shuffle output and cached data."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
