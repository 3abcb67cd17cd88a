"""SparkSession creation and access to the library's configuration settings."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Minimum number of rows per slice when splitting a group.
MIN_SLICE_ROWS = "spark.blocktime.minSliceRows"
# Tables with a measured size up to this threshold are broadcast; larger ones use a salted shuffle join.
MAX_BROADCAST_BYTES = "spark.blocktime.maxBroadcastBytes"
# Ad-hoc statements are cancelled after this many seconds; 0 disables the timeout.
STATEMENT_TIMEOUT_SECONDS = "spark.blocktime.statementSeconds"
# Number of writes to retain per table among those this application both made and superseded; 0 retains all.
RETAINED_WRITES = "spark.blocktime.keptWrites"

_LIBRARY_DEFAULTS = {
    MIN_SLICE_ROWS: 65_536,
    MAX_BROADCAST_BYTES: 64 * 1024**2,
    STATEMENT_TIMEOUT_SECONDS: 0,
    RETAINED_WRITES: 0,
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_FILE_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default INT96 timestamps have no statistics, which prevents file skipping on load time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let Spark delete this application's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh runs many short queries. These three settings reduce per-query planning and compilation overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# For each overridden setting: its original value, followed by the values of all active overrides.
_active_overrides: dict[tuple[SparkSession, str], list[str | int]] = {}
_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "blocktime", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library returns the same results with any caller-provided session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a numeric library setting, or its default if unset."""
    return int(spark.conf.get(name, str(_LIBRARY_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def get_parallelism(spark: SparkSession) -> int:
    """Return the greater of the shuffle partition count and the default parallelism."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily override the session's number of shuffle partitions."""
    return _override_setting(spark, _SHUFFLE_PARTITIONS, num_partitions)


def override_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily limit the size of Arrow batches sent to Python. A batch ends with the row that reaches the limit."""
    return _override_setting(spark, _ARROW_BATCH_BYTES, max_bytes)


def override_max_file_writers(
    spark: SparkSession, max_writers: int
) -> AbstractContextManager[None]:
    """Temporarily let each task write up to ``max_writers`` partitions concurrently instead of sorting its rows."""
    return _override_setting(spark, _MAX_FILE_WRITERS, max_writers)


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily override a setting. Overrides may overlap across threads; the last to exit restores the original."""
    with _overrides_lock:
        values = _active_overrides.setdefault((spark, name), [spark.conf.get(name)])
        spark.conf.set(name, value)
        values.append(value)
    try:
        yield
    finally:
        with _overrides_lock:
            values.remove(value)
            if len(values) == 1:
                del _active_overrides[spark, name]
            spark.conf.set(name, values[-1])
