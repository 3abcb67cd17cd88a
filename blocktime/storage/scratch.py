"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

from blocktime.storage.folder import HadoopFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_init_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder, since it runs on a single machine.
    """
    sc = spark.sparkContext
    with _init_lock:
        current_checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_DIR, None) or current_checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR} to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="blocktime-")
        if not current_checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    return HadoopFolder(spark, get_shared_folder(spark)).temporary_subfolder(prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation and truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet: smaller for large datasets, and allows column and partition pruning."""
    path = f"{create_scratch_folder(rows.sparkSession, 'materialized')}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
