"""Shared fixtures for Spark sessions, input directories and warehouses."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from blocktime.plans.build import build_warehouse
from blocktime.plans.ingest import register_existing_flights
from blocktime.plans.models import Models
from blocktime.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS, build_session
from blocktime.storage.scratch import CHECKPOINT_DIR
from blocktime.storage.warehouse import Warehouse
from tests import odd_inputs
from tests.conditions import create_isolated_session
from tests.made_up import write_input_files

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Simulate a remote file system, such as HDFS, that is accessible only through Spark.
        "spark.hadoop.fs.viewfs.mounttable.cluster.link./data": tmp_path_factory.mktemp(
            "remote"
        ).as_uri(),
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("blocktime-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session that splits even a few hundred rows across tasks and disables broadcast joins."""
    return create_isolated_session(
        spark,
        {
            MIN_SLICE_ROWS: 4,
            MAX_BROADCAST_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_files(
        tmp_path_factory.mktemp("odd"), **odd_inputs.make_input_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_files(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="session")
def built_warehouse(spark: SparkSession, odd_folder: str) -> Warehouse:
    """Build all models from the edge-case inputs. The warehouse is shared, so tests must not modify it."""
    shared_warehouse = Warehouse(spark)
    register_existing_flights(shared_warehouse, f"{odd_folder}/flights_raw.parquet")
    build_warehouse(shared_warehouse, Models.over(spark, odd_folder))
    return shared_warehouse


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
