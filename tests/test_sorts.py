"""Tests that flight-level tables are built without sorting full-width rows, which would spill to disk at scale."""

from __future__ import annotations

from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from blocktime.plans.models import FACT_TABLE, FEATURE_TABLE, Models
from blocktime.queries import catalog
from blocktime.session import MIN_SLICE_ROWS, override_max_file_writers
from blocktime.storage.table import Table
from tests.conditions import create_isolated_session
from tests.made_up import AIRPORT_ROWS, CARRIER_ROWS, write_input_files, flight

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MONTH_PARTITIONED_OUTPUTS = {
    "enrich_flights": [FEATURE_TABLE],
    "monthly_refresh": [FEATURE_TABLE, FACT_TABLE],
    "ml_training_features": ["ml_training_features"],
    "build_fact": [FACT_TABLE],
}


@pytest.fixture
def three_months(tmp_path):
    flights = [flight(i, f"2025-0{i % 3 + 1}-05") for i in range(40)]
    return write_input_files(
        tmp_path,
        flights_raw=flights,
        airports_lookup=AIRPORT_ROWS,
        carriers_lookup=CARRIER_ROWS,
    )


def iter_sort_columns(plan):
    if plan.nodeName() == "Sort":
        yield from plan.schema().fieldNames()
    for child_index in range(plan.children().size()):
        yield from iter_sort_columns(plan.children().apply(child_index))


def test_window_sorts_exclude_unused_numeric_columns(spark, three_months):
    enriched_df = Models.over(
        create_isolated_session(spark, {MIN_SLICE_ROWS: 4}), three_months
    ).enriched()
    columns = set(
        iter_sort_columns(
            enriched_df._jdf.queryExecution().executedPlan().initialPlan()
        )
    )
    assert "arr_delay" in columns
    assert not columns & {
        "flight_number",
        "arr_time",
        "air_time",
        "distance",
        "weather_delay",
    }


@pytest.mark.parametrize("name", MONTH_PARTITIONED_OUTPUTS)
def test_month_partitions_use_concurrent_file_writers(spark, three_months, name):
    original_parquet = DataFrameWriter.parquet
    max_writers_by_table = defaultdict(int)

    def record_and_write(writer, path):
        max_writers_by_table[path.split("/")[-2]] = int(
            spark.conf.get(MAX_WRITERS_CONF)
        )
        original_parquet(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        catalog()[name](spark, three_months)
    assert all(
        max_writers_by_table[table] > 3 for table in MONTH_PARTITIONED_OUTPUTS[name]
    )
    assert spark.conf.get(MAX_WRITERS_CONF) == "0"


def test_write_preserves_rows_when_partitions_exceed_writer_limit(spark, tmp_path):
    df = spark.range(0, 180, 1, 1).selectExpr("id", "int(id % 60) AS part")
    assert (
        sorted(Table(spark, str(tmp_path), ["part"]).replace(df).collect())
        == df.collect()
    )


def test_overlapping_writer_overrides_restore_session_config(spark):
    session = create_isolated_session(spark, {MAX_WRITERS_CONF: 2})
    first_override = override_max_file_writers(session, 48)
    second_override = override_max_file_writers(session, 48)
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert session.conf.get(MAX_WRITERS_CONF) == "48"
    assert session.conf.get(MAX_WRITERS_CONF) == "2"
