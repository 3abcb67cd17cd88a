"""Tests for the full warehouse build and the monthly refresh job."""

from __future__ import annotations

from pathlib import Path

import pytest

from blocktime.operators.dimensions import AIRPORTS
from blocktime.plans import build, refresh
from blocktime.plans.models import CARRIER_MART, FACT_TABLE, FEATURE_TABLE, ROUTE_MART
from blocktime.plans.runs import StageFailedError
from blocktime.queries import gold
from blocktime.session import RETAINED_WRITES
from blocktime.storage.warehouse import Warehouse
from tests.compare import values
from tests.conditions import create_isolated_session, stop_while_writing
from tests.made_up import (
    airport,
    archive,
    flight,
    make_input_df,
    models,
    parse_utc,
    make_flights_zip,
)


def test_rebuild_replaces_models_and_preserves_dimension_history(spark, warehouse):
    build.build_warehouse(warehouse, models(spark, [flight(1, "2025-01-20")]))
    renamed_airports = [airport(1, "QXH", "2025-06-01", name="Hub")]
    build.build_warehouse(
        warehouse, models(spark, [flight(2, "2025-02-20")], airports=renamed_airports)
    )

    assert (
        values(spark.table(FACT_TABLE), "flight_id")
        == values(spark.table("stg_flights"), "flight_id")
        == [2]
    )
    assert values(spark.table(ROUTE_MART), "flight_month") == [2]
    versions = values(spark.table(AIRPORTS.gold_table), "airport_name", "is_current")
    assert versions == [("Hub", True), ("QXH Field", False), ("QXS Field", True)]


def test_retention_deletes_only_superseded_writes_of_current_application(
    spark, tmp_path
):
    session = create_isolated_session(spark, {RETAINED_WRITES: 1})
    warehouse = Warehouse(session, str(tmp_path))
    fact_path = Path(tmp_path, "gold", FACT_TABLE)
    (fact_path / "write_id=earlier").mkdir(parents=True)
    archives_df = make_input_df(session, "flight_archives", [archive(1, "2025-03", 2)])
    for _ in range(3):
        refresh.monthly_refresh(
            warehouse, archives_df, parse_utc("2025-04-01"), models(session, []).bronze
        )
    assert len(list(fact_path.glob("write_id=*"))) == 3
    assert (fact_path / "write_id=earlier").exists()
    assert len(warehouse.table(FEATURE_TABLE).unused_folders()) == 1
    assert warehouse.read(FACT_TABLE).count() == 2


def test_failed_stage_blocks_downstream_stages_until_rerun(spark, warehouse):
    flights_zip = make_flights_zip([flight(0, arrdelay=20), flight(0, dest="ZZZ")])
    archives_df = make_input_df(
        spark, "flight_archives", [archive(1, "2025-03", flights_zip)]
    )
    alerts = []

    def run_refresh():
        return refresh.monthly_refresh(
            warehouse,
            archives_df,
            parse_utc("2025-04-01"),
            models(spark, []).bronze,
            alerts.append,
        )

    with stop_while_writing(FEATURE_TABLE, StageFailedError):
        run_refresh()
    assert "failed in stage 'models'" in alerts.pop()
    assert not {FACT_TABLE, CARRIER_MART, ROUTE_MART, "test_results"} & set(
        warehouse.stored_names()
    )

    assert (run_refresh().status, alerts) == ("succeeded", [])
    assert values(warehouse.read(CARRIER_MART), "total_flights", "pct_delayed") == [
        (2, 0.5)
    ]
    assert values(warehouse.read("test_results"), "status") == ["pass"] * 7 + ["warn"]
    assert values(warehouse.read("run_log"), "status", by="started_at") == [
        "failed",
        "succeeded",
    ]


def test_stages_run_individually_and_rerunning_tests_does_not_rebuild(spark, warehouse):
    archives_df = make_input_df(spark, "flight_archives", [archive(1, "2025-03", 2)])
    extracts = models(spark, []).bronze
    stages = [*refresh.STAGES, "tests"]
    for stage in stages:
        refresh.monthly_refresh(
            warehouse, archives_df, parse_utc("2025-04-01"), extracts, stages=[stage]
        )

    assert values(warehouse.read(CARRIER_MART), "total_flights") == [2]
    assert warehouse.table(FACT_TABLE).version() == 1
    log_entries = values(warehouse.read("run_log"), "stage", "status", by="started_at")
    assert log_entries == [(stage, "succeeded") for stage in stages]
    with pytest.raises(ValueError, match="modles"):
        refresh.monthly_refresh(
            warehouse, archives_df, parse_utc("2025-04-01"), extracts, stages=["modles"]
        )
