"""Tests for ingesting missing months into the bronze layer."""

from __future__ import annotations

from unittest import mock

import pytest

from blocktime.functions.clock import to_utc
from blocktime.plans import ingest
from blocktime.plans.ingest import BRONZE_FLIGHTS
from blocktime.queries import landing
from blocktime.schemas import FLIGHT_SCHEMA
from blocktime.storage.warehouse import Warehouse
from tests import brute_force
from tests.compare import assert_same_rows, read_input_rows, values
from tests.conditions import stop_while_writing
from tests.made_up import (
    HTML_PAGE,
    archive,
    make_arrow_table,
    write_input_files,
    flight,
    make_input_df,
    parse_utc,
    make_flights_zip,
)


@pytest.fixture
def run(spark, warehouse):
    def ingest_as_of(as_of, *archives):
        return ingest.ingest_missing_months(
            warehouse,
            make_input_df(spark, "flight_archives", archives),
            parse_utc(as_of),
        )

    return ingest_as_of


def test_ingest_matches_reference_implementation(spark, warehouse, folder):
    archives = read_input_rows(folder, "flight_archives")
    expected_bronze_rows = []
    expected_counts = [
        (run_no, *month, row_count)
        for run_no, as_of in enumerate(landing.INGEST_RUN_TIMES, 1)
        for month, row_count in brute_force.ingest(
            expected_bronze_rows, archives, to_utc(as_of)
        ).items()
    ]
    assert sorted(
        landing.ingest_missing_months(spark, folder, warehouse.root).collect()
    ) == sorted(expected_counts)
    assert warehouse.table(BRONZE_FLIGHTS).exists() == bool(expected_bronze_rows)
    if expected_bronze_rows:
        bronze_df = warehouse.read(BRONZE_FLIGHTS)
        assert_same_rows(
            bronze_df.select(*FLIGHT_SCHEMA),
            make_arrow_table(FLIGHT_SCHEMA, expected_bronze_rows),
        )
        assert bronze_df.select("flight_id").distinct().count() == len(
            expected_bronze_rows
        )


def test_missing_month_is_backfilled_and_rerun_is_noop(warehouse, run):
    q4_archives = [archive(month, f"2025-{month}", 2) for month in (10, 11, 12)]
    assert run("2025-12-20", *q4_archives).rows_added == {
        (2025, 10): 2,
        (2025, 11): 2,
        (2025, 12): 2,
    }

    archives = [*q4_archives, archive(1, "2025-01", 3), archive(13, "2025-10", 9)]
    assert run("2025-12-21", *archives).rows_added == {(2025, 1): 3}
    assert run("2025-12-21", *archives).rows_added == {}
    assert warehouse.table(BRONZE_FLIGHTS).version() == 2
    assert warehouse.read(BRONZE_FLIGHTS).count() == 9


def test_unpublished_months_and_unreadable_archives_are_reported_and_retried(
    warehouse, run
):
    january = archive(1, "2025-01", 1)
    march = archive(3, "2025-03", 3, landed="2025-03-20")
    first_report = run("2025-03-10", january, archive(2, "2025-02", HTML_PAGE), march)
    assert (first_report.unpublished_months, first_report.unreadable_archives) == (
        [(2025, 2), (2025, 3)],
        1,
    )
    assert values(warehouse.read("rejected_archives"), "archive_id") == [2]

    second_report = run("2025-03-20", january, archive(2, "2025-02", 2), march)
    assert (second_report.rows_added, second_report.unpublished_months) == (
        {(2025, 2): 2, (2025, 3): 3},
        [],
    )


def test_archives_of_loaded_months_are_not_opened(run):
    run("2025-01-31", archive(1, "2025-01", 1))
    assert run("2025-01-31", archive(2, "2025-01", HTML_PAGE)).unreadable_archives == 0


def test_archive_with_records_from_another_month_is_loaded_once(run):
    mismatched_archive = archive(
        1, "2025-02", make_flights_zip([flight(0, "2025-01-31")])
    )
    assert run("2025-02-10", mismatched_archive).rows_added == {(2025, 2): 1}
    assert run("2025-02-11", mismatched_archive).rows_added == {}


def test_archive_filter_uses_manifest_and_falls_back_to_bronze_after_interruption(
    warehouse, run
):
    def get_tables_read():
        with mock.patch.object(
            Warehouse, "read", autospec=True, side_effect=Warehouse.read
        ) as read_spy:
            ingest.build_new_archives_filter(warehouse)
        return [call.args[1] for call in read_spy.call_args_list]

    mismatched_archives = [
        archive(archive_id, "2025-02", make_flights_zip([flight(0, "2025-01-31")]))
        for archive_id in range(3)
    ]
    run("2025-02-10", mismatched_archives[0])
    with stop_while_writing("loaded_archives"):
        run("2025-02-11", *mismatched_archives[:2])
    assert get_tables_read() == [BRONZE_FLIGHTS]
    assert run("2025-02-12", *mismatched_archives).rows_added == {(2025, 2): 1}
    assert get_tables_read() == ["loaded_archives"]
    assert run("2025-02-13", *mismatched_archives).rows_added == {}


def test_interrupted_run_causes_no_data_loss_or_duplicates(warehouse, run):
    archives = [archive(month, f"2025-0{month}", month) for month in (1, 2, 3)]
    run("2025-01-31", *archives)
    with stop_while_writing(BRONZE_FLIGHTS):
        run("2025-03-31", *archives)
    assert values(warehouse.read(BRONZE_FLIGHTS), "month") == [1]
    run("2025-03-31", *archives)
    assert values(warehouse.read(BRONZE_FLIGHTS), "month") == [1, 2, 2, 3, 3, 3]


@pytest.mark.parametrize("taken", [[1, 2], [-(2**63), -5], [-(2**63), 1, 2, 2**63 - 1]])
def test_new_flight_ids_do_not_collide_with_registered_flights(
    warehouse, run, tmp_path, taken
):
    folder = write_input_files(
        tmp_path / "inputs",
        flights_raw=[flight(flight_id, "2025-01-03") for flight_id in taken],
    )
    ingest.register_existing_flights(warehouse, f"{folder}/{BRONZE_FLIGHTS}.parquet")
    run("2025-02-28", archive(2, "2025-02", 2))
    run("2025-03-31", archive(3, "2025-03", 2))
    flight_ids = values(warehouse.read(BRONZE_FLIGHTS), "flight_id")
    assert len(set(flight_ids)) == len(flight_ids) == len(taken) + 4
