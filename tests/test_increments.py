"""Tests for incrementally merging batches into warehouse tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from blocktime.operators import features
from blocktime.plans import increments, ingest
from blocktime.queries import catalog
from blocktime.storage.table import BatchId
from tests import odd_inputs
from tests.compare import (
    assert_same_rows,
    count_scanned_rows,
    run_reference_sql,
    values,
)
from tests.conditions import stop_while_writing
from tests.made_up import (
    archive,
    completed,
    write_input_files,
    flight,
    make_input_df,
    models,
    parse_utc,
)

QUERIES = catalog()


def make_batch_id(batch_no):
    return BatchId("loads", batch_no)


def list_partition_files(warehouse, table, partition):
    files = {path for path in warehouse.read(table).inputFiles() if partition in path}
    assert files
    return files


def test_upsert_replaces_entire_row_and_is_atomic_and_idempotent(spark, warehouse):
    def merge(batch_no, *flights):
        increments.merge_flight_records(
            warehouse,
            models(spark, flights).staged("loaded_at"),
            make_batch_id(batch_no),
        )

    def collect_latest_flights():
        return values(
            increments.latest_flights(warehouse),
            "flight_id",
            "arr_delay",
            "record_count",
        )

    merge(1, flight(5, dest=None, arrdelay=30), flight(6, "2025-04-04"))
    april_files = list_partition_files(
        warehouse, "latest_flights", "fl_month=2025-04-01"
    )
    correction = flight(
        1, dest=None, origin=" QXH", arrdelay=None, loaded_at=parse_utc("2025-08-01")
    )
    with stop_while_writing("latest_flights"):
        merge(2, correction)
    assert collect_latest_flights() == [(5, 30, 1), (6, 0, 1)]

    merge(2, correction)
    merge(2, correction)
    assert collect_latest_flights() == [(1, None, 2), (6, 0, 1)]
    assert (
        list_partition_files(warehouse, "latest_flights", "fl_month=2025-04-01")
        == april_files
    )


def test_latest_flights_are_independent_of_batch_boundaries(spark, odd_folder):
    merged_df = QUERIES["upsert_corrected_flights"](
        spark, odd_folder, bounds=[datetime(2025, 7, 1)]
    )
    assert_same_rows(
        merged_df, run_reference_sql("upsert_corrected_flights", odd_folder)
    )


def test_upsert_rejects_source_missing_previously_merged_rows(
    spark, warehouse, tmp_path
):
    query = QUERIES["upsert_corrected_flights"]
    query(
        spark,
        write_input_files(tmp_path / "whole", flights_raw=[flight(1), flight(2)]),
        warehouse.root,
    )
    with pytest.raises(ValueError, match="left the source"):
        query(
            spark,
            write_input_files(tmp_path / "less", flights_raw=[flight(1)]),
            warehouse.root,
        )


@pytest.mark.parametrize("second_as_of", ["2025-06-01", "2025-05-01"])
def test_merges_batch_with_same_or_earlier_timestamp(spark, warehouse, second_as_of):
    for archive_id, (month, as_of) in enumerate(
        [("2025-03", "2025-06-01"), ("2025-04", second_as_of)]
    ):
        archives_df = make_input_df(
            spark, "flight_archives", [archive(archive_id, month, 1)]
        )
        ingest.ingest_missing_months(warehouse, archives_df, parse_utc(as_of))
        merged_df = QUERIES["upsert_corrected_flights"](
            spark, warehouse.root, warehouse.root
        )
    assert values(merged_df, "flight_month", "record_count") == [(3, 1), (4, 1)]


def test_merge_does_not_scan_processed_batches(spark, warehouse):
    def load_archive(archive_id, flight_count, as_of):
        archives_df = make_input_df(
            spark, "flight_archives", [archive(archive_id, "2025-03", flight_count)]
        )
        ingest.append_archives(warehouse, archives_df, parse_utc(as_of))

    load_archive(1, 50, "2025-04-01")
    QUERIES["upsert_corrected_flights"](spark, warehouse.root, warehouse.root)
    load_archive(2, 3, "2025-05-01")
    [(*_, batch_df)] = increments.iter_pending_batches(
        warehouse.table("latest_flights"), warehouse.read("flights_raw"), ()
    )
    assert count_scanned_rows(batch_df) == 3


def test_route_month_merge_is_idempotent_and_skips_unaffected_partitions(
    spark, warehouse
):
    def merge(batch_no, *flights):
        increments.merge_route_months(
            warehouse, completed(spark, flights), make_batch_id(batch_no), batch_no
        )

    merge(1, flight(1, arrdelay=10), flight(2, "2025-04-04"), flight(3, month=None))
    april_files = list_partition_files(warehouse, "route_months", "flight_month=4")
    late_records = [
        flight(4, arrdelay=40),
        flight(5, arrdelay=None),
        flight(6, month=None),
    ]
    with stop_while_writing("route_months"):
        merge(2, *late_records)
    merge(2, *late_records)
    merge(2, *late_records)

    columns = (
        "flight_month",
        "total_flights",
        "avg_arr_delay",
        "first_batch",
        "last_batch",
    )
    actual = values(
        increments.route_months(warehouse, models(spark, []).known), *columns
    )
    assert actual == [(None, 2, 0, 1, 2), (3, 3, 25, 1, 2), (4, 1, 0, 1, 1)]
    assert (
        list_partition_files(warehouse, "route_months", "flight_month=4") == april_files
    )


def test_incremental_features_match_full_rebuild_after_each_batch(spark, warehouse):
    sorted_flights = sorted(
        (row for row in odd_inputs.flights() if row["flightdate"]),
        key=lambda row: row["flightdate"],
    )
    batches = [
        sorted_flights[:700] + sorted_flights[720:900],
        sorted_flights[1000:],
        [],
        sorted_flights[700:720] + sorted_flights[900:1000],
    ]
    loaded_flights = []
    for batch_no, batch in enumerate(batches):
        loaded_flights += batch
        increments.merge_features(
            warehouse, completed(spark, batch), make_batch_id(batch_no)
        )
        actual_df = increments.flight_features(warehouse)
        assert_same_rows(
            actual_df,
            features.enrich(completed(spark, loaded_flights)).select(actual_df.columns),
        )


def test_late_record_updates_later_features_and_skips_earlier_partitions(
    spark, warehouse
):
    def merge(batch_no, *flights):
        increments.merge_features(
            warehouse, completed(spark, flights), make_batch_id(batch_no)
        )

    merge(1, flight(1, "2025-01-05", arrdelay=10), flight(3, "2025-06-05"))
    january_files = list_partition_files(
        warehouse, "flight_features", "fl_month=2025-01-01"
    )
    late_record = flight(2, "2025-04-05", arrdelay=30)
    with stop_while_writing("flight_features"):
        merge(2, late_record)
    merge(2, late_record)
    merge(2, late_record)

    actual = values(
        increments.flight_features(warehouse),
        "flight_id",
        "prev_flight_arr_delay",
        "route_90d_avg_delay",
    )
    assert actual == [(1, None, None), (2, 10, 10), (3, 30, 20)]
    assert (
        list_partition_files(warehouse, "flight_features", "fl_month=2025-01-01")
        == january_files
    )


def test_lookback_rows_are_read_without_full_table_scan(spark, warehouse):
    # Every 1,000th flight has a unique tail number, so it is needed for lookback indefinitely.
    flights_df = completed(spark, [flight(0)]).withColumn(
        "flight_id", expr("explode(sequence(1L, 100000L))")
    )
    flights_df = flights_df.withColumn(
        "tail_number", expr("if(flight_id % 1000 = 0, string(flight_id), tail_number)")
    )
    increments.merge_features(warehouse, flights_df, make_batch_id(1))
    assert (
        count_scanned_rows(
            warehouse.read("flight_features").where("needed_until >= DATE '2025-04-01'")
        )
        <= 25_000
    )


def test_late_record_with_mistyped_year_sorts_first(spark, warehouse):
    increments.merge_features(
        warehouse, completed(spark, [flight(1)]), make_batch_id(1)
    )
    increments.merge_features(
        warehouse,
        completed(spark, [flight(2, "0025-03-03", arrdelay=30)]),
        make_batch_id(2),
    )
    assert values(
        increments.flight_features(warehouse), "flight_id", "prev_flight_arr_delay"
    ) == [(1, 30), (2, None)]
