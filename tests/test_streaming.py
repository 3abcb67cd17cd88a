"""Streaming results match batch results regardless of input order, micro-batch boundaries or restarts."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from blocktime.operators.dimensions import CARRIERS
from blocktime.plans import ingest
from blocktime.queries import catalog, landing, streams
from blocktime.sources.inputs import InputReader
from blocktime.streaming import totals
from tests import brute_force, odd_inputs
from tests.compare import read_input_rows, values
from tests.conditions import create_isolated_session, stop_while_writing
from tests.made_up import (
    archive,
    write_input_files,
    flight,
    make_input_df,
    models,
    parse_utc,
)

QUERIES = catalog()

# Maps each streaming query over flight records to one of its output tables.
OUTPUT_TABLE_BY_QUERY = {
    "stream_aircraft_state": "aircraft_state",
    "stream_carrier_monthly": "carrier_months",
    "stream_carrier_trailing_days": "carrier_trailing_days",
    "stream_origin_hour_density": "origin_hours",
    "stream_severe_delay_feed": "severe_delay_feed",
    "stream_stage_and_monitor": "disrupted_flights",
}


def run_with_restart(query, warehouse, input_path, source_table, output_table):
    """Stream a table's edge-case rows in two halves, failing once while writing the second and then restarting."""
    tables = odd_inputs.make_input_tables()
    rows = tables.pop(source_table)
    input_dir = write_input_files(input_path, **tables, **{source_table: rows[1::2]})
    query(warehouse.spark, input_dir, warehouse.root)
    write_input_files(input_path, **{source_table: rows[0::2]})
    with stop_while_writing(output_table, StreamingQueryException):
        query(warehouse.spark, input_dir, warehouse.root)
    query(warehouse.spark, input_dir, warehouse.root)
    return query(warehouse.spark, input_dir, warehouse.root)


def reference_ingested_months(archive_rows):
    archive_ids_by_month = defaultdict(list)
    for record in brute_force.parse_archive_records(archive_rows):
        archive_ids_by_month[record["year"], record["month"]].append(
            record["archive_id"]
        )
    return {
        (*month, len(archive_ids), len(set(archive_ids)))
        for month, archive_ids in archive_ids_by_month.items()
    }


def test_archive_stream_resumes_without_data_loss_or_duplicates(warehouse, tmp_path):
    query = streams.stream_ingest_archives
    months_df = run_with_restart(
        query, warehouse, tmp_path / "inputs", "flight_archives", "flights_raw"
    )
    assert set(months_df.collect()) == reference_ingested_months(odd_inputs.archives())
    assert values(warehouse.read("rejected_archives"), "archive_id") == [4, 5, 6, 7]
    flight_ids = values(warehouse.read("flights_raw"), "flight_id")
    assert len(set(flight_ids)) == len(flight_ids)


def test_archive_stream_does_not_duplicate_archives_from_monthly_load(
    spark, warehouse, odd_folder
):
    assert not landing.ingest_missing_months(
        spark, odd_folder, warehouse.root
    ).isEmpty()
    months_df = streams.stream_ingest_archives(spark, odd_folder, warehouse.root)
    assert set(months_df.collect()) == reference_ingested_months(odd_inputs.archives())


@pytest.mark.parametrize("adopted", [0, 5])
def test_stream_from_bronze_table_reads_only_committed_loads(
    spark, warehouse, tmp_path, adopted
):
    def load_archive(archive_id, month, flight_count):
        archives_df = make_input_df(
            spark, "flight_archives", [archive(archive_id, month, flight_count)]
        )
        ingest.append_archives(warehouse, archives_df, parse_utc("2025-06-01"))

    def stream_monthly_counts():
        mart_df = streams.stream_carrier_monthly(spark, warehouse.root, warehouse.root)
        return values(mart_df, "flight_month", "total_flights")

    warehouse.store(CARRIERS.gold_table, models(spark, []).published(CARRIERS))
    if adopted:
        input_dir = write_input_files(
            tmp_path / "inputs", flights_raw=[flight(i) for i in range(adopted)]
        )
        ingest.register_existing_flights(warehouse, f"{input_dir}/flights_raw.parquet")
        assert stream_monthly_counts() == [(3, adopted)]
    load_archive(1, "2025-03", 2)
    with stop_while_writing("flights_raw"):
        load_archive(2, "2025-04", 3)
    assert stream_monthly_counts() == [(3, adopted + 2)]
    load_archive(2, "2025-04", 3)
    assert stream_monthly_counts() == [(3, adopted + 2), (4, 3)]
    with pytest.raises(ValueError, match="after each"):
        streams.stream_carrier_monthly(
            spark, warehouse.root, warehouse.root, every="1 minute"
        )


def test_every_landed_archive_is_streamed_into_bronze(spark, folder):
    months_df = streams.stream_ingest_archives(spark, folder)
    assert set(months_df.collect()) == reference_ingested_months(
        read_input_rows(folder, "flight_archives")
    )


def test_late_arriving_record_does_not_overwrite_latest_aircraft_leg(
    spark, warehouse, tmp_path
):
    for i, day in enumerate(["2025-03-09", "2025-03-01", "2025-03-05"]):
        input_dir = write_input_files(
            tmp_path / "inputs", flights_raw=[flight(i, day, arrdelay=10 * i)]
        )
    totals.aircraft_state(
        warehouse,
        InputReader(spark, input_dir).stream("flights_raw", files_per_batch=1),
    ).run()
    assert warehouse.table("aircraft_state").version() == 3
    assert values(
        totals.last_legs(warehouse), "legs", "last_flight_id", "prev_flight_arr_delay"
    ) == [(3, 0, 20)]


def test_running_stream_processes_newly_arrived_files(spark, warehouse, tmp_path):
    folder = write_input_files(tmp_path / "inputs", flights_raw=[flight(1)])
    query = totals.origin_hour_density(
        warehouse, InputReader(spark, folder).stream("flights_raw")
    ).start("0.2 seconds")
    try:
        query.processAllAvailable()
        new_file = Path(
            write_input_files(tmp_path / "later", flights_raw=[flight(2)]),
            "flights_raw.parquet",
            "0.parquet",
        )
        Path(folder, "flights_raw.parquet", "later.parquet").hardlink_to(new_file)
        # A file listing already in progress can miss the new file, so wait for the next trigger too.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(totals.origin_hours(warehouse), "flight_count") == [2]


def test_carrier_stream_limits_state_partitions_without_changing_session_config(
    spark, odd_folder, tmp_path
):
    isolated_spark = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": 500}
    )
    streams.stream_carrier_monthly(isolated_spark, odd_folder, str(tmp_path))
    assert len(list(tmp_path.glob("streams/carrier_monthly/state/0/[0-9]*"))) == 4
    assert isolated_spark.conf.get("spark.sql.shuffle.partitions") == "500"
