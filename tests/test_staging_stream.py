"""Tests that the staging stream writes without sorting, so task memory does not grow with input size."""

from __future__ import annotations

from unittest import mock

from blocktime.queries import streams
from blocktime.storage.table import Table
from tests.compare import values
from tests.made_up import write_input_files, flight


def test_multi_month_batch_is_written_without_sort(spark, warehouse, tmp_path):
    original_append = Table.append
    append_sort_flags = []

    def write_requires_sort(df):
        statement = (
            "EXPLAIN INSERT INTO by_month SELECT flight_id, flight_month FROM {rows}"
        )
        return "Sort [" in df.sparkSession.sql(statement, rows=df).first()[0]

    def explain_and_append(table, rows, batch):
        if table.partition_by:
            append_sort_flags.append(write_requires_sort(rows))
        return original_append(table, rows, batch)

    flight_months = [(i, 1 + i % 3) for i in range(9)]
    input_folder = write_input_files(
        tmp_path,
        flights_raw=[flight(i, f"2025-0{month}-03") for i, month in flight_months],
    )
    spark.sql(
        "CREATE TABLE by_month (flight_id bigint, flight_month int) USING parquet PARTITIONED BY (flight_month)"
    )
    try:
        with mock.patch.object(Table, "append", explain_and_append):
            streams.stream_stage_and_monitor(spark, input_folder, warehouse.root)
        stored_df = warehouse.read("completed_flights")
        assert append_sort_flags == [False]
        assert write_requires_sort(stored_df)
        assert values(stored_df, "flight_id", "flight_month") == flight_months
    finally:
        spark.sql("DROP TABLE by_month")
