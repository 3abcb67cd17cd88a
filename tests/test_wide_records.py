"""Tests for ingesting source columns beyond the standard flight schema."""

from __future__ import annotations

import re
from collections import defaultdict
from statistics import fmean

import pytest

from blocktime.functions.names import add_extra_columns
from blocktime.plans import ingest
from blocktime.queries import landing
from blocktime.schemas import FLIGHT_SCHEMA
from blocktime.sources import archives, flight_files, headers
from tests import brute_force
from tests.compare import assert_same_rows, read_input_rows, values
from tests.made_up import (
    archive,
    make_arrow_table,
    write_input_files,
    make_input_df,
    parse_utc,
    make_zip_with_bad_checksum,
    zipped,
)

GATE_HOLD_SCHEMA = {"Gate Hold (min)": "double"}


def held(month, gate_hold_minutes):
    return f'Year,Month,"Gate Hold (min)"\n2025,{month},{gate_hold_minutes}\n'


def test_duplicate_column_name_gets_lowest_unused_suffix():
    names = ["TAXI OUT", "", "taxi_out_2", "TAXI_OUT", "Reporting Airline"]
    assert headers.stored_names(names) == {
        "taxi_out": 0,
        "taxi_out_2": 2,
        "taxi_out_3": 3,
        "reporting_airline": 4,
    }
    assert "reporting_airline" not in headers.by_name(names)


def test_csv_and_archive_scans_read_extra_column_with_sanitized_name(spark, tmp_path):
    schema = add_extra_columns(FLIGHT_SCHEMA, GATE_HOLD_SCHEMA)
    (tmp_path / "a.csv").write_text(held(1, 7))
    archives_df = make_input_df(
        spark, "flight_archives", [archive(1, "2025-01", zipped({"a.csv": held(1, 7)}))]
    )
    for df in (
        flight_files.read_paths(spark, [str(tmp_path)], schema),
        archives.scan_archives(archives_df, schema).records,
    ):
        assert values(df, "month", "gate_hold__min_") == [(1, 7.0)]


def test_bronze_keeps_extra_columns_from_first_load(spark, warehouse):
    def load_month(month, **kwargs):
        archives_df = make_input_df(
            spark,
            "flight_archives",
            [archive(month, f"2025-0{month}", zipped({"a.csv": held(month, 5)}))],
        )
        ingest.ingest_missing_months(
            warehouse, archives_df, parse_utc("2025-04-01"), **kwargs
        )

    load_month(1, more_columns=GATE_HOLD_SCHEMA)
    load_month(2)
    with pytest.raises(ValueError, match="differ in columns"):
        load_month(3, more_columns={"Remark": "string"})
    assert values(warehouse.read("flights_raw"), "month", "gate_hold__min_") == [
        (1, 5),
        (2, 5),
    ]


def test_ingest_all_columns_infers_schema_across_valid_archives_and_is_idempotent(
    spark, warehouse, tmp_path
):
    members = {
        "a.csv": "Year,A.b,Day,N,N,\nx,1,2025-01-31,1, é\n,2,,3000000000\n",
        "b.csv": "Unused\n",
    }
    payloads = [
        zipped(members),
        zipped({"a.csv": "a.B\n2.5"}),
        make_zip_with_bad_checksum("Day,Lost\nnever,1\n"),
    ]
    archive_rows = [
        archive(archive_id, "2025-01", payload)
        for archive_id, payload in enumerate(payloads)
    ]
    input_dir = write_input_files(tmp_path / "inputs", flight_archives=archive_rows)
    landing.ingest_all_columns(spark, input_dir, warehouse.root)
    column_stats = {
        name: tuple(stats)
        for name, *stats in landing.ingest_all_columns(
            spark, input_dir, warehouse.root
        ).collect()
    }
    assert column_stats == {
        name: (dtype, 3, 0, None) for name, dtype in FLIGHT_SCHEMA.items()
    } | {
        "a.b": ("double", 3, 3, 5.5),
        "day": ("date", 3, 1, None),
        "n": ("bigint", 3, 2, 3_000_000_001),
        "n_2": ("string", 3, 1, 2),
        "unused": ("string", 3, 0, None),
    }


def test_wide_table_matches_reference_on_standard_columns(spark, warehouse, folder):
    landing.ingest_all_columns(spark, folder, warehouse.root)
    expected = make_arrow_table(
        FLIGHT_SCHEMA,
        brute_force.parse_archive_records(read_input_rows(folder, "flight_archives")),
    )
    assert_same_rows(spark.table(ingest.ALL_COLUMNS).select(*FLIGHT_SCHEMA), expected)


def test_taxi_times_match_reference_implementation(spark, folder):
    groups = defaultdict(list)
    schema = FLIGHT_SCHEMA | {"taxiout": "double", "taxiin": "double"}
    for archive_row in read_input_rows(folder, "flight_archives"):
        for content in brute_force.read_csv_members(archive_row["payload"]):
            header, *lines = re.split(r"\r?\n", content.decode().removeprefix("\ufeff"))
            for phase in ("out", "in"):
                header = re.sub(
                    rf"\btaxi[ _]?{phase}\b", f"taxi{phase}", header.lower(), count=1
                )
            for row in (
                brute_force.parse_record(brute_force.fields(header), line, schema)
                for line in lines
                if line
            ):
                if (
                    row["flightdate"]
                    and row["reporting_airline"]
                    and row["cancelled"] == row["diverted"] == 0
                ):
                    for phase, airport_col, time_col in (
                        ("out", "origin", "crsdeptime"),
                        ("in", "dest", "crsarrtime"),
                    ):
                        key = (
                            row[airport_col] and row[airport_col].strip(" "),
                            phase,
                            row[time_col] and int(row[time_col] / 100),
                        )
                        groups[key].append(row[f"taxi{phase}"])

    actual_df = landing.airport_taxi_times(spark, folder)
    expected = []
    for key, minutes in groups.items():
        non_null = [value for value in minutes if value is not None]
        stats = (
            len(minutes),
            len(non_null),
            fmean(non_null) if non_null else None,
            max(non_null, default=None),
        )
        expected.append(dict(zip(actual_df.columns, (*key, *stats), strict=True)))
    assert_same_rows(actual_df, make_arrow_table(dict(actual_df.dtypes), expected))
