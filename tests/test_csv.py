"""Tests for flight CSV parsing. All lines are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import random

import pytest

from blocktime.queries import landing
from blocktime.schemas import FLIGHT_SCHEMA
from blocktime.sources import flight_files
from blocktime.sources.flight_files import FlightFiles
from tests import brute_force, odd_inputs
from tests.compare import assert_same_rows, values
from tests.made_up import (
    make_arrow_table,
    format_csv_line,
    write_input_files,
    make_line_records,
    flight,
    make_flight_csv,
    make_input_df,
)


def make_flight_files(spark, *lines):
    return FlightFiles(
        make_input_df(spark, "flight_csv_lines", make_line_records(1, lines))
    )


def assert_matches_reference_parser(spark, lines):
    expected = make_arrow_table(FLIGHT_SCHEMA, brute_force.parse_file_records(*lines))
    assert_same_rows(
        make_flight_files(spark, *lines).records().drop("file_id"), expected
    )


def test_random_lines_with_varying_field_counts_match_csv_module(spark):
    rng = random.Random(3)

    def make_random_field():
        text = "".join(rng.choices('",, \\\t\x00\ufeffaé7', k=rng.randrange(5)))
        return rng.choice([text, text, None, rng.randrange(-99, 99)])

    lines = [
        format_csv_line(
            make_random_field() for _ in range(rng.choice([1, 3, 4, 4, 4, 6]))
        )
        for _ in range(2_000)
    ]
    assert_matches_reference_parser(spark, ["Origin,Year,Dest,Tail_Number", *lines])


def test_mid_field_quote_is_literal_and_unclosed_quote_ends_at_line_end(spark):
    assert_matches_reference_parser(
        spark, ["origin,dest", 'gate 5" wide,QXS', 'QXH,"cut, off', "QXH,QXS"]
    )


def test_parsing_ignores_column_order_case_and_extra_columns(spark):
    flights = odd_inputs.flights(30)
    wide_header = [
        *(f"Remark {i}" for i in range(1_200)),
        *(name.upper() for name in reversed(FLIGHT_SCHEMA)),
    ]
    expected_df = make_flight_files(spark, *make_flight_csv(flights)).records()
    assert_same_rows(
        make_flight_files(spark, *make_flight_csv(flights, wide_header)).records(),
        expected_df,
    )


def test_long_field_is_not_truncated(spark):
    text = 'long, "quoted" ' * 100_000
    records_df = make_flight_files(
        spark,
        format_csv_line(["origin", text]),
        format_csv_line([text, 1]),
        format_csv_line([text]),
    ).records()
    assert values(records_df, "origin") == [text, text]


@pytest.mark.parametrize(
    ("usual", "one_other", "inferred"),
    [
        ("0005", "-2147483648", "int"),
        ("5", "2147483648", "bigint"),
        ("5", "9223372036854775808", "double"),
        ("2025-01-31", "2024-02-29", "date"),
        ("2025-01-31", "2025-02-29", "string"),
        ("2025-01-31", "5", "string"),
        ("1.5e3", "NaN", "string"),
        ("1.5e3", ".5", "string"),
    ],
)
def test_single_value_determines_inferred_type(spark, usual, one_other, inferred):
    types_df = make_flight_files(
        spark, "value", *[usual] * 50, '""', one_other
    ).inferred_types()
    assert values(types_df, "inferred_type", "value_count") == [(inferred, 51)]


def test_declared_numeric_column_accepts_leading_or_trailing_decimal_point(spark):
    files = make_flight_files(spark, "DepDelay", ".5", "-5.", ".")
    assert values(files.records(), "depdelay") == [None, -5, 0.5]
    assert values(files.faulty_lines(), "line_text") == ["."]


def test_malformed_lines_are_stored_with_location_and_reason(
    spark, warehouse, tmp_path
):
    lines = [
        "Year,DepDelay,Remark",
        "2025,1.5,n/a",
        "x,y",
        "",
        "2025.0,n/a,",
        "2025,1,a,b,",
    ]
    folder = write_input_files(tmp_path, flight_csv_lines=make_line_records(7, lines))
    assert landing.validate_csv_files(spark, folder, warehouse.root).collect() == [
        (7, 27, 4, 2, 1, 1)
    ]
    assert values(
        warehouse.read("faulty_lines"), "file_id", "line_no", "reason", "detail"
    ) == [
        (7, 3, "wrong_width", "-1 fields"),
        (7, 5, "bad_value", "year, depdelay"),
        (7, 6, "wrong_width", "+2 fields"),
    ]


def test_overlapping_globs_read_each_file_once_with_its_own_header(spark, tmp_path):
    january = flight(1, "2025-01-03")
    october = flight(2, "2025-10-03", origin="QXA")
    (tmp_path / "ontime_2025_1.csv").write_text("\n".join(make_flight_csv([january])))
    (tmp_path / "ontime_2025_10.csv").write_text(
        "\r\n".join(make_flight_csv([october], ["ORIGIN", "Gate", "Month"]))
    )
    (tmp_path / "ontime_2025_1.txt").write_text("month\n7")
    overlapping_globs = [f"{tmp_path}/*2025_1*", f"{tmp_path}/*2025_10*"]
    assert values(
        flight_files.read_paths(spark, overlapping_globs), "month", "origin"
    ) == [(1, "QXH"), (10, "QXA")]
