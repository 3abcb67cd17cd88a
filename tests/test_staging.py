"""Tests for cleaning flight records and lookup rows."""

from __future__ import annotations

import pytest

from blocktime.functions.clock import hhmm_to_hour
from blocktime.functions.frames import create_local_df
from blocktime.functions.names import add_extra_columns
from blocktime.operators import dimensions, staging
from tests.compare import values
from tests.made_up import airport, carrier, flight, make_input_df


def staged(spark, *flights):
    return staging.stage_flights(make_input_df(spark, "flights_raw", flights))


def test_drops_only_records_with_null_date_or_carrier(spark):
    staged_df = staged(
        spark,
        flight(1, flightdate=None),
        flight(2, reporting_airline=None),
        flight(3, reporting_airline="  "),
        flight(4, reporting_airline=" q1\t ", origin=None, nasdelay=7),
    )
    assert values(staged_df, "flight_id", "carrier_code", "nas_delay") == [
        (3, "", 0.0),
        (4, "q1\t", 7.0),
    ]


def test_flight_with_null_and_false_flags_is_neither_completed_nor_disrupted(spark):
    flags = [(0, 0), (1, 0), (0, 2), (None, 1), (None, 0), (1, 1)]
    staged_df = staged(
        spark, *(flight(i, cancelled=c, diverted=d) for i, (c, d) in enumerate(flags))
    )
    assert values(staging.completed(staged_df), "flight_id") == [0]
    assert values(staging.disrupted(staged_df), "flight_id") == [1, 2, 3, 5]


def test_hhmm_to_hour_truncates_minutes(spark):
    times_df = create_local_df(spark, [(5,), (959,), (1759,), (2400,)], "time int")
    assert values(times_df.select(hhmm_to_hour("time").alias("hour")), "hour") == [
        0,
        9,
        17,
        24,
    ]


def test_stage_airports_keeps_valid_airports_from_latest_extract(spark):
    lookup_rows = [
        airport(1, "OLD", "2024-01-01"),
        airport(2, None),
        airport(3, "\\N"),
        airport(4, "STN", type="station"),
        airport(5, "QXH ", name=" Hub ", timezone="\\N"),
    ]
    airports_df = dimensions.stage_airports(
        make_input_df(spark, "airports_lookup", lookup_rows)
    )
    assert values(airports_df, "airport_code", "airport_name", "timezone") == [
        ("QXH ", "Hub", "\\N")
    ]


def test_duplicate_carrier_code_resolves_to_first_active_airline(spark):
    airlines = [("Alpha", "N"), ("Aardvark", "y"), ("Zeta", "Y"), (" Beta", "Y")]
    lookup_rows = [
        carrier(i, "Q1", name=name, active=active)
        for i, (name, active) in enumerate(airlines)
    ]
    assert values(
        dimensions.stage_carriers(make_input_df(spark, "carriers_lookup", lookup_rows)),
        "carrier_name",
    ) == ["Beta"]


def test_add_extra_columns_sanitizes_names_and_rejects_collisions():
    assert list(
        add_extra_columns({"year": "int"}, {"Dep Delay(min)": "int", "a.b": "int"})
    ) == ["year", "dep_delay_min_", "a.b"]
    with pytest.raises(ValueError, match="taxi_out"):
        add_extra_columns({}, {"TAXI OUT": "int", "taxi_out": "int"})
