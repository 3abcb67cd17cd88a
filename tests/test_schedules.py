"""Tests for block times, connections, rebooking and disruption episodes against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from blocktime.operators import episodes, schedules
from tests.compare import get_physical_plan, values
from tests.made_up import completed, flight, models


def test_reliable_block_time_is_discrete_percentile_of_elapsed_times(spark):
    elapsed_minutes = [50, 55, 55, 70, 90, None]
    flights_df = completed(
        spark, [flight(0, actualelapsedtime=minutes) for minutes in elapsed_minutes]
    )
    columns = (
        "flights",
        "median_minutes",
        "reliable_minutes",
        "pct_within_schedule",
        "padding_minutes",
    )
    assert values(schedules.compute_block_times(flights_df, percent=80), *columns) == [
        (5, 55, 70, 0.6, 5)
    ]
    assert values(
        schedules.compute_block_times(flights_df, percent=81), "reliable_minutes"
    ) == [90]


def test_rebooking_uses_next_completed_flight_of_same_carrier(spark):
    flights = [
        flight(1, cancelled=1),
        flight(2),
        flight(3, crsdeptime=900, cancelled=1),
        flight(4, crsdeptime=1000, diverted=1),
        flight(5, crsdeptime=1100, reporting_airline="X2"),
        flight(6, "2025-03-04", crsdeptime=700),
        flight(7, "2025-03-05", cancelled=1),
        flight(8, crsdeptime=None, cancelled=1),
    ]
    waits_df = schedules.rebooking_waits(models(spark, flights).staged())
    assert values(waits_df, "flight_id", "next_flight_id", "wait_minutes") == [
        (1, 6, 23 * 60),
        (3, 6, 22 * 60),
        (7, None, None),
        (8, None, None),
    ]


def get_missed_connections_at_qxs(spark, inbound_flight, day, *departure_times):
    outbound_flights = [
        flight(0, day, origin="QXS", dest="QXA", crsdeptime=time)
        for time in departure_times
    ]
    return schedules.compute_missed_connections(
        completed(spark, [inbound_flight, *outbound_flights])
    ).where("airport_code = 'QXS'")


@pytest.mark.parametrize(
    ("delay", "missed"),
    [(-20, 0), (0, 0), (0.5, 1), (30, 1), (31, 3), (151, 4), (1e300, 4)],
)
def test_connection_is_missed_when_delay_cuts_layover_below_minimum(
    spark, delay, missed
):
    connections_df = get_missed_connections_at_qxs(
        spark, flight(0, arrdelay=delay), "2025-03-03", 929, 930, 1000, 1000, 1200, 1201
    )
    assert values(connections_df, "arrivals", "avg_connections", "pct_missed") == [
        (1, 4, missed / 4)
    ]


def test_overnight_flight_matches_next_day_connections_without_join(spark):
    overnight_flight = flight(
        0, "2025-03-31", crsdeptime=2200, crselapsedtime=100, crsarrtime=240
    )
    connections_df = get_missed_connections_at_qxs(
        spark, overnight_flight, "2025-04-01", 100, 400
    )
    assert values(connections_df, "fl_month", "avg_connections") == [
        (date(2025, 3, 1), 1)
    ]
    assert "Join" not in get_physical_plan(connections_df)


def test_episode_spans_consecutive_disrupted_days_and_ends_at_normal_day(spark):
    disruptions = {
        10: {"cancelled": 1},
        11: {"arrdelay": 50, "weatherdelay": 50},
        13: {"diverted": 1},
    }
    flights = [
        flight(0, f"2025-03-{day:02}", **disruptions.get(day, {}))
        for day in range(1, 32)
        for _ in range(4)
    ]
    episodes_df = episodes.find_disruption_episodes(
        models(spark, [*flights, flight(0, "2025-03-12", arrdelay=20)]).staged()
    )
    assert values(
        episodes_df,
        "first_date",
        "last_date",
        "troubled_flights",
        "cancelled_flights",
        "leading_cause",
    ) == [
        (date(2025, 3, 10), date(2025, 3, 11), 8, 4, "weather"),
        (date(2025, 3, 13), date(2025, 3, 13), 4, 0, None),
    ]
