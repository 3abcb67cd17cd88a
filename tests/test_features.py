"""Tests for the feature table, using flights whose features can be computed by hand."""

from __future__ import annotations

from blocktime.operators import features, trailing_days
from blocktime.operators.features import (
    CARRIER_HISTORY,
    CONGESTION,
    LABEL,
    PREVIOUS_LEG,
)
from tests import odd_inputs
from tests.compare import assert_same_rows, values
from tests.made_up import completed, flight


def compute_lookback_values(spark, feature, flights):
    return values(
        features.with_lookback_feature(completed(spark, flights), feature),
        feature.name,
        by="flight_id",
    )


def test_previous_leg_skips_cancelled_flight(spark):
    legs = [
        flight(1, arrdelay=20),
        flight(2, deptime=1200, arrdelay=99, cancelled=1),
        flight(3, deptime=1800),
    ]
    assert compute_lookback_values(spark, PREVIOUS_LEG, legs) == [None, 20]


def test_departure_delayed_past_midnight_sorts_first_on_flight_date(spark):
    legs = [
        flight(1, deptime=1800, arrdelay=1),
        flight(2, crsdeptime=2330, deptime=15, arrdelay=45),
    ]
    assert compute_lookback_values(spark, PREVIOUS_LEG, legs) == [45, None]


def test_null_tail_numbers_share_one_window_partition(spark):
    legs = [flight(1, tail_number=None, arrdelay=7), flight(2, tail_number=None)]
    assert compute_lookback_values(spark, PREVIOUS_LEG, legs) == [None, 7]


def test_congestion_averages_preceding_30_flights(spark):
    means = compute_lookback_values(
        spark, CONGESTION, [flight(i, depdelay=i) for i in range(1, 33)]
    )
    assert (means[0], means[1], means[-1]) == (None, 1.0, 16.5)


def test_null_delay_counts_toward_window_frame_size(spark):
    flights = [flight(i, depdelay=None if i else 8) for i in range(32)]
    assert compute_lookback_values(spark, CONGESTION, flights)[-2:] == [8.0, None]


def test_outlier_outside_window_frame_does_not_affect_mean(spark):
    flights = [flight(i, depdelay=0.25 if i else 1e300) for i in range(33)]
    assert compute_lookback_values(spark, CONGESTION, flights)[-1] == 0.25


def test_row_frames_include_older_and_same_day_flights_unlike_day_frames(spark):
    flights = [
        flight(1, "2025-01-01", arrdelay=10),
        flight(2, "2025-01-01", arrdelay=20),
        flight(3, "2025-06-01"),
    ]
    trailing_days_df = trailing_days.with_carrier_and_route_history(
        completed(spark, flights)
    )
    assert compute_lookback_values(spark, CARRIER_HISTORY, flights) == [None, 10, 15]
    assert values(trailing_days_df, "carrier_avg_delay_90_days") == [None, None, None]


def test_day_frame_lower_bound_is_inclusive(spark):
    flights = [
        flight(1, "2025-01-01", depdelay=10),
        flight(2, "2025-01-31", depdelay=None),
        flight(3, "2025-02-01"),
    ]
    history_df = trailing_days.with_origin_hour_history(completed(spark, flights))
    assert values(
        history_df, "prior_flights", "avg_dep_delay_30_days", by="flight_id"
    ) == [(0, None), (1, 10), (1, None)]


def test_flags_and_label_are_false_on_null(spark):
    flights = [
        flight(1, "2025-10-31", arrdelay=14),
        flight(2, "2025-11-01", arrdelay=15),
        flight(3, "2025-11-01", arrdelay=None, month=None, dayofweek=None),
    ]
    flags = values(
        features.with_flags(completed(spark, flights)),
        *features.CALENDAR_FLAGS,
        LABEL,
        by="flight_id",
    )
    assert flags == [(False, False, False), (True, True, True), (False, False, False)]


def test_features_are_independent_of_input_order_and_partitioning(spark):
    flights = odd_inputs.flights()
    repartitioned_df = completed(spark, reversed(flights)).repartition(5)
    assert_same_rows(
        features.enrich(repartitioned_df), features.enrich(completed(spark, flights))
    )
