"""Tests for the fact table, the marts and the reports built on them."""

from __future__ import annotations

import pytest

from blocktime.operators import facts, marts, reports
from blocktime.operators.dimensions import CARRIERS
from blocktime.plans.models import StoredModels
from blocktime.queries import reports as report_queries
from blocktime.queries.reports import SUMMER_MONTHS, DEFAULT_CARRIER_NAMES
from tests.compare import assert_same_rows, run_reference_sql, values
from tests.made_up import carrier, flight, models


def test_flight_to_unknown_airport_is_in_fact_but_not_route_mart(spark):
    flight_models = models(spark, [flight(1), flight(2, dest="ZZZ")])
    fact_df = flight_models.fact(["flight_id", "dest_airport_sk"])
    assert [
        key is None for key in values(fact_df, "dest_airport_sk", by="flight_id")
    ] == [False, True]
    assert values(flight_models.route_delays(), "dest", "total_flights") == [("QXS", 1)]


@pytest.mark.parametrize(
    ("backdate", "before_history"), [(False, None), (True, "First")]
)
def test_point_in_time_keys_use_version_valid_at_start_of_flight_date(
    spark, backdate, before_history
):
    name_history = {
        "2025-02-01": "First",
        "2025-03-01": "Second",
        "2025-04-01 09:00:00": "Third",
    }
    flight_dates = [
        "2025-01-31",
        "2025-02-28",
        "2025-03-01",
        "2025-04-01",
        "2025-04-02",
    ]
    flight_models = models(
        spark,
        [flight(i, day) for i, day in enumerate(flight_dates)],
        carriers=[
            carrier(1, "Q1", extracted_at, name=name)
            for extracted_at, name in name_history.items()
        ],
    )
    fact_df = facts.fact_as_of(
        flight_models.enriched(), flight_models.published, backdate
    )
    joined_df = fact_df.join(flight_models.published(CARRIERS), "carrier_sk", "left")
    assert values(joined_df, "carrier_name", by="flight_id") == [
        before_history,
        "First",
        "Second",
        "Second",
        "Third",
    ]


def test_carrier_mart_excludes_null_delays_from_averages_but_not_rates(spark):
    flights = [flight(i, arrdelay=delay) for i, delay in enumerate([-5, 15, 20, None])]
    mart_df = models(spark, flights).carrier_mart()
    assert values(mart_df, "total_flights", "avg_arr_delay", "pct_delayed") == [
        (4, 10.0, 0.5)
    ]


def test_trend_sums_carrier_averages_and_kpi_averages_over_flights(spark):
    other_carrier_flights = [
        flight(flight_id, arrdelay=30, reporting_airline="X2")
        for flight_id in (2, 3, 4)
    ]
    flight_models = models(spark, [flight(1, arrdelay=10), *other_carrier_flights])
    assert values(
        marts.compute_monthly_delay_trend(flight_models.carrier_mart()),
        "sum_avg_arr_delay",
    ) == [40]
    assert values(reports.compute_kpis(flight_models.star()), "avg_arr_delay") == [25]


def test_dashboard_filters_apply_only_to_their_target_visuals(
    spark, built_warehouse, odd_folder
):
    both_filters_df = report_queries.dashboard_page(
        spark, built_warehouse.root, SUMMER_MONTHS, DEFAULT_CARRIER_NAMES
    )
    carrier_filter_df = report_queries.dashboard_page(
        spark, built_warehouse.root, (), DEFAULT_CARRIER_NAMES
    )
    unfiltered_df = report_queries.dashboard_page(spark, built_warehouse.root, (), ())

    assert_same_rows(
        carrier_filter_df.where("visual = 'trend'"),
        both_filters_df.where("visual = 'trend'"),
    )
    assert_same_rows(
        unfiltered_df.where("visual = 'route'"),
        both_filters_df.where("visual = 'route'"),
    )
    expected_kpis = run_reference_sql("kpi_summary", odd_folder)
    assert_same_rows(
        unfiltered_df.where("visual = 'kpi'").select(expected_kpis.column_names),
        expected_kpis,
    )


def test_kpis_return_one_row_when_filter_matches_nothing(built_warehouse):
    empty_star = StoredModels(built_warehouse).star().selected(carrier_names=["Nobody"])
    assert reports.compute_kpis(empty_star).collect() == [(0, None, None)]


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (report_queries.carrier_delay_ranking, "pct_delayed", True),
        (report_queries.monthly_delay_trend, "sum_avg_arr_delay", True),
        (report_queries.route_summary, "total_flights", False),
        (report_queries.severe_delays_from, "fl_date", False),
        (report_queries.airport_history, "valid_from", False),
    ],
)
def test_reports_are_sorted(spark, odd_folder, query, column, descending):
    column_values = [row[column] for row in query(spark, odd_folder).collect()]
    assert len(set(column_values)) > 1
    assert column_values == sorted(column_values, reverse=descending)
