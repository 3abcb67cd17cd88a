"""Tests for plausibility audits of the published flight records."""

from __future__ import annotations

from datetime import date

from blocktime.operators import corrections, plausibility
from tests.compare import values
from tests.made_up import completed, flight, models, parse_utc


def test_consistency_check_accepts_overnight_delay_and_flags_unexplained_delay(spark):
    overnight = {
        "crsdeptime": 2330,
        "deptime": 15,
        "depdelay": 45,
        "crsarrtime": 30,
        "arrtime": 115,
        "arrdelay": 45,
    }
    flights = [
        flight(1, **overnight, weatherdelay=45),
        flight(2, **overnight),
        flight(3, dayofweek=None, month=4),
    ]
    results_df = plausibility.check_record_consistency(completed(spark, flights))
    assert values(
        results_df.where("failures > 0"),
        "rule",
        "checked_flights",
        "failures",
        "example_flight_id",
    ) == [
        ("causes_add_up_to_delay", 2, 1, 2),
        ("month_of_date", 3, 1, 3),
    ]


def test_low_volume_days_use_weekday_baseline_and_include_missing_dates(spark):
    daily_counts = {"2025-03-03": 4, "2025-03-04": 1, "2025-03-11": 1, "2025-03-17": 1}
    staged_df = models(
        spark,
        [flight(0, day) for day, count in daily_counts.items() for _ in range(count)],
    ).staged()
    assert values(
        plausibility.find_low_volume_days(staged_df),
        "fl_date",
        "flights",
        "usual_flights",
    ) == [
        (date(2025, 3, 10), 0, 4),
        (date(2025, 3, 17), 1, 4),
    ]


def test_corrections_include_changes_to_null_and_ignore_duplicates(spark):
    corrected = [flight(1), flight(2, arrdelay=5), flight(3, tail_number=None)]
    unchanged = [flight(4, dest=None), flight(5, dest=None), flight(6, "2025-04-04")]
    corrections_df = corrections.corrected_columns(
        models(spark, corrected + unchanged).staged()
    )
    assert values(corrections_df, *corrections_df.columns) == [
        ("arr_delay", 2, 1),
        ("tail_number", 2, 1),
    ]


def test_late_arriving_records_restate_monthly_metrics(spark):
    late_records = [
        flight(flight_id, arrdelay=40, loaded_at=parse_utc("2025-07-01"))
        for flight_id in (2, 3, 4)
    ]
    restatements_df = corrections.compute_monthly_restatements(
        models(spark, [flight(1), *late_records]).completed("loaded_at")
    )
    assert values(restatements_df, "total_flights", "avg_arr_delay", "pct_loaded") == [
        (1, 0, 0.25),
        (4, 30, 1),
    ]
