"""Disruption episodes: consecutive days on which an airport's departures performed far worse than its baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from blocktime.functions.measures import is_delayed
from blocktime.operators.profiles import DELAY_CAUSES
from blocktime.operators.staging import is_disrupted

# Minimum standard deviations above baseline for an anomalous day, which filters out noise at low-volume airports.
_STDDEV_THRESHOLD = 3
_MIN_DISRUPTED_FLIGHTS = 3


def find_disruption_episodes(
    staged_flights: DataFrame, baseline_multiplier: float = 1.5
) -> DataFrame:
    """Return one row per origin and run of consecutive anomalous days, with the leading cause by delay minutes.

    A flight is affected if it was cancelled, diverted or delayed. A day is anomalous if its affected rate is
    at least ``baseline_multiplier`` times that of the airport's other days, and the excess is statistically significant.
    Flights are aggregated by day first, so the windows hold one row per date.
    """
    sum_columns = ("flights", "troubled_flights", "cancelled_flights", *DELAY_CAUSES)
    daily_totals = (
        staged_flights.where("origin <> ''")
        .groupBy("origin", "fl_date")
        .agg(
            count("*").alias("flights"),
            count_if(is_disrupted() | is_delayed()).alias("troubled_flights"),
            count_if("cancelled").alias("cancelled_flights"),
            *(F.sum(f"{cause}_delay").alias(cause) for cause in DELAY_CAUSES),
        )
    )

    airport_window = Window.partitionBy("origin")
    flight_count = col("flights")
    affected_count = col("troubled_flights")
    baseline_rate = col("usual")
    leave_one_out_rate = try_divide(
        F.sum(affected_count).over(airport_window) - affected_count,
        F.sum(flight_count).over(airport_window) - flight_count,
    )
    expected_count = baseline_rate * flight_count
    is_anomalous = (
        (affected_count >= _MIN_DISRUPTED_FLIGHTS)
        & (affected_count >= baseline_multiplier * expected_count)
        & (
            affected_count
            >= expected_count
            + _STDDEV_THRESHOLD * sqrt(expected_count * (1 - baseline_rate))
        )
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    run_id = unix_date("fl_date") - row_number().over(airport_window.orderBy("fl_date"))
    episodes = (
        daily_totals.withColumn("usual", leave_one_out_rate)
        .where(is_anomalous)
        .withColumn("run", run_id)
        .groupBy("origin", "run")
        .agg(
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )
    max_cause_minutes = greatest(*DELAY_CAUSES)
    leading_cause = coalesce(
        *(when(col(cause) == max_cause_minutes, cause) for cause in DELAY_CAUSES)
    )
    return episodes.withColumn(
        "leading_cause", when(max_cause_minutes > 0, leading_cause)
    ).drop("run", *DELAY_CAUSES)
