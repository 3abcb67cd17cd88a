"""Ground congestion metrics based on taxi times, which are in the source data but not staged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from blocktime.functions.clock import hhmm_to_hour

TAXI_COLUMNS = {"taxiout": "double", "taxiin": "double"}


def summarize_taxi_times(completed_flights: DataFrame) -> DataFrame:
    """Compute total and timed flight counts and mean and max taxi minutes per airport, phase and scheduled hour.

    Each flight counts toward the ``out`` phase at its origin and the ``in`` phase at its destination.
    """

    def build_phase(phase: str, airport_col: str, time_col: str) -> Column:
        keys = col(airport_col).alias("airport_code"), lit(phase).alias("phase")
        return struct(
            *keys,
            hhmm_to_hour(time_col).alias("scheduled_hour"),
            col(f"taxi{phase}").alias("minutes"),
        )

    phases = inline(
        array(
            build_phase("out", "origin", "crs_dep_time"),
            build_phase("in", "dest", "crs_arr_time"),
        )
    )
    return (
        completed_flights.select(phases)
        .groupBy("airport_code", "phase", "scheduled_hour")
        .agg(
            count("*").alias("flights"),
            count("minutes").alias("timed_flights"),
            avg("minutes").alias("avg_taxi_minutes"),
            F.max("minutes").alias("max_taxi_minutes"),
        )
    )
