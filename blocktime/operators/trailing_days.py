"""Rolling features over preceding calendar days, excluding the current day to prevent data leakage.

Flights are pre-aggregated to one row per key and day, so window partition size is bounded by the
number of days in the date range, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, unix_date

from blocktime.concurrency import run_concurrently
from blocktime.operators.features import with_dep_hour
from blocktime.operators.joins import LookupTable

CONGESTION_DAYS = 30
HISTORY_DAYS = 90


def with_origin_hour_history(
    flights: DataFrame, days: int = CONGESTION_DAYS
) -> DataFrame:
    """Return each flight with the departure count and mean delay for its origin and hour over the prior ``days``."""
    with_hour = with_dep_hour(flights)
    keys = ("origin", "dep_hour")
    history = _aggregate_trailing_days(
        with_hour, keys, "dep_delay", days, f"avg_dep_delay_{days}_days"
    )
    return LookupTable.of(history, (*keys, "fl_date")).attach(
        with_hour.select("flight_id", "fl_date", *keys)
    )


def with_carrier_and_route_history(
    flights: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return each flight with the mean arrival delays of its carrier and directed route over the prior ``days``."""

    def build_history_lookup(prefix: str, *keys: str) -> LookupTable:
        avg_delays = _aggregate_trailing_days(
            flights, keys, "arr_delay", days, f"{prefix}_avg_delay_{days}_days"
        )
        return LookupTable.of(avg_delays.drop("prior_flights"), (*keys, "fl_date"))

    carriers, routes = run_concurrently(
        flights.sparkSession,
        lambda: build_history_lookup("carrier", "carrier_code"),
        lambda: build_history_lookup("route", "origin", "dest"),
    )
    return routes.attach(
        carriers.attach(
            flights.select("flight_id", "fl_date", "carrier_code", "origin", "dest")
        )
    )


def _aggregate_trailing_days(
    flights: DataFrame, keys: Sequence[str], delay_col: str, days: int, output_col: str
) -> DataFrame:
    """Compute ``prior_flights`` and the mean of ``delay_col`` over the prior ``days``, per key and flight date."""
    daily_totals = flights.groupBy(*keys, "fl_date").agg(
        count("*").alias("flights"),
        F.sum(delay_col).alias("minutes"),
        count(delay_col).alias("measured"),
    )
    window = (
        Window.partitionBy(*keys).orderBy(unix_date("fl_date")).rangeBetween(-days, -1)
    )
    return daily_totals.select(
        *keys,
        "fl_date",
        coalesce(F.sum("flights").over(window), lit(0)).alias("prior_flights"),
        try_divide(F.sum("minutes").over(window), F.sum("measured").over(window)).alias(
            output_col
        ),
    )
