"""Measure temporal leakage: how often lookback features use outcomes unavailable at scheduled departure.

Feature windows are ordered by date and local time. An earlier flight in that order may not have arrived
or even departed yet, which makes a model perform better in backtests than it can in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from blocktime.functions.clock import minutes_between
from blocktime.functions.frames import union_all
from blocktime.functions.windows import with_trailing_max
from blocktime.operators.aircraft import with_utc_timestamps
from blocktime.operators.features import (
    LOOKBACK_FEATURES,
    LookbackFeature,
    with_dep_hour,
)
from blocktime.operators.slices import SlicePlan, plan_slices
from blocktime.operators.star import StarSchema

# Maps each delay column to the timestamp at which its value becomes available.
_AVAILABLE_AT_COLUMNS = {"dep_delay": "departed_at", "arr_delay": "arrived_at"}


def feature_leakage(star: StarSchema) -> DataFrame:
    """Return the evaluated flight count, leaking flight count and mean lookahead in minutes per lookback feature.

    A flight is evaluated if it and at least one delay in its window frame have UTC timestamps.
    ``star`` must contain staged flights.
    """
    utc_flights = with_dep_hour(with_utc_timestamps(star))
    plans = plan_slices(
        with_dep_hour(star.flights),
        *(feature.ordering for feature in LOOKBACK_FEATURES),
    )
    return union_all(
        _measure_feature_leakage(utc_flights, feature, slice_plan)
        for feature, slice_plan in zip(LOOKBACK_FEATURES, plans, strict=True)
    )


def _measure_feature_leakage(
    utc_flights: DataFrame, feature: LookbackFeature, slice_plan: SlicePlan
) -> DataFrame:
    ordering = feature.ordering
    known_at = when(
        col(feature.value).isNotNull(), col(_AVAILABLE_AT_COLUMNS[feature.value])
    )
    flights = utc_flights.select(
        *ordering.keys, *ordering.order, "due_at", known_at.alias("known_at")
    )
    windowed_df = with_trailing_max(
        slice_plan.spread(flights),
        "all_known_at",
        "known_at",
        slice_plan.window,
        ordering.reach,
    )
    lookahead_minutes = minutes_between("due_at", "all_known_at")
    return slice_plan.gather(windowed_df).agg(
        lit(feature.name).alias("feature"),
        count(lookahead_minutes).alias("flights"),
        count_if(lookahead_minutes > 0).alias("leaking_flights"),
        avg(when(lookahead_minutes > 0, lookahead_minutes)).alias("avg_minutes_ahead"),
    )
