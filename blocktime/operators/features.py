"""Flight features derived from preceding flights with the same aircraft, airport, carrier or route.

Despite the ``30d`` and ``90d`` in their established names, the three rolling averages cover a number of
preceding *flights*. See :mod:`blocktime.operators.trailing_days` for the calendar-day equivalents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, count, lag, lit

from blocktime.functions.clock import hhmm_to_hour
from blocktime.functions.frames import quoted
from blocktime.functions.measures import is_delayed
from blocktime.functions.packing import BitPackingLayout
from blocktime.functions.windows import inexact_summands, trailing_mean
from blocktime.operators.joins import LookupTable
from blocktime.operators.slices import (
    WindowOrdering,
    SlicePlan,
    plan_slices_with_counts,
)

# Many flights share a date and departure time; flight_id breaks ties so both sort orders are deterministic.
ACTUAL_DEPARTURE_ORDER = ("fl_date", "dep_time", "flight_id")
SCHEDULED_DEPARTURE_ORDER = ("fl_date", "crs_dep_time", "flight_id")

# Days of the week are numbered from Monday = 1.
WEEKEND_DAYS = (6, 7)
HOLIDAY_MONTHS = (11, 12)

WINDOW_FEATURES = (
    "prev_flight_arr_delay",
    "origin_hourly_avg_delay_30d",
    "origin_hourly_flight_count",
    "carrier_90d_avg_delay",
    "route_90d_avg_delay",
)
CALENDAR_FLAGS = ("is_weekend", "is_holiday_season")
FEATURES = (*WINDOW_FEATURES, *CALENDAR_FLAGS)
LABEL = "arr_delay_15plus"

# The staged columns that the window features are computed from.
WINDOW_INPUTS = (
    "flight_id",
    "fl_date",
    "carrier_code",
    "tail_number",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "arr_delay",
)

_FLAG_INPUTS = ("day_of_week", "flight_month")
_HOURLY_COUNT_COLUMN = "origin_hourly_flight_count"
_ORIGIN_HOUR_KEYS = ("origin", "dep_hour")
_ORIGIN_HOUR_DATE_KEYS = (*_ORIGIN_HOUR_KEYS, "fl_date")

# Shuffle compression matches recently seen byte sequences, with an overhead per match. Columns that tend to repeat
# across adjacent rows are therefore grouped at the end of the row: date columns, sparse columns and codes.
_TRAILING_SHUFFLE_COLUMNS = (
    "flight_id",
    "fl_date",
    "day_of_week",
    "day_of_month",
    "flight_month",
    "flight_quarter",
    "flight_year",
    "cancelled",
    "diverted",
    "security_delay",
    "weather_delay",
    "nas_delay",
    "carrier_delay",
    "late_aircraft_delay",
    "cancellation_code",
    "dep_hour",
    "origin",
    "dest",
    "carrier_code",
    "tail_number",
)


@dataclass(frozen=True)
class LookbackFeature:
    """A feature defined as the mean of the ``value`` column over the preceding flights in a window ordering."""

    name: str
    value: str
    ordering: WindowOrdering

    def over(self, window: WindowSpec, exact_sums: bool = False) -> Column:
        """Build the feature expression over ``window``, which must match the feature's ordering."""
        if self.ordering.reach == 1:
            return lag(self.value).over(window)
        return trailing_mean(self.value, window, self.ordering.reach, exact_sums)


PREVIOUS_LEG = LookbackFeature(
    "prev_flight_arr_delay",
    "arr_delay",
    WindowOrdering(("tail_number",), ACTUAL_DEPARTURE_ORDER, 1),
)
CONGESTION = LookbackFeature(
    "origin_hourly_avg_delay_30d",
    "dep_delay",
    WindowOrdering(_ORIGIN_HOUR_KEYS, SCHEDULED_DEPARTURE_ORDER, 30),
)
ROUTE_HISTORY = LookbackFeature(
    "route_90d_avg_delay",
    "arr_delay",
    WindowOrdering(("origin", "dest"), SCHEDULED_DEPARTURE_ORDER, 90),
)
CARRIER_HISTORY = LookbackFeature(
    "carrier_90d_avg_delay",
    "arr_delay",
    WindowOrdering(("carrier_code",), SCHEDULED_DEPARTURE_ORDER, 90),
)
# The carrier window runs last because it leaves long runs of rows in date order, which suits writing by month.
# Congestion runs just before it, since its window adds two columns that every later shuffle has to carry.
LOOKBACK_FEATURES = (PREVIOUS_LEG, ROUTE_HISTORY, CONGESTION, CARRIER_HISTORY)

# Callback that returns additional columns to compute over a feature's window.
ExtraColumnsFn = Callable[[LookbackFeature, WindowSpec], Mapping[str, Column]]


def enrich(flights: DataFrame, *columns: str) -> DataFrame:
    """Add all seven features and the label to completed flights, keeping one row per flight.

    Pass ``columns`` to select the output and prune unused columns before shuffling. If no window
    feature is requested, there is no shuffle.
    """
    columns = columns or (*flights.columns, *FEATURES, LABEL)
    if any(column in WINDOW_FEATURES for column in columns):
        required_columns = {*columns, *_FLAG_INPUTS} - set(WINDOW_INPUTS)
        passthrough_columns = (
            column for column in flights.columns if column in required_columns
        )
        flights = with_window_features(
            flights.select(*WINDOW_INPUTS, *passthrough_columns)
        )
    return with_flags(flights).select(*columns)


def with_dep_hour(flights: DataFrame) -> DataFrame:
    """Add the scheduled departure hour as ``dep_hour``."""
    return flights.withColumn("dep_hour", hhmm_to_hour("crs_dep_time"))


def with_flags(flights: DataFrame) -> DataFrame:
    """Add the two calendar flags and the delay label, each false where its input is null."""

    def null_safe_isin(column: str, values: Sequence[int]) -> Column:
        return coalesce(col(column).isin(*values), lit(False))

    return flights.withColumns(
        {
            "is_weekend": null_safe_isin("day_of_week", WEEKEND_DAYS),
            "is_holiday_season": null_safe_isin("flight_month", HOLIDAY_MONTHS),
            LABEL: is_delayed(),
        }
    )


def with_lookback_feature(flights: DataFrame, feature: LookbackFeature) -> DataFrame:
    """Add a single lookback feature to completed flights, in one shuffle."""
    flights_with_hour = with_dep_hour(flights)
    [(slice_plan, feature_expr)], _ = _plan_window_features(
        flights_with_hour, [feature]
    )
    return slice_plan.with_columns(
        flights_with_hour, {feature.name: feature_expr}
    ).drop("dep_hour")


def with_hourly_count(flights: DataFrame) -> DataFrame:
    """Add only the flight count per origin, date and scheduled departure hour."""
    flights_with_hour = with_dep_hour(flights)
    counts = flights_with_hour.groupBy(*_ORIGIN_HOUR_DATE_KEYS).agg(
        count("*").alias(_HOURLY_COUNT_COLUMN)
    )
    return (
        LookupTable.of(counts, _ORIGIN_HOUR_DATE_KEYS)
        .attach(flights_with_hour)
        .drop("dep_hour")
    )


def with_window_features(
    flights: DataFrame, extra_columns: ExtraColumnsFn | None = None
) -> DataFrame:
    """Add all five window features to completed flights, in four shuffles.

    Numeric and date columns stay bit-packed across the shuffles, and each window unpacks only those it reads.
    ``extra_columns`` returns additional columns to compute over each feature's window without another shuffle.
    """
    flights_with_hour = with_dep_hour(flights)
    reordered_df = _reorder_columns_for_shuffle(flights)
    plans, ranges = _plan_window_features(
        flights_with_hour, LOOKBACK_FEATURES, BitPackingLayout.ranges(reordered_df)
    )
    packing = BitPackingLayout.of(reordered_df, ranges)
    packed_columns = packing.words()
    unpacked_columns = packing.columns()
    df = flights.withColumns(packed_columns)
    for feature, (slice_plan, feature_expr) in zip(
        LOOKBACK_FEATURES, plans, strict=True
    ):
        extra_exprs = extra_columns(feature, slice_plan.window) if extra_columns else {}
        df = slice_plan.spread(
            _reorder_columns_for_shuffle(with_dep_hour(df)), unpacked_columns
        )
        df = df.withColumns({feature.name: feature_expr, **extra_exprs})
        if feature is CONGESTION:
            df = _with_hourly_count_by_slice(df, slice_plan, flights_with_hour)
        df = slice_plan.gather(df)
    # Unpack again here so the last window's sort excludes the columns it does not read.
    df = df.withColumns(unpacked_columns).drop(*packed_columns)
    return df.select(*map(quoted, dict.fromkeys(flights.columns + df.columns))).drop(
        "dep_hour"
    )


def _reorder_columns_for_shuffle(flights: DataFrame) -> DataFrame:
    """Reorder columns for shuffle compression: features, which vary most between rows, first and repetitive ones last."""
    leading_columns = (
        *(feature.name for feature in LOOKBACK_FEATURES),
        _HOURLY_COUNT_COLUMN,
    )
    columns = flights.columns
    column_order = (
        *leading_columns,
        *(
            name
            for name in columns
            if name not in leading_columns + _TRAILING_SHUFFLE_COLUMNS
        ),
        *_TRAILING_SHUFFLE_COLUMNS,
    )
    return flights.selectExpr(
        *(quoted(name) for name in column_order if name in columns)
    )


def _plan_window_features(
    flights: DataFrame,
    features: Sequence[LookbackFeature],
    aggregates: Sequence[Column] = (),
) -> tuple[list[tuple[SlicePlan, Column]], list[float | None]]:
    """Return a slice plan and a window expression for each feature.

    Also return the values of any additional ``aggregates``, computed over all flights in the same pass.
    """
    orderings = [feature.ordering for feature in features]
    value_columns = [feature.value for feature in features]
    plans, agg_values = plan_slices_with_counts(
        flights, orderings, [*map(inexact_summands, value_columns), *aggregates]
    )
    feature_plans = [
        (slice_plan, feature.over(slice_plan.window, exact_sums=not inexact))
        for feature, slice_plan, inexact in zip(
            features, plans, agg_values[: len(value_columns)], strict=True
        )
    ]
    return feature_plans, agg_values[len(value_columns) :]


def _with_hourly_count_by_slice(
    sliced_df: DataFrame, slice_plan: SlicePlan, flights: DataFrame
) -> DataFrame:
    """Count each origin's flights per date and hour, reusing the shuffle and sort of the congestion window.

    A date spans multiple slices only if a slice boundary falls on it. Only those dates, at most one per
    boundary, are counted separately.
    """
    slice_count = count("*").over(Window.partitionBy(*slice_plan.partition, "fl_date"))
    if slice_plan.cuts is None:
        return sliced_df.withColumn(_HOURLY_COUNT_COLUMN, slice_count)
    boundary_dates = slice_plan.first_rows().select(*_ORIGIN_HOUR_DATE_KEYS)
    boundary_counts = (
        slice_plan.attach_per_cut(
            flights, boundary_dates, _ORIGIN_HOUR_DATE_KEYS, "left_semi"
        )
        .groupBy(*_ORIGIN_HOUR_DATE_KEYS)
        .agg(count("*").alias(_HOURLY_COUNT_COLUMN))
    )
    joined_df = slice_plan.attach_per_cut(
        sliced_df, boundary_counts, _ORIGIN_HOUR_DATE_KEYS
    )
    return joined_df.withColumn(
        _HOURLY_COUNT_COLUMN, coalesce(_HOURLY_COUNT_COLUMN, slice_count)
    )
