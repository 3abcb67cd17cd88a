"""Schedule reliability metrics: block times, hub connections, and rebooking waits after cancellations.

Flights are pre-aggregated by minute, so window partition size is bounded by the number of minutes in the
date range regardless of route or hub traffic. No flight-to-flight self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    last,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    unix_date,
    when,
)

from blocktime.functions.clock import (
    MINUTES_PER_DAY,
    hhmm_to_minutes,
    flight_month_start,
)
from blocktime.functions.frames import union_all
from blocktime.functions.windows import cumulative_frame, unbounded_frame
from blocktime.operators.joins import LookupTable
from blocktime.operators.staging import is_disrupted

CARRIER_ROUTE_KEYS = ("carrier_code", "origin", "dest")

# Minimum and maximum minutes between an arrival and a departure for a valid connection.
MIN_CONNECTION_MINUTES = 30
MAX_CONNECTION_MINUTES = 180

_HUB_KEYS = ("airport_code", "carrier_code")


def compute_block_times(flights: DataFrame, percent: int = 85) -> DataFrame:
    """Compute scheduled and actual gate-to-gate minutes per carrier and route.

    ``reliable_minutes`` is the shortest block time that ``percent`` percent of flights would have met.
    ``padding_minutes`` is the average scheduled time minus the actual median. Both percentiles are exact.
    """
    scheduled = col("crs_elapsed_time")
    actual = col("actual_elapsed_time")
    flight_count = F.sum("flights")
    duration_counts = (
        flights.where(scheduled.isNotNull() & actual.isNotNull())
        .groupBy(*CARRIER_ROUTE_KEYS, actual)
        .agg(
            count("*").alias("flights"),
            F.sum(scheduled).alias("scheduled"),
            count_if(actual <= scheduled).alias("within"),
        )
    )
    window = Window.partitionBy(*CARRIER_ROUTE_KEYS).orderBy(actual)
    cumulative_pct = (
        100
        * flight_count.over(cumulative_frame(window))
        / flight_count.over(unbounded_frame(window))
    )

    def duration_percentile(target_pct: int) -> Column:
        return F.min(when(col("percent_done") >= target_pct, actual))

    return (
        duration_counts.withColumn("percent_done", cumulative_pct)
        .groupBy(*CARRIER_ROUTE_KEYS)
        .agg(
            flight_count.alias("flights"),
            (F.sum("scheduled") / flight_count).alias("avg_scheduled_minutes"),
            duration_percentile(50).alias("median_minutes"),
            duration_percentile(percent).alias("reliable_minutes"),
            (F.sum("within") / flight_count).alias("pct_within_schedule"),
        )
        .withColumn(
            "padding_minutes", col("avg_scheduled_minutes") - col("median_minutes")
        )
    )


def rebooking_waits(staged: DataFrame) -> DataFrame:
    """Return each cancelled flight with the carrier's next completed flight on the route and the scheduled wait.

    Both are null if there is no later flight, or if the cancelled flight is missing an airport or departure time.
    """
    slot_keys = (*CARRIER_ROUTE_KEYS, "due")
    departures = staged.withColumn("due", _scheduled_departure_minutes())
    slots = (
        departures.where("origin <> '' AND dest <> '' AND due IS NOT NULL")
        .groupBy(*slot_keys)
        .agg(
            F.min(when(~is_disrupted(), col("flight_id"))).alias("flown"),
            bool_or("cancelled").alias("needed"),
        )
    )
    # Sort descending to get an expanding frame, which Spark aggregates incrementally instead of recomputing per row.
    window = (
        Window.partitionBy(*CARRIER_ROUTE_KEYS)
        .orderBy(desc("due"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_due = F.min(when(col("flown").isNotNull(), col("due"))).over(window)
    next_flights = slots.withColumns(
        {
            "next_flight_id": last("flown", ignorenulls=True).over(window),
            "wait_minutes": next_due - col("due"),
        }
    )
    cancelled = departures.where("cancelled").select(
        "flight_id", "fl_date", *slot_keys, "cancellation_code"
    )
    return (
        LookupTable.of(next_flights.where("needed").drop("flown", "needed"), slot_keys)
        .attach(cancelled)
        .drop("due")
    )


def compute_missed_connections(
    flights: DataFrame,
    min_layover: int = MIN_CONNECTION_MINUTES,
    max_layover: int = MAX_CONNECTION_MINUTES,
) -> DataFrame:
    """Compute average connections per arrival and the share missed, by airport, carrier and flight month.

    A connection is a departure on the same carrier scheduled ``min_layover`` to ``max_layover`` minutes after
    a scheduled arrival. It is missed if the arrival delay leaves less than ``min_layover`` minutes. Onward
    flights are assumed to depart on time, so the share reflects only the impact of late arrivals.

    The number of departures in an interval is the difference between the cumulative counts at its bounds,
    so each arrival needs only three signed lookups of that count.
    """
    departures = flights.select(
        col("origin").alias("airport_code"),
        "carrier_code",
        _scheduled_departure_minutes().alias("minute"),
        lit(1).alias("left"),
    )

    def build_bound(
        offset_minutes: Column | int, offered_sign: int, missed_sign: int
    ) -> Column:
        signs = {
            "offered": offered_sign,
            "missed": missed_sign,
            "arrivals": max(offered_sign, 0),
        }
        minute = (col("due") + offset_minutes).alias("minute")
        return struct(minute, *(lit(sign).alias(name) for name, sign in signs.items()))

    start = min_layover - 1
    clamped_delay = ceil(least(greatest("arr_delay", lit(0)), lit(max_layover - start)))
    bounds = array(
        build_bound(start, -1, -1),
        build_bound(start + clamped_delay, 0, 1),
        build_bound(max_layover, 1, 0),
    )
    arrivals = (
        flights.where("arr_delay IS NOT NULL")
        .withColumn("due", _scheduled_arrival_minutes())
        .select(
            col("dest").alias("airport_code"),
            "carrier_code",
            flight_month_start(),
            inline(bounds),
        )
    )

    minute_totals = (
        union_all([departures, arrivals])
        .where("airport_code <> '' AND minute IS NOT NULL")
        .groupBy(*_HUB_KEYS, "minute", "fl_month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("left", "arrivals", "offered", "missed")
            )
        )
    )
    cumulative_departures = coalesce(
        F.sum("left").over(Window.partitionBy(*_HUB_KEYS).orderBy("minute")), lit(0.0)
    )
    offered, missed = (
        F.sum(col(sign_col) * col("left_so_far")) for sign_col in ("offered", "missed")
    )
    return (
        minute_totals.withColumn("left_so_far", cumulative_departures)
        .where("fl_month IS NOT NULL")
        .groupBy(*_HUB_KEYS, "fl_month")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            (offered / F.sum("arrivals")).alias("avg_connections"),
            try_divide(missed, offered).alias("pct_missed"),
        )
    )


def _scheduled_departure_minutes() -> Column:
    """Return the scheduled departure as minutes since the epoch, in the origin's local time."""
    return unix_date("fl_date").cast("double") * MINUTES_PER_DAY + hhmm_to_minutes(
        "crs_dep_time"
    )


def _scheduled_arrival_minutes() -> Column:
    """Return the scheduled arrival as minutes since the epoch, in the destination's local time.

    Assumes the origin and destination time zones differ by at most 12 hours.
    """
    arrival_origin_tz = _scheduled_departure_minutes() + col("crs_elapsed_time")
    half_day = MINUTES_PER_DAY // 2
    tz_offset = (
        pmod(
            hhmm_to_minutes("crs_arr_time") - arrival_origin_tz + half_day,
            MINUTES_PER_DAY,
        )
        - half_day
    )
    return arrival_origin_tz + tz_offset
