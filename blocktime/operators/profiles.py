"""Delay and disruption breakdowns by cause, airport, calendar period and service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    min_by,
    nullif,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from blocktime.functions.clock import MONTH_COLUMNS, flight_month_start
from blocktime.functions.measures import (
    DELAY_THRESHOLD_MINUTES,
    HEADLINE_MEASURES,
    aggregate_measures,
)
from blocktime.operators.features import with_dep_hour, with_flags
from blocktime.operators.staging import has_tail_number, is_disrupted
from blocktime.storage.scratch import checkpoint

DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
SERVICE_KEYS = ("carrier_code", "origin", "dest", "dep_hour")
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# HyperLogLog sketches use 2^k registers, for a standard error of about 1%.
_HLL_LG_CONFIG_K = 13


def summarize_delay_causes(flights: DataFrame) -> DataFrame:
    """Return delay minutes, affected flights and share of total delay per carrier, month and reported cause."""
    total_minutes = sum(F.sum(f"{cause}_delay") for cause in DELAY_CAUSES)

    def aggregate_cause(cause: str) -> Column:
        minutes = col(f"{cause}_delay")
        return struct(
            lit(cause).alias("cause"),
            F.sum(minutes).alias("delay_minutes"),
            count_if(minutes > 0).alias("flights_affected"),
            try_divide(F.sum(minutes), total_minutes).alias("share"),
        )

    monthly_causes = flights.groupBy("carrier_code", *MONTH_COLUMNS).agg(
        array(*map(aggregate_cause, DELAY_CAUSES)).alias("causes")
    )
    return monthly_causes.select("carrier_code", *MONTH_COLUMNS, inline("causes"))


def compute_disruption_rates(staged_flights: DataFrame) -> DataFrame:
    """Summarize cancellations and diversions per origin and month, with the most frequent cancellation reason."""
    reason = when(col("cancelled"), nullif("cancellation_code", lit("")))
    counts_by_reason = staged_flights.groupBy(
        "origin", *MONTH_COLUMNS, reason.alias("reason")
    ).agg(
        count("*").alias("flights"),
        count_if("cancelled").alias("cancellations"),
        count_if("diverted").alias("diversions"),
        count_if(is_disrupted()).alias("disruptions"),
    )
    most_frequent_first = struct(isnull("reason"), -col("flights"), "reason")
    return counts_by_reason.groupBy("origin", *MONTH_COLUMNS).agg(
        F.sum("flights").alias("scheduled_flights"),
        F.sum("cancellations").alias("cancelled_flights"),
        F.sum("diversions").alias("diverted_flights"),
        (F.sum("disruptions") / F.sum("flights")).alias("disruption_rate"),
        min_by("reason", most_frequent_first).alias("top_cancellation_code"),
    )


def compute_calendar_profile(flights: DataFrame) -> DataFrame:
    """Aggregate the headline measures by holiday season, weekend and scheduled departure hour."""
    flights_with_flags = with_flags(with_dep_hour(flights))
    return flights_with_flags.groupBy(
        "is_holiday_season", "is_weekend", "dep_hour"
    ).agg(*aggregate_measures(*HEADLINE_MEASURES))


def compute_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile of arrival delay per carrier and month."""
    estimates = percentile_approx(
        "arr_delay", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        flights.where("arr_delay IS NOT NULL")
        .groupBy("carrier_code", *MONTH_COLUMNS)
        .agg(count("*").alias("flights"), estimates.alias("estimates"))
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def count_distinct_aircraft(flights: DataFrame) -> DataFrame:
    """Estimate the number of distinct aircraft departing each airport per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    """
    monthly_sketches = (
        flights.where(col("origin").isNotNull() & has_tail_number())
        .groupBy("origin", flight_month_start())
        .agg(
            count("*").alias("flights"),
            hll_sketch_agg("tail_number", _HLL_LG_CONFIG_K).alias("tails"),
        )
    )
    periods = array(
        date_format("fl_month", "yyyy-MM"), date_format("fl_month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("origin", "period")
        .agg(
            F.sum("flights").alias("flights"),
            hll_sketch_estimate(hll_union_agg("tails")).alias("aircraft"),
        )
    )


def find_chronic_delays(flights: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the carrier, route and hour combinations that account for at least ``min_share`` of all delayed flights.

    The flight schedule bounds the key cardinality, so exact counts cost no more than a sketch would.
    """
    delayed_flights = (
        with_dep_hour(flights)
        .where(col("arr_delay") >= DELAY_THRESHOLD_MINUTES)
        .dropna(subset=SERVICE_KEYS)
    )
    counts = checkpoint(
        delayed_flights.groupBy(*SERVICE_KEYS).agg(count("*").alias("delayed_flights"))
    )
    total_delayed = counts.agg(F.sum("delayed_flights")).scalar()
    return counts.where(col("delayed_flights") / total_delayed >= min_share)
