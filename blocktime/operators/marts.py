"""Monthly carrier and route marts, and the rankings and trends derived from them."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from blocktime.functions.clock import MONTH_COLUMNS
from blocktime.functions.measures import PUNCTUALITY_MEASURES
from blocktime.operators.star import CARRIER, DEST, ORIGIN, StarSchema

ROUTE_MONTH_KEYS = ("origin", "dest", *MONTH_COLUMNS)
ROUTE_DELAY_MEASURES = ("total_flights", "avg_arr_delay")
ROUTE_MEASURES = (*ROUTE_DELAY_MEASURES, "avg_congestion_score")


def carrier_months(star: StarSchema) -> DataFrame:
    """Build the carrier mart: flight count, mean delays and delay rate per known carrier and month."""
    return star.matched(CARRIER).summarize(
        ("carrier_code", "carrier_name", *MONTH_COLUMNS), PUNCTUALITY_MEASURES
    )


def route_months(
    star: StarSchema, measures: Sequence[str] = ROUTE_MEASURES
) -> DataFrame:
    """Build the route mart, with one row per month and directed route between known airports.

    The congestion score requires flights with the congestion feature; :data:`ROUTE_DELAY_MEASURES` do not.
    """
    return star.matched(ORIGIN, DEST).summarize(ROUTE_MONTH_KEYS, measures)


def compute_monthly_delay_trend(carrier_mart: DataFrame) -> DataFrame:
    """Return the *sum* of the carriers' mean arrival delays per calendar month, across all years."""
    return carrier_mart.groupBy("flight_month").agg(
        F.sum("avg_arr_delay").alias("sum_avg_arr_delay")
    )


def summarize_routes(route_mart: DataFrame) -> DataFrame:
    """Return each route's flight count and the unweighted mean of its monthly mean delays."""
    return route_mart.groupBy("origin", "dest").agg(
        avg("avg_arr_delay").alias("avg_arr_delay"),
        F.sum("total_flights").alias("total_flights"),
    )


def worst_carriers(carrier_mart: DataFrame, year: int, top_n: int = 10) -> DataFrame:
    """Return the carriers with the highest delay rates in the latest month of ``year``.

    If that month has fewer than ``top_n`` rows, the rest come from earlier months.
    """
    return (
        carrier_mart.where(col("flight_year") == year)
        .select("carrier_name", "flight_month", "total_flights", "pct_delayed")
        .orderBy(
            desc("flight_month"), desc("pct_delayed"), "carrier_name", "total_flights"
        )
        .limit(top_n)
    )


def carrier_trend(carrier_mart: DataFrame, carrier_codes: Collection[str]) -> DataFrame:
    """Return the monthly delay rates of the given carriers. Each calendar month appears once per year."""
    filtered_df = carrier_mart.where(col("carrier_code").isin(*carrier_codes))
    return filtered_df.select("carrier_code", "flight_month", "pct_delayed").orderBy(
        "flight_month", "carrier_code"
    )


def get_congested_routes(
    route_mart: DataFrame, min_flights: int = 100, top_n: int = 15
) -> DataFrame:
    """Return the high-volume route-months with the highest mean arrival delay. A route can appear for several months."""
    return (
        route_mart.where(col("total_flights") >= min_flights)
        .select("origin", "dest", *ROUTE_MEASURES)
        .orderBy(
            desc("avg_arr_delay"),
            "origin",
            "dest",
            "total_flights",
            "avg_congestion_score",
        )
        .limit(top_n)
    )
