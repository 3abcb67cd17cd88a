"""Queries for the dashboard's visuals and slicers, and for recurring business questions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, grouping, lit, when

from blocktime.functions.frames import union_all
from blocktime.functions.measures import (
    HEADLINE_MEASURES,
    SEVERE_THRESHOLD_MINUTES,
    merge_partial_measures,
)
from blocktime.operators import marts
from blocktime.operators.star import CARRIER, DEST, ORIGIN, StarSchema


def compute_kpis(star: StarSchema) -> DataFrame:
    """Return one row with the flight count, mean arrival delay and delay rate."""
    return star.summarize((), HEADLINE_MEASURES)


def rank_carriers(star: StarSchema) -> DataFrame:
    """Rank carrier names by delay rate, highest first. Unknown carriers are grouped under a null name."""
    return star.summarize(["carrier_name"], ["pct_delayed"]).orderBy(
        desc("pct_delayed"), "carrier_name"
    )


def summarize_airport_traffic(star: StarSchema) -> DataFrame:
    """Compute each airport's headline measures for departures and its arrival count, in one scan."""
    endpoint_columns = ["origin", "dest"]
    routes = star.partial_totals(endpoint_columns, HEADLINE_MEASURES)
    unpivoted_df = routes.unpivot(
        routes.drop(*endpoint_columns).columns, endpoint_columns, "end", "airport_code"
    )
    departures = merge_partial_measures(
        *HEADLINE_MEASURES, where=col("end") == "origin"
    )
    [arrivals] = merge_partial_measures("total_flights", where=col("end") == "dest")
    return unpivoted_df.groupBy("airport_code").agg(
        *departures, arrivals.alias("flights_to_destination")
    )


def get_slicer_values(flights: DataFrame, carrier_versions: DataFrame) -> DataFrame:
    """Return the options for both slicers: months with flights, and all current and historical carrier names."""

    def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
        values = df.select(column).distinct()
        return values.select(
            lit(column).alias("slicer"),
            col(column).cast("string").alias("slicer_value"),
        )

    return get_distinct_values(flights, "flight_month").unionByName(
        get_distinct_values(carrier_versions, "carrier_name")
    )


def compute_kpi_grid(star: StarSchema) -> DataFrame:
    """Cube the headline measures by month and carrier name, including subtotals and the grand total."""
    dimensions = ("flight_month", "carrier_name")
    is_all_months, is_all_carriers = (
        grouping(dimension) == 1 for dimension in dimensions
    )
    grain = (
        when(is_all_months & is_all_carriers, "all")
        .when(is_all_months, "carrier")
        .when(is_all_carriers, "month")
        .otherwise("month_carrier")
    )
    grid = (
        star.partial_totals(dimensions, HEADLINE_MEASURES)
        .cube(*dimensions)
        .agg(grain.alias("grain"), *merge_partial_measures(*HEADLINE_MEASURES))
    )
    return grid.select("grain", *dimensions, *HEADLINE_MEASURES)


def build_dashboard_page(
    star: StarSchema,
    carrier_mart: DataFrame,
    route_mart: DataFrame,
    months: Collection[int] = (),
    carrier_names: Collection[str] = (),
) -> DataFrame:
    """Build the rows for all four visuals with the month and carrier filters. An empty filter selects everything.

    Both filters apply to the flights. Only the carrier filter applies to the carrier mart, and
    neither applies to the route mart, which has no carrier column.
    """
    filtered_star = star.selected(months, carrier_names)
    if carrier_names:
        carrier_mart = carrier_mart.where(col("carrier_name").isin(*carrier_names))
    visuals = {
        "kpi": compute_kpis(filtered_star),
        "carrier": filtered_star.summarize(["carrier_name"], ["pct_delayed"]),
        "trend": marts.compute_monthly_delay_trend(carrier_mart).withColumnRenamed(
            "sum_avg_arr_delay", "avg_arr_delay"
        ),
        "route": marts.summarize_routes(route_mart),
    }
    page = union_all(
        df.withColumn("visual", lit(visual)) for visual, df in visuals.items()
    )
    return page.select(
        "visual", "carrier_name", "flight_month", "origin", "dest", *HEADLINE_MEASURES
    )


def get_most_delayed_carrier(star: StarSchema, month: int) -> DataFrame:
    """Return the known carrier name with the most delayed flights in a calendar month, across all years."""
    counts = (
        star.selected(months=[month])
        .matched(CARRIER)
        .summarize(["carrier_name"], ["delayed_flights"])
    )
    return counts.orderBy(desc("delayed_flights"), "carrier_name").limit(1)


def get_top_delayed_routes(star: StarSchema, top_n: int = 5) -> DataFrame:
    """Return the routes between known airports with the highest mean arrival delay per flight."""
    route_delays = star.matched(ORIGIN, DEST).summarize(
        ("origin", "dest"), ["avg_arr_delay"]
    )
    return (
        route_delays.where("avg_arr_delay IS NOT NULL")
        .orderBy(desc("avg_arr_delay"), "origin", "dest")
        .limit(top_n)
    )


def compute_carrier_year_delay(
    star: StarSchema, carrier_name: str, year: int
) -> DataFrame:
    """Return one row with a carrier's flight count and mean arrival delay in ``year``, matching on its current name."""
    filtered_star = star.selected(carrier_names=[carrier_name]).where(
        col("flight_year") == year
    )
    return filtered_star.summarize((), ("total_flights", "avg_arr_delay"))


def find_severe_delays(
    star: StarSchema,
    airport_code: str,
    min_delay_minutes: int = SEVERE_THRESHOLD_MINUTES,
) -> DataFrame:
    """Return known carriers' flights from an airport that arrived at least ``min_delay_minutes`` late, sorted by date."""
    delayed_star = (
        star.at(ORIGIN, airport_code)
        .where(col("arr_delay") >= min_delay_minutes)
        .matched(CARRIER, ORIGIN)
    )
    return (
        delayed_star.described("carrier_name", "origin_airport")
        .select(
            "flight_id",
            "fl_date",
            "flight_number",
            "carrier_name",
            "origin_airport",
            "dep_delay",
            "arr_delay",
        )
        .orderBy("fl_date", "flight_id")
    )
