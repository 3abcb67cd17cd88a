"""Dashboard queries, predefined reports and dimension lookups.

``folder`` is either a built warehouse, whose gold tables are read, or a folder of bronze inputs, from
which each report derives just what it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from blocktime.functions.measures import HEADLINE_MEASURES
from blocktime.operators import dimensions, marts, reports
from blocktime.operators.dimensions import AIRPORTS, CARRIERS
from blocktime.operators.star import CARRIER, DEST, ORIGIN, StarSchema
from blocktime.plans.models import open_models

MAIN_HUB = "QXH"
SUMMER_MONTHS = (6, 7, 8)
DEFAULT_CARRIER_NAMES = ("Velmorix Air", "Quillavo Airways")
DEFAULT_CARRIER_CODES = ("Q1", "X2", "Z3", "J4")

_FLIGHT_COLUMNS = ("flight_id", "fl_date", "flight_number")
_DELAY_COLUMNS = ("dep_delay", "arr_delay")


def _load_star_schema(spark: SparkSession, folder: str) -> StarSchema:
    return open_models(spark, folder).star()


def dashboard_page(
    spark: SparkSession,
    folder: str,
    months: Sequence[int] = SUMMER_MONTHS,
    carrier_names: Sequence[str] = DEFAULT_CARRIER_NAMES,
) -> DataFrame:
    """Return the data for every dashboard visual, filtered by month and carrier. An empty filter selects everything."""
    return reports.build_dashboard_page(
        *open_models(spark, folder).star_and_marts(), months, carrier_names
    )


def slice_facts(
    spark: SparkSession,
    folder: str,
    months: Sequence[int] = SUMMER_MONTHS,
    carrier_names: Sequence[str] = DEFAULT_CARRIER_NAMES,
) -> DataFrame:
    """Return the flight-level rows matching the dashboard's month and carrier filters."""
    flights_df = (
        _load_star_schema(spark, folder)
        .selected(months, carrier_names)
        .described("carrier_name")
    )
    return flights_df.select(
        *_FLIGHT_COLUMNS, "flight_month", "carrier_name", *_DELAY_COLUMNS
    )


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The three headline figures: flights, mean arrival delay and delayed share."""
    return reports.compute_kpis(_load_star_schema(spark, folder))


def measures_by(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("flight_year", "carrier_name", "dest_country"),
    measure_names: Sequence[str] = HEADLINE_MEASURES,
) -> DataFrame:
    """Aggregate the given measures by any flight columns and carrier, origin or destination attributes."""
    return _load_star_schema(spark, folder).summarize(by, measure_names)


def airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute departure KPIs and the arrival count for each airport."""
    return reports.summarize_airport_traffic(_load_star_schema(spark, folder))


def carrier_delay_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the carrier chart data: delay rate by carrier name, highest first."""
    return reports.rank_carriers(_load_star_schema(spark, folder))


def monthly_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trend line data: the sum of the carriers' mean arrival delays per month number, highest first."""
    trend_df = marts.compute_monthly_delay_trend(
        open_models(spark, folder).carrier_mart()
    )
    return trend_df.orderBy(desc("sum_avg_arr_delay"), "flight_month")


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's flight count and the mean of its monthly mean delays, by ascending flight count."""
    return marts.summarize_routes(open_models(spark, folder).route_delays()).orderBy(
        "total_flights", "origin", "dest"
    )


def slicer_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the values available in the month and carrier slicers."""
    models = open_models(spark, folder)
    return reports.get_slicer_values(models.star().flights, models.history(CARRIERS))


def slicer_kpi_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the KPIs by month, by carrier name, by both and overall."""
    return reports.compute_kpi_grid(_load_star_schema(spark, folder))


def most_delayed_carrier(spark: SparkSession, folder: str, month: int = 3) -> DataFrame:
    """Return the carrier with the most delayed flights in the given month, across all years."""
    return reports.get_most_delayed_carrier(_load_star_schema(spark, folder), month)


def top_delayed_routes(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """Return the routes with the highest mean arrival delay per flight."""
    return reports.get_top_delayed_routes(_load_star_schema(spark, folder), top)


def carrier_year_delay(
    spark: SparkSession,
    folder: str,
    carrier_name: str = "Quillavo Airways",
    year: int = 2025,
) -> DataFrame:
    """Compute the flight count and mean arrival delay for the given carrier and year."""
    return reports.compute_carrier_year_delay(
        _load_star_schema(spark, folder), carrier_name, year
    )


def severe_delays_from(
    spark: SparkSession, folder: str, airport_code: str = MAIN_HUB
) -> DataFrame:
    """Return flights from the given airport that arrived at least an hour late, with carrier and airport names."""
    return reports.find_severe_delays(_load_star_schema(spark, folder), airport_code)


def flights_with_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the carrier mart's source rows: flights that match the carrier dimension, with the carrier name."""
    attributes = ("carrier_code", "carrier_name")
    return (
        _load_star_schema(spark, folder)
        .matched(CARRIER)
        .described(*attributes)
        .select(*_FLIGHT_COLUMNS, *attributes, *_DELAY_COLUMNS)
    )


def flights_with_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the route mart's source rows: flights whose airports both match the dimension, with both cities."""
    attributes = ("origin", "origin_city", "dest", "dest_city")
    return (
        _load_star_schema(spark, folder)
        .matched(ORIGIN, DEST)
        .described(*attributes)
        .select(*_FLIGHT_COLUMNS, *attributes, *_DELAY_COLUMNS)
    )


def worst_carriers(
    spark: SparkSession, folder: str, year: int = 2025, top: int = 10
) -> DataFrame:
    """Return the carriers with the highest delay rate in the latest month of the given year."""
    return marts.worst_carriers(open_models(spark, folder).carrier_mart(), year, top)


def carrier_trend(
    spark: SparkSession,
    folder: str,
    carrier_codes: Sequence[str] = DEFAULT_CARRIER_CODES,
) -> DataFrame:
    """Return the monthly delay rate of the given carriers."""
    return marts.carrier_trend(open_models(spark, folder).carrier_mart(), carrier_codes)


def congested_routes(
    spark: SparkSession, folder: str, min_flights: int = 100, top: int = 15
) -> DataFrame:
    """Return the high-traffic route-months with the highest mean arrival delay."""
    return marts.get_congested_routes(
        open_models(spark, folder).route_mart(), min_flights, top
    )


def current_airport(
    spark: SparkSession, folder: str, airport_code: str = MAIN_HUB
) -> DataFrame:
    """Return an airport's current name, location and time zone."""
    return (
        open_models(spark, folder)
        .current(AIRPORTS)
        .where(col("airport_code") == airport_code)
    )


def airport_history(
    spark: SparkSession, folder: str, airport_code: str = MAIN_HUB
) -> DataFrame:
    """Return an airport's SCD Type 2 history, oldest version first."""
    versions_df = (
        open_models(spark, folder)
        .history(AIRPORTS)
        .where(col("airport_code") == airport_code)
    )
    return versions_df.select(
        "airport_code", "airport_name", "city", "valid_from", "valid_to"
    ).orderBy("valid_from")


def multi_version_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the airports whose name, location or time zone has changed, with their version counts."""
    return dimensions.find_multi_version_codes(
        open_models(spark, folder).history(AIRPORTS), AIRPORTS
    )


def active_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the carriers whose current version is active, sorted by name."""
    active_df = open_models(spark, folder).current(CARRIERS).where("active = 'Y'")
    return active_df.drop("active").orderBy("carrier_name", "carrier_code")
