"""Silver layer queries: staged flights and lookups, lookup history, and flight features.

The three queries that persist a model build it from a ``folder`` of bronze inputs. The other
queries also accept a warehouse as ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blocktime.operators import dimensions, features, staging, trailing_days
from blocktime.operators.dimensions import AIRPORTS, CARRIERS
from blocktime.operators.features import LookbackFeature
from blocktime.plans import lookups
from blocktime.plans.models import FEATURE_TABLE, Models, open_models
from blocktime.storage.warehouse import Warehouse


def stage_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return flight records that have a date and a carrier, with columns renamed, trimmed and cast."""
    return open_models(spark, folder).staged()


def completed_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged flights that were neither cancelled nor diverted."""
    return open_models(spark, folder).completed()


def disrupted_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged flights that were cancelled or diverted."""
    return staging.disrupted(stage_flights(spark, folder))


def stage_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest extract filtered to actual airports that have a code."""
    return dimensions.stage_airports(open_models(spark, folder).lookup(AIRPORTS))


def clean_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all airlines with a code in the latest extract, before :func:`stage_carriers` deduplicates them."""
    latest_extract = staging.get_latest_extract(
        open_models(spark, folder).lookup(CARRIERS)
    )
    return staging.clean_carriers(latest_extract).select(*CARRIERS.columns)


def stage_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the latest airline extract by code, preferring active airlines."""
    return dimensions.stage_carriers(open_models(spark, folder).lookup(CARRIERS))


def snapshot_airports(
    spark: SparkSession, folder: str, location: str | None = None, rebuild: bool = False
) -> DataFrame:
    """Merge new airport extracts into the SCD Type 2 table, or ``rebuild`` it from all extracts."""
    extracts = Models.over(spark, folder).lookup(AIRPORTS)
    return lookups.update_history(
        Warehouse(spark, location), extracts, AIRPORTS, rebuild
    )


def snapshot_carriers(
    spark: SparkSession, folder: str, location: str | None = None, rebuild: bool = False
) -> DataFrame:
    """Merge new airline extracts into the SCD Type 2 table, or ``rebuild`` it from all extracts."""
    extracts = Models.over(spark, folder).lookup(CARRIERS)
    return lookups.update_history(
        Warehouse(spark, location), extracts, CARRIERS, rebuild
    )


def enrich_flights(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite the feature table with the completed flights, their seven features and the delay label."""
    return Warehouse(spark, location).store(
        FEATURE_TABLE, Models.over(spark, folder).enriched()
    )


def _compute_single_feature(
    spark: SparkSession, folder: str, feature: LookbackFeature, *extra_columns: str
) -> DataFrame:
    return (
        open_models(spark, folder)
        .with_feature(feature)
        .select("flight_id", "fl_date", *extra_columns, feature.name)
    )


def previous_leg_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight with the arrival delay of its aircraft's previous flight."""
    return _compute_single_feature(spark, folder, features.PREVIOUS_LEG, "tail_number")


def origin_hour_trailing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight with the mean departure delay of the previous 30 flights for its origin and hour."""
    return _compute_single_feature(
        spark, folder, features.CONGESTION, "origin", "crs_dep_time"
    )


def carrier_trailing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight with the mean arrival delay of its carrier's previous 90 flights."""
    return _compute_single_feature(
        spark, folder, features.CARRIER_HISTORY, "carrier_code"
    )


def route_trailing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight with the mean arrival delay of the previous 90 flights on its directed route."""
    return _compute_single_feature(
        spark, folder, features.ROUTE_HISTORY, "origin", "dest"
    )


def origin_hour_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight with the number of departures from its origin in the same scheduled hour."""
    flights = features.with_hourly_count(completed_flights(spark, folder))
    return flights.select(
        "flight_id", "fl_date", "origin", "crs_dep_time", "origin_hourly_flight_count"
    )


def calendar_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekend and November/December flags for each flight."""
    flights = features.with_flags(completed_flights(spark, folder))
    return flights.select("flight_id", "fl_date", *features.CALENDAR_FLAGS)


def delay_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label each flight by whether it arrived at least 15 minutes late."""
    return features.with_flags(completed_flights(spark, folder)).select(
        "flight_id", "arr_delay", features.LABEL
    )


def origin_hour_trailing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight with the departure count and mean delay for its origin and hour over the prior 30 days."""
    return trailing_days.with_origin_hour_history(completed_flights(spark, folder))


def history_trailing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight with the mean arrival delays of its carrier and its route over the prior 90 days."""
    return trailing_days.with_carrier_and_route_history(
        completed_flights(spark, folder)
    )
