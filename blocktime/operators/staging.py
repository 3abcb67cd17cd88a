"""Bronze-to-silver staging: rename columns, trim codes, convert flags to booleans, and drop invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

# Maps each staged flight column to its source expression over the bronze columns.
STAGED_COLUMN_MAPPING = {
    "flight_id": "flight_id",
    "flight_year": "year",
    "flight_quarter": "quarter",
    "flight_month": "month",
    "day_of_month": "dayofmonth",
    "day_of_week": "dayofweek",
    "fl_date": "flightdate",
    "carrier_code": "trim(reporting_airline)",
    "tail_number": "trim(tail_number)",
    "flight_number": "flight_number_reporting_airline",
    "origin": "trim(origin)",
    "dest": "trim(dest)",
    "crs_dep_time": "crsdeptime",
    "dep_time": "deptime",
    "dep_delay": "depdelay",
    "crs_arr_time": "crsarrtime",
    "arr_time": "arrtime",
    "arr_delay": "arrdelay",
    "cancelled": "cancelled <> 0",
    "cancellation_code": "trim(cancellationcode)",
    "diverted": "diverted <> 0",
    "crs_elapsed_time": "crselapsedtime",
    "actual_elapsed_time": "actualelapsedtime",
    "air_time": "airtime",
    "distance": "distance",
    "carrier_delay": "coalesce(carrierdelay, 0)",
    "weather_delay": "coalesce(weatherdelay, 0)",
    "nas_delay": "coalesce(nasdelay, 0)",
    "security_delay": "coalesce(securitydelay, 0)",
    "late_aircraft_delay": "coalesce(lateaircraftdelay, 0)",
}

# Natural key that identifies a flight across duplicate and corrected records.
FLIGHT_KEY = ("fl_date", "carrier_code", "flight_number", "origin", "dest")

# The lookup sources encode null as this two-character string.
NULL_MARKER = r"\N"


def has_required_fields() -> Column:
    """Return whether a record has the required flight date and carrier code."""
    return col("fl_date").isNotNull() & col("carrier_code").isNotNull()


def is_disrupted() -> Column:
    """Return whether a flight was cancelled or diverted; null if one flag is null and the other is not true."""
    return col("cancelled") | col("diverted")


def has_tail_number() -> Column:
    """Return whether a flight has a non-empty tail number."""
    return col("tail_number") != ""


def rename_flight_columns(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Map all bronze records, valid or not, to the staged schema and append the bronze ``extra_columns``."""
    return raw.selectExpr(
        *(f"{source} AS {name}" for name, source in STAGED_COLUMN_MAPPING.items()),
        *extra_columns,
    )


def stage_flights(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage the records that have a date and a carrier. Does not deduplicate."""
    return rename_flight_columns(raw, *extra_columns).where(has_required_fields())


def completed(staged: DataFrame) -> DataFrame:
    """Return flights known to be neither cancelled nor diverted, the input to all features and marts."""
    return staged.where(~is_disrupted())


def disrupted(staged: DataFrame) -> DataFrame:
    """Return flights known to be cancelled or diverted.

    A flight with a null flag and no true flag counts as neither disrupted nor completed.
    """
    return staged.where(is_disrupted())


def clean_airports(lookup: DataFrame) -> DataFrame:
    """Return records of type ``airport`` with an IATA code, from all extracts. Codes are not normalized."""
    return lookup.where(
        (col("type") == "airport") & (col("iata") != NULL_MARKER)
    ).select(
        col("iata").alias("airport_code"),
        trim("name").alias("airport_name"),
        trim("city").alias("city"),
        trim("country").alias("country"),
        "latitude",
        "longitude",
        "timezone",
        "tz_database_timezone",
        col("airport_id").alias("entity_id"),
        "extracted_at",
    )


def clean_carriers(lookup: DataFrame) -> DataFrame:
    """Return airlines with an IATA code, from all extracts. Most codes still map to multiple airlines."""
    return lookup.where(col("iata") != NULL_MARKER).select(
        col("iata").alias("carrier_code"),
        trim("name").alias("carrier_name"),
        trim("country").alias("country"),
        "active",
        col("airline_id").alias("entity_id"),
        "extracted_at",
    )


def get_latest_extract(lookup: DataFrame) -> DataFrame:
    """Return the rows of the latest extract, which is the current snapshot of the lookup."""
    return lookup.where(
        col("extracted_at") == lookup.agg(F.max("extracted_at")).scalar()
    )
