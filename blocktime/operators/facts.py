"""The flight fact table, with current or point-in-time surrogate keys, and its denormalized equivalent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, row_number, when

from blocktime.concurrency import map_concurrently
from blocktime.functions.clock import utc_midnight
from blocktime.operators.dimensions import DIMENSIONS, Dimension
from blocktime.operators.features import FEATURES, LABEL
from blocktime.operators.joins import LookupTable
from blocktime.operators.star import ROLES, DimensionLoader, StarSchema

_IDENTITY_COLUMNS = (
    "flight_id",
    "flight_year",
    "flight_month",
    "day_of_month",
    "day_of_week",
    "fl_date",
    "flight_number",
    "tail_number",
)
_MEASURE_COLUMNS = (
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "crs_arr_time",
    "arr_time",
    "arr_delay",
    "air_time",
    "distance",
    *FEATURES,
    LABEL,
)
_DIMENSION_ATTRIBUTES = (
    "carrier_code",
    "carrier_name",
    "origin",
    "origin_city",
    "dest",
    "dest_city",
)

SURROGATE_KEYS = tuple(role.key for role in ROLES)
FACT_COLUMNS = (*_IDENTITY_COLUMNS, *SURROGATE_KEYS, *_MEASURE_COLUMNS)


def get_source_columns(columns: Sequence[str] = FACT_COLUMNS) -> list[str]:
    """Map fact table columns to their source columns in the feature table."""
    key_to_code = {role.key: role.code for role in ROLES}
    return [key_to_code.get(column, column) for column in columns]


def fact(
    enriched: DataFrame,
    published: DimensionLoader,
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Build the requested ``columns`` of the fact table, replacing each flight's codes with surrogate keys.

    Keys come from the current dimension versions regardless of flight date, and are null for unmatched codes.
    """
    star = StarSchema(
        enriched, lambda dimension: published(dimension).where("is_current")
    )
    return star.described(*(key for key in SURROGATE_KEYS if key in columns)).select(
        *columns
    )


def fact_as_of(
    enriched: DataFrame, published: DimensionLoader, backdate: bool = False
) -> DataFrame:
    """Build the fact table using the dimension versions valid at 00:00 UTC on each flight's date.

    A flight that predates its code's first version gets a null key, unless ``backdate`` removes that
    version's lower validity bound.
    """

    def build_version_lookup(dimension: Dimension) -> LookupTable:
        versions = published(dimension).select(
            dimension.code, dimension.surrogate_key, "valid_from", "valid_to"
        )
        if backdate:
            is_later_version = (
                row_number().over(
                    Window.partitionBy(dimension.code).orderBy("valid_from")
                )
                > 1
            )
            versions = versions.withColumn(
                "valid_from", when(is_later_version, col("valid_from"))
            )
        return LookupTable.of(versions, [dimension.code])

    lookups = map_concurrently(enriched.sparkSession, build_version_lookup, DIMENSIONS)
    as_of = utc_midnight("fl_date")
    is_valid = (isnull("_from") | (col("_from") <= as_of)) & (as_of < col("_to"))
    flights = enriched
    for role in ROLES:
        columns = {
            role.dimension.code: role.code,
            role.dimension.surrogate_key: role.key,
            "valid_from": "_from",
            "valid_to": "_to",
        }
        flights = (
            lookups[role.dimension]
            .select(columns)
            .attach(flights, condition=is_valid)
            .drop("_from", "_to")
        )
    return flights.select(*FACT_COLUMNS)


def denormalize_features(star: StarSchema) -> DataFrame:
    """Return the fact columns with carrier and airport attributes in place of the surrogate keys."""
    return star.described(*_DIMENSION_ATTRIBUTES).select(
        *_IDENTITY_COLUMNS, *_DIMENSION_ATTRIBUTES, *_MEASURE_COLUMNS
    )
