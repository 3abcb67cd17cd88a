"""Flight coverage in the fact table and marts, and the unmatched dimension codes that reduce it.

Flights are pre-aggregated by code before joining to a dimension, so no join here has a hot key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from blocktime.functions.clock import MONTH_COLUMNS, utc_midnight
from blocktime.functions.frames import union_all
from blocktime.operators import staging
from blocktime.operators.dimensions import DIMENSIONS, Dimension
from blocktime.operators.star import CARRIER, ROLES, DimensionLoader
from blocktime.storage.scratch import checkpoint

_ROLE_CODE_KEY = ["code_role", "code"]


def status_counts(raw_flights: DataFrame) -> DataFrame:
    """Count bronze records by staging ``status``."""
    return (
        staging.rename_flight_columns(raw_flights)
        .groupBy(_staging_status())
        .agg(count("*").alias("row_count"))
    )


def reconcile_layers(
    raw_flights: DataFrame, load_dimension: DimensionLoader
) -> DataFrame:
    """Reconcile monthly row counts across bronze, staging, fact and marts. ``load_dimension`` must return unique codes."""
    counts = (
        staging.rename_flight_columns(raw_flights)
        .groupBy(*MONTH_COLUMNS, _staging_status(), *(role.code for role in ROLES))
        .count()
    )
    for role in ROLES:
        known_codes = (
            load_dimension(role.dimension)
            .select(role.dimension.code, lit(True))
            .toDF(role.code, f"{role.name}_known")
        )
        counts = counts.join(known_codes, role.code, "left")

    status = col("status")
    layer_conditions = {
        "raw_rows": lit(True),
        "staged_rows": status != "dropped",
        "fact_rows": status == "completed",
        "disrupted_rows": status == "disrupted",
        "unclassified_rows": status == "unclassified",
        "carrier_mart_flights": (status == "completed") & col("carrier_known"),
        "route_mart_flights": (status == "completed")
        & col("origin_known")
        & col("dest_known"),
    }
    return counts.groupBy(*MONTH_COLUMNS).agg(*_conditional_counts(layer_conditions))


def find_unmatched_codes(
    flights: DataFrame, load_dimension: DimensionLoader
) -> DataFrame:
    """Return codes missing from the dimensions, per role, with their flight count, share and date range."""
    code_usage = checkpoint(
        _unpivot_codes_by_role(flights, "fl_date")
        .groupBy(*_ROLE_CODE_KEY)
        .agg(
            count("*").alias("flights"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
        )
    )
    total_flights = (
        code_usage.where(col("code_role") == CARRIER.name)
        .agg(F.sum("flights"))
        .scalar()
    )
    share = (col("flights") / total_flights).alias("share")
    unmatched_codes = code_usage.join(
        _union_dimensions_by_role(load_dimension), _ROLE_CODE_KEY, "left_anti"
    )
    return unmatched_codes.select(
        *_ROLE_CODE_KEY, "flights", share, "first_date", "last_date"
    )


def as_of_coverage(flights: DataFrame, load_dimension: DimensionLoader) -> DataFrame:
    """Count flights per month and role that would keep, change or lose their surrogate key in a point-in-time join.

    A code's published versions are contiguous, so only the first and current versions need to be checked.
    """
    validity_ranges = (
        _union_dimensions_by_role(load_dimension, "valid_from", "valid_to")
        .groupBy(*_ROLE_CODE_KEY)
        .agg(
            F.min("valid_from").alias("first"),
            F.max("valid_from").alias("current"),
            F.max("valid_to").alias("end"),
        )
    )
    daily_counts = (
        _unpivot_codes_by_role(flights, *MONTH_COLUMNS, "fl_date")
        .groupBy(*MONTH_COLUMNS, "fl_date", *_ROLE_CODE_KEY)
        .count()
    )

    as_of = utc_midnight("fl_date")
    history_start = col("first")
    current_start = col("current")
    history_end = col("end")
    outcomes = {
        "same_version": (as_of >= current_start) & (as_of < history_end),
        "other_version": (as_of >= history_start) & (as_of < current_start),
        "before_history": (as_of < history_start) | (as_of >= history_end),
        "unknown_code": history_start.isNull(),
    }
    return (
        daily_counts.join(validity_ranges, _ROLE_CODE_KEY, "left")
        .groupBy(*MONTH_COLUMNS, "code_role")
        .agg(*_conditional_counts(outcomes))
    )


def _staging_status() -> Column:
    """Classify a record by its staging outcome."""
    return (
        when(~staging.has_required_fields(), "dropped")
        .when(staging.is_disrupted(), "disrupted")
        .when(~staging.is_disrupted(), "completed")
        .otherwise("unclassified")
        .alias("status")
    )


def _conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Build one conditional sum of the ``count`` column per named condition."""
    return [
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]


def _unpivot_codes_by_role(flights: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each flight into three rows, one ``code`` per ``code_role``."""
    return flights.unpivot(
        list(id_columns),
        [col(role.code).alias(role.name) for role in ROLES],
        *_ROLE_CODE_KEY,
    )


def _union_dimensions_by_role(
    load_dimension: DimensionLoader, *extra_columns: str
) -> DataFrame:
    """Union both dimensions under a common ``code`` column, repeating each row per applicable ``code_role``."""

    def explode_roles(dimension: Dimension) -> DataFrame:
        roles = lit([role.name for role in ROLES if role.dimension is dimension])
        return (
            load_dimension(dimension)
            .select(explode(roles), dimension.code, *extra_columns)
            .toDF(*_ROLE_CODE_KEY, *extra_columns)
        )

    return union_all(map(explode_roles, DIMENSIONS))
