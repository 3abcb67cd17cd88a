"""Incremental tables, maintained by merging batches of loads in order.

``folder`` is either a built warehouse or a folder of bronze inputs. Subsequent calls with the same
``location`` merge only newly arrived records, including the remainder of a partial load and backdated loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blocktime.plans import increments
from blocktime.plans.increments import (
    FLIGHT_FEATURES,
    LATEST_FLIGHTS,
    ROUTE_MONTHS,
    amendment,
    iter_pending_batches,
)
from blocktime.plans.models import open_models
from blocktime.storage.warehouse import Warehouse

# Load timestamps (UTC) that mark the boundaries between batches.
BATCH_BOUNDS = (datetime(2026, 1, 1), datetime(2026, 5, 1))


def upsert_corrected_flights(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    bounds: Sequence[datetime] = BATCH_BOUNDS,
) -> DataFrame:
    """Upsert duplicate and corrected records, keeping only the latest record for each flight."""
    warehouse = Warehouse(spark, location)
    staged_df = open_models(spark, folder).staged("loaded_at")
    if backfill := amendment(warehouse.table(LATEST_FLIGHTS), staged_df):
        increments.backfill_flight_records(warehouse, backfill)
    for _, batch, batch_df in iter_pending_batches(
        warehouse.table(LATEST_FLIGHTS), staged_df, bounds
    ):
        increments.merge_flight_records(warehouse, batch_df, batch)
    return increments.latest_flights(warehouse)


def upsert_route_months(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    bounds: Sequence[datetime] = BATCH_BOUNDS,
) -> DataFrame:
    """Merge each batch into the monthly route aggregates, rewriting only the months present in the batch."""
    warehouse = Warehouse(spark, location)
    models = open_models(spark, folder)
    completed_df = models.completed("loaded_at")
    if backfill := amendment(warehouse.table(ROUTE_MONTHS), completed_df):
        increments.backfill_route_months(warehouse, backfill, bounds)
    for batch_no, batch, batch_df in iter_pending_batches(
        warehouse.table(ROUTE_MONTHS), completed_df, bounds
    ):
        increments.merge_route_months(warehouse, batch_df, batch, batch_no)
    return increments.route_months(warehouse, models.known)


def refresh_features_incrementally(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    bounds: Sequence[datetime] = BATCH_BOUNDS,
) -> DataFrame:
    """Update the window features for new and late-arriving records without recomputing earlier months."""
    warehouse = Warehouse(spark, location)
    completed_df = open_models(spark, folder).completed("loaded_at")
    if backfill := amendment(warehouse.table(FLIGHT_FEATURES), completed_df):
        increments.merge_features(
            warehouse, backfill.rows, backfill.batch, backfill.due
        )
    for _, batch, batch_df in iter_pending_batches(
        warehouse.table(FLIGHT_FEATURES), completed_df, bounds
    ):
        increments.merge_features(warehouse, batch_df, batch)
    return increments.flight_features(warehouse)
