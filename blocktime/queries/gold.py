"""Build the gold layer's dimensions, fact table and marts, individually or together.

All are built from a ``folder`` of bronze inputs. The point-in-time and denormalized fact table variants
can also be built from the feature table of an existing warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blocktime.operators import dimensions, facts
from blocktime.operators.dimensions import AIRPORTS, CARRIERS, Dimension
from blocktime.plans import build, ingest, refresh
from blocktime.plans.models import (
    CARRIER_MART,
    FACT_TABLE,
    ROUTE_MART,
    Models,
    open_models,
)
from blocktime.sources.inputs import InputReader
from blocktime.storage.warehouse import Warehouse


def _publish_dimension(
    spark: SparkSession, folder: str, location: str | None, dimension: Dimension
) -> DataFrame:
    versions_df = Models.over(spark, folder).published(dimension)
    return dimensions.format_validity_bounds(
        Warehouse(spark, location).store(dimension.gold_table, versions_df)
    )


def dim_airports(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite the airport dimension. Validity bounds are stored as timestamps and returned as UTC strings."""
    return _publish_dimension(spark, folder, location, AIRPORTS)


def dim_carriers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite the carrier dimension. Validity bounds are stored as timestamps and returned as UTC strings."""
    return _publish_dimension(spark, folder, location, CARRIERS)


def build_fact(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite the fact table with completed flights, their features and the current dimension surrogate keys."""
    return Warehouse(spark, location).store(
        FACT_TABLE, Models.over(spark, folder).fact()
    )


def build_fact_as_of(
    spark: SparkSession, folder: str, backdate: bool = False
) -> DataFrame:
    """Build the fact table with the surrogate keys of the dimension versions valid on each flight's date."""
    models = open_models(spark, folder)
    return facts.fact_as_of(
        models.enriched(*facts.get_source_columns()), models.published, backdate
    )


def ml_training_features(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite the denormalized training table, which has names and cities instead of the star schema's keys."""
    models = open_models(spark, folder)
    denormalized_df = facts.denormalize_features(
        models.star(models.enriched(*facts.get_source_columns()))
    )
    return Warehouse(spark, location).store("ml_training_features", denormalized_df)


def carrier_monthly_performance(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite the carrier mart: flight count, mean delays and delay rate per carrier and month."""
    return Warehouse(spark, location).store(
        CARRIER_MART, Models.over(spark, folder).carrier_mart()
    )


def route_delay_trends(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite the route mart: flight count, mean arrival delay and congestion per directed route and month."""
    return Warehouse(spark, location).store(
        ROUTE_MART, Models.over(spark, folder).route_mart()
    )


def build_warehouse(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Build and publish all silver and gold models, and return their names and row counts."""
    warehouse = Warehouse(spark, location)
    build.build_warehouse(warehouse, Models.over(spark, folder))
    return build.list_published_models(warehouse)


def monthly_refresh(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    as_of: datetime = datetime(2026, 7, 1),
) -> DataFrame:
    """Load missing months, then rebuild and test the warehouse. Return the carrier mart; ``run_log`` has the status.

    A new warehouse seeds its bronze table from the ``flights_raw`` input.
    """
    warehouse = Warehouse(spark, location)
    inputs = InputReader(spark, folder)
    ingest.register_existing_flights(warehouse, inputs.path(ingest.BRONZE_FLIGHTS))
    refresh.monthly_refresh(
        warehouse, inputs.read("flight_archives"), as_of, extracts=inputs.read
    )
    return warehouse.read(CARRIER_MART)
