"""Build and publish the silver and gold models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blocktime.concurrency import map_concurrently, run_concurrently
from blocktime.functions.frames import create_local_df
from blocktime.operators import audits, dimensions, facts, marts
from blocktime.operators.dimensions import AIRPORTS, CARRIERS, DIMENSIONS, Dimension
from blocktime.operators.star import DimensionLoader
from blocktime.plans.lookups import update_history
from blocktime.plans.models import (
    CARRIER_MART,
    FACT_TABLE,
    FEATURE_TABLE,
    GOLD_TABLES,
    ROUTE_MART,
    STAGING_VIEWS,
    Models,
    StoredModels,
)
from blocktime.storage.warehouse import Warehouse

STORED_MODELS = (
    AIRPORTS.history_table,
    CARRIERS.history_table,
    FEATURE_TABLE,
    *GOLD_TABLES,
)


def build_warehouse(warehouse: Warehouse, models: Models) -> None:
    """Update the dimension history tables and rebuild all other models. The warehouse may be empty."""
    rebuild_models(
        warehouse,
        models,
        lambda dimension: update_history(
            warehouse, models.lookup(dimension), dimension
        ),
    )


def rebuild_models(
    warehouse: Warehouse, models: Models, load_history: DimensionLoader
) -> None:
    """Publish the staging views and rebuild features, dimensions, fact and marts from their stored upstream models.

    Independent models are built concurrently. If a model fails, its downstream models are skipped
    and keep their existing data.
    """

    def publish_views() -> None:
        for name, build_view in STAGING_VIEWS.items():
            build_view(models).createOrReplaceTempView(name)

    enriched, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(FEATURE_TABLE, models.enriched()),
        lambda: _publish_dimensions(warehouse, load_history),
        publish_views,
    )
    _publish_fact_and_marts(warehouse, enriched)


def build_gold(warehouse: Warehouse, models: Models) -> None:
    """Build only the five gold tables, directly from bronze and without persisting intermediate models."""
    enriched, _ = run_concurrently(
        warehouse.spark,
        lambda: models.enriched(*facts.get_source_columns()),
        lambda: _publish_dimensions(warehouse, models.history),
    )
    _publish_fact_and_marts(warehouse, enriched)


def list_published_models(warehouse: Warehouse) -> DataFrame:
    """Return one row per published model with its layer, kind (table or view) and row count."""
    spark = warehouse.spark
    metadata = [(name, "silver", "view") for name in STAGING_VIEWS]
    metadata += [(name, warehouse.layer(name), "table") for name in STORED_MODELS]
    counts = audits.row_counts(
        {name: spark.table(name) for name, _, _ in metadata}
    ).toDF("model_name", "row_count")
    return create_local_df(
        spark, metadata, "model_name string, layer string, kind string"
    ).join(counts, "model_name")


def _publish_dimensions(warehouse: Warehouse, load_history: DimensionLoader) -> None:
    def publish(dimension: Dimension) -> None:
        warehouse.publish(
            dimension.gold_table, dimensions.publish(load_history(dimension), dimension)
        )

    map_concurrently(warehouse.spark, publish, DIMENSIONS)


def _publish_fact_and_marts(warehouse: Warehouse, enriched: DataFrame) -> None:
    stored_models = StoredModels(warehouse)
    warehouse.publish(FACT_TABLE, facts.fact(enriched, stored_models.published))
    star = stored_models.star()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(CARRIER_MART, marts.carrier_months(star)),
        lambda: warehouse.publish(ROUTE_MART, marts.route_months(star)),
    )
