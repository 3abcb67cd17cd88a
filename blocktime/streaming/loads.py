"""Streaming jobs that load the bronze and silver layers and publish individual flights."""

from __future__ import annotations

import operator
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from blocktime.concurrency import run_concurrently
from blocktime.functions.clock import MONTH_COLUMNS, flight_month_start
from blocktime.functions.measures import SEVERE_THRESHOLD_MINUTES
from blocktime.operators import staging
from blocktime.operators.joins import join_null_safe
from blocktime.operators.quality import FACT_CHECKS
from blocktime.operators.staging import FLIGHT_KEY
from blocktime.operators.star import CARRIER, ORIGIN, DimensionLoader, StarSchema
from blocktime.plans import ingest
from blocktime.storage.table import BatchId
from blocktime.storage.warehouse import Warehouse
from blocktime.streaming.job import StreamJob

# Maximum open file writers per task, one per month. Spark falls back to sorting only in tasks that exceed it.
_MAX_OPEN_MONTHS = 48


def ingest_archives(warehouse: Warehouse, landing_df: DataFrame) -> StreamJob:
    """Append each archive's records to bronze as it lands, even if its month already has data.

    Archives that the monthly job loaded before the stream started are skipped.
    """
    filter_new_archives = ingest.build_new_archives_filter(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        ingest.append_archives(
            warehouse, filter_new_archives(batch_df), datetime.now(UTC), batch_id
        )

    return StreamJob(warehouse, "ingest_archives", landing_df, write_batch)


def get_ingested_months(warehouse: Warehouse) -> DataFrame:
    """Return the number of bronze records and distinct source archives per month."""
    by_month = warehouse.read(ingest.BRONZE_FLIGHTS).groupBy("year", "month")
    return by_month.agg(count("*"), count_distinct("archive_id")).toDF(
        *MONTH_COLUMNS, "flight_count", "archives"
    )


def stage_and_monitor(
    warehouse: Warehouse, raw_df: DataFrame, load_dimension: DimensionLoader
) -> StreamJob:
    """Append incoming records to the completed and disrupted tables, and track data quality counts per load."""
    quality_flags = {
        name: when(condition, 1).otherwise(0)
        for name, condition in _build_quality_conditions().items()
    }

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("loaded_at").agg(
            *(F.sum(name).alias(name) for name in quality_flags)
        )

    def update_load_monitor(batch_df: DataFrame, batch_id: BatchId) -> None:
        flagged_df = (
            StarSchema(batch_df, load_dimension)
            .described("origin", "dest")
            .withColumns(quality_flags)
        )
        warehouse.table("load_monitor").merge(
            flagged_df.select("loaded_at", *quality_flags), sum_counts, batch_id
        )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Micro-batches run in the stream's cloned session, so this setting does not affect other jobs.
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_MONTHS
        )
        staged_df = batch_df.where(staging.has_required_fields())
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("completed_flights").append(
                staging.completed(staged_df), batch_id
            ),
            lambda: warehouse.table("disrupted_flights").append(
                staging.disrupted(staged_df), batch_id
            ),
            lambda: update_load_monitor(batch_df, batch_id),
        )

    return StreamJob(
        warehouse,
        "stage_and_monitor",
        staging.rename_flight_columns(raw_df, "loaded_at"),
        write_batch,
    )


def _build_quality_conditions() -> dict[str, Column]:
    """Return the condition for each load monitor count. Unknown airport codes must already be set to null."""
    has_required_fields = staging.has_required_fields()
    is_completed = has_required_fields & ~staging.is_disrupted()
    is_out_of_range = reduce(
        operator.or_,
        (check.fails() for check in FACT_CHECKS if check.name == "accepted_range"),
    )
    return {
        "raw_rows": lit(True),
        "dropped_rows": ~has_required_fields,
        "completed_rows": is_completed,
        "disrupted_rows": has_required_fields & staging.is_disrupted(),
        "unknown_airport_rows": is_completed & (isnull("origin") | isnull("dest")),
        "out_of_range_rows": is_completed & is_out_of_range,
    }


def get_load_statuses(warehouse: Warehouse) -> DataFrame:
    """Return each load's counts and status: fail for out-of-range values, warn for unknown airports, else pass."""
    status = when(col("out_of_range_rows") > 0, "fail").when(
        col("unknown_airport_rows") > 0, "warn"
    )
    return warehouse.read("load_monitor").withColumn("status", status.otherwise("pass"))


def severe_delay_feed(
    warehouse: Warehouse, raw_df: DataFrame, load_dimension: DimensionLoader
) -> StreamJob:
    """Append each severely delayed flight to the feed exactly once, no matter how late a duplicate arrives.

    Without a watermark, Spark's streaming deduplication would keep every key in state indefinitely. The feed
    already holds those keys, so each batch is anti-joined against the feed's matching month partitions instead.
    """
    feed = warehouse.table("severe_delay_feed")

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        enriched_df = (
            StarSchema(batch_df, load_dimension)
            .matched(CARRIER, ORIGIN)
            .described("carrier_name", "origin_airport")
        )
        flights_df = enriched_df.drop("flight_id").distinct()
        if feed.exists():
            flights_df = join_null_safe(
                flights_df,
                feed.partitions_of(batch_df).select(*FLIGHT_KEY),
                FLIGHT_KEY,
                "left_anti",
            )
        feed.append(feed.clustered(flights_df), batch_id)

    severe_df = staging.completed(staging.stage_flights(raw_df)).where(
        col("arr_delay") >= SEVERE_THRESHOLD_MINUTES
    )
    return StreamJob(
        warehouse,
        "severe_delay_feed",
        severe_df.select("flight_id", *FLIGHT_KEY, flight_month_start()),
        write_batch,
    )


def get_severe_delays(warehouse: Warehouse) -> DataFrame:
    """Return the flights published so far, with carrier and origin names as of publication."""
    return warehouse.read("severe_delay_feed").drop("fl_month")
