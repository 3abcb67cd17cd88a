"""Streaming job entry points. Each call processes all available input, and the next resumes where it stopped.

Flight record streams read from a ``folder`` of bronze inputs or from a warehouse's bronze table. If ``every`` is
set to a trigger interval such as ``"5 minutes"``, the job polls for new input files and blocks until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blocktime.plans.ingest import BRONZE_FLIGHTS
from blocktime.plans.models import open_models
from blocktime.sources.inputs import InputReader, create_file_stream_reader
from blocktime.storage.warehouse import Warehouse
from blocktime.streaming import loads, totals


def _read_flight_stream(
    spark: SparkSession, folder: str, every: str | None
) -> DataFrame:
    bronze = Warehouse(spark, folder).table(BRONZE_FLIGHTS)
    if not bronze.exists():
        return InputReader(spark, folder).stream(BRONZE_FLIGHTS)
    if every:
        raise ValueError(
            "A stream over a warehouse sees only the loads completed before it starts; run it after each"
        )
    return bronze.stream(lambda: create_file_stream_reader(spark))


def stream_ingest_archives(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load every landed archive into bronze exactly once. Returns the record and archive counts per month."""
    warehouse = Warehouse(spark, location)
    loads.ingest_archives(
        warehouse, InputReader(spark, folder).stream("flight_archives")
    ).run(every)
    return loads.get_ingested_months(warehouse)


def stream_stage_and_monitor(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stage records into the completed and disrupted tables. Returns each load's data quality counts and status."""
    warehouse = Warehouse(spark, location)
    loads.stage_and_monitor(
        warehouse,
        _read_flight_stream(spark, folder, every),
        open_models(spark, folder).known,
    ).run(every)
    return loads.get_load_statuses(warehouse)


def stream_severe_delay_feed(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish flights that arrived at least an hour late, deduplicating redelivered records."""
    warehouse = Warehouse(spark, location)
    loads.severe_delay_feed(
        warehouse,
        _read_flight_stream(spark, folder, every),
        open_models(spark, folder).current,
    ).run(every)
    return loads.get_severe_delays(warehouse)


def stream_carrier_monthly(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the carrier mart, including late-arriving months."""
    warehouse = Warehouse(spark, location)
    totals.carrier_monthly(warehouse, _read_flight_stream(spark, folder, every)).run(
        every
    )
    return totals.carrier_mart(warehouse, open_models(spark, folder).current)


def stream_origin_hour_density(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain departure counts and delays per airport, date and scheduled hour."""
    warehouse = Warehouse(spark, location)
    totals.origin_hour_density(
        warehouse, _read_flight_stream(spark, folder, every)
    ).run(every)
    return totals.origin_hours(warehouse)


def stream_carrier_trailing_days(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the mean arrival delay over the prior 90 days for each carrier and date."""
    warehouse = Warehouse(spark, location)
    totals.carrier_trailing_days(
        warehouse, _read_flight_stream(spark, folder, every)
    ).run(every)
    return totals.compute_trailing_delays(warehouse)


def stream_aircraft_state(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each aircraft's latest leg, which provides the previous-leg delay for its next flight."""
    warehouse = Warehouse(spark, location)
    totals.aircraft_state(warehouse, _read_flight_stream(spark, folder, every)).run(
        every
    )
    return totals.last_legs(warehouse)
