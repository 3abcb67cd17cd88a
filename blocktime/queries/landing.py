"""Inspect and read source files, and ingest them into the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blocktime.functions.frames import create_local_df, union_all
from blocktime.operators import audits, staging
from blocktime.operators.dimensions import AIRPORTS, CARRIERS
from blocktime.operators.taxiing import TAXI_COLUMNS, summarize_taxi_times
from blocktime.plans import ingest, landing, lookups
from blocktime.schemas import FLIGHT_SCHEMA
from blocktime.sources import archives, downloads, flight_files, headers
from blocktime.sources.flight_files import FlightFiles
from blocktime.sources.inputs import InputReader
from blocktime.storage.warehouse import Warehouse

# Run times (UTC) for an initial load, an incremental load and a rerun of the incremental load.
INGEST_RUN_TIMES = (datetime(2025, 12, 1), datetime(2026, 7, 1), datetime(2026, 7, 1))


def _read_archives(spark: SparkSession, folder: str) -> DataFrame:
    return InputReader(spark, folder).read("flight_archives")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return InputReader(spark, folder).read("flight_csv_lines")


def _read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return InputReader(spark, folder).read("lookup_downloads")


def classify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Classify payloads as archives, data or web pages by their leading bytes, regardless of name or status."""
    return downloads.classify(
        _read_archives(spark, folder), _read_downloads(spark, folder)
    )


def landing_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the compressed and uncompressed sizes of the landed archives."""
    return archives.build_size_report(
        archives.inspect_payloads(_read_archives(spark, folder))
    )


def copied_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate archives landed under a different path, whose records would be double-counted."""
    return archives.copies(_read_archives(spark, folder))


def list_landed_files(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Extract all archives to the warehouse's landing folder, and list the archives and their members with sizes."""
    return landing.unpack_archives(
        Warehouse(spark, location), _read_archives(spark, folder)
    )


def list_files(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Extract the archives, then list every file in the folder with its file system size and modification time."""
    warehouse = Warehouse(spark, location)
    landing.unpack_archives(warehouse, _read_archives(spark, folder))
    files_df = archives.list_files(landing.get_unpacked_folder(warehouse))
    return files_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "length AS size_bytes",
        "modified",
    )


def scan_csv(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Extract the archives, then read the extracted flight files into one typed DataFrame."""
    warehouse = Warehouse(spark, location)
    landing.unpack_archives(warehouse, _read_archives(spark, folder))
    return landing.read_unpacked_records(warehouse)


def scan_zipped_csv(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Read typed flight records from all valid archives. Invalid archives are logged to ``rejected_archives``."""
    scan = archives.scan_archives(_read_archives(spark, folder))
    ingest.log_rejected_archives(Warehouse(spark, location), scan, datetime.now(UTC))
    return scan.records


def ingest_all_columns(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load every source flight column into ``flights_all_columns``, and return control totals per column."""
    loaded_df = ingest.load_all_columns(
        Warehouse(spark, location), _read_archives(spark, folder), datetime.now(UTC)
    )
    return audits.control_totals(loaded_df)


def airport_taxi_times(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize taxi-out and taxi-in minutes of completed flights in the archives, per airport and scheduled hour."""
    map_columns = partial(headers.by_letters, tuple(TAXI_COLUMNS))
    records_df = archives.scan_archives(
        _read_archives(spark, folder), FLIGHT_SCHEMA | TAXI_COLUMNS, map_columns
    ).records
    staged_df = staging.stage_flights(
        records_df.withColumn("flight_id", lit(None)), *TAXI_COLUMNS
    )
    return summarize_taxi_times(staging.completed(staged_df))


def keep_fetched_archives(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    run_times: Sequence[datetime] = INGEST_RUN_TIMES,
) -> DataFrame:
    """Fetch the available archives into the landing folder as of each run time, and return each run's results."""
    available_df = _read_archives(spark, folder)
    archive_folder = landing.get_archive_folder(Warehouse(spark, location))
    return union_all(
        landing.fetch_missing_archives(available_df, archive_folder, as_of).select(
            lit(run_no).alias("run_no"), "*"
        )
        for run_no, as_of in enumerate(run_times, 1)
    )


def scan_flight_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed flight records from all uncompressed source files, parsing each file with its own header."""
    return FlightFiles(_lines(spark, folder)).records()


def validate_csv_files(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Count missing columns, malformed lines and valid lines per file. Write malformed lines to ``faulty_lines``."""
    files = FlightFiles(_lines(spark, folder))
    return files.validation(
        Warehouse(spark, location).store("faulty_lines", files.faulty_lines())
    )


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types from all of its values, to detect schema drift between files."""
    return FlightFiles(_lines(spark, folder)).inferred_types()


def sanitize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Convert source column names to valid table column names, and flag any resulting collisions."""
    return flight_files.sanitize_column_names(_lines(spark, folder))


def load_airport_lookup(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite the bronze airport lookup table with the latest valid download."""
    return lookups.load_lookup(
        Warehouse(spark, location), _read_downloads(spark, folder), AIRPORTS
    )


def load_carrier_lookup(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Overwrite the bronze carrier lookup table with the latest valid download."""
    return lookups.load_lookup(
        Warehouse(spark, location), _read_downloads(spark, folder), CARRIERS
    )


def refresh_stored_lookups(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply every download attempt to the two lookup tables, keeping the last valid version if a download failed."""
    return lookups.apply_downloads(
        Warehouse(spark, location), _read_downloads(spark, folder)
    )


def ingest_missing_months(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    run_times: Sequence[datetime] = INGEST_RUN_TIMES,
) -> DataFrame:
    """Run the monthly load as of each run time, and return the number of rows added per run and month."""
    warehouse = Warehouse(spark, location)
    archives_df = _read_archives(spark, folder)
    load_counts = [
        (run_no, *month, row_count)
        for run_no, as_of in enumerate(run_times, 1)
        for month, row_count in ingest.ingest_missing_months(
            warehouse, archives_df, as_of
        ).rows_added.items()
    ]
    return create_local_df(
        spark,
        load_counts,
        "run_no int, flight_year int, flight_month int, rows_added bigint",
    )
