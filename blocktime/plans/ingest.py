"""Ingestion of flight archives into the bronze table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
)

from blocktime.concurrency import run_concurrently
from blocktime.functions.clock import MONTH_COLUMNS, to_utc, utc_literal
from blocktime.functions.frames import create_local_df, quoted
from blocktime.functions.names import add_extra_columns
from blocktime.operators import audits
from blocktime.operators.joins import LookupTable
from blocktime.plans import landing
from blocktime.plans.landing import Month
from blocktime.schemas import FLIGHT_SCHEMA, INPUT_TABLES
from blocktime.sources import archives, downloads
from blocktime.sources.archive_batches import SOURCE
from blocktime.storage.table import BatchId, Table
from blocktime.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

BRONZE_FLIGHTS = "flights_raw"
ALL_COLUMNS = "flights_all_columns"
BRONZE_COLUMNS = {**INPUT_TABLES[BRONZE_FLIGHTS], "archive_id": "bigint"}

# Bronze and its archive manifest both keep a load counter under this key, which shows whether they are in sync.
_LOADS = "archive loads"
_LOADED_ARCHIVES = "loaded_archives"
# New record IDs are allocated where a gap of 2 ** _ID_GAP_BITS IDs is free.
_ID_GAP_BITS = 60


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingest run. Unpublished months and unreadable archives are retried on the next run."""

    rows_added: dict[Month, int]
    unpublished_months: list[Month]
    unreadable_archives: int


def ingest_missing_months(
    warehouse: Warehouse,
    landed: DataFrame | str,
    as_of: datetime,
    first_month: date = audits.FIRST_MONTH,
    more_columns: Mapping[str, str] | None = None,
) -> IngestReport:
    """Load the archives that had landed by ``as_of`` for the months missing from bronze.

    The same call handles the initial load, the monthly run and a rerun. A month that has any record is
    never reloaded. All months of a run are committed atomically, so an interrupted run is safe to retry.

    ``landed`` can also be a URL template with ``{year}`` and ``{month}`` placeholders. The archives
    of the missing months are then downloaded, and the valid ones are saved to the landing folder.

    On the initial load, ``more_columns`` can map extra source column names to types. Later loads reuse that schema.
    """
    missing, filter_new_archives = run_concurrently(
        warehouse.spark,
        lambda: missing_months(warehouse, as_of, first_month),
        lambda: build_new_archives_filter(warehouse),
    )
    is_remote = isinstance(landed, str)
    if is_remote:
        landed = _fetch_archives(warehouse, landed, missing).withColumn(
            "landed_at", utc_literal(as_of)
        )
    available = landed.where(col("landed_at") <= utc_literal(as_of))
    # An archive whose records all belong to other months leaves its own month missing, but must not be loaded twice.
    pending = landing.with_month_from_path(filter_new_archives(available)).where(
        landing.is_in_months(missing)
    )
    scan = archives.scan_archives(
        pending, _resolve_bronze_schema(warehouse, more_columns)
    )
    valid_archives = scan.verdicts.where("has_csv")
    unreadable_count = scan.unreadable
    published = {
        (year, month): count
        for year, month, count in sorted(
            valid_archives.groupBy(*MONTH_COLUMNS).sum("records").collect()
        )
    }
    rows_added = {month: count for month, count in published.items() if count}

    if is_remote and published:
        archives_to_save = pending.where(
            landing.is_in_months(published) & ~col("is_kept")
        )
        landing.save_archives(archives_to_save, landing.get_archive_folder(warehouse))
    jobs = []
    if unreadable_count:
        jobs.append(
            lambda: log_rejected_archives(
                warehouse, scan, as_of, BatchId(f"ingest as of {as_of.isoformat()}")
            )
        )
    if rows_added:
        jobs.append(lambda: _append_to_bronze(warehouse, scan, as_of))
    run_concurrently(warehouse.spark, *jobs)
    report = IngestReport(
        rows_added,
        [month for month in missing if month not in published],
        unreadable_count,
    )
    log.info(
        "Added %d records for %d months", sum(rows_added.values()), len(rows_added)
    )
    if report.unpublished_months or unreadable_count:
        log.warning(
            "Left for the next run: months %s, %d unreadable archives",
            report.unpublished_months,
            unreadable_count,
        )
    return report


def missing_months(
    warehouse: Warehouse, as_of: datetime, first_month: date = audits.FIRST_MONTH
) -> list[Month]:
    """Return the months from ``first_month`` through ``as_of`` that have no records in bronze, including gaps."""
    expected = landing.list_months_through(as_of, first_month)
    bronze = warehouse.table(BRONZE_FLIGHTS)
    if not bronze.exists():
        return expected
    loaded = (
        audits.loaded_months(bronze.read())
        .where(landing.is_in_months(expected))
        .collect()
    )
    return [month for month in expected if month not in loaded]


def build_new_archives_filter(warehouse: Warehouse) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters out the archives that currently have records in bronze.

    Their IDs come from a small manifest table. Bronze is only scanned if a run stopped between writing it and the manifest.
    """
    bronze = warehouse.table(BRONZE_FLIGHTS)
    if not bronze.exists() or bronze.marks().get(_LOADS) == 0:
        return lambda landed: landed
    archive_ids = warehouse.read(
        _LOADED_ARCHIVES if _is_archive_manifest_current(warehouse) else BRONZE_FLIGHTS
    ).select("archive_id")
    loaded = LookupTable.of(archive_ids.dropna().distinct(), ["archive_id"])
    return lambda landed: loaded.attach(landed, "left_anti", salt_by="archive_id")


def register_existing_flights(warehouse: Warehouse, path: str) -> None:
    """Register existing flight data as the bronze table if there is none yet. The files are read in place."""
    bronze = warehouse.table(BRONZE_FLIGHTS)
    if not bronze.exists():
        has_archive_id = "archive_id" in warehouse.spark.read.parquet(path).columns
        bronze.link(path, BRONZE_COLUMNS, BatchId(_LOADS, int(has_archive_id)))


def append_archives(
    warehouse: Warehouse,
    landed: DataFrame,
    load_time: datetime,
    batch_id: BatchId | None = None,
) -> None:
    """Atomically append the records of all valid archives to bronze, and log the rejected archives."""
    scan = archives.scan_archives(landed, _resolve_bronze_schema(warehouse))
    run_concurrently(
        warehouse.spark,
        lambda: _append_to_bronze(warehouse, scan, load_time, batch_id),
        lambda: log_rejected_archives(warehouse, scan, load_time, batch_id),
    )


def load_all_columns(
    warehouse: Warehouse, landed: DataFrame, load_time: datetime
) -> DataFrame:
    """Overwrite the wide bronze table with the records of all valid archives, using the union of their columns.

    Schema inference needs a full pass over the data, so this reads the archives twice.
    """
    scan = archives.scan_archives(
        landed, archives.infer_source_schema(landed), id_column=SOURCE
    )
    log_rejected_archives(warehouse, scan, load_time)
    return warehouse.publish(
        ALL_COLUMNS, warehouse.table(ALL_COLUMNS).clustered(scan.records.drop(SOURCE))
    )


def log_rejected_archives(
    warehouse: Warehouse,
    scan: archives.ScanResult,
    checked_at: datetime,
    batch_id: BatchId | None = None,
) -> None:
    """Append the archives that failed validation to the audit table ``rejected_archives``."""
    rejected = scan.verdicts.where("problem IS NOT NULL").select(
        "archive_id", "file_path", "landed_at", "problem"
    )
    warehouse.table("rejected_archives").append(
        rejected.withColumn("checked_at", utc_literal(checked_at)), batch_id
    )


def _resolve_bronze_schema(
    warehouse: Warehouse, more_columns: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the flight schema plus ``more_columns``, which defaults to the extra columns already in bronze."""
    bronze = warehouse.table(BRONZE_FLIGHTS)
    if not more_columns and bronze.exists():
        more_columns = {
            name: dtype
            for name, dtype in bronze.columns().items()
            if name not in BRONZE_COLUMNS
        }
    return add_extra_columns(FLIGHT_SCHEMA, more_columns or {})


def _append_to_bronze(
    warehouse: Warehouse,
    scan: archives.ScanResult,
    load_time: datetime,
    batch_id: BatchId | None = None,
) -> None:
    """Append records to bronze. IDs are assigned after the last shuffle, so task retries cannot produce duplicate IDs."""
    bronze = warehouse.table(BRONZE_FLIGHTS)
    manifest_was_current = _is_archive_manifest_current(warehouse)
    if batch_id and bronze.has(batch_id):
        return
    first_id, epoch_seconds = _get_next_id_and_load_time(bronze, load_time)
    records = bronze.clustered(scan.records).withColumns(
        {
            "flight_id": monotonically_increasing_id() + first_id,
            "loaded_at": timestamp_seconds(lit(epoch_seconds)),
        }
    )
    load_id = BatchId(
        _LOADS,
        bronze.marks().get(_LOADS, 0) + 1,
        {batch_id.source: batch_id.number} if batch_id else {},
    )
    bronze.append(
        records.select(*map(quoted, BRONZE_COLUMNS | dict(records.dtypes))), load_id
    )
    loaded = (
        scan.verdicts.where("has_csv AND records > 0")
        if manifest_was_current
        else bronze.read()
    )
    warehouse.table(_LOADED_ARCHIVES).append(
        loaded.select("archive_id").distinct(), load_id
    )


def _is_archive_manifest_current(warehouse: Warehouse) -> bool:
    bronze = warehouse.table(BRONZE_FLIGHTS)
    return not bronze.exists() or bronze.marks().get(_LOADS) == warehouse.table(
        _LOADED_ARCHIVES
    ).marks().get(_LOADS, 0)


def _fetch_archives(
    warehouse: Warehouse, url_template: str, months: Collection[Month]
) -> DataFrame:
    """Return the archives saved in the landing folder (flagged ``is_kept``), plus downloads for any ``months`` it lacks."""
    if "{year" not in url_template or "{month" not in url_template:
        raise ValueError(f"{url_template} must have both {{year}} and {{month}} in it")
    saved = landing.with_month_from_path(
        landing.read_saved_archives(landing.get_archive_folder(warehouse))
    )
    missing = set(months) - set(saved.select(*MONTH_COLUMNS).distinct().collect())
    paths_by_url = {
        url_template.format(year=year, month=month): f"flights_{year}_{month:02}.zip"
        for year, month in missing
    }
    responses = downloads.fetch(warehouse.spark, paths_by_url)
    for url, status in (
        responses.where("http_status IS DISTINCT FROM 200")
        .select("url", "http_status")
        .collect()
    ):
        log.warning("%s is not available: %s", url, status or "no answer")
    with_paths = responses.join(
        create_local_df(
            warehouse.spark, paths_by_url.items(), "url string, file_path string"
        ),
        "url",
    )
    downloaded = with_paths.where("http_status = 200").select(
        xxhash64("url"), "file_path", "payload", lit(False)
    )
    return saved.select(
        "archive_id", "file_path", "payload", lit(True).alias("is_kept")
    ).union(downloaded)


def _get_next_id_and_load_time(bronze: Table, load_time: datetime) -> tuple[int, int]:
    """Return the first record ID of the next load and its load time in epoch seconds.

    Both increase monotonically, so the table's newest rows hold the current maximums. The time increases
    even for a rerun or a backdated load, because incremental merges only read rows after their watermark.
    """
    epoch_seconds = int(to_utc(load_time).timestamp())
    if not bronze.exists():
        return 1, epoch_seconds
    id_ranges = bronze.newest_rows().groupBy(shiftright("flight_id", _ID_GAP_BITS))
    range_stats = id_ranges.agg(
        F.max("flight_id"), F.max(unix_seconds("loaded_at"))
    ).collect()
    max_id_by_range = {range_index: max_id for range_index, max_id, _ in range_stats}
    return _find_next_free_id(max_id_by_range), max(
        [epoch_seconds, *(last_load + 1 for *_, last_load in range_stats if last_load)]
    )


def _find_next_free_id(max_id_by_range: Mapping[int, int]) -> int:
    """Return the highest ID plus one, or the start of a lower gap if externally registered flights leave no room above."""
    unavailable_ranges = {*max_id_by_range, 2 ** (63 - _ID_GAP_BITS)}
    ids_before_gaps = [
        max_id
        for range_index, max_id in max_id_by_range.items()
        if range_index + 1 not in unavailable_ranges
    ]
    return max(ids_before_gaps or max_id_by_range.values(), default=0) + 1
