"""The warehouse's landing folder: raw downloaded archives and their extracted members."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    sha2,
    substring_index,
)

from blocktime.functions.clock import MONTH_COLUMNS, to_utc, utc_literal
from blocktime.functions.frames import create_local_df, union_all
from blocktime.functions.payloads import payload_size
from blocktime.operators.audits import FIRST_MONTH
from blocktime.operators.joins import LookupTable
from blocktime.sources import archives, flight_files, task_files
from blocktime.storage.folder import HadoopFolder
from blocktime.storage.scratch import checkpoint
from blocktime.storage.warehouse import Warehouse

Month = tuple[int, int]

# Captures the year and month in an archive's path.
_FILENAME_MONTH_PATTERN = "flights_([0-9]{4})_([0-9]{2})(?![0-9])"
# A saved archive's file name also includes its ID and SHA-256, so a directory listing provides all its metadata.
_SAVED_ARCHIVE_PATTERN = _FILENAME_MONTH_PATTERN + r"_(-?[0-9]+)_([0-9a-f]{64})\.zip$"


def get_archive_folder(warehouse: Warehouse) -> HadoopFolder:
    """Return the folder that fetched archives are saved to. Any load can use it as its landing folder."""
    return HadoopFolder(warehouse.spark, f"{warehouse.root}/landing/zipped").create()


def get_unpacked_folder(warehouse: Warehouse) -> HadoopFolder:
    """Return the folder of extracted archive members, whose file names are prefixed with their archive ID."""
    return HadoopFolder(warehouse.spark, f"{warehouse.root}/landing/unzipped").create()


def unpack_archives(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Refresh the extracted files of all valid archives, and record the archives and members in ``landed_files``."""
    unpacked = archives.inspect_payloads(
        landed, extract_to=get_unpacked_folder(warehouse)
    )
    return warehouse.store("landed_files", archives.landed_files(unpacked)).drop(
        "stored_as"
    )


def read_unpacked_records(warehouse: Warehouse) -> DataFrame:
    """Read typed records from the extracted flight files, excluding stale files that are no longer in their archive."""
    records = flight_files.read_paths(
        warehouse.spark, [get_unpacked_folder(warehouse).uri]
    )
    current_files = LookupTable.of(
        warehouse.read("landed_files").select("stored_as").dropna(), ["stored_as"]
    )
    with_file_names = records.withColumn(
        "stored_as", substring_index("file_path", "/", -1)
    )
    return current_files.attach(
        with_file_names, "left_semi", salt_by="tail_number"
    ).drop("file_path", "stored_as")


def fetch_missing_archives(
    source: DataFrame,
    folder: HadoopFolder,
    as_of: datetime,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Fetch the archives available by ``as_of`` that are missing from the folder, valid or not, for all months up to then.

    Returns each archive as ``fetched`` or ``reused``, and each month without an archive as ``unpublished``.
    """
    months = list_months_through(as_of, first_month)
    available = with_month_from_path(
        source.where(col("landed_at") <= utc_literal(as_of))
    ).where(is_in_months(months))
    files = archives.list_files(folder).select(
        _parse_archive_id("path"),
        "length",
        regexp_extract("path", _SAVED_ARCHIVE_PATTERN, 4),
    )
    saved = LookupTable.of(
        files.toDF("archive_id", "size_bytes", "sha256").dropna(), ["archive_id"]
    )
    reused = saved.attach(
        available.select(*MONTH_COLUMNS, "archive_id"), "inner", salt_by="archive_id"
    )
    fetched = save_archives(
        saved.attach(available, "left_anti", salt_by="archive_id"), folder
    )
    found = union_all(
        [
            reused.withColumn("action", lit("reused")),
            fetched.withColumn("action", lit("fetched")),
        ]
    )
    expected_months = create_local_df(
        source.sparkSession, months, "flight_year int, flight_month int"
    )
    actions = expected_months.join(found, list(MONTH_COLUMNS), "left").fillna(
        {"action": "unpublished"}
    )
    return actions.select(
        *MONTH_COLUMNS, "archive_id", "action", "size_bytes", "sha256"
    )


def save_archives(fetched: DataFrame, folder: HadoopFolder) -> DataFrame:
    """Write archives of known months to a folder, byte for byte, and return their sizes and digests."""
    digest = sha2("payload", 256).alias("sha256")
    with_metadata = fetched.select(
        *MONTH_COLUMNS,
        "archive_id",
        payload_size().alias("size_bytes"),
        digest,
        "payload",
    )
    path = format_string(
        "%1$04d-%2$02d/flights_%1$04d_%2$02d_%3$d_%4$s.zip",
        *MONTH_COLUMNS,
        "archive_id",
        "sha256",
    )
    with_paths = with_metadata.withColumn("path", path)
    write_partition = partial(task_files.write_payloads, uri=folder.uri_for_tasks())
    return checkpoint(
        with_paths.mapInArrow(write_partition, with_paths.drop("payload").schema).drop(
            "path"
        )
    )


def read_saved_archives(folder: HadoopFolder) -> DataFrame:
    """Read the archives written by :func:`save_archives`, restoring their original IDs."""
    return archives.read_landed_archives(folder.spark, folder.uri).withColumn(
        "archive_id", _parse_archive_id("file_path")
    )


def list_months_through(as_of: datetime, first_month: date) -> list[Month]:
    """List every month from ``first_month`` through the month of ``as_of``."""
    first, last = ((day.year, day.month) for day in (first_month, to_utc(as_of)))
    return [
        month
        for month in product(range(first[0], last[0] + 1), range(1, 13))
        if first <= month <= last
    ]


def with_month_from_path(landed: DataFrame) -> DataFrame:
    """Add the year and month parsed from each archive's path, or nulls if the path does not match."""
    year, month = (
        regexp_extract("file_path", _FILENAME_MONTH_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return landed.withColumns({"flight_year": year, "flight_month": month})


def is_in_months(months: Collection[Month]) -> Column:
    """Return a predicate that matches rows whose month is in ``months``."""
    return concat_ws("-", *MONTH_COLUMNS).isin(
        [f"{year}-{month}" for year, month in months]
    )


def _parse_archive_id(path_column: str) -> Column:
    return regexp_extract(path_column, _SAVED_ARCHIVE_PATTERN, 3).try_cast("bigint")
