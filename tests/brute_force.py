"""Reference implementations of the file ingestion jobs, using the standard library to process files line by line."""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from typing import Any

from blocktime.schemas import FLIGHT_SCHEMA
from tests.made_up import Record


def members(payload: bytes) -> list[tuple[str, bytes]] | None:
    """Return the name and content of each file in a ZIP archive, or None if any part is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as zip_file:
            return [
                (member.filename, zip_file.read(member))
                for member in zip_file.infolist()
                if not member.is_dir()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def read_csv_members(payload: bytes) -> list[bytes]:
    return [
        content for name, content in members(payload) or [] if name.endswith(".csv")
    ]


def fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def value(text: str | None, data_type: str) -> Any:
    if not text or data_type == "string":
        return text or None
    if re.search(r"[^0-9eE.+-]", text):
        return None
    try:
        parsed = {"double": float, "date": date.fromisoformat}.get(data_type, int)(text)
    except ValueError:
        return None
    bits = {"int": 31, "bigint": 63}.get(data_type)
    return None if bits and not -(2**bits) <= parsed < 2**bits else parsed


def parse_record(
    column_names: Iterable[str], line: str, record: Mapping[str, str]
) -> Record:
    raw_values = dict(zip(column_names, fields(line), strict=False))
    return {
        name: value(raw_values.get(name), data_type)
        for name, data_type in record.items()
    }


def parse_file_records(header: str, *lines: str) -> list[Record]:
    column_names = [name.lower() for name in fields(header.removeprefix("\ufeff"))]
    return [parse_record(column_names, line, FLIGHT_SCHEMA) for line in lines if line]


def parse_archive_records(archives: Iterable[Record]) -> list[Record]:
    return [
        {"archive_id": archive["archive_id"], **record}
        for archive in archives
        for content in read_csv_members(archive["payload"])
        for record in parse_file_records(*re.split(r"\r?\n", content.decode()))
    ]


def landed_files(archives: Iterable[Record]) -> list[Record]:
    rows = []
    for archive in archives:
        files = [
            ("zipped", archive["file_path"].rpartition("/")[2], archive["payload"])
        ]
        files += [
            ("unzipped", name, content)
            for name, content in members(archive["payload"]) or []
        ]
        for folder, name, content in files:
            rows.append(
                archive
                | {"folder": folder, "file_name": name, "size_bytes": len(content)}
            )
    return rows


def parse_latest_lookup(
    downloads: Iterable[Record], lookup_name: str, record: Mapping[str, str]
) -> list[Record]:
    successful_downloads = [
        row
        for row in downloads
        if row["lookup_name"] == lookup_name and row["http_status"] == 200
    ]
    for download in sorted(
        successful_downloads,
        key=lambda row: (row["fetched_at"], row["download_id"]),
        reverse=True,
    ):
        payload = download["payload"] or b""
        if payload.startswith(b"PK"):
            contents = read_csv_members(payload)
        else:
            is_html = b"<!DOCTYPE" in payload[:200] or b"<html" in payload[:200].lower()
            contents = [payload] if payload and not is_html else []
        if contents:
            lines = [
                line
                for content in contents
                for line in re.split(r"\r?\n", content.decode())
            ]
            return [parse_record(record, line, record) for line in lines if line]
    return []


def ingest(
    bronze: list[Record], archives: Iterable[Record], as_of: datetime
) -> Counter[tuple[int, int]]:
    """Simulate one monthly load into ``bronze`` and return added record counts, keyed by the month in the archive name."""
    loaded_months = {(row["year"], row["month"]) for row in bronze}
    loaded_archives = {row.get("archive_id") for row in bronze}
    added_counts = Counter()
    for archive in archives:
        month_match = re.search(r"flights_(\d{4})_(\d\d)", archive["file_path"])
        if (
            not month_match
            or archive["landed_at"] > as_of
            or archive["archive_id"] in loaded_archives
        ):
            continue
        month = (int(month_match[1]), int(month_match[2]))
        if (2025, 1) <= month <= (
            as_of.year,
            as_of.month,
        ) and month not in loaded_months:
            records = parse_archive_records([archive])
            bronze += records
            added_counts[month] += len(records)
    return +added_counts
