"""Tests for downloading flight archives and lookup files. All URLs and files are synthetic."""

from __future__ import annotations

from hashlib import sha256
from http.client import IncompleteRead
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError

import pytest

from blocktime.cli import main
from blocktime.plans import ingest
from blocktime.queries import landing
from blocktime.sources import web
from tests.compare import values
from tests.conditions import stop_while_writing
from tests.made_up import (
    HTML_PAGE,
    archive,
    write_input_files,
    flight,
    parse_utc,
    make_flights_zip,
)

DOWNLOAD_URL = "https://publisher.invalid/flights.zip"


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (HTTPError(DOWNLOAD_URL, 404, "Not Found", {}, None), 404),
        (TimeoutError(), None),
        (IncompleteRead(b"PK"), None),
    ],
)
def test_failed_request_returns_status_and_no_body(failure, status):
    with mock.patch("urllib.request.urlopen", side_effect=failure):
        assert web.get(DOWNLOAD_URL) == (status, None)


def test_downloads_only_missing_months_and_retries_unpublished_months(
    warehouse, tmp_path
):
    def publish(month, flight_count):
        (tmp_path / f"ontime_2025_{month}.zip").write_bytes(
            make_flights_zip([flight(0, f"2025-0{month}-03")] * flight_count)
        )

    def run_ingest(as_of):
        return ingest.ingest_missing_months(
            warehouse,
            tmp_path.as_uri() + "/ontime_{year}_{month}.zip",
            parse_utc(as_of),
        )

    publish(1, 2)
    (tmp_path / "ontime_2025_2.zip").write_bytes(HTML_PAGE)
    assert run_ingest("2025-03-10") == ingest.IngestReport(
        {(2025, 1): 2}, [(2025, 2), (2025, 3)], 1
    )
    for month in (1, 2, 3):
        publish(month, 1)
    assert run_ingest("2025-03-20") == ingest.IngestReport(
        {(2025, 2): 1, (2025, 3): 1}, [], 0
    )
    assert run_ingest("2025-03-30") == ingest.IngestReport({}, [], 0)
    assert values(warehouse.read("flights_raw"), "month") == [1, 1, 2, 3]


def test_cli_downloads_lookup_and_flights_and_preserves_lookup_on_failure(
    warehouse, tmp_path
):
    def run_cli(*args):
        return main([*args, "--warehouse", warehouse.root])

    (tmp_path / "airlines.dat").write_text(
        "1,Quillavo Airways,\\N,Q1,QVO,QUILL,Orvessary,Y"
    )
    (tmp_path / "202501.zip").write_bytes(make_flights_zip([flight(0, "2025-01-03")]))
    assert (
        run_cli("load-list", "carriers", "--url", f"{tmp_path.as_uri()}/nothing.dat")
        == 1
    )
    assert (
        run_cli("load-list", "carriers", "--url", f"{tmp_path.as_uri()}/airlines.dat")
        == 0
    )
    (tmp_path / "page.dat").write_bytes(HTML_PAGE)
    assert (
        run_cli("load-list", "carriers", "--url", f"{tmp_path.as_uri()}/nothing.dat")
        == 1
    )
    assert (
        run_cli("load-list", "carriers", "--url", f"{tmp_path.as_uri()}/page.dat") == 1
    )
    url_template = tmp_path.as_uri() + "/{year}{month:02}.zip"
    assert (
        run_cli(
            "refresh",
            "--url",
            url_template,
            "--as-of",
            "2025-02-01",
            "--stages",
            "ingest",
        )
        == 0
    )

    assert values(warehouse.read("rejected_downloads"), "reason") == [
        "a web page",
        "no answer",
        "no answer",
    ]
    assert values(warehouse.read("carriers_lookup"), "iata") == ["Q1"]
    assert values(warehouse.read("flights_raw"), "month") == [1]


def test_interrupted_load_reuses_cached_download(warehouse, tmp_path):
    def run_ingest(source_dir):
        return ingest.ingest_missing_months(
            warehouse,
            source_dir.as_uri() + "/{year}_{month}.zip",
            parse_utc("2025-01-31"),
        )

    (tmp_path / "2025_1.zip").write_bytes(make_flights_zip([flight(0, "2025-01-03")]))
    with stop_while_writing("flights_raw"):
        run_ingest(tmp_path)
    assert run_ingest(tmp_path / "gone").rows_added == {(2025, 1): 1}


def test_archives_are_cached_once_unmodified_and_partial_files_are_ignored(
    spark, warehouse, tmp_path
):
    source_archives = [
        archive(1, "2025-01", 2),
        archive(-2, "2025-01", b""),
        archive(3, "2025-02", HTML_PAGE, "2025-02-20"),
    ]
    folder = write_input_files(
        tmp_path / "inputs",
        flight_archives=[*source_archives, archive(4, "2024-12", 1)],
    )
    cache_dir = Path(warehouse.root, "landing", "zipped")
    cache_dir.mkdir(parents=True)
    (cache_dir / f"_flights_2025_01_1_{'0' * 64}.zip").write_bytes(b"PK")
    runs_df = landing.keep_fetched_archives(
        spark,
        folder,
        warehouse.root,
        [parse_utc("2025-02-01"), parse_utc("2025-02-20")],
    )
    assert values(runs_df, "run_no", "flight_month", "archive_id", "action") == [
        (1, 1, -2, "fetched"),
        (1, 1, 1, "fetched"),
        (1, 2, None, "unpublished"),
        (2, 1, -2, "reused"),
        (2, 1, 1, "reused"),
        (2, 2, 3, "fetched"),
    ]
    payloads = sorted(row["payload"] for row in source_archives)
    assert (
        sorted(path.read_bytes() for path in cache_dir.rglob("flights_*.zip"))
        == payloads
    )
    expected_metadata = {
        (len(payload), sha256(payload).hexdigest()) for payload in payloads
    }
    assert set(values(runs_df.dropna(), "size_bytes", "sha256")) == expected_metadata
