"""Tests for scanning, listing and extracting archives, and for loading lookup tables from downloads."""

from __future__ import annotations

import random
import subprocess
import sys
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from blocktime.functions.frames import create_local_df
from blocktime.functions.payloads import classify_payload
from blocktime.operators.dimensions import AIRPORTS, DIMENSIONS
from blocktime.plans import lookups
from blocktime.plans.landing import (
    unpack_archives,
    get_unpacked_folder,
    read_unpacked_records,
)
from blocktime.queries import landing
from blocktime.schemas import FLIGHT_SCHEMA
from blocktime.sources import (
    archive_batches,
    archives,
    csv_batches,
    headers,
    task_files,
    unzip,
)
from blocktime.sources.inputs import InputReader
from blocktime.storage.warehouse import Warehouse
from tests import brute_force, odd_inputs
from tests.compare import assert_same_rows, read_input_rows, get_physical_plan, values
from tests.made_up import (
    HTML_PAGE,
    archive,
    make_arrow_table,
    make_input_df,
    make_zip_with_bad_checksum,
    zipped,
)


def test_zipped_records_match_reference(spark, warehouse, folder):
    archive_rows = read_input_rows(folder, "flight_archives")
    expected = make_arrow_table(
        {"archive_id": "bigint", **FLIGHT_SCHEMA},
        brute_force.parse_archive_records(archive_rows),
    )
    assert_same_rows(landing.scan_zipped_csv(spark, folder, warehouse.root), expected)
    unreadable_ids = [
        row["archive_id"]
        for row in archive_rows
        if brute_force.members(row["payload"]) is None
    ]
    assert values(warehouse.read("rejected_archives"), "archive_id") == sorted(
        unreadable_ids
    )


def test_extracted_records_match_reference(spark, folder):
    expected = make_arrow_table(
        FLIGHT_SCHEMA,
        brute_force.parse_archive_records(read_input_rows(folder, "flight_archives")),
    )
    assert_same_rows(landing.scan_csv(spark, folder), expected)


def test_file_listings_and_sizes_match_reference(spark, folder):
    files = brute_force.landed_files(read_input_rows(folder, "flight_archives"))
    zipped_sizes = [file["size_bytes"] for file in files if file["folder"] == "zipped"]
    unzipped_sizes = [
        file["size_bytes"] for file in files if file["folder"] == "unzipped"
    ]

    listing_df = landing.list_landed_files(spark, folder)
    assert_same_rows(listing_df, make_arrow_table(dict(listing_df.dtypes), files))
    assert values(landing.list_files(spark, folder), "size_bytes") == sorted(
        unzipped_sizes
    )
    compression_ratio = (
        sum(unzipped_sizes) / sum(zipped_sizes) if zipped_sizes else None
    )
    assert landing.landing_size_report(spark, folder).collect() == [
        (
            sum(zipped_sizes),
            sum(unzipped_sizes),
            sum(zipped_sizes) / 2**30,
            sum(unzipped_sizes) / 2**30,
            compression_ratio,
        )
    ]


def test_extraction_prevents_name_collisions_and_path_traversal(
    spark, warehouse, tmp_path
):
    first_zip = zipped({"a.csv": "one", "../../../a.csv": "two"})
    second_zip = zipped({"a.csv": "three"})
    archives_df = make_input_df(
        spark,
        "flight_archives",
        [archive(1, "2025-03", first_zip), archive(2, "2025-03", second_zip)],
    )
    unpack_archives(warehouse, archives_df)
    unpack_archives(warehouse, archives_df)
    extracted_paths = list(tmp_path.rglob("*.csv"))
    assert sorted(path.read_text() for path in extracted_paths) == [
        "one",
        "three",
        "two",
    ]
    assert all(
        path.is_relative_to(Path(warehouse.root, "landing", "unzipped"))
        for path in extracted_paths
    )


def test_members_are_written_once_to_remote_filesystem(spark, odd_folder):
    remote_uri = "viewfs://cluster/data/unpacked"
    archive_rows = read_input_rows(odd_folder, "flight_archives")
    files = values(
        landing.list_files(spark, odd_folder, remote_uri), "file_name", "size_bytes"
    )
    assert files == values(
        landing.list_files(spark, odd_folder), "file_name", "size_bytes"
    )
    expected = make_arrow_table(
        FLIGHT_SCHEMA, brute_force.parse_archive_records(archive_rows)
    )
    assert_same_rows(landing.scan_csv(spark, odd_folder, remote_uri), expected)


def test_multi_block_member_is_written_intact_to_remote_filesystem(spark):
    content = random.Random(2).randbytes(3 * unzip.BLOCK_BYTES) + b"no line feed"
    remote_warehouse = Warehouse(spark, "viewfs://cluster/data/large")
    unpack_archives(
        remote_warehouse,
        make_input_df(
            spark,
            "flight_archives",
            [archive(1, "2025-03", zipped({"a.bin": content}))],
        ),
    )
    extracted_df = spark.read.load(
        get_unpacked_folder(remote_warehouse).uri,
        "binaryFile",
        recursiveFileLookup=True,
    )
    assert values(extracted_df, "content") == [content]


def test_large_member_is_read_in_blocks_without_losing_lines(spark):
    years = range(3 * unzip.BLOCK_BYTES // 100)
    csv_text = "Remark,Year\r\n" + "".join(f"{'é' * 47},{year}\r\n" for year in years)
    archives_df = make_input_df(
        spark, "flight_archives", [archive(1, "2025-03", zipped({"a.csv": csv_text}))]
    )
    assert archives.extract_csv_blocks(archives_df, "archive_id").count() >= 3
    assert values(archives.scan_archives(archives_df).records, "year") == list(years)


def test_redelivered_archive_replaces_its_extracted_rows(spark, warehouse):
    for members in ({"a.csv": "year\n1", "b.csv": "year\n2"}, {"a.csv": "year\n3"}):
        unpack_archives(
            warehouse,
            make_input_df(
                spark, "flight_archives", [archive(1, "2025-03", zipped(members))]
            ),
        )
    assert values(read_unpacked_records(warehouse), "year") == [3]


def test_empty_file_is_listed_with_mtime_and_only_first_line_is_header(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space"))
    members = {"a.csv": "year\n1\nyear\n2", "b.csv": ""}
    unpack_archives(
        warehouse,
        make_input_df(
            spark, "flight_archives", [archive(1, "2025-03", zipped(members))]
        ),
    )
    [(size, modified_at), _] = values(
        archives.list_files(get_unpacked_folder(warehouse)), "length", "modified"
    )
    assert size == 0
    assert abs(datetime.now(UTC) - modified_at) < timedelta(minutes=10)
    assert values(read_unpacked_records(warehouse), "year") == [None, 1, 2]


def test_scan_decompresses_each_member_once():
    payload = zipped({"a.csv": "year\n1", "readme.html": HTML_PAGE, "b.csv": "year\n2"})
    status_type = pa.struct(
        {
            "archive_id": "int64",
            "problem": "string",
            "has_csv": "bool",
            "records": "int64",
        }
    )
    schema = pa.schema({"year": pa.int32(), archive_batches.VERDICT: status_type})
    input_batches = [pa.record_batch({"archive_id": [7], "payload": [payload]})]
    with mock.patch.object(
        zipfile.ZipFile, "open", autospec=True, side_effect=zipfile.ZipFile.open
    ) as open_spy:
        output_batches = list(
            archive_batches.records_and_verdicts(
                input_batches, {"year": "int"}, headers.by_name, schema
            )
        )
    assert [call.args[1].filename for call in open_spy.call_args_list] == [
        "a.csv",
        "readme.html",
        "b.csv",
    ]
    assert pa.concat_batches(output_batches)["year"].to_pylist() == [1, 2, None]


def test_scan_reads_payloads_once_without_shuffle(spark, odd_folder):
    with mock.patch.object(
        archives, "materialize", side_effect=archives.materialize
    ) as materialize_spy:
        scan = archives.scan_archives(
            InputReader(spark, odd_folder).read("flight_archives")
        )
    [physical_plan] = [
        get_physical_plan(call.args[0]) for call in materialize_spy.call_args_list
    ]
    assert (physical_plan.count("FileScan"), physical_plan.count("Exchange")) == (1, 0)
    assert not any(
        "flight_archives" in file
        for df in (scan.records, scan.verdicts)
        for file in df.inputFiles()
    )


def test_bad_checksum_in_last_member_rejects_entire_archive(spark):
    archive_rows = [
        archive(1, "2025-03", make_zip_with_bad_checksum("year\n1")),
        archive(2, "2025-03", zipped({"a.csv": "year\n2"})),
    ]
    scan = archives.scan_archives(make_input_df(spark, "flight_archives", archive_rows))
    assert (values(scan.records, "archive_id", "year"), scan.unreadable) == (
        [(2, 2)],
        1,
    )


def test_executor_functions_unpickle_without_package_installed():
    executor_funcs = [
        unzip.contents,
        unzip.csv_blocks,
        csv_batches.records,
        csv_batches.type_counts,
        task_files.listings,
    ]
    executor_funcs += [
        archive_batches.records_and_verdicts,
        archive_batches.column_types,
        headers.by_name,
    ]
    pickled_funcs = cloudpickle.dumps(executor_funcs)
    loader_script = "import pickle, sys; sys.modules['blocktime'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader_script], input=pickled_funcs, check=True
    )


def test_payload_is_classified_by_leading_bytes(spark):
    expected_types = {
        b"PK but broken": "zip",
        b"<!DOCTYPE html>": "html",
        b"\xff\xfe<HTML>": "html",
        b" " * 195 + b"<html": "html",
        b" " * 196 + b"<html": "data",
        b"<!doctype x>": "data",
        b"": "data",
        None: "data",
    }
    payloads_df = create_local_df(
        spark, enumerate(expected_types), "place int, payload binary"
    )
    assert values(
        payloads_df.withColumn("kind", classify_payload()), "kind", by="place"
    ) == list(expected_types.values())


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (landing.load_airport_lookup, "airports"),
        (landing.load_carrier_lookup, "carriers"),
    ],
)
def test_loaded_lookup_matches_latest_valid_download(spark, folder, query, name):
    schema = lookups.LOOKUP_SCHEMAS[name]
    expected = brute_force.parse_latest_lookup(
        read_input_rows(folder, "lookup_downloads"), name, schema
    )
    assert_same_rows(query(spark, folder), make_arrow_table(schema, expected))


def test_rejected_downloads_are_reported_with_reason(spark, warehouse):
    for dimension in DIMENSIONS:
        lookups.load_lookup(
            warehouse,
            make_input_df(spark, "lookup_downloads", odd_inputs.make_downloads()),
            dimension,
        )
    assert values(warehouse.read("rejected_downloads"), "download_id", "reason") == [
        (4, "a web page"),
        (5, "status 404"),
        (6, "no answer"),
        (7, "empty"),
        (9, "BadZipFile: File is not a zip file"),
        (10, "a ZIP without CSV"),
        (11, "empty"),
    ]


def test_lookup_load_overwrites_data_and_schema(spark, warehouse, odd_folder):
    warehouse.store(
        AIRPORTS.lookup_table, create_local_df(spark, [("stale",)], "airport_id string")
    )
    lookups.load_lookup(
        warehouse, InputReader(spark, odd_folder).read("lookup_downloads"), AIRPORTS
    )
    lookup_df = warehouse.read(AIRPORTS.lookup_table)
    assert dict(lookup_df.dtypes) == lookups.LOOKUP_SCHEMAS["airports"]
    assert values(lookup_df, "airport_id") == [1, 2, 3, 3]


def test_duplicate_detection_references_earliest_archive_and_ignores_html(spark):
    payload = zipped({"a.csv": "year"})
    archive_rows = [
        archive(archive_id, "2025-03", payload, landed_at)
        for archive_id, landed_at in enumerate(["2025-06-01", "2025-04-01"] * 2)
    ]
    html_rows = [archive(archive_id, "2025-04", HTML_PAGE) for archive_id in (8, 9)]
    duplicates_df = archives.copies(
        make_input_df(spark, "flight_archives", archive_rows + html_rows)
    )
    assert values(duplicates_df, "archive_id", "original_id", "times_landed") == [
        (0, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
    ]


def test_lookup_refresh_retains_latest_valid_download_regardless_of_batching(
    spark, warehouse, folder
):
    downloads = sorted(
        read_input_rows(folder, "lookup_downloads"),
        key=lambda row: (row["fetched_at"], row["download_id"]),
    )
    expected, latest_by_lookup = [], {}
    for download in (
        row for row in downloads if row["lookup_name"] in lookups.LOOKUP_SCHEMAS
    ):
        name = download["lookup_name"]
        if rows := brute_force.parse_latest_lookup(
            [download], name, lookups.LOOKUP_SCHEMAS[name]
        ):
            latest_by_lookup[name] = download["download_id"], len(rows)
        expected.append(
            (
                download["download_id"],
                bool(rows),
                *latest_by_lookup.get(name, (None, 0)),
            )
        )

    batches = downloads[:5], downloads[5:]
    incremental_dfs = [
        lookups.apply_downloads(
            warehouse, make_input_df(spark, "lookup_downloads", batch)
        )
        for batch in batches
    ]
    single_run_df = landing.refresh_stored_lookups(spark, folder)
    assert_same_rows(incremental_dfs[0].union(incremental_dfs[1]), single_run_df)
    outcomes_df = single_run_df.selectExpr(
        "download_id", "outcome = 'replaced'", "stored_download_id", "stored_rows"
    )
    assert sorted(outcomes_df.collect()) == sorted(expected)
    for name in latest_by_lookup:
        latest_rows = brute_force.parse_latest_lookup(
            downloads, name, lookups.LOOKUP_SCHEMAS[name]
        )
        assert_same_rows(
            warehouse.read(f"{name}_lookup"),
            make_arrow_table(lookups.LOOKUP_SCHEMAS[name], latest_rows),
        )
