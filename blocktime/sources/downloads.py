"""Download and validate files, mainly the airport and carrier lookups.

Lookups should be headerless CSV, plain or zipped, but the downloaded payload is often neither.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blocktime.functions.frames import create_local_df
from blocktime.functions.payloads import (
    classify_download,
    classify_payload,
    payload_size,
)
from blocktime.sources import archives, csv_lines, web
from blocktime.storage.scratch import checkpoint

cloudpickle.register_pickle_by_value(web)

REPLACED = "replaced"

# Limit concurrent connections to avoid overloading the publisher's server.
_MAX_CONCURRENT_DOWNLOADS = 4


def fetch(spark: SparkSession, urls: Collection[str]) -> DataFrame:
    """Download each ``url`` on the executors and return it with its ``http_status`` and ``payload``.

    The result is checkpointed to the shared folder so that each URL is fetched only once.
    """
    urls_df = create_local_df(spark, [(url,) for url in urls], "url string").coalesce(
        _MAX_CONCURRENT_DOWNLOADS
    )
    return checkpoint(
        urls_df.mapInArrow(web.responses, from_arrow_schema(web.RESPONSE_SCHEMA))
    )


def fetched_from(spark: SparkSession, url: str, lookup_name: str) -> DataFrame:
    """Fetch ``url`` and return the response as a download record for ``lookup_name``."""
    return fetch(spark, [url]).select(
        xxhash64("url").alias("download_id"),
        lit(lookup_name).alias("lookup_name"),
        current_timestamp().alias("fetched_at"),
        "http_status",
        "payload",
    )


def saved_at(spark: SparkSession, path: str, lookup_name: str) -> DataFrame:
    """Read the files under a path or glob as lookup downloads, using their modification time as ``fetched_at``."""
    return spark.read.load(path, "binaryFile").select(
        xxhash64("path").alias("download_id"),
        lit(lookup_name).alias("lookup_name"),
        col("modificationTime").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("content").alias("payload"),
    )


def classify(flight_archives: DataFrame, downloads: DataFrame) -> DataFrame:
    """Classify each archive and download payload as ``zip``, ``html``, ``data`` or a ``failed`` download."""

    def classify_table(
        table: str, df: DataFrame, id_column: str, kind: Column
    ) -> DataFrame:
        classified = df.select(lit(table), id_column, payload_size(), kind)
        return classified.toDF("source_table", "payload_id", "size_bytes", "kind")

    archives_df = classify_table(
        "flight_archives", flight_archives, "archive_id", classify_payload()
    )
    return archives_df.unionByName(
        classify_table(
            "lookup_downloads", downloads, "download_id", classify_download()
        )
    )


def verdicts(downloads: DataFrame) -> DataFrame:
    """Validate each download and return its ``outcome`` and any rejection ``reason``, without the payload."""
    kind = col("kind")
    outcome = (
        when(kind.isin("failed", "html"), kind)
        .when(col("size_bytes") == 0, "empty")
        .when((kind == "zip") & ~archives.has_csv(), "bad_zip")
        .otherwise(REPLACED)
    )
    reason = (
        when(isnull("http_status"), "no answer")
        .when(outcome == "failed", format_string("status %d", "http_status"))
        .when(outcome == "html", "a web page")
        .when(outcome == "empty", "empty")
        .when(outcome == "bad_zip", coalesce("problem", lit("a ZIP without CSV")))
    )
    inspected = archives.inspect_payloads(
        downloads.withColumn("kind", classify_download()), "download_id"
    )
    validated = inspected.withColumns({"outcome": outcome, "reason": reason})
    return validated.select(
        "download_id", "lookup_name", "fetched_at", "kind", "outcome", "reason"
    )


def extract_lines(downloads: DataFrame, zipped: bool) -> DataFrame:
    """Return non-empty lines with their ``download_id``. Downloads must be valid, and all zipped or all plain."""
    if zipped:
        lines = csv_lines.split_lines(
            archives.extract_csv_blocks(downloads, "download_id"), "block"
        )
    else:
        lines = csv_lines.split_lines(downloads, "payload")
    return lines.select("download_id", "line_text").where("line_text <> ''")


def records(downloads: DataFrame, record: Mapping[str, str], zipped: bool) -> DataFrame:
    """Parse each line from :func:`extract_lines`, mapping fields to the ``record`` schema by position."""
    rebalanced_lines = extract_lines(downloads, zipped).hint("rebalance")
    return csv_lines.parse_lines(
        csv_lines.with_layout_by_position(rebalanced_lines, record), record
    )
