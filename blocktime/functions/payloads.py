"""Detect the content type of a ``payload`` column from its bytes instead of trusting the file name or status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, decode, length, lit, substring, when

# ZIP magic bytes, HTML markers, and the number of leading bytes to inspect.
ZIP_SIGNATURE = "PK"
HTML_PATTERN = "<!DOCTYPE|(?i:<html)"
SNIFF_BYTES = 200


def payload_size() -> Column:
    """Return the payload size in bytes, or 0 if the payload is null."""
    return coalesce(length("payload"), lit(0)).cast("bigint")


def classify_payload() -> Column:
    """Classify the payload as ``zip``, ``html`` or ``data``. Latin-1 maps every byte, so decoding never fails."""
    prefix = decode(substring("payload", 1, SNIFF_BYTES), "ISO-8859-1")
    return (
        when(prefix.startswith(ZIP_SIGNATURE), "zip")
        .when(prefix.rlike(HTML_PATTERN), "html")
        .otherwise("data")
    )


def classify_download() -> Column:
    """Return the payload type if ``http_status`` is 200, otherwise ``failed``."""
    return when(col("http_status") == 200, classify_payload()).otherwise("failed")
