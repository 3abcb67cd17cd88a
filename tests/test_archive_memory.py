"""Tests that Arrow batches sent to Python workers stay bounded, regardless of the number of archives per task."""

from __future__ import annotations

import random
from unittest import mock

import pytest

from blocktime.queries import catalog
from blocktime.sources import archive_batches
from tests.made_up import archive, write_input_files, zipped

ARCHIVE_QUERIES = [
    "ingest_all_columns",
    "ingest_missing_months",
    "scan_zipped_csv",
    "stream_ingest_archives",
]


def patch_with_batch_size_check(func_name):
    original_func = getattr(archive_batches, func_name)

    def check_batch_size(batch):
        if batch.nbytes > 2_000_000:
            raise MemoryError(f"{len(batch)} archives at once")
        return batch

    return mock.patch.object(
        archive_batches,
        func_name,
        lambda batches, **kwargs: original_func(
            map(check_batch_size, batches), **kwargs
        ),
    )


@pytest.mark.parametrize("name", ARCHIVE_QUERIES)
def test_archive_queries_limit_arrow_batch_size(spark, tmp_path, name):
    payload = zipped(
        {
            "flights.csv": "Year,Month\n2025,3\n",
            "padding.bin": random.Random(0).randbytes(300_000),
        }
    )
    folder = write_input_files(
        tmp_path,
        flight_archives=[
            archive(archive_id, "2025-03", payload) for archive_id in range(12)
        ],
    )
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with patch_with_batch_size_check(
        "records_and_verdicts"
    ), patch_with_batch_size_check("column_types"):
        assert not catalog()[name](spark, folder).isEmpty()
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
