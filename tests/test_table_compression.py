"""Flight-level tables use Zstandard compression, which also shrinks their dictionary-encoded numeric columns."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from blocktime.queries import catalog
from tests.made_up import AIRPORT_ROWS, CARRIER_ROWS, write_input_files, flight


@pytest.mark.parametrize("name", ["ml_training_features", "build_fact"])
def test_stored_flights_are_compressed_with_zstandard(spark, warehouse, tmp_path, name):
    flights = [flight(i, f"2025-0{i % 3 + 1}-05") for i in range(9)]
    input_dir = write_input_files(
        tmp_path,
        flights_raw=flights,
        airports_lookup=AIRPORT_ROWS,
        carriers_lookup=CARRIER_ROWS,
    )
    assert catalog()[name](spark, input_dir, warehouse.root).count() == len(flights)
    file_metadata = map(
        pq.read_metadata, (tmp_path / "warehouse").rglob("part-*.parquet")
    )
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}
