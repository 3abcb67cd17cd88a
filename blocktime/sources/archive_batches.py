"""Executor-side functions that decompress, validate and parse each archive in a single pass.

A member's checksum can only be verified after its records have been emitted. Each archive therefore also gets a
validation result, used downstream to filter out records from failed archives. This module is shipped with the tasks.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blocktime.sources.csv_batches import records, type_counts
from blocktime.sources.headers import ColumnResolver, parse_field_names, stored_names
from blocktime.sources.unzip import MAX_BATCH_BYTES, CsvArchiveReader

# These names contain a space, so they cannot collide with a stored column name.
SOURCE = "source archive"
VERDICT = "archive verdict"
COLUMN_TYPES_SCHEMA = pa.schema(
    {"column_name": pa.string(), "place": pa.int32(), "narrowest_type": pa.string()}
)

Batches = Iterable[pa.RecordBatch]
# (source ID, header of the archive member, chunk of complete lines)
Block = tuple[int, str, bytes]


def records_and_verdicts(
    batches: Batches, record: Mapping[str, str], bind: ColumnResolver, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield typed records with their archive ID, plus one row per archive containing only its validation result."""

    @cache
    def build_layout(header: str) -> str:
        positions = bind(names := parse_field_names(header))
        return json.dumps(
            {
                "width": len(names),
                "places": [positions.get(column, -1) for column in record],
            }
        )

    def pad_to_schema(num_rows: int, columns: Mapping[str, pa.Array]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(num_rows)).cast(field.type)
                for field in schema
            ],
            schema,
        )

    for batch in batches:
        ids, readers, record_counts = (
            batch["archive_id"].to_pylist(),
            list(map(CsvArchiveReader, batch["payload"])),
            Counter(),
        )
        blocks = (
            (id_, *block)
            for id_, reader in zip(ids, readers, strict=True)
            for block in reader.blocks()
        )
        for parsed in records(_lines(blocks, build_layout), record):
            record_counts.update(
                dict(zip(*np.unique(parsed[SOURCE], return_counts=True), strict=True))
            )
            yield pad_to_schema(
                len(parsed), dict(zip(parsed.column_names, parsed.columns, strict=True))
            )
        validation_results = (
            batch.drop_columns("payload")
            .append_column(
                "problem", pa.array([reader.problem for reader in readers], pa.string())
            )
            .append_column(
                "has_csv", pa.array([bool(reader.headers) for reader in readers])
            )
            .append_column(
                "records", pa.array([record_counts[id_] for id_ in ids], pa.int64())
            )
        )
        yield pad_to_schema(len(batch), {VERDICT: validation_results.to_struct_array()})


def column_types(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the columns of valid archives by stored name: one row with a null type, plus one per observed type."""
    get_stored_names = cache(lambda header: stored_names(parse_field_names(header)))
    build_layout = cache(
        lambda header: json.dumps({"width": len(parse_field_names(header))})
    )
    for batch in batches:
        readers, source_ids = list(map(CsvArchiveReader, batch["payload"])), {}
        blocks = (
            (source_ids.setdefault((reader, header), len(source_ids)), header, block)
            for reader in readers
            for header, block in reader.blocks()
        )
        seen = set()
        for counts in type_counts(_lines(blocks, build_layout), SOURCE):
            seen.update(
                zip(
                    *counts.drop_columns("value_count").to_pydict().values(),
                    strict=True,
                )
            )
        valid_headers = {
            id_: header
            for (reader, header), id_ in source_ids.items()
            if not reader.problem
        }
        observed_types = {
            (valid_headers[id_], column_no - 1, dtype)
            for id_, column_no, dtype in seen
            if id_ in valid_headers
        }
        dtypes = {None, *(dtype for *_, dtype in observed_types)}
        rows = [
            {"column_name": name, "place": position, "narrowest_type": dtype}
            for header in {header for reader in readers for header in reader.headers}
            for name, position in get_stored_names(header).items()
            for dtype in dtypes
            if dtype is None or (header, position, dtype) in observed_types
        ]
        yield pa.RecordBatch.from_pylist(rows, COLUMN_TYPES_SCHEMA)


def _lines(
    blocks: Iterable[Block], layout: Callable[[str], str]
) -> Iterator[pa.RecordBatch]:
    """Yield the blocks' non-empty lines with their layouts, in batches bounded by byte size."""
    buffer, buffered_bytes = [], 0
    for block in blocks:
        buffer.append(block)
        buffered_bytes += len(block[-1])
        if buffered_bytes >= MAX_BATCH_BYTES:
            yield _split(buffer, layout)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _split(buffer, layout)


def _split(blocks: list[Block], layout: Callable[[str], str]) -> pa.RecordBatch:
    source_ids, headers, contents = zip(*blocks, strict=True)
    lines = pc.split_pattern(
        [
            content.decode(errors="replace").replace("\r\n", "\n")
            for content in contents
        ],
        "\n",
    )
    block_indices = lines.value_parent_indices()
    layouts = pa.array(map(layout, headers), pa.string())
    columns = {
        SOURCE: pa.array(source_ids).take(block_indices),
        "line_text": lines.flatten(),
        "layout": layouts.take(block_indices),
    }
    return pa.record_batch(columns).filter(pc.not_equal(lines.flatten(), ""))
