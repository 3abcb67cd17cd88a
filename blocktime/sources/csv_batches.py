"""Executor-side ``mapInArrow`` functions that parse CSV lines with Arrow's CSV reader.

Every function takes batches with a non-empty ``line_text`` and its ``layout``; see
:mod:`blocktime.sources.csv_lines`. The module imports nothing else from this package, so it can be
shipped with a job to executors where the package is not installed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import lru_cache
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv

# Matches the field after a comma: the contents of a quoted field, or everything up to the next comma. Stray quotes
# are literal, and an unclosed quote extends to the end of the line. Possessive quantifiers keep matching linear.
FIELD_PATTERN = r'(?s),"?((?<=")(?:[^"]++|"")*+(?=",|"?(?!.))|(?<=,)[^,]*+)'

_WELL_FORMED_FIELD_PATTERN = r'(?:"(?:[^"\r\n]|"")*"|[^",\r\n]*)'
# Maximum repetition count supported by Arrow's regex engine.
_MAX_REGULAR_WIDTH = 1_000

Batches = Iterable[pa.RecordBatch]


class FieldType(NamedTuple):
    """A column type with the regex that its string values must match and a function to convert them."""

    arrow_type: pa.DataType
    shape: re.Pattern[str]
    convert: Callable[[str], Any]

    def read(self, text: str) -> Any:
        """Parse ``text`` as this type, returning None if it is invalid."""
        try:
            return self.convert(text) if self.shape.fullmatch(text) else None
        except (ValueError, OverflowError):
            return None


# The types other than ``string``, narrowest first.
FIELD_TYPES = {
    "int": FieldType(pa.int32(), re.compile(r"[+-]?[0-9]+"), np.int32),
    "bigint": FieldType(pa.int64(), re.compile(r"[+-]?[0-9]+"), np.int64),
    "double": FieldType(
        pa.float64(),
        re.compile(r"[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"),
        float,
    ),
    "date": FieldType(
        pa.date32(), re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"), date.fromisoformat
    ),
}
_TYPE_NAMES = (*FIELD_TYPES, "string")
# Values like ".5" or "5." are accepted in columns declared as numeric, but are too ambiguous for type inference.
_BARE_DECIMAL_POINT = re.compile(r"(?<![0-9])\.|\.(?![0-9])")
_PARSE_CACHE_SIZE = 65_536


class SplitLines(NamedTuple):
    """Input ``rows``, each row's field count minus its header's, and one string array per selected column."""

    rows: pa.RecordBatch
    extra_fields: np.ndarray
    texts: list[pa.Array]


def records(batches: Batches, record: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    """Yield each line's passthrough columns, then the typed columns of ``record``. Invalid values become null."""
    parsers = {
        dtype: lru_cache(_PARSE_CACHE_SIZE)(FIELD_TYPES[dtype].read)
        for dtype in FIELD_TYPES
    }
    for lines in _split(batches):
        rows = lines.rows.drop_columns("line_text")
        for (name, dtype), texts in zip(record.items(), lines.texts, strict=True):
            rows = rows.append_column(
                name, _cast_strings(texts, dtype, parsers.get(dtype))
            )
        yield rows


def without_first_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file. Batches must come directly from a scan so that lines are in file order."""
    seen_paths: set[str] = set()
    for batch in batches:
        paths = pc.if_else(
            pc.equal(batch["file_block_start"], 0), batch["file_path"], None
        )
        keep_mask = np.ones(len(batch), bool)
        for path in set(paths.drop_null().unique().to_pylist()) - seen_paths:
            keep_mask[paths.index(path).as_py()] = False
            seen_paths.add(path)
        yield batch.filter(keep_mask)


def faults(batches: Batches, record: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    """Yield malformed lines with their ``extra_fields`` count and the columns that fail to cast (``unfit_columns``)."""
    for lines in _split(batches):
        cast_failed = np.column_stack(
            list(map(_fails_cast, lines.texts, record.values()))
        )
        is_malformed = (lines.extra_fields != 0) | cast_failed.any(axis=1)
        invalid_columns = [
            np.compress(column_mask, list(record))
            for column_mask in cast_failed[is_malformed]
        ]
        yield (
            lines.rows.filter(is_malformed)
            .append_column(
                "extra_fields", pa.array(lines.extra_fields[is_malformed], pa.int32())
            )
            .append_column(
                "unfit_columns", pa.array(invalid_columns, pa.list_(pa.string()))
            )
        )


def type_counts(batches: Batches, source: str) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of non-empty values per ``source``, ``narrowest_type`` and ``column_no``."""
    type_names = pa.array(_TYPE_NAMES)
    get_type_index = lru_cache(_PARSE_CACHE_SIZE)(_infer_type_index)
    for lines in _split(batches, every_field=True):
        sources, source_indices = np.unique(lines.rows[source], return_inverse=True)
        counts = np.zeros(
            (len(lines.texts), len(sources), len(type_names) + 1), np.int64
        )
        for column_counts, texts in zip(counts, lines.texts, strict=True):
            # Count empty fields in an extra trailing bin, which is dropped below.
            type_indices = (
                _map_distinct(texts, get_type_index, pa.int8())
                .fill_null(len(type_names))
                .to_numpy()
            )
            column_counts.flat = np.bincount(
                source_indices * (len(type_names) + 1) + type_indices,
                minlength=column_counts.size,
            )
        nonzero_indices = column_idx, source_idx, type_idx = counts[..., :-1].nonzero()
        yield pa.record_batch(
            {
                source: sources[source_idx],
                "column_no": pa.array(column_idx + 1, pa.int32()),
                "narrowest_type": type_names.take(type_idx),
                "value_count": counts[nonzero_indices],
            }
        )


def _split(batches: Batches, every_field: bool = False) -> Iterator[SplitLines]:
    """Split lines into the fields their layout selects, or all fields if ``every_field``. Empty fields become null.

    Regular lines (correctly quoted, with the same field count as their header) go through Arrow's CSV reader.
    It would drop or misparse the few remaining lines, so those are split individually.
    """
    for batch in batches:
        for layout_json in batch["layout"].unique():
            layout = json.loads(layout_json.as_py())
            width = layout["width"]
            positions = range(width) if every_field else layout["places"]
            rows = batch.drop_columns("layout").filter(
                pc.equal(batch["layout"], layout_json)
            )
            is_regular = _is_regular(rows["line_text"], width)
            if is_regular.true_count:
                yield _split_regular(rows.filter(is_regular), width, positions)
            if is_regular.false_count:
                yield _split_irregular(
                    rows.filter(pc.invert(is_regular)), width, positions
                )


def _is_regular(lines: pa.Array, width: int) -> pa.BooleanArray:
    if width > _MAX_REGULAR_WIDTH:
        return pa.repeat(False, len(lines))
    return pc.match_substring_regex(
        lines,
        rf"\A{_WELL_FORMED_FIELD_PATTERN}(?:,{_WELL_FORMED_FIELD_PATTERN}){{{width - 1}}}\z",
    )


def _split_regular(
    rows: pa.RecordBatch, width: int, places: Sequence[int]
) -> SplitLines:
    """Concatenate the lines into an in-memory CSV with positional column names, and read the selected columns."""
    header = pa.array([",".join(map(str, range(width)))])
    lines = pa.concat_arrays([header, rows["line_text"].cast(pa.string())])
    content = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[
        0
    ].as_buffer()
    column_types = dict.fromkeys(map(str, places), pa.string())
    table = pyarrow.csv.read_csv(
        pa.BufferReader(content),
        read_options=pyarrow.csv.ReadOptions(
            use_threads=False, block_size=content.size + 1
        ),
        convert_options=pyarrow.csv.ConvertOptions(
            include_columns=list(column_types),
            include_missing_columns=True,
            column_types=column_types,
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    return SplitLines(
        rows,
        np.zeros(len(rows), int),
        [table[str(position)].combine_chunks() for position in places],
    )


def _split_irregular(
    rows: pa.RecordBatch, width: int, places: Sequence[int]
) -> SplitLines:
    raw_fields = [
        re.findall(FIELD_PATTERN, f",{line}") for line in rows["line_text"].to_pylist()
    ]
    non_empty_fields = [
        {
            position: text.replace('""', '"')
            for position, text in enumerate(fields)
            if text
        }
        for fields in raw_fields
    ]
    texts = [
        pa.array([fields.get(position) for fields in non_empty_fields], pa.string())
        for position in places
    ]
    return SplitLines(
        rows, np.array([len(fields) - width for fields in raw_fields]), texts
    )


def _cast_strings(
    texts: pa.Array, kind: str, parser: Callable[[str], Any] | None = None
) -> pa.Array:
    return (
        texts
        if kind == "string"
        else _map_distinct(
            texts, parser or FIELD_TYPES[kind].read, FIELD_TYPES[kind].arrow_type
        )
    )


def _fails_cast(texts: pa.Array, kind: str) -> pa.BooleanArray:
    return pc.and_(texts.is_valid(), _cast_strings(texts, kind).is_null())


def _infer_type_index(text: str) -> int:
    matching_types = (
        dtype
        for dtype in FIELD_TYPES
        if FIELD_TYPES[dtype].read(text) is not None
        and not _BARE_DECIMAL_POINT.search(text)
    )
    return _TYPE_NAMES.index(next(matching_types, "string"))


def _map_distinct(
    texts: pa.Array, func: Callable[[str], Any], arrow_type: pa.DataType
) -> pa.Array:
    """Map ``func`` over a column, calling it once per distinct value because times and durations repeat heavily."""
    encoded = texts.dictionary_encode()
    return pa.array(
        map(func, encoded.dictionary.to_numpy(zero_copy_only=False)), arrow_type
    ).take(encoded.indices)
