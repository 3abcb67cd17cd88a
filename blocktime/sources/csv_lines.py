"""Parse CSV data stored as ``line_text`` rows, where the layout can vary by row.

Spark's CSV reader and ``from_csv`` apply a single schema to all lines by position and do not report
a line's field count. Instead, each line here carries its file's ``layout`` as JSON:
``{"width": 4, "places": [2, 0, -1]}`` means that lines have four fields, the record's first two
columns come from the third and first fields, and its last column is missing. Spark distributes
the lines and each task passes its partition to Arrow's CSV reader, so even a single huge file is
parsed in parallel across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    from_json,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from blocktime.functions.names import sanitize_column_name
from blocktime.schemas import FLIGHT_SCHEMA, to_ddl
from blocktime.sources import csv_batches

cloudpickle.register_pickle_by_value(csv_batches)

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_LAYOUT_SCHEMA = "width int, places array<int>"

# Maps each inferable type, narrowest first, to the types whose values it can hold.
_COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "date": ["date"],
}


def split_lines(df: DataFrame, content_column: str) -> DataFrame:
    """Explode a column of UTF-8 bytes into one ``line_text`` row per line, stripping LF and CRLF line endings."""
    text = replace(col(content_column).cast("string"), lit("\r\n"), lit("\n"))
    return df.withColumn("line_text", explode(split(text, "\n"))).drop(content_column)


def parse_header_names(header_column: str) -> Column:
    """Parse a header line into unquoted names, stripping any byte-order mark. Unnamed fields become empty strings."""
    line = concat(lit(","), regexp_replace(header_column, _BYTE_ORDER_MARK, ""))
    fields = regexp_extract_all(line, lit(csv_batches.FIELD_PATTERN), 1)
    return transform(fields, lambda field: replace(field, lit('""'), lit('"')))


def with_layout_by_name(df: DataFrame, record: Mapping[str, str]) -> DataFrame:
    """Add a ``layout`` column by matching ``header`` names case-insensitively. Duplicate names resolve to the first.

    Columns outside ``FLIGHT_SCHEMA`` are matched by their sanitized names.
    """

    def normalize_name(name: Column) -> Column:
        sanitized = lower(sanitize_column_name(name))
        return when(sanitized.isin(*FLIGHT_SCHEMA), lower(name)).otherwise(sanitized)

    with_names = df.withColumn(
        "_names", transform(parse_header_names("header"), normalize_name)
    )
    positions = transform(
        lit(list(record)), lambda column: array_position("_names", column) - 1
    )
    return with_names.withColumn(
        "layout", _encode_layout(size("_names"), positions)
    ).drop("_names")


def with_layout_by_position(df: DataFrame, record: Mapping[str, str]) -> DataFrame:
    """Add a ``layout`` column for a headerless file whose fields match the columns of ``record`` in order."""
    width = lit(len(record))
    return df.withColumn("layout", _encode_layout(width, sequence(lit(0), width - 1)))


def missing_columns() -> Column:
    """Count the record columns that are missing from a ``layout``."""
    return size(
        F.filter(
            from_json("layout", _LAYOUT_SCHEMA)["places"], lambda position: position < 0
        )
    )


def parse_lines(
    lines: DataFrame, record: Mapping[str, str], *passthrough: str
) -> DataFrame:
    """Parse each non-empty line into a row of the ``passthrough`` columns followed by the typed columns of ``record``.

    Empty, missing and invalid values become null, extra fields are dropped, and strings are not trimmed.
    """
    schema = to_ddl({**dict(lines.select(*passthrough).dtypes), **record})
    return _filter_non_empty_lines(lines, *passthrough).mapInArrow(
        partial(csv_batches.records, record=record), schema
    )


def find_malformed_lines(
    lines: DataFrame, record: Mapping[str, str], *passthrough: str
) -> DataFrame:
    """Return non-empty lines with the wrong field count or, failing that, with values that cannot be cast."""
    output_columns = {
        "line_text": "string",
        "extra_fields": "int",
        "unfit_columns": "array<string>",
    }
    schema = to_ddl({**dict(lines.select(*passthrough).dtypes), **output_columns})
    malformed = _filter_non_empty_lines(lines, *passthrough).mapInArrow(
        partial(csv_batches.faults, record=record), schema
    )
    has_wrong_width = col("extra_fields") != 0
    detail = when(has_wrong_width, format_string("%+d fields", "extra_fields"))
    return malformed.select(
        *passthrough,
        when(has_wrong_width, "wrong_width").otherwise("bad_value").alias("reason"),
        detail.otherwise(array_join("unfit_columns", ", ")).alias("detail"),
        "line_text",
    )


def infer_types(lines: DataFrame, source: str) -> DataFrame:
    """Return the narrowest common type and value count per ``source`` and ``column_no``, omitting empty columns."""
    output_columns = {
        "column_no": "int",
        "narrowest_type": "string",
        "value_count": "bigint",
    }
    schema = to_ddl({**dict(lines.select(source).dtypes), **output_columns})
    counts = _filter_non_empty_lines(lines, source).mapInArrow(
        partial(csv_batches.type_counts, source=source), schema
    )
    return counts.groupBy(source, "column_no").agg(
        narrowest_common_type().alias("inferred_type"),
        F.sum("value_count").alias("value_count"),
    )


def narrowest_common_type() -> Column:
    """Aggregate ``narrowest_type`` values into the narrowest type compatible with all, falling back to ``string``."""
    candidates = [
        when(bool_and(col("narrowest_type").isin(compatible)), dtype)
        for dtype, compatible in _COMPATIBLE_TYPES.items()
    ]
    return coalesce(*candidates, lit("string"))


def _encode_layout(width: Column, positions: Column) -> Column:
    return to_json(struct(width.alias("width"), positions.alias("places")))


def _filter_non_empty_lines(lines: DataFrame, *passthrough: str) -> DataFrame:
    return lines.where("line_text <> ''").select(
        *passthrough, make_valid_utf8("line_text").alias("line_text"), "layout"
    )
