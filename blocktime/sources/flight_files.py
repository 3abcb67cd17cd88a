"""Read uncompressed flight files: wide CSVs whose headers vary between deliveries.

Headers are extracted with an aggregation and joined back to the lines, so no file has to be collected in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
)

from blocktime.functions.names import sanitize_column_name
from blocktime.operators.joins import LookupTable
from blocktime.schemas import FLIGHT_SCHEMA
from blocktime.sources import csv_batches, csv_lines


def read_paths(
    spark: SparkSession, paths: Sequence[str], record: Mapping[str, str] = FLIGHT_SCHEMA
) -> DataFrame:
    """Read the flight files under the given paths or globs into the ``record`` schema, adding ``file_path``."""
    files = spark.read.text(
        list(paths), pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    lines = files.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        col("value").alias("line_text"),
    )
    headers = (
        lines.where("file_block_start = 0")
        .withColumn("position", monotonically_increasing_id())
        .groupBy("file_path")
        .agg(min_by("line_text", "position").alias("header"))
    )
    layouts = LookupTable.of(
        csv_lines.with_layout_by_name(headers, record).drop("header"), ["file_path"]
    )
    data_lines = lines.mapInArrow(csv_batches.without_first_lines, lines.schema.toDDL())
    return csv_lines.parse_lines(
        layouts.attach(data_lines, "inner", salt_by="line_text"), record, "file_path"
    )


class FlightFiles:
    """Parses and validates flight files given as rows of ``file_id``, ``line_no`` and ``line_text``."""

    def __init__(self, lines: DataFrame):
        self._lines = lines.select("file_id", "line_no", "line_text")
        self._layouts = LookupTable.of(
            csv_lines.with_layout_by_name(_extract_headers(lines), FLIGHT_SCHEMA),
            ["file_id"],
        )

    def records(self) -> DataFrame:
        """Parse each non-empty line after the header into a typed record with its ``file_id``."""
        return csv_lines.parse_lines(self._data_lines(), FLIGHT_SCHEMA, "file_id")

    def faulty_lines(self) -> DataFrame:
        """Return malformed lines: those with the wrong field count, or else with values invalid for their columns."""
        return csv_lines.find_malformed_lines(
            self._data_lines(), FLIGHT_SCHEMA, "file_id", "line_no"
        )

    def validation(self, malformed_lines: DataFrame) -> DataFrame:
        """Return each file's missing schema columns and its counts of malformed and valid lines."""
        error_counts = malformed_lines.groupBy("file_id").agg(
            count_if(col("reason") == "wrong_width").alias("wrong_width_lines"),
            count_if(col("reason") == "bad_value").alias("bad_value_lines"),
        )
        missing_columns = csv_lines.missing_columns().alias("missing_columns")
        files = self._layouts.table.select("file_id", missing_columns, "data_lines")
        valid_count = (
            col("data_lines") - col("wrong_width_lines") - col("bad_value_lines")
        )
        return (
            files.join(error_counts, "file_id", "left")
            .fillna(0)
            .withColumn("good_lines", valid_count)
        )

    def inferred_types(self) -> DataFrame:
        """Return the value count and the narrowest type that fits all values for each named column of each file."""
        types = csv_lines.infer_types(self._data_lines(), "file_id")
        columns = _explode_header_columns(self._layouts.table, "column_name")
        empty_column_defaults = {"inferred_type": "string", "value_count": 0}
        return columns.join(types, ["file_id", "column_no"], "left").fillna(
            empty_column_defaults
        )

    def _data_lines(self) -> DataFrame:
        return self._layouts.attach(
            self._lines, "inner", col("line_no") > col("header_no"), salt_by="line_no"
        )


def sanitize_column_names(lines: DataFrame) -> DataFrame:
    """Sanitize each file's column names for use in tables, and flag any case-insensitive collisions."""
    cleaned = _explode_header_columns(_extract_headers(lines), "raw_name").withColumn(
        "clean_name", sanitize_column_name("raw_name")
    )
    name_window = Window.partitionBy("file_id", lower("clean_name"))
    return cleaned.withColumn("collides", count("*").over(name_window) > 1)


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``, its line number, and the count of non-empty ``data_lines``."""
    header = min_by("line_text", "line_no")
    data_line_count = count_if(col("line_text") != "") - (header != "").cast("int")
    return lines.groupBy("file_id").agg(
        header.alias("header"),
        F.min("line_no").alias("header_no"),
        data_line_count.alias("data_lines"),
    )


def _explode_header_columns(headers: DataFrame, output_col: str) -> DataFrame:
    """Return one row per named header field, with its 1-based ``column_no``."""
    fields = headers.select(
        "file_id",
        posexplode(csv_lines.parse_header_names("header")).alias("place", output_col),
    )
    return fields.where(col(output_col) != "").select(
        "file_id", (col("place") + 1).alias("column_no"), output_col
    )
