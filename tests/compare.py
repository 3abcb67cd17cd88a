"""Helpers for collecting results and comparing them with each other or with reference SQL."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from blocktime.queries import sql
from blocktime.schemas import INPUT_TABLES


def read_input_rows(input_dir: str, table: str) -> list[dict[str, Any]]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def database(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(input_dir) / f"{table}.parquet"
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_sql(query_name: str, input_dir: str | Path) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    return database(input_dir).sql(sql.statement(query_name)).to_arrow_table()


def values(df: DataFrame, *columns: str, by: str | None = None) -> list[Any]:
    """Collect one column as values or several as tuples, sorted on ``by`` if given and otherwise on those columns."""
    sorted_df = (
        df.coalesce(1).sortWithinPartitions(*([by] if by else columns)).select(*columns)
    )
    rows = [tuple(row.values()) for row in sorted_df.toArrow().to_pylist()]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_scanned_rows(filtered_df: DataFrame) -> int:
    """Return the number of rows output by the file scan after pruning and data skipping."""
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-11,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = (
        pa.timestamp("us", "UTC") if getattr(dtype, "tz", None) else dtype
        for dtype in table.schema.types
    )
    table = table.cast(pa.schema(zip(table.column_names, types, strict=True)))
    non_float_columns = {
        name: table[name]
        for name in table.column_names
        if not pa.types.is_floating(table[name].type)
    }
    sort_keys = non_float_columns | {
        name: pc.round(table[name], 7)
        for name in table.column_names
        if name not in non_float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
