"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Backtick-quote a column name so that ``select`` treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def materialize_with_counts(
    df: DataFrame, materialize: Callable[[DataFrame], DataFrame], *counts: Column
) -> tuple[DataFrame, list[int]]:
    """Compute ``df`` once using ``materialize``, collecting ``counts`` as observed metrics in the same pass."""
    observation = Observation()
    names = [f"count_{index}" for index in range(len(counts))]
    materialized_df = materialize(
        df.observe(
            observation,
            *(count.alias(name) for count, name in zip(counts, names, strict=True)),
        )
    )
    metrics = observation.get
    return materialized_df, [metrics[name] for name in names]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
