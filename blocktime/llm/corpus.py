"""Shared Spark helpers for corpus operators: reading, annotating, joining and sampling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    desc,
    lit,
    make_valid_utf8,
    map_from_arrays,
    octet_length,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from blocktime.llm.arrays import batch_slices
from blocktime.session import MAX_BROADCAST_BYTES, get_parallelism, get_setting
from blocktime.sources.inputs import InputReader
from blocktime.storage.folder import HadoopFolder
from blocktime.storage.scratch import materialize

# Identifies a row even when ids are null or duplicated. Rows with the same key have the same id and text.
ROW_KEY = ("id_key", "text_key")

_BATCH_BYTES = 512 * 1024
_MIN_TASK_BYTES = 256 * 1024
_MIN_SPLIT_BYTES = 4 * 1024**2
_BYTES_PER_FIELD = 16
_MAX_LABELS = 256


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table, repartitioning it across cores if it is too small for Spark to split."""
    df = InputReader(spark, folder).read_as_stored(table)
    size_bytes = HadoopFolder(spark, folder).size_bytes(f"{table}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8 bytes, treating null as empty."""
    return make_valid_utf8(text_or_empty()).cast("binary")


def row_key_columns(*extra_columns: Column) -> list[Column]:
    """Build the :data:`ROW_KEY` columns, also distinguishing rows that differ in ``extra_columns``."""
    key_exprs = coalesce(col("doc_id").cast("long"), lit(0)), xxhash64(
        "doc_id", text_or_empty(), *extra_columns
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, ROW_KEY, strict=True)]


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def index_array(count_col: str) -> Column:
    """Return the array [0, ..., n - 1], where n is the value of ``count_col``."""
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` at full parallelism for expensive Python work. AQE would otherwise coalesce by size alone."""
    return df.repartition(get_parallelism(df.sparkSession), *keys).groupBy(*keys)


def annotate_documents(
    docs: DataFrame, annotate_fn: Callable[[list[bytes]], Sequence], ddl: str
) -> DataFrame:
    """Add the columns declared in ``ddl``. ``annotate_fn`` maps a list of UTF-8 texts to one sequence per column.

    Only the text column leaves the JVM. ``annotate_fn`` receives whole texts in batches of about 512 KiB.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def annotate_batch(texts: pa.Array) -> pa.Array:
        columns = zip(annotate_fn(texts.to_pylist()), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(column, field.type) for column, field in columns], fields=fields
        )

    def annotate_texts(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        return pa.concat_arrays(
            [
                annotate_batch(texts[row_slice])
                for row_slice in batch_slices(sizes, _BATCH_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so that a filter on an annotation does not make Spark evaluate it twice.
    annotation_struct = arrow_udf(annotate_texts, schema).asNondeterministic()(
        utf8_text()
    )
    temp_col = unique_column_name(docs, "findings")
    return (
        docs.withColumn(temp_col, annotation_struct)
        .withColumns({name: col(temp_col)[name] for name in schema.names})
        .drop(temp_col)
    )


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that grows with the corpus, to avoid sorting document text.

    The table is materialized first because Spark only splits skewed keys if neither side comes directly from an aggregate.
    """
    return materialize(df).hint("shuffle_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Like :func:`with_shuffle_hash_hint`, but broadcast if the estimated size is within ``spark.blocktime.maxBroadcastBytes``."""

    def estimate_bytes(value: Column, data_type: DataType) -> Column:
        payload_bytes = lit(0)
        if isinstance(data_type, StringType | BinaryType):
            payload_bytes = octet_length(value)
        elif isinstance(data_type, StructType):
            payload_bytes = sum(
                estimate_bytes(value[field.name], field.dataType) for field in data_type
            )
        elif isinstance(data_type, ArrayType):
            payload_bytes = aggregate(
                value,
                lit(0).cast("long"),
                lambda acc, x: acc + estimate_bytes(x, data_type.elementType),
            )
        return coalesce(payload_bytes, lit(0)) + _BYTES_PER_FIELD

    materialized_df = materialize(df)
    [[total_bytes]] = materialized_df.agg(
        F.sum(
            sum(
                estimate_bytes(col(field.name), field.dataType)
                for field in materialized_df.schema
            )
        )
    ).collect()
    can_broadcast = (total_bytes or 0) <= get_setting(
        df.sparkSession, MAX_BROADCAST_BYTES
    )
    return materialized_df.hint("broadcast" if can_broadcast else "shuffle_hash")


def join_annotations(
    docs: DataFrame,
    join_keys: Sequence[Column],
    annotations_df: DataFrame,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Left join ``annotations_df`` and add ``columns``, computed from the matching row or from nulls if there is none.

    The input columns are nested in a ``doc`` struct during the join to avoid name collisions.
    """
    nested_df = docs.select(struct(docs["*"]).alias("doc"), *join_keys)
    temp_col = unique_column_name(docs, "findings")
    annotation_struct = struct(
        *(value.alias(name) for name, value in columns.items())
    ).alias(temp_col)
    joined_df = (
        nested_df.join(annotations_df, nested_df.columns[1:], "left")
        .select("doc", annotation_struct)
        .select("doc.*", temp_col)
    )
    return joined_df.withColumns({name: col(temp_col)[name] for name in columns}).drop(
        temp_col
    )


def sample_labelled_texts(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Take a stratified sample of distinct ``label`` and full binary ``text`` rows, within ``max_rows`` and ``max_bytes``.

    Both limits are split evenly among the 256 most frequent labels. Sampling is hash-based, so it does not depend on
    partitioning. Null labels, empty texts and texts larger than half a label's byte budget are excluded.
    """
    text_bytes = octet_length("text")
    valid_df = examples.select("label", utf8_text().alias("text")).where(
        col("label").isNotNull() & (text_bytes > 0)
    )
    label_stats = valid_df.groupBy("label").agg(
        count("*").alias("rows"), F.sum(text_bytes).alias("bytes")
    )
    top_labels = label_stats.orderBy(desc("rows"), "label").take(
        min(_MAX_LABELS, max_rows)
    )
    if not top_labels:
        return valid_df.limit(0)

    rows_per_label = max_rows // len(top_labels)
    bytes_per_label = max_bytes // len(top_labels)
    # Oversample by 2x to allow for rows removed by deduplication.
    rates = [
        2.0 * min(rows_per_label / stats.rows, bytes_per_label / stats.bytes)
        for stats in top_labels
    ]
    rate = try_element_at(
        map_from_arrays(lit([stats.label for stats in top_labels]), lit(rates)),
        col("label"),
    )
    hash_fraction = xxhash64("text") / 2.0**64 + 0.5
    cumulative_window = (
        Window.partitionBy("label")
        .orderBy(hash_fraction)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_budget = (count("*").over(cumulative_window) <= rows_per_label) & (
        F.sum(text_bytes).over(cumulative_window) <= bytes_per_label
    )
    sampled_df = valid_df.where(
        (hash_fraction < rate) & (text_bytes <= bytes_per_label // 2)
    ).distinct()
    return sampled_df.withColumn("fits", within_budget).where("fits").drop("fits")
