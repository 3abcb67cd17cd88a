"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from blocktime.llm.arrays import sizes_to_offsets, batch_slices, ranges
from blocktime.llm.bin_completion import pack_by_bin_completion
from blocktime.llm.corpus import unique_column_name, repartition_and_group, utf8_text
from blocktime.llm.tokenization import WordEncoder, validate_byte_level_tokenizer
from blocktime.operators.joins import LookupTable
from blocktime.storage.scratch import materialize

_BATCH_BYTES = 4 * 1024**2
_BYTES_PER_ID = 4
_MIN_SEARCH_BUDGET = 20_000


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document, so a null or empty text yields one chunk of length 1. Documents longer
    than ``capacity`` tokens are split into chunks of that size, of which only the first may be shorter. ``ids`` holds
    little-endian uint32 values. Special tokens that appear literally in the text are encoded as special tokens. Each
    input row is a separate document, and its other columns are dropped. Only the driver reads ``tokenizer_file``.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    validate_byte_level_tokenizer(definition)
    texts = docs.select(col("doc_id").cast("long"), utf8_text().alias("text"))
    chunk_partition = partial(_chunk_batches, definition, capacity, end_id)
    return texts.mapInArrow(
        chunk_partition, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    pool_pieces: int = 16_384,
    budget_per_chunk: int = 12,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, a ``piece`` and a ``length`` up to ``capacity``.

    Full chunks form their own sequences and are not shuffled. The rest are hash-partitioned into pools of about
    ``pool_pieces`` chunks, each reflecting the corpus's length distribution, and packed by bin completion. Among
    chunks of equal length, the smaller id is placed first. Chunks whose length is null, below 1 or above
    ``capacity`` cannot be packed and get nulls. Empty input produces empty output.
    """
    row_id_col = unique_column_name(chunks, "piece_row")
    placement_col = unique_column_name(chunks, "place")
    indexed_chunks = materialize(
        chunks.withColumn(row_id_col, monotonically_increasing_id())
    )
    short_chunks = indexed_chunks.where(col("length").between(1, capacity - 1)).select(
        row_id_col, "doc_id", "piece", "length"
    )
    short_chunks = short_chunks.toDF("row", "doc_id", "piece", "length")
    n_pools = max(1, math.ceil(short_chunks.count() / pool_pieces))
    pooled_chunks = short_chunks.withColumn(
        "pool", pmod(xxhash64("doc_id", "piece"), lit(n_pools))
    )
    # Salt oversized pools to split them. This skew only occurs when many rows share an id.
    pool_sizes = LookupTable.of(pooled_chunks.groupBy("pool").count(), ["pool"])
    salt = pmod(xxhash64("row"), ceil(col("count") / (2 * pool_pieces)))
    placements = (
        repartition_and_group(
            pool_sizes.attach(pooled_chunks, salt_by="row").withColumn("split", salt),
            "pool",
            "split",
        )
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity, budget_per_chunk),
            "row long, sequence long, offset long",
        )
        .select(
            col("row").alias(row_id_col),
            struct("sequence", "offset").alias(placement_col),
        )
    )
    is_full = col("length").eqNullSafe(capacity)
    full_chunks = indexed_chunks.where(is_full).withColumns(
        {"sequence_id": col(row_id_col), "offset": lit(0).cast("long")}
    )
    other_chunks = indexed_chunks.where(~is_full).join(
        placements.hint("shuffle_hash"), row_id_col, "left"
    )
    packed_chunks = other_chunks.withColumns(
        {
            "sequence_id": col(placement_col).sequence,
            "offset": col(placement_col).offset,
        }
    )
    return full_chunks.drop(row_id_col).union(
        packed_chunks.drop(row_id_col, placement_col)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(chunks.ids, lit(b""), lambda acc, x: concat(acc, x))
    columns = (
        ids.alias("ids"),
        chunks.doc_id.alias("doc_ids"),
        chunks.offset.alias("offsets"),
    )
    return packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), *columns
    )


def _chunk_batches(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or WordEncoder(definition)
        for batch_slice in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
        ):
            ids, bounds = encoder.encode(batch["text"][batch_slice].to_pylist())
            ids = np.insert(ids, bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            chunk_idx = ranges(np.zeros_like(n_chunks), n_chunks)
            ends = doc_lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
            lengths = np.minimum(ends, capacity)
            offsets = pa.array(
                sizes_to_offsets(lengths) * _BYTES_PER_ID, pa.int32()
            ).buffers()[1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][batch_slice].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(doc_idx), [None, offsets, pa.py_buffer(ids)]
                    ),
                }
            )


def _pack_pool(pool: pa.Table, capacity: int, budget_per_chunk: int) -> pa.Table:
    """Pack one pool's chunks into sequences. Each sequence's id is the row id of its first chunk."""
    pool = pool.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "row")]
    )
    bins = pack_by_bin_completion(
        pool["length"].to_pylist(),
        capacity,
        max(_MIN_SEARCH_BUDGET, budget_per_chunk * len(pool)),
    )
    lengths = np.concatenate(bins)
    chunk_counts = [len(bin_items) for bin_items in bins]
    row_ids = np.empty(len(pool), np.int64)
    row_ids[np.argsort(lengths, kind="stable")] = pool["row"].to_numpy()
    first_indices = np.repeat(sizes_to_offsets(chunk_counts)[:-1], chunk_counts)
    starts = sizes_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "row": row_ids,
            "sequence": row_ids[first_indices],
            "offset": starts - starts[first_indices],
        }
    )
