"""Exact substring deduplication across a corpus using sharded suffix arrays.

A single corpus-wide suffix array does not distribute across a cluster, and arbitrary sharding would miss cross-shard
duplicates. Windows are therefore partitioned so that identical ones are always co-located:

1. Each window of the target length is keyed by its *anchor* (minimizer), its n-gram with the smallest hash.
2. A window with a unique anchor cannot be a duplicate. All others go to the shard of the first chunk (by key hash)
   containing their anchor. Adjacent windows usually share that chunk, so they are shuffled as contiguous runs.
3. Each shard is suffix-sorted. A window is a duplicate if the longest common prefix (LCP) of its suffix and an
   adjacent suffix is at least the window length.

A very frequent anchor would skew its shard, so the segments around it are deduplicated first. If too many distinct
variants remain, they are rerouted using longer anchors that distinguish them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from blocktime.functions.frames import union_all
from blocktime.llm.anchors import MAX_CHUNK_BYTES, SEGMENT_DDL, anchored_segments
from blocktime.llm.arrays import sizes_to_offsets, find_segment_indices
from blocktime.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    with_shuffle_hash_hint,
    join_annotations,
    row_key_columns,
    text_or_empty,
)
from blocktime.llm.induced_sorting import MAX_LCP_LIMIT, descending_suffixes
from blocktime.llm.spilling import SpillWorkspace
from blocktime.session import get_parallelism
from blocktime.storage.scratch import materialize, create_scratch_folder

_CHUNK_KEY = (*ROW_KEY, "origin")
_WINDOWS_PER_CHUNK = MAX_CHUNK_BYTES // 2
_MIN_SHARD_BYTES = 64 * 1024
# Routing modes for a run: sent to its shard as is, sent on behalf of its duplicates, or rerouted because of skew.
_AS_IT_IS = "as_it_is"
_COLLAPSED = "collapsed"
_CROWDED = "crowded"
# Byte values are shifted to reserve sentinels for the end of a shard (0) and the end of a run (1).
_STRETCH_END, _BYTE_SHIFT = 1, 2


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 6 * 1024**2,
    max_holders: int = 64,
    workspace: SpillWorkspace | None = None,
) -> DataFrame:
    """Add ``repeats`` (maximal duplicate spans as UTF-8 byte offsets ``start`` and ``end``) and the ``kept`` bytes.

    A byte is removed if it lies in a ``length``-byte window that also occurs elsewhere in the input, including in the
    same text or at an overlapping position. All occurrences are removed. A span can end mid-character, so ``kept`` is
    binary. ``shard_bytes`` and ``max_holders`` (the segment count above which an anchor is split) do not affect the
    result. By default, tasks spill to the shared folder if it is mounted, and otherwise keep their shard in memory.

    Null or empty text yields empty ``repeats`` and ``kept``. Long text is never truncated. Every row counts as an
    occurrence, with or without an id, so the text of a duplicate row is removed if it is long enough.
    """
    if not 8 <= length <= MAX_LCP_LIMIT:
        raise ValueError(f"The length must lie between 8 and {MAX_LCP_LIMIT}.")
    chunks = _split_into_chunks(docs, length)
    candidate_runs = []
    spans = []
    for anchor_length in sorted(
        {max(8, length * percent // 100) for percent in (32, 92, 100)}
    ):
        duplicate_spans, runs = _route_windows(
            chunks.select(*_CHUNK_KEY, "data"), length, anchor_length, max_holders
        )
        routed = materialize(_extract_run_bytes(chunks, runs, length), "way")
        # Deduplicate the variants, since each copy of a duplicate row emits them again.
        variants = materialize(routed.where(col("way") != _AS_IT_IS).distinct())
        spans.append(duplicate_spans)
        candidate_runs += [
            routed.where(col("way") == _AS_IT_IS),
            variants.where(col("way") == _COLLAPSED),
        ]
        if (chunks := variants.where(col("way") == _CROWDED)).isEmpty():
            break
    workspace = workspace or _create_shared_workspace(docs)
    spans.append(
        _find_duplicates_by_shard(
            union_all([*candidate_runs, chunks]), length, shard_bytes, workspace
        )
    )

    grouped_spans = _merge_spans(union_all(spans), *ROW_KEY).groupBy(*ROW_KEY)
    repeats_by_doc = broadcast_if_small(
        grouped_spans.agg(
            sort_array(collect_list(struct("start", "end"))).alias("repeats")
        )
    )
    repeats = coalesce("repeats", array())
    deduplicated_bytes = _remove_spans(
        coalesce(col("doc.text").cast("binary"), lit(b"")), repeats
    )
    return join_annotations(
        docs,
        row_key_columns(),
        repeats_by_doc,
        {"repeats": repeats, "kept": deduplicated_bytes},
    )


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, so that each window lies in exactly one chunk."""
    texts = docs.select(
        *row_key_columns(), text_or_empty().cast("binary").alias("data")
    )
    last_start = octet_length("data") - length
    chunk_offsets = explode(
        when(last_start >= 0, sequence(lit(0), last_start, lit(_WINDOWS_PER_CHUNK)))
    )
    data = substring("data", col("origin") + 1, _WINDOWS_PER_CHUNK + length - 1)
    return texts.withColumn("origin", chunk_offsets).select(
        *_CHUNK_KEY, data.alias("data")
    )


def _route_windows(
    chunks: DataFrame, length: int, anchor_length: int, max_holders: int
) -> tuple[DataFrame, DataFrame]:
    """Return known duplicate spans, and candidate runs with their partition key (``home``) and routing mode (``way``).

    Each window belongs to at most one run; otherwise it would match itself as a duplicate.
    """
    compute_segments = partial(anchored_segments, length, anchor_length)
    anchored = materialize(
        chunks.mapInArrow(
            compute_segments, f"id_key long, text_key long, origin int, {SEGMENT_DDL}"
        )
    )
    segments = anchored.where("NOT settled")
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum("places").alias("n"),
        count("*").alias("holders"),
        F.min(xxhash64(*_CHUNK_KEY)).alias("home"),
    )
    candidates = materialize(
        segments.join(
            with_shuffle_hash_hint(anchor_stats.where("n > 1").drop("n")), "anchor"
        )
    )
    non_skewed = candidates.where(col("holders") <= max_holders)
    skewed = candidates.where(col("holders") > max_holders)

    first_occurrence = F.min(struct(*_CHUNK_KEY, "start", "end")).alias("first")
    distinct_segments = materialize(
        skewed.groupBy("anchor", "digest").agg(
            count("*").alias("copies"), first_occurrence
        )
    )
    duplicates = skewed.join(
        distinct_segments.where("copies > 1"), "digest", "left_semi"
    )
    duplicates = union_all([duplicates, anchored.where("settled")])
    spans = duplicates.select(
        *ROW_KEY,
        expr("origin + start AS start"),
        expr(f"origin + end + {length - 1} AS end"),
    )

    variant_counts = with_shuffle_hash_hint(
        distinct_segments.groupBy("anchor").count().where("count > 1")
    )
    routing_mode = when(col("count") > max_holders, _CROWDED).otherwise(_COLLAPSED)
    variants = distinct_segments.join(variant_counts, "anchor").select(
        "first.*", col("anchor").alias("home"), routing_mode.alias("way")
    )
    return spans, _merge_spans(non_skewed, *_CHUNK_KEY, "home").withColumn(
        "way", lit(_AS_IT_IS)
    ).unionByName(variants)


def _extract_run_bytes(chunks: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Extract the bytes of each run of windows as a separate chunk."""
    runs_by_chunk = runs.groupBy(*_CHUNK_KEY).agg(
        collect_list(struct("start", "end", "home", "way")).alias("cuts")
    )
    exploded = chunks.join(broadcast_if_small(runs_by_chunk), list(_CHUNK_KEY)).select(
        *_CHUNK_KEY, "data", inline("cuts")
    )
    data = substring("data", col("start") + 1, col("end") - col("start") + length - 1)
    return exploded.select(
        *ROW_KEY, expr("origin + start AS origin"), data.alias("data"), "home", "way"
    )


def _merge_spans(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Merge overlapping or adjacent spans for each key."""
    window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_ids = spans.withColumn("apart", col("start") > prev_max_end).withColumn(
        "run", count_if("apart").over(window)
    )
    return (
        with_run_ids.groupBy(*key_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_duplicates_by_shard(
    runs: DataFrame, length: int, shard_bytes: int, workspace: SpillWorkspace
) -> DataFrame:
    """Repartition runs by ``home`` and return the spans of duplicate windows within each shard."""
    [[total_bytes]] = runs.agg(F.sum(octet_length("data"))).collect()
    min_partitions = min(
        get_parallelism(runs.sparkSession), (total_bytes or 0) // _MIN_SHARD_BYTES + 1
    )
    shards = runs.repartition(
        max(min_partitions, math.ceil((total_bytes or 0) / shard_bytes)), "home"
    ).select(*_CHUNK_KEY, "data")
    find_spans = partial(_find_duplicate_spans, length, workspace)
    return shards.mapInArrow(
        find_spans, "id_key long, text_key long, start int, end int"
    )


def _find_duplicate_spans(
    length: int, workspace: SpillWorkspace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in one shard. Identical runs are reported in full and suffix-sorted only once.

    A window that crosses a run boundary can only match other such windows, and is ignored.
    """
    key_batches = []
    sizes = []
    content_ids = []
    id_by_digest = {}

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch in batches:
            key_batches.append(batch.select(_CHUNK_KEY).take(np.arange(len(batch))))
            for data in (scalar.as_py() for scalar in batch["data"]):
                if (digest := xxhash.xxh3_128_digest(data)) not in id_by_digest:
                    id_by_digest[digest] = len(id_by_digest)
                    yield np.append(
                        np.frombuffer(data, np.uint8) + np.int16(_BYTE_SHIFT),
                        np.int16(_STRETCH_END),
                    )
                sizes.append(len(data))
                content_ids.append(id_by_digest[digest])
        yield np.zeros(1, np.int16)

    def build_span_batch(
        row_indices: np.ndarray, starts: np.ndarray | int, ends: np.ndarray
    ) -> pa.RecordBatch:
        *key_arrays, base_offsets = run_keys.take(row_indices).columns
        bounds = (
            (base_offsets.to_numpy() + bound).astype(np.int32)
            for bound in (starts, ends)
        )
        return pa.record_batch([*key_arrays, *bounds], names=[*ROW_KEY, "start", "end"])

    text = workspace.joined(iter_symbols(), np.int16)
    if not key_batches:
        return
    run_keys = pa.concat_batches(key_batches)
    run_lengths = np.array(sizes)
    duplicate_rows = np.flatnonzero(np.bincount(content_ids)[content_ids] > 1)
    yield build_span_batch(duplicate_rows, 0, run_lengths[duplicate_rows])

    distinct_rows = np.unique(content_ids, return_index=True)[1]
    offsets = sizes_to_offsets(run_lengths[distinct_rows] + 1)
    is_duplicate = _duplicate_window_mask(text, length, workspace)
    for batch_slice in workspace.steps(len(text)):
        windows = np.flatnonzero(is_duplicate[batch_slice]) + batch_slice.start
        windows = windows[
            windows + length < offsets[find_segment_indices(windows, offsets) + 1]
        ]
        is_boundary = np.diff(windows, prepend=-2, append=-2) != 1
        first_windows = windows[is_boundary[:-1]]
        last_windows = windows[is_boundary[1:]]
        run_indices = find_segment_indices(first_windows, offsets)
        yield build_span_batch(
            distinct_rows[run_indices],
            first_windows - offsets[run_indices],
            last_windows + length - offsets[run_indices],
        )


def _duplicate_window_mask(
    text: np.ndarray, length: int, workspace: SpillWorkspace
) -> np.ndarray:
    """Return a mask of the suffixes whose LCP with a neighbour in the suffix array is at least ``length``."""
    is_duplicate = workspace.zeros(len(text), bool)
    prev_position = 0
    for positions, lcp_lengths in descending_suffixes(
        text, 256 + _BYTE_SHIFT, length, workspace
    ):
        match_indices = np.flatnonzero(lcp_lengths >= length)
        is_duplicate[positions[match_indices]] = is_duplicate[
            np.append(prev_position, positions)[match_indices]
        ] = True
        prev_position = positions[-1]
    return is_duplicate


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the given byte spans from ``data``. The spans must be sorted and disjoint."""
    gap_starts = array_prepend(spans.end, 0)
    gap_ends = array_append(spans.start, octet_length(data))

    def concat_gaps(text_bytes: Column) -> Column:
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: substring(text_bytes, start + 1, end - start),
        )
        return array_join(gaps.cast("array<string>"), "").cast("binary")

    # Bind the bytes to a lambda variable to avoid copying them once per span.
    return transform(array(data), concat_gaps)[0]


def _create_shared_workspace(docs: DataFrame) -> SpillWorkspace:
    scratch_uri = urlparse(create_scratch_folder(docs.sparkSession, "suffix-sorting"))
    return SpillWorkspace(scratch_uri.path if scratch_uri.scheme == "file" else None)
