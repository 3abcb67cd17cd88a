"""Find the anchor (minimizer) of each byte window: its n-gram with the smallest hash. Identical windows share an anchor."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from blocktime.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64_view,
    mix64,
    find_segment_indices,
    batch_slices,
    run_start_mask,
)

_BATCH_BYTES = 1024**2
_OFFSET_BITS = 16
MAX_CHUNK_BYTES = 1 << _OFFSET_BITS
SEGMENT_DDL = (
    "start int, end int, places int, anchor long, digest binary, settled boolean"
)


def anchored_segments(
    length: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each row's ``data`` into segments: runs of consecutive windows with the same ``anchor``.

    A segment covers the windows starting in [``start``, ``end``). ``places`` counts its anchor positions and ``digest``
    is a 128-bit hash of its bytes. Identical segments, as in a text that repeats one word, are deduplicated within each
    1 MiB batch, keeping the first. Extra rows flagged ``settled`` give the window ranges covered by all the copies.
    """
    for batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(batch["data"]).to_numpy(), _BATCH_BYTES
        ):
            yield _segment_batch(batch[row_slice], length, gram)


def _segment_batch(batch: pa.RecordBatch, length: int, gram: int) -> pa.RecordBatch:
    chunks = batch["data"].to_pylist()
    row_slices = batch_slices([len(chunk) for chunk in chunks], MAX_CHUNK_BYTES)
    segments = [
        _find_segments(chunks[row_slice], row_slice.start, length, gram)
        for row_slice in row_slices
    ]
    chunk_ids, starts, ends, anchor_counts, anchors = map(
        np.concatenate, zip(*segments, strict=True)
    )
    spans = zip(
        chunk_ids.tolist(), starts.tolist(), (ends + length - 1).tolist(), strict=True
    )
    digests = pa.array(
        [
            xxhash.xxh3_128_digest(chunks[chunk_id][start:end])
            for chunk_id, start, end in spans
        ]
    )

    digest_ids = digests.dictionary_encode().indices.to_numpy()
    unique_indices = np.unique(digest_ids, return_index=True)[1]
    is_duplicate = np.bincount(digest_ids)[digest_ids] > 1
    is_boundary = np.append(
        run_start_mask(is_duplicate) | run_start_mask(chunk_ids), True
    )
    first, last = (
        np.append(unique_indices, np.flatnonzero(is_duplicate & mask))
        for mask in (is_boundary[:-1], is_boundary[1:])
    )
    segment_columns = {
        "start": starts[first].astype(np.int32),
        "end": ends[last].astype(np.int32),
        "places": anchor_counts[first].astype(np.int32),
        "anchor": anchors[first].view(np.int64),
        "digest": digests.take(first),
        "settled": np.arange(len(first)) >= len(unique_indices),
    }
    passthrough = batch.drop_columns("data").take(chunk_ids[first])
    return pa.record_batch(
        dict(zip(passthrough.schema.names, passthrough.columns, strict=True))
        | segment_columns
    )


def _find_segments(
    chunks: list[bytes], first_chunk_id: int, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
    hashes = _sliding_window_reduce(
        mix64(sliding_uint64_view(b"".join(chunks))),
        8,
        gram,
        lambda left, right: mix64(left) + right,
    )
    sort_keys = hashes << _OFFSET_BITS | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_window_reduce(sort_keys, 1, length - gram + 1, np.minimum)

    # Also end a run after each chunk's last window. Windows from there to the next chunk span both and are dropped.
    window_ends = offsets[1:] - length + 1
    is_boundary = np.append(run_start_mask(minimizers), True)
    is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_ids = find_segment_indices(boundaries[:-1], offsets)
    in_chunk = boundaries[:-1] < window_ends[chunk_ids]
    starts = boundaries[:-1][in_chunk]
    ends = boundaries[1:][in_chunk]
    chunk_ids = chunk_ids[in_chunk]
    anchors = hashes[minimizers[starts] & MAX_CHUNK_BYTES - 1]

    first_runs = np.flatnonzero(run_start_mask(anchors) | run_start_mask(chunk_ids))
    anchor_counts = np.diff(first_runs, append=len(anchors))
    chunk_offsets = offsets[chunk_ids[first_runs]]
    starts = starts[first_runs] - chunk_offsets
    ends = ends[first_runs + anchor_counts - 1] - chunk_offsets
    return (
        chunk_ids[first_runs] + first_chunk_id,
        starts,
        ends,
        anchor_counts,
        anchors[first_runs],
    )


def _sliding_window_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        values = combine(values[:-shift], values[shift:])
        width = width + shift
    return values
