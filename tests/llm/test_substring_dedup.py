"""Tests for suffix sorting and suffix-array-based substring deduplication."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest

from blocktime.llm import queries
from blocktime.llm.induced_sorting import descending_suffixes
from blocktime.llm.spilling import RankQueue, SpillWorkspace
from blocktime.llm.substring_dedup import remove_duplicate_substrings
from tests.compare import read_input_rows
from tests.conditions import simulate_executor_loss
from tests.llm.made_up import (
    assert_input_preserved,
    documents,
    replace_random_words,
    sort_rows,
    collect_dicts,
    make_edge_case_rows,
    select_sorted_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_substring_dedup(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    hashes_by_doc = [
        [
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        ]
        for _, text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for (doc_id, text), doc_hashes in zip(texts, hashes_by_doc, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            duplicate_mask[start : start + min_length] = b"x" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        yield doc_id, spans, bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )


def test_rank_queue_drains_in_order_across_spilled_blocks(tmp_path):
    queue = RankQueue(1000, SpillWorkspace(str(tmp_path), block=64))
    ranks = np.random.default_rng(1).permutation(1000)
    for batch in np.split(ranks, 20):
        queue.push(batch, batch + 7)
    assert np.concatenate(list(queue.drain())).tolist() == list(range(7, 1007))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("block", "on_disk"), [(40, True), (100, False), (10**6, True)]
)
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, block, on_disk):
    rng = random.Random(block)
    for _ in range(60):
        alphabet_size, max_lcp = rng.choice([2, 3, 4, 30]), rng.choice([1, 6, 400])
        text = rng.choices(range(1, alphabet_size), k=rng.randrange(25)) * rng.randint(
            1, 6
        )
        text += [
            *rng.choices(range(1, alphabet_size), k=rng.randrange(60)),
            *text[:30],
            0,
        ]
        batches = descending_suffixes(
            np.array(text),
            alphabet_size,
            max_lcp,
            SpillWorkspace(on_disk and str(tmp_path), block),
        )
        positions, lcps = map(np.concatenate, zip(*batches, strict=True))
        expected_positions = sorted(
            range(len(text)), key=lambda start, text=text: text[start:], reverse=True
        )
        assert positions.tolist() == expected_positions
        expected_lcps = [
            len(os.path.commonprefix([text[left:], text[right:]]))
            for left, right in pairwise(expected_positions)
        ]
        assert lcps.tolist() == [0, *(min(max_lcp, length) for length in expected_lcps)]


def test_sort_peak_memory_is_below_suffix_array_size(tmp_path):
    text = np.frombuffer(generate_text(1, 60_000).encode() + b"\0", np.uint8)
    workspace = SpillWorkspace(str(tmp_path), 16_384)
    tracemalloc.start()
    n_suffixes = sum(
        len(positions) for positions, _ in descending_suffixes(text, 256, 50, workspace)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_suffixes == len(text)
    assert peak_bytes < 8 * len(text)


def test_removed_bytes_match_reference_on_edge_cases(spark):
    passage = (
        generate_text("passage", 80, "cc")
        .encode()[:400]
        .decode(errors="ignore")
        .ljust(230)
    )
    min_length_text = generate_text("exact", 100)[:400]
    rows = [row for row in make_edge_case_rows() if row[1] != "z" * 70_000]
    rows += [
        (1, f"1{min_length_text}2"),
        (2, f"3{min_length_text}4"),
        (3, f"5{min_length_text[1:]}6"),
        (4, "y" * 400),
        (5, "w" * 401),
    ]
    rows += [
        (6, f"ж{passage}а"),
        (7, f"Ӷ{passage}б"),
        (8, min_length_text[:200]),
        (9, min_length_text[200:]),
    ]
    rows += [
        (10, generate_text("long", 40_000)[32_500:33_300]),
        (11, f"{generate_text(11, 90)}|{generate_text(11, 90)}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    actual = collect_dicts(remove_duplicate_substrings(docs))
    assert_input_preserved(actual, docs, "kept")
    assert select_sorted_rows(actual, "doc_id", "repeats", "kept") == sort_rows(
        reference_substring_dedup(rows, 400)
    )


def test_matches_reference_with_skewed_anchors_small_shards_and_executor_loss(
    cramped_spark, tmp_path
):
    base_text = generate_text("base", 60)
    shared_line = generate_text("line", 7)
    texts = [replace_random_words(base_text, i, i % 4) for i in range(40)] + [
        "-" * length for length in range(45, 60)
    ]
    texts += [
        f"{generate_text(i, 9)} {shared_line} {generate_text(-i, 9)}"
        for i in range(1, 150)
    ] + [shared_line * 30, shared_line * 31]
    rows = list(enumerate(texts))
    workspace = SpillWorkspace(str(tmp_path), 2048)
    deduplicated_df = remove_duplicate_substrings(
        documents(cramped_spark, rows),
        50,
        shard_bytes=3000,
        max_holders=3,
        workspace=workspace,
    )
    deduplicated_df.collect()
    simulate_executor_loss(cramped_spark)
    assert select_sorted_rows(
        collect_dicts(deduplicated_df), "doc_id", "repeats", "kept"
    ) == sort_rows(reference_substring_dedup(rows, 50))


def test_window_between_segments_in_same_shard_does_not_match_itself(spark):
    rng = random.Random(1)
    base_text = generate_text("base", 3000)
    fragments = [
        base_text[start : start + rng.randint(17, 60)]
        for start in rng.sample(range(len(base_text)), 1200)
    ]
    rows = list(
        enumerate(
            [base_text, *("|".join(fragments[offset::12]) for offset in range(12))]
        )
    )
    actual = collect_dicts(remove_duplicate_substrings(documents(spark, rows), 50))
    assert select_sorted_rows(actual, "doc_id", "repeats", "kept") == sort_rows(
        reference_substring_dedup(rows, 50)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_duplicate_substrings(documents(spark, []))) == []


def test_repeated_passages_query_matches_reference(spark, sample_folder):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_input_rows(sample_folder, "documents")
    ]
    expected = sort_rows(
        (
            doc_id,
            sum(span["end"] - span["start"] for span in spans),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, retained_bytes in reference_substring_dedup(rows, 400)
    )
    actual = collect_dicts(queries.repeated_passages(spark, sample_folder))
    assert (
        select_sorted_rows(actual, "doc_id", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_repeated_passages_query_reports_input_length_and_uses_byte_threshold(
    spark, tmp_path
):
    short_text, long_text = (
        " ".join(f"{prefix}{i}" for i in range(10, 70)) for prefix in ("ab", "abcdef")
    )
    texts = [f"<{short_text}>", f"[{short_text}]", f"<{long_text}>", f"[{long_text}]"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans"
    )
    assert sorted(result_df.collect()) == [
        (0, 301, 0, 0),
        (1, 301, 0, 0),
        (2, 541, 539, 1),
        (3, 541, 539, 1),
    ]
