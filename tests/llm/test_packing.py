"""Tests for document tokenization, chunking and sequence packing."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from blocktime.functions.frames import create_local_df
from blocktime.llm import queries
from blocktime.llm.bin_completion import (
    best_fit_decreasing,
    pack_by_bin_completion,
    bin_count_lower_bound,
)
from blocktime.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from blocktime.llm.tokenization import WordEncoder, validate_byte_level_tokenizer
from tests.compare import read_input_rows
from tests.llm.made_up import (
    assert_input_preserved,
    documents,
    sort_rows,
    collect_dicts,
    make_edge_case_rows,
    select_sorted_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_chunks(doc_id, token_ids, capacity):
    ends = list(range(len(token_ids) + 1, 0, -capacity))[::-1]
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
        yield doc_id, chunk_index, start, end - start, np.array(
            [*token_ids, 0][start:end], "<u4"
        ).tobytes()


def assert_contiguous(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row["length"] for row in rows), initial=0)
        assert [row["offset"] for row in rows] == offsets
        assert total <= capacity
    return len(sequences)


def compute_optimal_bin_count(sizes, capacity):
    @cache
    def find_min_bins(n_packed, residuals):
        if n_packed == len(sizes):
            return len(residuals)
        size = sizes[n_packed]
        next_states = [
            (*residuals[:i], residual - size, *residuals[i + 1 :])
            for i, residual in enumerate(residuals)
            if residual >= size
        ]
        return min(
            find_min_bins(n_packed + 1, tuple(sorted(state)))
            for state in [*next_states, (*residuals, capacity - size)]
        )

    return find_min_bins(0, ())


def test_bin_completion_is_optimal_on_small_inputs_and_can_beat_best_fit():
    rng, n_improved = random.Random(1), 0
    for min_size, max_size in [(1, 20), (1, 10), (4, 9)] * 200:
        sizes = sorted(
            rng.randint(min_size, max_size) for _ in range(rng.randint(1, 11))
        )
        bins = pack_by_bin_completion(sizes, 20, effort=10**6)
        assert sorted(size for bin_items in bins for size in bin_items) == sizes
        assert max(map(sum, bins)) <= 20
        assert (
            bin_count_lower_bound(sizes, 20)
            <= len(bins)
            == compute_optimal_bin_count(sizes[::-1], 20)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 20))
    assert n_improved > 5


def test_keeps_completed_bins_when_search_budget_is_exhausted():
    sizes = [4, 4, 3, 3, 3, 3] * 60
    no_search_bins, partial_search_bins, full_search_bins = (
        pack_by_bin_completion(sizes, 10, effort) for effort in (0, 60, 10**4)
    )
    assert len(no_search_bins) > len(partial_search_bins) > len(full_search_bins)
    assert sorted(
        size for bin_items in partial_search_bins for size in bin_items
    ) == sorted(sizes)
    assert max(map(sum, partial_search_bins)) <= 10


def test_bin_completion_beats_best_fit_on_large_pool_of_similar_lengths():
    sizes = random.Random(1).choices(range(400, 701), k=16_384)
    bins = pack_by_bin_completion(sizes, 2048, effort=12 * len(sizes))
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert max(map(sum, bins)) <= 2048
    assert len(bins) < 0.98 * len(best_fit_decreasing(sizes, 2048))


def test_zero_search_budget_falls_back_to_best_fit():
    sizes = [4, 4, 3, 3, 3, 3]
    assert [len(pack_by_bin_completion(sizes, 10, effort)) for effort in (0, 100)] == [
        3,
        2,
    ]
    assert pack_by_bin_completion([], 10, 100) == []


@pytest.mark.parametrize("max_words", [3, 10**6])
def test_word_encoder_matches_reference_tokenizer(ids_of, max_words):
    parts = [
        *" \n\t\r\xa0\u2003\u3000\x85\x1c'<.,é×ßЖ語😀19",
        "  ",
        "'s",
        "'ll",
        "the",
        "Hello",
        "<|endoftext|>",
    ]
    encoder = WordEncoder(Path(queries.default_tokenizer()).read_text(), max_words)
    rng = random.Random(1)
    for _ in range(5):
        texts = [
            "".join(rng.choices(parts + [" "] * 6, k=rng.randrange(25)))
            for _ in range(400)
        ]
        texts.append(
            " ".join(
                chr(rng.randrange(0x21, 0x500)) + chr(rng.randrange(0x21, 0x500))
                for _ in range(3000)
            )
        )
        token_ids, offsets = encoder.encode([text.encode() for text in texts])
        assert [
            text_tokens.tolist() for text_tokens in np.split(token_ids, offsets[1:-1])
        ] == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        validate_byte_level_tokenizer(
            Path(queries.default_tokenizer()).with_name("word_bpe_49k.json").read_text()
        )


def test_chunking_packing_and_assembly_preserve_tokens_on_edge_cases(spark, ids_of):
    rows = [*make_edge_case_rows(), (1, "a" + " a" * 62), (2, "a" + " a" * 63)]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, rows), "length"),
        queries.default_tokenizer(),
        64,
        0,
    )
    packed_df = pack_chunks(chunks_df, 64)
    actual = collect_dicts(packed_df)
    expected = sort_rows(
        chunk
        for doc_id, text in rows
        for chunk in reference_chunks(doc_id, ids_of(text), 64)
    )
    assert (
        select_sorted_rows(actual, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert assert_contiguous(actual, 64) == len(sequences)
    assert all(
        sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in actual
    )


def test_splits_hot_key_across_pools_and_leaves_invalid_chunks_unassigned(
    cramped_spark,
):
    rows = [(None, 0, length) for length in [5] * 300 + [None, 0, 11]]
    chunks_df = with_conflicting_columns(
        create_local_df(cramped_spark, rows, "doc_id long, piece int, length long"),
        "offset",
    )
    actual = collect_dicts(pack_chunks(chunks_df, 10, pool_pieces=20))
    assert_input_preserved(actual, chunks_df, "offset")
    assert {row["length"] for row in actual if row["sequence_id"] is None} == {
        None,
        0,
        11,
    }
    assert (
        150
        <= assert_contiguous([row for row in actual if row["length"] == 5], 10)
        <= 154
    )


def test_empty_input_returns_no_sequences(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), queries.default_tokenizer(), 8, 0
    )
    assert (
        collect_dicts(pack_chunks(chunks_df.withColumn("ids", crc32("ids")), 8)) == []
    )


def test_packed_sequences_query_packs_all_documents_near_optimally(
    spark, sample_folder, ids_of
):
    docs = read_input_rows(sample_folder, "documents")
    actual = collect_dicts(queries.packed_sequences(spark, sample_folder))
    chunks = [
        chunk
        for doc in docs
        for chunk in reference_chunks(doc["doc_id"], ids_of(doc["text"]), 2048)
    ]
    expected = sort_rows(
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in chunks
    )
    assert (
        select_sorted_rows(actual, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        assert_contiguous(actual, 2048)
        <= sum(row["length"] for row in actual) / 2048 + 2
    )
