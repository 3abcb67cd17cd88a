"""Tests for MinHash near-duplicate grouping and the connected components step it relies on."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from blocktime.functions.frames import create_local_df
from blocktime.llm import queries
from blocktime.llm.components import connected_components
from blocktime.llm.minhash import MultiIndex, compute_shingle_sets
from blocktime.llm.minhash_dedup import group_near_duplicates
from tests.compare import read_input_rows
from tests.conditions import simulate_executor_loss
from tests.llm.made_up import (
    assert_input_preserved,
    reference_connected_components,
    documents,
    replace_random_words,
    sort_rows,
    collect_dicts,
    make_edge_case_rows,
    select_sorted_rows,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def reference_minhash_dedup(rows, shingle_size, threshold_pct):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
        } - {()}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(candidates, 2)
        if 100 * min(len(left_set), len(right_set))
        >= threshold_pct * max(len(left_set), len(right_set))
        and (100 + threshold_pct) * len(left_set & right_set)
        >= threshold_pct * (len(left_set) + len(right_set))
    ]
    component_ids = reference_connected_components(
        (doc_id for doc_id, _ in shingle_sets), edges
    )
    return sort_rows(
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_signatures_within_hamming_radius_share_index_key(similarity):
    index = MultiIndex.for_similarity(similarity)
    rng = np.random.default_rng(1)
    for single_mismatch_chunk in range(index.chunks):
        pair = np.tile(rng.integers(4096, size=index.size, dtype="<u2"), (2, 1))
        for chunk, values in enumerate(pair[1].reshape(index.chunks, -1)):
            values[
                rng.permutation(index.chunk_values)[
                    : 2 - (chunk == single_mismatch_chunk)
                ]
            ] ^= 1
        assert (pair[0] != pair[1]).sum() == index.radius
        assert len(np.intersect1d(*index.keys(pair))) == 1


def test_signature_distance_estimates_jaccard_distance():
    index = MultiIndex(16, 6)
    pairs = [
        (
            generate_text(seed, 200),
            replace_random_words(generate_text(seed, 200), seed, 6),
        )
        for seed in range(300)
    ]
    errors = []
    for pair in pairs:
        shingle_sets = compute_shingle_sets([text.encode() for text in pair], 3)
        errors.append(
            np.equal(*index.signatures(shingle_sets)).mean()
            - len(np.intersect1d(*shingle_sets)) / len(np.union1d(*shingle_sets))
        )
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.045


@pytest.mark.parametrize("links_per_task", [60, 10**6])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = [
        *pairwise(range(200)),
        *((500, leaf) for leaf in range(300, 400)),
        (-1, -1),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(100)]
    edges_df = create_local_df(
        spark, rng.sample(edges, len(edges)), "left long, right long"
    ).repartition(8)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(connected_components(edges_df, links_per_task).collect()) == expected


def test_groups_match_reference_on_edge_cases_and_at_exact_threshold(spark):
    words = [f"w{i}" for i in range(22)]
    rows = [
        *make_edge_case_rows(),
        (1, "A\tb"),
        (2, " a b\n"),
        (3, "É b"),
        (4, "é b"),
        (5, "a"),
        (6, ""),
    ]
    rows += [
        (7, generate_text("twice", 119)),
        (8, " ".join(words)),
        (9, " ".join(words[:19])),
        (10, " ".join(words[4:])),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "component_id")
    actual = collect_dicts(group_near_duplicates(docs, 3, 0.85))
    assert_input_preserved(actual, docs, "kept", "component_id")
    assert select_sorted_rows(actual, *RESULT_COLUMNS) == reference_minhash_dedup(
        rows, 3, 85
    )
    assert {(9, 17, 8, False), (10, 16, 10, True)} < set(
        select_sorted_rows(actual, *RESULT_COLUMNS)
    )


def test_dense_clusters_keep_links_across_blocks_and_after_executor_loss(cramped_spark):
    base_text = generate_text("base", 150)
    boilerplate = generate_text("boilerplate", 60)
    texts = [replace_random_words(base_text, i, 1 + i % 5) for i in range(90)]
    texts += [replace_random_words(text, "again", 2) for text in texts[::3]] + [
        base_text
    ] * 30
    texts += [f"{boilerplate} {generate_text(i, 4 + i % 20)}" for i in range(80)]
    rows = list(enumerate(random.Random(1).sample(texts, len(texts))))
    grouped_df = group_near_duplicates(
        documents(cramped_spark, rows), block_shingles=8000
    )
    assert select_sorted_rows(
        collect_dicts(grouped_df), *RESULT_COLUMNS
    ) == reference_minhash_dedup(rows, 5, 80)
    simulate_executor_loss(cramped_spark)
    assert select_sorted_rows(
        collect_dicts(grouped_df), *RESULT_COLUMNS
    ) == reference_minhash_dedup(rows, 5, 80)


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(group_near_duplicates(documents(spark, []))) == []


def test_near_duplicates_query_matches_reference(spark, sample_folder):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_input_rows(sample_folder, "documents")
    ]
    assert select_sorted_rows(
        collect_dicts(queries.near_duplicates(spark, sample_folder)), *RESULT_COLUMNS
    ) == reference_minhash_dedup(rows, 3, 85)
