"""Tests for embedding-based deduplication."""

from __future__ import annotations

import math

import numpy as np
import pytest

from blocktime.functions.frames import create_local_df
from blocktime.llm import queries
from blocktime.llm.embedding_dedup import group_similar_embeddings
from blocktime.llm.flat_graph import FlatGraph, robust_prune
from tests.compare import read_input_rows
from tests.conditions import simulate_executor_loss
from tests.llm.made_up import (
    assert_input_preserved,
    reference_connected_components,
    sort_rows,
    collect_dicts,
    select_sorted_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def clustered(seed, dim=32):
    """Generate random vectors, pairs near the similarity threshold, and one cluster with a third of all vectors."""
    rng = np.random.default_rng(seed)
    random_vectors = l2_normalize(rng.normal(size=(700, dim)))
    centers = np.concatenate(
        [random_vectors[:200], np.repeat(random_vectors[-1:], 450, axis=0)]
    )
    return np.concatenate(
        [
            random_vectors,
            centers + rng.normal(size=centers.shape) * 0.028,
            random_vectors[:20],
        ]
    )


def reference_embedding_dedup(ids, vectors, labels):
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = reference_connected_components(
        ids, ((ids[left], ids[right]) for left, right in np.argwhere(adjacency))
    )
    link_counts = adjacency.sum(axis=1).tolist()
    return sort_rows(
        (vec_id, n, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n in zip(ids, link_counts, strict=True)
    )


def test_robust_prune_keeps_one_neighbour_per_direction():
    angles = np.array([0, 0.1, 0.2, 0.3, -0.15])
    assert robust_prune(np.column_stack([np.cos(angles), np.sin(angles)]), 3, 1.2)[
        0
    ].tolist() == [1, 4, 0]


def test_range_search_has_high_recall_for_unindexed_vectors():
    vectors = l2_normalize(clustered(1))
    index_vectors = vectors[::2]
    query_vectors = vectors[1::2]
    actual = FlatGraph.build(index_vectors, shard_rows=100).range_search(
        query_vectors, 0.96, 32
    )
    expected = query_vectors @ index_vectors.T >= 0.98
    assert actual[expected].mean() > 0.99


@pytest.mark.parametrize("region_rows", [60, 4096])
def test_links_match_reference_regardless_of_region_size(cramped_spark, region_rows):
    vectors = clustered(2)
    ids = np.random.default_rng(3).permutation(len(vectors)).tolist()
    labels = np.arange(len(vectors)) % 10 // 9
    input_df = embeddings(
        cramped_spark, zip(ids, vectors.tolist(), labels.tolist(), strict=True)
    )
    grouped_df = group_similar_embeddings(input_df, region_rows=region_rows)
    assert grouped_df.first().audit_recall == 1
    simulate_executor_loss(cramped_spark)
    assert select_sorted_rows(
        collect_dicts(grouped_df), *RESULT_COLUMNS
    ) == reference_embedding_dedup(ids, vectors, labels)


def test_isolates_invalid_vectors_and_links_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (1, [3.0, 4.0], 1),
        (2, [3e200, 4e200], 1),
        (3, [3e-200, 4e-200], 1),
        (3, [3e-200, 4e-200], 1),
    ]
    singleton_rows = [
        (4, [3.0, 4.0], 2),
        (5, [3.0, 4.0], None),
        (6, [3.0, 4.0], None),
        (7, [3.0, 4.0, 0.0], 1),
    ]
    singleton_rows += [(8, [-3.0, -4.0], 1), (None, [3.0, 4.0], 1)]
    input_df = with_conflicting_columns(
        embeddings(spark, rows + singleton_rows), "kept"
    )
    actual = collect_dicts(group_similar_embeddings(input_df))
    assert_input_preserved(actual, input_df, "kept", "embedding")
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id, *_ in rows[: len(invalid_vectors)] + singleton_rows
    ]
    assert select_sorted_rows(actual, *RESULT_COLUMNS) == sort_rows(
        [*expected, (1, 3, 1, True), (2, 3, 1, False), *[(3, 3, 1, False)] * 2]
    )


def test_parallel_vectors_are_split_across_regions_and_link_at_exact_threshold(spark):
    rows = [(i, [float(i), 0.0], 1) for i in range(1, 31)]
    actual = collect_dicts(
        group_similar_embeddings(
            embeddings(spark, rows), least_cosine=1.0, region_rows=20
        )
    )
    assert set(select_sorted_rows(actual, "n_links", "component_id")) == {(29, 1)}


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(group_similar_embeddings(embeddings(spark, []))) == []


def test_embedding_duplicates_query_matches_reference(spark, sample_folder):
    ids, vectors, labels = zip(
        *(row.values() for row in read_input_rows(sample_folder, "embeddings")),
        strict=True,
    )
    actual = collect_dicts(queries.embedding_duplicates(spark, sample_folder))
    assert select_sorted_rows(actual, *RESULT_COLUMNS) == reference_embedding_dedup(
        ids, np.array(vectors), np.array(labels)
    )
