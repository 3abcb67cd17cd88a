"""Tests for toxicity tagging and scoring. The toxic terms are synthetic nonsense words."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest

from blocktime.functions.frames import create_local_df
from blocktime.llm import queries
from blocktime.llm.chain_crf import ChainCrf, TokenSequences
from blocktime.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.compare import read_input_rows
from tests.llm.made_up import (
    assert_input_preserved,
    documents,
    collect_dicts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TOXIC_WORDS = ["grubblex", "grubbled", "grubblish", "snärk", "wazzq"]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id):
        toxic_words = (
            random.Random(doc_id).sample(TOXIC_WORDS, 2)
            if doc_id % 4 == 0
            else ["", ""]
        )
        return " ".join(
            [
                generate_text(doc_id, 20),
                toxic_words[0],
                generate_text(-doc_id, 20),
                toxic_words[1],
            ]
        )

    docs_df = documents(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(1, 200)),
            *make_edge_case_rows(),
        ],
    )
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1, 200)]
    return fit_toxicity_model(
        docs_df,
        labels(spark, [*label_rows, (4, 0), (5, None), (None, 1), (9000, 1), (777, 1)]),
    )


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    is_start = np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], bool)
    tokens = TokenSequences(
        is_start, rng.integers(9, size=20), rng.integers(4, size=20)
    )
    weights = rng.normal(size=6)
    tag_sequences = np.array(list(itertools.product((0, 1), repeat=9)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * ~is_start
    logits = np.bincount(tokens.holders, weights[tokens.features], 9) + weights[-2]
    potentials = np.exp(tag_sequences @ logits + pairs.sum(axis=1) * weights[-1])
    unary, pairwise = ChainCrf(weights).marginals(tokens)
    np.testing.assert_allclose(unary, potentials @ tag_sequences / potentials.sum())
    np.testing.assert_allclose(pairwise, potentials @ pairs / potentials.sum())


def test_crf_learns_contiguous_tag_spans():
    tags = np.tile([False] * 12 + [True] * 4, 40)
    feature_positions = np.flatnonzero(tags & (np.arange(len(tags)) % 16 != 13))
    tokens = TokenSequences(
        np.arange(len(tags)) == 0, feature_positions, np.zeros_like(feature_positions)
    )
    unary, _ = ChainCrf.fit(
        tokens, tags, np.ones(len(tags)), 1, penalty=0.01
    ).marginals(tokens)
    assert ((unary > 0.5) == tags).all()


def test_detects_toxic_spans_including_unseen_word_forms(spark, model):
    texts = [
        f"😀 {generate_text('a', 30)} SNÄRK, {generate_text('b', 9)} grubbling.",
        generate_text("c", 40),
        f"{generate_text('d', 50_000)} wazzq",
    ]
    scored_rows = sorted(
        collect_dicts(score_toxicity(documents(spark, enumerate(texts)), model)),
        key=lambda row: row["doc_id"],
    )
    span_texts = [
        [row["text"][span["start"] : span["end"]] for span in row["spans"]]
        for row in scored_rows
    ]
    assert span_texts == [["SNÄRK", "grubbling"], [], ["wazzq"]]
    assert scored_rows[0]["score"] > 0.7 > 0.2 > scored_rows[1]["score"]


def test_scoring_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()), "score")
    scored_rows = collect_dicts(score_toxicity(docs_df, model))
    assert_input_preserved(scored_rows, docs_df, "score")
    assert all(0 <= row["score"] < 0.2 and not row["spans"] for row in scored_rows)
    assert collect_dicts(score_toxicity(docs_df.limit(0), model)) == []


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 0)], [(1, 1), (2, 0)]])
def test_insufficient_training_data_yields_zero_scores(spark, marks):
    docs_df = documents(spark, [(1, "wazzq"), (2, "?")])
    assert [
        row["score"]
        for row in collect_dicts(
            score_toxicity(docs_df, fit_toxicity_model(docs_df, labels(spark, marks)))
        )
    ] == [0, 0]


def test_toxicity_query_meets_quality_thresholds_on_holdout_set(spark, sample_folder):
    folder = sample_folder.replace("sf0.01", "sf0.1")
    labels_by_doc_id = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(folder, "labels")
    }
    scored_rows = collect_dicts(queries.toxicity_scores(spark, folder))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in scored_rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scored_rows)
    non_toxic_scores, toxic_scores = (
        np.array(
            [
                row["score"]
                for row in scored_rows
                if row["held_out"] and labels_by_doc_id.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() > 0.93
    assert (toxic_scores >= 0.7).mean() > 0.75
    assert (non_toxic_scores >= 0.7).mean() < 0.01
