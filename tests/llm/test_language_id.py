"""Tests for language identification."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest

from blocktime.llm import queries
from blocktime.llm.language_id import (
    LanguageIdModel,
    fit_language_id_model,
    identify_languages,
    vectorize_ngrams,
)
from tests.compare import read_input_rows
from tests.llm.made_up import (
    SYLLABLES,
    assert_input_preserved,
    documents,
    collect_dicts,
    make_edge_case_rows,
    select_sorted_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 60, lang), lang) for i in range(40) for lang in SYLLABLES
    ]
    return fit_language_id_model(
        documents(
            spark, [*rows, *make_edge_case_rows(), (1, None, "dd"), (2, "123", "dd")]
        ),
        landmarks=60,
    )


def test_ngram_vector_dot_products_match_blended_spectrum_kernel():
    texts = [b"banana", b"", b"bandana ban", b"a"]
    padded = [b" " + text + b" " for text in texts]
    ngram_sets = [
        {
            text[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) - n + 1)
        }
        for text in padded
    ]
    expected = [
        [len(left & right) / math.sqrt(len(left) * len(right)) for right in ngram_sets]
        for left in ngram_sets
    ]
    np.testing.assert_allclose(
        vectorize_ngrams(texts) @ vectorize_ngrams(texts).T, expected, atol=1e-6
    )


def test_identifies_unseen_short_and_uppercase_texts(spark, model):
    rows = [
        (n, generate_text(-n, n_words, lang).upper(), lang)
        for n in range(1, 9)
        for n_words in (5, 900)
        for lang in SYLLABLES
    ]
    assert all(
        row["lang_pred"] == row["lang"]
        for row in collect_dicts(identify_languages(documents(spark, rows), model))
    )


def test_unknown_script_scores_low(spark, model):
    text = " ".join(chr(0x4E00 + i) * 3 for i in range(200))
    assert identify_languages(documents(spark, [(1, text)]), model).first().score < 0.25


def test_tie_resolves_to_first_language(model):
    assert LanguageIdModel(model.languages, np.zeros_like(model.weights)).predict(
        [b"da"]
    )[0] == ["aa"]


def test_long_text_is_not_truncated(spark, model):
    text = "ka " * 100_000 + generate_text(1, 300, "cc")
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "cc"
    )


def test_identifies_text_with_more_ngrams_than_hash_buckets(spark):
    def generate_cjk_text(seed, n_words, lang):
        rng = random.Random(seed)
        base_code_point = {"dd": 0x4E00, "ee": 0xAC00}[lang]
        return " ".join(
            "".join(chr(base_code_point + rng.randrange(4000)) for _ in range(3))
            for _ in range(n_words)
        )

    training_rows = [
        (i, generate_cjk_text(i, 60, lang), lang)
        for i in range(30)
        for lang in ("dd", "ee")
    ]
    long_docs = documents(
        spark,
        [(0, generate_cjk_text(99, 100_000, lang), lang) for lang in ("dd", "ee")],
    )
    actual = collect_dicts(
        identify_languages(
            long_docs,
            fit_language_id_model(documents(spark, training_rows), landmarks=40),
        )
    )
    assert all(row["lang_pred"] == row["lang"] and row["score"] > 0.5 for row in actual)


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()), "score")
    actual = collect_dicts(identify_languages(docs, model))
    assert_input_preserved(actual, docs, "score")
    assert {row["text"] for row in actual if row["lang_pred"] == "und"} == {
        None,
        "",
        " \t\n",
        "12 + 34",
    }
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert model.languages == tuple(SYLLABLES)


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    empty_model = fit_language_id_model(empty_df)
    assert select_sorted_rows(
        collect_dicts(identify_languages(documents(spark, [(1, "ka")]), empty_model)),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert collect_dicts(identify_languages(empty_df, empty_model)) == []


def test_predicted_languages_query_is_accurate_on_held_out_documents(
    spark, sample_folder
):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_input_rows(sample_folder, "documents")
    }
    actual = collect_dicts(queries.predicted_languages(spark, sample_folder))
    assert len(actual) == len(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in actual
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in actual
                if row["held_out"]
            ]
        )
        > 0.98
    )
