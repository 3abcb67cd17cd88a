"""Tests for the five pipeline stages, individually and end to end. The credential is a fake test value."""

from __future__ import annotations

import pytest

import corpus_pipeline
from blocktime.functions.frames import create_local_df
from blocktime.storage.scratch import materialize
from tests.llm.made_up import (
    SYLLABLES,
    documents,
    replace_random_words,
    collect_dicts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text("item", 30)
SECRET = "password=Tr0ub4dor3"
CLEAN_DOCS = [
    (i, generate_text(i, 200, lang), lang, "one")
    for i, lang in enumerate(list(SYLLABLES) * 15, 1)
]
DIRTY_DOCS = [
    (101, CLEAN_DOCS[0][1], None, None),
    (102, replace_random_words(CLEAN_DOCS[1][1], 1, 2), "bb", "two"),
    (103, f"{generate_text(103, 80)} {ITEM}", "aa", "two"),
    (104, f"{generate_text(104, 80)} {SECRET}", "aa", None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, CLEAN_DOCS + DIRTY_DOCS + make_edge_case_rows())
    with_conflicting_columns(docs, "score", "kept", "leaks", "secrets").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents_and_schema(
    spark, tables
):
    input_df = docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append([row["doc_id"] for row in collect_dicts(docs)])

    assert not {9000, 9001, 9002, 9003} & set(ids_by_stage[0])
    assert set(ids_by_stage[0]) - set(ids_by_stage[1]) == {101, 102}
    assert (
        ids_by_stage[0].count(8999),
        ids_by_stage[1].count(8999),
        ids_by_stage[1].count(None),
    ) == (3, 1, 1)
    assert set(ids_by_stage[1]) - set(ids_by_stage[2]) == {103}
    assert (
        set(ids_by_stage[3])
        == set(ids_by_stage[2])
        >= {doc_id for doc_id, *_ in CLEAN_DOCS}
    )
    [redacted_row] = collect_dicts(docs.exceptAll(input_df))
    assert redacted_row["text"] == f"{generate_text(104, 80)} password=[REDACTED]"
    assert redacted_row["n_chars"] == len(redacted_row["text"])
    assert {
        row["doc_id"] for row in collect_dicts(corpus_pipeline.run(spark, tables))
    } == set(ids_by_stage[3])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_nulls(spark, tables, name, stage):
    assert collect_dicts(stage(spark, documents(spark, []), tables)) == []
    blank_docs = documents(spark, [(None, None), (1, "")])
    assert stage(spark, blank_docs, tables).count() == (
        0 if name == "language_id" else 2
    )
