"""Tests for shared operator utilities: word hashing, sampling and task code serialization."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter

import pyarrow.parquet as pq
from pyspark import cloudpickle

from blocktime.llm import (
    anchors,
    decontamination,
    language_id,
    minhash,
    tokenization,
    toxicity,
    vector_regions,
)
from blocktime.llm.__main__ import main
from blocktime.llm.corpus import sample_labelled_texts
from blocktime.llm.induced_sorting import descending_suffixes
from blocktime.llm.words import WHITESPACE_TABLE, TokenizedTexts
from tests.compare import read_input_rows
from tests.llm.made_up import (
    documents,
    collect_dicts,
    select_sorted_rows,
    generate_text,
)


def test_word_hashes_match_only_for_equal_words_of_any_length():
    words = [
        b"a" * length + suffix
        for length in range(1, 80)
        for suffix in (b"", b"\0", b"b")
    ]
    hashes = (
        TokenizedTexts([b" ".join(words), b"\n".join(words).upper()], WHITESPACE_TABLE)
        .hashes()
        .tolist()
    )
    assert hashes[: len(words)] == hashes[len(words) :]
    assert len(set(hashes)) == len(words)


def test_sampling_respects_limits_includes_rare_labels_and_ignores_partitioning(spark):
    rows = [
        (doc_id, generate_text(doc_id, 20), "rare" if doc_id < 5 else "usual")
        for doc_id in range(400)
    ]
    examples_df = documents(
        spark, [*rows, *[rows[0]] * 2, (1, None, "rare"), (2, "a")]
    ).withColumnRenamed("lang", "label")
    row_limited_sample = collect_dicts(sample_labelled_texts(examples_df, 40, 10**6))
    assert Counter(row["label"] for row in row_limited_sample) == {
        "usual": 20,
        "rare": 5,
    }
    assert select_sorted_rows(row_limited_sample, "text") == select_sorted_rows(
        collect_dicts(sample_labelled_texts(examples_df.repartition(7), 40, 10**6)),
        "text",
    )
    assert (
        1000
        < sum(
            len(row["text"])
            for row in collect_dicts(sample_labelled_texts(examples_df, 400, 3000))
        )
        <= 3000
    )


def test_cli_writes_query_result(spark, sample_folder, tmp_path):
    main(
        [
            "license_findings",
            "--inputs",
            sample_folder,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(
        read_input_rows(sample_folder, "documents")
    )


def test_task_code_unpickles_without_package_installed():
    task_callables = [
        anchors.anchored_segments,
        descending_suffixes,
        decontamination.BenchmarkIndex,
        language_id.LanguageIdModel,
    ]
    task_callables += [
        minhash.NearDuplicateMatcher,
        tokenization.WordEncoder,
        toxicity.ToxicityModel,
        vector_regions.RegionSearch,
    ]
    loader_script = "import pickle, sys; sys.modules['blocktime'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader_script],
        input=cloudpickle.dumps(task_callables),
        check=True,
    )
