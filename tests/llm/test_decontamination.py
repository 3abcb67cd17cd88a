"""Tests for detecting benchmark contamination in documents."""

from __future__ import annotations

import random
import tracemalloc

import pytest

from blocktime.functions.frames import create_local_df
from blocktime.llm import queries
from blocktime.llm.decontamination import BenchmarkIndex, edit_distances, find_leaks
from blocktime.llm.words import TokenizedTexts
from tests.compare import read_input_rows
from tests.llm.made_up import (
    assert_input_preserved,
    documents,
    replace_random_words,
    collect_dicts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BOILERPLATE_PHRASE = "which of the following statements is true about the"


def reference_edit_distances(pattern, text, anchored=False):
    column = list(range(len(pattern) + 1))
    for symbol in text:
        prev_column = column
        column = [column[0] + anchored]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        yield column[-1]


def benchmark(spark, texts):
    return create_local_df(spark, enumerate(texts), "item_id long, text string")


def build_item_index(items, error_rate=0.2):
    return BenchmarkIndex(
        list(range(len(items))),
        [item.encode() for item in items],
        error_rate,
        min_words=5,
    )


@pytest.mark.parametrize("anchored", [False, True])
def test_bit_parallel_edit_distances_match_dynamic_programming(anchored):
    rng = random.Random(1)
    for _ in range(200):
        pattern, text = (rng.choices(range(3), k=rng.randint(1, 90)) for _ in range(2))
        assert list(edit_distances(pattern, text, anchored)) == list(
            reference_edit_distances(pattern, text, anchored)
        )


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(2)
    items = [rng.choices("abc", k=rng.randint(5, 16)) for _ in range(20)]
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(120)]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    results = collect_dicts(
        find_leaks(
            docs, benchmark(spark, map(" ".join, items)), block_bytes=block_bytes
        )
    )
    assert len(results) == len(texts) + 2
    for row in results:
        min_distances = [
            min(reference_edit_distances(item, row["text"].split()), default=99)
            for item in items
        ]
        expected = [
            (item_id, min_distances[item_id])
            for item_id, item in enumerate(items)
            if min_distances[item_id] <= len(item) // 5
        ]
        assert [
            (leak["item_id"], leak["distance"]) for leak in row["leaks"]
        ] == expected
        for leak in row["leaks"]:
            matched_words = row["text"][leak["start"] : leak["end"]].split()
            assert (
                list(
                    reference_edit_distances(
                        items[leak["item_id"]], matched_words, anchored=True
                    )
                )[-1]
                == leak["distance"]
            )


@pytest.mark.parametrize("error_rate", [0.0, 0.2, 0.5])
def test_finds_items_with_boilerplate_after_random_edits(error_rate):
    rng = random.Random(3)
    items = [
        f"{generate_text(n, rng.randrange(25))} {BOILERPLATE_PHRASE} {generate_text(-n, rng.randrange(25))}"
        for n in range(1, 16)
    ]
    texts = [item.split() for item in items * 3]
    for words in texts:
        for _ in range(int(len(words) * error_rate) + rng.randrange(2)):
            position, (num_deleted, num_inserted) = rng.randrange(
                len(words)
            ), rng.choice([(1, 0), (0, 1), (1, 1)])
            words[position : position + num_deleted] = ["x"] * num_inserted
    [results] = build_item_index(items, error_rate).search(
        [" ".join(words).encode() for words in texts]
    )
    assert any(results)
    for words, leaks in zip(texts, results, strict=True):
        min_distances = {
            item_id: min(reference_edit_distances(item.split(), words))
            for item_id, item in enumerate(items)
        }
        expected = {
            item_id: distance
            for item_id, distance in min_distances.items()
            if distance <= len(items[item_id].split()) * error_rate
        }
        assert {leak["item_id"]: leak["distance"] for leak in leaks} == expected


def test_boilerplate_alone_yields_no_candidates():
    index = build_item_index(
        [f"{BOILERPLATE_PHRASE} {generate_text(seed, 30)}" for seed in range(500)]
    )
    words = TokenizedTexts.folded(
        [
            f"{generate_text(1, 50, 'bb')} {BOILERPLATE_PHRASE} {generate_text(2, 50, 'bb')}".encode()
        ]
    )
    assert list(index.surroundings(words.hashes(), words.bounds)) == []


def test_memory_is_bounded_with_a_million_hits_in_one_text():
    index = build_item_index(["0 " * 500])
    tracemalloc.start()
    try:
        [results] = index.search([b"0 " * 10_000])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert results == [[{"item_id": 0, "distance": 0, "start": 0, "end": 999}]]
    assert peak_bytes < 32 * 1024**2


def test_ignores_case_and_punctuation_and_does_not_flag_edge_case_rows(spark):
    item = generate_text("item", 30, "cc")
    reformatted_item = item.upper().replace(" ", "” —\n“")
    rows = [
        (1, f"😀 {reformatted_item}!"),
        (2, f"{generate_text(2, 50_000)} {replace_random_words(item, 2, 6)}"),
        (3, replace_random_words(item, 3, 7)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows()), "leaks"
    )
    results = collect_dicts(
        find_leaks(docs, benchmark(spark, [None, "", "ab ab", item, item]))
    )
    assert_input_preserved(results, docs, "leaks")
    leaks = {row["doc_id"]: row["leaks"] for row in results if row["contaminated"]}
    assert leaks.keys() == {1, 2}
    assert leaks[1] == [
        {"item_id": 3, "distance": 0, "start": 2, "end": 2 + len(reformatted_item)}
    ]


def test_reports_first_match_when_distances_tie(spark):
    result_df = find_leaks(
        documents(spark, [(1, "a b c d e " + "x " * 20 + "a b c d e")]),
        benchmark(spark, ["a b c d e"]),
    )
    assert result_df.first().leaks == [(0, 0, 0, 9)]


def test_empty_tables_produce_no_leaks(spark):
    assert (
        not find_leaks(documents(spark, [(1, "a b c d e")]), benchmark(spark, []))
        .first()
        .contaminated
    )
    assert (
        collect_dicts(find_leaks(documents(spark, []), benchmark(spark, ["a b c d e"])))
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_folder):
    items, docs = (
        read_input_rows(sample_folder, table) for table in ("benchmark", "documents")
    )
    expected = {
        doc["doc_id"]: any(item["text"] in doc["text"] for item in items)
        for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_leaks(spark, sample_folder)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
