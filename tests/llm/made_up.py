"""Builders for small test corpora. All texts, credentials and vectors here and in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blocktime.functions.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka lo mi nu ta ri so ve pa du ni ho".split(),
    "bb": "sch ung tz ö ei ber ach pf keit en ü zw".split(),
    "cc": "да но ми ка ло ве ру ст ин по же ты".split(),
}

# Intermediate column names used by operators, which could collide with a caller's own columns.
CONFLICTING_COLUMNS = (
    "findings doc place id_key text_key row owner repository rank start end home node label count position hash_range"
    " rows_before piece_row pool data origin named vector point"
).split()


def generate_text(seed: Any, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: Any, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of documents from tuples of ID, text and optional language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_local_df(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        DOCUMENT_SCHEMA,
    ).repartition(3)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, non-alphabetic, very long and duplicate texts, plus null and duplicate IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "12 + 34",
        "\x00 İ ß 😀 \xa0x",
        generate_text("long", 40_000),
        "z" * 70_000,
        "ab " * 30_000,
    ]
    duplicate_row = (first_id - 1, generate_text("twice", 120))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 1, generate_text("same id", 90)),
        (None, generate_text("no id", 100)),
        (None, None),
        (0, generate_text("no id", 100)),
        (-(2**63), generate_text("lowest", 20)),
    ]


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that may collide with an operator's columns, each containing its own name as a literal."""
    return df.withColumns(
        {
            name: lit(name)
            for name in (*CONFLICTING_COLUMNS, "odd. name", *extra_columns)
            if name not in df.columns
        }
    )


def assert_input_preserved(
    result: list[dict], input_df: DataFrame, *ignored_columns: str
) -> None:
    """Assert that the result matches the input rows on every input column except ``ignored_columns``."""
    columns = [name for name in input_df.columns if name not in ignored_columns]
    assert select_sorted_rows(result, *columns) == select_sorted_rows(
        collect_dicts(input_df), *columns
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def select_sorted_rows(rows: Iterable[dict], *columns: str) -> list[tuple]:
    """Return the selected columns as tuples, sorted for order-independent comparison."""
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}
