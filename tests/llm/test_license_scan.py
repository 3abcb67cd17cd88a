"""Tests for license notice detection and SPDX expression evaluation."""

from __future__ import annotations

import random
import re

import pytest

from blocktime.llm import queries
from blocktime.llm.license_scan import LICENSE_PHRASES, scan_licenses
from blocktime.llm.license_terms import evaluate_spdx_expression, to_postfix
from tests.compare import read_input_rows
from tests.llm.made_up import (
    assert_input_preserved,
    documents,
    collect_dicts,
    make_edge_case_rows,
    with_conflicting_columns,
)


def reference_license_scan(text, phrases):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    candidates = {
        phrase: phrase.split() for phrase in phrases if phrase.split()[0] in words
    }
    return len(words), sorted(
        (start, phrase)
        for phrase, phrase_words in candidates.items()
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    )


def test_to_postfix_respects_operator_precedence():
    assert to_postfix("a OR b AND c WITH d OR e") == "a b c d with and or e or".split()
    assert to_postfix("(a or b) and c") == "a b or c and".split()


@pytest.mark.parametrize(
    ("expression", "families", "restriction"),
    [
        ("MIT OR GPL-3.0-only", "gpl mit", 0.1),
        ("MIT AND LGPL-2.1+", "lgpl mit", 0.4),
        ("GPL-2.0 WITH Classpath-exception-2.0", "gpl", 0.5),
        ("(MIT OR Apache-2.0) AND CC-BY-NC-SA-4.0", "apache cc-by-nc mit", 0.8),
        ("MIT OR Apache-2.0 AND CC-BY-NC-4.0", "apache cc-by-nc mit", 0.1),
        ("(" * 5000 + "LicenseRef-own" + ")" * 5000, "unknown", 0.9),
    ],
    ids=lambda value: str(value)[:30],
)
def test_expression_is_scored_by_least_restrictive_option(
    expression, families, restriction
):
    terms = evaluate_spdx_expression(expression)
    assert (sorted(terms.families), terms.restriction) == (
        families.split(),
        restriction,
    )


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "OR MIT", "(MIT", "MIT)", "MIT ISC", "()", "(a OR b) WITH c"],
)
def test_rejects_malformed_expression(expression):
    with pytest.raises(ValueError):
        evaluate_spdx_expression(expression)


def test_notices_match_reference_on_edge_cases(spark):
    parts = [
        "CC",
        "by",
        "bY-",
        "General Public",
        "license",
        "all rights",
        "RESERVED",
        "é",
        " ",
        "\n",
        "_",
        "nc",
        ". ",
    ]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(600)] + [
        "cc by cc by",
        "cc byé",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()]), "notices"
    )
    actual = collect_dicts(scan_licenses(docs))
    assert_input_preserved(actual, docs, "notices")
    for row in actual:
        matches = sorted(
            (notice["word"], notice["phrase"]) for notice in row["notices"]
        )
        assert (row["n_words"], matches) == reference_license_scan(
            row["text"], LICENSE_PHRASES
        )
    assert collect_dicts(scan_licenses(docs.limit(0))) == []


def test_evaluates_spdx_tags_and_prefers_longest_nested_notice(spark):
    expected_by_text = {
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0) */": (["gpl", "mit"], 0.1),
        "<!-- SPDX-License-Identifier: MPL-2.0 -->\nAll rights reserved": (
            ["mpl", "reserved"],
            1.0,
        ),
        "SPDX-License-Identifier:": (["unknown"], 0.9),
        "GNU Lesser General Public License": (["gpl", "lgpl"], 0.4),
        "SPDX-License-Identifier: MIT OR": (["unknown"], 0.9),
        "SPDX-License-Identifier: ISC AND(MIT or 0BSD) Originally written in 1999": (
            ["bsd", "isc", "mit"],
            0.1,
        ),
        "under the Mozilla Public Licence": (["mpl"], 0.4),
        "nothing": ([], 0.0),
    }
    actual = collect_dicts(scan_licenses(documents(spark, enumerate(expected_by_text))))
    assert {
        row["text"]: (row["licenses"], row["restriction"]) for row in actual
    } == expected_by_text


def test_spdx_tags_on_same_line_are_parsed_separately(spark):
    [row] = collect_dicts(
        scan_licenses(documents(spark, [(1, "SPDX-License-Identifier: MIT " * 2000)]))
    )
    assert [notice["expression"] for notice in row["notices"]] == ["MIT"] * 2000


def test_license_findings_query_summarizes_every_document(spark, sample_folder):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.license_findings(spark, sample_folder))
    }
    for doc in read_input_rows(sample_folder, "documents"):
        (n_words, matches), row = reference_license_scan(
            doc["text"], queries.BASE_LICENSE_PHRASES
        ), rows_by_id.pop(doc["doc_id"])
        starts = [start for start, _ in matches] or [None]
        assert (row["n_words"], row["n_base"]) == (n_words, len(matches))
        assert (row["first_word"], row["last_word"]) == (starts[0], starts[-1])
        assert row["base_labels"] == ",".join(
            sorted({LICENSE_PHRASES[phrase] for _, phrase in matches})
        )
    assert not rows_by_id
