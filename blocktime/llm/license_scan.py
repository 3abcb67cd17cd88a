"""Detect license notices and SPDX tags with an Aho-Corasick automaton, in a single pass and without a shuffle."""

from __future__ import annotations

import re
from functools import partial

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, flatten, sort_array

from blocktime.llm.arrays import sizes_to_offsets, find_segment_indices
from blocktime.llm.corpus import annotate_documents
from blocktime.llm.license_terms import (
    RESTRICTION_SCORES,
    LicenseTerms,
    evaluate_spdx_expression,
)
from blocktime.llm.words import ALPHANUMERIC_TABLE, SPACE, TokenizedTexts

SPDX_TAG = "spdx license identifier"

# Maps common notice phrases, normalized to lowercase words, to their license family.
LICENSE_PHRASES = {
    "all rights reserved": "reserved",
    "apache license": "apache",
    "apache software license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "cc0 1 0": "public-domain",
    "released into the public domain": "public-domain",
}
LICENSE_PHRASES |= {
    phrase.replace("license", "licence"): family
    for phrase, family in LICENSE_PHRASES.items()
}

# Match the operator-joined operands that follow a tag on the same line, excluding comment terminators and trailing prose.
_OPERAND_PATTERN = rb"[ \t(]*+(?:[A-Za-z0-9][A-Za-z0-9.+:-]*+)?+[ \t)]*+"
_EXPRESSION_PATTERN = re.compile(
    rb"[ \t]*:?(%b(?:(?i:and|or|with)\b%b)*+)" % (_OPERAND_PATTERN, _OPERAND_PATTERN)
)
_NOTICES_DDL = "notices array<struct<word: long, phrase: string, expression: string, families: array<string>>>"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the ``notices`` found in each text, their sorted ``licenses``, and the highest ``restriction`` score.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A notice is a match of a
    phrase on consecutive words. All matches are listed, including overlapping ones, with the index of their first
    ``word``. A match contained in a longer one, such as the GPL's name within the LGPL's, does not affect the score.
    An SPDX tag includes its ``expression``, which ends at the first operand not followed by an operator. Malformed
    expressions are classified as ``unknown``.

    Texts that are null, empty or have no notices get empty arrays and restriction 0. Long texts are scanned in
    full, and rows are processed independently.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (*LICENSE_PHRASES, SPDX_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    scanned = annotate_documents(
        docs,
        partial(_scan, automaton),
        f"n_words long, {_NOTICES_DDL}, restriction double",
    )
    return scanned.withColumn(
        "licenses", sort_array(array_distinct(flatten("notices.families")))
    )


def _scan(
    automaton: ahocorasick.Automaton, texts: list[bytes]
) -> tuple[np.ndarray, list[list[dict]], np.ndarray]:
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    notices: list[list[dict]] = [[] for _ in texts]
    restrictions = np.zeros(len(texts))
    last_covered = -1
    for first, last, phrase in sorted(
        _find_phrase_spans(automaton, words), key=lambda span: (span[0], -span[1])
    ):
        text_idx = find_segment_indices(first, words.bounds)
        if last >= words.bounds[text_idx + 1]:
            continue
        expression = None
        if phrase == SPDX_TAG:
            expression = (
                _EXPRESSION_PATTERN.match(
                    texts[text_idx], words.ends[last] - words.text_starts[text_idx]
                )[1]
                .decode()
                .strip()
            )
        terms = _evaluate_or_unknown(LICENSE_PHRASES.get(phrase, expression))
        notice = {
            "word": first - words.bounds[text_idx],
            "phrase": phrase,
            "expression": expression,
        }
        notices[text_idx].append(notice | {"families": sorted(terms.families)})
        if last > last_covered:
            restrictions[text_idx], last_covered = (
                max(restrictions[text_idx], terms.restriction),
                last,
            )
    return words.counts, notices, restrictions


def _find_phrase_spans(
    automaton: ahocorasick.Automaton, words: TokenizedTexts
) -> list[tuple[int, int, str]]:
    """Search the words, joined by single spaces, and return the first word index, last word index and phrase per match."""
    data = np.frombuffer(words.data, np.uint8)
    keep_mask = data != SPACE
    keep_mask[0] = keep_mask[words.ends] = True
    matches = list(automaton.iter(data[keep_mask].tobytes().decode("latin-1")))
    space_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    last_indices = np.searchsorted(space_offsets, [end for end, _ in matches]) - 1
    return [
        (last - phrase.count(" "), last, phrase)
        for last, (_, phrase) in zip(last_indices.tolist(), matches, strict=True)
    ]


def _evaluate_or_unknown(expression: str) -> LicenseTerms:
    try:
        return evaluate_spdx_expression(expression)
    except ValueError:
        return LicenseTerms(frozenset(["unknown"]), RESTRICTION_SCORES["unknown"])
