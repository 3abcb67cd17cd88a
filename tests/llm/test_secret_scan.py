"""Tests for secret detection and classification. All credentials are fake test values and grant no access."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from pyspark.sql.functions import col, inline

from blocktime.llm import queries
from blocktime.llm.secret_scan import redacted, scan_secrets
from tests.compare import read_input_rows, get_physical_plan
from tests.llm.made_up import (
    assert_input_preserved,
    documents,
    collect_dicts,
    make_edge_case_rows,
    select_sorted_rows,
    with_conflicting_columns,
)

ACCESS = "AKIA" + "MADEUP0123456789"
HEX = "0123456789abcdef" * 2
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_on_edge_cases(spark):
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        " : ",
        '"',
        "😀",
        "\n",
        "short",
        ACCESS,
        "AKIA12",
        HEX,
        HEX[1:],
        " ",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(300)] + [
        "token=token = abcdefgh",
        f"{HEX} " * 3000,
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*enumerate(texts), *make_edge_case_rows(), *[(None, ACCESS)] * 2]
        ),
        "secrets",
    )
    actual = collect_dicts(scan_secrets(docs))
    assert_input_preserved(actual, docs, "secrets")
    for row in actual:
        assert [
            (secret["kind"], secret["start"], secret["end"])
            for secret in row["secrets"]
        ] == reference_secret_spans(row["text"])


def test_owner_count_distinguishes_examples_from_live_credentials(cramped_spark):
    rows = [(i, f"see {ACCESS}", None, f"owner{i % 3}") for i in range(6)]
    rows += [
        (i, "password=Tr0ub4dor3 twice: password=Tr0ub4dor3", None, "one")
        for i in range(10, 40)
    ]
    rows += [
        (50, HEX, None, "one"),
        (51, HEX, None, None),
        (51, HEX, None, None),
        (60, "token=your_token_here"),
    ]
    actual = collect_dicts(
        scan_secrets(documents(cramped_spark, rows)).select(inline("secrets"))
    )
    assert set(select_sorted_rows(actual, "verdict", "n_owners", "n_repositories")) == {
        ("example", 3, 6),
        ("live", 1, 30),
        ("shared", 2, 2),
        ("placeholder", 1, 1),
    }


def test_redaction_skips_placeholders_and_merges_overlapping_spans(spark):
    expected_by_text = {
        f'é token = "{HEX}" and {ACCESS}': 'é token = "[REDACTED]" and [REDACTED]',
        "ftp://me:s3cr3tword@host.invalid": "ftp://me:[REDACTED]@host.invalid",
        "ghp_" + "madeUp0123456789madeUp" + " end": "[REDACTED] end",
        "secret=changeme123": "secret=changeme123",
        "": "",
        None: None,
    }
    scanned_df = scan_secrets(documents(spark, enumerate(expected_by_text)))
    assert (
        dict(scanned_df.select("text", redacted(col("text"), col("secrets"))).collect())
        == expected_by_text
    )


def test_redacts_long_list_of_secrets_and_preserves_separators(spark):
    separators = [
        "",
        *(" 😀é\n" * (200 if i % 1000 == 0 else 1 + i % 3) for i in range(50_000)),
        "",
    ]
    scanned_df = scan_secrets(documents(spark, [(1, HEX.join(separators))]))
    assert (
        scanned_df.select(redacted(col("text"), col("secrets")))
        .first()[0]
        .split("[REDACTED]")
        == separators
    )


def test_private_key_is_normalized_across_line_formats_and_redacted(spark):
    # This private key is a fake test value.
    header, footer = (
        f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    lines = [header, *["MadeUp0123+/xXxX" * 4] * 5, footer]
    texts = [
        *(line_break.join(lines) for line_break in ("\n", "\r\n    ", "\\n")),
        f"{header}\n...\n{footer}",
    ]
    scanned_df = scan_secrets(
        documents(spark, [(i, text, None, "one") for i, text in enumerate(texts)])
    )
    actual = collect_dicts(
        scanned_df.withColumn("masked", redacted(col("text"), col("secrets"))).orderBy(
            "doc_id"
        )
    )
    findings = [
        select_sorted_rows(row["secrets"], "kind", "n_repositories", "verdict")
        for row in actual
    ]
    assert findings == [[("private_key", 3, "live")]] * 3 + [[]]
    assert [row["masked"] for row in actual] == [
        f"{header}[REDACTED]{footer}"
    ] * 3 + texts[3:]


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(scan_secrets(documents(spark, []))) == []


def test_secret_findings_query_matches_reference_without_python_udfs(
    spark, sample_folder
):
    result_df = queries.secret_findings(spark, sample_folder)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(result_df)}
    for doc in read_input_rows(sample_folder, "documents"):
        spans, row = reference_secret_spans(doc["text"]), rows_by_id.pop(doc["doc_id"])
        assert (
            row["base_sha256"]
            == sha256(
                ",".join(":".join(map(str, span)) for span in spans).encode()
            ).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
    assert not rows_by_id
