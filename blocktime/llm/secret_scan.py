"""Detect credentials and distinguish likely live secrets from copied examples by owner frequency in the corpus.

A key from a tutorial appears in the repositories of many unrelated owners, while a leaked key has a single owner
no matter how often that owner repeats it. The implementation uses only built-in DataFrame functions. Candidate
values are hashed before they are shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from blocktime.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    with_shuffle_hash_hint,
    join_annotations,
    row_key_columns,
    text_or_empty,
)
from blocktime.storage.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for one credential type. Group ``value_group`` captures the secret and must end with the match."""

    name: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule(
        "vendor", r"(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{10,}+\.eyJ[\w-]{10,}+\.[\w-]{10,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s/@]{1,128})(?=@)", 1, 6),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s\\]++)(?=-----END )",
        1,
        64,
    ),
)

# Keywords that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxx"
)
# Longer values contain a placeholder keyword by chance too often.
_MAX_PLACEHOLDER_LENGTH = 200
_MIN_DISTINCT_CHARACTERS = 5
# Strip whitespace and escaped line breaks so that a key's hash does not depend on file formatting.
_WHITESPACE_PATTERN = r"\s|\\[nr]"
_BLOCK_CHARACTERS = 256


def find_candidates(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Return one row per leftmost, non-overlapping match of each rule, with zero-based code point offsets.

    Spark's regex functions do not return all match offsets, so they are derived from cumulative match and gap lengths.
    """
    text = col("text")

    def extract_matches(rule: SecretRule) -> Column:
        pattern = lit(rule.pattern)
        matches = arrays_zip(
            transform(split(text, rule.pattern), length).alias("gap"),
            transform(regexp_extract_all(text, pattern, 0), length).alias("length"),
            regexp_extract_all(text, pattern, rule.value_group).alias("value"),
        )
        return when(text.rlike(rule.pattern), matches)

    key_cols = [*ROW_KEY, "owner", "repository"]
    value = col("match.value")
    normalized = regexp_replace(value, _WHITESPACE_PATTERN, "")
    has_enough_distinct_chars = (
        size(array_distinct(split(normalized, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    is_placeholder = (length(normalized) <= _MAX_PLACEHOLDER_LENGTH) & normalized.rlike(
        _PLACEHOLDER_PATTERN
    )
    candidates = (
        docs.select(
            *row_key_columns(owner, repository), owner, repository, text_or_empty()
        )
        .toDF(*key_cols, "text")
        .select(
            *key_cols,
            posexplode(array(*map(extract_matches, SECRET_RULES))).alias(
                "rank", "matches"
            ),
        )
        .select(*key_cols, "rank", posexplode("matches").alias("number", "match"))
        .where(value.isNotNull())
        .select(
            *key_cols,
            "rank",
            "number",
            "match.gap",
            "match.length",
            length(value).alias("value_length"),
            sha2(normalized, 256).alias("value_sha256"),
            (has_enough_distinct_chars & ~is_placeholder).alias("plausible"),
        )
        .distinct()
    )
    cumulative_window = (
        Window.partitionBy(*key_cols, "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(col("gap") + col("length")).over(cumulative_window)
    with_offsets = candidates.withColumns(
        {
            "end": end,
            "start": end - col("length"),
            "value_start": end - col("value_length"),
        }
    )
    return with_offsets.where(
        col("value_length")
        >= lit([rule.min_length for rule in SECRET_RULES])[col("rank")]
    )


def count_secret_owners(candidates: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners for each value hash. All null owners count as one."""
    occurrences = candidates.select("value_sha256", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("value_sha256", "owner").count()
    return per_owner.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Add ``secrets``: candidates sorted by start offset and rule, each with owner and repository counts and a verdict.

    ``owner`` and ``repository`` name the columns that identify a document's publisher and collection.

    ===========  =============================================================================
    example      Reaches both ``min_example_owners`` and ``min_example_repositories``
    placeholder  Not an example, but has too few distinct characters or a placeholder keyword
    shared       Looks real and has multiple owners, e.g. after a fork
    live         Looks real and has a single owner
    ===========  =============================================================================

    Null or empty text yields an empty list, and long text is never truncated. Duplicate rows get the same list and
    count as one occurrence. A null owner or repository counts as one distinct value.
    """
    ownership_cols = col(owner), col(repository)
    candidates = materialize(find_candidates(docs, *ownership_cols))
    with_counts = candidates.join(
        with_shuffle_hash_hint(count_secret_owners(candidates)), "value_sha256"
    )
    verdict = (
        when(
            (col("n_owners") >= min_example_owners)
            & (col("n_repositories") >= min_example_repositories),
            "example",
        )
        .when(~col("plausible"), "placeholder")
        .when(col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    classified = with_counts.withColumns(
        {
            "kind": lit([rule.name for rule in SECRET_RULES])[col("rank")],
            "verdict": verdict,
        }
    )
    finding = struct(
        "start",
        "rank",
        "end",
        "kind",
        "value_start",
        "value_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda secret: secret.dropFields("rank")
    )
    secrets_by_doc = broadcast_if_small(
        classified.groupBy(*ROW_KEY).agg(sorted_findings.alias("secrets"))
    )
    return join_annotations(
        docs,
        row_key_columns(*ownership_cols),
        secrets_by_doc,
        {"secrets": coalesce("secrets", array())},
    )


def redacted(text: Column, secrets: Column, replacement: str = "[REDACTED]") -> Column:
    """Replace each merged span of live or shared secrets with ``replacement``, keeping examples and placeholders.

    Spark resolves a character offset by scanning from the start of the string. Retained text is therefore sliced from
    short blocks, so that a long list of checksums is not rescanned for every match.
    """
    to_redact = F.filter(secrets, lambda secret: secret.verdict.isin("live", "shared"))
    # The gap between the n-th sorted end and the next sorted start contains no secret, even if secrets overlap.
    gap_starts = array_prepend(sort_array(to_redact.end), 0)
    gap_ends = array_append(sort_array(to_redact.value_start), length(text))

    def redact_blocks(blocks: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            block_indices = sequence(
                *((offset / _BLOCK_CHARACTERS).cast("int") for offset in (start, end))
            )
            block_text = array_join(
                transform(block_indices, lambda index: get(blocks, index)), ""
            )
            return when(
                start <= end,
                substring(block_text, start % _BLOCK_CHARACTERS + 1, end - start),
            )

        return array_join(zip_with(gap_starts, gap_ends, extract_gap), replacement)

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}+"), 0)
    return when(
        size(to_redact) > 0, transform(array(text_blocks), redact_blocks)[0]
    ).otherwise(text)
