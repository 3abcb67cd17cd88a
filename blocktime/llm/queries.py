"""Predefined corpus queries. Each takes a Spark session and the input table directory, and processes a full table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    flatten,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from blocktime.llm.corpus import in_fold, read_table, text_or_empty
from blocktime.llm.decontamination import find_leaks
from blocktime.llm.embedding_dedup import group_similar_embeddings
from blocktime.llm.language_id import fit_language_id_model, identify_languages
from blocktime.llm.license_scan import scan_licenses
from blocktime.llm.minhash_dedup import group_near_duplicates
from blocktime.llm.packing import tokenize_and_chunk, pack_chunks
from blocktime.llm.secret_scan import scan_secrets
from blocktime.llm.sharding import assign_shards
from blocktime.llm.substring_dedup import remove_duplicate_substrings
from blocktime.llm.toxicity import fit_toxicity_model, score_toxicity

# Baseline findings that every scanner reports, summarized separately so that runs and tools can be compared.
BASE_SECRET_KINDS = ("assign", "access", "hex")
BASE_LICENSE_PHRASES = ("cc by", "general public license", "all rights reserved")

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def default_tokenizer() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of the secrets found in each document, with counts by kind and verdict."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    def count_secrets(field: str, value: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    base_secrets = F.filter(
        "secrets", lambda secret: secret.kind.isin(*BASE_SECRET_KINDS)
    )
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in BASE_SECRET_KINDS),
        sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *(
            count_secrets("verdict", verdict)
            for verdict in ("live", "shared", "example", "placeholder")
        ),
        array_join("secrets.verdict", ",").alias("verdicts"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group same-label embeddings at a cosine similarity threshold of 0.98, with match counts and representatives."""
    grouped = group_similar_embeddings(
        read_table(spark, folder, "embeddings"), least_cosine=0.98
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept", "audit_recall")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items, their spans and the minimum distance."""
    scanned = find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    leaks = transform(
        "leaks", lambda leak: concat_ws(":", leak.item_id, leak.start, leak.end)
    )
    return scanned.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        array_min("leaks.distance").alias("min_distance"),
        array_join(leaks, ",").alias("leaks"),
    )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        array_join(
            transform("spans", lambda span: concat_ws(":", span.start, span.end)), ","
        ).alias("spans"),
    )


def shuffled_shards(
    spark: SparkSession, folder: str, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle, with its stored size and checksum."""
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, shards, seed).select(
        *doc_metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's license notices, using the highest restriction as its score."""
    base_notices = F.filter(
        "notices", lambda notice: notice.phrase.isin(*BASE_LICENSE_PHRASES)
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices.word).alias("first_word"),
        array_max(base_notices.word).alias("last_word"),
        array_join(
            sort_array(array_distinct(flatten(base_notices.families))), ","
        ).alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk with its position in a 2,048-token sequence and the checksum of its token ids."""
    docs = read_table(spark, folder, "documents")
    chunks = tokenize_and_chunk(
        docs, tokenizer_file or default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    predictions = identify_languages(docs, fit_language_id_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of bytes in duplicate 400-byte substrings per document, and the remaining text's checksum."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents"), length=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates at a Jaccard threshold of 0.85 on three-word shingles and flag each representative."""
    grouped = group_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, similarity=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")
