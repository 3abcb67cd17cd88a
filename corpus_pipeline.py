"""Five-stage pipeline from raw documents to packed training sequences, materialized after each stage.

Every stage takes a session, the previous stage's output, and the directory of input tables. All but the last preserve
the input columns, regardless of their names. Empty input produces empty output, and long texts are never truncated.
Duplicate rows are treated identically, except that the second stage keeps only one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    min_by,
    struct,
    when,
    xxhash64,
)

from blocktime.llm.corpus import read_table
from blocktime.llm.decontamination import find_leaks
from blocktime.llm.language_id import (
    UNDETERMINED,
    fit_language_id_model,
    identify_languages,
)
from blocktime.llm.minhash_dedup import group_near_duplicates
from blocktime.llm.packing import tokenize_and_chunk, pack_chunks
from blocktime.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, default_tokenizer
from blocktime.llm.secret_scan import redacted, scan_secrets
from blocktime.storage.scratch import materialize

# Low enough to accept text that mixes a few known languages. Text in an unknown script scores about half of this.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's language labels.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` is allowed unless all rows are unlabelled.
    """
    predictions_df = identify_languages(
        _wrap_operator_input(docs), fit_language_id_model(docs)
    )
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.where(is_known_language).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, and only one row if that ID is duplicated.

    Rows with a null ID or no words are not grouped and are retained.
    """
    deduplicated_df = group_near_duplicates(
        _wrap_operator_input(docs), shingle_words=5, similarity=0.8
    ).where("kept")
    duplicate_ids_df = materialize(
        docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    )
    if not duplicate_ids_df.isEmpty():
        unique_df, duplicates_df = (
            deduplicated_df.join(duplicate_ids_df, "doc_id", how)
            for how in ("left_anti", "left_semi")
        )
        deduplicated_df = unique_df.select("row").union(
            duplicates_df.groupBy("doc_id")
            .agg(min_by("row", xxhash64("text")))
            .drop("doc_id")
        )
    return deduplicated_df.select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are retained."""
    return (
        find_leaks(_wrap_operator_input(docs), read_table(spark, sf_dir, "benchmark"))
        .where("NOT contaminated")
        .select("row.*")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely credentials and update ``n_chars``. All other documents are left unchanged."""
    scanned_df = scan_secrets(_wrap_operator_input(docs), owner="row.source")
    redacted_df = scanned_df.select(
        "row", redacted(col("text"), col("secrets")).alias("text")
    )
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    output_row = when(expr("text != row.text"), updated_row).otherwise(col("row"))
    return redacted_df.select(output_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and sequence position. Null text is treated as empty."""
    chunks_df = tokenize_and_chunk(
        docs, default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator's inputs and nest all columns in a ``row`` struct, so its outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct(docs["*"]).alias("row"))
