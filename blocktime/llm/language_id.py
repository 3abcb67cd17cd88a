"""Language identification using kernel ridge regression with a blended-spectrum presence kernel.

The kernel counts the distinct byte n-grams of length one to four that two texts share, normalized so that
self-similarity is 1. The Nystroem method approximates the full training set with a few hundred landmark texts. A
one-vs-rest ridge regression is then fitted for each language.

N-grams are hashed into buckets, which a very long text would saturate regardless of its language. Long texts are
therefore scored in windows, each weighted by its number of distinct n-grams.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, when, xxhash64

from blocktime.llm.arrays import sizes_to_offsets
from blocktime.llm.corpus import (
    annotate_documents,
    sample_labelled_texts,
    text_or_empty,
)
from blocktime.llm.words import lower_case
from blocktime.storage.scratch import materialize

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
_BUCKET_BITS = 15
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATMUL_BATCH_SIZE = 16
_WINDOW_BYTES = 16 * 1024
_EXCERPT_WORDS = (3, 12)
_TRAINING_TASKS = 8
# Regression targets are 1 for the correct language and 0 otherwise. This factor scales the outputs to logits.
_SOFTMAX_SCALE = 10.0
# Fixed output of an implicit "unknown" class, so that a text unlike any trained language gets a low score.
_UNKNOWN_BASELINE = 0.25


def vectorize_ngrams(texts: Sequence[bytes]) -> np.ndarray:
    """Return an L2-normalized presence vector of hashed n-grams per text. Dot products of rows give the kernel."""
    sizes = np.array([len(text) + 2 for text in texts])
    data = np.frombuffer(b" " + b"  ".join(texts) + b" " * _MAX_NGRAM_SIZE, np.uint8)
    ends = sizes_to_offsets(sizes)[1:]
    sentinel_index = len(texts) * _NUM_BUCKETS
    row_offsets = np.repeat(np.arange(len(texts)) * _NUM_BUCKETS, sizes)
    present = np.zeros(sentinel_index + 1, bool)
    ngram_hashes = np.ones(len(row_offsets), np.uint32)
    for shift in range(_MAX_NGRAM_SIZE):
        ngram_hashes = (
            ngram_hashes + data[shift : shift + len(row_offsets)]
        ) * _HASH_MULTIPLIER
        indices = row_offsets + (ngram_hashes >> 32 - _BUCKET_BITS)
        indices[np.maximum(ends[:, None] - np.arange(1, shift + 1), 0)] = (
            sentinel_index  # Drop n-grams that span texts
        )
        present[indices] = True
    features = present[:-1].reshape(len(texts), _NUM_BUCKETS).astype(np.float32)
    features *= 1 / np.sqrt(np.vecdot(features, features))[:, None]
    return features


def _split_into_windows(text: bytes) -> list[bytes]:
    """Split the text evenly into the fewest windows of at most ``_WINDOW_BYTES`` each."""
    n_windows = max(1, math.ceil(len(text) / _WINDOW_BYTES))
    return [
        text[len(text) * i // n_windows : len(text) * (i + 1) // n_windows]
        for i in range(n_windows)
    ]


def _times(
    texts: Sequence[bytes], matrix: np.ndarray, step: int = _MATMUL_BATCH_SIZE
) -> np.ndarray:
    """Multiply window features by ``matrix`` in batches of ``step`` and return the weighted mean for each text."""
    windows_by_text = list(map(_split_into_windows, lower_case(texts)))
    products, ngram_counts = [], []
    for windows in batched(chain.from_iterable(windows_by_text), step):
        features = vectorize_ngrams(windows)
        products.append(features @ matrix)
        ngram_counts.append(features.max(axis=1, keepdims=True) ** -2)
    offsets = sizes_to_offsets(list(map(len, windows_by_text)))[:-1]
    weights = np.concatenate(ngram_counts)
    return np.add.reduceat(
        np.concatenate(products) * weights, offsets
    ) / np.add.reduceat(weights, offsets)


@dataclass(frozen=True)
class LanguageIdModel:
    """Linear classifier with one ``weights`` column per language, each a weighted sum of the landmark features."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Return the most likely language and its probability for each text, breaking ties alphabetically."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        logits = _SOFTMAX_SCALE * _times(texts, self.weights).astype(np.float64)
        log_normalizer = np.logaddexp.reduce(
            logits, axis=1, initial=_SOFTMAX_SCALE * _UNKNOWN_BASELINE
        )
        probabilities = np.exp(logits.max(axis=1) - log_normalizer)
        return [
            self.languages[index] for index in logits.argmax(axis=1)
        ], probabilities.round(4)


def fit_language_id_model(
    docs: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 * 1024**2,
    landmarks: int = 384,
    reg_param: float = 0.01,
) -> LanguageIdModel:
    """Fit a model on ``text`` and ``lang``, sampling at most ``max_rows`` documents and ``max_bytes`` of text.

    Rows with no language or no letters are ignored, and duplicates count once. Each text is augmented with two short
    excerpts so that the model also handles inputs of only a few words. Tasks compute partial sums of the normal
    equations, whose size depends on the number of landmarks rather than the number of rows.
    """
    examples = docs.where(text_or_empty().rlike(r"\p{L}")).select(
        col("lang").cast("string").alias("label"), "text"
    )
    sample = materialize(sample_labelled_texts(examples, max_rows, max_bytes))
    rank_in_label = row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("text"))
    )
    landmark_rows = (
        sample.withColumn("turn", rank_in_label)
        .orderBy("turn", "label")
        .take(landmarks)
    )
    languages = tuple(sorted({row.label for row in landmark_rows}))
    if not languages:
        return LanguageIdModel((), np.zeros((_NUM_BUCKETS, 0), np.float32))

    texts = [
        _augment_with_excerpts(bytes(row.text))[
            (row.turn - 1) % (1 + len(_EXCERPT_WORDS))
        ]
        for row in landmark_rows
    ]
    # Truncate each landmark to one window, to match the windows it is compared with.
    texts = [_split_into_windows(text)[0] for text in lower_case(texts)]
    compute_sums = partial(_compute_normal_equations, texts, languages)
    partial_sums = (
        sample.repartition(_TRAINING_TASKS)
        .mapInArrow(compute_sums, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(row.sums).reshape(len(texts), -1) for row in partial_sums)
    features = vectorize_ngrams(texts)
    penalty = reg_param * (features @ features.T).astype(np.float64) + 1e-6 * np.eye(
        len(texts)
    )
    coefficients = np.linalg.solve(
        sums[:, : len(texts)] + penalty, sums[:, len(texts) :]
    )
    return LanguageIdModel(languages, features.T @ coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, using only the text and without a shuffle.

    Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if the model had no
    training data. Long texts are scored in full, in 16 KiB windows. Ties are broken alphabetically. Rows are scored
    independently.
    """
    has_letter = text_or_empty().rlike(r"\p{L}")
    return annotate_documents(
        docs, model.predict, "lang_pred string, score double"
    ).withColumns(
        {
            "lang_pred": when(has_letter, col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(has_letter, col("score")).otherwise(0.0),
        }
    )


def _augment_with_excerpts(text: bytes) -> list[bytes]:
    """Return the text plus one excerpt per size in ``_EXCERPT_WORDS``, at offsets derived from its checksum."""
    words = text.split()
    starts = [
        zlib.crc32(text, size) % max(1, len(words) - size + 1)
        for size in _EXCERPT_WORDS
    ]
    return [
        text,
        *(
            b" ".join(words[start : start + size])
            for start, size in zip(starts, _EXCERPT_WORDS, strict=True)
        ),
    ]


def _compute_normal_equations(
    landmarks: list[bytes],
    languages: tuple[str, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield ``[K'K | K'Y]`` per batch, where ``K`` is the kernel against the landmarks and ``Y`` the one-hot targets."""
    landmark_features = vectorize_ngrams(landmarks).T
    for batch in batches:
        texts = [
            variant
            for text in batch["text"].to_pylist()
            for variant in _augment_with_excerpts(text)
        ]
        labels = np.repeat(batch["label"].to_pylist(), 1 + len(_EXCERPT_WORDS))
        kernel = _times(texts, landmark_features, step=128).astype(np.float64)
        sums = kernel.T @ np.hstack([kernel, labels[:, None] == np.array(languages)])
        yield pa.record_batch({"sums": [sums.tobytes()]})
