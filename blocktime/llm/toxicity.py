"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

Labels are usually document-level, so token-level weak labels are derived first: in a toxic document, words that are
significantly rarer in non-toxic documents are tagged as toxic. The CRF is then trained on these tags with word and
prefix features, so that it generalizes to other forms of a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from blocktime.functions.frames import union_all
from blocktime.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    distinct,
    mix64,
    find_segment_indices,
    batch_slices,
)
from blocktime.llm.chain_crf import ChainCrf, TokenSequences
from blocktime.llm.corpus import annotate_documents, sample_labelled_texts
from blocktime.llm.minhash import compute_shingle_sets
from blocktime.llm.words import TokenizedTexts
from blocktime.storage.scratch import materialize

_STEM_BYTES = (4, 5, 6, 7)
_MIN_LOGIT = -30.0
_MIN_ENRICHMENT = 25
# Training samples every n-th token that is not at or next to a known feature, and weights it by n.
_NEGATIVE_SAMPLE_STRIDE = 64
_PREDICTION_DDL = "score double, toxic_words double, spans array<struct<start: long, end: long, probability: double>>"


def _hash_features(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield an array of per-word hashes for each feature type: the full word, then each prefix length."""
    yield words.hashes()
    prefixes = words.heads()
    for prefix_length in _STEM_BYTES:
        yield mix64(prefixes << 64 - 8 * prefix_length | prefix_length)


def _build_token_sequences(
    words: TokenizedTexts, vocabulary: HashIndex
) -> TokenSequences:
    is_sequence_start = np.zeros(len(words) + 1, bool)
    is_sequence_start[words.bounds] = True
    token_indices, feature_ids = zip(
        *map(vocabulary.find, _hash_features(words)), strict=True
    )
    return TokenSequences(
        is_sequence_start[:-1],
        np.concatenate(token_indices),
        np.concatenate(feature_ids),
    )


def _tokenize_in_batches(texts: Sequence[bytes]) -> Iterator[TokenizedTexts]:
    return (
        TokenizedTexts.folded(texts[batch])
        for batch in batch_slices([len(text) for text in texts], 512 * 1024)
    )


@dataclass(frozen=True)
class SpanTagger:
    """A CRF and its feature vocabulary."""

    vocabulary: HashIndex
    field: ChainCrf

    @classmethod
    def fit(
        cls,
        tagged_batches: Sequence[tuple[TokenizedTexts, np.ndarray]],
        penalty: float = 0.02,
    ) -> SpanTagger:
        """Fit on per-word tags, using the features of toxic words and of words that share a feature with them."""
        seed_features = HashIndex(
            np.concatenate(
                [
                    hashes[tags]
                    for words, tags in tagged_batches
                    for hashes in _hash_features(words)
                ]
            )
        )
        matches = [
            (words, distinct(_build_token_sequences(words, seed_features).holders))
            for words, _ in tagged_batches
        ]
        vocabulary = HashIndex(
            np.concatenate(
                [
                    hashes[indices]
                    for words, indices in matches
                    for hashes in _hash_features(words)
                ]
            )
        )

        training_batches, offset = [], 0
        for words, tags in tagged_batches:
            tokens = _build_token_sequences(words, vocabulary)
            near_feature = np.zeros(len(words), bool)
            near_feature[
                np.clip(tokens.holders[:, None] + [-1, 0, 1], 0, len(words) - 1)
            ] = True
            sampled = distinct(
                np.append(
                    np.flatnonzero(near_feature),
                    np.flatnonzero(~near_feature)[::_NEGATIVE_SAMPLE_STRIDE],
                )
            )
            token_indices = offset + np.searchsorted(sampled, tokens.holders)
            sample_weights = np.where(near_feature[sampled], 1, _NEGATIVE_SAMPLE_STRIDE)
            training_batches.append(
                (
                    tokens.opens_sequence[sampled],
                    token_indices,
                    tokens.features,
                    tags[sampled],
                    sample_weights,
                )
            )
            offset += len(sampled)
        *columns, tags, sample_weights = map(
            np.concatenate, zip(*training_batches, strict=True)
        )
        return cls(
            vocabulary,
            ChainCrf.fit(
                TokenSequences(*columns), tags, sample_weights, len(vocabulary), penalty
            ),
        )

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the probability that each word is part of a toxic span."""
        return self.field.marginals(_build_token_sequences(words, self.vocabulary))[0]


def _calibration_features(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return one row per text: an intercept and the log-scaled count and density of toxic words.

    Marginals are squared so that many low probabilities do not add up to a high score.
    """
    mass = np.bincount(
        np.repeat(np.arange(len(words.counts)), words.counts),
        marginals**2,
        len(words.counts),
    )
    return np.column_stack(
        [
            np.ones(len(mass)),
            np.log1p(mass),
            np.log1p(100 * mass / np.maximum(words.counts, 1)),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic ``calibration`` weights that map a text's marginals to a toxicity probability."""

    tagger: SpanTagger
    calibration: np.ndarray

    def assess(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's score, expected toxic word count, and spans of words with a marginal of at least 0.5."""
        words = TokenizedTexts.folded(texts)
        marginals = self.tagger.marginals(words)
        scores = _sigmoid(_calibration_features(words, marginals) @ self.calibration)
        prefix_sums = np.append(0.0, np.cumsum(marginals))

        toxic_indices = np.flatnonzero(marginals >= 0.5)
        is_boundary = (
            np.diff(
                toxic_indices + find_segment_indices(toxic_indices, words.bounds),
                prepend=-2,
                append=-2,
            )
            != 1
        )
        first = toxic_indices[is_boundary[:-1]]
        last = toxic_indices[is_boundary[1:]]
        mean_probs = (prefix_sums[last + 1] - prefix_sums[first]) / (last + 1 - first)
        spans = pa.StructArray.from_arrays(
            [*words.spans(first, last), mean_probs.round(4)],
            ["start", "end", "probability"],
        )
        spans_by_text = pa.ListArray.from_arrays(
            np.searchsorted(first, words.bounds).astype(np.int32), spans
        )
        return (
            scores.round(6),
            np.diff(prefix_sums[words.bounds]).round(4),
            spans_by_text,
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_bytes: int = 2**24
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks by ``doc_id`` as ``toxic`` (1) or not (0).

    The model is fitted on a sample of at most ``max_rows`` distinct texts and ``max_bytes``, half for each class.
    Null labels and labels with no matching document are ignored. A document is toxic if any of its labels is. If
    either class has no examples, the model predicts everything as non-toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("label"))
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Sample ids before joining the texts, to avoid shuffling text and to bound the broadcast size.
    sampled_labels = (
        doc_labels.where(condition).orderBy(xxhash64("doc_id")).limit(max_rows)
        for condition in ("label", "NOT label")
    )
    examples = materialize(
        docs.select("doc_id", "text").join(
            broadcast(union_all(sampled_labels)), "doc_id"
        )
    )
    sample = (
        sample_labelled_texts(examples, max_rows, max_bytes).toArrow().sort_by("text")
    )
    pairs = list(
        zip(sample["text"].to_pylist(), sample["label"].to_pylist(), strict=True)
    )
    return fit_from_texts(
        [text for text, is_toxic in pairs if is_toxic],
        [text for text, is_toxic in pairs if not is_toxic],
    )


def fit_from_texts(
    toxic_texts: Sequence[bytes], non_toxic_texts: Sequence[bytes]
) -> ToxicityModel:
    """Derive token tags from document labels, fit the CRF on them, and calibrate its scores."""
    toxic_texts = _drop_near_duplicates(toxic_texts)
    non_toxic_texts = _drop_near_duplicates(non_toxic_texts)
    toxic = list(_tokenize_in_batches(toxic_texts))
    non_toxic = list(_tokenize_in_batches(non_toxic_texts))
    if not (
        toxic
        and non_toxic
        and len(toxic_features := _select_toxic_features(toxic, non_toxic))
    ):
        fallback_tagger = SpanTagger(
            HashIndex(np.empty(0, np.uint64)), ChainCrf(np.array([_MIN_LOGIT, 0.0]))
        )
        return ToxicityModel(fallback_tagger, np.array([_MIN_LOGIT, 0.0, 0.0]))

    tagged_batches = [
        (
            words,
            np.bincount(
                _build_token_sequences(words, toxic_features).holders,
                minlength=len(words),
            )
            > 0,
        )
        for words in toxic
    ]
    tagger = SpanTagger.fit(
        tagged_batches + [(words, np.zeros(len(words), bool)) for words in non_toxic]
    )
    features = np.concatenate(
        [
            _calibration_features(words, tagger.marginals(words))
            for words in toxic + non_toxic
        ]
    )
    return ToxicityModel(
        tagger,
        _fit_logistic_regression(features, np.arange(len(features)) < len(toxic_texts)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` from 0 to 1, the expected number of ``toxic_words``, and toxic ``spans`` as code point offsets.

    Each row is scored independently from its full text alone, without a shuffle. Null or empty text has no spans and
    scores the same as text with no toxic words. Spans include words with a toxicity probability of at least 0.5.
    """
    return annotate_documents(docs, model.assess, _PREDICTION_DDL)


def _drop_near_duplicates(texts: Sequence[bytes]) -> list[bytes]:
    """Keep texts with mostly unseen word trigrams. Otherwise every word of a widely copied text would look predictive."""
    shingle_sets = [
        shingles for text in texts for shingles in compute_shingle_sets([text], 3)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    _, first_seen = np.unique(
        np.concatenate([np.empty(0, np.uint64), *shingle_sets]), return_index=True
    )
    unseen_counts = np.bincount(
        find_segment_indices(np.sort(first_seen), sizes_to_offsets(sizes)),
        minlength=len(texts),
    )
    return list(compress(texts, 2 * unseen_counts > sizes))


def _count_features(
    batches: Sequence[TokenizedTexts], vocabulary: HashIndex
) -> np.ndarray:
    """Return the document frequency and total term frequency of each feature in the vocabulary."""
    counts = np.zeros((2, len(vocabulary)), np.int64)
    for words in batches:
        tokens = _build_token_sequences(words, vocabulary)
        text_indices = np.repeat(np.arange(len(words.counts)), words.counts)[
            tokens.holders
        ]
        counts[0] += np.bincount(
            distinct(tokens.features << 32 | text_indices) >> 32,
            minlength=len(vocabulary),
        )
        counts[1] += np.bincount(tokens.features, minlength=len(vocabulary))
    return counts


def _select_toxic_features(
    toxic: Sequence[TokenizedTexts], non_toxic: Sequence[TokenizedTexts]
) -> HashIndex:
    """Select features that are strongly overrepresented in toxic texts and pass a likelihood-ratio test."""
    hashes = np.concatenate(
        [feature_hashes for words in toxic for feature_hashes in _hash_features(words)]
    )
    hashes.sort()
    candidates = HashIndex(hashes[2:][hashes[2:] == hashes[:-2]])
    (pos_doc_freq, pos_term_freq), (neg_doc_freq, neg_term_freq) = _count_features(
        toxic, candidates
    ), _count_features(non_toxic, candidates)
    toxic_share = (sum(map(len, toxic)) + 1) / (sum(map(len, [*toxic, *non_toxic])) + 2)

    def log_likelihood_term(count: np.ndarray, expected_share: float) -> np.ndarray:
        return count * np.log(
            np.maximum(count, 1) / ((pos_doc_freq + neg_doc_freq) * expected_share)
        )

    # Requiring a likelihood ratio above the number of features tested keeps expected false positives well below one.
    is_significant = log_likelihood_term(
        pos_doc_freq, toxic_share
    ) + log_likelihood_term(neg_doc_freq, 1 - toxic_share) > np.log(len(candidates) + 1)
    is_enriched = (
        pos_term_freq * (1 - toxic_share)
        >= _MIN_ENRICHMENT * neg_term_freq * toxic_share
    )
    return HashIndex(candidates.hashes[is_significant & is_enriched])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - penalty * weights
        )
    return weights
