"""Shingle sets, b-bit MinHash signatures, and multi-index hash keys for finding similar signatures."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash

from blocktime.llm.arrays import sizes_to_offsets, distinct, mix64, ranges
from blocktime.llm.words import WHITESPACE_TABLE, TokenizedTexts, hash_ngrams

_MAX_CHUNK_VALUES = 10


def compute_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_words`` words yields a single shingle, or none if it has no words.
    """
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, shingle_words)

    def get_shingles(start: int, n_words: int) -> np.ndarray:
        if n_words >= shingle_words:
            return distinct(ngram_hashes[start : start + n_words - shingle_words + 1])
        return hash_ngrams(word_hashes[start : start + n_words], n_words)

    return list(map(get_shingles, words.bounds.tolist(), words.counts.tolist()))


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing for signatures of ``chunks * chunk_values`` MinHash values, of ``bits`` bits each.

    By the pigeonhole principle, two signatures that differ in fewer than ``2 * chunks`` values have a chunk with at
    most one mismatch. Each signature gets one key per chunk and possible mismatch position, so all pairs within
    :attr:`radius` share a key.
    """

    chunks: int
    chunk_values: int
    bits: int = 12

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float = 1e-5) -> MultiIndex:
        """Return the smallest index with a false negative rate of at most ``miss_rate`` at this Jaccard similarity."""
        distance = 1 - similarity
        chunk_values = max(
            2, math.floor(1 / max(distance, 1 / _MAX_CHUNK_VALUES) + 1e-9)
        )
        for chunks in count(1):
            size = chunks * chunk_values
            recall = sum(
                math.comb(size, k) * distance**k * similarity ** (size - k)
                for k in range(2 * chunks)
            )
            if 1 - recall <= miss_rate:
                break
        return cls(chunks, chunk_values)

    @property
    def size(self) -> int:
        """The number of values per signature, which is also the number of keys."""
        return self.chunks * self.chunk_values

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in values, at which a pair is guaranteed to share a key."""
        return 2 * self.chunks - 1

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one b-bit MinHash signature row per set. Empty sets get an all-zero signature."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes = np.concatenate(shingle_sets).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        minima = np.zeros((self.size, len(shingle_sets)), np.uint64)
        permuted = np.empty_like(hashes)
        for row, multiplier in zip(
            minima, self._constants().astype(np.uint32), strict=True
        ):
            row[sizes > 0] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
        return (mix64(minima.T) >> 64 - self.bits).astype("<u2", order="C")

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of keys per signature. Each key hashes a position and the other values in its chunk."""
        constants = self._constants().reshape(self.chunks, self.chunk_values)
        terms = signatures.reshape(-1, *constants.shape) * constants
        return (
            mix64(mix64(terms.sum(axis=2, keepdims=True) - terms) + constants)
            .reshape(-1, self.size)
            .view(np.int64)
        )

    def _constants(self) -> np.ndarray:
        return mix64(np.arange(1, self.size + 1, dtype=np.uint64)) | 1


@dataclass(frozen=True)
class NearDuplicateMatcher:
    """Executor-side operations for finding documents whose shingle sets meet the Jaccard ``similarity`` threshold."""

    index: MultiIndex
    shingle_words: int
    similarity: Fraction

    def reaches(self, intersection_size, union_size):
        """Check whether the sizes, as arrays or columns, meet the threshold. Integer arithmetic keeps ties exact."""
        return (
            intersection_size * self.similarity.denominator
            >= union_size * self.similarity.numerator
        )

    def sign(self, texts: list[bytes]) -> tuple[list, ...]:
        """Return the size, 128-bit hash and MinHash signature of each text's shingle set."""
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        signatures = [row.tobytes() for row in self.index.signatures(shingle_sets)]
        return (
            [len(s) for s in shingle_sets],
            [xxhash.xxh3_128_digest(s) for s in shingle_sets],
            signatures,
        )

    def list_shingles(self, texts: list[bytes]) -> tuple[list[np.ndarray]]:
        """Return each text's shingle set as signed 64-bit hashes."""
        return (
            [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(texts, self.shingle_words)
            ],
        )

    def list_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode each signature into one row per multi-index ``key``."""
        for batch in batches:
            keys = self.index.keys(self._signatures(batch))
            yield pa.record_batch(
                {
                    "key": keys.ravel(),
                    "id_key": np.repeat(batch["id_key"], self.index.size),
                }
            )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return spanning forest edges between the components connected by matching ``probe`` and ``target`` rows."""
        signatures = self._signatures(tile)
        components = tile["component"].to_numpy().copy()
        shingle_sets = compute_shingle_sets(
            tile["text"].to_pylist(), self.shingle_words
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        # Only shingles that occur in at least two sets can contribute to an intersection.
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        shingle_ids = shingle_ids[is_shared]
        n_shared = np.add.reduceat(is_shared, sizes_to_offsets(sizes)[:-1])
        offsets = sizes_to_offsets(n_shared)
        can_match = self.reaches(n_shared, sizes)
        targets = np.flatnonzero(can_match & tile["target"].to_numpy())
        in_probe = np.zeros(len(doc_freqs), bool)

        for probe in np.flatnonzero(can_match & tile["probe"].to_numpy()):
            candidates = targets[components[targets] != components[probe]]
            max_overlap = np.minimum(n_shared[candidates], n_shared[probe])
            candidates = candidates[
                self.reaches(
                    max_overlap, sizes[candidates] + sizes[probe] - max_overlap
                )
            ]
            candidates = candidates[
                (signatures[candidates] != signatures[probe]).sum(axis=1)
                <= self.index.radius
            ]
            if not len(candidates):
                continue
            probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
            candidate_shingles = shingle_ids[
                ranges(offsets[candidates], n_shared[candidates])
            ]
            in_probe[probe_shingles] = True
            overlap = np.add.reduceat(
                in_probe[candidate_shingles],
                sizes_to_offsets(n_shared[candidates])[:-1],
            )
            in_probe[probe_shingles] = False
            matches = candidates[
                self.reaches(overlap, sizes[candidates] + sizes[probe] - overlap)
            ]
            components[np.isin(components, components[matches])] = components[probe]

        original_components, first_indices = np.unique(
            tile["component"].to_numpy(), return_index=True
        )
        is_merged = components[first_indices] != original_components
        return pa.table(
            {
                "left": components[first_indices][is_merged],
                "right": original_components[is_merged],
            }
        )

    def _signatures(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2").reshape(
            -1, self.index.size
        )
