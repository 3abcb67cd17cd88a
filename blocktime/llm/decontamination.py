"""Benchmark decontamination by approximate matching, tolerating word substitutions, insertions and deletions.

An item that may differ by ``k`` edits is split into ``k + 1`` disjoint seed n-grams. By the pigeonhole principle,
every match contains at least one seed unchanged. Only the windows around exact seed hits are verified, using Myers'
bit-parallel edit distance. Tokens are case-folded words without punctuation, so reformatting does not count as an edit.

Many benchmark items share a common phrase, such as "which of the following is", and a single hit on it would require
verifying all of them. Seeds are therefore taken from outside common phrases where possible, and candidate windows with
too little token overlap are filtered out before verification. Neither optimization introduces false negatives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from blocktime.functions.frames import union_all
from blocktime.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    mix64,
    find_segment_indices,
    batch_slices,
    ranges,
    run_start_mask,
)
from blocktime.llm.corpus import (
    ROW_KEY,
    annotate_documents,
    broadcast_if_small,
    join_annotations,
    row_key_columns,
    utf8_text,
)
from blocktime.llm.words import TokenizedTexts, hash_ngrams
from blocktime.storage.scratch import materialize

_LEAKS_DDL = "leaks array<struct<item_id: long, distance: int, start: long, end: long>>"
# An n-gram of _STOCK_WORDS words is a common phrase if it occurs more than _STOCK_USES times in the benchmark.
_STOCK_WORDS, _STOCK_USES = 4, 8
# Shorter seeds would cause spurious hits throughout a corpus, and longer ones are no more selective than their prefix.
_LEAST_OWN_WORDS, _MAX_PIECE_WORDS = 3, 8
_HITS_AT_ONCE, _WORDS_AT_ONCE = 1 << 16, 1 << 18


def edit_distances(
    pattern: Sequence[int], text: Iterable[int], anchored: bool = False
) -> Iterator[int]:
    """Yield, for each text position, the minimum edit distance between the pattern and a substring ending there.

    The substring may start anywhere, or only at the start of the text if ``anchored``. Each column of the dynamic
    programming table is stored as two bit masks, for its positive and negative vertical deltas. Python's
    arbitrary-precision integers allow patterns of any length.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    distance = len(pattern)
    all_rows = (1 << distance) - 1
    last_row = 1 << distance - 1
    vert_pos, vert_neg = all_rows, 0
    for symbol in text:
        matches = match_masks.get(symbol, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row) - bool(horiz_neg & last_row)
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_rows
        vert_neg = horiz_pos & diag_zero & all_rows
        yield distance


def _select_seed_ngrams(
    tokens: np.ndarray, bounds: np.ndarray, n_seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item, start and length of ``n_seeds`` disjoint seeds per item, avoiding common phrases if possible."""
    _, ngram_ids, counts = np.unique(
        hash_ngrams(tokens, _STOCK_WORDS), return_inverse=True, return_counts=True
    )
    is_distinctive = np.ones(len(tokens), bool)
    lengths = np.diff(bounds)
    is_distinctive[
        np.flatnonzero(counts[ngram_ids] > _STOCK_USES)[:, None]
        + np.arange(_STOCK_WORDS)
    ] = False
    use_all_tokens = (
        np.diff(sizes_to_offsets(is_distinctive)[bounds]) < _LEAST_OWN_WORDS * n_seeds
    )
    eligible = np.flatnonzero(is_distinctive | np.repeat(use_all_tokens, lengths))
    offsets = np.searchsorted(eligible, bounds)

    items = np.repeat(np.arange(len(n_seeds)), n_seeds)
    seed_idx = ranges(np.zeros_like(n_seeds), n_seeds)
    starts, ends = (
        offsets[items] + (seed_idx + step) * np.diff(offsets)[items] // n_seeds[items]
        for step in (0, 1)
    )
    max_lengths = np.minimum(-(-lengths[items] // n_seeds[items]), _MAX_PIECE_WORDS)
    return (
        items,
        eligible[starts],
        np.minimum(eligible[ends - 1] + 1 - eligible[starts], max_lengths),
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans of the same text and item. No span may be strictly nested in another."""
    text, item, start, end = spans[:, np.lexsort(spans[::-1])]
    is_boundary = np.append(
        run_start_mask(text) | run_start_mask(item) | (start > np.roll(end, 1)), True
    )
    return np.stack(
        [
            text[is_boundary[:-1]],
            item[is_boundary[:-1]],
            start[is_boundary[:-1]],
            end[is_boundary[1:]],
        ]
    )


class BenchmarkIndex:
    """A hash index over the seed n-grams and tokens of a set of benchmark items."""

    def __init__(
        self,
        item_ids: list[int | None],
        texts: list[bytes],
        error_rate: float,
        min_words: int,
    ):
        words = TokenizedTexts.folded(texts)
        self._ids = item_ids
        self._symbols = words.hashes()
        self._bounds = words.bounds
        self._lengths = words.counts
        self._budgets = np.floor(self._lengths * error_rate + 1e-9).astype(np.int64)
        item_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), self._lengths)
        self._item_words = HashIndex(mix64(self._symbols + item_indices))

        n_seeds = np.where(self._lengths >= max(1, min_words), self._budgets + 1, 0)
        items, starts, sizes = _select_seed_ngrams(self._symbols, self._bounds, n_seeds)
        self._sizes = np.unique(sizes).tolist()
        hashes = np.empty(len(items), np.uint64)
        for size in self._sizes:
            hashes[sizes == size] = hash_ngrams(self._symbols, size)[
                starts[sizes == size]
            ]
        self._pieces = HashIndex(hashes)
        self._piece_bounds = sizes_to_offsets(np.unique(hashes, return_counts=True)[1])
        self._items, self._offsets = np.stack([items, starts - self._bounds[items]])[
            :, np.argsort(hashes)
        ]

    def search(self, texts: list[bytes]) -> tuple[list[list[dict]]]:
        """Return, for each text, the best match of every item it contains. Ties go to the earliest match."""
        words = TokenizedTexts.folded(texts)
        tokens, best_matches = words.hashes(), {}
        for spans in self.surroundings(tokens, words.bounds):
            for text, item, span_start, end in self._promising(spans, tokens):
                if match := self._verify(item, tokens[span_start:end].tolist()):
                    candidate = (match[0], span_start + match[1], span_start + match[2])
                    best_matches[text, item] = min(
                        candidate, best_matches.get((text, item), candidate)
                    )

        leaks: list[list[dict]] = [[] for _ in texts]
        distances, firsts, lasts = (
            np.array(list(best_matches.values()), np.int64).reshape(-1, 3).T
        )
        for (text, item), distance, start, end in zip(
            best_matches, distances, *words.spans(firsts, lasts), strict=True
        ):
            leaks[text].append(
                {
                    "item_id": self._ids[item],
                    "distance": distance,
                    "start": start,
                    "end": end,
                }
            )
        return (leaks,)

    def surroundings(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate spans around seed hits, as arrays with rows for text, item, start and end."""
        if not self._sizes:
            return
        seed_hits = np.hstack(
            [self._pieces.find(hash_ngrams(tokens, size)) for size in self._sizes]
        )
        positions, hash_indices = seed_hits[:, np.argsort(seed_hits[0])]
        seeds_per_hit = (
            self._piece_bounds[hash_indices + 1] - self._piece_bounds[hash_indices]
        )
        for batch in batch_slices(seeds_per_hit, _HITS_AT_ONCE):
            hits = np.repeat(positions[batch], seeds_per_hit[batch])
            seeds = ranges(
                self._piece_bounds[hash_indices[batch]], seeds_per_hit[batch]
            )
            text = find_segment_indices(hits, bounds)
            item = self._items[seeds]
            aligned = hits - self._offsets[seeds]
            start = np.maximum(aligned - self._budgets[item], bounds[text])
            end = np.minimum(
                aligned + self._lengths[item] + self._budgets[item], bounds[text + 1]
            )
            yield _merge_spans(np.stack([text, item, start, end]))

    def _promising(self, spans: np.ndarray, tokens: np.ndarray) -> Iterator[list[int]]:
        """Yield the spans that share enough tokens with their item to possibly match within its edit budget."""
        _, items, starts, ends = spans
        sizes = ends - starts
        min_overlap = self._lengths[items] - self._budgets[items]
        for batch in batch_slices(sizes, _WORDS_AT_ONCE):
            item_indices = np.repeat(items[batch].astype(np.uint64), sizes[batch])
            matched, _ = self._item_words.find(
                mix64(tokens[ranges(starts[batch], sizes[batch])] + item_indices)
            )
            has_min_overlap = (
                np.diff(np.searchsorted(matched, sizes_to_offsets(sizes[batch])))
                >= min_overlap[batch]
            )
            yield from spans.T[batch][has_min_overlap].tolist()

    def _verify(self, item: int, span: list[int]) -> tuple[int, int, int] | None:
        """Return the distance and first and last token index of the best match, or None if over the edit budget."""
        pattern = self._symbols[self._bounds[item] : self._bounds[item + 1]].tolist()
        distances = list(edit_distances(pattern, span))
        min_distance = min(distances)
        if min_distance > self._budgets[item]:
            return None
        last = distances.index(min_distance)
        backwards = list(
            edit_distances(
                pattern[::-1],
                span[last::-1][: len(pattern) + min_distance],
                anchored=True,
            )
        )
        return min_distance, last - backwards.index(min_distance), last


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Add ``leaks``, the benchmark items found in each text sorted by ``item_id``, and a ``contaminated`` flag.

    An item of ``n`` words matches within ``floor(error_rate * n)`` word edits. Each leak records the edit ``distance``
    and the ``start`` and ``end`` code point offsets of the best match, with ties going to the earliest. Items that are
    null or shorter than ``min_words`` words are ignored. Items are deduplicated by text, keeping the smallest id.

    The benchmark index is sent to the executors, so documents are not shuffled. A benchmark larger than
    ``block_bytes`` is searched one block at a time. Null or empty texts have no leaks, nor does any text if the
    benchmark is empty. Long texts are not truncated, and each row is evaluated independently.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    items = materialize(
        benchmark.groupBy(utf8_text().alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
    )
    [[total_bytes]] = items.agg(F.sum(octet_length("text"))).collect()
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))

    def search_block(df: DataFrame, block: int) -> DataFrame:
        table = items.where(pmod(xxhash64("text"), lit(n_blocks)) == block).toArrow()
        index = BenchmarkIndex(
            table["item_id"].to_pylist(),
            table["text"].to_pylist(),
            error_rate,
            min_words,
        )
        return annotate_documents(df, index.search, _LEAKS_DDL)

    if n_blocks == 1:
        annotated = search_block(docs, 0)
    else:
        keyed = docs.select(*row_key_columns(), "text")
        hits = (
            search_block(keyed, i).select(*ROW_KEY, explode("leaks").alias("leak"))
            for i in range(n_blocks)
        )
        leaks = (
            union_all(map(materialize, hits))
            .groupBy(*ROW_KEY)
            .agg(collect_set("leak").alias("leaks"))
        )
        annotated = join_annotations(
            docs,
            row_key_columns(),
            broadcast_if_small(leaks),
            {"leaks": coalesce("leaks", array())},
        )
    return annotated.withColumns(
        {"leaks": sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )
