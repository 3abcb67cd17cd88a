"""Suffix array and longest common prefix (LCP) construction by induced sorting (SA-IS) with disk-backed priority queues.

A suffix is *L-type* if the next one is smaller, and *S-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type
suffix preceded by an L-type one. Once the LMS suffixes are sorted, an ascending pass induces the order of the L-type
suffixes, and a descending pass that of the S-type ones. The LMS order is the suffix array of a reduced text at most half
as long, computed recursively. See Nong, Zhang and Chan (2009), and for the LCPs Bingmann, Fischer and Osipov (2013).

Each pass dequeues all ready suffixes as one batch. To keep runs of a single symbol from slowing it down, all suffixes
within a run are pushed together, each into a bucket keyed by symbol and run length.

Queue entries pack a suffix's position and its LCP with the previously dequeued suffix. LCPs are capped at ``limit``.
All scans are chunked, so memory usage depends on the workspace's block size rather than the text length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from blocktime.llm.arrays import batch_slices, ranges, run_start_mask
from blocktime.llm.spilling import RankQueue, SpillWorkspace

MAX_LCP_LIMIT = 2**15 - 2

# Suffix positions in some order, and the LCP of each with its predecessor.
SuffixBatch = tuple[np.ndarray, np.ndarray]

_LCP_BITS = 16


def descending_suffixes(
    text: np.ndarray, alphabet: int, limit: int, workspace: SpillWorkspace
) -> Iterator[SuffixBatch]:
    """Yield all suffixes in descending order, in batches. The text must end in a sentinel 0 and contain no other 0."""
    if len(text) == alphabet and _all_distinct(text, workspace):
        return _sort_by_first_symbol(text, workspace)
    return _RecursionLevel(text, alphabet, limit, workspace).suffixes()


def _all_distinct(text: np.ndarray, workspace: SpillWorkspace) -> bool:
    seen = workspace.zeros(len(text), bool)
    for chunk in workspace.steps(len(text)):
        seen[text[chunk]] = True
    return bool(seen.all())


def _sort_by_first_symbol(
    text: np.ndarray, workspace: SpillWorkspace
) -> Iterator[SuffixBatch]:
    queue = RankQueue(len(text), workspace)
    for chunk in workspace.steps(len(text)):
        queue.push(
            len(text) - 1 - text[chunk].astype(np.int64),
            _pack_suffixes(np.arange(chunk.start, chunk.stop), 0),
        )
    return map(_unpack_suffixes, queue.drain())


def _pack_suffixes(positions: np.ndarray, lcps: np.ndarray | int) -> np.ndarray:
    return (positions + 1) << _LCP_BITS | lcps


def _unpack_suffixes(tuples: np.ndarray) -> SuffixBatch:
    return (tuples >> _LCP_BITS) - 1, tuples.astype(np.int16)


class _RecursionLevel:
    """One level of the SA-IS recursion: its text, suffix types, run lengths, LMS positions and bucket offsets."""

    def __init__(
        self, text: np.ndarray, alphabet: int, limit: int, workspace: SpillWorkspace
    ):
        self.text = text
        self.alphabet = alphabet
        self.limit = limit
        self.workspace = workspace
        self.number = np.int32 if len(text) < 2**31 else np.int64
        self.falls = workspace.zeros(len(text), bool)
        # The remaining run length of the symbol at each position.
        self.runs = workspace.zeros(len(text), self.number)
        self.runs[-1] = 1
        # The length of the run that ends just before each position: negative if it is S-type, and 0 within a run.
        self.behind = workspace.zeros(len(text), self.number)
        longest_runs = workspace.zeros(alphabet + 1, self.number)
        for chunk in reversed(list(workspace.steps(len(text) - 1))):
            symbols = text[chunk]
            next_symbols = text[chunk.start + 1 : chunk.stop + 1]
            size = chunk.stop - chunk.start
            indices = np.arange(size, dtype=np.int32)
            run_ends = np.minimum.accumulate(
                np.where(symbols != next_symbols, indices, size)[::-1]
            )[::-1]
            self.falls[chunk] = np.append(
                symbols > next_symbols, self.falls[chunk.stop]
            )[run_ends]
            self.runs[chunk] = (
                run_ends - indices + np.where(run_ends < size, 1, self.runs[chunk.stop])
            )
            run_starts = np.flatnonzero(run_start_mask(symbols)) + chunk.start
            lengths = self.runs[run_starts]
            self.behind[run_starts + lengths] = np.where(
                self.falls[run_starts], lengths, -lengths
            )
            np.maximum.at(longest_runs[1:], symbols, self.runs[chunk])
        self.first_bucket = self._summed_up(longest_runs)

        self.valleys, n_lms = workspace.zeros(len(text) // 2 + 1, self.number), 0
        for chunk in workspace.steps(len(text) - 1):
            lms = (
                np.flatnonzero(
                    self.falls[chunk] > self.falls[chunk.start + 1 : chunk.stop + 1]
                )
                + chunk.start
                + 1
            )
            self.valleys[n_lms : n_lms + len(lms)] = lms
            n_lms += len(lms)
        self.valleys = self.valleys[:n_lms]

        chunks = list(workspace.steps(len(text)))
        self.all_below = self._smaller_counts(text[chunk] for chunk in chunks)
        self.falling_below = self._smaller_counts(
            text[chunk][self.falls[chunk]] for chunk in chunks
        )
        self.valleys_below = self._smaller_counts(
            text[self.valleys[chunk]] for chunk in workspace.steps(n_lms)
        )
        self.first_ranks = {
            ascending: self._first_ranks(ascending) for ascending in (True, False)
        }

    def suffixes(self) -> Iterator[SuffixBatch]:
        """Yield all suffixes in descending order."""
        names, alphabet = self._name_valleys()
        # Each name covers at least two symbols, so the LCP limit can be halved.
        reduced = descending_suffixes(
            names, alphabet, self.limit // 2 + 1, self.workspace
        )
        return self._induce(self._sorted_valleys(reduced), with_prefixes=True)

    def _smaller_counts(
        self, batches: Iterable[np.ndarray], n_keys: int | None = None
    ) -> np.ndarray:
        """Count the input values smaller than each key (a symbol by default), with the total as a final entry."""
        counts = self.workspace.zeros((n_keys or self.alphabet) + 1, np.int64)
        for keys in batches:
            np.add.at(counts[1:], keys, 1)
        return self._summed_up(counts)

    def _summed_up(self, counts: np.ndarray) -> np.ndarray:
        for chunk in self.workspace.steps(len(counts) - 1):
            counts[1:][chunk] = counts[chunk.start] + np.cumsum(counts[1:][chunk])
        return counts

    def _first_ranks(self, ascending: bool) -> np.ndarray:
        """Return the starting rank of each bucket in a pass. A symbol's buckets are ordered by increasing run length."""

        def get_buckets(chunk: slice) -> np.ndarray:
            selected = np.flatnonzero(self.falls[chunk] == ascending)
            return (
                self.first_bucket[self.text[chunk][selected]]
                + self.runs[chunk][selected]
                - 1
            )

        ranks = self._smaller_counts(
            map(get_buckets, self.workspace.steps(len(self.text) - 1)),
            self.first_bucket[-1],
        )
        for chunk in self.workspace.steps(len(ranks) - 1):
            symbols = (
                self.first_bucket.searchsorted(
                    np.arange(chunk.start, chunk.stop, dtype=self.number), "right"
                )
                - 1
            )
            if ascending:
                ranks[chunk] += self.valleys_below[symbols]
            else:
                s_type_below = self.all_below[symbols] - self.falling_below[symbols] - 1
                ranks[chunk] += (
                    len(self.text) - self.all_below[symbols + 1] - s_type_below
                )
        return ranks

    def _name_valleys(self) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its dense rank. Return the names and the number of distinct names."""
        text = self.text
        lms = self.valleys
        workspace = self.workspace
        lms_index = workspace.zeros(len(text) // 2 + 1, self.number)
        counts = workspace.zeros(self.alphabet, np.int64)

        def bucket_by_first_symbol() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for chunk in workspace.steps(len(lms)):
                positions = lms[chunk].astype(np.int64)
                lms_index[positions >> 1] = np.arange(chunk.start, chunk.stop)
                order, symbols, _, slots = _assign_bucket_slots(text[positions], counts)
                ranks = (
                    self.falling_below[symbols + 1]
                    + self.valleys_below[symbols]
                    + slots
                )
                yield ranks, _pack_suffixes(positions[order], 0)

        names = workspace.zeros(len(lms), self.number)
        alphabet = 0
        last = len(lms) - 1
        previous = last
        for positions, _ in self._induce(bucket_by_first_symbol(), with_prefixes=False):
            indices = np.append(
                previous,
                lms_index[
                    positions[self.falls[positions - 1] > self.falls[positions]] >> 1
                ],
            )
            starts = lms[indices]
            lengths = lms[np.minimum(indices + 1, last)] - starts + 1
            max_lcps = np.where(
                (lengths[1:] == lengths[:-1]) & (indices[1:] != last), lengths[1:], 0
            )
            is_new = (
                self._common_prefixes(
                    starts[:-1], starts[1:], np.zeros_like(max_lcps), max_lcps
                )
                < lengths[1:]
            )
            names[indices[1:]] = alphabet + np.cumsum(is_new)
            alphabet = alphabet + int(is_new.sum())
            previous = indices[-1]
        for chunk in workspace.steps(len(names)):
            names[chunk] = alphabet - names[chunk]
        return names, alphabet

    def _sorted_valleys(
        self, reduced: Iterator[SuffixBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield LMS ranks and queue entries for the ascending pass. LCPs of the reduced text only give lower bounds."""
        lms, pending = self.valleys, len(self.valleys)
        for indices, successors, reduced_lcps in _with_successors(reduced):
            positions = lms[indices].astype(np.int64)
            lower_bounds = np.minimum(
                lms[indices + reduced_lcps] - positions, self.limit
            )
            lcps = self._common_prefixes(
                positions, lms[successors], lower_bounds, self.limit * (successors >= 0)
            )
            ranks = self.falling_below[1:][self.text[positions]] + np.arange(
                pending - 1, pending - 1 - len(indices), -1
            )
            pending -= len(indices)
            yield ranks, _pack_suffixes(positions, lcps)

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, lcps: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Extend the known ``lcps`` of suffix pairs up to ``limits``, comparing one run of symbols at a time."""
        active = np.flatnonzero(lcps < limits)
        while len(active):
            left_pos = left[active] + lcps[active]
            right_pos = right[active] + lcps[active]
            equal = self.text[left_pos] == self.text[right_pos]
            lcps[active] += equal * np.minimum(
                self.runs[left_pos], self.runs[right_pos]
            )
            active = active[equal & (lcps[active] < limits[active])]
        return np.minimum(lcps, limits)

    def _induce(
        self, lms: Iterator[tuple[np.ndarray, np.ndarray]], with_prefixes: bool
    ) -> Iterator[SuffixBatch]:
        """Induce L-type suffixes from the LMS suffixes in an ascending pass, then all suffixes in a descending pass."""
        text, size, offset = self.text, len(self.text), 0
        ascending_queue = RankQueue(
            int(self.falling_below[-1]) + len(self.valleys), self.workspace
        )
        for ranks, tuples in lms:
            ascending_queue.push(ranks, tuples)

        def induce_l_type() -> Iterator[SuffixBatch]:
            for positions, lcps in self._gathered(
                self._sweep(ascending_queue, True, with_prefixes)
            ):
                selected = np.flatnonzero(self.falls[positions])
                yield positions[selected], lcps[selected]

        descending_queue = RankQueue(size, self.workspace)
        descending_queue.push(
            np.array([size - 1]), _pack_suffixes(np.array([size - 1]), 0)
        )
        for positions, _, lcps in _with_successors(induce_l_type()):
            symbols = text[positions].astype(np.int64)
            ranks = (
                self.all_below[symbols]
                - self.falling_below[symbols]
                + np.arange(offset, offset + len(positions))
            )
            descending_queue.push(size - 1 - ranks, _pack_suffixes(positions, lcps))
            offset += len(positions)
        return self._gathered(self._sweep(descending_queue, False, with_prefixes))

    def _sweep(
        self, queue: RankQueue, ascending: bool, with_prefixes: bool
    ) -> Iterator[SuffixBatch]:
        """Drain the queue, pushing the suffixes of the run preceding each entry if that run has the type being induced.

        Suffixes are pushed into a bucket in their final order, so their ranks are known immediately. The LCP of two
        adjacent suffixes in a bucket is their run length plus the minimum LCP dequeued between their pushes.
        """
        workspace = self.workspace
        lcp_rmq = _LcpRangeMinimum()
        previous = None
        bucket_counts, pushed_at = (
            workspace.zeros(self.first_bucket[-1], np.int64) for _ in range(2)
        )
        for positions, lcps in map(_unpack_suffixes, queue.drain()):
            if with_prefixes:
                self._mend_seams(positions, lcps, previous)
                previous = positions[-1]
                batch_offset = lcp_rmq.add(lcps)
            for sources, run_lengths in self._runs_before(positions, ascending):
                induced = positions[sources] - run_lengths
                buckets = (
                    self.first_bucket.take(self.text.take(induced)) + run_lengths - 1
                )
                order, buckets, is_first, slots = _assign_bucket_slots(
                    buckets, bucket_counts
                )
                induced_lcps = 0
                if with_prefixes:
                    ranks = sources[order] + batch_offset
                    prev_ranks = np.where(
                        is_first[:-1],
                        pushed_at[buckets],
                        np.concatenate((ranks[:1], ranks[:-1])),
                    )
                    pushed_at[buckets[is_first[1:]]] = ranks[is_first[1:]]
                    min_lcps = lcp_rmq.minima(np.minimum(prev_ranks + 1, ranks), ranks)
                    induced_lcps = np.minimum(
                        min_lcps + run_lengths[order], self.limit
                    ) * (slots > 0)
                queue.push(
                    slots + self.first_ranks[ascending][buckets],
                    _pack_suffixes(induced[order], induced_lcps),
                )
            yield positions, lcps

    def _runs_before(
        self, positions: np.ndarray, l_type: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand the runs of the given type that end just before ``positions``.

        For each suffix in those runs, yield the index of the position following its run and its distance from it.
        """
        lengths = self.behind.take(positions)
        sources = (lengths > 0 if l_type else lengths < 0).nonzero()[0]
        lengths = np.abs(lengths[sources])
        if lengths.max(initial=0) == 1:
            yield sources, lengths
            return
        for batch in batch_slices(lengths, self.workspace.step):
            yield np.repeat(sources[batch], lengths[batch]), ranges(
                np.ones_like(sources[batch]), lengths[batch]
            )

    def _mend_seams(
        self, positions: np.ndarray, lcps: np.ndarray, previous: int | None
    ) -> None:
        """Set the LCP at each boundary between a symbol's L-type and S-type suffixes to the shorter run length."""
        boundaries = np.flatnonzero(lcps == 0)[previous is None :]
        current = positions[boundaries]
        before = np.where(boundaries > 0, positions[boundaries - 1], previous or 0)
        same = (self.text[current] == self.text[before]).nonzero()[0]
        lcps[boundaries[same]] = np.minimum(
            np.minimum(self.runs[current[same]], self.runs[before[same]]), self.limit
        )

    def _gathered(self, batches: Iterator[SuffixBatch]) -> Iterator[SuffixBatch]:
        """Coalesce the small batches of a pass until they reach the workspace's chunk size."""
        buffer = []
        count = 0
        target_size = self.workspace.step
        for batch in batches:
            buffer.append(batch)
            count += len(batch[0])
            if count >= target_size:
                yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
                buffer, count = [], 0
        if buffer:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def _assign_bucket_slots(
    symbols: np.ndarray, bucket_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Assign each symbol the next free slot in its bucket, updating ``bucket_counts`` in place.

    Returns the stable sort order of the symbols and, in that order, the symbols, a mask of first occurrences (with
    an extra trailing True), and the slots.
    """
    indices = np.arange(len(symbols))
    bits = len(symbols).bit_length()
    keys = symbols.astype(np.int64) << bits | indices
    keys.sort()
    order = keys & (1 << bits) - 1
    symbols = keys >> bits
    is_first = np.ones(len(symbols) + 1, bool)
    np.not_equal(symbols[1:], symbols[:-1], out=is_first[1:-1])
    slots = (
        bucket_counts[symbols]
        + indices
        - np.maximum.accumulate(indices * is_first[:-1])
    )
    np.add.at(bucket_counts, symbols, 1)
    return order, symbols, is_first, slots


def _with_successors(
    suffixes: Iterator[SuffixBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each position with its successor and their LCP. The last position gets successor -1 and LCP 0."""
    carry = np.empty(0, np.int64)
    for positions, lcps in suffixes:
        combined = np.append(carry, positions)
        yield combined[:-1], combined[1:], lcps[1 - len(carry) :]
        carry = combined[-1:]
    yield carry, np.full(len(carry), -1), np.zeros(len(carry), np.int16)


class _LcpRangeMinimum:
    """Answers range minimum queries (RMQ) over all LCPs dequeued so far.

    Earlier batches are compacted to a monotonic stack of the values smaller than all later ones, whose size is
    bounded by the LCP limit.
    """

    def __init__(self) -> None:
        self._began = 0
        self._times = np.empty(0, np.int64)
        self._values = np.empty(0, np.int16)

    def add(self, lcps: np.ndarray) -> int:
        """Append a batch of LCPs and return the number of values added before it."""
        stack_size = len(self._times)
        values = self._values
        min_indices = (
            len(values)
            - 1
            - run_start_mask(np.minimum.accumulate(values[::-1])).nonzero()[0][::-1]
        )
        n_retained = min_indices.searchsorted(stack_size)
        self._times = np.concatenate(
            (
                self._times[:n_retained],
                min_indices[n_retained:] + (self._began - stack_size),
            )
        )
        self._values, self._began = (
            np.concatenate((values[min_indices], lcps)),
            self._began + len(values) - stack_size,
        )
        return self._began

    def minima(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum LCP in each inclusive range from ``starts`` to ``ends``. Ends must be in the last batch."""
        values = self._values
        last = ends + (len(self._times) - self._began)
        first = starts + (len(self._times) - self._began)
        earlier = (starts < self._began).nonzero()[0]
        first[earlier] = self._times.searchsorted(starts[earlier])
        levels = (
            (last - first + 1).astype(np.float64).view(np.int64) >> 52
        ) - 1023  # floor(log2) via the exponent
        table = np.empty((levels.max() + 1, len(values)), np.int16)
        table[0] = values
        for level in range(len(table) - 1):
            np.minimum(
                table[level, : -1 << level],
                table[level, 1 << level :],
                out=table[level + 1, : -1 << level],
            )
        row_offsets = levels * len(values)
        flat_table = table.ravel()
        return np.minimum(
            flat_table[row_offsets + first],
            flat_table[row_offsets + last + 1 - (1 << levels)],
        )
