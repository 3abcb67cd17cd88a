"""Hashing and ragged-array helpers for the numpy code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_MULTIPLIERS = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)  # those of SplitMix64


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values * _MULTIPLIERS[0]
    mixed ^= mixed >> 29
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 32
    return mixed


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view whose entry ``i`` is the eight bytes from ``data[i]`` on, as one little-endian number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where parts of these sizes begin when laid back to back, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + size)``, back to back."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_segment_indices(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The part that each position lies in."""
    return np.searchsorted(bounds, positions, "right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted. For hashes this is several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def batch_slices(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list into slices whose sizes sum to ``limit`` at most. A larger entry has a slice to itself."""
    bounds, first = sizes_to_offsets(sizes), 0
    while first < len(sizes):
        last = max(first + 1, int(find_segment_indices(bounds[first] + limit, bounds)))
        yield slice(first, last)
        first = last


class HashIndex:
    """Finds a few known hashes among very many others, most of which one look at a small table rules out."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = distinct(hashes)
        bits = min(24, len(self.hashes).bit_length() + 7)
        self._shift = 64 - bits
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions in ``hashes`` that hold a known one, and its number in :attr:`hashes` for each."""
        likely = np.flatnonzero(self._occupied[(hashes >> self._shift).view(np.int64)])
        numbers = np.minimum(
            np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1
        )
        known = self.hashes[numbers] == hashes[likely]
        return likely[known], numbers[known]
