"""Arrays and a priority queue that spill to disk when a task's data does not fit in memory."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np


@dataclass(frozen=True)
class SpillWorkspace:
    """Spills arrays and queues with more than ``block`` entries to ``folder``. Without a folder, they stay in memory.

    Spill files are anonymous, so they are cleaned up even if the task fails.
    """

    folder: str | None
    block: int = 1 << 21

    def file(self) -> BinaryIO:
        """Create a temporary file visible only to this process."""
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds one block and a spill folder is set."""
        if size <= self.block or not self.folder:
            return np.zeros(size, dtype)
        with self.file() as spill_file:
            return np.memmap(spill_file, dtype, "w+", shape=size).view(np.ndarray)

    def joined(self, chunks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate chunks into one array. With a spill folder, only one chunk is in memory at a time."""
        if not self.folder:
            return np.concatenate(list(chunks), dtype=dtype)
        with self.file() as spill_file:
            spill_file.writelines(chunk.astype(dtype).tobytes() for chunk in chunks)
            spill_file.flush()
            return np.memmap(spill_file, dtype, "r").view(np.ndarray)

    @property
    def step(self) -> int:
        """The batch size, chosen so that temporary arrays are small relative to a block and fit in the CPU cache."""
        return max(min(self.block // 8, 512), self.block // 128, 1)

    def steps(self, size: int) -> Iterator[slice]:
        """Split ``size`` entries into slices of at most ``step`` entries."""
        return (
            slice(start, min(start + self.step, size))
            for start in range(0, size, self.step)
        )


class RankQueue:
    """A monotone priority queue of tuples packed as positive int64 values, keyed by unique ranks 0 to ``size - 1``.

    Implemented as a two-level radix heap. The current block of ranks is an array indexed directly by rank offset.
    Values for later blocks are buffered, spilled in runs, and read back when their block becomes current.
    """

    def __init__(self, size: int, workspace: SpillWorkspace):
        self._size = size
        self._workspace = workspace
        self._step = workspace.step
        self._first, self._served = 0, 0
        self._current = np.zeros(min(size, workspace.block), np.int64)
        self._buffer: list[np.ndarray] = []
        self._buffered = 0
        self._held: dict[int, list[np.ndarray]] = defaultdict(list)
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._file: BinaryIO | None = None

    def push(self, ranks: np.ndarray, values: np.ndarray) -> None:
        """Enqueue values at ranks that have not been dequeued yet."""
        indices = ranks - self._first
        if (in_later_block := indices >= len(self._current)).any():
            self._buffer.append(
                np.stack([ranks[in_later_block], values[in_later_block]])
            )
            self._buffered += self._buffer[-1].size
            indices = indices[~in_later_block]
            values = values[~in_later_block]
        self._current[indices] = values
        if self._buffered > self._workspace.block:
            self._distribute(to_disk=bool(self._workspace.folder))

    def drain(self) -> Iterator[np.ndarray]:
        """Yield all values in rank order, in batches that stop before the first rank not yet pushed."""
        lookahead = self._step
        while self._first + self._served < self._size:
            if self._served == len(self._current):
                self._next_block()
            batch = self._current[self._served : self._served + lookahead]
            if not batch[gap_index := batch.argmin()]:
                batch = batch[:gap_index]
            if not len(batch):
                raise LookupError(
                    f"Rank {self._first + self._served} is due but was never pushed."
                )
            self._served += len(batch)
            lookahead = min(self._step, 8 * len(batch) + 1024)
            yield batch
        if self._file:
            self._file.close()

    def _distribute(self, to_disk: bool) -> None:
        """Partition the buffer into one run per block."""
        if not self._buffer:
            return
        entries, self._buffer, self._buffered = np.hstack(self._buffer), [], 0
        block_ids = entries[0] // self._workspace.block
        for block_id in np.flatnonzero(np.bincount(block_ids)).tolist():
            run = entries.compress(block_ids == block_id, axis=1)
            if to_disk:
                self._file = self._file or self._workspace.file()
                self._runs[block_id].append(
                    (self._file.seek(0, 2), self._file.write(run.tobytes()))
                )
            else:
                self._held[block_id].append(run)

    def _next_block(self) -> None:
        self._first, self._served = self._first + len(self._current), 0
        self._current = np.zeros(
            min(self._size - self._first, self._workspace.block), np.int64
        )
        is_last = self._first + len(self._current) == self._size
        self._distribute(to_disk=bool(self._workspace.folder) and not is_last)
        block_id = self._first // self._workspace.block
        for ranks, values in self._held.pop(block_id, []):
            self._current[ranks - self._first] = values
        for offset, length in self._runs.pop(block_id, []):
            self._file.seek(offset)
            ranks, values = np.frombuffer(self._file.read(length), np.int64).reshape(
                2, -1
            )
            self._current[ranks - self._first] = values
