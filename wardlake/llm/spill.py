"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardlake.llm.batches import lengths_to_offsets, mark_run_starts


@dataclass(frozen=True)
class SpillWorkspace:
    """Allocator that spills arrays larger than ``array_bytes`` to ``folder``, with a batch size of ``block`` items.

    Spill files are memory-mapped, so the OS handles paging. They are anonymous temporary files, freed with their
    array or process, so a failed task leaves nothing to clean up. If ``folder`` is None, everything stays in memory.
    """

    folder: str | None
    array_bytes: int = 32 << 20
    block: int = 1 << 16

    def zeros(self, length: int, dtype) -> np.ndarray:
        if self.folder is None or length * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(length, dtype)
        os.makedirs(self.folder, exist_ok=True)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int, start: int = 0) -> Iterator[slice]:
        return (
            slice(offset, min(offset + self.block, length))
            for offset in range(start, length, self.block)
        )


class AppendableArray:
    """A dynamic array that supports appending and can spill to disk."""

    def __init__(self, workspace: SpillWorkspace, dtype):
        self._workspace = workspace
        self._array = np.zeros(0, dtype)
        self._length = 0

    def __len__(self) -> int:
        return self._length

    @property
    def values(self) -> np.ndarray:
        return self._array[: self._length]

    def append(self, values: np.ndarray) -> None:
        end = self._length + len(values)
        if end > len(self._array):
            resized = self._workspace.zeros(2 * end, self._array.dtype)
            resized[: self._length] = self.values
            self._array = resized
        self._array[self._length : end] = values
        self._length = end


class BucketQueue:
    """A priority queue of tuples with small integer priorities, in FIFO order within each priority.

    The total number of tuples per priority must be known up front. Each priority gets a preallocated range of the
    backing arrays, which is written and read sequentially. Tuples are passed in columnar form, one array per field.
    """

    def __init__(self, workspace: SpillWorkspace, capacities: np.ndarray, dtypes: list):
        bounds = lengths_to_offsets(capacities)
        self._heads = bounds[:-1].copy()
        self._tails = bounds[:-1].copy()
        self._block = workspace.block
        self.fields = [workspace.zeros(bounds[-1], dtype) for dtype in dtypes]

    def push(self, priorities: np.ndarray, fields: list[np.ndarray]) -> None:
        """Enqueue tuples, which must already be sorted by priority."""
        starts = np.flatnonzero(mark_run_starts(priorities))
        unique_priorities = priorities[starts]
        counts = np.diff(starts, append=len(priorities))
        slots = np.repeat(self._tails[unique_priorities] - starts, counts) + np.arange(
            len(priorities)
        )
        self._tails[unique_priorities] += counts
        for column, values in zip(self.fields, fields, strict=True):
            column[slots] = values

    def drain(self, priority: int) -> Iterator[list[np.ndarray]]:
        """Dequeue all tuples with the given priority in blocks, including any pushed during iteration."""
        while (head := self._heads[priority]) < self._tails[priority]:
            self._heads[priority] = min(head + self._block, self._tails[priority])
            yield [column[head : self._heads[priority]] for column in self.fields]
