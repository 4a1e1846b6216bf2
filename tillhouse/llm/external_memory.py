"""Task-local arrays and a priority queue that spill to disk when they exceed a memory budget.

Spill files are anonymous, are deleted when the task ends, and are never read by another task, so
losing them only requires retrying the task that wrote them.
"""

import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np

_MAX_IN_MEMORY_RUNS = 8

_SortedRun = tuple[np.ndarray, np.ndarray]


class Workspace:
    """Array allocator. Arrays over ``budget`` elements use memory-mapped files in ``folder``.

    Without a folder, all arrays stay in memory and the budget only controls the chunk size.
    """

    def __init__(self, budget: int, folder: str | None) -> None:
        self.budget = budget
        self.folder = folder
        self.spills = 0

    def zeros(self, size: int, dtype: type = np.int64) -> np.ndarray:
        if size <= self.budget or not self.folder:
            return np.zeros(size, dtype)
        with self._spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def concatenate(
        self, arrays: Iterable[np.ndarray], dtype: type = np.int64
    ) -> np.ndarray:
        """Concatenate a stream of arrays, spilling once their total size exceeds the budget."""
        arrays = iter(arrays)
        buffered = [np.empty(0, dtype)]
        size = 0
        for array in arrays:
            buffered.append(array)
            if (size := size + len(array)) > self.budget:
                return self.spill(chain(buffered, arrays), dtype)
        return np.concatenate(buffered, dtype=dtype)

    def spill(self, arrays: Iterable[np.ndarray], dtype: type = np.int64) -> np.ndarray:
        if not self.folder:
            return np.concatenate(list(arrays), dtype=dtype)
        with self._spill_file() as file:
            for array in arrays:
                file.write(np.ascontiguousarray(array, dtype))
            file.flush()
            return np.asarray(np.memmap(file, dtype, "r+"))

    def chunks(self, size: int) -> list[slice]:
        """Return consecutive slices, sized so that several temporary arrays fit in the budget."""
        chunk_size = max(self.budget // 4, 1)
        return [
            slice(start, min(start + chunk_size, size))
            for start in range(0, size, chunk_size)
        ]

    def scan(self, array: np.ndarray) -> Iterator[np.ndarray]:
        return (array[chunk] for chunk in self.chunks(len(array)))

    def _spill_file(self) -> BinaryIO:
        self.spills += 1
        return tempfile.TemporaryFile(dir=self.folder)


class ExternalQueue:
    """A batched priority queue of integer keys and values. Equal keys are dequeued in FIFO order.

    Entries are stored as a list of sorted runs, oldest first. Recent runs are merged in memory;
    once they exceed the budget they are spilled as one run, which is then only read sequentially.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._spilled: list[_SortedRun] = []
        self._held: list[_SortedRun] = []
        self._peeked_runs = np.empty(0, np.int64)

    def __len__(self) -> int:
        return sum(len(keys) for keys, _ in self._spilled + self._held)

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add entries, which must be sorted by key."""
        if not len(keys):
            return
        self._held.append((keys, values))
        sizes = [len(keys) for keys, _ in self._held]
        if sum(sizes) > self._workspace.budget:
            self._spilled.append(
                tuple(
                    self._workspace.spill([array]) for array in _merge_runs(self._held)
                )
            )
            self._held = []
        elif len(sizes) > _MAX_IN_MEMORY_RUNS:
            merge_start = len(sizes) - 2
            while merge_start and sizes[merge_start - 1] <= 2 * sum(
                sizes[merge_start:]
            ):
                merge_start -= 1
            self._held[merge_start:] = [_merge_runs(self._held[merge_start:])]

    def peek(self, max_entries: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and values of the next 1 to ``max_entries`` entries, without dequeuing."""
        runs = self._spilled + self._held
        max_per_run = max_entries
        while (
            total := sum(sizes := _get_merge_prefix_sizes(runs, max_per_run))
        ) > max_entries:
            max_per_run = max(int(0.9 * max_per_run * max_entries / total), 1)
        keys = np.concatenate([run[0][:size] for run, size in zip(runs, sizes)])
        values = np.concatenate([run[1][:size] for run, size in zip(runs, sizes)])
        order = stable_argsort(keys)
        self._peeked_runs = np.arange(len(runs)).repeat(sizes)[order]
        return keys[order], values[order]

    def drop(self, count: int) -> None:
        """Remove the first ``count`` entries returned by the preceding ``peek``."""
        num_runs = len(self._spilled) + len(self._held)
        drop_counts = iter(
            np.bincount(self._peeked_runs[:count], minlength=num_runs).tolist()
        )
        for tier in (self._spilled, self._held):
            tier[:] = [
                (k[n:], v[n:]) for (k, v), n in zip(tier, drop_counts) if n < len(k)
            ]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``, using a much faster plain sort if key and index fit an int64."""
    index_bits = len(keys).bit_length()
    if max(keys.max(initial=0), -keys.min(initial=0)) >> (62 - index_bits):
        return keys.argsort(kind="stable")
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def _get_merge_prefix_sizes(runs: list[_SortedRun], max_per_run: int) -> list[int]:
    """Count the entries a merge consumes from each run until one run reaches ``max_per_run``."""
    limits = [
        (keys[max_per_run - 1], run_idx)
        for run_idx, (keys, _) in enumerate(runs)
        if len(keys) >= max_per_run
    ]
    if not limits:
        return [len(keys) for keys, _ in runs]
    cutoff_key, cutoff_run_idx = min(limits)
    return [
        int(
            keys[:max_per_run].searchsorted(
                cutoff_key, "right" if run_idx <= cutoff_run_idx else "left"
            )
        )
        for run_idx, (keys, _) in enumerate(runs)
    ]


def _merge_runs(runs: list[_SortedRun]) -> _SortedRun:
    keys, values = map(np.concatenate, zip(*runs))
    order = stable_argsort(keys)
    return keys[order], values[order]
