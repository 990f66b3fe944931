"""A priority queue that moves what doesn't fit in memory to disk."""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator
from typing import IO

IN_MEMORY = 500_000


class SpillingQueue:
    """Smallest item first. Beyond ``in_memory`` items, the larger half is written as a sorted run.

    Runs are unnamed temporary files of this task, gone when it ends.
    """

    def __init__(self, in_memory: int = IN_MEMORY):
        self._in_memory = in_memory
        self._heap: list[tuple] = []
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self._started = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._in_memory:
            self._heap.sort()
            half = len(self._heap) // 2
            self._add_run(self._heap[half:])
            del self._heap[half:]

    def _add_run(self, items: list[tuple]) -> None:
        file = tempfile.TemporaryFile()
        for first in range(0, len(items), 1000):
            pickle.dump(items[first : first + 1000], file)
        file.seek(0)
        self._started += 1
        self._advance(self._started, self._read(file))

    @staticmethod
    def _read(file: IO[bytes]) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _advance(self, number: int, run: Iterator[tuple]) -> None:
        for item in run:
            heapq.heappush(self._runs, (item, number, run))
            return

    def first(self) -> tuple | None:
        """The smallest item, or none if the queue is empty."""
        if self._heap and not (self._runs and self._runs[0][0] < self._heap[0]):
            return self._heap[0]
        return self._runs[0][0] if self._runs else None

    def pop(self) -> tuple:
        if self._heap and not (self._runs and self._runs[0][0] < self._heap[0]):
            return heapq.heappop(self._heap)
        item, number, run = heapq.heappop(self._runs)
        self._advance(number, run)
        return item
