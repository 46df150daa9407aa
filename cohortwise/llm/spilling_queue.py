"""A bounded-memory priority queue that spills to disk, for use inside a Spark task."""

import heapq
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count

MAX_SPILL_RUNS = 64
_PAGE_ITEMS = 512


class SpillingQueue:
    """A priority queue that buffers up to ``capacity`` items in a heap, then spills them to disk as a sorted run.

    Runs are read back one page at a time and merged when there are too many. They are anonymous temporary files in
    the executor's spill directory, so nothing outlives the task and a retried task starts with no leftover state.
    """

    def __init__(self, capacity: int):
        self.n_spills = 0
        self._capacity = capacity
        self._heap: list[tuple] = []
        # Min-heap with one entry per run: (smallest unread item, tiebreaker, remaining items).
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self._run_nos = count()

    def push(self, item: tuple) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) < self._capacity:
            return
        sorted_items, self._heap = sorted(self._heap), []
        if len(self._runs) == MAX_SPILL_RUNS:
            sorted_items, self._runs = (
                heapq.merge(
                    sorted_items, *(chain([head], rest) for head, _, rest in self._runs)
                ),
                [],
            )
        self.n_spills += 1
        self._queue_next(_spill_to_disk(sorted_items))

    def pop_all(self, prefix: tuple) -> Iterator[tuple]:
        """Remove and yield the items that start with ``prefix``. The queue must not contain any smaller items."""
        prefix_len = len(prefix)
        while self._heap and self._heap[0][:prefix_len] == prefix:
            yield heapq.heappop(self._heap)
        while self._runs and self._runs[0][0][:prefix_len] == prefix:
            item, _, rest = heapq.heappop(self._runs)
            self._queue_next(rest)
            yield item

    def _queue_next(self, run: Iterator[tuple]) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self._runs, (head, next(self._run_nos), run))


def _spill_to_disk(items: Iterable[tuple]) -> Iterator[tuple]:
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
    with tempfile.TemporaryFile(dir=spill_dir or None) as file:
        for page in batched(items, _PAGE_ITEMS):
            pickle.dump(page, file)
        del items
        end_offset = file.tell()
        file.seek(0)
        while file.tell() < end_offset:
            yield from pickle.load(file)
