"""Packing documents into fixed training windows with little padding.

Sum-of-squares packing: an array counts the part-filled windows at every fill
level, and each new piece goes to the level that makes the sum of the squared
counts smallest.  That keeps the levels spread out, so a fitting gap is likely
for whatever comes next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flowlens.llm.batches import map_batches, slices
from flowlens.llm.encoder import TextEncoder

WINDOW = 1024
END = np.array([0], "<u4").tobytes()
SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"
)


class LevelArray:
    """Open windows by fill level; a window is a list of its pieces."""

    def __init__(self, capacity: int = WINDOW) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: list[list[list]] = [[] for _ in range(capacity + 1)]

    def best_level(self, size: int) -> int:
        """The level (0: a new window) where adding ``size`` makes the sum of squared counts smallest."""
        before, after = self.counts[: self.capacity - size + 1], self.counts[size:]
        change = 2 * (after - before) + 2  # (n + 1)^2 - n^2 above, (n - 1)^2 - n^2 below
        change[0] = 2 * after[0] + 1  # an empty window leaves no level
        change[-1] -= 2 * after[-1] + 1  # a full window joins none
        open_levels = before > 0
        open_levels[0] = True
        return int(np.argmin(np.where(open_levels, change, np.iinfo(np.int64).max)))

    def add(self, piece, size: int) -> list | None:
        """Place a piece; the window's pieces if that filled it."""
        if size == self.capacity:
            return [piece]
        level = self.best_level(size)
        window = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + size == self.capacity:
            return window
        self.windows[level + size].append(window)
        self.counts[level + size] += 1
        return None

    def rest(self) -> list:
        """Pieces of the windows still open, fullest window first."""
        return [piece for level in reversed(self.windows) for window in level for piece in window]


def _cut(pieces: list[tuple], capacity: int):
    """Pour pieces (document, start, end) one after another and cut at every full window."""
    window, room = [], capacity
    for document, start, end in pieces:
        while start < end:
            stop = min(end, start + room)
            window.append((document, start, stop))
            room -= stop - start
            start = stop
            if not room:
                yield window
                window, room = [], capacity
    if window:
        yield window


def pack_documents(docs: DataFrame, tokenizer_json: bytes, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Every document ends with id 0, so a null or empty text is a single token.
    Full windows are cut off long documents, the rest is packed by fill level.
    Each input partition packs its own documents; the windows it leaves open
    are poured together at the end, so at most one sequence per partition needs
    padding.  ``sequence_id`` holds the partition above a running number.
    ``tokens`` are little-endian unsigned 32-bit ids.  Rows repeating a
    ``doc_id`` are packed one by one; other columns are ignored.
    """

    def run(batches):
        encoder, levels = TextEncoder(tokenizer_json, drops_space=False), LevelArray(window)
        sequence = TaskContext.get().partitionId() << 32

        def rows(full: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in full:
                offset = 0
                for (doc_id, ids), start, end in pieces:
                    out.append((doc_id, start, end - start, len(ids) // 4, sequence, offset, ids[4 * start : 4 * end]))
                    offset += end - start
                sequence += 1
            types = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 7, types)], names=SCHEMA.replace(" bigint", "").replace(" binary", "").split(", ")
            )

        for part, texts in slices(batches):
            full = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                document, length = (doc_id, ids + END), len(ids) // 4 + 1
                for start in range(0, length, window):
                    end = min(start + window, length)
                    if filled := levels.add((document, start, end), end - start):
                        full.append(filled)
            yield rows(full)
        yield rows(list(_cut(levels.rest(), window)))

    return map_batches(docs.select("doc_id", "text"), run, SCHEMA)
