"""Cut a stream of documents into training windows without changing its order.

Documents follow one another as their table stores them, so neighbours stay neighbours.
Windows end where a document or a sentence does; which ends to take is chosen by dynamic
programming over all of them.  Nothing is shuffled: each task reads its share of the
table once and holds a bounded stretch of it.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from stratum.llm.bpe import arc_labels, read_definition, tokenizer
from stratum.llm.spans import pieces

#: What a window's end costs, in tokens of padding: between documents, between
#: sentences, and inside a sentence.
BETWEEN_DOCUMENTS, BETWEEN_SENTENCES, INSIDE = 0.0, 0.25, 2.0

#: What each window costs, so that a few tokens of padding are preferred to many short windows.
WINDOW = 8.0

#: Shorter windows are only made at the end of a task's share.
SHORTEST = 64

#: In a stretch without any end, a window may end after every so many tokens.
STRIDE = 16

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


@lru_cache(maxsize=1)
def _sentence_marks(definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: ends a sentence if a blank follows, starts with a blank, ends one by itself."""
    labels = arc_labels(definition)
    closing = "\"')]}»”’".encode()
    full = ("。".encode(), "！".encode(), "？".encode())
    ends = [label.rstrip(closing).endswith((b".", b"!", b"?", "…".encode())) for label in labels]
    blank = [label[:1].isspace() for label in labels]
    alone = [label.endswith(full) or b"\n" in label for label in labels]
    return np.array(ends, bool), np.array(blank, bool), np.array(alone, bool)


def choose_cuts(places: np.ndarray, costs: np.ndarray, capacity: int,
                shortest: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest way to every place that a window may end at.

    ``places`` ascend and start with 0; no two neighbours are further apart than
    ``capacity``.  A window is padded to ``capacity`` unless its length is a power of
    two and at least ``shortest``, itself a power of two.  Returns each place's least total cost and the index of the place before it.

    For a padded window the cost is (cost so far + its start) + capacity - its end.
    The sum in brackets does not depend on the end, so its minimum over all starts in
    reach is kept at the head of a queue whose values ascend.
    """
    n = len(places)
    index = np.full(int(places[-1]) + 1, -1, np.int64)
    index[places] = np.arange(n)
    later, earlier = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    size = shortest
    while size <= capacity:
        reach = np.flatnonzero(places >= size)
        start = index[places[reach] - size]
        later.append(reach[start >= 0])
        earlier.append(start[start >= 0])
        size *= 2
    later, earlier = np.concatenate(later), np.concatenate(earlier)
    order = np.argsort(later, kind="stable")
    exact_end, exact_start = later[order].tolist() + [n], earlier[order].tolist()

    total, before = [0.0], [0]
    starts, keys = deque([0]), deque([0.0])  # the queue: places and their sums
    least, origin, expires = 0.0, 0, capacity
    link, next_exact = 0, exact_end[0]
    spots = places.tolist()
    rest = zip(spots[1:], (costs[1:] + WINDOW).tolist(), strict=True)
    for k, (at, extra) in enumerate(rest, 1):
        while at > expires:
            starts.popleft()
            keys.popleft()
            least, origin = keys[0], starts[0]
            expires = spots[origin] + capacity
        best, start = least + capacity - at, origin
        while next_exact == k:
            other = exact_start[link]
            if total[other] < best:
                best, start = total[other], other
            link += 1
            next_exact = exact_end[link]
        best += extra
        total.append(best)
        before.append(start)
        key = best + at
        if key <= least:
            starts.clear()
            keys.clear()
            least, origin, expires = key, k, at + capacity
        else:
            while keys[-1] >= key:
                keys.pop()
                starts.pop()
        keys.append(key)
        starts.append(k)
    return np.array(total), np.array(before)


class _Stream:
    """The part of the token stream that is not yet cut into windows."""

    def __init__(self, definition: str, capacity: int, first_sequence: int):
        self.marks = _sentence_marks(definition)
        self.capacity, self.sequence = capacity, first_sequence
        self.ids = np.zeros(0, "<u4")
        self.names: list[int | None] = []
        self.begins = np.zeros(0, np.int64)  # of each document; negative if part of it is gone
        self.ends = np.zeros(0, np.int64)

    def add(self, names: list[int | None], ids: np.ndarray, offsets: np.ndarray) -> None:
        self.names += names
        self.begins = np.append(self.begins, offsets[:-1] + len(self.ids))
        self.ends = np.append(self.ends, offsets[1:] + len(self.ids))
        self.ids = np.append(self.ids, ids)

    def _places(self, last: bool) -> tuple[np.ndarray, np.ndarray]:
        """Where a window may end, and what that costs."""
        n = len(self.ids)
        costs = np.full(n + 1, np.inf)
        ends, blank, alone = self.marks
        sentence = alone[self.ids]
        sentence[:-1] |= ends[self.ids[:-1]] & blank[self.ids[1:]]
        costs[1:][sentence] = BETWEEN_SENTENCES
        costs[self.ends] = BETWEEN_DOCUMENTS
        costs[0] = 0
        known = np.flatnonzero(costs < np.inf)
        gaps = np.diff(np.append(known, n))
        counts = np.maximum(gaps - 1, 0) // STRIDE
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        inside = np.repeat(known, counts) + (nth + 1) * STRIDE
        if last:  # the last windows may end anywhere, so that little of them is padding
            tail = np.arange(max(n - 2 * self.capacity, 1), n + 1)
            inside = np.append(inside, tail)
        costs[inside] = np.minimum(costs[inside], INSIDE)
        places = np.flatnonzero(costs < np.inf)
        return places, costs[places]

    def cut(self, last: bool) -> pa.RecordBatch:
        """Cut off finished windows: all of them, or all but those near the open end."""
        places, costs = self._places(last)
        total, before = choose_cuts(places, costs, self.capacity,
                                    1 if last else min(SHORTEST, self.capacity))
        near_end = places >= places[-1] - (0 if last else self.capacity)
        at = int(np.flatnonzero(near_end)[np.argmin(total[near_end])])
        cuts = []
        while at:
            cuts.append(places[at])
            at = before[at]
        cuts = np.array(cuts[::-1], np.int64)
        if not last:
            cuts = cuts[cuts <= len(self.ids) - 16 * self.capacity]
        done = int(cuts[-1])
        whole = self.ends[self.ends <= done]
        edges = np.union1d(cuts, whole)
        starts = np.append(0, edges[:-1])
        doc = np.searchsorted(self.ends, starts, "right")
        window = np.searchsorted(cuts, starts, "right")
        window_starts = np.append(0, cuts)[window]
        bytes_ = memoryview(self.ids.tobytes())
        checks = [zlib.crc32(bytes_[4 * a:4 * b]) for a, b in zip(starts.tolist(), edges.tolist(),
                                                                  strict=True)]
        names = pa.array(self.names, pa.int64()).take(pa.array(doc))
        columns = [names, starts - self.begins[doc], edges - starts, checks,
                   (self.ends - self.begins)[doc], self.sequence + window, starts - window_starts]
        self.sequence += len(cuts)
        gone = len(whole)
        self.ids, self.names = self.ids[done:], self.names[gone:]
        self.begins, self.ends = self.begins[gone:] - done, self.ends[gone:] - done
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) if not isinstance(c, pa.Array) else c for c in columns],
            [field.split()[0] for field in PIECES.split(", ")])


def pack_in_order(docs: DataFrame, tokenizer_file: str, capacity: int = 1024,
                  end_id: int = 0, stretch: int = 1_000_000) -> DataFrame:
    """Windows of at most ``capacity`` tokens over all documents, in the table's own order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document is its
    token ids and then ``end_id``, so a null or empty text is one token.  Windows minimise
    padding plus a price for ends inside documents; sentences are only cut where one is
    very long, and in the last windows of a task's share.

    Returns one row per piece, the part of a document that lies in one window: ``doc_id``,
    ``start`` and ``length`` in the document's ids, ``ids_crc32`` of these ids as
    little-endian 32-bit numbers, ``doc_tokens`` of the whole document, ``sequence_id``, which
    ascends within each share, and ``offset`` in that sequence.  An empty table gives no rows.
    A task holds about ``stretch`` tokens at a time, or one longer document.
    """
    definition = read_definition(docs.sparkSession, tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = tokenizer(definition)
        stream = _Stream(definition, capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in pieces(batch, "text"):
                ids, offsets = tool.encode_batch([x or "" for x in part.column("text").to_pylist()])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                stream.add(part.column("doc_id").to_pylist(), ids, offsets + np.arange(len(offsets)))
                if len(stream.ids) > max(stretch, 64 * capacity):
                    yield stream.cut(last=False)
        if len(stream.ids):
            yield stream.cut(last=True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
