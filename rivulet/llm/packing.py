"""Packing documents into sequences of a fixed length by minimum bin slack.

The longest piece left opens a window, and a subset-sum over the lengths of all others finds
those that fill it best. Where even they leave a gap, another piece is cut to close it.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.chunks import small_batches
from rivulet.llm.common import saved
from rivulet.llm.words import SLICE, word_codec

#: Tokens whose pieces are packed together, and rows that leave a task together.
BLOCK, ROWS = 1 << 22, 2000
ID = np.dtype("<u4")
SCHEMA = "key long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """Successive ids of a document, the first of which is its ``start``-th."""
    key: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID.itemsize

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID.itemsize
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])


def fullest(lengths: Iterable[tuple[int, int]], room: int) -> list[tuple[int, int]]:
    """How many of each length to take so that their sum comes closest to ``room`` from below.

    ``lengths`` are pairs of a length and how many there are. Bit s of a number in ``reached``
    is set if the lengths so far can add up to s.
    """
    reached, full, tried = [1], (1 << room + 1) - 1, []
    for length, count in lengths:
        sums, left, step = reached[-1], min(count, room // length), 1
        while left:
            some = min(step, left)
            sums |= sums << some * length & full
            left, step = left - some, step * 2
        reached.append(sums)
        tried.append(length)
        if sums >> room:
            break
    total, taken = reached[-1].bit_length() - 1, []
    for length, before in zip(reversed(tried), reversed(reached[:-1])):
        count = 0
        while not before >> total & 1:
            total, count = total - length, count + 1
        if count:
            taken.append((length, count))
    return taken


class Pool:
    """Pieces that wait for a window, by length."""

    def __init__(self, capacity: int, slack: int):
        self.capacity, self.slack, self.tokens = capacity, slack, 0
        self.by_length: dict[int, list[Piece]] = {}
        self.lengths: list[int] = []

    def add(self, piece: Piece) -> None:
        if piece.length not in self.by_length:
            self.by_length[piece.length] = []
            insort(self.lengths, piece.length)
        self.by_length[piece.length].append(piece)
        self.tokens += piece.length

    def take(self, length: int) -> Piece:
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            del self.by_length[length]
            self.lengths.remove(length)
        self.tokens -= length
        return piece

    def windows(self, least: int) -> Iterator[list[Piece]]:
        """Full windows, until fewer than ``least`` tokens are left."""
        while self.tokens >= max(least, 1):
            first = self.lengths[-1]
            room = self.capacity - first
            below = reversed(self.lengths[:bisect_right(self.lengths, room)])
            chosen = [(first, 1), *fullest(((x, len(self.by_length[x]) - (x == first)) for x in below), room)]
            counts: dict[int, int] = {}
            for length, count in chosen:
                counts[length] = counts.get(length, 0) + count
            gap = self.capacity - sum(length * count for length, count in counts.items())
            times = 1 if gap > self.slack else min(len(self.by_length[x]) // count for x, count in counts.items())
            for _ in range(times):
                window = [self.take(length) for length, count in counts.items() for _ in range(count)]
                if gap > self.slack and self.tokens:
                    # Every piece left is longer than the gap, or it would have been chosen.
                    last, rest = self.take(self.lengths[-1]).cut(gap)
                    window.append(last)
                    self.add(rest)
                yield window


def packed(pieces: Iterable[Piece], capacity: int, slack: int, first: int, all_of_them: bool) -> Iterator[pa.RecordBatch]:
    """The pieces in their places, with sequences numbered from ``first`` on. What doesn't fill
    a window has no sequence, unless ``all_of_them`` are wanted."""
    def places() -> Iterator[tuple]:
        pool = Pool(capacity, slack)
        for piece in pieces:
            pool.add(piece)
            if pool.tokens >= BLOCK:
                yield from placed(pool.windows(capacity))
        yield from placed(pool.windows(1 if all_of_them else capacity))
        for pieces_left in pool.by_length.values():
            yield from ((x.key, x.start, x.length, x.doc_tokens, None, None, x.ids) for x in pieces_left)

    def placed(windows: Iterator[list[Piece]]) -> Iterator[tuple]:
        for window in windows:
            sequence, offset = next(numbers), 0
            for x in window:
                yield x.key, x.start, x.length, x.doc_tokens, sequence, offset, x.ids
                offset += x.length

    numbers, rows = iter(range(first, first + (1 << 32))), places()
    while some := list(islice(rows, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in list(zip(*some))[:-1]] + [
            pa.array([x[-1] for x in some], pa.binary())], ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, model: str, end_id: int, capacity: int = 2048, slack: int | None = None,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents and their places in sequences of ``capacity`` tokens.

    ``model`` is the path of a tokenizer whose words don't cross spaces; ``end_id`` closes each
    document. Returns ``key``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` and ``ids`` (little-endian
    unsigned 32-bit integers). A window with more than ``slack`` empty places, by default 1 in
    128, is closed by cutting a piece. Documents longer than a sequence are always cut.

    Each task packs its own documents. What is left of them, less than one sequence for each
    task, is packed together at the end. Null texts count as empty; rows without a key, or with
    the same key, are documents of their own.
    """
    slack = capacity // 128 if slack is None else slack

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        codec, end = word_codec(model), np.array([end_id], ID).tobytes()
        for batch in small_batches(batches, "text", SLICE):
            ids, places = codec.encode(batch["text"])
            for one, a, b in zip(batch["key"].to_pylist(), places.tolist(), places[1:].tolist()):
                rest = Piece(one, b - a + 1, 0, ids[a:b].astype(ID).tobytes() + end)
                step = capacity * ID.itemsize
                for at in range(0, len(rest.ids), step):
                    yield rest._replace(start=at // ID.itemsize, ids=rest.ids[at:at + step])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(encoded(batches), capacity, slack, TaskContext.get().partitionId() << 32, False)

    def pack_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (Piece(*x) for batch in batches for x in zip(*(batch[c].to_pylist() for c in ("key", "doc_tokens", "start", "ids"))))
        yield from packed(pieces, capacity, slack, 1 << 62 | TaskContext.get().partitionId() << 32, True)

    found = saved(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(pack, SCHEMA), "packed")
    rest = found.where("sequence_id is null")
    tokens = rest.agg(F.sum("length")).first()[0] or 0
    rest = rest.repartition(1 + tokens // BLOCK, "key", "start").sortWithinPartitions("key", "start", "ids")
    return found.where("sequence_id is not null").union(rest.mapInArrow(pack_rest, SCHEMA))
