"""Packing token ids of documents into fixed-length training sequences, by reciprocal lengths.

A document's ids are cut into whole sequences and a rest. Class k takes pieces
of which k fit into a sequence, so its sequences are filled with k pieces each,
without a search for room. A rest that would leave much of its share of a
sequence empty is cut once more, at the largest reciprocal of the capacity.
Every task packs its own documents, so nothing is shuffled; the pieces left at
its end fill common sequences, of which only the last is not full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanteflow.llm import tokens
from vacanteflow.session import configure

PIECE_SCHEMA = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def piece_lengths(n: int, capacity: int, slack: int) -> list[int]:
    """Cut ``n`` ids into pieces that leave at most ``slack`` of their share of a sequence empty."""
    pieces = [capacity] * (n // capacity)
    n %= capacity
    while n:
        k = capacity // n
        cut = n if capacity // k - n <= slack else capacity // (k + 1)
        pieces.append(cut)
        n -= cut
    return pieces


class Packer:
    """Places pieces (row, start, length) in sequences; yields (row, start, length, sequence, offset)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for *piece, length in pieces:
            yield *piece, length, self.next, offset
            offset += length
        self.next += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        k = self.capacity // piece[-1]
        self.waiting[k].append(piece)
        if len(self.waiting[k]) == k:
            yield from self._close(self.waiting.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Fill sequences with the waiting pieces, cutting a piece where a sequence ends."""
        sequence, room = [], self.capacity
        for pieces in [self.waiting[k] for k in sorted(self.waiting)]:
            for *where, start, length in pieces:
                while length:
                    part = min(length, room)
                    sequence.append((*where, start, part))
                    start, length, room = start + part, length - part, room - part
                    if not room:
                        yield from self._close(sequence)
                        sequence, room = [], self.capacity
        self.waiting.clear()
        if sequence:
            yield from self._close(sequence)


def pack_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
               end_id: int = 0, path: str | None = None, slack: int | None = None) -> DataFrame:
    """One row per piece: id, start, length, ids, doc_tokens, sequence_id and offset.

    A document is its text's ids and ``end_id``; a NULL or empty text is only
    ``end_id``. ``ids`` holds the piece as little-endian unsigned 32-bit numbers.
    Every id lies in one piece; offsets have no gaps; no sequence holds more than
    ``capacity`` ids. Repeated rows are packed each on their own.
    """
    configure(docs.sparkSession)
    path = path or tokens.vocabulary_path()
    slack = capacity // 64 if slack is None else slack
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)

        def rows(placed: list[tuple]) -> pa.RecordBatch:
            ids, n, cut, cut_at, start, length, sequence, offset = zip(*placed)
            return pa.record_batch([pa.array(ids, id_type), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                                    pa.array([x[a - at:a - at + m].tobytes() for x, at, a, m in zip(cut, cut_at, start, length)],
                                             pa.binary()),
                                    pa.array(n, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                                   ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        id_type = pa.null()
        for part, ids in tokens.encoded(batches, path):
            id_type, placed = part.column(0).type, []
            for key, x in zip(part.column(0).to_pylist(), ids):
                x, start = np.append(x, np.uint32(end_id)).astype("<u4"), 0
                for length in piece_lengths(len(x), capacity, slack):
                    piece = x[start:start + length].copy()  # a waiting piece must not keep its whole document
                    placed += packer.add((key, len(x), piece, start, start, length))
                    start += length
            if placed:
                yield rows(placed)
        if placed := list(packer.finish()):
            yield rows(placed)

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, {PIECE_SCHEMA}").withColumnRenamed("id", id_col)
