"""Packing of tokenised documents into training sequences by harmonic classes.

Each document is tokenised, closed with an end id and cut so that its pieces
waste little room: whole sequences first, then, while the rest would leave more
than ``slack`` of a sequence unused in its class, a piece of the next reciprocal
size.  A piece longer than capacity/(k+1) and at most capacity/k is in class k,
and each bin of class k takes k pieces.  Every task packs its own rows with one
open bin a class, so nothing is shuffled; the bins still open at the end (at most
about 2 * sqrt(capacity) classes) are joined first-fit by decreasing length.

Null texts count as empty: such a document is its end id alone.  Repeated rows
are packed once each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.word_tokens import word_tokens

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_BIN_BITS = 33  # bins a task can make; the task's number stands above them


def cuts(length: int, capacity: int, slack: float) -> Iterator[int]:
    """Piece lengths of a document of ``length`` ids."""
    while length > capacity:
        yield capacity
        length -= capacity
    while length:
        k = capacity // length
        if capacity - k * length <= slack * capacity:
            yield length
            return
        piece = capacity // (k + 1)
        yield piece
        length -= piece


class HarmonicPacker:
    """Places pieces in bins: ``add`` and ``finish`` return (piece, bin, offset) triples."""

    def __init__(self, capacity: int):
        self.capacity, self.open, self.bins = capacity, {}, 0

    def add(self, piece: tuple, length: int) -> list[tuple]:
        k = self.capacity // length
        waiting = self.open.setdefault(k, [])
        waiting.append((length, piece))
        if len(waiting) < k:
            return []
        del self.open[k]
        return self._close(waiting)

    def finish(self) -> list[tuple]:
        rest = sorted((x for waiting in self.open.values() for x in waiting), key=lambda x: -x[0])
        self.open, room, filled = {}, [], []
        for x in rest:
            at = next((i for i, free in enumerate(room) if free >= x[0]), len(room))
            if at == len(room):
                room.append(self.capacity)
                filled.append([])
            room[at] -= x[0]
            filled[at].append(x)
        return [y for pieces in filled for y in self._close(pieces)]

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        out, offset = [], 0
        for length, piece in pieces:
            out.append((piece, self.bins, offset))
            offset += length
        self.bins += 1
        return out


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096, slack: float = 0.02,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of each document: where it starts in the document, its
    length and checksum, and its sequence and offset there."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_tokens(tokenizer_file), HarmonicPacker(capacity)
        first = TaskContext.get().partitionId() << _BIN_BITS

        def rows(placed: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*((*piece, first + number, offset) for piece, number, offset in placed)))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns or [[]] * len(names)], names)

        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for batch in batches:
            placed = []
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode_all(batch.column(1).to_pylist())):
                ids, start = ids + end, 0
                total = len(ids) // 4
                for length in cuts(total, capacity, slack):
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    placed += packer.add((doc, start, length, crc, total), length)
                    start += length
            yield rows(placed)
        yield rows(packer.finish())

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(run, SCHEMA)
