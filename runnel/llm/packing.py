"""Packing tokenized documents into training sequences of one length.

Documents longer than a sequence are first cut into full ones.  What is left is
packed best-fit decreasing: from the longest piece down, each goes to the open
sequence with the least room that still holds it, found with a segment tree
over the rooms that open sequences have.

Only the sizes of pieces are shuffled, a small row each, and every partition
packs its own pieces.  Null and empty texts are the end token alone; repeated
rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.encoding import encoded_blocks
from runnel.sources.tables import read_table

LENGTH = 2048
END = 1
#: Pieces packed together, at most.
_TOGETHER = 1 << 17


class Rooms:
    """Open sequences by the room they have left, in a segment tree of counts."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += n
            at >>= 1

    def put(self, sequence: int, room: int) -> None:
        if room:
            self.open[room].append(sequence)
            self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest sequence with room for ``size``."""
        at = size + self.leaves
        while not self.count[at]:
            while at & 1:  # the subtree to the right is the next larger room
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, given longest first."""
    rooms, sequences = Rooms(length), 0
    where, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for k, size in enumerate(sizes.tolist()):
        found = rooms.take(size)
        if found is None:
            found, sequences = (sequences, length), sequences + 1
        where[k], offset[k] = found[0], length - found[1]
        rooms.put(found[0], found[1] - size)
    return where, offset


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece of a document: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches):
        for part, ids, begins in encoded_blocks(batches, tokenizer, end):
            total = np.diff(begins)
            n = -(-total // length)
            row = np.repeat(np.arange(len(total)), n)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * length
            size = np.minimum(total[row] - start, length)
            first = begins[:-1][row] + start
            raw = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + size).tolist())]
            columns = [part.column("doc_id").take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, size, crc, total[row]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    def place(batches):
        task, used, held, rows = TaskContext.get().partitionId() << 40, 0, [], 0
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

        def packed():
            table = pa.Table.from_batches(held).sort_by([("length", "descending"), ("ids_crc32", "ascending"), ("start", "ascending")])
            where, offset = best_fit(table.column("length").to_numpy(), length)
            full = table.append_column("sequence_id", pa.array(task + used + where)).append_column("offset", pa.array(offset))
            return full.select(names).combine_chunks().to_batches(), int(where.max()) + 1

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= _TOGETHER:
                out, n = packed()
                yield from out
                held, rows, used = [], 0, used + n
        if rows:
            yield from packed()[0]

    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema)
    return pieces.repartition(F.xxhash64("ids_crc32", "doc_id", "start")).mapInArrow(place, schema + ", sequence_id long, offset long")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(read_table(spark, base, "documents"), tokenizer_file())
