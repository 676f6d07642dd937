"""Fixed-length token matrices for training, packed by best fit.

Every task encodes its own documents and packs them, so no text or id is shuffled. Documents are
taken longest first; each goes to the open row with the least room that still holds it. A segment
tree over the possible amounts of room finds that row in a dozen steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quarry.llm import kernels as k
from quarry.llm import tokenizing as t
from quarry.sources.tables import read_table

RESULT = "sequence_id long, doc_ids array<long>, starts array<long>, cu_seqlens array<int>, input_ids binary, position_ids binary"


class _Room:
    """Open rows by the room they have left, with the smallest sufficient room found by descent."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.filled = bytearray(2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(self.size)]

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        at = room + self.size
        while at and not self.filled[at]:
            self.filled[at] = 1
            at >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``least``, removed, and its room."""
        at = least + self.size
        while not self.filled[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at + (not self.filled[2 * at])
        room = at - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.filled[at] = 0
            while at > 1 and not self.filled[at ^ 1]:
                at >>= 1
                self.filled[at] = 0
        return row, room


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Items of each row: longest first, each into the fullest row that has room for it."""
    room, rows = _Room(capacity), []
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        found = room.take(need)
        if found is None:
            found = len(rows), capacity
            rows.append([])
        row, left = found
        rows[row].append(item)
        if left > need:
            room.put(left - need, row)
    return rows


def _matrix(ids: list[np.ndarray], owners: list[int | None], capacity: int, pad: int, first_id: int) -> Iterator[pa.RecordBatch]:
    """Packs whole documents, cutting those above ``capacity``, and yields the finished rows."""
    doc, start, length = [], [], []
    for i, x in enumerate(ids):
        for a in range(0, len(x), capacity):
            doc.append(i)
            start.append(a)
            length.append(min(capacity, len(x) - a))
    rows = best_fit(np.array(length, np.int64), capacity)
    for at in range(0, len(rows), 512):
        out: list[list] = [[] for _ in range(6)]
        for n, items in enumerate(rows[at : at + 512], at):
            tokens, places = np.full(capacity, pad, ids[0].dtype), np.zeros(capacity, np.uint16 if capacity <= 1 << 16 else np.uint32)
            ends = [0]
            for j in items:
                a, b = ends[-1], ends[-1] + length[j]
                tokens[a:b] = ids[doc[j]][start[j] : start[j] + length[j]]
                places[a:b] = np.arange(length[j])
                ends.append(b)
            for column, value in zip(out, (first_id + n, [owners[doc[j]] for j in items], [start[j] for j in items], ends, tokens.tobytes(), places.tobytes())):
                column.append(value)
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(out, kinds)], [c.split()[0] for c in RESULT.split(", ")])


def pack_matrices(docs: DataFrame, ranks_file: str, capacity: int = 4096, end_id: int = 50256, block_tokens: int = 8_000_000) -> DataFrame:
    """Rows of exactly ``capacity`` token ids holding every document once, each ended by ``end_id``.

    ``input_ids`` is the row as little-endian 16-bit ids (32-bit if ``end_id`` needs them), filled up
    with ``end_id``. Segment ``i`` of a row lies between ``cu_seqlens[i]`` and ``cu_seqlens[i + 1]``; it
    is document ``doc_ids[i]`` from its id ``starts[i]`` on, and ``position_ids`` restart at 0 there.
    Longer documents are cut into pieces that together hold all of their ids. Null and empty texts
    are a segment of ``end_id`` alone. Repeated rows are packed as often as they occur. A task packs
    up to ``block_tokens`` ids together; only the last rows of such a block can have much room left.
    ``sequence_id`` is unique but not gapless.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    dtype = np.dtype("<u2") if end_id < 1 << 16 else np.dtype("<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = t.once(("ranks", ranks_file), lambda: t.rank_encoder(ranks.value))
        next_id = TaskContext.get().partitionId() << 33
        ids, owners, size = [], [], 0
        for batch in k.small_batches(batches):
            for owner, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(np.array([*encoder.encode_ordinary(text or ""), end_id], dtype))
                owners.append(owner)
                size += len(ids[-1])
            if size >= block_tokens:
                for out in _matrix(ids, owners, capacity, end_id, next_id):
                    next_id += out.num_rows
                    yield out
                ids, owners, size = [], [], 0
        if ids:
            yield from _matrix(ids, owners, capacity, end_id, next_id)

    return docs.select("doc_id", "text").mapInArrow(pack, RESULT)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as rows of 4,096 byte-level token ids."""
    return pack_matrices(read_table(spark, tables, "documents"), t.tokenizer_file("byte_bpe_50k.tiktoken"))
