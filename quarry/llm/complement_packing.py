"""Packing of whole documents into sequences of fixed capacity by exact complements.

Only lengths matter for packing, and there are at most ``capacity`` different ones. So the plan is
made from the number of pieces of each length, however many documents there are: the longest
pieces are completed by one, two or three others whose lengths sum to exactly the gap, as often as
all of them are available. What finds no exact complement is packed by best fit. Spark then numbers
the pieces of each length, and a piece's number tells its sequence and its place there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import kernels as k
from quarry.llm import tokenizing as t
from quarry.llm.numbering import number_rows
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: The lengths in one sequence, and how many sequences look like that.
Pattern = tuple[list[int], int]


def encode_pieces(docs: DataFrame, model_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The token pieces of each document: its ids and ``end_id``, cut only above ``capacity``."""
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = t.once(("words", model_file), lambda: t.WordEncoder(model.value))
        for batch in k.small_batches(batches):
            ids, offsets = encoder(batch.column("text"))
            out: list[list] = [[] for _ in range(5)]
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                own = np.append(ids[a:b], end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    for column, value in zip(out, (doc, piece, start, len(part), zlib.crc32(part))):
                        column.append(value)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(out, kinds)], [c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES)


class _Supply:
    """How many pieces of each length are left, with an index of the sums of two and three lengths.

    For each sum the index has the longest length that begins such a pair or triple. Pieces only
    become fewer, so an entry that has run out is moved down to the next one that has not.
    """

    def __init__(self, counts: np.ndarray):
        self.counts, self.any = counts.copy(), counts > 0
        self.two, self.three = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
        lengths = np.flatnonzero(counts)
        for i, longest in enumerate(lengths.tolist()):
            # So far the index has the pairs of shorter lengths; this length may begin longer sums.
            pairs = longest + lengths[: i + 1]
            self.two[pairs[pairs < len(counts)]] = longest
            triples = longest + np.flatnonzero(self.two)
            self.three[triples[triples < len(counts)]] = longest

    def take(self, lengths: list[int]) -> int:
        """Uses up ``lengths`` together as often as possible, and says how often."""
        own, each = np.unique(lengths, return_counts=True)
        times = int((self.counts[own] // each).min())
        self.counts[own] -= times * each
        self.any[own] = self.counts[own] > 0
        return times

    def pair(self, gap: int, most: int) -> list[int] | None:
        """The two lengths up to ``most`` with this sum whose longer one is longest."""
        indexed = int(self.two[gap])
        low, high = (gap + 1) // 2, min(indexed, most)
        if high < low:
            return None
        found = np.flatnonzero(self.any[low : high + 1] & self.any[gap - high : gap - low + 1][::-1])
        longer = low + int(found[-1]) if len(found) else 0
        if high == indexed:
            self.two[gap] = longer
        return [longer, gap - longer] if longer else None

    def complement(self, gap: int) -> Iterator[list[int]]:
        """One length, then two, then three whose sum is ``gap``, as far as such pieces are left."""
        if self.any[gap]:
            yield [gap]
        if (two := self.pair(gap, gap)) is not None:
            yield two
        indexed, self.three[gap] = int(self.three[gap]), 0
        for first in np.flatnonzero(self.any[: indexed + 1])[::-1].tolist():
            if 3 * first < gap:
                break
            if self.any[first] and (two := self.pair(gap - first, first)) is not None:
                self.three[gap] = max(self.three[gap], first)
                yield [first, *two]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns that together use each length as often as ``counts`` says."""
    supply, plan = _Supply(counts), []
    for length in range(capacity, 0, -1):
        if length == capacity:
            plan.append(([length], supply.take([length])))
            continue
        while supply.counts[length]:
            for others in supply.complement(capacity - length):
                if times := supply.take([length, *others]):
                    plan.append(([length, *others], times))
                    break
            else:
                break
    return [p for p in plan if p[1]] + _best_fit(supply.counts, capacity)


def _best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best fit, longest first, for many equal pieces and equally filled sequences at a time."""
    open_by_room: dict[int, list[Pattern]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((r for r in open_by_room if r >= length), default=capacity)
            own, times = open_by_room[room].pop() if room in open_by_room else ([], left)
            each = min(room // length, left)
            used = min(times, left // each)
            if times > used and own:
                open_by_room[room].append((own, times - used))
            elif room in open_by_room and not open_by_room[room]:
                del open_by_room[room]
            left -= used * each
            open_by_room.setdefault(room - each * length, []).append((own + [length] * each, used))
    return [p for rows in open_by_room.values() for p in rows]


def _slots(plan: list[Pattern]) -> dict[str, np.ndarray]:
    """For runs of pieces of one length, by length and first number: their sequences and offset."""
    used: dict[int, int] = {}
    rows, base = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            rows.append((length, first, base, offset))
            used[length] = first + times
            offset += length
        base += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 48) + table[:, 1], "first": table[:, 1], "base": table[:, 2], "offset": table[:, 3]}


def pack_pieces(pieces: DataFrame, capacity: int = 4096, bucket_rows: int = 500_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Pieces of a sequence fill it from 0 without gaps. ``pieces`` is read twice: save it if it is
    costly. Repeated rows are packed as often as they occur; no rows give no sequences.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan_sequences(counts, capacity)))
    buckets = int(counts.max()) // bucket_rows + 1
    order = [F.col("doc_id"), F.col("piece")]
    numbered = number_rows(pieces, ["length"], F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)), order, "_number")
    schema = ", ".join([PIECES, "sequence_id long", "offset long"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = slots.value
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_number"))
            at = np.searchsorted(s["key"], (length << 48) + number, side="right") - 1
            columns = [batch.column(c.split()[0]) for c in PIECES.split(", ")]
            added = [pa.array(s["base"][at] + number - s["first"][at]), pa.array(s["offset"][at])]
            yield pa.RecordBatch.from_arrays(columns + added, [c.split()[0] for c in schema.split(", ")])

    return numbered.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, model_file: str, capacity: int = 4096) -> DataFrame:
    """Encodes and packs ``docs``; null texts count as empty and still take their end id's place."""
    return pack_pieces(saved(encode_pieces(docs, model_file, capacity), "token-pieces"), capacity)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, tables, "documents"), t.tokenizer_file("word_bpe_49k.json"))
