"""Removal of long byte strings that occur more than once in a collection.

A suffix array of all texts would show every repeated string, but cannot be built in one place. So
texts are first cut into zones. Among the fixed-length pieces of a string, the one with the least
hash marks its zone: equal strings have equal marks wherever they stand. Zones whose mark occurs
once hold nothing repeated. Of the others, equal zones repeat as a whole, and only zones that share
a mark but differ are sorted together, each group of them in a suffix array of its own. Where very
many do, as around a licence text, zones are halved instead, for as long as the part that all strings
of a half have in common is found in other zones too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import kernels as k
from quarry.llm.storage import saved
from quarry.llm.suffix_array import repeated_starts
from quarry.sources.tables import read_table

#: Bytes of text worked on at once; the arrays for them take about a hundred times as much memory.
BATCH = 1 << 20
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def find_zones(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Row, first and last start, mark and content hash of every zone of ``length``-byte strings.

    All strings of a zone hold the same ``gram``-byte piece: the leftmost of their pieces with the
    least hash. The zone covers its bytes up to the last start plus ``length``.
    """
    starts = k.ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hasher = k.SpanHasher(data)
    places = np.arange(len(data) - gram + 1)
    pieces = hasher(places, places + gram)
    best = (pieces & ~np.uint64((1 << 28) - 1)) | places.astype(np.uint64)
    have, width = 1, length - gram + 1
    while have < width:
        step = min(have, width - have)
        best = np.minimum(best[: len(best) - step], best[step:])
        have += step
    mark = (best[starts] & np.uint64((1 << 28) - 1)).astype(np.int64)
    row = np.searchsorted(offsets, starts, side="right") - 1
    new = np.flatnonzero(np.concatenate([[True], (mark[1:] != mark[:-1]) | (row[1:] != row[:-1])]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return row[new], first - offsets[row[new]], last - offsets[row[new]], pieces[mark[new]], hasher(first, last + length)


def _zones(rows: DataFrame, length: int, gram: int) -> DataFrame:
    names = ["row", "first", "last", "mark", "content"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in k.small_batches(batches, most=BATCH):
            row, first, last, mark, content = find_zones(*k.text_bytes(batch.column("text")), length, gram)
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(row)), pa.array(first), pa.array(last), pa.array(mark.view(np.int64)), pa.array(content.view(np.int64))], names)

    return saved(rows.select("row", "text").mapInArrow(cut, "row long, first long, last long, mark long, content long"), "text-zones")


def _repeats_in_unequal_zones(zones: DataFrame, rows: DataFrame, length: int, gram: int, block: int) -> DataFrame:
    """``(mark, content, from, to)``: runs of repeated starts within zones, counted from their start.

    ``zones`` has one zone of each mark and content. Marks with very many different zones (``often``)
    would be too much for one task. They are halved instead.
    """
    wanted = zones.groupBy("row").agg(F.collect_list(F.struct("first", "last", "mark", "content", "often")).alias("zones"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in k.small_batches(batches, most=BATCH):
            out: list[list] = [[] for _ in range(5)]
            data, offsets = k.text_bytes(batch.column("text"))
            for start, own in zip(offsets[:-1].tolist(), batch.column("zones").to_pylist()):
                for z in own:
                    zone = data[start + z["first"] : start + z["last"] + length]
                    route, place = z["mark"], None
                    if z["often"]:
                        # The marked piece is the first of its kind that all strings of the zone hold.
                        at = np.arange(z["last"] - z["first"], length - gram + 1)
                        same = k.SpanHasher(zone)(at, at + gram).view(np.int64) == z["mark"]
                        route, place = z["content"], int(at[same][0])
                    for column, value in zip(out, (route, z["mark"], z["content"], place, zone.tobytes())):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(out, [pa.int64()] * 4 + [pa.binary()])], ["route", "mark", "content", "place", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, last = [], 0, None
        for batch in batches:
            for route, *part in zip(*(batch.column(c).to_pylist() for c in ("route", "mark", "content", "bytes"))):
                if route != last and size >= block:
                    yield _compared(parts, length)
                    parts, size = [], 0
                last = route
                parts.append(part)
                size += len(part[2])
        if parts:
            yield _compared(parts, length)

    texts = rows.select("row", "text").join(wanted.hint("shuffle_hash"), "row")
    cut = texts.select("text", "zones").mapInArrow(extract, "route long, mark long, content long, place long, bytes binary")
    sort = lambda parts: parts.repartition("route").sortWithinPartitions("route").mapInArrow(compare, "mark long, content long, from long, to long")
    if zones.where("often").isEmpty():
        return sort(cut)
    cut = saved(cut, "zone-parts")
    return sort(cut.where("place is null")).unionByName(_repeats_by_halving(cut.where("place is not null"), length, gram))


def _repeats_by_halving(zones: DataFrame, length: int, gram: int) -> DataFrame:
    """Runs of repeated starts within ``zones (mark, content, place, bytes)``, the mark being at ``place``.

    Equal strings have their mark at the same distance from their start, so zones are halved by this
    distance. A half that equals another one repeats as a whole, and one of its copies stands for all
    from then on. All strings of a half have a middle part in common. If no other zone has it, none of
    them repeats. What remains is halved again, down to single strings.
    """
    last = F.length("bytes") - length
    size = 1 << (length - gram).bit_length()
    parts, runs = zones.select("mark", "content", F.col("place").cast("int").alias("place"), "bytes", F.lit(0).alias("low")), []
    while size > 1:
        size //= 2
        halves = parts.withColumn("low", F.explode(F.array(F.col("low"), F.col("low") + size)))
        halves = halves.withColumn("from", F.greatest(F.col("place") - F.col("low") - size + 1, F.lit(0))).withColumn("to", F.least(F.col("place") - F.col("low"), last))
        text = lambda start, end: F.substring("bytes", start + 1, end - start)
        whole = F.xxhash64("mark", "low", F.col("place") - F.col("from"), text(F.col("from"), F.col("to") + length))
        middle = F.xxhash64("mark", "low", text(F.col("place") - F.col("low"), F.col("place") - F.col("low") - size + 1 + length))
        halves = saved(halves.where(F.col("from") <= F.col("to")).withColumns({"whole": whole, "middle": middle}), f"zone-halves-{size}")
        if halves.isEmpty():
            break
        kinds = halves.groupBy("whole").agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct("mark", "content", "place", "bytes", "low", "middle")).alias("_one"))
        runs.append(halves.select("mark", "content", "from", "to", "whole").join(kinds.where("_n > 1").select("whole"), "whole").drop("whole"))
        ones = kinds.select("_one.*")
        met = halves.groupBy("middle").agg((F.min("whole") != F.max("whole")).alias("_several")).where("_several").select("middle")
        parts = ones.join(met, "middle").drop("middle")
    return reduce(DataFrame.unionByName, runs)


def _compared(parts: list[list], length: int) -> pa.RecordBatch:
    data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(p[2]) for p in parts])])
    usable = np.zeros(len(data), bool)
    usable[k.ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    found = repeated_starts(data, usable, length)
    part = np.searchsorted(offsets, found, side="right") - 1
    new = np.flatnonzero(np.concatenate([[True], (np.diff(found) > 1) | (np.diff(part) > 0)])) if len(found) else found
    ends = np.append(new[1:], len(found)) - 1 if len(found) else found
    owner = part[new]
    column = lambda i: np.array([p[i] for p in parts], np.int64)[owner]
    moved = -offsets[owner]
    return pa.RecordBatch.from_arrays([pa.array(column(0)), pa.array(column(1)), pa.array(found[new] + moved), pa.array(found[ends] + moved)], ["mark", "content", "from", "to"])


def _without(text: np.ndarray, spans: list[dict]) -> tuple[int, int, str]:
    """Bytes removed, runs removed and the digest of what is left."""
    ends = np.zeros(len(text) + 1, np.int32)
    np.add.at(ends, [s["from"] for s in spans], 1)
    np.add.at(ends, [s["to"] for s in spans], -1)
    gone = np.cumsum(ends)[:-1] > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
    return int(gone.sum()), runs, hashlib.sha256(text[~gone]).hexdigest()


def remove_repeats(docs: DataFrame, length: int = 400, gram: int = 200, often: int = 2_000, block: int = 1 << 19) -> DataFrame:
    """One row per document: bytes, bytes removed, runs removed and the SHA-256 of the rest.

    A byte goes if a string of ``length`` bytes over it also starts anywhere else, in this document or
    another. What repeats is judged on the texts as they are, so all copies go. Null texts are empty;
    texts below ``length`` lose nothing. Repeated rows count as copies of each other. Sorting takes about
    100 KB for each zone of a group, so groups of more than ``often`` zones are not sorted.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    zones = _zones(rows, length, gram)
    marks = zones.groupBy(F.col("mark").alias("_mark")).agg(F.count(F.lit(1)).alias("_n"), (F.min("content") != F.max("content")).alias("_unequal")).where("_n > 1").drop("_n")
    shared = saved(zones.join(marks, F.col("mark") == F.col("_mark")).drop("_mark"), "shared-zones")
    kinds = shared.where("_unequal").groupBy("mark", "content").agg(F.count(F.lit(1)).alias("_copies"), F.min(F.struct("row", "first", "last")).alias("_one"))
    kinds = saved(kinds, "zone-kinds")
    many = kinds.groupBy(F.col("mark").alias("_mark")).agg((F.count(F.lit(1)) > often).alias("often"))
    single = kinds.join(many, F.col("mark") == F.col("_mark")).select("_one.*", "mark", "content", "often")
    partly = _repeats_in_unequal_zones(single, rows, length, gram, block)
    partly = partly.join(kinds.where("_copies = 1").select("mark", "content"), ["mark", "content"])
    equal = shared.join(kinds.where("_copies = 1").select("mark", "content"), ["mark", "content"], "left_anti")
    spans = equal.select("row", F.col("first").alias("from"), (F.col("last") + length).alias("to"))
    unequal = shared.select("row", "first", "mark", "content").join(partly, ["mark", "content"])
    spans = spans.unionByName(unequal.select("row", (F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to") + length).alias("to")))
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("from", "to")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in k.small_batches(batches, most=BATCH):
            data, offsets = k.text_bytes(batch.column("text"))
            found = [_without(data[a:b], s or []) for a, b, s in zip(offsets[:-1], offsets[1:], batch.column("spans").to_pylist())]
            removed, runs, digest = zip(*found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digest)], [c.split()[0] for c in RESULT.split(", ")])

    return rows.join(spans.hint("shuffle_hash"), "row", "left").select("doc_id", "text", "spans").mapInArrow(remove, RESULT)


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document without 400-byte strings that occur twice or more."""
    return remove_repeats(read_table(spark, tables, "documents"))
