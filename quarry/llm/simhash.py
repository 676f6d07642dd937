"""Near copies by 64-bit fingerprints that differ in at most three bits.

Each bit of a fingerprint is the majority among the hashes of a text's word n-grams, so similar texts
have fingerprints that differ in few bits. Fingerprints are placed in a grid by how many bits are
set in each of their small segments. The sum of the differences of these counts (Manhattan distance)
never exceeds the number of different bits. So fingerprints at most three bits apart are at most one
step apart in the grid of their first or of their second half, and only such cells are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import kernels as k
from quarry.llm.components import components
from quarry.llm.skew import spread_join
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

#: The greatest number of different bits for which a half differs in one bit at most.
MOST_BITS = 3
_MASKS = ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F))


def text_fingerprint(text: str | None, gram: int = 3, seed: int = 42, step: int = 1 << 18) -> int:
    """Bits that are set in over half of the XXH64 hashes of a text's word n-grams, repeats included.

    A to Z are lower-cased and words end at ASCII white space. A text with fewer words is one n-gram
    as a whole. Null texts and texts without words have fingerprint 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(gram, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()))
    bits, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(spans), step):
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans[at : at + step]], ">u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(bits * 2 > len(spans)).tobytes(), "big")


def segment_counts(x: np.ndarray, width: int) -> np.ndarray:
    """How many bits are set in each ``width``-bit segment, written in the segment's own bits."""
    for shift, mask in _MASKS[: width.bit_length() - 1]:
        x = (x & np.uint64(mask)) + ((x >> np.uint64(shift)) & np.uint64(mask))
    return x


def grid_cells(prints: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell, index and whether it is the own cell, for each half of the fingerprints.

    Besides its own cell a fingerprint looks into those one step up. Of two neighbours one is always
    below the other, so this finds both directions.
    """
    low = np.uint64(0xFFFFFFFF)
    cells, index, own = [], [], []
    for half, part in enumerate((prints >> np.uint64(32), prints & low)):
        counts = segment_counts(part, width)
        # Counts of 32-bit halves leave the upper bits free for the number of the half.
        base = counts + (np.uint64(half) << np.uint64(32))
        cells.append(base)
        index.append(np.arange(len(prints)))
        own.append(np.ones(len(prints), bool))
        for at in range(0, 32, width):
            room = np.flatnonzero(((counts >> np.uint64(at)) & np.uint64((1 << width) - 1)) < width)
            cells.append(base[room] + (np.uint64(1) << np.uint64(at)))
            index.append(room)
            own.append(np.zeros(len(room), bool))
    return np.concatenate(cells), np.concatenate(index), np.concatenate(own)


def joined_nodes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links, but the least of each component, with that least one."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def close_pairs(cell: np.ndarray, prints: np.ndarray, stored: np.ndarray, searched: np.ndarray, most: int, room: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``searched`` and ``stored`` rows of one cell that differ in 1 to ``most`` bits.

    Rows are sorted by cell. About ``room`` pairs are compared at a time, and of their links only as
    many are returned as keep the same fingerprints connected.
    """
    stored, searched = np.flatnonzero(stored), np.flatnonzero(searched)
    first = np.searchsorted(cell[stored], cell[searched])
    length = np.searchsorted(cell[stored], cell[searched], side="right") - first
    total, at, found = np.cumsum(length), 0, []
    while at < len(searched):
        last = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + room, side="right")))
        left = np.repeat(prints[searched[at:last]], length[at:last])
        right = prints[stored[k.ranges(first[at:last], length[at:last])]]
        bits = np.bitwise_count(left ^ right)
        close = (bits <= most) & (bits > 0)
        found.append(joined_nodes(left[close], right[close]))
        at = last
    return tuple(np.concatenate([f[i] for f in found]) if found else prints[:0] for i in (0, 1))


def _cell_rows(prints: DataFrame, width: int) -> DataFrame:
    names = ["cell", "print", "own"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("print").to_numpy()
            cells, index, stored = grid_cells(own.view(np.uint64), width)
            yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(own[index]), pa.array(stored)], names)

    return saved(prints.mapInArrow(place, "cell long, print long, own boolean"), "fingerprint-cells")


def _in_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Cells as ``block`` rows that one task can hold; each row says whether it is stored or searched.

    A cell above ``block_rows`` is cut into blocks, and every block of stored rows meets every block of
    searched ones, each pair in a place of its own.
    """
    sizes = rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks")).where("blocks > 1")
    plain = lambda part: part.select("cell", F.lit(0).alias("block"), "print", F.col("own").alias("stored"), F.lit(True).alias("searched"))
    if sizes.isEmpty():
        return plain(rows)
    large = rows.join(sizes, "cell").withColumn("mine", F.pmod(F.xxhash64("print"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    both = large.select("*", every)
    stored = both.where("own").select("cell", (F.col("mine") * F.col("blocks") + F.col("other")).alias("block"), "print", F.lit(True).alias("stored"), F.lit(False).alias("searched"))
    searched = both.select("cell", (F.col("other") * F.col("blocks") + F.col("mine")).alias("block"), "print", F.lit(False).alias("stored"), F.lit(True).alias("searched"))
    return plain(rows.join(sizes, "cell", "left_anti")).unionByName(stored).unionByName(searched)


def linked_fingerprints(prints: DataFrame, most: int = MOST_BITS, width: int = 2, block_rows: int = 100_000) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``print`` at most ``most`` bits apart.

    ``width`` is the number of bits in a segment: 1, 2 or 4. Narrow ones make more and smaller cells.
    """
    if most > MOST_BITS:
        raise ValueError(f"at most {MOST_BITS} bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _and_end(batches):
            if batch is not None:
                new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "block", "print", "stored", "searched")]
                rest = new if rest is None else [np.concatenate(x) for x in zip(rest, new)]
            if rest is None or not len(rest[0]):
                continue
            edge = np.flatnonzero((rest[0][1:] != rest[0][:-1]) | (rest[1][1:] != rest[1][:-1])) + 1
            done = len(rest[0]) if batch is None else int(edge[-1]) if len(edge) else 0
            if done:
                place = np.searchsorted(edge, np.arange(done), side="right")
                a, b = close_pairs(place, rest[2][:done].view(np.uint64), rest[3][:done], rest[4][:done], most)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                rest = [x[done:] for x in rest]

    rows = _in_blocks(_cell_rows(prints.select("print").distinct(), width), block_rows)
    return rows.repartition("cell", "block").sortWithinPartitions("cell", "block").mapInArrow(compare, "a long, b long")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """All batches, then None."""
    yield from batches
    yield None


def fingerprint_groups(docs: DataFrame, gram: int = 3, most: int = MOST_BITS, width: int = 2, block_rows: int = 100_000) -> DataFrame:
    """One row per document: its ``fingerprint`` and ``component_id``, the smallest id it is linked with.

    Documents are linked when their fingerprints differ in at most ``most`` bits; links are followed
    through any number of documents. Texts without words have fingerprint 0 and are linked like any
    other. Repeated rows each get a row. Rows without an id belong to the component of their text,
    which is null if all of its rows lack one.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in k.small_batches(batches):
            found = np.fromiter((text_fingerprint(x.as_py(), gram) for x in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found.view(np.int64))], ["doc_id", "print"])

    prints = saved(docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, print long"), "fingerprints")
    reached = components(linked_fingerprints(prints, most, width, block_rows)).withColumnRenamed("node", "print")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    labelled = saved(first.join(reached, "print", "left").select("print", "first", F.coalesce("component", "print").alias("component")), "fingerprint-components")
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    smallest = saved(spread_join(labelled, least, "component").select("print", "component_id"), "fingerprint-groups")
    hexadecimal = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return spread_join(prints, smallest, "print").select("doc_id", hexadecimal, "component_id")


def fingerprint_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word n-grams nearly agree."""
    return fingerprint_groups(read_table(spark, tables, "documents"))
