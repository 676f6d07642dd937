"""Benchmark decontamination by winnowed fingerprints.

Texts are cut into words and each word into one hash. Of the ``gram``-word fingerprints in every
window of ``span`` words, the smallest is kept on both sides. Two texts that share a span therefore
share its fingerprint, so looking up only the kept fingerprints finds every shared span. Each match
is then extended to the whole window, whose own hash must agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import kernels as k
from quarry.sources.tables import read_table

#: Digits, letters and every byte of a character beyond ASCII.
WORD_BYTES = k.byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

RESULT = "doc_id long, n_words long, hits array<struct<first:long,last:long>>, items array<string>"


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, lower-cased, and each text's first word."""
    data, offsets = k.text_bytes(column)
    starts, ends, first = k.word_spans(data, offsets, WORD_BYTES)
    return k.SpanHasher(k.LOWER[data])(starts, ends), first


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` consecutive ones, in about log2(width) passes."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[: len(x) - step], x[step:])
        have += step
    return x


def _fingerprints(words: np.ndarray, span: int, gram: int) -> np.ndarray:
    """The kept fingerprint of every window of ``span`` words."""
    gram = min(gram, span)
    return _sliding_min(k.windows(words, gram), span - gram + 1)


class _Index:
    """Windows of one block of benchmark items, by window length."""

    def __init__(self, items: list[tuple[str | None, str]], span: int, gram: int):
        self.gram, self.by_span = gram, {}
        found: dict[int, list] = {}
        names = [name for name, _ in items]
        words, first = _words(pa.array([text for _, text in items], pa.string()))
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            if b > a:
                size = min(span, int(b - a))
                found.setdefault(size, []).append((k.windows(words[a:b], size), _fingerprints(words[a:b], size, gram), i))
        for size, parts in found.items():
            whole = np.concatenate([p[0] for p in parts])
            owner = np.concatenate([np.full(len(p[0]), p[2]) for p in parts])
            order = np.argsort(whole, kind="stable")
            self.by_span[size] = (np.unique(np.concatenate([p[1] for p in parts])), whole[order], owner[order])
        self.names = names

    def search(self, words: np.ndarray, first: np.ndarray) -> dict[int, tuple[list, set]]:
        """For each text with hits: the hit windows as (first word, last word) and the items found."""
        hits: dict[int, tuple[list, set]] = {}
        row = k.row_of(first)
        for size, (kept, whole, owner) in self.by_span.items():
            prints = _fingerprints(words, size, self.gram) if len(words) >= size else words[:0]
            if not len(prints):
                continue
            changed = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
            place = np.searchsorted(kept, prints[changed]).clip(max=len(kept) - 1)
            match = kept[place] == prints[changed]
            runs = np.diff(np.append(changed, len(prints)))
            starts = k.ranges(changed[match], runs[match])
            starts = starts[row[starts] == row[starts + size - 1]]
            if not len(starts):
                continue
            full = k.windows(words[(starts[:, None] + np.arange(size)).ravel()], size)[::size]
            low, high = np.searchsorted(whole, full), np.searchsorted(whole, full, side="right")
            for s, a, b in zip(starts[high > low], low[high > low], high[high > low]):
                spans, items = hits.setdefault(int(row[s]), ([], set()))
                spans.append((int(s - first[row[s]]), int(s - first[row[s]]) + size - 1))
                items.update(owner[a:b].tolist())
        return hits


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping or touching windows as one."""
    out: list[dict] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], b)
        else:
            out.append({"first": a, "last": b})
    return out


def find_overlaps(docs: DataFrame, benchmark: DataFrame, span: int = 13, gram: int = 5, block_items: int = 50_000, block_bytes: int = 64 << 20) -> DataFrame:
    """One row per document: ``n_words``, the hit word ranges ``hits`` and the ``items`` found.

    A window is ``span`` consecutive words of an item, or all words of a shorter one. Items without
    words match nothing; null texts have no words. Benchmark rows with one id are one item. Rows without an
    id have their windows found like any other, but are not named in ``items``. The benchmark is sent to the tasks in blocks of
    bounded size. Usually one block holds it all; a larger benchmark takes one pass over the
    documents for each block, and the hits of a document are put together at the end. Every document
    row has its own result row, also if its id is missing or repeated.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    n, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-n // block_items), -(-size // block_bytes))
    docs, schema = docs.select("doc_id", "text"), RESULT
    if blocks > 1:
        docs, schema = docs.withColumn("digest", F.md5(F.coalesce("text", F.lit("")).cast("binary"))), f"{RESULT}, digest string"
    parts = []
    for block in range(blocks):
        own = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(_Index([tuple(r) for r in own.collect()], span, gram))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in k.small_batches(batches):
                words, first = _words(batch.column("text"))
                hits = index.value.search(words, first)
                none = ([], ())
                found = [hits.get(i, none) for i in range(batch.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").cast(pa.int64()),
                        pa.array(np.diff(first)),
                        pa.array([_merged(s) for s, _ in found], pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                        pa.array([sorted({index.value.names[i] for i in x} - {None}) for _, x in found], pa.list_(pa.string())),
                        *batch.columns[2:],
                    ],
                    ["doc_id", "n_words", "hits", "items", *batch.schema.names[2:]],
                )

        parts.append(docs.mapInArrow(search, schema))
    if blocks == 1:
        return parts[0]
    return _put_together(parts)


def _put_together(parts: list[DataFrame]) -> DataFrame:
    """One row per document row from the results of several blocks.

    Rows with one id and text have equal results: these are put together once and then repeated.
    """
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = rows.groupBy("doc_id", "digest").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_set("hits"))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        (F.count(F.lit(1)) / len(parts)).cast("long").alias("copies"),
    )
    joined = F.expr(
        "aggregate(hits, cast(array() as array<struct<first:bigint,last:bigint>>), (a, x) -> "
        "if(size(a) > 0 and x.first <= a[size(a) - 1].last + 1, "
        "concat(slice(a, 1, size(a) - 1), array(struct(a[size(a) - 1].first as first, greatest(a[size(a) - 1].last, x.last) as last))), "
        "concat(a, array(x))))"
    )
    whole = rows.select("doc_id", "n_words", joined.alias("hits"), "items", "copies")
    return whole.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies", "copy")


def contamination(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """One row per document: words hit, items found and whether at least 5 % of its words are hit."""
    found = find_overlaps(docs, benchmark, **options)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda a, x: a + x["last"] - x["first"] + 1)
    found = found.withColumn("n_hit", n_hit)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
