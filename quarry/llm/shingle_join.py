"""Groups of documents whose sets of word n-grams nearly agree, found by DivideSkip search.

Two sets of given sizes are similar when they share a certain number of elements. The search for
such partners (T-occurrence) reads inverted lists: the short lists of a set's elements are merged
and counted, and only documents found there often enough are probed, by binary search, in the long
lists. Very common n-grams have the longest lists, which are therefore never read through.

Spark brings together the documents that can be similar. Small sets meet by their rarest n-grams, of
which each has more than similar sets can differ in; so a phrase that many texts share brings nothing
together. Larger sets are cut into more segments than similar sets can have differences, so similar
sets agree in a known number of whole segments; segments that hold only very common n-grams are left out
where enough others remain. Sets that share fewer segments with all others together have no partner;
so chance matches do not chain unrelated documents. Documents with a rare n-gram or a segment in common form a group, and
each group is searched by one task, or in blocks if it is large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import kernels as k
from quarry.llm.components import components
from quarry.llm.skew import spread_join
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

_SALT = np.uint64(0xA0761D6478BD642F)
_LINKS = "a long, b long"


def shingle_sets(column: pa.Array, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of all texts, and each text's first one.

    Words end at ASCII white space and A to Z are lower-cased. A text of fewer than ``gram`` words is
    one n-gram as a whole; a text without words has none.
    """
    data, offsets = k.text_bytes(column)
    starts, ends, first = k.word_spans(data, offsets, k.NOT_SPACE)
    words = k.SpanHasher(k.LOWER[data])(starts, ends)
    n = np.diff(first)
    count = np.where(n >= gram, n - gram + 1, n > 0)
    sets = np.concatenate([[0], np.cumsum(count)])
    long = n >= gram
    found = np.zeros(sets[-1], np.uint64)
    if long.any():
        found[k.ranges(sets[:-1][long], count[long])] = k.windows(words, gram)[k.ranges(first[:-1][long], count[long])]
    for i in np.flatnonzero((n > 0) & ~long):
        found[sets[i]] = k.windows(words[first[i] : first[i + 1]], int(n[i]))[0]
    for a, b in zip(sets[:-1], sets[1:]):
        found[a:b].sort()
    fresh = np.ones(len(found), bool)
    fresh[1:] = found[1:] != found[:-1]
    fresh[sets[:-1][count > 0]] = True
    return found[fresh], np.concatenate([[0], np.cumsum(fresh)])[sets]


class _Segments:
    """How finely sets are cut, by size: more segments than similar sets of that size can differ in.

    A quarter more than needed are cut, as a segment without elements cannot show agreement, and so
    that similar sets must agree in many. Pairs with a set of up to ``short`` elements meet elsewhere.
    """

    def __init__(self, percent: int, short: int):
        self.percent, self.short, top, self.tops, self.counts, self.differ = percent, short, short, [short], [1], [0]
        while top < 1 << 40:
            top = max(top + 1, (top + 1) * 3 // 2)
            self.tops.append(top)
            self.differ.append(top * (100 - percent) // percent)
            self.counts.append(self.differ[-1] + max(7, 64 - top, self.differ[-1] // 4))

    def keys(self, sets: np.ndarray, first: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A key for each segment that has elements, its row, and how many keys a similar set shares at least.

        A set with more segments that hold an uncommon element than similar sets can differ in agrees
        with these in one such segment, and needs no others. ``common`` tells for each element.
        """
        sizes = np.diff(first)
        own = np.searchsorted(self.tops, sizes)
        smaller = np.searchsorted(self.tops, -(-sizes * self.percent // 100))
        keys, rows, least = [], [], []
        # Each element that only one of two sets has changes one segment at most.
        most = sizes * (100 - self.percent) // self.percent
        for band, use in ((own, own > 0), (smaller, (smaller > 0) & (smaller < own))):
            row = np.repeat(np.flatnonzero(use), sizes[use])
            at = k.ranges(first[:-1][use], sizes[use])
            x, rare = sets[at], ~common[at]
            if not len(x):
                continue
            segment = ((x >> np.uint64(32)) * np.array(self.counts, np.uint64)[band[row]]) >> np.uint64(32)
            start = np.flatnonzero(np.concatenate([[True], (segment[1:] != segment[:-1]) | (row[1:] != row[:-1])]))
            rare = np.logical_or.reduceat(rare, start)
            enough = np.bincount(row[start][rare], minlength=len(sizes)) > np.array(self.differ)[band]
            total = np.add.reduceat(k.mix(x ^ _SALT), start)
            kept = rare | ~enough[row[start]]
            start, total = start[kept], total[kept]
            keys.append(k.mix(total + k.mix(segment[start] * np.uint64(64) + band[row[start]].astype(np.uint64))))
            rows.append(row[start])
            least.append(np.maximum(np.bincount(row[start], minlength=len(sizes)) - most, 1)[row[start]])
        if not keys:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(keys), np.concatenate(rows), np.concatenate(least)


def divide_skip(sets: np.ndarray, first: np.ndarray, percent: int, label: np.ndarray) -> np.ndarray:
    """Merges the labels of sets that are similar, directly or through others, and returns them.

    Pairs that already have one label are not compared, so a group of near copies costs about one
    comparison for each member.
    """
    order = np.argsort(np.diff(first), kind="stable")
    sizes = np.diff(first)[order]
    sets = sets[k.ranges(first[:-1][order], sizes)]
    begin = np.concatenate([[0], np.cumsum(sizes)])
    by_list = np.argsort(sets, kind="stable")
    sets = sets[by_list]
    of_list = np.cumsum(np.concatenate([[False], sets[1:] != sets[:-1]]), dtype=np.int32)
    del sets
    posted, length = np.repeat(np.arange(len(order), dtype=np.int32), sizes)[by_list], np.bincount(of_list)
    lists = np.empty_like(of_list)
    lists[by_list] = of_list
    del by_list
    head = np.concatenate([[0], np.cumsum(length)])
    probe = of_list * np.int64(len(order)) + posted
    del of_list
    label = label[order].copy()
    scale = 0.0085 * math.log(max(2, int(length.max(initial=2)))) + 1
    for q, n in enumerate(sizes.tolist()):
        own = lists[begin[q] : begin[q + 1]]
        least = -(-n * percent // 100)
        skipped = min(max(least - 1, 0), int(least / scale))
        own = own[np.argsort(length[own], kind="stable")]
        short, long = own[: n - skipped], own[n - skipped :]
        merged = posted[k.ranges(head[short], length[short])]
        found, seen = np.unique(merged[merged > q], return_counts=True)
        enough = (seen >= least - skipped) & (label[found] != label[q])
        found, seen = found[enough], seen[enough]
        best = np.argsort(-seen, kind="stable")
        found, seen, at, step = found[best], seen[best], 0, 4
        while at < len(found):
            some, shared = found[at : at + step], seen[at : at + step].copy()
            if len(long):
                wanted = (long[:, None] * np.int64(len(order)) + some).ravel()
                place = np.searchsorted(probe, wanted).clip(max=len(probe) - 1)
                shared += (probe[place] == wanted).reshape(len(long), -1).sum(0)
            for other in some[shared * 100 >= percent * (n + sizes[some] - shared)]:
                if label[other] != label[q]:
                    low, high = sorted((label[other], label[q]))
                    label[label == high] = low
            rest = label[found[at + step :]] != label[q]
            found, seen, at, step = found[at + step :][rest], seen[at + step :][rest], 0, min(256, step * 4)
    out = np.empty_like(label)
    out[order] = label
    return out


def _common_shingles(docs: DataFrame, gram: int, bits: int = 18) -> np.ndarray:
    """For each value of a shingle's first ``bits``, whether more shingles than by chance have it.

    That is so where a phrase stands in very many documents. The table has the same size for any collection.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in k.small_batches(batches):
            total += np.bincount((shingle_sets(batch.column("text"), gram)[0] >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << bits, np.int64)
    total[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return total > total.mean() + 4 * math.sqrt(total.mean()) + 20


def _search(rows: DataFrame, gram: int, percent: int) -> DataFrame:
    """Links within each ``(group, block)`` of rows ``(group, block, node, label, text)``."""

    def linked(nodes: list, labels: list, sets: list) -> pa.RecordBatch:
        node, label = np.array(nodes, np.int64), np.array(labels, np.int64)
        first, together = np.concatenate([[0], np.cumsum([len(x) for x in sets])]), [np.concatenate(sets)]
        # Only the search holds the sets from here on, so it can let go of them.
        sets.clear()
        joined = divide_skip(together.pop(), first, percent, label)
        a, b = np.concatenate([node, label]), np.concatenate([joined, joined])
        pairs = np.unique(np.stack([a[a != b], b[a != b]]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, labels, sets, last, size = [], [], [], None, 0
        for batch in k.small_batches(batches, most=1 << 20):
            found, first = shingle_sets(batch.column("text"), gram)
            columns = (batch.column(c).to_pylist() for c in ("group", "block", "node", "label"))
            for i, (group, block, node, label) in enumerate(zip(*columns)):
                if (group, block) != last and (len(nodes) >= 1000 or size >= 1 << 19):
                    yield linked(nodes, labels, sets)
                    nodes, labels, sets, size = [], [], [], 0
                last, size = (group, block), size + int(first[i + 1] - first[i])
                nodes.append(node)
                labels.append(label)
                sets.append(found[first[i] : first[i + 1]].copy())
        if nodes:
            yield linked(nodes, labels, sets)

    placed = rows.repartition("group", "block").sortWithinPartitions("group", "block")
    return placed.select("group", "block", "node", "label", "text").mapInArrow(search, _LINKS)


def _groups_by_rare_shingles(elements: DataFrame, percent: int) -> DataFrame:
    """``(node, group, n)`` for small sets, given by their ``elements (key, node, n, digest)``.

    Sets of ``n`` elements share at least ``percent`` of them with any similar set. So of all but these,
    plus one, at least one is shared, whichever are taken. These are the rarest ones. Elements of one
    set alone are the rarest of all and need no group. Equal sets take part once, and elements that
    are found in the same sets make one group.
    """
    elements = saved(elements.groupBy("key", "digest").agg(F.min("node").alias("node"), F.min("n").alias("n")), "short-shingles")
    common = elements.groupBy("key").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    shared = spread_join(elements, common, "key").groupBy("node", "digest", "n").agg(F.sort_array(F.collect_set(F.struct("often", "key"))).alias("shared"))
    taken = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("shared"))
    rare = F.slice("shared", F.lit(1), F.greatest(taken, F.lit(0)).cast("int"))
    rare = saved(shared.select("node", "n", F.explode(rare["key"]).alias("key")), "rare-shingles")
    met = rare.groupBy("key").agg(F.count(F.lit(1)).alias("_sets"), F.bit_xor(F.xxhash64("node")).alias("group")).where("_sets > 1")
    return spread_join(rare, met.drop("_sets"), "key").select("node", "group", "n").distinct()


def _segment_links(keys: DataFrame, parts: int = 4) -> DataFrame:
    """``(a, b)``: links between sets that may be similar, from ``keys (key, digest, least)``.

    A set takes part if it shares at least ``least`` of its keys with others; similar sets do. Nearly
    all keys belong to one set only, but all must be shuffled to tell. They are taken in ``parts``, so
    that the disk holds the shuffle of one part at a time.
    """

    def met(rows: DataFrame) -> DataFrame:
        heads = rows.groupBy(F.col("key").alias("_key")).agg(F.min("digest").alias("head"), F.max("digest").alias("_last")).where("head < _last").drop("_last")
        return rows.join(heads, F.col("key") == F.col("_key")).drop("_key")

    found = [saved(met(keys.where(F.pmod("key", F.lit(parts)) == part)).drop("head").distinct(), "shared-segments") for part in range(parts)]
    shared = reduce(DataFrame.unionByName, found)
    enough = shared.groupBy("digest", "least").agg(F.count(F.lit(1)).alias("_n")).where("_n >= least").select("digest", "least")
    links = met(shared.join(enough, ["digest", "least"]).select("key", "digest"))
    return links.where("digest > head").select(F.col("digest").alias("a"), F.col("head").alias("b")).distinct()


def _links(texts: DataFrame, groups: DataFrame, gram: int, percent: int, block_rows: int, block_size: int = 6_000_000) -> DataFrame:
    """Each node linked with the smallest one of its component, for ``groups`` of ``(node, group, n)``.

    A group above ``block_rows`` sets or ``block_size`` elements is first divided by set size ``n``. A part that is still larger is dealt
    out to blocks, and some of its members to all of them, so that most of it becomes one component.
    The members outside that component are then compared with every block, which leaves no pair of
    different components unchecked.
    """

    def with_blocks(rows: DataFrame) -> DataFrame:
        blocks = F.ceil(F.greatest(F.count(F.lit(1)) / block_rows, F.sum("n") / block_size))
        sizes = rows.groupBy(F.col("group").alias("_group")).agg(blocks.alias("blocks"))
        return rows.join(sizes, F.col("group") == F.col("_group")).drop("_group")

    # Similar sets differ by less than one step in size, so they meet in the step of the smaller one.
    step = F.floor(F.log(F.col("n").cast("double")) / math.log(101 / percent)).cast("int")
    steps = F.when(F.col("blocks") > 1, F.array(step, step - 1)).otherwise(F.array(F.lit(None).cast("int")))
    groups = with_blocks(groups).select("node", "group", "n", F.explode(steps).alias("step"))
    groups = with_blocks(groups.select("node", "n", F.when(F.col("step").isNull(), F.col("group")).otherwise(F.xxhash64("group", "step")).alias("group"))).drop("n")
    near = saved(texts.join(groups.hint("shuffle_hash"), "node"), "similar-texts")
    own = F.array(F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    every = F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))
    shared = F.pmod(F.xxhash64(F.lit(1), "node"), F.lit(max(1, block_rows // 32)) * F.col("blocks")) == 0
    dealt = F.explode(F.when((F.col("blocks") > 1) & shared, every).otherwise(own)).alias("block")
    links = _search(near.select("group", "node", F.col("node").alias("label"), "text", dealt), gram, percent)
    links = saved(links, "similar-links")
    labels = components(links)
    large = near.where("blocks > 1")
    if large.isEmpty():
        return labels.select(F.col("node").alias("a"), F.col("component").alias("b")).where("a > b")
    labelled = saved(large.select("group", "node").join(labels, "node", "left").select("group", "node", F.coalesce("component", "node").alias("label")), "similar-labels")
    most = labelled.groupBy("group", "label").count().groupBy(F.col("group").alias("_group")).agg(F.max_by("label", F.struct("count", "label")).alias("_most"))
    marked = labelled.join(most, F.col("group") == F.col("_group")).select("group", "node", "label", (F.col("label") != F.col("_most")).alias("outside"))
    again = F.explode(F.when(F.col("outside"), every).otherwise(own)).alias("block")
    more = _search(large.join(marked, ["group", "node"]).select("group", "node", "label", "text", again), gram, percent)
    return components(links.unionByName(more)).select(F.col("node").alias("a"), F.col("component").alias("b")).where("a > b")


def similar_documents(docs: DataFrame, gram: int = 5, percent: int = 80, block_rows: int = 4000, short: int = 60) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Two documents are linked when their sets of ``gram``-word shingles share at least ``percent`` of
    all their elements; links are followed through any number of documents. Documents without words
    are linked with nothing. Documents with equal sets are searched once. Rows repeated under one id
    count as one document with the texts of all of them; each row gets a result. Rows without an id
    get no component. Sets of up to ``short`` shingles are brought together by single ones.
    """
    segments = _Segments(percent, short)
    common = _common_shingles(docs, gram)
    bits, common = len(common).bit_length() - 1, docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in k.small_batches(batches):
            sets, first = shingle_sets(batch.column("text"), gram)
            node = batch.column("doc_id").cast(pa.int64())
            keys, rows, least = segments.keys(sets, first, common.value[(sets >> np.uint64(64 - bits)).astype(np.int64)])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(k.mix(sets), dtype=np.uint64)])
            digest = (sums[first[1:]] - sums[first[:-1]]).view(np.int64)
            yield pa.RecordBatch.from_arrays([node, pa.array(np.diff(first)), pa.array(digest), *(pa.nulls(len(node), pa.int64()) for _ in range(2))], names)
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(rows), pa.int64()) for _ in range(2)), pa.array(digest[rows]), pa.array(keys.view(np.int64)), pa.array(least)], names)
            # A set similar to one of ``short`` elements can be larger by this much.
            size = np.diff(first)
            few = np.flatnonzero((size > 0) & (size * percent <= short * 100))
            row, own = pa.array(np.repeat(few, size[few])), sets[k.ranges(first[:-1][few], size[few])]
            yield pa.RecordBatch.from_arrays([node.take(row), pa.array(size).take(row), pa.array(digest).take(row), pa.array(own.view(np.int64)), pa.nulls(len(row), pa.int64())], names)

    names = ["node", "n", "digest", "key", "least"]
    signed = saved(docs.select("doc_id", "text").mapInArrow(sign, "node long, n long, digest long, key long, least long"), "shingle-segments")
    sets, keys = signed.where("key is null").select("node", "n", "digest"), signed.where("least is not null").select("key", "digest", "least")
    few = _groups_by_rare_shingles(signed.where("key is not null and least is null").drop("least"), percent)
    equal = sets.where("n > 0").groupBy(F.col("n").alias("_n"), F.col("digest").alias("_digest")).agg(F.min("node").alias("_first"))
    chained = components(_segment_links(keys)).select(F.col("node").alias("_digest"), F.col("component").alias("group"))
    groups = chained.join(equal, "_digest").select(F.col("_first").alias("node"), "group", F.col("_n").alias("n")).unionByName(few)
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    links = saved(_links(texts, groups, gram, percent, block_rows), "similar-documents")
    smallest = links.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_b"))
    rows = sets.join(equal, (F.col("n") == F.col("_n")) & (F.col("digest") == F.col("_digest")), "left").join(smallest, F.col("_first") == F.col("_a"), "left")
    return rows.select(F.col("node").alias("doc_id"), F.col("n").alias("n_shingles"), F.when(F.col("node").isNotNull(), F.coalesce("_b", "_first", "node")).alias("component_id"))


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return similar_documents(read_table(spark, tables, "documents"), gram=3, percent=90)
