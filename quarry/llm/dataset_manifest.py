"""A Merkle manifest of a table: one digest that stands for all rows, and a proof for each row.

Rows are the leaves of one tree for each group (a source, for instance), and the roots of these trees
are the leaves of a last one. A row's proof holds the digests beside its way to the root, so anyone
who has the root can check the row alone.

Proofs are made for thousands of neighbouring leaves at a time. Their ways share most nodes, and most
of these follow from the leaves themselves. So each part of a tree first works out which nodes it
cannot derive, fetches just those, and then builds all of its proofs without further lookups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.numbering import number_rows
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns in order: ``-`` for null, else length in bytes, ``:`` and value."""
    fields = (F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns)
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, nulls first; ranges of rows are sorted apart."""
    by = [F.col("tree").asc(), *(F.col(c).asc_nulls_first() for c in order)]
    ranged = saved(rows.repartitionByRange(*by).withColumn("_range", F.spark_partition_id()), "manifest-ranges")
    return saved(number_rows(ranged, ["tree"], F.col("_range"), by[1:], "place").drop("_range"), "manifest-leaves")


def _runs(leaves: DataFrame, arity: int) -> DataFrame:
    """Every level of all trees, as runs of up to ``arity`` nodes that have one parent.

    A tree ends at the level with a single node, its root: the only run 0 that has one node.
    """
    above, levels = leaves.select("tree", F.lit(0).alias("level"), "place", "digest"), []
    while True:
        run = F.floor(F.col("place") / arity).alias("run")
        runs = above.groupBy("tree", "level", run).agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
        runs = saved(runs, "manifest-level")
        levels.append(runs)
        inner = runs.where("run > 0 or size(nodes) > 1")
        if inner.isEmpty():
            break
        above = inner.select("tree", (F.col("level") + 1).alias("level"), F.col("run").alias("place"), F.sha2(F.array_join("nodes.digest", "").cast("binary"), 256).alias("digest"))
    whole = levels[0]
    for level in levels[1:]:
        whole = whole.unionByName(level)
    return whole


def missing_nodes(places: np.ndarray, size: int, arity: int) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the leaves at ``places``, prove all of these."""
    known, out, level = np.unique(places), [], 0
    while size > 1:
        parents = np.unique(known // arity)
        wanted = (parents[:, None] * arity + np.arange(arity)).ravel()
        out += [(level, place) for place in np.setdiff1d(wanted[wanted < size], known).tolist()]
        known, size, level = parents, -(-size // arity), level + 1
    return out


def expand_proofs(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int, arity: int) -> dict[int, list[dict]]:
    """The way of each leaf from the bottom up: the digests ``before`` and ``after`` it on each level."""
    known, sides, level = leaves, [], 0
    while size > 1:
        runs: dict[int, list[tuple[int, str]]] = {}
        for place, digest in [*known.items(), *((p, d) for (at, p), d in fetched.items() if at == level)]:
            runs.setdefault(place // arity, []).append((place, digest))
        beside, known = {}, {}
        for run, nodes in runs.items():
            nodes.sort()
            digests = [d for _, d in nodes]
            known[run] = hashlib.sha256("".join(digests).encode()).hexdigest()
            for i, (place, _) in enumerate(nodes):
                beside[place] = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1 :])}
        sides.append(beside)
        size, level = -(-size // arity), level + 1
    return {place: [beside[place // arity**i] for i, beside in enumerate(sides)] for place in leaves}


def _proved(leaves: DataFrame, runs: DataFrame, heads: DataFrame, arity: int, part: int) -> DataFrame:
    """``tree``, ``row``, ``root`` and ``path`` for leaves ``(tree, place, digest, row)``.

    ``heads`` has one row per tree: its ``size``, its ``root`` and the path ``above`` this root.
    """
    leaves = leaves.withColumn("part", F.floor(F.col("place") / part))
    parts = leaves.groupBy("tree", "part").agg(F.collect_list("place").alias("places")).join(heads, "tree")

    def lacking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (places, size) in enumerate(zip(batch.column("places"), batch.column("size").to_pylist())):
                nodes = missing_nodes(places.values.to_numpy(), size, arity)
                own = pa.array([i] * len(nodes), pa.int64())
                columns = [pa.array([n[0] for n in nodes], pa.int32()), pa.array([n[1] for n in nodes], pa.int64())]
                yield pa.RecordBatch.from_arrays([batch.column("tree").take(own), batch.column("part").take(own), *columns], ["tree", "part", "level", "place"])

    kinds = StructType(leaves.select("row").schema.fields)
    empty = lambda name, kind: F.lit(None).cast(kind).alias(name)
    nothing = [empty("size", "long"), empty("root", "string"), empty("above", PATH)]
    wanted = parts.select("tree", "part", "places", "size").mapInArrow(lacking, "tree string, part long, level int, place long")
    nodes = runs.select("tree", "level", F.inline("nodes"))
    fetched = wanted.join(nodes, ["tree", "level", "place"]).select("tree", "part", "level", "place", "digest", empty("row", kinds["row"].dataType), *nothing)
    own = leaves.select("tree", "part", F.lit(-1).alias("level"), "place", "digest", "row", *nothing)
    top = parts.select("tree", "part", F.lit(-2).alias("level"), empty("place", "long"), empty("digest", "string"), empty("row", kinds["row"].dataType), "size", "root", "above")

    def expand(table: pa.Table) -> pa.Table:
        level = table.column("level").to_numpy()
        columns = lambda at, *names: (table.column(c).take(pa.array(at)).to_pylist() for c in names)
        (size,), (root,), (above,) = columns(np.flatnonzero(level == -2), "size", "root", "above")
        mine = np.flatnonzero(level == -1)
        places, digests = columns(mine, "place", "digest")
        found = {(at, place): digest for at, place, digest in zip(*columns(np.flatnonzero(level >= 0), "level", "place", "digest"))}
        ways = expand_proofs(dict(zip(places, digests)), found, size, arity)
        path = pa.array([ways[p] + above for p in places], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        taken = (table.column(c).take(pa.array(mine)) for c in ("tree", "digest", "row"))
        return pa.table([*taken, pa.array([root] * len(mine), pa.string()), path], names=["tree", "leaf", "row", "root", "path"])

    schema = StructType.fromDDL(f"tree string, leaf string, row int, root string, path {PATH}")
    schema["row"].dataType = kinds["row"].dataType
    return own.unionByName(fetched).unionByName(top).groupBy("tree", "part").applyInArrow(expand, schema)


def build_manifest(rows: DataFrame, group: str, order: str, digest: str, arity: int = 16, part: int = 4096) -> tuple[str | None, DataFrame]:
    """The digest of the whole table, and for each row: ``row``, ``leaf``, ``subroot`` and ``path``.

    Within each value of ``group`` the rows go by ``order``, then by ``digest``, the column with their
    own digests. Every ``arity`` consecutive nodes have one parent, the SHA-256 of their digests in
    hexadecimal. Groups go by their name in byte order, null first. ``row`` holds all columns of the
    row, so no name can clash. A repeated row is a leaf of its own. Without rows the digest is null.
    ``path`` holds the digests beside the row's way up: each node is the SHA-256 of ``before``, the
    node below and ``after``.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    leaves = saved(rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row")), "manifest-digests")
    leaves = _placed(leaves, ["order", "digest"])
    runs = _runs(leaves, arity)
    roots = runs.where("run = 0 and size(nodes) = 1").select(F.col("tree").alias("name"), F.col("nodes")[0]["digest"].alias("digest"))
    sized = roots.join(leaves.groupBy(F.col("tree").alias("name")).agg(F.count(F.lit(1)).alias("size")), "name")
    trunk = _placed(sized.select(F.lit("").alias("tree"), "name", "digest", F.struct("name", "size").alias("row")), ["name"])
    upper = _runs(trunk, arity)
    root = upper.where("run = 0 and size(nodes) = 1").select(F.col("nodes")[0]["digest"]).first()
    root = root and root[0]
    head = trunk.groupBy("tree").agg(F.count(F.lit(1)).alias("size")).select("tree", "size", F.lit(root).cast("string").alias("root"), F.array().cast(PATH).alias("above"))
    heads = _proved(trunk, upper, head, arity, part).select(F.col("row.name").alias("tree"), F.col("row.size").alias("size"), F.col("leaf").alias("root"), F.col("path").alias("above"))
    proved = _proved(leaves, runs, saved(heads, "manifest-heads"), arity, part)
    return root, proved.select("row", "leaf", F.col("root").alias("subroot"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda digest, x: F.sha2(F.concat(x["before"], digest, x["after"]).cast("binary"), 256))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """A manifest of all documents by source, tried out on a copy in which a fifth of them changed case.

    ``verified`` tells whether the copy's row leads to the root. It does for unchanged rows alone.
    """
    docs = read_table(spark, tables, "documents")
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    copy = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, digest(lower)).otherwise(F.col("digest"))
    rows = docs.withColumn("digest", digest(F.col("text"))).select("doc_id", "source", "digest", copy.alias("copy"))
    root, proved = build_manifest(rows, "source", "doc_id", "digest")
    beside = F.array_join(F.transform("path", lambda x: F.concat(x["before"], x["after"])), "")
    checked = proved.select(
        F.col("row.doc_id").alias("doc_id"),
        "leaf",
        "subroot",
        F.lit(root).cast("string").alias("root"),
        F.sha2(beside.cast("binary"), 256).alias("proof_sha256"),
        folded(F.col("row.copy"), F.col("path")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
