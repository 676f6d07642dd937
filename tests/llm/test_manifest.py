"""Dataset manifests against a plain version of the trees."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from quarry.llm.dataset_manifest import build_manifest, document_manifest, expand_proofs, missing_nodes
from tests.llm.texts import COLUMNS, invented


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, lower: bool = False) -> str:
    doc_id, text, lang, source, n_chars = row
    if lower and text is not None:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    values = (None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text))
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def grown(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and the digests before and after each node's way up."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 16])))
            at[i] = place // 16
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources: dict = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r))):
        sources.setdefault(row[3], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grown([leaf(r) for r in sources[s]]) for s in names}
    root, tops = grown([trees[s][0] for s in names])
    out = []
    for name, top in zip(names, tops):
        for row, path in zip(sources[name], trees[name][1]):
            up = leaf(row, zlib.crc32(str(row[0]).encode()) % 5 == 0)
            for before, after in path + top:
                up = digest(before, up, after)
            beside = digest(*(a + b for a, b in path + top))
            out.append((row[0], leaf(row), trees[name][0], root, beside, up, up == root))
    return sorted(out)


def documents(count: int, sources: list) -> list[tuple]:
    rng = random.Random(count)
    rows = invented(seed=count, count=min(count, 60))
    rows += [(i, f"Text {i} A", "en", None, 9) for i in range(len(rows), count)]
    return [(i, text, lang, rng.choice(sources), n) for i, text, lang, _, n in rows]


@pytest.mark.parametrize(
    "rows",
    [
        documents(700, ["web"] * 30 + ["books", "Ü", None, ""]),
        documents(80, [f"s{i}" for i in range(40)] + [None]),
        [(5, None, None, None, None)],
        [(5, "Same", None, "a", 4)] * 20 + [(6, "", "en", "a", 0)],
    ],
    ids=["one large source", "many sources", "one row", "repeated rows"],
)
def test_manifest_of_documents(spark, scratch, rows):
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    assert sorted(tuple(r) for r in document_manifest(spark, scratch).collect()) == expected(rows)


def test_empty_table_has_no_digest(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    assert document_manifest(spark, scratch).collect() == []


def test_small_parts_fetch_what_they_lack(spark):
    rows = spark.createDataFrame([(i, digest(str(i)), "path") for i in range(300)], "id long, digest string, path string").selectExpr("*", "'all' as tree")
    root, proved = build_manifest(rows, "tree", "id", "digest", part=7)
    nodes = [digest(str(i)) for i in range(300)]
    top, paths = grown(nodes)
    assert root == top
    assert {r.row.id: [tuple(x) for x in r.path] for r in proved.collect()} == dict(enumerate(paths))


def test_fewest_nodes_for_some_leaves():
    nodes = [digest(str(i)) for i in range(1000)]
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    places = np.array([3, 4, 17, 999])
    missing = missing_nodes(places, 1000, 16)
    # The two runs below 32 lack 14 and 15 leaves, the last run 7; above, 14 and 14 nodes of two runs; then 2 of 4.
    assert len(missing) == 14 + 15 + 7 + 14 + 14 + 2
    ways = expand_proofs({p: nodes[p] for p in places.tolist()}, {m: levels[m[0]][m[1]] for m in missing}, 1000, 16)
    paths = grown(nodes)[1]
    assert {p: [(x["before"], x["after"]) for x in way] for p, way in ways.items()} == {p: paths[p] for p in places.tolist()}
