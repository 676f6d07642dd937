"""Near word pairs against all pairs, and account ranks against a plain computation."""

from __future__ import annotations

import random

from quarry.operators.spelling import near_pairs
from quarry.plans.mentions import mention_links, rank_accounts

from .conftest import assert_same_rows


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_pairs_finds_every_pair(spark):
    rng = random.Random(5)
    words = {"a", "é", "ab", "ba", "abc"}
    for size in (1, 3, 6, 13, 14, 15, 16, 17, 18, 19, 40):
        for _ in range(4):
            word = [rng.choice("abé") for _ in range(size)]
            words.add("".join(word))
            for _ in range(4):
                changed = list(word)
                for _ in range(rng.randint(1, 3)):
                    at = rng.randrange(len(changed) + 1)
                    changed[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
                words.add("".join(changed) or "b")
    counts = {w: rng.randint(1, 3) for w in sorted(words)}
    expected = []
    for a, n in counts.items():
        for b, m in counts.items():
            if (-n, a.encode()) < (-m, b.encode()) and _distance(a, b) <= 2:
                expected.append((a, b, _distance(a, b), n, m))
    got = near_pairs(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_accounts_pass_their_rank_on(spark):
    # Made-up messages.
    rows = [("A", "hi @b and @B, @c"), ("b", "x@C!"), ("c", "@c only"), ("D", "@a @b"), ("e", None), (None, "@a"), ("f", "none")]
    links = mention_links(spark.createDataFrame(rows, "handle string, text string"))
    edges = {("a", "b"), ("a", "c"), ("b", "c"), ("d", "a"), ("d", "b")}
    assert {tuple(r) for r in links.collect()} == edges
    ranks = dict.fromkeys("abcd", 0.25)
    out = {v: [t for s, t in edges if s == v] for v in ranks}
    for _ in range(3):
        idle = sum(r for v, r in ranks.items() if not out[v])
        ranks = {v: 0.15 / 4 + 0.85 * (idle / 4 + sum(ranks[s] / len(out[s]) for s, t in edges if t == v)) for v in ranks}
    expected = [(v, r, sum(t == v for _, t in edges)) for v, r in ranks.items()]
    assert_same_rows(rank_accounts(links, rounds=3).collect(), expected)
    assert rank_accounts(links.where("false"), rounds=1).collect() == []
