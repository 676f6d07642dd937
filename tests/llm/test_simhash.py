"""Fingerprints and their links against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from quarry.llm.components import components
from quarry.llm.simhash import fingerprint_groups, linked_fingerprints, text_fingerprint
from tests.llm.texts import frame, invented, table


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reached(prints: list[int], most: int) -> dict[int, int]:
    """The least fingerprint that each one reaches, comparing all pairs."""
    least = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in least:
            for b in least:
                if (a ^ b).bit_count() <= most and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_groups_of_documents(spark):
    rows = invented(seed=11, count=150)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    least = reached(sorted(set(prints.values())), 3)
    first: dict[int, int] = {}
    for doc, p in sorted(prints.items()):
        first.setdefault(least[p], doc)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(frame(spark, rows)).collect()}
    assert found == {doc: (f"{p:016x}", first[least[p]]) for doc, p in prints.items()}


@pytest.mark.parametrize(("width", "block_rows"), [(1, 100_000), (2, 100_000), (2, 40), (4, 7)])
def test_links_of_random_fingerprints(spark, width, block_rows):
    rng = random.Random(width)
    prints = [0, (1 << 64) - 1, 7, 1 << 63]
    while len(prints) < 400:
        p = rng.choice(prints) if rng.random() < 0.8 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            p ^= 1 << bit
        prints.append(p)
    signed = lambda p: int(np.array([p], np.uint64).view(np.int64)[0])
    rows = spark.createDataFrame([(signed(p),) for p in prints], "print long").repartition(3)
    found = {r.node: r.component for r in components(linked_fingerprints(rows, width=width, block_rows=block_rows)).collect()}
    groups: dict[int, set] = {}
    for p, least in reached(sorted(set(prints)), 3).items():
        groups.setdefault(least, set()).add(signed(p))
    assert found == {p: min(group) for group in groups.values() if len(group) > 1 for p in group}


def test_long_texts_are_hashed_in_steps():
    text = invented()[-1][1]
    assert text_fingerprint(text, step=1000) == text_fingerprint(text) == plain_fingerprint(text)


def test_odd_documents(spark):
    assert fingerprint_groups(table(spark)).collect() == []
    rows = [(None, "one two", None, None, None), (3, "one two", None, None, None), (3, "ONE\ttwo", None, None, None), (None, "lost", None, None, None), (4, None, None, None, None), (5, " \n", None, None, None)]
    found = sorted((r.doc_id or 0, r.component_id) for r in fingerprint_groups(frame(spark, rows)).collect() if r.component_id)
    assert found == [(0, 3), (3, 3), (3, 3), (4, 4), (5, 4)]
