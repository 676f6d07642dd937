"""Near copies, repeated strings and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from quarry.llm import repeated_text, shingle_join
from quarry.llm.components import components
from quarry.llm.decontamination import contamination, find_overlaps
from quarry.llm.repeated_text import remove_repeats
from quarry.llm.shingle_join import similar_documents
from quarry.llm.storage import saved
from quarry.llm.suffix_array import common_prefixes, repeated_starts, suffix_array
from tests.llm.texts import frame, invented, table


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def shingles(text: str | None, gram: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    size = min(gram, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def groups(rows: list[tuple], gram: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {r[0]: shingles(r[1], gram) for r in rows}
    least = {i: i for i in sets}

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("gram, percent, block_rows", [(3, 90, 4000), (5, 80, 4000), (2, 60, 4)])
def test_similar_documents_match_comparing_all_pairs(spark, gram, percent, block_rows):
    rows = invented(seed=gram, count=120)
    found = similar_documents(frame(spark, rows), gram, percent, block_rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(rows, gram, percent)
    assert len(found) == len(rows)


def test_similar_documents_of_an_empty_table_and_of_repeated_rows(spark):
    assert similar_documents(frame(spark, [])).collect() == []
    text = "a b c d e f g h"
    found = similar_documents(frame(spark, [(1, text, None, None, None)] * 2 + [(None, text, None, None, None)])).collect()
    assert len(found) == 3 and {(r.doc_id, r.component_id) for r in found} == {(1, 1), (None, None)}


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 60, 300):
        for letters in (1, 2, 4):
            data = rng.integers(97, 97 + letters, size).astype(np.uint8)
            raw = data.tobytes()
            assert suffix_array(data, 1000).tolist() == sorted(range(size), key=lambda i: raw[i:])
            usable = rng.random(size) < 0.8
            usable[max(0, size - 2) :] = False
            times = Counter(raw[i : i + 3] for i in np.flatnonzero(usable))
            assert repeated_starts(data, usable, 3).tolist() == [i for i in np.flatnonzero(usable) if times[raw[i : i + 3]] > 1]


def without_repeats(rows: list[tuple], length: int) -> dict[int, tuple]:
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    times = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        rest = bytes(c for c, g in zip(t, gone) if not g)
        out[doc] = len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(rest).hexdigest()
    return out


@pytest.mark.parametrize("length, gram, often", [(400, 200, 20_000), (40, 16, 2)])
def test_repeats_match_counting_every_string(spark, length, gram, often):
    rows = invented(seed=length)
    found = remove_repeats(frame(spark, rows), length, gram, often, block=2000).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == without_repeats(rows, length)


def test_a_passage_in_many_documents_is_not_one_group(spark, monkeypatch):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = letters(700)
    rows = [(i, letters(300) + passage + letters(300), None, None, None) for i in range(60)]
    tables = {}
    monkeypatch.setattr(repeated_text, "saved", lambda rows, name: tables.setdefault(name, saved(rows, name)))
    found = remove_repeats(frame(spark, rows), often=20).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == without_repeats(rows, 400)
    sorted_together = tables["zone-parts"].where("bytes is not null").groupBy("route").count()
    assert sorted_together.where("count > 20").isEmpty()
    # Nor does each of the up to 201 strings of a zone become a row.
    zones = tables["text-zones"].count()
    assert tables["zone-parts"].count() <= zones


def test_repeats_of_an_empty_table_and_of_repeated_rows(spark):
    assert remove_repeats(frame(spark, [])).collect() == []
    row = (1, "".join(map(str, range(300))), None, None, None)
    assert [r.n_removed for r in remove_repeats(frame(spark, [row, row])).collect()] == [len(row[1])] * 2
    assert [r.n_removed for r in remove_repeats(frame(spark, [row])).collect()] == [0]


def contaminated(rows: list[tuple], items: list[tuple], span: int) -> dict[int, tuple]:
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = cut(text)
        size = min(span, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    out = {}
    for doc, text, *_ in rows:
        words, hit, names = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    names |= own
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out[doc] = len(words), len(hit), len(names), digest, len(hit) > 0 and 20 * len(hit) >= len(words)
    return out


@pytest.mark.parametrize("block_items", [50_000, 3])
def test_contamination_matches_looking_up_every_window(spark, block_items):
    rows = invented(seed=9)
    long = next(r[1] for r in rows if r[1] and len(r[1]) > 3000)
    items = [(i, r[1]) for i, r in enumerate(rows[:30])] + [(100, long[500:900]), (101, "..."), (102, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(frame(spark, rows), benchmark, block_items=block_items).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == contaminated(rows, items, 13)


def test_contamination_keeps_rows_with_missing_or_repeated_ids(spark):
    texts = ["a b c", "d e f", "g h", "a b c", None]
    docs = frame(spark, [(i, t, None, None, None) for t in texts for i in (None, 7)])
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(["a b c", "e f", "x", "b c"])], "item_id long, text string")
    one, several = (sorted(map(str, contamination(docs, benchmark, block_items=n).collect())) for n in (50_000, 1))
    assert one == several and len(one) == 10


def test_contamination_of_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in contamination(table(spark, "a b", None), none).collect()] == [0, 0]
    assert find_overlaps(frame(spark, []), none).collect() == []


def test_unrelated_documents_with_a_common_phrase_are_not_compared(spark, monkeypatch):
    rng, searched, real = random.Random(4), [], shingle_join._search
    monkeypatch.setattr(shingle_join, "_search", lambda rows, *rest: searched.append(rows.count()) or real(rows, *rest))
    words = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    rows = [(i, " ".join(words(n) + "all of this is said once".split() + words(n)), None, None, None) for i, n in enumerate([10, 45] * 1000)]
    rows.append((5000, rows[0][1] + " more", None, None, None))
    found = {r.doc_id for r in similar_documents(frame(spark, rows)).collect() if r.component_id != r.doc_id}
    assert found == {5000} and sum(searched) < 300


def test_chains_of_quotes_are_not_one_group(spark, monkeypatch):
    rng, searched, real = random.Random(6), [], shingle_join._search
    monkeypatch.setattr(shingle_join, "_search", lambda rows, *rest: searched.append(rows.count()) or real(rows, *rest))
    words = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    quotes = [words(30) for _ in range(301)]
    rows = [(i, " ".join(quotes[i] + words(90) + quotes[i + 1]), None, None, None) for i in range(300)]
    rows.append((5000, rows[0][1] + " more", None, None, None))
    found = {r.doc_id for r in similar_documents(frame(spark, rows)).collect() if r.component_id != r.doc_id}
    assert found == {5000} and sum(searched) < 30


def _items(found) -> list:
    """The elements of a Scala sequence."""
    return [found.apply(i) for i in range(found.size())]


def test_written_tables_leave_no_shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    names = lambda: {f.getName() for f in _items(files.getAllFiles()) if f.getName().startswith("shuffle_")}
    before = names()
    saved(spark.range(1000).repartition(3), "numbers")
    end = time.time() + 10
    while (left := names() - before) and time.time() < end:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


@pytest.mark.parametrize("options", [{}, {"block_items": 2}], ids=["one block", "several"])
def test_items_with_repeated_or_missing_ids(spark, options):
    prose = lambda word: " ".join(f"{word}{i}" for i in range(20))
    items = spark.createDataFrame([("b", prose("one")), ("b", prose("two")), ("a", prose("two")), (None, prose("three")), (None, prose("four"))], "item_id string, text string")
    docs = table(spark, f"{prose('one')} {prose('two')}", prose("three"), prose("other"))
    found = {r.doc_id: (r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in contamination(docs, items, **options).collect()}
    digest = lambda names: hashlib.sha256(names.encode()).hexdigest()
    assert found == {0: (40, 2, digest("a,b"), True), 1: (20, 0, digest(""), True), 2: (0, 0, digest(""), False)}


def test_common_prefixes_of_neighbours():
    data = np.random.default_rng(5).integers(0, 2, 500).astype(np.uint8)
    order, raw, most = suffix_array(data, 20), data.tobytes(), 20
    shared = lambda a, b: next((i for i in range(most) if max(a, b) + i >= len(raw) or raw[a + i] != raw[b + i]), most)
    assert common_prefixes(data, order, most).tolist() == [shared(a, b) for a, b in zip(order, order[1:])]
