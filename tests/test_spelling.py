"""Nearest-word search and edit distances against a brute-force edit distance."""

from __future__ import annotations

import random

from quarry.operators.spelling import edit_distance_pairs, nearest_word

from .conftest import assert_same_rows


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_nearest(words, dictionary):
    out = []
    for w in set(words):
        d, c = min((lev(w, x), x) for x in set(dictionary))
        out.append((w, c, d))
    return out


def _sample():
    rng = random.Random(7)
    alphabet = "abcdeé日"
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(120)]
    dictionary = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    return words + ["hat", "mat", "Bat"], dictionary + ["bat", "cat", "bat"]


def test_nearest_word_matches_brute_force(spark):
    words, dictionary = _sample()
    w = spark.createDataFrame([(x,) for x in words], "word string")
    d = spark.createDataFrame([(x,) for x in dictionary], "word string")
    expected = brute_nearest(words, dictionary)
    assert_same_rows(nearest_word(w, d).collect(), expected)
    # Dictionary split into several passes: same exact result.
    assert_same_rows(nearest_word(w, d, max_words=7).collect(), expected)


def test_ties_go_to_smallest_word(spark):
    w = spark.createDataFrame([("hat",), ("",)], "word string")
    d = spark.createDataFrame([("cat",), ("bat",), ("zz",), ("Bat",)], "word string")
    got = {r.word: (r.correction, r.distance) for r in nearest_word(w, d).collect()}
    assert got == {"hat": ("Bat", 1), "": ("zz", 2)}


def test_empty_dictionary_gives_no_rows(spark):
    w = spark.createDataFrame([("hat",)], "word string")
    d = spark.createDataFrame([], "word string")
    assert nearest_word(w, d).count() == 0


def test_edit_distance_pairs_match_brute_force(spark):
    words, dictionary = _sample()
    w = spark.createDataFrame([(x,) for x in words], "word string")
    d = spark.createDataFrame([(x,) for x in dictionary], "word string")
    expected = [(a, b, lev(a, b)) for a in set(words) for b in set(dictionary)]
    assert_same_rows(edit_distance_pairs(w, d, max_words=9).collect(), expected)
