"""Stems, hand-traced through the suffix-stripping rules, in Python and through Spark."""

from __future__ import annotations

import pytest

from quarry.functions.stemming import measure, stem, stem_column

CASES = {
    "caresses": "caress", "ponies": "poni",
    "agreed": "agre", "hopping": "hop", "filing": "file",
    "happy": "happi", "sky": "sky",
    "relational": "relat",
    "controlling": "control",
    "organisation": "organ",
    "microscope": "scope", "million": "on",
    "micro": "", "micros": "",
    "seeing": "se",
    "adoption": "adop",
    "agreement": "agreem",
    "yoke": "yok",
    "C++": "c", "the.": "the", "--": "",
    "running": "run", "management": "manag",
    "ab": "ab", "é": "é",
}


@pytest.mark.parametrize("word,expected", list(CASES.items()))
def test_stem(word, expected):
    assert stem(word) == expected


def test_empty_and_null_give_null():
    assert stem("") is None and stem(None) is None


def test_measure():
    assert [measure(w) for w in ("tr", "ee", "tree", "y", "by", "trouble", "oats", "trees", "ivy")] == [0, 0, 0, 0, 0, 1, 1, 1, 1]
    assert [measure(w) for w in ("troubles", "private", "oaten", "orrery")] == [2, 2, 2, 2]


def test_stem_column_matches_python(spark):
    words = list(CASES) + ["", None]
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(3)
    got = {r.w: r.s for r in df.select("w", stem_column("w").alias("s")).collect()}
    assert got == {w: stem(w) for w in words}


def test_python_and_sql_stemmers_agree():
    import random

    import duckdb

    from quarry.plans.postings import stem_sql

    rng = random.Random(11)
    words = sorted(CASES) + ["".join(rng.choice("aeiouybcdlnstgmrxwz") for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT unnest(?) AS word", [words])
    got = dict(con.execute("WITH " + stem_sql("t") + " SELECT word, stem FROM stems").fetchall())
    assert {w: got[w] for w in words} == {w: stem(w) for w in words}
