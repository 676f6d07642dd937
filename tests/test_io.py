"""Readers and writers, checked by writing files and reading them back."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from quarry.sources import sinks
from quarry.sources.text import scan_centroids, scan_delimited, scan_lines, scan_vectors, scan_word_list


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _read_parts(folder):
    out = []
    for p in sorted(glob.glob(f"{folder}/part-*")):
        with open(p, encoding="utf-8") as f:
            out += f.read().splitlines()
    return out


def test_lines_glob_and_word_list(spark, scratch):
    _write(f"{scratch}/a/1.txt", "one\ntwo\n")
    _write(f"{scratch}/a/2.txt", "three\n")
    assert scan_lines(spark, f"{scratch}/a/*.txt").count() == 3
    # Made-up list with an apostrophe, a non-ASCII entry, a blank line and a repeat.
    _write(f"{scratch}/stop.txt", "a's\n\nnaïve\nthe\nthe\n The\n")
    assert [r.word for r in scan_word_list(spark, f"{scratch}/stop.txt").collect()] == ["a's", "naïve", "the", "the", " The"]


def test_delimited_pads_short_rows(spark, scratch):
    _write(f"{scratch}/t.txt", 'a|"b|c\nx\n1|2|3|4\n')
    rows = scan_delimited(spark, f"{scratch}/t.txt", "|", "c0 string, c1 string, c2 string").collect()
    assert [tuple(r) for r in rows] == [("a", '"b', "c"), ("x", None, None), ("1", "2", "3")]


def test_vectors_and_centroids(spark, scratch):
    _write(f"{scratch}/p.txt", "id1 1 2 3\nshort 1\nid2  4\t5 6\n")
    got = [(r.id, list(r.features)) for r in scan_vectors(spark, f"{scratch}/p.txt", dim=3).collect()]
    assert got == [("id1", [1.0, 2.0, 3.0]), ("id2", [4.0, 5.0, 6.0])]
    _write(f"{scratch}/bad.txt", "id1 1 x 3\n")
    with pytest.raises(Exception):
        scan_vectors(spark, f"{scratch}/bad.txt", dim=3).collect()
    _write(f"{scratch}/c.txt", "c a 0 0\nc b 1 1\n")
    cents = [(r.cluster, list(r.center)) for r in scan_centroids(spark, f"{scratch}/c.txt", dim=2).collect()]
    assert cents == [(1, [0.0, 0.0]), (2, [1.0, 1.0])]


def test_tsv_bags_and_split(spark, scratch):
    df = spark.createDataFrame([("a", 1, None), ("b", None, 1.5)], "k string, n int, x double")
    sinks.write_tsv(df, f"{scratch}/tsv")
    assert sorted(_read_parts(f"{scratch}/tsv")) == ["a\t1\t", "b\t\t1.5"]
    with pytest.raises(Exception):
        sinks.write_tsv(df, f"{scratch}/tsv")
    bags = spark.createDataFrame([("1", ["x", "y"])], "id string, words array<string>")
    sinks.write_bags(bags, "id", "words", f"{scratch}/bags")
    assert _read_parts(f"{scratch}/bags") == ["1\t{(x),(y)}"]
    sinks.write_split(df, {f"{scratch}/has_n": F.col("n").isNotNull(), f"{scratch}/no_n": F.col("n").isNull()}, columns=["k"])
    assert _read_parts(f"{scratch}/has_n") == ["a"] and _read_parts(f"{scratch}/no_n") == ["b"]


def test_alpha_buckets_are_sorted_per_folder(spark, scratch):
    rows = [(0, "abba", 1.0), (0, "Blur", 2.0), (0, "2Pac", 3.0), (4, "Zed", 0.0)] + [(2, f"m{i:03d}", float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "bucket int, artist string, max_duration double").repartition(7)
    sinks.write_alpha_buckets(df, "bucket", "artist", f"{scratch}/out")
    assert sorted(d for d in os.listdir(f"{scratch}/out") if d.startswith("bucket")) == ["bucket=0", "bucket=2", "bucket=4"]
    assert _read_parts(f"{scratch}/out/bucket=0") == ["2Pac\t3.0", "Blur\t2.0", "abba\t1.0"]
    b2 = [x.split("\t")[0] for x in _read_parts(f"{scratch}/out/bucket=2")]
    assert b2 == sorted(b2) and len(b2) == 200


def test_centroid_history(spark, scratch):
    h = spark.createDataFrame([(0, 1, [0.0]), (1, 1, [0.5])], "iteration int, cluster bigint, center array<double>")
    sinks.write_centroid_history(h, f"{scratch}/h")
    assert sorted(d for d in os.listdir(f"{scratch}/h") if d.startswith("iteration")) == ["iteration=0", "iteration=1"]


def test_positional_policies(spark, scratch):
    from quarry.sources.text import scan_positional

    _write(f"{scratch}/p.txt", "a,1.5,x,,\nb,zz,y\nc\n")
    spec = {"k": (0, "string"), "v": (1, "double"), "last": (-1, "string")}
    assert [tuple(r) for r in scan_positional(spark, f"{scratch}/p.txt", ",", spec, "drop").collect()] == [("a", 1.5, "x")]
    assert len(scan_positional(spark, f"{scratch}/p.txt", ",", spec, "null").collect()) == 3
    with pytest.raises(Exception):
        scan_positional(spark, f"{scratch}/p.txt", ",", spec, "fail").collect()


def test_fixed_width_and_multi_layout(spark, scratch):
    from quarry.sources.text import scan_fixed_width_file, scan_multi_layout

    _write(f"{scratch}/f.txt", "abcdef\nab\n")
    layout = {"x": (0, 2), "y": (2, 6)}
    assert [tuple(r) for r in scan_fixed_width_file(spark, f"{scratch}/f.txt", layout, "drop").collect()] == [("ab", "cdef")]
    assert [tuple(r) for r in scan_fixed_width_file(spark, f"{scratch}/f.txt", layout, "null").collect()] == [("ab", "cdef"), (None, None)]
    _write(f"{scratch}/u.tsv", "cat\t1900\t1\t4\n")
    _write(f"{scratch}/b.tsv", "red\that\t1901\t1\t7\n")
    rows = scan_multi_layout(spark, [
        (f"{scratch}/u.tsv", "\t", {"gram": 0, "year": 1, "volume": 3}),
        (f"{scratch}/b.tsv", "\t", {"gram": [0, 1], "year": 2, "volume": 4}),
    ]).collect()
    assert sorted(tuple(r) for r in rows) == [("cat", "1900", "4"), ("red hat", "1901", "7")]


def test_vectors_skip_rows_that_end_in_an_empty_field(spark, scratch):
    from quarry.sources.text import scan_vectors

    spark.createDataFrame([("a\t1\t2",), ("b\t1\t",), (" c 3  4 \r",)], "value string").coalesce(1).write.text(f"{scratch}/vectors")
    rows = scan_vectors(spark, f"{scratch}/vectors", dim=2).collect()
    assert sorted((r.id, r.features) for r in rows) == [("a", [1.0, 2.0]), ("c", [3.0, 4.0])]


def test_a_final_carriage_return_is_not_a_field_end(spark):
    from quarry.sources.records import four_digit_year, split_fields

    row = spark.createDataFrame([("a,b,,\r", "2005\r")], "line string, year string").select(split_fields("line").alias("f"), four_digit_year("year").alias("y")).first()
    assert row.f == ["a", "b", "", "\r"] and row.y is None


def test_mark_stopwords(spark):
    from quarry.operators.joins import mark_stopwords

    tokens = spark.createDataFrame([("the",), ("cat",), (None,), ("the",)], "word string")
    marked = mark_stopwords(tokens, spark.createDataFrame([("the",), ("the",), ("",)], "word string"))
    assert sorted(map(str, map(tuple, marked.collect()))) == ["('cat', False)", "('the', True)", "('the', True)", "(None, False)"]
