"""Approximate jobs checked against exact answers, and parsers against plain Python parsing."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from quarry.plans import ngrams, songs, tweets, weather, words
from quarry.sources.records import parse_flagged, parse_weather
from quarry.sources.tables import read_table

from .conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _lines(spark, folder, table, col="line"):
    return [r[0] for r in read_table(spark, f"{data_root()}/{folder}", table).select(col).collect()]


def _weather(line):
    t = line[:-1] if line.endswith("\r") else line
    if len(t) < 93 or not re.fullmatch(r"[0-9]{4}", t[15:19]) or not re.fullmatch(r"[0-9]{4}", t[88:92]):
        return None
    valid = t[88:92] != "9999" and t[92] in "01459"
    return t, t[15:19], (int(t[87:92]) if valid else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_weather_matches_python(spark, folder):
    expected = []
    for line in _lines(spark, folder, "weather_lines"):
        p = _weather(line)
        if p is None or not re.fullmatch(r"[0-9]{23}", p[0][4:27]):
            continue
        t = p[0]
        try:
            ts = dt.datetime.strptime(t[15:27], "%Y%m%d%H%M")
        except ValueError:
            ts = None
        expected.append((f"{t[4:10]}-{t[10:15]}", ts, int(t[15:19]), p[2], t[92], p[2] is not None))
    rows, bad = parse_weather(read_table(spark, f"{data_root()}/{folder}", "weather_lines"))
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(expected, key=str)
    assert bad.count() + len(expected) == len(_lines(spark, folder, "weather_lines"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_median_rank_bounds(spark, folder):
    per_year = defaultdict(list)
    for line in _lines(spark, folder, "weather_lines"):
        p = _weather(line)
        if p and p[2] is not None:
            per_year[p[1]].append(p[2])
    got = {r.year: r.median_temp for r in weather.approx_median_temperature_by_year(spark, f"{data_root()}/{folder}").collect()}
    assert set(got) == set(per_year)
    for year, vals in per_year.items():
        vals.sort()
        n = len(vals)
        lo = sum(v < got[year] for v in vals)
        hi = sum(v <= got[year] for v in vals)
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_grams(spark, folder):
    d = f"{data_root()}/{folder}"
    exact = defaultdict(set)
    for r in ngrams._unified(spark, d).where("year is not null").collect():
        exact[r.year].add(r.gram.lower())
    got = {r.year: r.distinct_grams for r in ngrams.approx_distinct_grams_by_year(spark, d).collect()}
    assert set(got) == set(exact)
    within = sum(abs(got[y] - len(s)) <= 0.05 * len(s) for y, s in exact.items())
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_heavy_words_thresholds(spark, folder):
    counts = Counter(w for v in _lines(spark, folder, "text_lines", "value") for w in re.findall(r"[^ \t\n\r\f]+", v))
    total = sum(counts.values())
    got = {r.word: r.n for r in words.approx_heavy_words(spark, f"{data_root()}/{folder}").collect()}
    assert {w for w, n in counts.items() if n >= 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0009 * total and abs(n - counts[w]) <= 0.0001 * total for w, n in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_and_handles(spark, folder):
    d = f"{data_root()}/{folder}"
    per_bucket = defaultdict(list)
    for r in songs._bucketed_songs(spark, d).collect():
        per_bucket[r.bucket].append(r.duration)
    for r in songs.approx_duration_quantiles_by_bucket(spark, d).collect():
        vals = sorted(per_bucket[r.bucket])
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = sum(x < v for x in vals), sum(x <= v for x in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
    exact = defaultdict(set)
    t = read_table(spark, d, "tweets").where("handle is not null").select("handle", tweets.utc_day("date").alias("day"))
    for r in t.collect():
        if r.day is not None:
            exact[r.day].add(r.handle)
    got = {r.day: r.handles for r in tweets.approx_distinct_handles_by_day(spark, d).collect()}
    assert set(got) == set(exact)
    assert sum(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items()) >= 0.95 * len(exact)


def test_flagged_quarantine_reasons(spark):
    rows, bad = parse_flagged(read_table(spark, f"{data_root()}/odd", "flagged_lines"))
    total = read_table(spark, f"{data_root()}/odd", "flagged_lines").count()
    assert rows.count() + bad.count() == total
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {
        "fewer than 33 fields", "empty key field", "value is not a number"
    }
