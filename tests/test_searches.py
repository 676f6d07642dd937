"""Phrase search, pattern search, turning points and separated files against plain versions."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from quarry.plans import ngrams, phrases, separated
from quarry.plans.weather import fill_gaps

POSTINGS = "id string, description string"


def words_of(text: str) -> list[str]:
    return re.findall(r'[^ ",()*\n\r]+', text.lower())


def test_phrases_match_a_search_of_the_texts(spark, scratch):
    rng = random.Random(2)
    rows = [(f"p{rng.randrange(40)}", " ".join(rng.choices(["a", "B", "c,", "(d)", "a\na"], k=rng.randint(1, 30)))) for _ in range(80)]
    rows += [("none", None), ("none", ""), rows[0]]
    asked = ("a b", "a a a", "A, (a)", "c d b", "d", "nowhere a", " ,", "b b")
    phrases.write_phrase_index(spark.createDataFrame(rows, POSTINGS), f"{scratch}/index")
    expected: dict[tuple, tuple[int, int]] = {}
    for phrase, (posting, text) in itertools.product(asked, rows):
        own, wanted = words_of(text or ""), words_of(phrase)
        at = [i for i in range(len(own)) if wanted and own[i : i + len(wanted)] == wanted]
        if at:
            hits, first = expected.get((phrase, posting), (0, at[0]))
            expected[phrase, posting] = hits + len(at), min(first, at[0])
    found = phrases.search_phrases(spark, f"{scratch}/index", asked).collect()
    assert {(r.phrase, r.id): (r.hits, r.first_position) for r in found} == expected


def test_patterns_match_a_test_of_all_pairs(spark):
    rng = random.Random(3)
    text = lambda most: "".join(rng.choices("abcé ", k=rng.randint(0, most)))
    texts, patterns = sorted({text(12) for _ in range(200)}), sorted({text(5) for _ in range(150)} - {""})
    found = ngrams.find_patterns(spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(p,) for p in patterns], "pattern string"))
    assert sorted(tuple(r) for r in found.collect()) == [(t, p) for t in texts for p in patterns if p in t]


def test_cheapest_cut_is_the_best_of_all(spark):
    rng = np.random.default_rng(4)
    for n in (1, 2, 7, 11):
        levels = rng.normal(size=n) + 5 * rng.integers(0, 2, n)
        costs = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            parts = np.split(levels, cuts)
            costs.append((sum(1 + ((p - p.mean()) ** 2).sum() for p in parts), list(cuts)))
        cost, cuts = ngrams.cheapest_cut(levels)
        assert cost == pytest.approx(min(costs)[0]) and cuts == min(costs)[1]


def test_turning_points_of_words(spark):
    rows = [("Jump", y, 10 if y < 1905 else 5000) for y in range(1900, 1910)] + [("jump", 1900, None), ("even", 1900, 3), ("none", 1900, 0), ("none", 1901, None)]
    found = ngrams.turning_points(spark.createDataFrame(rows, "gram string, year int, volume_count long")).collect()
    assert {r.word: (r.years, round(r.cost, 6), r.turning_years) for r in found} == {"jump": (10, 2.0, [1905]), "even": (1, 1.0, [])}


def test_gaps_reach_over_years(spark):
    rows = [("s", "2001-12-31 00:00", 10), ("s", "2002-06-01 00:00", None), ("s", "2004-01-01 00:00", None), ("s", "2005-01-01 00:00", 30), ("s", "2006-01-01 00:00", None), ("t", "2001-01-01 00:00", None)]
    table = spark.createDataFrame(rows, "station string, at string, air_temp int").selectExpr("station", "cast(at as timestamp_ntz) as observed_at", "air_temp", "air_temp is not null as valid")
    found = {(r.station, r.observed_at.year): (r.estimate, r.gap_hours) for r in fill_gaps(table).collect()}
    assert found == {("s", 2002): (10 + round(20 * 152 / 1097, 6), 1097 * 24), ("s", 2004): (10 + round(20 * 731 / 1097, 6), 1097 * 24), ("s", 2006): (30, None), ("t", 2001): (None, None)}


def test_jobs_on_separated_files(spark, scratch):
    def write(name: str, *lines: str) -> str:
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    messages = write("messages", "d1;1;h;;;;;;;good \"good day", "d1;2;h;;;;;;;bad;ignored", "d1;3", "d1;;h;;;;;;;good")
    descriptions = write("descriptions", "a,the cats catz", ",cats", "b,")
    header = [*separated.providers.TEXT_COLUMNS, *separated.providers.MEASURES]
    service = lambda npi, value: ",".join([npi, *[""] * 17, *[value] * 9])
    services = write("services", ",".join(header), service("1", "2.0"), service("2", ""), service("3", "4.0"), service("4", "2.5"))
    lists = {name: write(name, *words) for name, words in {"stopwords": ["the"], "good": ["good", ""], "bad": ["bad"], "dictionary": ["cat", "dog"]}.items()}
    found = {(r.job, r.item): r.value for r in separated.separated_files_overview(spark, messages, descriptions, services, lists, ";", ",").collect()}
    means = {("minmax_normalize", f"norm_{m}"): 1.25 / 3 for m in separated.providers.MEASURES}
    assert found == pytest.approx({("sentiment_counts", "positive"): 1, ("sentiment_counts", "negative"): 1, ("clean_descriptions", "cat"): 3} | means)
