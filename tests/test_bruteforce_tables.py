"""Jobs without SQL, recomputed in plain Python or NumPy over the real tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from quarry.functions.stemming import stem
from quarry.plans import postings, providers

from .conftest import assert_same_rows, data_root
from .test_spelling import lev

WORD = re.compile(r'[^ ",()*\n\r]+')


def _postings(folder):
    d = f"{data_root()}/{folder}"
    posts = pq.read_table(f"{d}/job_postings.parquet").to_pylist()
    lists = pq.read_table(f"{d}/word_lists.parquet").to_pylist()
    stop = {r["word"] for r in lists if r["list"] == "stopwords"}
    dictionary = {r["word"] for r in lists if r["list"] == "dictionary" and r["word"]}
    tokens = [(p["id"], w) for p in posts if p["description"] is not None for w in WORD.findall(p["description"].lower())]
    return d, [(i, w) for i, w in tokens if w not in stop], dictionary


def _nearest(word, dictionary):
    d, c = min((lev(word, x), x) for x in dictionary)
    return c, d


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_spelling_on_tables(spark, folder):
    d, remaining, dictionary = _postings(folder)
    unknown = {w for _, w in remaining if w not in dictionary}
    expected = [(w, *_nearest(w, dictionary)) for w in unknown]
    assert_same_rows(postings.spelling_corrections(spark, d).collect(), expected)
    pairs = postings.edit_distance_pairs(spark, d)
    assert pairs.count() == len(unknown) * len(dictionary)
    sample = sorted(unknown)[:20]
    got = pairs.where(pairs.word.isin(sample)).collect()
    assert_same_rows(got, [(w, c, lev(w, c)) for w in sample for c in dictionary])


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_clean_descriptions_on_tables(spark, folder):
    d, remaining, dictionary = _postings(folder)
    stems = [(i, stem(w)) for i, w in remaining]
    words = defaultdict(list)
    for i, s in stems:
        if s in dictionary:
            words[i].append(s)
    for i, s in set((i, s) for i, s in stems if s not in dictionary):
        words[i].append(_nearest(s, dictionary)[0])
    expected = [(i, sorted(ws)) for i, ws in words.items()]
    got = [(r.id, list(r.words)) for r in postings.clean_descriptions(spark, d).collect()]
    assert_same_rows(got, expected)
    freq, ids = Counter(), defaultdict(set)
    for i, ws in words.items():
        for w in ws:
            freq[w] += 1
            ids[w].add(i)
    assert_same_rows(postings.clean_word_frequency(spark, d).collect(), [(w, n, len(ids[w])) for w, n in freq.items()])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stemmed_vocabulary_on_tables(spark, folder):
    d, remaining, _ = _postings(folder)
    n, ids = Counter(w for _, w in remaining), defaultdict(set)
    for i, w in remaining:
        ids[w].add(i)
    expected = [(w, stem(w), c, len(ids[w])) for w, c in n.items()]
    assert_same_rows(postings.stemmed_vocabulary(spark, d).collect(), expected)


def test_kmeans_queries_on_tables(spark, scratch):
    d = f"{data_root()}/sf0.01"
    run = providers.KMeansRun(spark, d, scratch)
    pts = run.points().collect()
    x = np.array([r.features for r in pts])
    history = defaultdict(dict)
    for r in run.history().collect():
        history[r.iteration][r.cluster] = np.array(r.center)

    def nearest(centres):
        ids = sorted(centres)
        c = np.array([centres[i] for i in ids])
        dist = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        return np.array(ids)[dist.argmin(axis=1)], dist.min(axis=1)

    costs = {r.iteration: r.cost for r in providers.kmeans_costs(run.points(), run.history(), 5).collect()}
    for i in range(6):
        assert costs[i] == pytest.approx(nearest(history[i])[1].sum(), rel=1e-9)
    final, _ = nearest(history[5])
    sizes = {r.cluster: r.points for r in providers.cluster_sizes(spark, d).collect()}
    assert sizes == dict(Counter(final.tolist()))
    types = Counter((int(c), p.provider_type) for c, p in zip(final, pts))
    got = {(r.cluster, r.provider_type): r.points for r in providers.cluster_provider_types(spark, d).collect()}
    assert got == dict(types)
    raw = np.array([r.measures for r in pts])
    for r in providers.cluster_profiles(spark, d).collect():
        members = raw[final == r.cluster]
        assert r.points == len(members)
        means = [getattr(r, f"mean_{m}") for m in providers.MEASURES]
        assert np.allclose(means, members.mean(axis=0), rtol=1e-9)
