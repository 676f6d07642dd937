"""Similar songs and nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from quarry.operators.neighbours import nearest_neighbours
from quarry.plans.songs import most_similar, similar_songs, song_sounds

from .conftest import duck_for


def _distances(x: np.ndarray) -> np.ndarray:
    distance = np.sqrt(np.maximum(((x[:, None] - x[None]) ** 2).sum(-1), 0))
    np.fill_diagonal(distance, np.inf)
    return distance


def _number(text: str) -> float:
    try:
        return float(text)
    except ValueError:
        return np.nan


def test_similar_songs_of_the_table(spark, sf001):
    first = {}
    for (line,) in duck_for(sf001).execute("SELECT line FROM song_lines").fetchall():
        fields = line.rstrip(",").split(",")
        if len(fields) > 166 and fields[166] and np.isfinite(_number(fields[3])):
            first[fields[166]] = min(first.get(fields[166], line), line, key=str.encode)
    names = sorted(first)
    x = np.array([[_number(v) for v in first[n].split(",")[4:165]] for n in names])
    x[~np.isfinite(x)] = np.nan
    deviation = np.nanstd(x, 0)
    true = _distances(np.nan_to_num((x - np.nanmean(x, 0)) / np.where(deviation > 0, deviation, np.inf)))
    rows = similar_songs(spark, sf001).collect()
    assert len(rows) == 5 * len(names) and len({(r.song, r.similar) for r in rows}) == len(rows)
    at = {n: i for i, n in enumerate(names)}
    nearest = np.sort(true, 1)
    for r in rows:
        assert abs(r.distance - true[at[r.song], at[r.similar]]) < 1e-9
        assert abs(r.distance - nearest[at[r.song], r.rank - 1]) < 1e-9


def test_neighbours_over_many_parts(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=(700, 12)), rng.normal(size=(700, 12)) * 0.01 + 5, rng.normal(size=(3, 12)) * 50])
    points = spark.createDataFrame([(f"p{i}", v.tolist()) for i, v in enumerate(x)], "node string, features array<double>")
    found = {int(r.node[1:]): r.found for r in nearest_neighbours(points, 4, part_rows=100, sample=300).collect()}
    assert len(found) == len(x)
    true = _distances(x)
    nearest = np.sort(true, 1)[:, :4]
    good = 0
    for i, near in found.items():
        assert len({p.other for p in near}) == len(near) == 4 and [p.distance for p in near] == sorted(p.distance for p in near)
        for rank, p in enumerate(near):
            assert abs(p.distance - true[i, int(p.other[1:])]) < 1e-9
            good += p.distance <= 1.05 * nearest[i, rank]
    assert good >= 0.95 * 4 * len(x)


def test_copies_come_first_however_many(spark):
    songs = [(f"many{i:02}", [0.0, 0.0]) for i in range(20)] + [("pair1", [1.0, 0.0]), ("pair2", [1.0, 0.0]), ("alone", [3.0, 0.0])]
    rows = most_similar(spark.createDataFrame(songs, "song string, features array<double>"), 3).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.song, r["rank"])):
        found.setdefault(r.song, []).append((r.similar, r.distance))
    for i in range(20):
        assert len({s for s, d in found[f"many{i:02}"] if d == 0 and s.startswith("many") and s != f"many{i:02}"}) == 3
    assert found["pair1"] == [("pair2", 0.0), ("many00", 1.0), ("many01", 1.0)]
    assert found["alone"] == [("pair1", 2.0), ("pair2", 2.0), ("many00", 3.0)]
    assert most_similar(spark.createDataFrame(songs[-1:], "song string, features array<double>")).collect() == []
    assert most_similar(spark.createDataFrame([], "song string, features array<double>")).collect() == []


def test_measures_without_a_use_count_as_zero(spark):
    # Made-up lines: the first measure varies, the second is partly no number, all others are constant.
    def line(code: str, *measures: str) -> tuple[str]:
        return (",".join(["title", "album", "artist", "200", *measures, *["7"] * (161 - len(measures)), "1999", code]),)

    lines = [line("a", "1", "x"), line("b", "3", "2"), line("b", "9", "2"), line("c", "5", "inf"), line("", "4", "4"), ("too,short",)]
    rows = {r.song: r.features for r in song_sounds(spark.createDataFrame(lines, "line string")).collect()}
    deviation = np.std([1, 3, 5])
    assert {s: f[0] for s, f in rows.items()} == {"a": -2 / deviation, "b": 0.0, "c": 2 / deviation}
    assert all(len(f) == 161 and not any(f[1:]) for f in rows.values())
