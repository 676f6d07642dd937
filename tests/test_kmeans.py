"""k-means: the hand-worked case, resuming after a stop, and a NumPy recomputation on real tables."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.clustering import assign_clusters, fit_kmeans, kmeans_costs
from quarry.plans import providers

from .conftest import data_root


def _vec(x):
    return [float(x)] + [0.0] * 8


def test_hand_worked_rounds(spark, scratch):
    points = spark.createDataFrame([(_vec(x),) for x in (0, 0.25, 0.5, 1)], "features array<double>")
    seeds = spark.createDataFrame([(1, _vec(0)), (2, _vec(1)), (3, _vec(9))], "cluster bigint, center array<double>")
    hist = {(r.iteration, r.cluster): r.center[0] for r in fit_kmeans(spark, points, seeds, scratch, 5).collect()}
    assert hist[(0, 3)] == 9.0
    for i in range(1, 6):
        assert hist[(i, 1)] == 0.25 and hist[(i, 2)] == 1.0 and (i, 3) not in hist
    costs = {r.iteration: r.cost for r in kmeans_costs(points, fit_kmeans(spark, points, seeds, scratch, 5), 5).collect()}
    assert costs[0] == pytest.approx(0.25 * 0.25 + 0.5 * 0.5)
    assert all(costs[i + 1] <= costs[i] + 1e-12 for i in range(5))


def test_tie_goes_to_smallest_cluster(spark):
    points = spark.createDataFrame([(_vec(0.5),)], "features array<double>")
    seeds = spark.createDataFrame([(2, _vec(1)), (1, _vec(0))], "cluster bigint, center array<double>")
    assert assign_clusters(points, seeds).first().cluster == 1


def test_resume_after_stop(spark, scratch):
    points = spark.createDataFrame([(_vec(x),) for x in (0, 0.1, 0.4, 0.9, 1)], "features array<double>")
    seeds = spark.createDataFrame([(1, _vec(0)), (2, _vec(0.45))], "cluster bigint, center array<double>")
    fit_kmeans(spark, points, seeds, scratch, 2)
    resumed = {(r.iteration, r.cluster): r.center for r in fit_kmeans(spark, points, seeds, scratch, 5).collect()}
    other = scratch + "-fresh"
    fresh = {(r.iteration, r.cluster): r.center for r in fit_kmeans(spark, points, seeds, other, 5).collect()}
    assert resumed == fresh


def test_no_points_fails_clearly(spark, scratch):
    points = spark.createDataFrame([], "features array<double>")
    seeds = spark.createDataFrame([(1, _vec(0))], "cluster bigint, center array<double>")
    with pytest.raises(ValueError, match="no points"):
        fit_kmeans(spark, points, seeds, scratch, 5)


def _numpy_kmeans(points, seeds, rounds):
    centres = dict(seeds)
    history = [dict(centres)]
    for _ in range(rounds):
        ids = sorted(centres)
        c = np.array([centres[i] for i in ids])
        d = ((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        nearest = np.array(ids)[d.argmin(axis=1)]
        centres = {i: points[nearest == i].mean(axis=0) for i in ids if (nearest == i).any()}
        history.append(dict(centres))
    return history


def test_fit_matches_numpy_on_provider_tables(spark, scratch):
    tables = f"{data_root()}/sf0.01"
    run = providers.KMeansRun(spark, tables, scratch)
    pts = np.array([r.features for r in run.points().collect()])
    seeds = [(r.cluster, np.array(r.center)) for r in providers.seeds_of(spark.read.parquet(f"{tables}/kmeans_seeds.parquet")).collect()]
    expected = _numpy_kmeans(pts, seeds, 5)
    got = run.history().collect()
    assert len(got) == sum(len(h) for h in expected)
    for r in got:
        assert np.allclose(r.center, expected[r.iteration][r.cluster], rtol=1e-9, atol=1e-12)
    costs = sorted((r.iteration, r.cost) for r in kmeans_costs(run.points(), run.history(), 5).collect())
    assert all(costs[i + 1][1] <= costs[i][1] + 1e-9 for i in range(5))
    sizes = {r.cluster: r.points for r in run.final_assignment().groupBy("cluster").count().withColumnRenamed("count", "points").collect()}
    assert sum(sizes.values()) == len(pts)


def test_assignment_needs_no_shuffle(spark):
    tables = f"{data_root()}/sf0.001"
    plan = providers.assign_to_seeds(spark, tables)._jdf.queryExecution().executedPlan().toString()
    main = plan.split("Subquery")[0]
    assert "Exchange" not in main


def test_large_k_path_gives_same_assignment(spark, monkeypatch):
    from quarry.operators import clustering

    d = f"{data_root()}/sf0.001"
    expected = providers.assign_to_seeds(spark, d).collect()
    monkeypatch.setattr(clustering, "MAX_UNROLLED_CENTRES", 0)
    assert sorted(map(tuple, providers.assign_to_seeds(spark, d).collect())) == sorted(map(tuple, expected))


def test_many_centres_take_several_passes(spark, scratch, monkeypatch):
    from quarry.operators import clustering

    points = spark.createDataFrame([(i, _vec(i * 0.7)) for i in range(20)], "id int, features array<double>")
    seeds = spark.createDataFrame([(i, _vec(i * 2)) for i in range(7)], "cluster bigint, center array<double>")
    costs = lambda folder: {r.iteration: r.cost for r in kmeans_costs(points, fit_kmeans(spark, points, seeds, folder, 2), 2).collect()}
    once, cost = sorted(assign_clusters(points, seeds).collect()), costs(f"{scratch}/a")
    monkeypatch.setattr(clustering, "MAX_CENTRES", 3)
    assert clustering.centre_passes(seeds) == 3
    assert sorted(assign_clusters(points, seeds).collect()) == once
    assert costs(f"{scratch}/b") == pytest.approx(cost)


def test_text_files_skip_missing_values_and_keep_labels_apart(spark, scratch):
    lines = ["a\t" + "\t".join(["0.0"] * 9), "\t" + "\t".join(["0.5"] * 9), "b\t\t" + "\t".join(["9.0"] * 8), "c\t" + "\t".join(["1.0"] * 9)]
    seeds = ["two words\t\t" + "\t".join(["0.0"] * 9), "\t\t" + "\t".join(["1.0"] * 9), "x\tseed\t" + "\t".join(["7.0"] * 9)]
    for name, text in (("points", lines), ("seeds", seeds)):
        with open(f"{scratch}/{name}.txt", "w") as f:
            f.write("\n".join(text) + "\n")
    got = providers.cluster_text_files(spark, f"{scratch}/points.txt", f"{scratch}/seeds.txt", 3, f"{scratch}/state").collect()
    assert sorted((r.cluster, r.center[0], r.points) for r in got) == [(1, 0.25, 2), (2, 1.0, 1)]
