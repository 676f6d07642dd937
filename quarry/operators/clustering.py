"""k-means (Lloyd's algorithm) from given seed centres, as Spark jobs.

Centres are mostly few, so every task gets all of them and finds each point's nearest one itself: for a small k the distances are written out as plain arithmetic (generated
code), otherwise a lambda walks the centre array of a scalar subquery. Assignment needs no
shuffle, and the only exchange per round carries partial sums, one row per cluster and task. Centres of every round are written to a
folder, which cuts lineage between rounds and lets a stopped fit resume from the last finished
round.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import nearest_centre
from quarry.session import finished_steps, mark_finished, reliable_checkpoint

# Every task gets all centres of one pass; more of them take several passes over the points.
MAX_CENTRES = 100_000
MAX_CENTRE_BYTES = 64 * 1024 * 1024

# Up to this many centres, and coordinates over all of them, distances are written out as plain
# arithmetic (generated code) instead of a lambda over an array.
MAX_UNROLLED_CENTRES = 64
MAX_UNROLLED_TERMS = 2048


def centre_passes(centres: DataFrame) -> int:
    """How many passes over the points it takes to compare them with all centres."""
    size = centres.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.size("center") * 8), F.lit(0)).alias("bytes")).first()
    return max(1, math.ceil(size["n"] / MAX_CENTRES), math.ceil(size["bytes"] / MAX_CENTRE_BYTES))


def _centres_array(centres: DataFrame):
    return centres.select(F.array_sort(F.collect_list(F.struct(F.col("cluster"), F.col("center"))))).scalar()


def _small_centres(centres: DataFrame) -> list[tuple[int, list[float]]] | None:
    """The centres as Python values when k x dim is small enough to write out as expressions."""
    rows = centres.select("cluster", "center").limit(MAX_UNROLLED_CENTRES + 1).collect()
    if len(rows) > MAX_UNROLLED_CENTRES or sum(len(r.center) for r in rows) > MAX_UNROLLED_TERMS:
        return None
    return [(int(r.cluster), [float(x) for x in r.center]) for r in rows]


def _distance_to(point, center: list[float]):
    dist = F.lit(0.0).cast("double")
    for i, c in enumerate(center):
        d = point[i] - F.lit(c)
        dist = dist + d * d
    return dist


def _nearest_unrolled(point, centres: list[tuple[int, list[float]]]):
    """Struct(distance, cluster) of the nearest centre as plain arithmetic, added left to right in
    coordinate order like ``squared_distance``, so it runs in generated code."""
    options = [F.struct(_distance_to(point, center).alias("distance"), F.lit(cluster).cast("bigint").alias("cluster")) for cluster, center in centres]
    return options[0] if len(options) == 1 else F.least(*options)


def _least_distance(point, centres: list[tuple[int, list[float]]]):
    """Squared distance to the nearest centre, for jobs that need no cluster."""
    distances = [_distance_to(point, center) for _, center in centres]
    return distances[0] if len(distances) == 1 else F.least(*distances)


def nearest_expression(point, centres: DataFrame):
    """Struct(distance, cluster) of the centre nearest to ``point``: written out as arithmetic for
    a small k x dim, else found by a lambda over the centre array of a scalar subquery.
    Returns (expression, needs_centres_column)."""
    small = _small_centres(centres)
    if small is not None and small:
        return _nearest_unrolled(point, small), False
    return nearest_centre(point, F.col("_centres")), True


def assign_clusters(points: DataFrame, centres: DataFrame, features: str = "features", passes: int | None = None) -> DataFrame:
    """Points with ``cluster`` (nearest centre by squared Euclidean distance, ties to the smallest
    cluster id) and ``distance`` (that squared distance). ``passes`` is known when the centres
    descend from others that were counted; each pass but the last is checkpointed."""
    passes = passes or centre_passes(centres)
    part = F.pmod(F.xxhash64("cluster"), F.lit(passes))
    found = points
    for i in range(passes):
        some = centres.where(part == i) if passes > 1 else centres
        best, needs_array = nearest_expression(F.col(features), some)
        base = found.withColumn("_centres", _centres_array(some)) if needs_array else found
        best = F.least(F.col("_best"), best) if i else best
        found = base.select(*points.columns, best.alias("_best"))
        if i < passes - 1:
            found = reliable_checkpoint(found)
    return found.select(*points.columns, F.col("_best.cluster").alias("cluster"), F.col("_best.distance").alias("distance"))


def update_centroids(assigned: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """(cluster, center, points): element-wise mean of each cluster's points; empty clusters vanish."""
    return assigned.groupBy("cluster").agg(
        F.array(*[F.avg(F.col(features)[i]) for i in range(dim)]).alias("center"),
        F.count(F.lit(1)).alias("points"),
    )


def _iteration_path(state_dir: str, i: int) -> str:
    return f"{state_dir}/centres/iteration={i}"


def fit_kmeans(
    spark: SparkSession,
    points: DataFrame,
    seeds: DataFrame,
    state_dir: str,
    iterations: int = 5,
    features: str = "features",
) -> DataFrame:
    """Run exactly ``iterations`` rounds from ``seeds`` (cluster, center); no convergence test.

    Returns (iteration, cluster, center) for iteration 0 (the seeds) to ``iterations``. A centre
    with no points vanishes for good. Rounds already written under ``state_dir`` are kept, so a
    rerun after a stop resumes from the last finished round.
    """
    # Points are read once per round; keep them for the rounds and release them afterwards.
    points = points.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(spark, points, seeds, state_dir, iterations, features)
    finally:
        points.unpersist()


def _fit(spark: SparkSession, points: DataFrame, seeds: DataFrame, state_dir: str, iterations: int, features: str) -> DataFrame:
    if points.limit(1).count() == 0:
        raise ValueError("k-means has no points: every row has a null feature (a constant measure?)")
    passes = centre_passes(seeds)
    dim = seeds.select(F.max(F.size("center"))).first()[0]
    done = finished_steps(spark, state_dir)
    if "round 0" not in done:
        seeds.select(F.col("cluster").cast("bigint"), F.col("center").cast("array<double>")).write.mode(
            "overwrite"
        ).parquet(_iteration_path(state_dir, 0))
        mark_finished(spark, state_dir, "round 0")
    for i in range(1, iterations + 1):
        if f"round {i}" in done:
            continue
        previous = spark.read.parquet(_iteration_path(state_dir, i - 1))
        # Each round has at most as many centres as the seeds.
        assigned = assign_clusters(points, previous, features, passes)
        update_centroids(assigned, dim, features).select("cluster", "center").write.mode("overwrite").parquet(
            _iteration_path(state_dir, i)
        )
        mark_finished(spark, state_dir, f"round {i}")
    history = spark.read.parquet(f"{state_dir}/centres")
    return history.where(F.col("iteration") <= iterations).select(
        F.col("iteration").cast("int"), "cluster", "center"
    )


def kmeans_costs(points: DataFrame, history: DataFrame, iterations: int, features: str = "features") -> DataFrame:
    """(iteration, cost): sum over points of the squared distance to the nearest centre of each
    iteration, all iterations computed in one pass over the points if the centres fit one."""
    passes = centre_passes(history.where(F.col("iteration") == 0))
    if passes > 1:
        costs = None
        for i in range(iterations + 1):
            assigned = assign_clusters(points, history.where(F.col("iteration") == i).select("cluster", "center"), features, passes)
            cost = assigned.agg(F.sum("distance").alias("cost")).select(F.lit(i).alias("iteration"), "cost")
            costs = cost if costs is None else costs.unionByName(cost)
        return costs
    # All iterations' centres in one small collect when they are few enough to write out.
    limit = MAX_UNROLLED_CENTRES * (iterations + 1)
    rows = history.select("iteration", "cluster", "center").limit(limit + 1).collect()
    sets: dict[int, list] = {}
    if len(rows) <= limit and sum(len(r.center) for r in rows) <= MAX_UNROLLED_TERMS * (iterations + 1):
        for r in rows:
            sets.setdefault(int(r.iteration), []).append((int(r.cluster), [float(x) for x in r.center]))
    dists, arrays = [], []
    for i in range(iterations + 1):
        centres = history.where(F.col("iteration") == i).select("cluster", "center")
        small = sets.get(i) if sets else _small_centres(centres)
        if small and len(small) <= MAX_UNROLLED_CENTRES and sum(len(c) for _, c in small) <= MAX_UNROLLED_TERMS:
            dists.append(_least_distance(F.col(features), small).alias(f"_d{i}"))
        else:
            arrays.append(_centres_array(centres).alias(f"_c{i}"))
            dists.append(nearest_centre(F.col(features), F.col(f"_c{i}"))["distance"].alias(f"_d{i}"))
    per_point = points.select(F.col(features), *arrays).select(*dists)
    sums = per_point.agg(*[F.sum(f"_d{i}").alias(f"c{i}") for i in range(iterations + 1)])
    return sums.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("iteration"), F.col(f"c{i}").alias("cost")) for i in range(iterations + 1)]))
    )
