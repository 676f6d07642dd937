"""Nearest neighbours of every point among all points, with a measured accuracy.

Each turn cuts space anew by random planes, so near points mostly fall into one cell. The points are
ranged by cell into parts of about equal size, and each part is searched completely. What the turns
find is merged. A sample of points is also compared with all points, and turns follow until what they
found for the sample is near enough to the truth.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

_FOUND = "node string, found array<struct<distance: double, other: string>>"


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Names and features of the points, at least ``rows`` at a time but for the last ones."""
    nodes, features, held = [], [], 0
    for batch in batches:
        if batch.num_rows:
            nodes.append(batch.column("node").to_numpy(zero_copy_only=False))
            features.append(_matrix(batch.column("features")))
            held += batch.num_rows
        if held >= rows:
            yield np.concatenate(nodes), np.concatenate(features)
            nodes, features, held = [], [], 0
    if held:
        yield np.concatenate(nodes), np.concatenate(features)


def _nearest(nodes: np.ndarray, x: np.ndarray, others: np.ndarray, y: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` points of ``y`` nearest to each of ``x``, in no order, with their exact distances."""
    k = min(k, len(y))
    lengths = (y * y).sum(1)
    for at in range(0, len(x), 256):
        some = x[at : at + 256]
        # The squared distance, less a constant for each row.
        near = np.argpartition(lengths - 2 * some @ y.T, k - 1, axis=1)[:, :k]
        distance = np.sqrt(((some[:, None] - y[near]) ** 2).sum(-1))
        pairs = pa.StructArray.from_arrays([pa.array(distance.ravel()), pa.array(others[near].ravel(), pa.string())], ["distance", "other"])
        found = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, k), pa.int32()), pairs)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[at : at + 256], pa.string()), found], ["node", "found"])


def _merged(found: DataFrame, k: int) -> DataFrame:
    """One row per node with the ``k`` nearest others of all its rows, nearest first."""
    pairs = found.groupBy("node").agg(F.flatten(F.collect_list("found")).alias("found"))
    others = F.filter(F.array_distinct("found"), lambda p: p["other"] != F.col("node"))
    return pairs.select("node", F.slice(F.array_sort(others), 1, k).alias("found"))


def _one_turn(points: DataFrame, parts: int, part_rows: int, k: int, turn: int) -> DataFrame:
    """Neighbours within the parts of one random division of space."""
    planes = math.ceil(math.log2(parts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("features"))
                along = x @ np.random.default_rng(turn).normal(size=(x.shape[1], planes + 1))
                cell = (along[:, :planes] > 0) @ (1 << np.arange(planes, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int64)), pa.array(along[:, planes])], [*batch.schema.names, "cell", "along"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, x in _chunks(batches, 2 * part_rows):
            yield from _nearest(nodes, x, nodes, x, k + 1)

    placed = points.mapInArrow(place, "node string, features array<double>, cell long, along double")
    ranged = placed.repartitionByRange(parts, "cell", "along").sortWithinPartitions("cell", "along")
    return ranged.select("node", "features").mapInArrow(search, _FOUND)


def _true_neighbours(points: DataFrame, sample: int, part_rows: int, k: int) -> DataFrame:
    """Neighbours of at most ``sample`` points among all points."""
    some = points.orderBy(F.xxhash64("node")).limit(sample).toArrow()
    nodes, x = some.column("node").to_numpy(), _matrix(some.column("features").combine_chunks())
    asked = points.sparkSession.sparkContext.broadcast((nodes, x))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, y in _chunks(batches, part_rows):
            yield from _nearest(*asked.value, others, y, k + 1)

    return _merged(points.mapInArrow(search, _FOUND), k)


def _accuracy(found: DataFrame, truth: DataFrame, slack: float) -> float:
    """Share of ranks in ``truth`` at which ``found`` has a point at most ``slack`` times as far away."""
    ranks = truth.select("node", F.posexplode("found").alias("rank", "true"))
    near = F.get("found", F.col("rank"))["distance"] <= F.col("true")["distance"] * slack
    share = ranks.join(found, "node").agg(F.avg(F.coalesce(near, F.lit(False)).cast("double"))).first()[0]
    return 1.0 if share is None else share


def nearest_neighbours(points: DataFrame, k: int, slack: float = 1.05, share: float = 0.97, part_rows: int = 8192, sample: int = 400) -> DataFrame:
    """``(node, found)``: the ``k`` nearest others of each point as ``(distance, other)``, nearest first.

    ``points`` holds ``node``, a unique name, and ``features``, an array of finite numbers of one length.
    No two points may have the same features. For a ``share`` of the ranks of ``sample`` points, the
    distance is at most ``slack`` times the true one. Up to ``part_rows`` points give exact results. The
    number of turns depends on the data: few where points lie in clusters, many where they have no structure.
    """
    points = reliable_checkpoint(points.select("node", "features"))
    parts = math.ceil(points.count() / part_rows)
    if not parts:
        return points.sparkSession.createDataFrame([], _FOUND)
    truth = reliable_checkpoint(_true_neighbours(points, sample, part_rows, k))
    best = points.sparkSession.createDataFrame([], _FOUND)
    for turn in itertools.count():
        best = reliable_checkpoint(_merged(best.unionByName(_one_turn(points, parts, part_rows, k, turn)), k))
        if _accuracy(best, truth, slack) >= share:
            return best
