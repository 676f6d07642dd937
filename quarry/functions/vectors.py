"""Vector expressions over ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared element differences, added left to right in element order."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, d: acc + d,
    )


def nearest_centre(point: Column, centres: Column) -> Column:
    """Struct(distance, cluster) of the centre nearest to ``point``.

    ``centres`` is an array of struct(cluster, center). Ties go to the smallest cluster id because
    structs compare field by field.
    """
    return F.array_min(
        F.transform(
            centres,
            lambda c: F.struct(
                squared_distance(point, c["center"]).alias("distance"),
                c["cluster"].alias("cluster"),
            ),
        )
    )
