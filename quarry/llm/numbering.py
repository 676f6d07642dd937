"""Distributed row numbers: gapless ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: list[str], bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``: each row's place, from 0, in its group ordered by ``bucket``, then ``order``.

    Only the rows of one bucket are sorted together. Where a bucket starts follows from the counts
    of the buckets before it, of which there is one row per group and bucket. So a group that holds
    a third of all rows is numbered by as many tasks as it has buckets. Null group keys form a group.
    """
    rows = rows.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order)
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, "_bucket"]
    starts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select(*(F.col(k).alias(f"_of_{k}") for k in keys), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = rows.withColumn("_place", F.row_number().over(inside) - 1)
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    joined = numbered.join(starts, same, "inner")
    return joined.withColumn(name, F.col("_start") + F.col("_place")).drop("_bucket", "_start", "_place", *(f"_of_{k}" for k in keys))
