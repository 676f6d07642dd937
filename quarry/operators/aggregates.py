"""Aggregates and top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key; Spark combines partial counts before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def non_nan(value: Column | str) -> Column:
    """The value, or null when it is NaN, so NaN never wins a max or enters a mean."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(c), c)


def max_with_floor(value: Column | str, floor) -> Column:
    """Maximum never below ``floor``; NaN never wins and an all-null group gives the floor."""
    return F.greatest(F.max(non_nan(value)), F.lit(floor))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in column ``rank``.

    A ``row_number() <= k`` filter lets Spark cut each group to k rows before the shuffle, so a
    group holding most of the data never reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k; only the k rows meet in one task."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
