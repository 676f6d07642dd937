"""Global min-max statistics and rescaling to [0, 1]."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def global_min_max(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``min_<c>`` and ``max_<c>`` for each column, nulls ignored, in one aggregate."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min_{c}"), F.max(F.col(c).cast("double")).alias(f"max_{c}")]
    return df.agg(*aggs)


def minmax_scale(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), prefix: str = "norm_") -> DataFrame:
    """``keep`` columns and ``(x - min) / (max - min)`` per column, named ``prefix + c``.

    A null value or a constant column (max equal to min) gives null. The statistics are one row
    (two numbers per column), computed first and written into the plan as constants: later
    expressions may copy the scaled values freely, and no join or repeated scan is needed.
    """
    stats = global_min_max(df, cols).first()
    out = [F.col(k) for k in keep]
    for c in cols:
        lo, hi = stats[f"min_{c}"], stats[f"max_{c}"]
        if lo is None or hi is None or lo == hi:
            out.append(F.lit(None).cast("double").alias(prefix + c))
        else:
            out.append(((F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)).alias(prefix + c))
    return df.select(*out)
