"""Text and table sinks for job outputs.

All writers go through Spark's output committers, so a failed or restarted job never leaves a
half-written result behind under the final path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tsv_line(*cols: Column | str) -> Column:
    """Tab-separated text of the columns: no header or quoting, null as an empty field."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("\t", *parts)


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write every column as tab-separated text lines; an existing path is an error by default."""
    df.select(tsv_line(*df.columns).alias("value")).write.mode(mode).text(path)


def bag_text(values: Column | str) -> Column:
    """Render an array as a bag of one-field tuples: ``{(a),(b)}``."""
    c = F.col(values) if isinstance(values, str) else values
    return F.concat(F.lit("{"), F.array_join(F.transform(c, lambda v: F.concat(F.lit("("), v, F.lit(")"))), ","), F.lit("}"))


def write_bags(df: DataFrame, key: str, values: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>{(v1),(v2),...}`` lines."""
    df.select(tsv_line(F.col(key), bag_text(values)).alias("value")).write.mode(mode).text(path)


def write_alpha_buckets(df: DataFrame, bucket: str, key: str, path: str, mode: str = "errorifexists") -> None:
    """One output folder per bucket whose part files, in name order, are sorted by ``key``.

    Rows are range-partitioned on (bucket, key), so a large bucket is written by several tasks in
    parallel and no task has to hold a whole bucket. An empty bucket gets no folder.
    """
    others = [c for c in df.columns if c != bucket]
    (
        df.repartitionByRange(bucket, key)
        .sortWithinPartitions(bucket, key)
        .select(F.col(bucket), tsv_line(*others).alias("value"))
        .write.mode(mode)
        .partitionBy(bucket)
        .text(path)
    )


def write_split(
    df: DataFrame, outputs: dict[str, Column], columns: list[str] | None = None, mode: str = "errorifexists"
) -> None:
    """Several filtered outputs of one computed result: the result is cached and reused, so the
    input is read once. ``columns`` selects what each output holds (all by default)."""
    df = df.persist()
    try:
        for path, predicate in outputs.items():
            part = df.where(predicate)
            write_tsv(part.select(*columns) if columns else part, path, mode)
    finally:
        df.unpersist()


def write_centroid_history(history: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Centres of every k-means iteration, one folder per iteration."""
    history.write.mode(mode).partitionBy("iteration").parquet(path)


def write_rows_and_quarantine(
    parsed: DataFrame,
    derive: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    write_rows: Callable[[DataFrame], None],
    quarantine_path: str,
) -> None:
    """Write a job's result and its quarantined lines; ``derive`` makes both from ``parsed``.

    Each output reads the input for itself, so that no copy of a large input has to fit on the executors.
    """
    rows, bad = derive(parsed)
    write_rows(rows)
    bad.write.mode("overwrite").parquet(quarantine_path)
