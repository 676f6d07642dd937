"""Readers for raw text inputs: lines, delimited files, word lists, vectors and centroid files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.records import field, last_field, scan_fixed_width, split_fields


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``value``. ``path`` may be a glob over many files."""
    return spark.read.text(path)


def scan_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str) -> DataFrame:
    """Tab- or pipe-separated lines with a declared schema and no quoting.

    Short rows are padded with null, extra fields ignored, and uncastable fields become null.
    """
    return (
        spark.read.schema(schema)
        .options(sep=sep, quote="", escape="", header=False, mode="PERMISSIVE")
        .csv(path)
    )


def scan_word_list(spark: SparkSession, path: str) -> DataFrame:
    """One word per line, not trimmed, lowercased or deduplicated; blank lines are dropped."""
    return spark.read.text(path).where(F.col("value") != "").select(F.col("value").alias("word"))


def _values(text: str, least: int):
    """Fields between single tabs if there are ``least`` of them, so an empty one keeps its place; else
    between runs of white space."""
    tabbed = F.split(text, "\t", -1)
    return F.when(F.size(tabbed) >= least, tabbed).otherwise(F.split(F.regexp_replace(text, r"^\s+|\s+\z", ""), r"\s+", -1))


def scan_vectors(spark: SparkSession, path: str, dim: int = 9) -> DataFrame:
    """Rows of an id and ``dim`` numbers separated by tabs or other white space -> (id, features).

    Rows with fewer than ``dim`` numbers are skipped; a non-numeric value fails the job.
    """
    rows = spark.read.text(path).select(F.explode(F.array(_values("value", dim + 1))).alias("_v"))
    numbers = F.slice("_v", 2, dim)
    number = lambda v: F.coalesce(v.try_cast("double"), F.raise_error(F.concat(F.lit("not a number: "), v)))
    complete = (F.size("_v") > dim) & ~F.exists(numbers, lambda v: F.trim(v) == "")
    return rows.where(complete).select(F.get("_v", F.lit(0)).alias("id"), F.transform(numbers, number).alias("features"))


def scan_centroids(spark: SparkSession, path: str, dim: int = 9) -> DataFrame:
    """Seed centres, one per line: a label and a tag, which may be empty, then ``dim`` numbers.

    The cluster id is the 1-based line position. Numbers are taken from the end of the line, so white
    space in a label never shifts them.
    """
    tokens = F.split(F.regexp_replace("value", r"^\s+|\s+\z", ""), r"\s+", -1)
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "").withColumn("_order", F.monotonically_increasing_id())
    return lines.select(
        F.row_number().over(Window.orderBy("_order")).cast("bigint").alias("cluster"),
        F.transform(F.slice(tokens, -dim, dim), lambda v: v.cast("double")).alias("center"),
    )


def _apply_policy(df: DataFrame, ok, on_error: str, what: str) -> DataFrame:
    if on_error == "drop":
        return df.where(ok)
    if on_error == "fail":
        return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit(f"{what}: "), F.col("value")))))
    if on_error == "null":
        return df
    raise ValueError("on_error must be 'fail', 'null' or 'drop'")


def scan_positional(
    spark: SparkSession,
    path: str,
    sep: str,
    fields: dict[str, tuple[int, str]],
    on_error: str = "fail",
) -> DataFrame:
    """Typed fields picked by 0-based index (-1 for the last field) from separated lines.

    No quoting; trailing empty fields are dropped before indexing. ``fields`` maps each output
    name to (index, type). A line that is too short or holds an uncastable value fails the job
    (``on_error="fail"``), is skipped (``"drop"``) or gives nulls (``"null"``).
    """
    parts = split_fields(F.col("value"), sep)
    df = spark.read.text(path).withColumn("_f", parts)
    cols, checks = [], []
    for name, (index, dtype) in fields.items():
        raw = last_field(F.col("_f")) if index == -1 else field(F.col("_f"), index)
        typed = raw if dtype == "string" else raw.try_cast(dtype)
        cols.append(typed.alias(name))
        checks.append(raw.isNotNull() & (typed.isNotNull() if dtype != "string" else F.lit(True)))
    ok = F.lit(True)
    for c in checks:
        ok = ok & c
    df = _apply_policy(df, F.coalesce(ok, F.lit(False)), on_error, "unparseable line")
    return df.select(*cols)


def scan_fixed_width_file(
    spark: SparkSession, path: str, layout: dict[str, tuple[int, int]], on_error: str = "fail"
) -> DataFrame:
    """Text columns cut from fixed-width lines at 0-based [start, end) ranges.

    A line shorter than the layout's last end fails the job, is skipped or gives nulls for the
    ranges it does not cover, according to ``on_error``.
    """
    need = max(end for _, end in layout.values())
    df = spark.read.text(path)
    df = _apply_policy(df, F.length("value") >= need, on_error, "short line")
    out = scan_fixed_width(df, "value", layout)
    if on_error == "null":
        short = F.length("value") < need
        return out.select(*[F.when(~short, F.col(n)).alias(n) for n in layout])
    return out.select(*layout)


def scan_multi_layout(spark: SparkSession, inputs: list[tuple[str, str, dict]]) -> DataFrame:
    """One table from inputs of different layouts.

    ``inputs`` lists (path, separator, fields), where fields maps each output name to a field
    index or to a list of indexes whose values are joined by a space. Every input must produce
    the same names; rows are unioned by name, duplicates kept.
    """
    out = None
    for path, sep, spec in inputs:
        parts = split_fields(F.col("value"), sep)
        cols = []
        for name, idx in spec.items():
            if isinstance(idx, (list, tuple)):
                cols.append(F.concat_ws(" ", *[field(parts, i) for i in idx]).alias(name))
            else:
                cols.append(field(parts, idx).alias(name))
        df = spark.read.text(path).select(*cols)
        out = df if out is None else out.unionByName(df)
    return out
