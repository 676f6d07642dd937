"""Read the jobs' input tables from a folder, one file or folder per table.

A table is ``<name>.parquet``, else ``<name>.txt`` (raw lines, for the tables that are lines), else
``<name>.json`` (one JSON object per line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import path_exists

#: Columns of the tables that can be read from JSON lines without looking at the data first.
COLUMNS = {
    "text_lines": "file_name string, line_no bigint, value string",
    "weather_lines": "line string",
    "flagged_lines": "line string",
    "song_lines": "line string",
    "ngram_unigrams": "gram string, year int, match_count bigint, volume_count bigint",
    "ngram_bigrams": "word1 string, word2 string, year int, match_count bigint, volume_count bigint",
    "tweets": "date string, id string, handle string, name string, location string, index1 string, index2 string, "
    "index3 string, index4 string, text string",
    "word_lists": "list string, word string",
    "job_postings": "id string, description string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``tables_dir``; Catalyst prunes columns and pushes filters."""
    path = table_path(tables_dir, name)
    if name not in COLUMNS or path_exists(spark, path):
        return spark.read.parquet(path)
    stem = path.removesuffix(".parquet")
    if path_exists(spark, f"{stem}.txt"):
        return _read_lines(spark, f"{stem}.txt", name)
    return spark.read.schema(COLUMNS[name]).json(f"{stem}.json")


def _read_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Raw lines, which end at a line feed only, so a carriage return stays part of its line."""
    lines = spark.read.text(path, lineSep="\n")
    if name == "text_lines":
        return lines.select(F.col("_metadata.file_path").alias("file_name"), "value")
    if COLUMNS[name] != "line string":
        raise ValueError(f"{name} has several columns; store it as Parquet or JSON lines")
    return lines.withColumnRenamed("value", "line")
