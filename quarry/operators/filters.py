"""Row filters shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_flag(df: DataFrame, flag: str, keep: str) -> DataFrame:
    """Rows whose flag equals ``keep`` exactly (case-sensitive, no trimming)."""
    return df.where(F.col(flag) == keep)


def drop_header_rows(df: DataFrame, col: str, header: str) -> DataFrame:
    """Drop rows whose ``col`` equals the header text exactly, and rows where it is null."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != header))
