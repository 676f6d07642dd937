"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import freed_shuffles


def spread_join(rows: DataFrame, table: DataFrame, key: str, share: int = 500, least: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` that has one row per ``key``.

    Keys that hold more than one in ``share`` of the rows would each fill one task. There are fewer
    than ``share`` of them, so their part of the table is broadcast and their rows stay where they
    are. ``rows`` is read several times: save it first if it is costly.
    """
    with freed_shuffles(rows.sparkSession):
        counted = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        often = max(least, rows.count() // share)
        hot = [r[0] for r in counted.where((F.col("_n") > often) & F.col(key).isNotNull()).select(key).collect()]
    if not hot:
        return rows.join(table, key)
    is_hot = F.col(key).isin(hot)
    return rows.where(is_hot).join(F.broadcast(table.where(is_hot)), key).unionByName(rows.where(~is_hot).join(table.where(~is_hot), key))
