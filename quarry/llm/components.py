"""Connected components of link tables that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.skew import spread_join
from quarry.llm.storage import saved


def _centred(links: DataFrame) -> DataFrame:
    """Links every ``a`` and all its partners ``b`` to the least of them."""
    least = links.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.first("a")).alias("_least"))
    both = links.join(least, F.col("a") == F.col("_a"))
    return both.select(F.explode(F.array(F.struct(F.col("a"), F.col("_least").alias("b")), F.struct(F.col("b").alias("a"), F.col("_least").alias("b")))).alias("l")).select("l.a", "l.b").where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches, ``component``, for each node of links ``(a, b)``.

    The links are bent towards smaller nodes until each component is a star around its smallest
    one. The number of passes grows with the logarithm of the longest chain. Each pass keeps as many
    links as there are nodes and links at most, and writes them, so lost executors cost one pass.
    The centre of a large star has a large share of the links; these are not brought together.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("_least"))
        larger = spread_join(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        links = saved(_centred(larger), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
