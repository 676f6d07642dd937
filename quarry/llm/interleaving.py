"""Shards that all have the same mixture of sources.

The rows of each source are shuffled by a seeded hash and numbered. A row's number divided by the
size of its source says how far through the source it stands; sorted by that fraction, every
stretch of the order holds each source in proportion. Equal cuts of this order are the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.numbering import number_rows
from quarry.llm.storage import saved
from quarry.sources.tables import read_table


def interleave(docs: DataFrame, shards: int, seed: int = 17, buckets: int = 4096) -> DataFrame:
    """One row per document with ``shard`` and ``slot``, its place in the shard from 0.

    Shards differ by one row at most, and each source's share in them by a few rows. Null sources
    are a source of their own. Repeated rows each get their own slot. Texts are not shuffled: only
    ids, sizes and checksums are. A source or the whole order is numbered in ``buckets`` parts.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = saved(rows.withColumn("_shuffled", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")), "interleaved-rows")
    ties = [F.col("doc_id"), F.col("text_crc32")]
    part = F.shiftrightunsigned("_shuffled", 64 - (buckets - 1).bit_length())
    ranked = number_rows(rows, ["source"], part, [F.col("_shuffled"), *ties], "_rank")
    sizes = rows.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("_of"))
    ranked = ranked.join(sizes, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_through", (F.col("_rank") + 0.5) / F.col("_of"))
    ranked = number_rows(ranked, [], F.floor(F.col("_through") * buckets), [F.col("_through"), F.xxhash64("source"), *ties], "_at")
    total = max(rows.count(), 1)
    ranked = ranked.withColumn("shard", F.expr(f"cast((_at * {shards}L) div {total}L as int)"))
    start = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return ranked.select("doc_id", "size", "text_crc32", "shard", (F.col("_at") - start).alias("slot"), "source")


def mixed_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards with equal mixtures and row counts at most one apart."""
    rows = interleave(read_table(spark, tables, "documents"), 24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
