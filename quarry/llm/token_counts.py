"""Token counts that are computed once per distinct text and tokenizer, and then remembered."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import kernels as k
from quarry.llm import tokenizing as t
from quarry.session import new_work_dir, path_exists
from quarry.sources.tables import read_table

CACHE = "tokenizer string, content binary, n_tokens long"


def _count_new(texts: DataFrame, model_file: str, model: bytes, version: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        encoder = t.once(("pieces", version), lambda: sentencepiece.SentencePieceProcessor(model_proto=shared.value))
        for batch in k.small_batches(batches, most=1 << 20):
            n = [len(x) for x in encoder.encode(batch.column("text").to_pylist(), num_threads=1)]
            yield pa.RecordBatch.from_arrays([pa.array([version] * len(n)), batch.column("content"), pa.array(n, pa.int64())], ["tokenizer", "content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(count, CACHE)


def count_tokens(docs: DataFrame, model_file: str, cache: str, limit: int = 4096) -> DataFrame:
    """One row per document with ``n_bytes``, ``n_tokens`` and whether they exceed ``limit``.

    ``cache`` is a folder of counts by the SHA-256 of a text and of the tokenizer file; it is created
    when missing. Each distinct text that it lacks is encoded once and added, so a second run over
    the same texts encodes nothing. White space and case change counts, so texts are normalised only
    in that null counts as empty. Repeated rows each get their row. If a run stops while it adds
    counts, the cache stays as it was; if two runs add the same counts, one of them is read.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"))
    stored = spark.read.schema(CACHE).parquet(cache) if path_exists(spark, cache) else spark.createDataFrame([], CACHE)
    stored = stored.where(F.col("tokenizer") == version)
    missing = keyed.groupBy("content").agg(F.min("doc_id").alias("_first")).join(stored, "content", "left_anti")
    missing = missing.withColumnRenamed("content", "_content").hint("shuffle_hash")
    chosen = keyed.join(missing, F.col("doc_id").eqNullSafe(F.col("_first")) & (F.col("content") == F.col("_content")), "left_semi")
    _count_new(chosen, model_file, model, version).write.mode("append").parquet(cache)
    counts = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    counts = counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    sized = keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return sized.join(counts, "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document, with a cache of its own for this run."""
    return count_tokens(read_table(spark, tables, "documents"), t.tokenizer_file("piece_bpe_32k.model"), new_work_dir(spark, "token-counts"))
