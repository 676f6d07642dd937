"""Prepares a document collection for language-model training.

The stages clean lines and reject poor documents, keep one document of each group of near copies,
drop documents that quote benchmarks, replace personal data, and pack what remains into sequences.
Each stage's result is written before the next one reads it. The documents may have any other
columns, which pass through. Ids may be missing or repeated: the first stage numbers the rows in a
column of its own (``ROW``), and the next two go by these numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.complement_packing import pack_documents
from quarry.llm.decontamination import contamination
from quarry.llm.line_quality import clean_lines
from quarry.llm.shingle_join import similar_documents
from quarry.llm.storage import saved
from quarry.llm.surrogates import replace_entities, surrogate_key
from quarry.llm.tokenizing import tokenizer_file
from quarry.sources.tables import read_table


#: Number of a row between the first and the third stage.
ROW = "_pipeline_row"


def _carrying(docs: DataFrame) -> DataFrame:
    """Id, text and the whole row as one column, so that no operator meets a name of its own."""
    return docs.select("doc_id", "text", F.struct("*").alias("_whole"))


def _with_text(docs: DataFrame, rows: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from their whole rows, the text replaced and ``n_chars`` counted anew."""
    changed = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return rows.select(*(changed.get(c, F.col("_whole")[c]).alias(c) for c in docs.columns))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with numbered rows; documents that come without numbers are written with them first."""
    return docs if ROW in docs.columns else saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row number as id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Good lines of the documents that the quality rules keep, with a number in ``ROW``."""
    return _with_text(docs, clean_lines(_carrying(docs), ("_whole",)).where("kept"), "clean_text").withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of five-word shingles."""
    docs = _numbered(docs)
    groups = similar_documents(_by_row(docs)).select(F.col("doc_id").alias(ROW), "component_id")
    rows = docs.select(ROW, "doc_id").join(groups, ROW)
    kept = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW))[ROW]
    first = rows.groupBy("component_id").agg(kept.alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    copies = rows.join(first, "component_id").where(F.col(ROW) != F.col("_kept")).select(ROW)
    return docs.join(copies, ROW, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which less than 5 % of the words lie in benchmark passages."""
    docs = _numbered(docs)
    found = contamination(_by_row(docs), read_table(spark, tables, "benchmark")).where("contaminated").select(F.col("doc_id").alias(ROW))
    return docs.join(found, ROW, "left_anti").select(docs.columns).drop(ROW)


def replace_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return _with_text(docs, replace_entities(_carrying(docs), surrogate_key(spark), ("_whole",)), "text")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4,096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables)
        if i < len(STAGES) - 1:
            docs = saved(docs, name.replace(" ", "-"))
    return docs
