"""Word statistics over lines of plain-text files (table ``text_lines``).

Tokens are runs of characters other than space, tab, LF, CR and form feed; case and punctuation
stay, so ``a``, ``A`` and ``a.`` are different words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import adjacent_pairs, whitespace_tokens
from quarry.operators.aggregates import count_by_key, top_k
from quarry.sources.sinks import write_tsv
from quarry.sources.tables import read_table

TOP_WORDS = 100
HEAVY_SHARE = 0.001


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def words_of(lines: DataFrame, text: str = "value") -> DataFrame:
    """One row per token occurrence: ``word``."""
    return lines.select(F.explode(whitespace_tokens(text)).alias("word"))


def count_words(lines: DataFrame, text: str = "value") -> DataFrame:
    """(word, n): frequency of every whitespace token."""
    return count_by_key(words_of(lines, text), ["word"])


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each whitespace token over all text lines, case and punctuation kept."""
    return count_words(_lines(spark, tables_dir))


def write_word_count(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write ``word<TAB>n`` lines; a rerun replaces the earlier output."""
    write_tsv(word_count(spark, tables_dir), out_path, mode="overwrite")


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with its file, line number and 0-based position in the line."""
    lines = _lines(spark, tables_dir)
    return lines.select(
        "file_name", "line_no", F.posexplode(whitespace_tokens("value")).alias("position", "word")
    ).select("file_name", "line_no", F.col("position").cast("int"), "word")


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tokens, ties by word in byte order, ranked 1..100."""
    counts = word_count(spark, tables_dir)
    return top_k(counts, [F.col("n").desc(), F.col("word")], TOP_WORDS).select(
        F.col("rank").cast("int"), "word", "n"
    )


def text_bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each pair of consecutive tokens within a line."""
    tokens = _lines(spark, tables_dir).select(F.explode(F.array(whitespace_tokens("value"))).alias("tokens"))
    pairs = tokens.select(F.inline(adjacent_pairs(F.col("tokens"))))
    return count_by_key(pairs, ["first", "second"])


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token: number of files holding it and total occurrences.

    Counting per (word, file) first keeps the distinct-file count exact without a
    count-distinct, and a common word meets its per-file partial counts, not its occurrences.
    """
    per_file = _lines(spark, tables_dir).select("file_name", F.explode(whitespace_tokens("value")).alias("word"))
    per_file = per_file.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("n"))


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens holding at least 0.1% of all token occurrences, with their counts.

    Counts here are exact, which meets any approximation bound. The total is the sum of the counts,
    for which Spark uses their shuffle again.
    """
    lines = _lines(spark, tables_dir)
    counts = count_words(lines)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(HEAVY_SHARE) * total)


# Tokens in DuckDB: runs of anything but space, tab, LF, CR and form feed.
_TOKENS_SQL = r"""
  SELECT file_name, line_no, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word
  FROM text_lines
"""

WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS n FROM ({_TOKENS_SQL}) GROUP BY word"

TOKENIZE_WHITESPACE_SQL = r"""
SELECT file_name, line_no, (pos - 1)::INTEGER AS position, toks[pos] AS word
FROM (SELECT file_name, line_no, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM text_lines),
     LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos)
"""

TOP_WORDS_SQL = f"""
SELECT rank::INTEGER AS rank, word, n FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM ({WORD_COUNT_SQL})
) WHERE rank <= {TOP_WORDS}
"""

TEXT_BIGRAM_COUNTS_SQL = r"""
SELECT toks[i] AS first, toks[i + 1] AS second, count(*)::BIGINT AS n
FROM (SELECT regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM text_lines),
     LATERAL (SELECT unnest(range(1, len(toks))) AS i)
GROUP BY 1, 2
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS n
FROM ({_TOKENS_SQL}) GROUP BY word
"""

APPROX_HEAVY_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT word, n FROM c WHERE n >= {HEAVY_SHARE} * (SELECT sum(n) FROM c)
"""
