"""Statistics over n-gram tables (``ngram_unigrams``, ``ngram_bigrams``).

A unigram row's text is its gram; a bigram row's text is word1, a space and word2. Both tables are
brought to one schema (gram, n, year, volume_count) and pooled; rows with a null year or volume
are set aside.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import NGRAM_PATTERNS, matching_patterns
from quarry.operators.aggregates import top_k_per_group
from quarry.operators.joins import bounded_broadcast
from quarry.session import reliable_checkpoint
from quarry.sources.records import load_ngrams as _load_ngrams
from quarry.sources.records import split_ngrams, unify_ngrams
from quarry.sources.sinks import write_rows_and_quarantine
from quarry.sources.tables import read_table

TOP_GRAMS = 10
DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch


def _ngrams(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _load_ngrams(read_table(spark, tables_dir, "ngram_unigrams"), read_table(spark, tables_dir, "ngram_bigrams"))


def _unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unify_ngrams(read_table(spark, tables_dir, "ngram_unigrams"), read_table(spark, tables_dir, "ngram_bigrams"))


def load_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram and bigram rows in one schema: gram, n (1 or 2), year, volume_count."""
    rows, _ = _ngrams(spark, tables_dir)
    return rows


def tag_patterns(rows: DataFrame, patterns=NGRAM_PATTERNS) -> DataFrame:
    """One row per row and pattern found in its lowercased text; a repeated pattern counts once."""
    return rows.select("gram", "year", "volume_count", F.explode(matching_patterns("gram", patterns)).alias("pattern"))


def tag_substrings(spark: SparkSession, tables_dir: str, patterns: tuple[str, ...] = NGRAM_PATTERNS) -> DataFrame:
    """Each n-gram row tagged with every one of ``patterns`` in its lowercased text."""
    return tag_patterns(load_ngrams(spark, tables_dir), patterns)


def ngram_pattern_avg(spark: SparkSession, tables_dir: str, patterns: tuple[str, ...] = NGRAM_PATTERNS) -> DataFrame:
    """Mean volume by year and pattern over unigrams and bigrams pooled."""
    tagged = tag_substrings(spark, tables_dir, patterns)
    return tagged.groupBy("year", "pattern").agg(F.avg("volume_count").alias("avg_volume"))


def ngram_volume_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population standard deviation of volume over every row of both tables.

    ``stddev_pop`` merges centred moments, so large values do not cancel; no rows gives null.
    """
    rows = _unified(spark, tables_dir).where(F.col("volume_count").isNotNull())
    return rows.agg(F.stddev_pop(F.col("volume_count").cast("double")).alias("stddev"))


def ngram_volume_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total volume and row count per year and n (1 for unigrams, 2 for bigrams)."""
    return load_ngrams(spark, tables_dir).groupBy("year", "n").agg(
        F.sum("volume_count").alias("total_volume"), F.count(F.lit(1)).alias("rows")
    )


def ngram_top_grams_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten unigrams of highest volume per year; ties by gram in byte order."""
    uni = read_table(spark, tables_dir, "ngram_unigrams").where(
        F.col("year").isNotNull() & F.col("volume_count").isNotNull()
    )
    per_gram = uni.groupBy("year", "gram").agg(F.max("volume_count").alias("volume_count"))
    top = top_k_per_group(per_gram, ["year"], [F.col("volume_count").desc(), F.col("gram")], TOP_GRAMS)
    return top.select("year", F.col("rank").cast("int"), "gram", "volume_count")


def approx_distinct_grams_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct lowercased gram texts per year (HyperLogLog++); rows with a
    null volume still count, only a null year is left out."""
    rows = _unified(spark, tables_dir).where(F.col("year").isNotNull())
    return rows.groupBy("year").agg(F.approx_count_distinct(F.lower("gram"), DISTINCT_RSD).alias("distinct_grams"))


def _parts(text: Column, length: int) -> Column:
    """The distinct pieces of ``length`` characters of a text."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - length + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, F.lit(length))))


def find_patterns(texts: DataFrame, patterns: DataFrame, most: int = 3) -> DataFrame:
    """(text, pattern): each distinct ``text`` with every ``pattern`` that it contains.

    A text can only hold a pattern if it holds the pattern's rarest piece of three characters (or
    the whole of a shorter one). So texts and patterns are joined on these pieces, and only the pairs
    found are tested. The work hardly grows with the number of patterns.
    """
    pieces = lambda text: F.flatten(F.array(*(_parts(text, n) for n in range(1, most + 1))))
    own = patterns.select("pattern", F.explode(F.when(F.char_length("pattern") < most, F.array("pattern")).otherwise(_parts(F.col("pattern"), most))).alias("piece"))
    wanted = bounded_broadcast(own.select("piece").distinct())
    held = reliable_checkpoint(texts.select("text", F.explode(F.array_distinct(pieces(F.col("text")))).alias("piece")).join(wanted, "piece", "left_semi"))
    often = held.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    # A piece that no text holds is the rarest, and its patterns are found nowhere.
    rarest = own.join(often, "piece", "left").groupBy("pattern").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "piece"))["piece"].alias("piece"))
    return held.join(bounded_broadcast(rarest), "piece").where(F.contains("text", "pattern")).select("text", "pattern")


def family_volumes(rows: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, year, rows, avg_volume) over ``rows (gram, year, volume_count)`` that contain each pattern.

    Each distinct gram is searched once, whatever the number of its years.
    """
    years = rows.groupBy(F.lower("gram").alias("text"), "year").agg(F.count(F.lit(1)).alias("rows"), F.sum("volume_count").alias("volume"))
    years = reliable_checkpoint(years)
    found = find_patterns(years.select("text").distinct(), patterns)
    whole = years.join(found, "text").groupBy("pattern", "year").agg(F.sum("rows").alias("rows"), F.sum("volume").alias("volume"))
    return whole.select("pattern", "year", "rows", (F.col("volume").cast("double") / F.col("rows")).alias("avg_volume"))


def word_family_volume(spark: SparkSession, tables_dir: str, words: list[str] | None = None) -> DataFrame:
    """Mean volume by year of all grams that contain each of many words, those of the dictionary by default."""
    if words is None:
        patterns = read_table(spark, tables_dir, "word_lists").where("list = 'dictionary'").select("word")
    else:
        patterns = spark.createDataFrame([(w,) for w in words], "word string")
    patterns = patterns.where("word != ''").select(F.lower("word").alias("pattern")).distinct()
    return family_volumes(load_ngrams(spark, tables_dir), patterns)


def cheapest_cut(levels: np.ndarray, stretch_cost: float = 1.0) -> tuple[float, list[int]]:
    """The least cost of cutting ``levels`` into stretches, and where all but the first one start.

    A stretch costs ``stretch_cost`` plus the squared differences of its levels from their mean. The
    best cut up to each place is found from those before it.
    """
    levels = levels - levels.mean()
    n = len(levels)
    sums, squares = np.concatenate([[0], np.cumsum(levels)]), np.concatenate([[0], np.cumsum(levels**2)])
    best, start = np.zeros(n + 1), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        length = end - np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / length
        cost = best[:end] + stretch_cost + np.maximum(spread, 0)
        start[end] = cost.argmin()
        best[end] = cost[start[end]]
    cuts, at = [], start[n]
    while at:
        cuts.append(int(at))
        at = start[at]
    return float(best[n]), cuts[::-1]


def turning_points(unigrams: DataFrame) -> DataFrame:
    """(word, years, cost, turning_years): the years from which each lower-cased word has a new level.

    A level is the logarithm of a year's volume. There is one value for each word and year, so even the
    most frequent word is a short list.
    """
    totals = unigrams.groupBy(F.lower("gram").alias("word"), "year").agg(F.sum("volume_count").alias("volume")).where("volume > 0")
    level = F.struct("year", F.ln(F.col("volume").cast("double")).alias("level"))
    words = totals.groupBy("word").agg(F.sort_array(F.collect_list(level)).alias("levels"))

    @F.pandas_udf("cost double, turning_years array<int>")
    def cut(years: pd.Series, levels: pd.Series) -> pd.DataFrame:
        found = [cheapest_cut(np.asarray(x, float)) for x in levels]
        return pd.DataFrame({"cost": [c for c, _ in found], "turning_years": [[int(y[i]) for i in cuts] for y, (_, cuts) in zip(years, found)]})

    cuts = words.select("word", F.size("levels").cast("long").alias("years"), cut("levels.year", "levels.level").alias("cut"))
    return cuts.select("word", "years", "cut.cost", "cut.turning_years")


def word_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The years in which the use of each word jumps to a new level."""
    return turning_points(read_table(spark, tables_dir, "ngram_unigrams"))


_ROWS_SQL = """
SELECT gram, 1 AS n, year, volume_count FROM ngram_unigrams WHERE year IS NOT NULL AND volume_count IS NOT NULL
UNION ALL
SELECT word1 || ' ' || word2, 2, year, volume_count FROM ngram_bigrams WHERE year IS NOT NULL AND volume_count IS NOT NULL
"""

LOAD_NGRAMS_SQL = f"SELECT gram, n::INTEGER AS n, year, volume_count FROM ({_ROWS_SQL})"

TAG_SUBSTRINGS_SQL = f"""
SELECT gram, year, volume_count, p.pattern
FROM ({_ROWS_SQL}) r, (VALUES ('nu'), ('die'), ('kla')) p(pattern)
WHERE contains(lower(r.gram), p.pattern)
"""

NGRAM_PATTERN_AVG_SQL = f"SELECT year, pattern, avg(volume_count) AS avg_volume FROM ({TAG_SUBSTRINGS_SQL}) GROUP BY 1, 2"

NGRAM_VOLUME_STDDEV_SQL = """
SELECT stddev_pop(volume_count::DOUBLE) AS stddev FROM (
  SELECT volume_count FROM ngram_unigrams UNION ALL SELECT volume_count FROM ngram_bigrams
) WHERE volume_count IS NOT NULL
"""

NGRAM_VOLUME_BY_YEAR_SQL = f"""
SELECT year, n::INTEGER AS n, sum(volume_count)::BIGINT AS total_volume, count(*)::BIGINT AS rows
FROM ({_ROWS_SQL}) GROUP BY 1, 2
"""

NGRAM_TOP_GRAMS_BY_YEAR_SQL = f"""
SELECT year, rank::INTEGER AS rank, gram, volume_count FROM (
  SELECT year, gram, volume_count, row_number() OVER (PARTITION BY year ORDER BY volume_count DESC, gram) AS rank
  FROM (SELECT year, gram, max(volume_count) AS volume_count FROM ngram_unigrams
        WHERE year IS NOT NULL AND volume_count IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= {TOP_GRAMS}
"""


def write_ngrams(spark: SparkSession, tables_dir: str, out_path: str, quarantine_path: str) -> None:
    """Write the unified n-gram rows and the rows set aside for a null year or volume."""
    write_rows_and_quarantine(
        _unified(spark, tables_dir),
        split_ngrams,
        lambda rows: rows.write.mode("overwrite").parquet(out_path),
        quarantine_path,
    )


def bigram_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(first, second, n, pmi): how much more often two words stand together than by chance.

    ``pmi`` is log2(n * total / (uses of the first word * uses of the second)). The word totals come
    from the pair counts, so a word with very many bigrams is never gathered in one task.
    """
    rows = read_table(spark, tables_dir, "ngram_bigrams").where(F.col("match_count") > 0)
    pairs = rows.groupBy(F.lower("word1").alias("first"), F.lower("word2").alias("second")).agg(F.sum("match_count").alias("n"))
    firsts = pairs.groupBy(F.col("first").alias("_first")).agg(F.sum("n").alias("_f"))
    seconds = pairs.groupBy(F.col("second").alias("_second")).agg(F.sum("n").alias("_s"))
    total = rows.select(F.sum("match_count")).scalar()
    joined = pairs.join(firsts, F.col("first").eqNullSafe(F.col("_first"))).join(seconds, F.col("second").eqNullSafe(F.col("_second")))
    return joined.select("first", "second", "n", F.round(F.log2((F.col("n") / F.col("_f")) * (total / F.col("_s"))), 6).alias("pmi"))


BIGRAM_ASSOCIATION_SQL = """
WITH p AS (SELECT lower(word1) AS first, lower(word2) AS second, sum(match_count) AS n
           FROM ngram_bigrams WHERE match_count > 0 GROUP BY 1, 2)
SELECT first, second, n::BIGINT AS n,
       round(log2((n / sum(n) OVER (PARTITION BY first)) * (sum(n) OVER () / sum(n) OVER (PARTITION BY second))), 6) AS pmi
FROM p
"""


WORD_FAMILY_VOLUME_SQL = f"""
SELECT pattern, year, count(*) AS rows, avg(volume_count) AS avg_volume
FROM ({_ROWS_SQL}) r JOIN (SELECT DISTINCT lower(word) AS pattern FROM word_lists WHERE list = 'dictionary' AND word <> '') p ON contains(lower(r.gram), p.pattern)
GROUP BY ALL
"""
