"""Results of several jobs over one folder of tables, gathered in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import NGRAM_PATTERNS
from quarry.plans import flags, ngrams, songs, tweets, weather, words


def job_overview(
    spark: SparkSession,
    tables_dir: str,
    first_year: int = songs.YEAR_LO,
    last_year: int = songs.YEAR_HI,
    flag: str = flags.KEEP_FLAG,
    patterns: tuple[str, ...] = NGRAM_PATTERNS,
) -> DataFrame:
    """(job, item, value): word counts, yearly temperature maxima, sentiment counts, the number of songs
    of some years, averages of flagged records, and n-gram volumes by year and pattern."""

    def results(job: str, rows: DataFrame, item: Column, value: str) -> DataFrame:
        return rows.select(F.lit(job).alias("job"), item.alias("item"), F.col(value).cast("double").alias("value"))

    signs = tweets.sentiment_counts(spark, tables_dir).unpivot([], ["positive", "negative"], "sign", "n")
    found = songs.songs_in_year_range(spark, tables_dir, first_year, last_year).agg(F.count(F.lit(1)).alias("n"))
    parts = [
        results("word_count", words.word_count(spark, tables_dir), F.col("word"), "n"),
        results("max_temperature_by_year", weather.max_temperature_by_year(spark, tables_dir), F.col("year"), "max_temp"),
        results("sentiment_counts", signs, F.col("sign"), "n"),
        results("songs_in_year_range", found, F.lit("songs"), "n"),
        results("flag_combo_avg", flags.flag_combo_avg(spark, tables_dir, flag), F.col("combo"), "avg_value"),
        results("ngram_pattern_avg", ngrams.ngram_pattern_avg(spark, tables_dir, patterns), F.concat_ws(" ", F.col("year").cast("string"), "pattern"), "avg_volume"),
    ]
    return reduce(DataFrame.unionByName, parts)
