"""Jobs on separated text files: messages, postings and provider services, with plain word lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import postings, providers, tweets
from quarry.sources.tables import COLUMNS
from quarry.sources.text import scan_delimited, scan_word_list

SERVICES = ", ".join([*(f"{c} string" for c in providers.TEXT_COLUMNS), *(f"{c} double" for c in providers.MEASURES)])


def read_word_lists(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(list, word) from one plain file for each list, one word per line."""
    return reduce(DataFrame.unionByName, (scan_word_list(spark, path).select(F.lit(name).alias("list"), "word") for name, path in paths.items()))


def separated_files_overview(
    spark: SparkSession, messages: str, descriptions: str, services: str, word_lists: dict[str, str], message_separator: str = "|", separator: str = "\t"
) -> DataFrame:
    """(job, item, value): sentiment counts, words of cleaned descriptions, and means of scaled measures.

    ``messages``, ``descriptions`` and ``services`` are paths of files without header or quotes. Empty
    fields are null, short lines are filled up with null, and more fields than expected are ignored.
    """
    lists = read_word_lists(spark, word_lists)
    signs = tweets.count_by_sign(tweets.scores(scan_delimited(spark, messages, message_separator, COLUMNS["tweets"]), lists))
    signs = signs.unpivot([], ["positive", "negative"], "item", "value")
    cleaned = postings.clean_words(postings.Inputs(scan_delimited(spark, descriptions, separator, COLUMNS["job_postings"]), lists))
    words = cleaned.groupBy(F.col("word").alias("item")).agg(F.sum("n").alias("value"))
    scaled = providers.normalize(providers.data_rows(scan_delimited(spark, services, separator, SERVICES)))
    names = [f"norm_{m}" for m in providers.MEASURES]
    means = scaled.agg(*(F.avg(c).alias(c) for c in names)).unpivot([], names, "item", "value")
    parts = {"sentiment_counts": signs, "clean_descriptions": words, "minmax_normalize": means}
    return reduce(DataFrame.unionByName, (rows.select(F.lit(job).alias("job"), "item", F.col("value").cast("double").alias("value")) for job, rows in parts.items()))
