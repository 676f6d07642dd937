"""Edit distances and nearest-dictionary-word search.

The dictionary travels to the tasks as one sorted array, produced by a scalar subquery that Spark
runs once and broadcasts, so each distinct word is compared with every dictionary word inside one
task and no pair table is ever shuffled. Dictionaries larger than ``MAX_DICTIONARY_PASS`` words are
split into hash chunks that each fit; every chunk is one pass, and the best match over all passes
is kept, so the result stays exact with no cap on candidates.

Distances are Spark's built-in ``levenshtein``: unit-cost insert, delete and substitute over
Unicode code points, case-sensitive, no transpositions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import word_set
from quarry.session import default_parallelism

MAX_DICTIONARY_PASS = 500_000
MAX_PASS_BYTES = 64 * 1024 * 1024

# First pass bound for the nearest-word search.
NEAR_DISTANCE = 2

# Longest word whose near pairs are found by leaving out characters: the keys grow with its square.
MAX_LEFT_OUT = 16


def _dictionary_chunks(dictionary: DataFrame, max_words: int) -> list[DataFrame]:
    words = word_set(dictionary)
    stats = words.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("word")), F.lit(0)).alias("b")).first()
    chunks = max(1, math.ceil(stats["n"] / max_words), math.ceil(stats["b"] / MAX_PASS_BYTES))
    if chunks == 1:
        return [words]
    part = F.pmod(F.xxhash64("word"), F.lit(chunks))
    return [words.where(part == i) for i in range(chunks)]


def _distinct_words(words: DataFrame, word: str) -> DataFrame:
    # The empty word is kept: it is corrected to a shortest dictionary word.
    return words.select(F.col(word).alias("word")).where(F.col("word").isNotNull()).distinct()


def _spread(words: DataFrame) -> DataFrame:
    # The distinct words are few bytes but much CPU: spread them over all cores explicitly, since
    # adaptive execution would otherwise merge the small shuffle output into very few tasks.
    spark = words.sparkSession
    return words.repartition(default_parallelism(spark) * 2)


def _with_dictionary(words: DataFrame, chunk: DataFrame) -> DataFrame:
    return words.withColumn("_dict", chunk.select(F.array_sort(F.collect_list("word"))).scalar())


def edit_distance_pairs(words: DataFrame, dictionary: DataFrame, word: str = "word", max_words: int = MAX_DICTIONARY_PASS) -> DataFrame:
    """(word, candidate, distance) for every distinct word and every dictionary word."""
    distinct = _spread(_distinct_words(words, word))
    out = None
    for chunk in _dictionary_chunks(dictionary, max_words):
        pairs = _with_dictionary(distinct, chunk).select(
            F.col("word"),
            F.inline(
                F.transform(
                    "_dict",
                    lambda d: F.struct(d.alias("candidate"), F.levenshtein(F.col("word"), d).alias("distance")),
                )
            ),
        )
        out = pairs if out is None else out.unionByName(pairs)
    return out.select("word", "candidate", F.col("distance").cast("int"))


def nearest_word(words: DataFrame, dictionary: DataFrame, word: str = "word", max_words: int = MAX_DICTIONARY_PASS) -> DataFrame:
    """(word, correction, distance): the dictionary word at least edit distance from each distinct
    word; ties go to the smallest word in byte order. No distance cap. An empty dictionary gives
    no rows.
    """
    distinct = _spread(_distinct_words(words, word))
    best_per_chunk = []
    for chunk in _dictionary_chunks(dictionary, max_words):
        near = F.array_min(
            F.filter(
                F.transform(
                    "_dict",
                    lambda d: F.struct(
                        F.levenshtein(F.col("word"), d, NEAR_DISTANCE).alias("distance"), d.alias("correction")
                    ),
                ),
                lambda s: s["distance"] >= 0,
            )
        )
        full = F.array_min(
            F.transform(
                "_dict",
                lambda d: F.struct(F.levenshtein(F.col("word"), d).alias("distance"), d.alias("correction")),
            )
        )
        # Bounded distances are cheap (a length check, then a band of the table). Every dictionary
        # word within the bound is found, so when one exists the least distance and its ties are
        # exact; only words with no near candidate pay for full distances.
        best = F.coalesce(near, full)
        # Filter on the dictionary, not on the result: a filter on the result would be pushed
        # below the repartition and compute every distance twice, before the words are spread.
        with_dict = _with_dictionary(distinct, chunk).where(F.size("_dict") > 0)
        best_per_chunk.append(with_dict.select("word", best.alias("best")))
    if len(best_per_chunk) == 1:
        result = best_per_chunk[0]
    else:
        union = best_per_chunk[0]
        for other in best_per_chunk[1:]:
            union = union.unionByName(other)
        result = union.groupBy("word").agg(F.min("best").alias("best"))
    return result.select("word", F.col("best.correction").alias("correction"), F.col("best.distance").cast("int").alias("distance"))


def _without_one(text: Column) -> Column:
    """Every string that leaves out one character of ``text``."""
    return F.transform(F.split(text, ""), lambda _, i: F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.char_length(text))))


def _pieces(text: Column, length: Column, shifts: range) -> Column:
    """The three pieces of a word of ``length`` characters, cut from ``text`` with each shift."""
    third = F.floor(length / 3).cast("int")
    size = lambda i: third if i < 2 else length - 2 * third
    # A start before the first character would count from the end, so it is moved to the first.
    return F.array(*(
        F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(text, F.greatest(third * i + 1 + shift, F.lit(1)), size(i)).alias("part"))
        for i in range(3) for shift in shifts
    ))


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, variant, distance, n, variant_n): all pairs of distinct words ``(word, n)`` that are one or
    two edits apart, the one with the greater ``n`` first.

    Words that near agree once up to two characters are left out of each, which finds the pairs of short
    words. Longer words are cut into three pieces, of which two edits leave one whole and at most two
    places away. So only words that share such a key are compared, never all pairs.
    """
    length = F.char_length("word")
    one = _without_one(F.col("word"))
    left_out = F.array_distinct(F.concat(F.array("word"), one, F.flatten(F.transform(one, _without_one))))
    short = words.where(length <= MAX_LEFT_OUT).select("word", "n", F.explode(left_out).alias("key"))
    # Words of up to two characters less meet the longer ones here.
    long = words.where(length > MAX_LEFT_OUT - NEAR_DISTANCE)
    whole = long.select("word", "n", F.explode(_pieces(F.col("word"), length, range(1))).alias("key"))
    sizes = F.array(*(_pieces(F.col("word"), length + d, range(-2, 3)) for d in range(-2, 3)))
    moved = long.select("word", "n", F.explode(F.array_distinct(F.flatten(sizes))).alias("key"))

    def meet(a: DataFrame, b: DataFrame) -> DataFrame:
        b = b.select(F.col("word").alias("variant"), F.col("n").alias("variant_n"), F.col("key").alias("_key"))
        first = (F.col("n") > F.col("variant_n")) | ((F.col("n") == F.col("variant_n")) & (F.col("word") < F.col("variant")))
        return a.join(b, (F.col("key") == F.col("_key")) & first).select("word", "variant", "n", "variant_n")

    pairs = meet(short, short).unionByName(meet(whole, moved)).distinct()
    measured = pairs.withColumn("distance", F.levenshtein("word", "variant", NEAR_DISTANCE))
    return measured.where("distance > 0").select("word", "variant", "distance", "n", "variant_n")
