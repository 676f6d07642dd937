"""Search for phrases in job descriptions by a stored index of words and their positions.

The index holds, for each word and description, the places where the word stands. It is sorted by word,
so a search reads only the parts of the files that can hold its words, and no description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import word_tokens
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

PHRASES = ("401(k)", "full-time", "ability to", "the account", "account manager", "application analyst", "data analysis")
INDEX = "word string, row long, id string, positions array<int>"


def write_phrase_index(postings: DataFrame, path: str) -> None:
    """Writes the places, from 0, of each word in each row of ``postings (id, description)``.

    A frequent word has one short row for each description, never one long list, and its rows are
    spread over several files.
    """
    rows = postings.where("description is not null").select("id", F.monotonically_increasing_id().alias("row"), word_tokens("description").alias("words"))
    places = rows.select("row", "id", F.posexplode("words").alias("position", "word")).groupBy("word", "row", "id")
    index = places.agg(F.sort_array(F.collect_list("position")).alias("positions"))
    index.repartitionByRange("word", "row").sortWithinPartitions("word", "row").write.parquet(path)


def search_phrases(spark: SparkSession, path: str, phrases: tuple[str, ...]) -> DataFrame:
    """(phrase, id, hits, first_position) for the postings of an index that hold each phrase word for word.

    Phrases are split into words as the descriptions are; one without words is found nowhere. Of each
    word the places are moved back by its place in the phrase, so the phrase stands where all agree.
    """
    wanted = [(p,) for p in dict.fromkeys(phrases)]
    asked = spark.createDataFrame(wanted, "phrase string").select("phrase", word_tokens("phrase").alias("words"))
    asked = asked.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
    words = [r[0] for r in asked.select("word").distinct().collect()]
    found = spark.read.schema(INDEX).parquet(path).where(F.col("word").isin(words)).join(F.broadcast(asked), "word")
    starts = F.transform("positions", lambda x: x - F.col("place"))
    rows = found.groupBy("phrase", "length", "row", "id").agg(F.collect_list(starts).alias("starts")).where("size(starts) = length")
    common = F.aggregate("starts", F.get("starts", F.lit(0)), lambda a, x: F.array_intersect(a, x))
    rows = rows.select("phrase", "id", common.alias("at")).where("size(at) > 0")
    return rows.groupBy("phrase", "id").agg(F.sum(F.size("at")).alias("hits"), F.min(F.array_min("at")).alias("first_position"))


def posting_phrase_search(spark: SparkSession, tables_dir: str, phrases: tuple[str, ...] = PHRASES, index: str | None = None) -> DataFrame:
    """Job postings that contain given phrases; ``index`` names a stored index, else one is built."""
    if index is None:
        index = new_work_dir(spark, "phrase-index")
        write_phrase_index(read_table(spark, tables_dir, "job_postings"), index)
    return search_phrases(spark, index, phrases)
