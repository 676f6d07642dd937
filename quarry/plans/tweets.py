"""Lexicon sentiment and hashtag statistics over short messages (tables ``tweets``,
``word_lists``).

Message text is split at space, double quote, comma, parentheses, asterisk, LF and CR and
lowercased; other punctuation and ``#`` stay in tokens. A message key is the id followed directly
by the date text; rows with equal keys pool. The lexicon is the ``good`` list (+1) and the ``bad``
list (-1) of ``word_lists``, entries used exactly as stored, duplicates kept: each token adds the
score of every lexicon row equal to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import word_tokens
from quarry.operators.joins import bounded_broadcast, lexicon_join
from quarry.sources.sinks import write_split
from quarry.sources.tables import read_table

GOOD_LIST, BAD_LIST = "good", "bad"
DISTINCT_RSD = 0.01
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def lexicon(word_lists: DataFrame, good: str = GOOD_LIST, bad: str = BAD_LIST) -> DataFrame:
    """(word, score): +1 for each row of the good list, -1 for each row of the bad list."""
    return word_lists.where(F.col("list").isin(good, bad) & F.col("word").isNotNull()).select(
        "word", F.when(F.col("list") == good, F.lit(1)).otherwise(F.lit(-1)).alias("score")
    )


def message_key(id_col: str = "id", date_col: str = "date") -> Column:
    """The id followed directly by the date text; null when either is null."""
    return F.concat(F.col(id_col), F.col(date_col))


def utc_day(date_col: str = "date") -> Column:
    """Calendar day in UTC of a 'Www Mmm dd HH:mm:ss +zzzz yyyy' date text; null if it does not parse.

    The weekday is checked by name only. The day comes from epoch seconds, so the session time
    zone plays no part.
    """
    c = F.col(date_col)
    weekday_ok = F.substring(c, 1, 4).isin(*[f"{d} " for d in WEEKDAYS])
    ts = F.try_to_timestamp(F.substr(c, F.lit(5)), F.lit("MMM dd HH:mm:ss Z yyyy"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.when(weekday_ok, day)


def keyed_messages(tweets: DataFrame) -> DataFrame:
    """Messages that take part in scoring: non-null id, date and text, with ``msg_key``."""
    return tweets.where(F.col("id").isNotNull() & F.col("date").isNotNull() & F.col("text").isNotNull()).withColumn(
        "msg_key", message_key()
    )


def matches(tweets: DataFrame, word_lists: DataFrame) -> DataFrame:
    """(msg_key, word, score): every token occurrence and matching lexicon row."""
    tokens = keyed_messages(tweets).select("msg_key", F.explode(word_tokens("text")).alias("word"))
    return lexicon_join(tokens, lexicon(word_lists)).select("msg_key", "word", "score")


def _key_scores(tweets: DataFrame, word_lists: DataFrame, row_cols: dict[str, Column] | None = None, *carry: Column) -> DataFrame:
    """(msg_key, score, hits, carried aggregates) for every key: ``score`` sums the lexicon rows its
    tokens match and ``hits`` counts them.

    Messages are read once: each is exploded to its tokens (a message without tokens keeps one
    row), left-joined to the lexicon (broadcast after a size check) and aggregated by key, all in
    generated code with one shuffle. ``row_cols`` are per-message values computed before the
    explode (they may use the message's token array ``_tokens``), for the ``carry`` aggregates.
    """
    row_cols = row_cols or {}
    msgs = keyed_messages(tweets).withColumn("_tokens", word_tokens("text"))
    msgs = msgs.select("msg_key", "_tokens", *[e.alias(n) for n, e in row_cols.items()])
    per_word = lexicon(word_lists).groupBy("word").agg(
        F.sum("score").cast("bigint").alias("net"), F.count(F.lit(1)).alias("rows")
    )
    tokens = msgs.select("msg_key", *row_cols, F.explode_outer("_tokens").alias("word"))
    joined = tokens.join(bounded_broadcast(per_word), "word", "left")
    return joined.groupBy("msg_key").agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast("bigint").alias("score"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("hits"),
        *carry,
    )


def scores(tweets: DataFrame, word_lists: DataFrame) -> DataFrame:
    """(msg_key, score) for keys with at least one match: an inner join with the broadcast lexicon
    drops unmatched tokens before the one aggregation by key."""
    return matches(tweets, word_lists).groupBy("msg_key").agg(F.sum("score").cast("bigint").alias("score"))


def all_key_scores(tweets: DataFrame, word_lists: DataFrame, row_cols: dict[str, Column] | None = None, *carry: Column) -> DataFrame:
    """(msg_key, score, carried aggregates) for every key, 0 when nothing matches."""
    return _key_scores(tweets, word_lists, row_cols, *carry).drop("hits")


def label(score: Column | str) -> Column:
    c = F.col(score) if isinstance(score, str) else score
    return F.when(c > 0, F.lit("positive")).when(c < 0, F.lit("negative")).otherwise(F.lit("neutral"))


def _word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_lists")


def lexicon_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence that matches a lexicon row, with its score."""
    return matches(_tweets(spark, tables_dir), _word_lists(spark, tables_dir)).select(
        "msg_key", "word", F.col("score").cast("int")
    )


def tweet_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of lexicon scores per message key, for keys with a match."""
    return scores(_tweets(spark, tables_dir), _word_lists(spark, tables_dir))


def count_by_sign(key_scores: DataFrame) -> DataFrame:
    """One row: keys with a positive and with a negative score."""
    return key_scores.agg(
        F.count_if(F.col("score") > 0).alias("positive"), F.count_if(F.col("score") < 0).alias("negative")
    )


def sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of message keys with a positive and with a negative score."""
    return count_by_sign(tweet_scores(spark, tables_dir))


def write_sentiment_counts(spark: SparkSession, tables_dir: str, positive_path: str, negative_path: str) -> None:
    """Write the positive and the negative count to two outputs, computed in one pass."""
    counts = sentiment_counts(spark, tables_dir)
    write_split(
        counts.select(F.inline(F.array(
            F.struct(F.lit("positive").alias("kind"), F.col("positive").alias("n")),
            F.struct(F.lit("negative").alias("kind"), F.col("negative").alias("n")),
        ))),
        {positive_path: F.col("kind") == "positive", negative_path: F.col("kind") == "negative"},
        columns=["n"],
        mode="overwrite",
    )


def tweet_sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and label (positive, negative, neutral) for every message key."""
    s = all_key_scores(_tweets(spark, tables_dir), _word_lists(spark, tables_dir))
    return s.select("msg_key", "score", label("score").alias("label"))


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and neutral message keys per UTC day."""
    s = all_key_scores(_tweets(spark, tables_dir), _word_lists(spark, tables_dir), {"day": utc_day("date")}, F.min("day").alias("day"))
    return (
        s.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count_if(F.col("score") > 0).alias("positive"),
            F.count_if(F.col("score") < 0).alias("negative"),
            F.count_if(F.col("score") == 0).alias("neutral"),
        )
    )


def handle_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and neutral message keys per author handle.

    A key's handles are collected with its score (a key has very few), then each handle counts
    the key once.
    """
    s = all_key_scores(
        _tweets(spark, tables_dir), _word_lists(spark, tables_dir), {"handle": F.col("handle")}, F.collect_set("handle").alias("handles")
    )
    return (
        s.select("score", F.explode("handles").alias("handle"))
        .groupBy("handle")
        .agg(
            F.count_if(F.col("score") > 0).alias("positive"),
            F.count_if(F.col("score") < 0).alias("negative"),
            F.count_if(F.col("score") == 0).alias("neutral"),
        )
    )


def hashtags(tweets: DataFrame) -> DataFrame:
    """(id, tag): every token that starts with '#' and has at least one more character."""
    tokens = tweets.where(F.col("text").isNotNull()).select("id", F.explode(word_tokens("text")).alias("tag"))
    return tokens.where(F.col("tag").startswith("#") & (F.length("tag") >= 2))


def count_hashtags(tags: DataFrame) -> DataFrame:
    """(tag, n, messages): occurrences and distinct non-null ids per tag, counted per (tag, id)
    first so the distinct count needs no extra exchange of raw rows."""
    per_id = tags.groupBy("tag", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("tag").agg(F.sum("n").alias("n"), F.count("id").alias("messages"))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct messages of each hashtag."""
    return count_hashtags(hashtags(_tweets(spark, tables_dir)))


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag: message keys using it, and how many of those score positive, negative or 0.

    A key's score is its score over all its rows, as in the labels; a key counts once per tag.
    Tags ride along with the scoring aggregation, so messages are read once.
    """
    s = all_key_scores(
        _tweets(spark, tables_dir),
        _word_lists(spark, tables_dir),
        {"tags": F.filter("_tokens", lambda t: t.startswith("#") & (F.length(t) >= 2))},
        F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags"),
    )
    return (
        s.select("score", F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("score") > 0).alias("positive"),
            F.count_if(F.col("score") < 0).alias("negative"),
            F.count_if(F.col("score") == 0).alias("neutral"),
        )
    )


def tweet_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of lowercased word tokens over all message texts."""
    t = _tweets(spark, tables_dir).where(F.col("text").isNotNull())
    return t.select(F.explode(word_tokens("text")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_handles_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct handles per UTC day (HyperLogLog++)."""
    t = _tweets(spark, tables_dir).where(F.col("handle").isNotNull()).withColumn("day", utc_day("date"))
    return t.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.approx_count_distinct("handle", DISTINCT_RSD).alias("handles")
    )


# Tokens of keyed messages in DuckDB.
_KEYED_SQL = r"""
SELECT id || date AS msg_key, handle, date, regexp_extract_all(lower(text), '[^ ",()*\n\r]+') AS toks
FROM tweets WHERE id IS NOT NULL AND date IS NOT NULL AND text IS NOT NULL
"""

_LEXICON_SQL = f"""
SELECT word, CASE WHEN list = '{GOOD_LIST}' THEN 1 ELSE -1 END AS score
FROM word_lists WHERE list IN ('{GOOD_LIST}', '{BAD_LIST}') AND word IS NOT NULL
"""

LEXICON_MATCHES_SQL = f"""
SELECT k.msg_key, k.word, l.score::INTEGER AS score
FROM (SELECT msg_key, unnest(toks) AS word FROM ({_KEYED_SQL})) k JOIN ({_LEXICON_SQL}) l ON k.word = l.word
"""

TWEET_SCORES_SQL = f"SELECT msg_key, sum(score)::BIGINT AS score FROM ({LEXICON_MATCHES_SQL}) GROUP BY msg_key"

SENTIMENT_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE score > 0)::BIGINT AS positive, count(*) FILTER (WHERE score < 0)::BIGINT AS negative
FROM ({TWEET_SCORES_SQL})
"""

_ALL_SCORES_SQL = f"""
SELECT k.msg_key, coalesce(s.score, 0)::BIGINT AS score
FROM (SELECT DISTINCT msg_key FROM ({_KEYED_SQL})) k LEFT JOIN ({TWEET_SCORES_SQL}) s USING (msg_key)
"""

TWEET_SENTIMENT_LABELS_SQL = f"""
SELECT msg_key, score, CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS label
FROM ({_ALL_SCORES_SQL})
"""

_DAY_SQL = "CAST(timezone('UTC', TRY_STRPTIME(date, '%a %b %d %H:%M:%S %z %Y')) AS DATE)"

DAILY_SENTIMENT_SQL = f"""
SELECT day, count(*) FILTER (WHERE score > 0)::BIGINT AS positive, count(*) FILTER (WHERE score < 0)::BIGINT AS negative,
       count(*) FILTER (WHERE score = 0)::BIGINT AS neutral
FROM (SELECT a.msg_key, a.score, d.day FROM ({_ALL_SCORES_SQL}) a
      JOIN (SELECT msg_key, min({_DAY_SQL}) AS day FROM ({_KEYED_SQL}) GROUP BY msg_key) d USING (msg_key))
WHERE day IS NOT NULL GROUP BY day
"""

HANDLE_SENTIMENT_SQL = f"""
SELECT handle, count(*) FILTER (WHERE score > 0)::BIGINT AS positive, count(*) FILTER (WHERE score < 0)::BIGINT AS negative,
       count(*) FILTER (WHERE score = 0)::BIGINT AS neutral
FROM (SELECT DISTINCT msg_key, handle FROM ({_KEYED_SQL}) WHERE handle IS NOT NULL) h JOIN ({_ALL_SCORES_SQL}) a USING (msg_key)
GROUP BY handle
"""

HASHTAG_COUNTS_SQL = r"""
SELECT tag, count(*)::BIGINT AS n, count(DISTINCT id)::BIGINT AS messages FROM (
  SELECT id, unnest(regexp_extract_all(lower(text), '[^ ",()*\n\r]+')) AS tag FROM tweets WHERE text IS NOT NULL
) WHERE starts_with(tag, '#') AND length(tag) >= 2 GROUP BY tag
"""

TWEET_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n FROM (
  SELECT unnest(regexp_extract_all(lower(text), '[^ ",()*\n\r]+')) AS word FROM tweets WHERE text IS NOT NULL
) GROUP BY word
"""

HASHTAG_SENTIMENT_SQL = f"""
SELECT tag, count(*)::BIGINT AS messages, count(*) FILTER (WHERE score > 0)::BIGINT AS positive,
       count(*) FILTER (WHERE score < 0)::BIGINT AS negative, count(*) FILTER (WHERE score = 0)::BIGINT AS neutral
FROM (SELECT DISTINCT msg_key, tag FROM (SELECT msg_key, unnest(toks) AS tag FROM ({_KEYED_SQL}))
      WHERE starts_with(tag, '#') AND length(tag) >= 2) t
JOIN ({_ALL_SCORES_SQL}) a USING (msg_key)
GROUP BY tag
"""
