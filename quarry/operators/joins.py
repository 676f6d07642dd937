"""Joins against word lists and other small sides, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Small sides (word lists, stem maps, stream batches) are broadcast only within both bounds.
# Beyond them a join falls back to a shuffle join, which handles any size.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_size(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """(rows, bytes) of ``df``, reading at most ``max_rows + 1`` rows. Bytes are the JSON length of
    each row, which overstates the in-memory size, so a side that fits is proven to fit."""
    row = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))), F.lit(0)).alias("bytes"),
    ).first()
    return int(row["rows"]), int(row["bytes"])


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    rows, size = broadcast_size(df, max_rows)
    return rows <= max_rows and size <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes,
    else unchanged. The check stops reading after ``max_rows + 1`` rows."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def word_set(words: DataFrame, word: str = "word") -> DataFrame:
    """Distinct non-null, non-empty words, as a one-column table named ``word``."""
    return words.select(F.col(word).alias("word")).where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def lexicon_join(tokens: DataFrame, lexicon: DataFrame, on: str = "word") -> DataFrame:
    """Token rows joined to every matching lexicon row; duplicate lexicon rows multiply."""
    return tokens.join(bounded_broadcast(lexicon), on, "inner")


def mark_stopwords(tokens: DataFrame, stopwords: DataFrame, on: str = "word") -> DataFrame:
    """Tokens with ``is_stopword`` set from an exact match with the stop list."""
    stop = word_set(stopwords, on).withColumn("is_stopword", F.lit(True))
    return tokens.join(bounded_broadcast(stop), on, "left").withColumn(
        "is_stopword", F.coalesce(F.col("is_stopword"), F.lit(False))
    )


def cogroup_words(tokens: DataFrame, dictionary: DataFrame, key: str = "id", on: str = "word") -> DataFrame:
    """Per word of either side: ``ids`` of every token occurrence (sorted, repeats kept, empty when
    none) and ``dictionary_copies``, the number of dictionary rows holding it.

    Occurrences are first counted per (word, id), so a word used many times by one posting moves
    through the shuffle as one row.
    """
    per_id = tokens.groupBy(on, key).agg(F.count(F.lit(1)).alias("_n"))
    token_side = per_id.groupBy(on).agg(
        F.array_sort(F.collect_list(F.struct(F.col(key).alias("id"), F.col("_n").cast("int").alias("n")))).alias("_ids")
    ).select(on, F.flatten(F.transform("_ids", lambda x: F.array_repeat(x["id"], x["n"]))).alias("ids"))
    dict_side = (
        dictionary.where(F.col(on).isNotNull() & (F.col(on) != ""))
        .groupBy(on)
        .agg(F.count(F.lit(1)).alias("dictionary_copies"))
    )
    return token_side.join(dict_side, on, "full").select(
        on,
        F.coalesce(F.col("ids"), F.array().cast("array<string>")).alias("ids"),
        F.coalesce(F.col("dictionary_copies"), F.lit(0)).cast("bigint").alias("dictionary_copies"),
    )
