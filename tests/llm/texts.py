"""Small made-up documents for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed: int = 3, count: int = 60) -> list[tuple]:
    """Random prose with exact and near copies, shared passages, and null, empty and very long texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    sentence = lambda n: " ".join(rng.choices(vocabulary, k=n)).capitalize() + "."
    passage = sentence(90)
    texts: list[str | None] = [None, "", "   \n\t", "Word", "one two", "a " * 700, "x" * 900, "\n\n.\n", "Ünïcödé 漢字 🙂 text here."]
    while len(texts) < count:
        kind = rng.random()
        old = rng.choice(texts) or ""
        if kind < 0.15:
            texts.append(old)
        elif kind < 0.35 and old.strip():
            words = old.split(" ")
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        elif kind < 0.5:
            texts.append(f"{sentence(rng.randint(1, 40))}\n{passage}\n{sentence(rng.randint(1, 40))}")
        else:
            texts.append("\n".join(sentence(rng.randint(1, 60)) for _ in range(rng.randint(1, 5))))
    texts.append(" ".join(rng.choices(vocabulary, k=20_000)))
    return [(i, t, rng.choice(["en", None]), rng.choice(["web", "web", "books", None]), None if t is None else len(t)) for i, t in enumerate(texts)]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rows with two more columns whose names operators also use for results."""
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, COLUMNS).withColumns({"n_words": F.lit("other"), "key": F.lit(None).cast("int")}).repartition(3)


def table(spark: SparkSession, *texts: str | None) -> DataFrame:
    return frame(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
