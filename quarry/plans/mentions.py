"""Influence of accounts, and how close-knit they are, by who mentions whom (table ``tweets``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint
from quarry.sources.tables import read_table

DAMPING = 0.85
ROUNDS = 20


def mention_links(tweets: DataFrame) -> DataFrame:
    """Distinct (source, target): lowercased handles and the other accounts that their messages mention."""
    found = F.explode(F.regexp_extract_all("text", F.lit("@([A-Za-z0-9_]+)"), F.lit(1)))
    links = tweets.where("handle is not null").select(F.lower("handle").alias("source"), found.alias("target"))
    return links.select("source", F.lower("target").alias("target")).where("source != target").distinct()


def rank_accounts(links: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """(handle, rank, mentioned_by) of all accounts of distinct links, after ``rounds`` rounds.

    Each account passes its rank on in equal parts to those it links to; accounts that link to nobody
    pass theirs on to all. Ranks are checkpointed every round, so plans stay short and a lost executor
    costs one round.
    """
    links = reliable_checkpoint(links)
    ends = F.explode(F.array(
        F.struct(F.col("source").alias("handle"), F.lit(1).alias("out"), F.lit(0).alias("into")),
        F.struct(F.col("target").alias("handle"), F.lit(0).alias("out"), F.lit(1).alias("into")),
    ))
    accounts = links.select(ends.alias("e")).groupBy("e.handle").agg(F.sum("e.out").alias("out"), F.sum("e.into").alias("mentioned_by"))
    accounts = reliable_checkpoint(accounts)
    total = accounts.count()
    ranks = accounts.withColumn("rank", F.lit(1.0) / F.lit(total))
    for _ in range(rounds):
        idle = ranks.select(F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("rank"))), F.lit(0.0))).scalar()
        parts = ranks.where("out > 0").select(F.col("handle").alias("source"), (F.col("rank") / F.col("out")).alias("part"))
        passed = links.join(parts, "source").groupBy(F.col("target").alias("handle")).agg(F.sum("part").alias("passed"))
        rank = F.lit((1 - damping) / max(total, 1)) + damping * (F.coalesce("passed", F.lit(0.0)) + idle / F.lit(total))
        ranks = reliable_checkpoint(ranks.join(passed, "handle", "left").select("handle", "out", "mentioned_by", rank.alias("rank")))
    return ranks.select("handle", "rank", "mentioned_by")


def mention_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts ranked by mentions from accounts that are themselves much mentioned."""
    return rank_accounts(mention_links(read_table(spark, tables_dir, "tweets")))


def circles(links: DataFrame) -> DataFrame:
    """(handle, contacts, circles, closeness) of all accounts of distinct links, whatever their direction.

    Each contact is listed at the one of its two accounts that has fewer contacts. However popular an
    account is, few are then listed at it, and only pairs of these are looked up.
    """
    pairs = reliable_checkpoint(links.select(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).distinct())
    contacts = pairs.select(F.explode(F.array("a", "b")).alias("handle")).groupBy("handle").agg(F.count(F.lit(1)).alias("contacts"))
    contacts = reliable_checkpoint(contacts)
    known = lambda side: contacts.select(F.col("handle").alias(side), F.struct("contacts", "handle").alias(f"_{side}"))
    ranked = pairs.join(known("a"), "a").join(known("b"), "b")
    listed = reliable_checkpoint(ranked.select(F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high")))
    wedges = listed.join(listed.select("low", F.col("high").alias("top")), "low").where("high < top")
    closed = wedges.join(listed.select(F.col("low").alias("high"), F.col("high").alias("top")), ["high", "top"])
    found = closed.select(F.explode(F.array("low.handle", "high.handle", "top.handle")).alias("handle")).groupBy("handle").agg(F.count(F.lit(1)).alias("circles"))
    most = F.col("contacts") * (F.col("contacts") - 1) / 2
    whole = contacts.join(found, "handle", "left").select("handle", "contacts", F.coalesce("circles", F.lit(0)).cast("long").alias("circles"))
    return whole.withColumn("closeness", F.try_divide("circles", most))


def mention_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of an account's contacts are in contact with each other."""
    return circles(mention_links(read_table(spark, tables_dir, "tweets")))


MENTION_CIRCLES_SQL = r"""
WITH links AS (
  SELECT DISTINCT lower(handle) AS a, lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS b FROM tweets WHERE handle IS NOT NULL
), pairs AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
contacts AS (SELECT a AS handle, count(*) AS contacts FROM pairs GROUP BY a),
found AS (
  SELECT x.a AS handle, count(*) AS circles FROM pairs x JOIN pairs y ON x.a = y.a AND x.b < y.b JOIN pairs z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT handle, contacts, coalesce(circles, 0)::BIGINT AS circles, CASE WHEN contacts > 1 THEN coalesce(circles, 0) / (contacts * (contacts - 1) / 2) END AS closeness
FROM contacts LEFT JOIN found USING (handle)
"""
