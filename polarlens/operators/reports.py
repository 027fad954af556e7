"""Ranked per-topic reports: top accounts and top hashtags of extreme tweets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarlens.functions.rules import EXTREME_THRESHOLD, TOP_K
from polarlens.operators.topics import is_extreme


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group under ``order``.

    ``row_number() <= k`` plans as a partial top-k before the shuffle and a
    final one after it, so a group never brings more than ``k`` rows per
    partition into one task, whatever its size.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def extreme_links(scored: DataFrame, links: DataFrame, threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    """Links of extreme tweets with the tweet's author: (tweet_id, conspiracy_id, author_id)."""
    ext = scored.filter(is_extreme(F.col("compound"), threshold)).select(
        F.col("id").alias("tweet_id"), "author_id"
    )
    return links.join(ext, "tweet_id")


def account_extreme_counts(scored: DataFrame, links: DataFrame, accounts: DataFrame,
                           threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    """(conspiracy_id, id, name, screen_name, tweet_count) of known authors.

    Counts are aggregated before the join to accounts, so a prolific author
    reaches the join as one row per topic.  NULL and unknown authors drop out
    at the inner join.
    """
    counts = (
        extreme_links(scored, links, threshold)
        .filter(F.col("author_id").isNotNull())
        .groupBy("conspiracy_id", "author_id")
        .agg(F.count(F.lit(1)).alias("tweet_count"))
    )
    acc = accounts.select(F.col("id").alias("author_id"), "id", "name", "screen_name")
    return counts.join(acc, "author_id").drop("author_id")


def top_accounts(scored: DataFrame, links: DataFrame, accounts: DataFrame, topics: DataFrame,
                 threshold: float = EXTREME_THRESHOLD, k: int = TOP_K) -> DataFrame:
    """Per topic, the ``k`` known accounts with the most extreme tweets.

    Ties go to the smaller account id.
    """
    ranked = top_k(
        account_extreme_counts(scored, links, accounts, threshold),
        ["conspiracy_id"],
        [F.col("tweet_count").desc(), F.col("id").asc()],
        k,
    )
    t = F.broadcast(topics.select(F.col("id").alias("conspiracy_id"), F.col("value").alias("conspiracy")))
    return ranked.join(t, "conspiracy_id").select(
        F.col("conspiracy_id").cast("int"),
        F.col("rank").cast("int"),
        "id",
        "name",
        "screen_name",
        "conspiracy",
        F.col("tweet_count").cast("bigint"),
    )


def hashtag_extreme_uses(scored: DataFrame, links: DataFrame, tweet_hashtags: DataFrame,
                         hashtags: DataFrame, threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    """(conspiracy_id, id, value, usage_count): bridge rows of extreme linked tweets.

    Every hashtag on the tweet counts, related to the topic or not, and a
    repeated bridge row counts again.  Uses are counted per (topic, hashtag)
    before the join to hashtags, so a hot hashtag arrives there once per topic.
    """
    ext = extreme_links(scored, links, threshold).select("tweet_id", "conspiracy_id")
    uses = (
        ext.join(tweet_hashtags, "tweet_id")
        .groupBy("conspiracy_id", "hashtag_id")
        .agg(F.count(F.lit(1)).alias("usage_count"))
    )
    tags = hashtags.select(F.col("id").alias("hashtag_id"), "id", "value")
    return uses.join(tags, "hashtag_id").drop("hashtag_id")


def top_hashtags(scored: DataFrame, links: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame,
                 topics: DataFrame, threshold: float = EXTREME_THRESHOLD, k: int = TOP_K) -> DataFrame:
    """Per topic, the ``k`` hashtags used most on its extreme tweets; ties by id."""
    ranked = top_k(
        hashtag_extreme_uses(scored, links, tweet_hashtags, hashtags, threshold),
        ["conspiracy_id"],
        [F.col("usage_count").desc(), F.col("id").asc()],
        k,
    )
    t = F.broadcast(topics.select(F.col("id").alias("conspiracy_id"), F.col("value").alias("conspiracy")))
    return ranked.join(t, "conspiracy_id").select(
        F.col("conspiracy_id").cast("int"),
        F.col("rank").cast("int"),
        "id",
        "value",
        "conspiracy",
        F.col("usage_count").cast("bigint"),
    )
