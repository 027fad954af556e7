"""Selecting posts by hashtag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarlens.functions.rules import SELECTION_TERMS, contains_any


def matching_hashtags(hashtags: DataFrame, terms=SELECTION_TERMS) -> DataFrame:
    """Ids of hashtags whose lower-cased value contains one of the terms."""
    return hashtags.filter(contains_any(F.col("value"), terms)).select(
        F.col("id").alias("hashtag_id")
    )


def selected_tweets(
    tweets: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame, terms=SELECTION_TERMS
) -> DataFrame:
    """Every column of the tweets that carry at least one selecting hashtag.

    Two semi joins: bridge rows to matching hashtags, then tweets to those
    bridge rows.  A semi join emits each tweet once, however many of its
    hashtags or repeated bridge rows match, so no distinct is needed, and
    bridge rows naming no tweet select nothing.
    """
    links = tweet_hashtags.join(matching_hashtags(hashtags, terms), "hashtag_id", "left_semi")
    return tweets.join(
        links.select(F.col("tweet_id").alias("id")), "id", "left_semi"
    )


def select_by_hashtag(
    tweets: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame, terms=SELECTION_TERMS
) -> DataFrame:
    """``(id, content)`` of each selected tweet, once."""
    return selected_tweets(tweets, tweet_hashtags, hashtags, terms).select("id", "content")


def selection_flags(
    tweets: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame, terms=SELECTION_TERMS
) -> DataFrame:
    """All tweets with a boolean ``selected`` column."""
    links = tweet_hashtags.join(matching_hashtags(hashtags, terms), "hashtag_id", "left_semi")
    ids = links.select(F.col("tweet_id").alias("id")).distinct().withColumn("selected", F.lit(True))
    return tweets.join(ids, "id", "left").withColumn(
        "selected", F.coalesce(F.col("selected"), F.lit(False))
    )
