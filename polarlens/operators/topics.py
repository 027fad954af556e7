"""Topic dimension, hashtag classification, tweet tagging and polarity bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarlens.functions.rules import EXTREME_THRESHOLD, TOPIC_LABELS, TOPIC_RULES, topic_of

TOPIC_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType(), False), T.StructField("value", T.StringType(), True)]
)


def topic_dimension(spark: SparkSession, labels=TOPIC_LABELS) -> DataFrame:
    """``(id, value)`` of the topics, numbered from 1 in list order.

    The table has one row per label and never grows with the data, so joins
    to it broadcast it.
    """
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(labels)], TOPIC_SCHEMA)


def classify_hashtags(hashtags: DataFrame, rules=TOPIC_RULES) -> DataFrame:
    """``(hashtag_id, conspiracy_id)`` from the first rule whose term occurs.

    Evaluated once per hashtag, before any join; unmatched and NULL values
    give no row.
    """
    return (
        hashtags.select(
            F.col("id").alias("hashtag_id"), topic_of(F.col("value"), rules).alias("conspiracy_id")
        )
        .filter(F.col("conspiracy_id").isNotNull())
    )


def tag_tweets(scored: DataFrame, tweet_hashtags: DataFrame, hashtag_topics: DataFrame) -> DataFrame:
    """Distinct ``(tweet_id, conspiracy_id)`` for tweets with a score.

    The first rule wins per hashtag, so a tweet reaches every topic of its
    hashtags; unscored tweets get no topic at all.
    """
    scored_ids = scored.filter(F.col("compound").isNotNull()).select(F.col("id").alias("tweet_id"))
    return (
        tweet_hashtags.join(hashtag_topics, "hashtag_id")
        .join(scored_ids, "tweet_id", "left_semi")
        .select("tweet_id", "conspiracy_id")
        .distinct()
    )


def is_extreme(compound: Column, threshold: float = EXTREME_THRESHOLD) -> Column:
    """Strictly beyond the threshold, both signs pooled; NULL stays NULL."""
    return F.abs(compound) > F.lit(threshold)


def band(compound: Column, threshold: float = EXTREME_THRESHOLD) -> Column:
    """'extreme', 'neutral', or NULL for an unscored tweet."""
    return F.when(F.abs(compound) > F.lit(threshold), F.lit("extreme")).when(
        F.abs(compound) <= F.lit(threshold), F.lit("neutral")
    )


def polarity_band(scored: DataFrame, threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    """``(id, compound, band)`` for every row of ``scored``."""
    return scored.select("id", "compound", band(F.col("compound"), threshold).alias("band"))


def linked_tweets(scored: DataFrame, links: DataFrame, columns=("happened_at", "compound")) -> DataFrame:
    """Links joined to the listed tweet columns: one row per (tweet, topic)."""
    cols = [F.col("id").alias("tweet_id")] + [F.col(c) for c in columns]
    return links.join(scored.select(*cols), "tweet_id")
