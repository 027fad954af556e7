"""Weekly topic statistics and the dated volume series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarlens.functions.calendar import calendar_year, iso_week, timeline_date
from polarlens.functions.rules import EXTREME_THRESHOLD
from polarlens.operators.topics import linked_tweets


def with_week(df: DataFrame, ts: str = "happened_at") -> DataFrame:
    """Add ISO ``week`` and calendar ``year`` of a timestamp column."""
    return df.withColumn("week", iso_week(F.col(ts))).withColumn("year", calendar_year(F.col(ts)))


def weekly_topic_stats(
    scored: DataFrame, links: DataFrame, threshold: float = EXTREME_THRESHOLD
) -> DataFrame:
    """Per (week, year, topic): linked, extreme and neutral tweets and their ratio.

    One shuffle: the partial aggregate runs before it, so a hot topic-week
    costs one row per partition.  The ratio is extreme / neutral and NULL
    when no tweet is neutral.
    """
    a = F.abs(F.col("compound"))
    rows = with_week(linked_tweets(scored, links))
    out = rows.groupBy("week", "year", "conspiracy_id").agg(
        F.count(F.lit(1)).alias("tweet_count"),
        F.count_if(a > F.lit(threshold)).alias("tweet_extreme_count"),
        F.count_if(a <= F.lit(threshold)).alias("tweet_neutral_count"),
    )
    return out.select(
        "week",
        "year",
        F.col("conspiracy_id").cast("int"),
        "tweet_count",
        "tweet_extreme_count",
        "tweet_neutral_count",
        F.try_divide(
            F.col("tweet_extreme_count").cast("double"), F.col("tweet_neutral_count").cast("double")
        ).alias("tweet_ratio"),
    )


def topic_timeline(weekly: DataFrame, topics: DataFrame) -> DataFrame:
    """``(conspiracy_id, value, year, week, date, tweet_count)`` for charting.

    The topic table is the fixed-size dimension, so it is broadcast.
    """
    t = F.broadcast(topics.select(F.col("id").alias("conspiracy_id"), "value"))
    return weekly.join(t, "conspiracy_id").select(
        "conspiracy_id",
        "value",
        "year",
        "week",
        timeline_date(F.col("year"), F.col("week")).alias("date"),
        "tweet_count",
    )
