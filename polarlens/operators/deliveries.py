"""Merging later deliveries of posts into a stored corpus.

A delivery is a post as it was at some time: new, edited or removed.  Only the
latest one of each post counts, so their order does not matter, and merging
the same deliveries twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarlens.operators.graph import ranked


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """One row per delivered post, from its delivery with the greatest ``seq``.

    Deliveries without ``post_id`` are left out.  A NULL ``removed`` is false.
    """
    version = F.struct(
        "content", "author_id", "happened_at", "hashtags", F.coalesce("removed", F.lit(False)).alias("removed")
    )
    return (
        deliveries.where("post_id is not null")
        .groupBy(F.col("post_id").alias("id"))
        .agg(F.max_by(version, "seq").alias("version"))
        .select("id", "version.*")
    )


def merged_tweets(tweets: DataFrame, versions: DataFrame) -> DataFrame:
    """Tweets with edited ones replaced, removed ones gone and new ones added."""
    live = versions.where("not removed").select(*tweets.columns)
    return tweets.join(versions.select("id"), "id", "left_anti").unionByName(live)


def posted_hashtags(versions: DataFrame) -> DataFrame:
    """Distinct ``(tweet_id, value)`` of the hashtags on delivered posts that were not removed."""
    return (
        versions.where("not removed")
        .select(F.col("id").alias("tweet_id"), F.explode("hashtags").alias("value"))
        .where("value is not null")
        .distinct()
    )


def merged_hashtags(hashtags: DataFrame, posted: DataFrame, tweet_hashtags: DataFrame) -> DataFrame:
    """Hashtags with one row more, under a new id, for each posted text that they lack.

    New ids start above all ids in use, also those that only links name.
    """
    used = hashtags.select("id").unionByName(tweet_hashtags.select(F.col("hashtag_id").alias("id")))
    last = max(used.agg(F.max("id")).first()[0] or 0, 0)
    unknown = posted.select("value").distinct().join(hashtags.select("value"), "value", "left_anti")
    added = ranked(unknown, "value", "value").select((F.lit(last) + F.col("rank")).cast("long").alias("id"), "value")
    return hashtags.select("id", "value").unionByName(added)


def merged_links(tweet_hashtags: DataFrame, versions: DataFrame, posted: DataFrame, hashtags: DataFrame) -> DataFrame:
    """The bridge with the links of delivered posts replaced; a text links to its smallest hashtag id."""
    ids = hashtags.where("value is not null").groupBy("value").agg(F.min("id").alias("hashtag_id"))
    kept = tweet_hashtags.join(versions.select(F.col("id").alias("tweet_id")), "tweet_id", "left_anti")
    return kept.select("tweet_id", "hashtag_id").unionByName(posted.join(ids, "value").select("tweet_id", "hashtag_id"))


def post_versions(tweets: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every version of every post with the deliveries between which it held.

    ``valid_from`` is the ``seq`` that brought a version, NULL for a post of the
    first collection.  ``valid_until`` is that of the post's next delivery, also
    if it brought a removal, and NULL for a version that still holds.  Removals
    are no versions.
    """
    delivered = deliveries.where("post_id is not null")
    following = F.lead("seq").over(Window.partitionBy("post_id").orderBy("seq"))
    later = delivered.withColumn("valid_until", following).where("not coalesce(removed, false)").withColumnRenamed("seq", "valid_from")
    first_change = delivered.groupBy(F.col("post_id").alias("id")).agg(F.min("seq").alias("valid_until"))
    first = tweets.join(first_change, "id", "left").select(
        F.col("id").alias("post_id"), F.lit(None).cast("long").alias("valid_from"), "valid_until", "content", "author_id", "happened_at"
    )
    return first.unionByName(later.select(*first.columns))


def tweets_at(versions: DataFrame, seq: int) -> DataFrame:
    """The tweets of the corpus as they were after the delivery ``seq``."""
    return versions.where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= seq)) & (F.col("valid_until").isNull() | (F.col("valid_until") > seq))
    ).select(F.col("post_id").alias("id"), "content", "author_id", "happened_at")


def topic_removals(tweets: DataFrame, links: DataFrame, versions: DataFrame, threshold: float) -> DataFrame:
    """Per topic, how many of its tweets a later delivery edited or removed, and how many of those were extreme.

    ``tweets`` hold text and score as first collected, and ``versions`` the latest
    state of each delivered post.  An edit that was undone since does not count.
    """
    latest = versions.select("id", F.col("content").alias("latest"), "removed")
    seen = tweets.join(latest, "id").select(
        F.col("id").alias("tweet_id"),
        F.lit(True).alias("seen"),
        "removed",
        (~F.col("removed") & ~F.col("content").eqNullSafe(F.col("latest"))).alias("edited"),
        (F.abs("compound") > threshold).alias("extreme"),
    )
    return links.join(seen, "tweet_id", "left").groupBy("conspiracy_id").agg(
        F.count(F.lit(1)).alias("tweet_count"),
        F.count_if("seen").alias("seen_count"),
        F.count_if("edited").alias("edited_count"),
        F.count_if("removed").alias("removed_count"),
        F.count_if("extreme").alias("seen_extreme_count"),
        F.count_if(F.col("extreme") & F.col("removed")).alias("removed_extreme_count"),
    )
