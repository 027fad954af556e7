"""Coordinated posting: repost campaigns, networks of accounts behind them, and who retweets whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarlens.functions.text import lower_per_char, retweeted_handle
from polarlens.operators.graph import weighted_pagerank
from polarlens.operators.similarity import jaccard_groups, overlap_groups, shingle_sets
from polarlens.sources.store import frozen


def campaign_tweets(tweets: DataFrame, cleaned: DataFrame, threshold: float = 0.8,
                    min_tweets: int = 3, min_authors: int = 2) -> DataFrame:
    """``(campaign_id, id, author_id, happened_at)`` of tweets that spread one text in near copies.

    Near copies have a Jaccard similarity of word 3-shingles of at least
    ``threshold``; chains of them form a group.  Groups with fewer tweets or
    known authors than asked for are no campaigns.
    """
    groups = jaccard_groups(shingle_sets(cleaned), threshold).select(F.col("key").alias("id"), F.col("group").alias("campaign_id"))
    sizes = groups.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_tweets)
    members = groups.join(sizes, "campaign_id", "left_semi").join(tweets.select("id", "author_id", "happened_at"), "id")
    authors = members.groupBy("campaign_id").agg(F.count_distinct("author_id").alias("n")).where(F.col("n") >= min_authors)
    return members.join(authors, "campaign_id", "left_semi").select("campaign_id", "id", "author_id", "happened_at")


def campaign_summary(members: DataFrame) -> DataFrame:
    """Tweets, authors and first and last time of each campaign."""
    return members.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("tweet_count"),
        F.count_distinct("author_id").alias("author_count"),
        F.min("happened_at").alias("first_at"),
        F.max("happened_at").alias("last_at"),
    )


def account_networks(members: DataFrame, min_shared: int = 3) -> DataFrame:
    """Accounts linked, directly or by a chain, through at least ``min_shared`` common campaigns."""
    taking_part = members.where("author_id is not null").select(F.col("author_id").alias("key"), F.col("campaign_id").alias("item"))
    groups = overlap_groups(taking_part, min_shared)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("network_size")).where("network_size > 1")
    return groups.join(sizes, "group").select(
        F.col("key").alias("account_id"), F.col("group").alias("network_id"), "network_size", F.col("n").alias("campaign_count")
    )


def handles(accounts: DataFrame) -> DataFrame:
    """``(author_id, handle)`` of accounts with a name, lower-cased."""
    return accounts.where("screen_name is not null").select(
        F.col("id").alias("author_id"), lower_per_char(F.col("screen_name")).alias("handle")
    )


def followed_posts(members: DataFrame, tweets: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(id, up)``: for each retweet of a campaign, the post there that it repeats.

    That is the latest strictly earlier tweet of the campaign under the handle
    that the retweet names; of equally late ones, the smallest id.  Posts and
    retweets are put in one order of time for each campaign and handle, so one
    pass finds the last post before each retweet.
    """
    timed = members.where("happened_at is not null").select("campaign_id", "id", "author_id", "happened_at")
    posts = timed.join(handles(accounts), "author_id").select("campaign_id", "handle", "happened_at", "id", F.lit(1).alias("is_post"))
    named = tweets.select("id", retweeted_handle(F.col("content")).alias("handle")).where("handle is not null")
    retweets = timed.join(named, "id").select("campaign_id", "handle", "happened_at", "id", F.lit(0).alias("is_post"))
    # At equal times, retweets come before posts, and the smallest id comes last.
    order = Window.partitionBy("campaign_id", "handle").orderBy("happened_at", "is_post", F.desc("id"))
    latest = F.last(F.when(F.col("is_post") == 1, F.col("id")), ignorenulls=True).over(order)
    return posts.unionByName(retweets).withColumn("up", latest).where("is_post = 0 and up is not null").select("id", "up")


def paths_to_roots(links: DataFrame) -> DataFrame:
    """``(id, up, steps)``: the root above each node of a forest given as ``(id, up)``, and the steps to it.

    Each round joins paths end to end, so their length doubles, and drops those
    that reached a root from the next round.
    """
    moving, done = frozen(links.withColumn("steps", F.lit(1))), None
    while True:
        known = moving if done is None else moving.unionByName(done)
        above = known.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        step = frozen(moving.join(above, "up", "left"))
        ended = step.where("next is null").select("id", "up", "steps")
        done = ended if done is None else done.unionByName(ended)
        moving = step.where("next is not null").select("id", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"))
        if moving.isEmpty():
            return done


def retweet_cascades(members: DataFrame, tweets: DataFrame, accounts: DataFrame) -> DataFrame:
    """The retweets that lead back to each source of a campaign text, with their authors and greatest depth.

    ``members`` are the tweets of :func:`campaign_tweets`.  Retweets may be
    retweeted in turn.  A retweet without an earlier post to follow is a source
    itself if others follow it.  Tweets without a time take no part.
    """
    paths = paths_to_roots(followed_posts(members, tweets, accounts)).withColumnRenamed("up", "root_id")
    spread = paths.join(members.select("id", "author_id", "happened_at"), "id").select("root_id", "steps", "author_id", "happened_at")
    roots = members.join(paths.select(F.col("root_id").alias("id")), "id", "left_semi").select(F.col("id").alias("root_id"), "campaign_id", "author_id")
    sources = roots.select("root_id", F.lit(0).alias("steps"), "author_id", F.lit(None).cast("timestamp_ntz").alias("happened_at"))
    totals = spread.unionByName(sources).groupBy("root_id").agg(
        F.count_if(F.col("steps") > 0).alias("retweet_count"),
        F.count_distinct("author_id").alias("author_count"),
        F.max("steps").cast("int").alias("depth"),
        F.max("happened_at").alias("last_at"),
    )
    return roots.join(totals, "root_id").select("root_id", "campaign_id", "retweet_count", "author_count", "depth", "last_at")


def retweet_edges(tweets: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: how often the handle ``src`` retweets the handle ``dst``, itself left out.

    Retweets are counted per author before the join, so a busy account adds one
    row for each handle that it retweets.
    """
    names = handles(accounts).withColumnRenamed("handle", "src")
    return (
        tweets.select("author_id", retweeted_handle(F.col("content")).alias("dst"))
        .where("dst is not null")
        .groupBy("author_id", "dst").agg(F.count(F.lit(1)).alias("n"))
        .join(names, "author_id")
        .where("src != dst")
        .groupBy("src", "dst").agg(F.sum("n").alias("weight"))
    )


def retweet_influence(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of each handle among retweets, and how often it is retweeted."""
    received = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("retweet_count"))
    return weighted_pagerank(edges, damping, tolerance=1e-6).join(received, "node", "left").select(
        F.col("node").alias("handle"), "score", F.coalesce("retweet_count", F.lit(0)).cast("long").alias("retweet_count")
    )
