"""Hashtag audits: look-alike values, rule term hits, co-use, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarlens.functions.rules import SELECTION_TERMS, TOPIC_RULES, contains_any, topic_of
from polarlens.functions.text import WHITESPACE_PATTERN, lower_per_char

_OUTER_BLANKS = "^" + WHITESPACE_PATTERN + "|" + WHITESPACE_PATTERN + "$"


def variant_key(value):
    """Value without outer white space, lower-cased per character."""
    return lower_per_char(F.regexp_replace(value, _OUTER_BLANKS, ""))


def hashtag_variants(hashtags: DataFrame) -> DataFrame:
    """Groups of hashtag ids sharing a value once case and outer blanks are ignored."""
    return (
        hashtags.filter(F.col("value").isNotNull())
        .groupBy(variant_key(F.col("value")).alias("key_value"))
        .agg(
            F.count(F.lit(1)).alias("id_count"),
            F.min("id").alias("min_id"),
            F.array_sort(F.collect_set("value")).alias("spellings"),
        )
        .filter(F.col("id_count") >= 2)
    )


TERM_SCHEMA = T.StructType(
    [
        T.StructField("list", T.StringType(), False),
        T.StructField("term", T.StringType(), False),
        T.StructField("conspiracy_id", T.IntegerType(), True),
    ]
)


def rule_terms(spark: SparkSession, selection=SELECTION_TERMS, rules=TOPIC_RULES) -> DataFrame:
    """Every term of both rule lists as a small parameter table."""
    rows = [("selection", t, None) for t in selection]
    rows += [("classification", t, topic) for topic, terms in rules for t in terms]
    return spark.createDataFrame(rows, TERM_SCHEMA)


def rule_term_hits(tweets: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame,
                   selection=SELECTION_TERMS, rules=TOPIC_RULES) -> DataFrame:
    """Hashtags and distinct tweets each term matches, zeros included.

    Matching terms are found in-row for each hashtag (no join against the
    term list), then exploded, so each hashtag is scanned once.
    """
    spark = hashtags.sparkSession
    terms = [("selection", t, None) for t in selection]
    terms += [("classification", t, topic) for topic, ts in rules for t in ts]
    lowered = lower_per_char(F.col("value"))
    hit_structs = F.array(
        *[
            F.when(
                lowered.contains(F.lit(term)),
                F.struct(F.lit(lst).alias("list"), F.lit(term).alias("term")),
            )
            for lst, term, _ in terms
        ]
    )
    hits = hashtags.select(
        F.col("id").alias("hashtag_id"),
        F.explode(F.filter(hit_structs, lambda x: x.isNotNull())).alias("h"),
    ).select("hashtag_id", F.col("h.list").alias("list"), F.col("h.term").alias("term"))
    hashtag_counts = hits.groupBy("list", "term").agg(F.count(F.lit(1)).alias("hashtag_count"))
    tweet_ids = tweets.select(F.col("id").alias("tweet_id"))
    tweet_counts = (
        tweet_hashtags.join(hits, "hashtag_id")
        .join(tweet_ids, "tweet_id", "left_semi")
        .groupBy("list", "term")
        .agg(F.count_distinct("tweet_id").alias("tweet_count"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        F.broadcast(rule_terms(spark, selection, rules))
        .join(hashtag_counts, ["list", "term"], "left")
        .join(tweet_counts, ["list", "term"], "left")
        .select(
            "list",
            "term",
            "conspiracy_id",
            F.coalesce("hashtag_count", zero).alias("hashtag_count"),
            F.coalesce("tweet_count", zero).alias("tweet_count"),
        )
    )


def unselected_classifiable_hashtags(tweets: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame,
                                     selection=SELECTION_TERMS, rules=TOPIC_RULES) -> DataFrame:
    """Hashtags a topic rule classifies but no selection term selects.

    ``selected_tweet_count`` counts the tweets carrying it that another
    hashtag selects.
    """
    tagged = hashtags.select(
        F.col("id").alias("hashtag_id"),
        "value",
        topic_of(F.col("value"), rules).alias("conspiracy_id"),
        F.coalesce(contains_any(F.col("value"), selection), F.lit(False)).alias("_selects"),
    )
    candidates = tagged.filter(F.col("conspiracy_id").isNotNull() & ~F.col("_selects")).drop("_selects")
    selecting = tagged.filter(F.col("_selects")).select("hashtag_id")
    selected_ids = (
        tweet_hashtags.join(selecting, "hashtag_id", "left_semi")
        .select("tweet_id")
        .distinct()
        .withColumn("_sel", F.lit(True))
    )
    carried = (
        tweet_hashtags.join(candidates.select("hashtag_id"), "hashtag_id", "left_semi")
        .join(tweets.select(F.col("id").alias("tweet_id")), "tweet_id", "left_semi")
        .select("hashtag_id", "tweet_id")
        .distinct()
        .join(selected_ids, "tweet_id", "left")
        .groupBy("hashtag_id")
        .agg(
            F.count(F.lit(1)).alias("tweet_count"),
            F.count_if(F.col("_sel").isNotNull()).alias("selected_tweet_count"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return candidates.join(carried, "hashtag_id", "left").select(
        "hashtag_id",
        "value",
        "conspiracy_id",
        F.coalesce("tweet_count", zero).alias("tweet_count"),
        F.coalesce("selected_tweet_count", zero).alias("selected_tweet_count"),
    )


def heavy_hitter_hashtags(tweet_hashtags: DataFrame, hashtags: DataFrame, share: float = 0.01) -> DataFrame:
    """Hashtag ids on more than ``share`` of all bridge rows, with their counts.

    Counts are exact: a map-side partial count per partition, then one row
    per hashtag through the shuffle.  The total is a single scalar.
    """
    counts = tweet_hashtags.groupBy("hashtag_id").agg(F.count(F.lit(1)).alias("estimated_count"))
    total = tweet_hashtags.count()
    values = hashtags.select(F.col("id").alias("hashtag_id"), "value")
    return (
        counts.filter(F.col("estimated_count") > F.lit(share * total))
        .join(values, "hashtag_id", "left")
        .select("hashtag_id", "value", "estimated_count")
    )


def selected_hashtag_sets(selected: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Per selected tweet, the sorted distinct ids of its known hashtags."""
    known = hashtags.select(F.col("id").alias("hashtag_id"))
    return (
        tweet_hashtags.join(selected.select(F.col("id").alias("tweet_id")), "tweet_id", "left_semi")
        .join(known, "hashtag_id", "left_semi")
        .groupBy("tweet_id")
        .agg(F.array_sort(F.collect_set("hashtag_id")).alias("tags"))
    )


def hashtag_cooccurrence(selected: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame,
                         min_tweets: int = 5) -> DataFrame:
    """Hashtag pairs on at least ``min_tweets`` distinct selected tweets.

    Tweets with the same hashtag set are counted together first, so each
    distinct set expands into its pairs once, weighted by its tweet count.
    """
    sets = (
        selected_hashtag_sets(selected, tweet_hashtags, hashtags)
        .filter(F.size("tags") >= 2)
        .groupBy("tags")
        .agg(F.count(F.lit(1)).alias("tweets"))
    )
    pairs = sets.select(
        "tweets",
        F.explode(
            F.flatten(
                F.transform(
                    "tags",
                    lambda a, i: F.transform(
                        F.slice("tags", i + 2, F.size("tags")),
                        lambda b: F.struct(a.alias("hashtag_a"), b.alias("hashtag_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return (
        pairs.groupBy(F.col("p.hashtag_a").alias("hashtag_a"), F.col("p.hashtag_b").alias("hashtag_b"))
        .agg(F.sum("tweets").cast("bigint").alias("tweet_count"))
        .filter(F.col("tweet_count") >= min_tweets)
    )
