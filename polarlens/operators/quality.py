"""Input checks: lexicon rules, corpus rule violations, orphan and repeated links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarlens.functions.text import WHITESPACE_PATTERN, lower_per_char

LEXICON_RULES = (
    "not_lower_case",
    "has_blank",
    "duplicate_token",
    "valence_out_of_range",
    "mixed_role",
)


class InvalidLexicon(ValueError):
    """The lexicon breaks a rule, so scoring with it would be wrong."""


def lexicon_problems(lexicon: DataFrame) -> DataFrame:
    """``(token, problems)`` for every lexicon row that breaks a rule.

    ``problems`` lists the broken rules in the order of ``LEXICON_RULES``.
    """
    token, valence, boost = F.col("token"), F.col("valence"), F.col("boost")
    roles = (
        F.when(valence != 0, 1).otherwise(0)
        + F.when(boost != 0, 1).otherwise(0)
        + F.when(F.col("negates"), 1).otherwise(0)
    )
    checks = [
        token != lower_per_char(token),
        (token == F.lit("")) | token.rlike(WHITESPACE_PATTERN),
        F.count(F.lit(1)).over(Window.partitionBy("token")) > 1,
        (valence < -4) | (valence > 4) | F.isnan(valence),
        roles > 1,
    ]
    flagged = F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, LEXICON_RULES)])
    return (
        lexicon.select("token", F.filter(flagged, lambda x: x.isNotNull()).alias("problems"))
        .filter(F.size("problems") > 0)
    )


def require_valid_lexicon(lexicon: DataFrame) -> None:
    """Stop before scoring if any lexicon row breaks a rule."""
    bad = lexicon_problems(lexicon).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['token']!r}: {'/'.join(r['problems'])}" for r in bad)
        raise InvalidLexicon(f"lexicon breaks its rules ({shown})")


def link_status(tweets: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Every bridge row with ``missing_tweet`` and ``missing_hashtag`` flags.

    Two left joins against the distinct key sets; each key side is at most
    one row per key, so no bridge row is multiplied.
    """
    t = tweets.select(F.col("id").alias("tweet_id")).distinct().withColumn("_t", F.lit(True))
    h = hashtags.select(F.col("id").alias("hashtag_id")).distinct().withColumn("_h", F.lit(True))
    return (
        tweet_hashtags.join(t, "tweet_id", "left")
        .join(h, "hashtag_id", "left")
        .select(
            "tweet_id",
            "hashtag_id",
            F.col("_t").isNull().alias("missing_tweet"),
            F.col("_h").isNull().alias("missing_hashtag"),
        )
    )


def orphan_links(tweets: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Bridge rows whose tweet or hashtag does not exist, as often as stored."""
    return link_status(tweets, tweet_hashtags, hashtags).filter(
        F.col("missing_tweet") | F.col("missing_hashtag")
    )


def valid_links(tweets: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Bridge rows whose tweet and hashtag both exist."""
    return (
        link_status(tweets, tweet_hashtags, hashtags)
        .filter(~F.col("missing_tweet") & ~F.col("missing_hashtag"))
        .select("tweet_id", "hashtag_id")
    )


def distinct_tweet_hashtags(tweet_hashtags: DataFrame) -> DataFrame:
    """Each distinct (tweet_id, hashtag_id) with the number of times it is stored."""
    return tweet_hashtags.groupBy("tweet_id", "hashtag_id").agg(
        F.count(F.lit(1)).alias("link_rows")
    )


def corpus_violations(tweets: DataFrame, accounts: DataFrame, hashtags: DataFrame,
                      tweet_hashtags: DataFrame) -> DataFrame:
    """``(table_name, check_name, violations)``, one row per check, 0 when clean.

    Each table is scanned once, with all of its checks as conditional counts
    of a single aggregate.
    """
    known = accounts.select(F.col("id").alias("author_id")).distinct().withColumn("_known", F.lit(True))
    content = F.col("content")
    t = (
        tweets.join(known, "author_id", "left")
        .agg(
            F.count_if(content.isNull()).alias("null_content"),
            F.count_if(F.trim(F.regexp_replace(content, WHITESPACE_PATTERN, " ")) == "").alias("empty_content"),
            F.count_if(F.col("author_id").isNull()).alias("null_author"),
            F.count_if(F.col("author_id").isNotNull() & F.col("_known").isNull()).alias("unknown_author"),
            F.count_if(F.col("happened_at").isNull()).alias("null_time"),
        )
    )
    h = hashtags.agg(F.count_if(F.col("value").isNull()).alias("null_value"))
    status = link_status(tweets, tweet_hashtags, hashtags)
    repeats = (
        distinct_tweet_hashtags(tweet_hashtags)
        .agg(F.sum(F.col("link_rows") - 1).alias("repeated_link"))
    )
    b = status.agg(
        F.count_if(F.col("missing_tweet")).alias("unknown_tweet"),
        F.count_if(F.col("missing_hashtag")).alias("unknown_hashtag"),
    )

    def unpivot(df: DataFrame, table: str) -> DataFrame:
        return df.unpivot([], df.columns, "check_name", "violations").select(
            F.lit(table).alias("table_name"),
            "check_name",
            F.coalesce(F.col("violations").cast("bigint"), F.lit(0).cast("bigint")).alias("violations"),
        )

    return (
        unpivot(t, "tweets")
        .unionByName(unpivot(h, "hashtags"))
        .unionByName(unpivot(repeats, "tweet_hashtags"))
        .unionByName(unpivot(b, "tweet_hashtags"))
    )
