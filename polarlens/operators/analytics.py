"""Per-topic, per-week and per-account analytics over scored, topic-linked tweets.

Inputs are the extended tweets table (``scored``: id, content, author_id,
happened_at, neg, neu, pos, compound) and the topic links (``links``:
tweet_id, conspiracy_id).  Every report aggregates before it joins to a
dimension (accounts, hashtags), so a prolific author or a hot hashtag
reaches a join as one row per group, and every ranked report uses the
partial top-k of ``top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarlens.functions.calendar import calendar_year, iso_week
from polarlens.functions.rules import EXTREME_THRESHOLD
from polarlens.functions.text import clean_text, is_retweet, lower_per_char, mentions, retweeted_handle, tokens
from polarlens.operators.reports import top_k
from polarlens.operators.topics import is_extreme, linked_tweets
from polarlens.operators.weekly import with_week


def _ext(threshold: float):
    return is_extreme(F.col("compound"), threshold)


def _known_authors(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("id").alias("author_id"))


# Sentiment by topic -----------------------------------------------------------------


def topic_sentiment_summary(scored: DataFrame, links: DataFrame,
                            threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    c = F.col("compound")
    return (
        linked_tweets(scored, links, ("compound",))
        .groupBy("conspiracy_id")
        .agg(
            F.count(F.lit(1)).alias("tweet_count"),
            F.avg(c).alias("mean_compound"),
            F.count_if(c > threshold).alias("_pos"),
            F.count_if(c < -threshold).alias("_neg"),
        )
        .select(
            "conspiracy_id",
            "tweet_count",
            "mean_compound",
            (F.col("_pos") / F.col("tweet_count")).alias("extreme_positive_share"),
            (F.col("_neg") / F.col("tweet_count")).alias("extreme_negative_share"),
        )
    )


def weekly_polarity_split(scored: DataFrame, links: DataFrame,
                          threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    c = F.col("compound")
    return (
        with_week(linked_tweets(scored, links))
        .groupBy("conspiracy_id", "year", "week")
        .agg(
            F.count_if(c > threshold).alias("extreme_positive_count"),
            F.count_if(c < -threshold).alias("extreme_negative_count"),
        )
    )


def weekly_mean_compound(scored: DataFrame, links: DataFrame) -> DataFrame:
    c = F.col("compound")
    return (
        with_week(linked_tweets(scored, links))
        .groupBy("conspiracy_id", "year", "week")
        .agg(
            F.avg(c).alias("mean_compound"),
            F.stddev_samp(c).alias("stddev_compound"),
            F.min(c).alias("min_compound"),
            F.max(c).alias("max_compound"),
        )
    )


def polarity_histogram(scored: DataFrame, links: DataFrame) -> DataFrame:
    """Tenths of the compound range; compound = 1 goes to the top bin, 9.

    The bin is taken on the exact four-place decimal of the score, so a
    score such as -0.3 lands in bin -3, not in -4 through binary rounding.
    """
    c = F.col("compound").cast("decimal(10,4)")
    b = F.when(c >= 1, F.lit(9)).otherwise(F.floor(c * 10)).cast("int")
    return (
        linked_tweets(scored, links, ("compound",))
        .groupBy("conspiracy_id", b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("tweet_count"))
    )


def compound_quantiles(scored: DataFrame, links: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (actual data values) with rank error 1/accuracy."""
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    names = ["q10", "q25", "q50", "q75", "q90"]
    agg = (
        linked_tweets(scored, links, ("compound",))
        .groupBy("conspiracy_id")
        .agg(
            F.count(F.lit(1)).alias("tweet_count"),
            F.percentile_approx("compound", qs, accuracy).alias("_q"),
        )
    )
    return agg.select(
        "conspiracy_id", "tweet_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


# Counts by topic and time ------------------------------------------------------------


def daily_topic_counts(scored: DataFrame, links: DataFrame,
                       threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    e = _ext(threshold)
    return (
        linked_tweets(scored, links)
        .groupBy("conspiracy_id", F.to_date("happened_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("tweet_count"),
            F.count_if(e).alias("extreme_count"),
            F.count_if(~e).alias("neutral_count"),
        )
    )


def hourly_activity_profile(scored: DataFrame, links: DataFrame,
                            threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    return (
        linked_tweets(scored, links)
        .filter(F.col("happened_at").isNotNull())
        .groupBy("conspiracy_id", F.hour("happened_at").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("tweet_count"), F.count_if(_ext(threshold)).alias("extreme_count"))
    )


def weekly_change(weekly: DataFrame) -> DataFrame:
    """Each topic-week next to the topic's previous non-empty week.

    The window holds one topic's weekly rows, at most one per calendar week.
    """
    w = Window.partitionBy("conspiracy_id").orderBy("year", "week")
    prev = F.lag("tweet_count").over(w)
    return (
        weekly.filter(F.col("year").isNotNull() & F.col("week").isNotNull())
        .select("conspiracy_id", "year", "week", "tweet_count", prev.alias("previous_count"))
        .withColumn("change", F.col("tweet_count") - F.col("previous_count"))
        .withColumn(
            "change_ratio", F.col("change").cast("double") / F.col("previous_count").cast("double")
        )
    )


def topic_burst_weeks(weekly: DataFrame, factor: float = 3.0) -> DataFrame:
    """Topic-weeks with at least ``factor`` times the topic's median weekly count."""
    rows = weekly.filter(F.col("year").isNotNull() & F.col("week").isNotNull())
    medians = rows.groupBy("conspiracy_id").agg(
        F.median(F.col("tweet_count").cast("double")).alias("median_count")
    )
    return (
        rows.join(medians, "conspiracy_id")
        .filter(F.col("tweet_count") >= F.lit(factor) * F.col("median_count"))
        .select(
            "conspiracy_id",
            "year",
            "week",
            "tweet_count",
            "median_count",
            (F.col("tweet_count") / F.col("median_count")).alias("burst_factor"),
        )
    )


def weekly_distinct_authors(scored: DataFrame, links: DataFrame, approximate: bool = False,
                            lg_config_k: int = 14) -> DataFrame:
    """Distinct non-NULL authors per topic-week, exact or from an HLL sketch.

    The exact count plans as a two-level aggregate (per topic-week-author,
    then per topic-week), so a hot author is never gathered in one task.
    The sketch keeps exact coupons while a group is small.
    """
    rows = with_week(linked_tweets(scored, links, ("happened_at", "author_id")))
    keys = ["conspiracy_id", "year", "week"]
    if not approximate:
        return rows.groupBy(*keys).agg(F.count_distinct("author_id").alias("author_count"))
    return rows.groupBy(*keys).agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_config_k)), F.lit(0)
        ).cast("bigint").alias("author_estimate")
    )


def topic_newcomers(scored: DataFrame, links: DataFrame) -> DataFrame:
    first = (
        linked_tweets(scored, links, ("happened_at", "author_id"))
        .filter(F.col("author_id").isNotNull() & F.col("happened_at").isNotNull())
        .groupBy("conspiracy_id", "author_id")
        .agg(F.min("happened_at").alias("first_at"))
    )
    return (
        first.groupBy(
            "conspiracy_id",
            calendar_year(F.col("first_at")).alias("year"),
            iso_week(F.col("first_at")).alias("week"),
        )
        .agg(F.count(F.lit(1)).alias("new_author_count"))
    )


# Accounts ----------------------------------------------------------------------------


def account_topic_counts(scored: DataFrame, links: DataFrame, accounts: DataFrame,
                         threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    e = _ext(threshold)
    counts = (
        linked_tweets(scored, links, ("author_id", "compound"))
        .filter(F.col("author_id").isNotNull())
        .groupBy("author_id", "conspiracy_id")
        .agg(
            F.count(F.lit(1)).alias("tweet_count"),
            F.count_if(e).alias("extreme_count"),
            F.count_if(~e).alias("neutral_count"),
        )
    )
    return counts.join(_known_authors(accounts), "author_id", "left_semi").select(
        F.col("author_id").alias("account_id"),
        "conspiracy_id",
        "tweet_count",
        "extreme_count",
        "neutral_count",
    )


def topic_concentration(top_accounts: DataFrame, account_counts: DataFrame) -> DataFrame:
    totals = account_counts.groupBy("conspiracy_id").agg(F.sum("extreme_count").alias("extreme_total"))
    top = top_accounts.groupBy("conspiracy_id").agg(F.sum("tweet_count").alias("top10_extreme"))
    return (
        totals.filter(F.col("extreme_total") > 0)
        .join(top, "conspiracy_id", "left")
        .select(
            "conspiracy_id",
            F.col("extreme_total").cast("bigint"),
            F.coalesce(F.col("top10_extreme"), F.lit(0)).cast("bigint").alias("top10_extreme"),
        )
        .withColumn("top10_share", F.col("top10_extreme") / F.col("extreme_total"))
    )


def account_activity(scored: DataFrame, accounts: DataFrame,
                     threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    """One row per account, with zeros for accounts that wrote nothing."""
    per_author = (
        scored.filter(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(
            F.count(F.lit(1)).alias("tweet_count"),
            F.count("compound").alias("scored_count"),
            F.count_if(_ext(threshold)).alias("extreme_count"),
            F.min("happened_at").alias("first_at"),
            F.max("happened_at").alias("last_at"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        accounts.select(F.col("id").alias("author_id"), "screen_name", "followers_count")
        .join(per_author, "author_id", "left")
        .select(
            F.col("author_id").alias("account_id"),
            "screen_name",
            "followers_count",
            F.coalesce("tweet_count", zero).alias("tweet_count"),
            F.coalesce("scored_count", zero).alias("scored_count"),
            F.coalesce("extreme_count", zero).alias("extreme_count"),
            "first_at",
            "last_at",
        )
    )


def topic_reach(scored: DataFrame, links: DataFrame, accounts: DataFrame,
                threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    authors = (
        linked_tweets(scored, links, ("author_id", "compound"))
        .filter(_ext(threshold) & F.col("author_id").isNotNull())
        .select("conspiracy_id", "author_id")
        .distinct()
    )
    followers = accounts.select(F.col("id").alias("author_id"), "followers_count")
    return (
        authors.join(followers, "author_id")
        .groupBy("conspiracy_id")
        .agg(
            F.count(F.lit(1)).alias("author_count"),
            F.sum(F.coalesce(F.col("followers_count"), F.lit(0))).cast("bigint").alias("follower_sum"),
        )
    )


def multi_topic_accounts(scored: DataFrame, links: DataFrame, accounts: DataFrame,
                         min_topics: int = 3) -> DataFrame:
    rows = (
        linked_tweets(scored, links, ("author_id",))
        .filter(F.col("author_id").isNotNull())
        .join(_known_authors(accounts), "author_id", "left_semi")
    )
    per = rows.groupBy("author_id").agg(
        F.array_sort(F.collect_set(F.col("conspiracy_id").cast("int"))).alias("topics"),
        F.count_distinct("tweet_id").alias("tweet_count"),
    )
    return per.select(
        F.col("author_id").alias("account_id"),
        F.size("topics").cast("int").alias("topic_count"),
        "topics",
        "tweet_count",
    ).filter(F.col("topic_count") >= min_topics)


def topic_author_overlap(scored: DataFrame, links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Shared authors of each topic pair, and their Jaccard index.

    Pairs are formed per author over that author's distinct topics, which
    the topic list bounds.
    """
    pairs_src = (
        linked_tweets(scored, links, ("author_id",))
        .filter(F.col("author_id").isNotNull())
        .join(_known_authors(accounts), "author_id", "left_semi")
        .select("author_id", "conspiracy_id")
        .distinct()
    )
    sizes = pairs_src.groupBy("conspiracy_id").agg(F.count(F.lit(1)).alias("n"))
    a = pairs_src.select("author_id", F.col("conspiracy_id").alias("topic_a"))
    b = pairs_src.select("author_id", F.col("conspiracy_id").alias("topic_b"))
    shared = (
        a.join(b, "author_id")
        .filter(F.col("topic_a") < F.col("topic_b"))
        .groupBy("topic_a", "topic_b")
        .agg(F.count(F.lit(1)).alias("author_count"))
    )
    sa = F.broadcast(sizes.select(F.col("conspiracy_id").alias("topic_a"), F.col("n").alias("na")))
    sb = F.broadcast(sizes.select(F.col("conspiracy_id").alias("topic_b"), F.col("n").alias("nb")))
    return (
        shared.join(sa, "topic_a")
        .join(sb, "topic_b")
        .select(
            F.col("topic_a").cast("int"),
            F.col("topic_b").cast("int"),
            "author_count",
            (F.col("author_count") / (F.col("na") + F.col("nb") - F.col("author_count"))).alias("jaccard"),
        )
    )


def unknown_author_tweets(scored: DataFrame, links: DataFrame, accounts: DataFrame,
                          threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    known = _known_authors(accounts).withColumn("_known", F.lit(True))
    rows = linked_tweets(scored, links, ("author_id", "compound")).join(known, "author_id", "left")
    null_author = F.col("author_id").isNull()
    unknown = F.col("author_id").isNotNull() & F.col("_known").isNull()
    return rows.groupBy("conspiracy_id").agg(
        F.count_if(null_author).alias("null_author_count"),
        F.count_if(unknown).alias("unknown_author_count"),
        F.count_if((null_author | unknown) & _ext(threshold)).alias("extreme_lost_count"),
    )


# Topic pairs ---------------------------------------------------------------------------


def topic_cooccurrence(links: DataFrame) -> DataFrame:
    """Tweets linked to both topics of each pair.

    Tweets are first grouped by their set of topics; pairs are expanded once
    per distinct set, weighted by how many tweets share it.
    """
    sets = (
        links.groupBy("tweet_id")
        .agg(F.array_sort(F.collect_set(F.col("conspiracy_id").cast("int"))).alias("topics"))
        .filter(F.size("topics") >= 2)
        .groupBy("topics")
        .agg(F.count(F.lit(1)).alias("tweets"))
    )
    pairs = sets.select(
        "tweets",
        F.explode(
            F.flatten(
                F.transform(
                    "topics",
                    lambda a, i: F.transform(
                        F.slice("topics", i + 2, F.size("topics")),
                        lambda b: F.struct(a.alias("topic_a"), b.alias("topic_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(
        F.col("p.topic_a").alias("topic_a"), F.col("p.topic_b").alias("topic_b")
    ).agg(F.sum("tweets").cast("bigint").alias("tweet_count"))


# Text of linked tweets ---------------------------------------------------------------------


def retweet_share(scored: DataFrame, links: DataFrame, threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    rt = is_retweet(F.col("content"))
    e = _ext(threshold)
    return (
        linked_tweets(scored, links, ("content", "compound"))
        .groupBy("conspiracy_id")
        .agg(
            F.count(F.lit(1)).alias("tweet_count"),
            F.count_if(rt).alias("retweet_count"),
            F.count_if(rt & e).alias("retweet_extreme_count"),
            F.count_if(~rt & e).alias("original_extreme_count"),
        )
    )


def top_retweeted_handles(scored: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        linked_tweets(scored, links, ("content",))
        .select("conspiracy_id", retweeted_handle(F.col("content")).alias("handle"))
        .filter(F.col("handle").isNotNull())
        .groupBy("conspiracy_id", "handle")
        .agg(F.count(F.lit(1)).alias("retweet_count"))
    )
    return top_k(counts, ["conspiracy_id"], [F.col("retweet_count").desc(), F.col("handle").asc()], k).select(
        "conspiracy_id", F.col("rank").cast("int"), "handle", "retweet_count"
    )


def top_mentions(scored: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        linked_tweets(scored, links, ("content",))
        .select("conspiracy_id", F.explode(mentions(F.col("content"))).alias("handle"))
        .groupBy("conspiracy_id", "handle")
        .agg(F.count(F.lit(1)).alias("mention_count"))
    )
    return top_k(counts, ["conspiracy_id"], [F.col("mention_count").desc(), F.col("handle").asc()], k).select(
        "conspiracy_id", F.col("rank").cast("int"), "handle", "mention_count"
    )


def top_tokens_per_topic(scored: DataFrame, links: DataFrame, lexicon: DataFrame,
                         threshold: float = EXTREME_THRESHOLD, k: int = 20) -> DataFrame:
    """Most frequent sentiment-bearing lexicon tokens in a topic's extreme tweets."""
    from polarlens.functions.sizing import broadcast_if_small

    words = broadcast_if_small(lexicon.filter(F.col("valence") != 0).select("token"))
    occurrences = (
        linked_tweets(scored, links, ("content", "compound"))
        .filter(_ext(threshold))
        .select(
            "conspiracy_id",
            "tweet_id",
            F.explode(F.transform(tokens(clean_text(F.col("content"))), lower_per_char)).alias("token"),
        )
        .join(words, "token", "left_semi")
    )
    per_tweet = occurrences.groupBy("conspiracy_id", "token", "tweet_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_tweet.groupBy("conspiracy_id", "token").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("tweet_count")
    )
    return top_k(counts, ["conspiracy_id"], [F.col("occurrences").desc(), F.col("token").asc()], k).select(
        "conspiracy_id", F.col("rank").cast("int"), "token", "occurrences", "tweet_count"
    )


def extreme_tweets(scored: DataFrame, links: DataFrame, threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    """Each topic's extreme tweets with raw and cleaned text."""
    return (
        linked_tweets(scored, links, ("author_id", "happened_at", "content", "compound"))
        .filter(_ext(threshold))
        .select(
            F.col("conspiracy_id").cast("int"),
            F.col("tweet_id").alias("id"),
            "author_id",
            "happened_at",
            "content",
            clean_text(F.col("content")).alias("cleaned"),
            "compound",
        )
    )


def review_sample(scored: DataFrame, links: DataFrame, threshold: float = EXTREME_THRESHOLD,
                  size: int = 100, seed: int = 0) -> DataFrame:
    """Up to ``size`` extreme tweets per topic, a uniform random subset.

    The order key is a seeded hash of (topic, tweet), so the draw is
    repeatable for a seed, independent per topic, and does not depend on
    how the data is partitioned.
    """
    rows = linked_tweets(scored, links, ("content", "compound")).filter(_ext(threshold))
    key = F.xxhash64(F.lit(seed), F.col("conspiracy_id"), F.col("tweet_id"))
    picked = top_k(rows.withColumn("_key", key), ["conspiracy_id"], [F.col("_key"), F.col("tweet_id")], size)
    return picked.select("conspiracy_id", F.col("tweet_id").alias("id"), "content", "compound")


# Selection volume and hashtag trends ---------------------------------------------------------


def weekly_selection_volume(flagged: DataFrame, threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    """Per (year, week) of all tweets: collected, selected, scored and extreme.

    ``flagged`` is the extended tweets table with a boolean ``selected``.
    """
    return (
        with_week(flagged)
        .groupBy("year", "week")
        .agg(
            F.count(F.lit(1)).alias("tweet_count"),
            F.count_if(F.col("selected")).alias("selected_count"),
            F.count("compound").alias("scored_count"),
            F.count_if(_ext(threshold)).alias("extreme_count"),
        )
    )


def selected_hashtag_uses(flagged: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Bridge rows of selected tweets naming a known hashtag, with week and score."""
    sel = flagged.filter(F.col("selected")).select(
        F.col("id").alias("tweet_id"), "happened_at", "compound"
    )
    known = hashtags.select(F.col("id").alias("hashtag_id"))
    return with_week(
        tweet_hashtags.join(sel, "tweet_id").join(known, "hashtag_id", "left_semi")
    )


def hashtag_weekly_usage(uses: DataFrame, threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    return uses.groupBy("hashtag_id", "year", "week").agg(
        F.count(F.lit(1)).alias("usage_count"),
        F.count_if(_ext(threshold)).alias("extreme_usage_count"),
    )


def trending_hashtags(usage: DataFrame, hashtags: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(
        usage.filter(F.col("year").isNotNull() & F.col("week").isNotNull()),
        ["year", "week"],
        [F.col("usage_count").desc(), F.col("hashtag_id").asc()],
        k,
    )
    values = hashtags.select(F.col("id").alias("hashtag_id"), "value")
    return ranked.join(values, "hashtag_id").select(
        "year", "week", F.col("rank").cast("int"), "hashtag_id", "value", "usage_count"
    )


def topic_hashtag_usage(scored: DataFrame, links: DataFrame, tweet_hashtags: DataFrame,
                        hashtags: DataFrame, threshold: float = EXTREME_THRESHOLD) -> DataFrame:
    counts = (
        linked_tweets(scored, links, ("compound",))
        .join(tweet_hashtags, "tweet_id")
        .groupBy("conspiracy_id", "hashtag_id")
        .agg(
            F.count(F.lit(1)).alias("usage_count"),
            F.count_if(_ext(threshold)).alias("extreme_usage_count"),
        )
    )
    return counts.join(hashtags.select(F.col("id").alias("hashtag_id")), "hashtag_id", "left_semi").select(
        "conspiracy_id", "hashtag_id", "usage_count", "extreme_usage_count"
    )


# Coordinated posting -------------------------------------------------------------------------

RETWEET_PREFIX_PATTERN = "^RT @[A-Za-z0-9_]+:"


def normalised_text(content) -> F.Column:
    """Text without a leading 'RT @handle:', cleaned, lower-cased, blanks collapsed."""
    from polarlens.functions.text import whitespace_normalised

    own = F.regexp_replace(content, RETWEET_PREFIX_PATTERN, "")
    return whitespace_normalised(lower_per_char(clean_text(own)))


def copy_paste_clusters(selected: DataFrame, min_tweets: int = 3, min_authors: int = 2) -> DataFrame:
    """Normalised texts shared by several selected tweets from several accounts.

    One aggregate keyed by the text; the distinct author count plans as a
    two-level aggregate, so a text posted by a third of all tweets is still
    counted across many tasks.
    """
    rows = selected.select(normalised_text(F.col("content")).alias("norm_text"), "author_id", "happened_at")
    return (
        rows.filter(F.col("norm_text").isNotNull() & (F.col("norm_text") != ""))
        .groupBy("norm_text")
        .agg(
            F.count(F.lit(1)).alias("tweet_count"),
            F.count_distinct("author_id").alias("author_count"),
            F.min("happened_at").alias("first_at"),
            F.max("happened_at").alias("last_at"),
        )
        .filter((F.col("tweet_count") >= min_tweets) & (F.col("author_count") >= min_authors))
    )
