"""Jobs over a corpus with later deliveries of posts (``new_posts``) merged in.

Each takes a session and a source folder, like the jobs of ``polarlens.plans.jobs``,
and stores its tables under ``target``.  Input tables stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarlens.functions.rules import DEFAULT_RULES, Rules
from polarlens.functions.text import clean_text
from polarlens.operators import campaigns, dynamics, itemsets
from polarlens.operators import deliveries as D
from polarlens.operators.quality import require_valid_lexicon
from polarlens.operators.selection import selected_tweets
from polarlens.operators.sentiment import SPECIAL_CASES, SpecialCases, clean_and_score
from polarlens.plans.analysis import Analysis, input_files, run_analysis
from polarlens.sources import store
from polarlens.sources.corpus import TABLES, Corpus, load_corpus, read_table


def merge_deliveries(spark: SparkSession, source, target: str | None = None, upto: int | None = None) -> tuple[Corpus, DataFrame]:
    """Store the merged tables; returns the merged corpus and the ids of all delivered posts.

    With ``upto``, only deliveries up to that ``seq`` are merged, and the tables
    go to a folder of their own.  Tables that are stored already for the same
    input files are read, so several jobs over one corpus merge it once.
    """
    corpus = load_corpus(spark, source)
    delivered = read_table(spark, source, "new_posts")
    folder = f"{target or store.default_target(spark, source)}/{'merged' if upto is None else 'merged_upto'}"
    if upto is not None:
        delivered = delivered.where(F.col("seq") <= upto)
    files = input_files(spark, source)
    fp = store.fingerprint("merged", files, upto) if files else ""

    def stored(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return store.stored_once(spark, folder, name, fp, build)

    stored("quarantine_new_posts", lambda: delivered.where("post_id is null"))
    versions = stored("post_versions", lambda: D.latest_versions(delivered))
    posted = D.posted_hashtags(versions)
    hashtags = stored("hashtags", lambda: D.merged_hashtags(corpus.hashtags, posted, corpus.tweet_hashtags))
    merged = replace(
        corpus,
        tweets=stored("tweets", lambda: D.merged_tweets(corpus.tweets, versions)),
        hashtags=hashtags,
        tweet_hashtags=stored("tweet_hashtags", lambda: D.merged_links(corpus.tweet_hashtags, versions, posted, hashtags)),
    )
    return merged, versions.select("id")


def merge_new_posts_job(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Every tweet of the merged corpus with its number of hashtag links."""
    merged, _ = merge_deliveries(spark, source, target)
    links = merged.tweet_hashtags.groupBy(F.col("tweet_id").alias("id")).agg(F.count(F.lit(1)).alias("link_count"))
    return merged.tweets.join(links, "id", "left").withColumn("link_count", F.coalesce("link_count", F.lit(0)).cast("long"))


def refresh_analysis_job(spark: SparkSession, source, target: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store the analysis of the merged corpus; returns the weekly topic figures that changed.

    Only delivered posts are scored anew.  The others keep their text and
    hashtags, and so their scores.
    """
    target = target or store.default_target(spark, source)
    before = Analysis.from_source(spark, source, rules)
    merged, delivered = merge_deliveries(spark, source, target)
    chosen = _selected(merged, rules)
    changed = chosen.select("id", "content").join(delivered, "id", "left_semi")
    scores = before.scores.join(delivered, "id", "left_anti").unionByName(clean_and_score(changed, merged.lexicon, merged.tweets))
    run = run_analysis(spark, {t: merged.table(t) for t in TABLES}, target, rules, scores=store.frozen(scores))
    after = spark.read.parquet(run.commits["conspiracies_in_weeks"].path)

    week = ["conspiracy_id", "year", "week"]
    figures = {"tweet_count": "tweet_count", "extreme_count": "tweet_extreme_count"}

    def side(weekly: DataFrame, name: str) -> DataFrame:
        return weekly.select(
            *week, *[(F.col(c) if s == name else F.lit(0)).cast("long").alias(f"{s}_{f}") for f, c in figures.items() for s in ("old", "new")]
        )

    columns = [f"{s}_{f}" for f in figures for s in ("old", "new")]
    both = side(before.weekly, "old").unionByName(side(after, "new")).groupBy(*week).agg(*[F.sum(c).alias(c) for c in columns])
    return both.where("old_tweet_count != new_tweet_count or old_extreme_count != new_extreme_count")


def topic_removals(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per topic, how many of the tweets first collected were later edited or removed, and how many of those were extreme."""
    first = Analysis.from_source(spark, source, rules)
    versions = D.latest_versions(read_table(spark, source, "new_posts"))
    return D.topic_removals(first.tweets, first.links, versions, rules.threshold)


def corpus_at_delivery(spark: SparkSession, source, target: str | None = None, upto: int | None = None) -> DataFrame:
    """Store all versions of all posts, and the corpus as it was after the delivery ``upto`` (the last one unless given)."""
    target = target or store.default_target(spark, source)
    tweets, delivered = (read_table(spark, source, name) for name in ("tweets", "new_posts"))
    versions = store.write_output(D.post_versions(tweets, delivered), target, "post_versions", store.new_run_id())
    merge_deliveries(spark, source, target, upto)
    return spark.read.parquet(versions.path)


def score_special_phrases(spark: SparkSession, source, target: str | None = None, special: SpecialCases = SPECIAL_CASES) -> DataFrame:
    """Scores of every merged tweet's cleaned content, with idioms, 'kind of', 'no' and 'least' taken into account."""
    merged, _ = merge_deliveries(spark, source, target)
    require_valid_lexicon(merged.lexicon)
    return clean_and_score(merged.tweets.select("id", "content"), merged.lexicon, special=special)


def _selected(merged: Corpus, rules: Rules) -> DataFrame:
    return selected_tweets(merged.tweets, merged.tweet_hashtags, merged.hashtags, rules.selection_terms)


def _campaigns(spark: SparkSession, source, target: str | None, rules: Rules) -> tuple[Corpus, DataFrame]:
    """The merged corpus and the stored tweets of all campaigns, found once for the same input files and rules."""
    target = target or store.default_target(spark, source)
    merged, _ = merge_deliveries(spark, source, target)
    files = input_files(spark, source)

    def build() -> DataFrame:
        store.release_shuffles(spark)
        chosen = _selected(merged, rules)
        return campaigns.campaign_tweets(chosen, chosen.select("id", clean_text(F.col("content")).alias("cleaned")))

    return merged, store.stored_once(spark, target, "campaign_tweets", store.fingerprint(files, rules) if files else "", build)


def repost_campaigns(spark: SparkSession, source, target: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Groups of selected tweets that spread one text; their tweets are stored as ``campaign_tweets``."""
    return campaigns.campaign_summary(_campaigns(spark, source, target, rules)[1])


def account_networks(spark: SparkSession, source, target: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accounts that repeatedly take part in the same repost campaigns."""
    return campaigns.account_networks(_campaigns(spark, source, target, rules)[1])


def retweet_cascades(spark: SparkSession, source, target: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How far each campaign text spread from its sources, retweet by retweet."""
    merged, members = _campaigns(spark, source, target, rules)
    return campaigns.retweet_cascades(members, merged.tweets, merged.accounts)


def retweet_influence(spark: SparkSession, source, target: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Influence of handles in the network of who retweets whom on selected tweets."""
    merged, _ = merge_deliveries(spark, source, target)
    return campaigns.retweet_influence(store.frozen(campaigns.retweet_edges(_selected(merged, rules), merged.accounts)))


def hashtag_itemsets(spark: SparkSession, source, target: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sets of three or more hashtags that at least five selected tweets carry together."""
    merged, _ = merge_deliveries(spark, source, target)
    return itemsets.hashtag_itemsets(_selected(merged, rules), merged.tweet_hashtags, merged.hashtags)


def sentiment_periods(spark: SparkSession, source, target: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The periods of each topic's history between which its mean sentiment changed lastingly."""
    merged, _ = merge_deliveries(spark, source, target)
    a = Analysis(spark, merged, rules)
    return dynamics.sentiment_periods(a.tweets, a.links)
