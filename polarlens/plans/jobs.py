"""Runnable jobs: each takes a session and a source folder and returns a DataFrame.

Jobs that store results write under ``target``; when no target is given,
the results go to a folder for the source inside the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  Stored outputs are versioned
and committed atomically (see ``polarlens.sources.store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarlens.functions.rules import DEFAULT_RULES, Rules, contains_any
from polarlens.functions.sizing import spread
from polarlens.operators import analytics as A
from polarlens.operators import dynamics
from polarlens.operators import graph as G
from polarlens.operators import hashtags as H
from polarlens.operators import learning as L
from polarlens.operators import modules as M
from polarlens.operators import quality as Q
from polarlens.operators import similarity as S
from polarlens.operators.selection import select_by_hashtag as _select
from polarlens.operators.sentiment import clean_and_score
from polarlens.operators.topics import classify_hashtags as _classify
from polarlens.operators.topics import is_extreme, linked_tweets, tag_tweets, topic_dimension
from polarlens.plans.analysis import Analysis, run_analysis
from polarlens.sources import store
from polarlens.sources.corpus import load_corpus, row_counts


def _target(spark: SparkSession, source, target: str | None) -> str:
    return target or store.default_target(spark, source)


def _an(spark: SparkSession, source, rules: Rules) -> Analysis:
    return Analysis.from_source(spark, source, rules)


# Loading and checking -------------------------------------------------------------------


def load_corpus_job(spark: SparkSession, source) -> DataFrame:
    """Rows read per input table, after checking every declared column."""
    return row_counts(load_corpus(spark, source))


def lexicon_validation(spark: SparkSession, source) -> DataFrame:
    return Q.lexicon_problems(load_corpus(spark, source).lexicon)


def corpus_validation(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Rule violations per check; orphan bridge rows go to a quarantine table."""
    c = load_corpus(spark, source)
    t = _target(spark, source, target)
    store.write_output(Q.orphan_links(c.tweets, c.tweet_hashtags, c.hashtags), t,
                       "quarantine_tweet_hashtags", store.new_run_id())
    return Q.corpus_violations(c.tweets, c.accounts, c.hashtags, c.tweet_hashtags)


def orphan_links(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Bridge rows with a missing tweet or hashtag, stored apart from the valid ones."""
    c = load_corpus(spark, source)
    t = _target(spark, source, target)
    run_id = store.new_run_id()
    status = Q.link_status(c.tweets, c.tweet_hashtags, c.hashtags)
    bad = status.filter(F.col("missing_tweet") | F.col("missing_hashtag"))
    good = status.filter(~F.col("missing_tweet") & ~F.col("missing_hashtag")).select("tweet_id", "hashtag_id")
    commit = store.write_output(bad, t, "quarantine_tweet_hashtags", run_id)
    store.write_output(good, t, "clean_tweet_hashtags", run_id)
    return spark.read.parquet(commit.path)


def distinct_tweet_hashtags(spark: SparkSession, source) -> DataFrame:
    return Q.distinct_tweet_hashtags(load_corpus(spark, source).tweet_hashtags)


# The five stages --------------------------------------------------------------------------


def select_by_hashtag(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    c = load_corpus(spark, source)
    return _select(c.tweets, c.tweet_hashtags, c.hashtags, rules.selection_terms)


def clean_text(spark: SparkSession, source) -> DataFrame:
    from polarlens.functions.text import clean_text as _clean

    return load_corpus(spark, source).tweets.select("id", _clean(F.col("content")).alias("cleaned"))


def score_sentiment(spark: SparkSession, source) -> DataFrame:
    """Scores of every tweet's cleaned content, selected or not."""
    c = load_corpus(spark, source)
    Q.require_valid_lexicon(c.lexicon)
    return clean_and_score(c.tweets.select("id", "content"), c.lexicon)


def classify_hashtags(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _classify(load_corpus(spark, source).hashtags, rules.topic_rules)


def sentiment_scoring_job(spark: SparkSession, source, target: str | None = None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every tweet with its four scores, stored as the extended tweets table."""
    a = _an(spark, source, rules)
    commit = store.write_output(a.tweets, _target(spark, source, target), "tweets", store.new_run_id())
    return spark.read.parquet(commit.path)


def topic_tagging_job(spark: SparkSession, source, target: str | None = None,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stores the topic table and the distinct tweet-topic links."""
    a = _an(spark, source, rules)
    t = _target(spark, source, target)
    run_id = store.new_run_id()
    store.write_output(a.topics, t, "conspiracies", run_id)
    commit = store.write_output(a.links, t, "tweet_conspiracies", run_id)
    return spark.read.parquet(commit.path)


def weekly_stats_job(spark: SparkSession, source, target: str | None = None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    commit = store.write_output(a.weekly, _target(spark, source, target), "conspiracies_in_weeks",
                                store.new_run_id())
    return spark.read.parquet(commit.path)


def topic_timeline_job(spark: SparkSession, source, target: str | None = None,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The weekly volume series of every topic, stored one folder per topic."""
    a = _an(spark, source, rules)
    commit = store.write_output(a.timeline, _target(spark, source, target), "topic_timeline",
                                store.new_run_id(), partition_by=("conspiracy_id",),
                                sort_within=("year", "week"))
    return spark.read.parquet(commit.path).select(
        "conspiracy_id", "value", "year", "week", "date", "tweet_count"
    )


def top_accounts_job(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _an(spark, source, rules).top_accounts


def top_hashtags_job(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _an(spark, source, rules).top_hashtags


def full_analysis_job(spark: SparkSession, source, target: str | None = None,
                      rules: Rules = DEFAULT_RULES, resume: bool = False) -> DataFrame:
    """All seven outputs stored; one row per output with its stored rows."""
    run = run_analysis(spark, source, _target(spark, source, target), rules, resume=resume)
    return run.row_counts(spark)


def extreme_tweets_export(spark: SparkSession, source, target: str | None = None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each topic's extreme tweets, stored in one subfolder per topic."""
    a = _an(spark, source, rules)
    rows = A.extreme_tweets(a.tweets, a.links, rules.threshold)
    commit = store.write_output(rows, _target(spark, source, target), "extreme_tweets",
                                store.new_run_id(), partition_by=("conspiracy_id",))
    return spark.read.parquet(commit.path).select(
        "conspiracy_id", "id", "author_id", "happened_at", "content", "cleaned", "compound"
    )


# Reports over real scores ---------------------------------------------------------------


def topic_sentiment_summary(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.topic_sentiment_summary(a.tweets, a.links, rules.threshold)


def topic_cooccurrence(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return A.topic_cooccurrence(_an(spark, source, rules).links)


def account_topic_counts(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.account_topic_counts(a.tweets, a.links, a.corpus.accounts, rules.threshold)


def topic_hashtag_usage(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.topic_hashtag_usage(a.tweets, a.links, a.corpus.tweet_hashtags, a.corpus.hashtags,
                                 rules.threshold)


def daily_topic_counts(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.daily_topic_counts(a.tweets, a.links, rules.threshold)


def weekly_polarity_split(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.weekly_polarity_split(a.tweets, a.links, rules.threshold)


def weekly_mean_compound(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.weekly_mean_compound(a.tweets, a.links)


def polarity_histogram(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.polarity_histogram(a.tweets, a.links)


def compound_quantiles(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.compound_quantiles(a.tweets, a.links)


def hourly_activity_profile(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.hourly_activity_profile(a.tweets, a.links, rules.threshold)


def weekly_change(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return A.weekly_change(_an(spark, source, rules).weekly)


def topic_burst_weeks(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return A.topic_burst_weeks(_an(spark, source, rules).weekly)


def exact_distinct_authors(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.weekly_distinct_authors(a.tweets, a.links, approximate=False)


def approx_distinct_authors(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.weekly_distinct_authors(a.tweets, a.links, approximate=True)


def topic_newcomers(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.topic_newcomers(a.tweets, a.links)


def multi_topic_accounts(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.multi_topic_accounts(a.tweets, a.links, a.corpus.accounts)


def topic_concentration(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    counts = A.account_topic_counts(a.tweets, a.links, a.corpus.accounts, rules.threshold)
    return A.topic_concentration(a.top_accounts, counts)


def account_activity(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.account_activity(a.tweets, a.corpus.accounts, rules.threshold)


def topic_reach(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.topic_reach(a.tweets, a.links, a.corpus.accounts, rules.threshold)


def retweet_share(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.retweet_share(a.tweets, a.links, rules.threshold)


def top_retweeted_handles(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.top_retweeted_handles(a.tweets, a.links)


def top_mentions(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.top_mentions(a.tweets, a.links)


def top_tokens_per_topic(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.top_tokens_per_topic(a.tweets, a.links, a.corpus.lexicon, rules.threshold)


def topic_author_overlap(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.topic_author_overlap(a.tweets, a.links, a.corpus.accounts)


def unknown_author_tweets(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    return A.unknown_author_tweets(a.tweets, a.links, a.corpus.accounts, rules.threshold)


def review_sample(spark: SparkSession, source, rules: Rules = DEFAULT_RULES, seed: int = 0) -> DataFrame:
    a = _an(spark, source, rules)
    return A.review_sample(a.tweets, a.links, rules.threshold, seed=seed)


def _flagged(a: Analysis) -> DataFrame:
    flags = a.scores.select("id", F.lit(True).alias("selected"))
    return a.tweets.join(flags, "id", "left").withColumn(
        "selected", F.coalesce(F.col("selected"), F.lit(False))
    )


def weekly_selection_volume(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return A.weekly_selection_volume(_flagged(_an(spark, source, rules)), rules.threshold)


def hashtag_weekly_usage(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    a = _an(spark, source, rules)
    uses = A.selected_hashtag_uses(_flagged(a), a.corpus.tweet_hashtags, a.corpus.hashtags)
    return A.hashtag_weekly_usage(uses, rules.threshold)


def trending_hashtags(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    c = load_corpus(spark, source)
    from polarlens.operators.selection import selection_flags

    flagged = selection_flags(c.tweets, c.tweet_hashtags, c.hashtags, rules.selection_terms)
    flagged = flagged.withColumn("compound", F.lit(None).cast("double"))
    uses = A.selected_hashtag_uses(flagged, c.tweet_hashtags, c.hashtags)
    return A.trending_hashtags(A.hashtag_weekly_usage(uses), c.hashtags)


# Hashtag audits ----------------------------------------------------------------------------


def hashtag_variants(spark: SparkSession, source) -> DataFrame:
    return H.hashtag_variants(load_corpus(spark, source).hashtags)


def rule_term_hits(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    c = load_corpus(spark, source)
    return H.rule_term_hits(c.tweets, c.tweet_hashtags, c.hashtags, rules.selection_terms, rules.topic_rules)


def unselected_classifiable_hashtags(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    c = load_corpus(spark, source)
    return H.unselected_classifiable_hashtags(c.tweets, c.tweet_hashtags, c.hashtags,
                                              rules.selection_terms, rules.topic_rules)


def heavy_hitter_hashtags(spark: SparkSession, source) -> DataFrame:
    c = load_corpus(spark, source)
    return H.heavy_hitter_hashtags(c.tweet_hashtags, c.hashtags)


def hashtag_cooccurrence(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    c = load_corpus(spark, source)
    sel = _select(c.tweets, c.tweet_hashtags, c.hashtags, rules.selection_terms)
    return H.hashtag_cooccurrence(sel, c.tweet_hashtags, c.hashtags)



def copy_paste_clusters(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    c = load_corpus(spark, source)
    from polarlens.operators.selection import selected_tweets

    sel = selected_tweets(c.tweets, c.tweet_hashtags, c.hashtags, rules.selection_terms)
    return A.copy_paste_clusters(sel)


# Graphs, similarity and learned models ----------------------------------------------------


def _cooccurrence(spark: SparkSession, source, rules: Rules) -> DataFrame:
    c = load_corpus(spark, source)
    sel = _select(c.tweets, c.tweet_hashtags, c.hashtags, rules.selection_terms)
    return H.hashtag_cooccurrence(sel, c.tweet_hashtags, c.hashtags)


def hashtag_communities(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Connected components of the hashtag co-use graph."""
    return G.hashtag_communities(_cooccurrence(spark, source, rules))


def co_use_cores(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hashtags by how deep they lie in the tightly knit core of the co-use graph."""
    return G.co_use_cores(_cooccurrence(spark, source, rules))


def hashtag_modules(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Closely knit themes of hashtags, also where one popular hashtag connects them all."""
    return M.hashtag_modules(_cooccurrence(spark, source, rules))


def hashtag_pagerank(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weighted PageRank of hashtags in the co-use graph, with global ranks."""
    return G.hashtag_pagerank(_cooccurrence(spark, source, rules))


def topic_label_propagation(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Topics suggested for unclassified hashtags through the co-use graph."""
    c = load_corpus(spark, source)
    sel = _select(c.tweets, c.tweet_hashtags, c.hashtags, rules.selection_terms)
    edges = H.hashtag_cooccurrence(sel, c.tweet_hashtags, c.hashtags)
    return G.propagate_topics(edges, _classify(c.hashtags, rules.topic_rules))


def near_duplicate_tweets(spark: SparkSession, source, rules: Rules = DEFAULT_RULES,
                          threshold: float = 0.8) -> DataFrame:
    """Pairs of selected tweets with nearly the same cleaned text."""
    from polarlens.functions.text import clean_text as _clean

    c = load_corpus(spark, source)
    sel = spread(_select(c.tweets, c.tweet_hashtags, c.hashtags, rules.selection_terms), "id", c.tweets)
    cleaned = sel.select("id", _clean(F.col("content")).alias("cleaned"))
    return S.near_duplicate_tweets(cleaned, threshold)


def similar_accounts(spark: SparkSession, source, rules: Rules = DEFAULT_RULES,
                     threshold: float = 0.8) -> DataFrame:
    """Pairs of accounts using nearly the same hashtags on selected tweets."""
    c = load_corpus(spark, source)
    sel = _select(c.tweets, c.tweet_hashtags, c.hashtags, rules.selection_terms)
    return S.similar_accounts(c.tweets, sel, c.tweet_hashtags, c.hashtags, c.accounts, threshold)


def topic_classifier(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Topics predicted for unselected tweets by a model trained on linked ones."""
    a = _an(spark, source, rules)
    return L.topic_classifier(a.corpus.tweets, a.links, a.selected, len(rules.topic_rules))


def text_themes(spark: SparkSession, source, rules: Rules = DEFAULT_RULES, themes: int = 12) -> DataFrame:
    """Themes that recur in the cleaned text of selected tweets, whatever their hashtags."""
    return L.text_themes(_an(spark, source, rules).selected, themes)


def account_clustering(spark: SparkSession, source, rules: Rules = DEFAULT_RULES, k: int = 8) -> DataFrame:
    """Accounts clustered by their per-topic extreme and neutral shares."""
    a = _an(spark, source, rules)
    shares = L.account_topic_shares(a.tweets, a.links, a.corpus.accounts, len(rules.topic_rules),
                                    rules.threshold)
    return L.account_clusters(shares, k)


def lexicon_expansion(spark: SparkSession, source, rules: Rules = DEFAULT_RULES,
                      min_tweets: int = 10) -> DataFrame:
    """Estimated valences of frequent words missing from the lexicon."""
    from polarlens.functions.text import clean_text as _clean

    a = _an(spark, source, rules)
    scored_text = a.selected.select("id", _clean(F.col("content")).alias("cleaned"))
    return L.lexicon_expansion(scored_text, a.corpus.lexicon, min_tweets)


def resume_scoring(spark: SparkSession, source, target: str | None = None,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Finish the stored extended tweets table that a stopped scoring run left.

    Reads the newest stored ``tweets`` output under ``target``, scores only
    the selected tweets it lacks scores for, and stores the merged table as
    a new version.
    """
    from polarlens.operators.sentiment import resume_scores

    c = load_corpus(spark, source)
    t = _target(spark, source, target)
    Q.require_valid_lexicon(c.lexicon)
    sel = _select(c.tweets, c.tweet_hashtags, c.hashtags, rules.selection_terms)
    merged = resume_scores(store.read_output(spark, t, "tweets"), sel, c.lexicon)
    commit = store.write_output(merged, t, "tweets", store.new_run_id())
    return spark.read.parquet(commit.path)


# Change over time and under other rules ---------------------------------------------------


def topic_sentiment_drift(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weeks in which a topic's mean compound moves unusually far."""
    a = _an(spark, source, rules)
    return dynamics.topic_sentiment_drift(A.weekly_mean_compound(a.tweets, a.links))


def account_burstiness(spark: SparkSession, source, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accounts whose selected tweets cluster in short bursts."""
    a = _an(spark, source, rules)
    return dynamics.account_burstiness(a.selected, a.corpus.accounts)


def rule_change_job(spark: SparkSession, source, terms: tuple[str, ...] | None = None,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Linked and extreme tweets per topic under the selection list of ``rules`` and under ``terms``.

    ``terms`` are those of the topic rules unless given.  Tweets that either
    list selects are scored once.  Nothing of a stored analysis changes.
    """
    c = load_corpus(spark, source)
    Q.require_valid_lexicon(c.lexicon)
    other = terms or tuple(t for _, found in rules.topic_rules for t in found)
    value = F.col("value")
    lists = c.hashtags.select(
        F.col("id").alias("hashtag_id"),
        contains_any(value, rules.selection_terms).alias("old"),
        contains_any(value, other).alias("new"),
    ).where("old or new")
    chosen = c.tweet_hashtags.join(lists, "hashtag_id").groupBy(F.col("tweet_id").alias("id")).agg(
        F.bool_or("old").alias("old"), F.bool_or("new").alias("new")
    )
    posts = c.tweets.select("id", "content").join(chosen, "id", "left_semi")
    scored = store.frozen(clean_and_score(posts, c.lexicon, c.tweets).join(chosen, "id"))
    links = tag_tweets(scored, c.tweet_hashtags, _classify(c.hashtags, rules.topic_rules))
    extreme = is_extreme(F.col("compound"), rules.threshold)
    counts = linked_tweets(scored, links, ("compound", "old", "new")).groupBy("conspiracy_id").agg(
        F.count_if("old").alias("old_count"),
        F.count_if("new").alias("new_count"),
        F.count_if(F.col("old") & extreme).alias("old_extreme_count"),
        F.count_if(F.col("new") & extreme).alias("new_extreme_count"),
    )
    topics = topic_dimension(spark, rules.topic_labels).select(F.col("id").alias("conspiracy_id"))
    return topics.join(counts, "conspiracy_id", "left").na.fill(0)


def author_sketches(spark: SparkSession, source, target: str | None = None, rules: Rules = DEFAULT_RULES, days: int = 28) -> DataFrame:
    """Distinct authors of each topic over the last ``days``, from a stored sketch per topic and day alone."""
    a = _an(spark, source, rules)
    sketches = dynamics.author_sketches(a.corpus.tweets, a.links)
    commit = store.write_output(sketches, _target(spark, source, target), "author_sketches", store.new_run_id())
    return dynamics.active_authors(spark.read.parquet(commit.path), days)
