"""The analysis as composable stages, and the stored end-to-end run.

``Analysis`` wires the operators over one corpus and one set of rules and
exposes every intermediate result as a lazy DataFrame.  ``run_analysis``
stores the four result tables and three reports; each stage reads the
stored output of the stage before it, which cuts the lineage and lets a
restarted run pick up where an interrupted one stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarlens.functions.rules import DEFAULT_RULES, Rules
from polarlens.operators.quality import require_valid_lexicon
from polarlens.operators.reports import top_accounts, top_hashtags
from polarlens.operators.selection import selected_tweets
from polarlens.operators.sentiment import attach_scores, clean_and_score
from polarlens.operators.topics import classify_hashtags, tag_tweets, topic_dimension
from polarlens.operators.weekly import topic_timeline, weekly_topic_stats
from polarlens.sources import store
from polarlens.sources.corpus import Corpus, load_corpus

OUTPUTS = (
    "tweets",
    "conspiracies",
    "tweet_conspiracies",
    "conspiracies_in_weeks",
    "topic_timeline",
    "top_accounts",
    "top_hashtags",
)


@dataclass
class Analysis:
    """Every result of the analysis over one corpus, built lazily."""

    spark: SparkSession
    corpus: Corpus
    rules: Rules = DEFAULT_RULES
    check_lexicon: bool = True

    @classmethod
    def from_source(cls, spark: SparkSession, source, rules: Rules = DEFAULT_RULES, **kw) -> "Analysis":
        return cls(spark, load_corpus(spark, source), rules, **kw)

    @cached_property
    def topics(self) -> DataFrame:
        return topic_dimension(self.spark, self.rules.topic_labels)

    @cached_property
    def hashtag_topics(self) -> DataFrame:
        return classify_hashtags(self.corpus.hashtags, self.rules.topic_rules)

    @cached_property
    def selected(self) -> DataFrame:
        c = self.corpus
        return selected_tweets(c.tweets, c.tweet_hashtags, c.hashtags, self.rules.selection_terms)

    @cached_property
    def scores(self) -> DataFrame:
        """Scores of the selected tweets, stored once in the checkpoint folder.

        Cleaning and scoring are the costliest steps, and most results read
        the scores along two paths (the links and the polarity counts); the
        stored rows serve both instead of scoring every text twice.
        """
        if self.check_lexicon:
            require_valid_lexicon(self.corpus.lexicon)
        return store.frozen(clean_and_score(self.selected.select("id", "content"), self.corpus.lexicon,
                                            self.corpus.tweets))

    @cached_property
    def tweets(self) -> DataFrame:
        """All tweets with ``neg``, ``neu``, ``pos`` and ``compound`` merged in."""
        return attach_scores(self.corpus.tweets, self.scores)

    @cached_property
    def links(self) -> DataFrame:
        """Distinct (tweet_id, conspiracy_id) of scored tweets."""
        return tag_tweets(self.tweets, self.corpus.tweet_hashtags, self.hashtag_topics)

    @cached_property
    def weekly(self) -> DataFrame:
        return weekly_topic_stats(self.tweets, self.links, self.rules.threshold)

    @cached_property
    def timeline(self) -> DataFrame:
        return topic_timeline(self.weekly, self.topics)

    @cached_property
    def top_accounts(self) -> DataFrame:
        return top_accounts(self.tweets, self.links, self.corpus.accounts, self.topics,
                            self.rules.threshold, self.rules.top_k)

    @cached_property
    def top_hashtags(self) -> DataFrame:
        return top_hashtags(self.tweets, self.links, self.corpus.tweet_hashtags, self.corpus.hashtags,
                            self.topics, self.rules.threshold, self.rules.top_k)


@dataclass
class StoredRun:
    """Where a run stored its outputs."""

    target: str
    run_id: str
    commits: dict[str, store.Commit] = field(default_factory=dict)

    def row_counts(self, spark: SparkSession) -> DataFrame:
        return store.stored_row_counts(spark, self.commits)


def input_files(spark: SparkSession, source) -> str:
    """Names, sizes and times of a folder's files, as one value; empty for loaded tables, which cannot be told apart."""
    if not isinstance(source, str):
        return ""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    found = files.select("path", "length", "modificationTime").agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    )
    return repr(tuple(found.first()))


def run_analysis(
    spark: SparkSession,
    source,
    target: str,
    rules: Rules = DEFAULT_RULES,
    resume: bool = False,
    on_commit: Callable[[str, store.Commit], None] | None = None,
    scores: DataFrame | None = None,
) -> StoredRun:
    """Run every stage from the raw tables and store all seven outputs.

    Each output becomes visible only once it is complete.  With ``resume``,
    the latest attempt goes on if it did not finish, and if its rules and
    input files are those of now: outputs that it completed are kept.
    Otherwise a new attempt computes everything.  Any stage's error
    propagates.  ``scores`` of all selected tweets are taken as they are.
    """
    fp = store.fingerprint(input_files(spark, source), rules)
    started = store.latest_commit(spark, target, "_started") if resume and isinstance(source, str) else None
    finished = store.latest_commit(spark, target, "_finished") if started else None
    goes_on = bool(started) and started.fingerprint == fp and (not finished or finished.fingerprint != started.run_id)
    run_id = store.new_run_id()
    attempt = started.run_id if goes_on else run_id
    if not goes_on:
        store.write_record(spark, target, "_started", store.Commit(run_id, target, fp))
    run = StoredRun(target, run_id)
    base = Analysis.from_source(spark, source, rules)
    if scores is not None:
        base.__dict__["scores"] = scores

    def stage(name: str, build: Callable[[], DataFrame], **write_kw) -> DataFrame:
        if goes_on:
            done = store.latest_commit(spark, target, name)
            if done is not None and done.fingerprint == attempt:
                run.commits[name] = done
                return spark.read.parquet(done.path)
        commit = store.write_output(build(), target, name, run_id, attempt, **write_kw)
        run.commits[name] = commit
        if on_commit is not None:
            on_commit(name, commit)
        return spark.read.parquet(commit.path)

    tweets = stage("tweets", lambda: base.tweets)
    topics = stage("conspiracies", lambda: base.topics)
    stored = Analysis(spark, base.corpus, rules, check_lexicon=False)
    stored.__dict__["tweets"] = tweets
    stored.__dict__["topics"] = topics
    links = stage("tweet_conspiracies", lambda: stored.links)
    stored.__dict__["links"] = links
    weekly = stage("conspiracies_in_weeks", lambda: stored.weekly)
    stored.__dict__["weekly"] = weekly
    stage("topic_timeline", lambda: stored.timeline,
          partition_by=("conspiracy_id",), sort_within=("year", "week"))
    stage("top_accounts", lambda: stored.top_accounts)
    stage("top_hashtags", lambda: stored.top_hashtags)
    store.write_record(spark, target, "_finished", store.Commit(run_id, target, attempt))
    return run
