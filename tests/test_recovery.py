"""Runs and streams that stop and start again, on small copies of the stored tables."""

from __future__ import annotations

import os
import shutil

import pytest

from polarlens.functions.text import clean_text
from polarlens.operators.analytics import normalised_text
from polarlens.plans.analysis import run_analysis
from polarlens.sources.corpus import load_corpus
from polarlens.streaming.jobs import TWEET_SCHEMA, read_stream, run_to_end, stream_sentiment_scoring, stored_stream_table


def copy(source: str, target: str) -> None:
    """Copy a file or folder without its modes, so that a copy of a read-only one can be changed."""
    if not os.path.isdir(source):
        os.makedirs(os.path.dirname(target), exist_ok=True)
        shutil.copyfile(source, target)
        return
    for name in os.listdir(source):
        copy(f"{source}/{name}", f"{target}/{name}")


def test_resuming_never_mixes_attempts(spark, data_dir, scratch):
    old, source, target = f"{scratch}/old", f"{scratch}/in", f"{scratch}/out"
    copy(f"{data_dir}/sf0.001", old)
    run_analysis(spark, old, target)
    for name in os.listdir(old):
        if name != "tweets.parquet":
            copy(f"{old}/{name}", f"{source}/{name}")
    tweets = spark.read.parquet(f"{old}/tweets.parquet")
    more = tweets.selectExpr("concat('9', id) as id", "content", "author_id", "happened_at")
    tweets.unionByName(more).coalesce(1).write.parquet(f"{source}/tweets.parquet")

    def stop(name, commit):
        raise InterruptedError(name)

    with pytest.raises(InterruptedError):
        run_analysis(spark, source, target, on_commit=stop)
    resumed = run_analysis(spark, source, target, resume=True)
    fresh = run_analysis(spark, source, f"{scratch}/fresh")
    assert resumed.commits.keys() == fresh.commits.keys()
    for name, commit in resumed.commits.items():
        got, want = spark.read.parquet(commit.path), spark.read.parquet(fresh.commits[name].path)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name


def test_a_new_stream_cannot_write_to_the_target_of_another(spark, data_dir, scratch):
    corpus = load_corpus(spark, f"{data_dir}/sf0.001")
    tweets = read_stream(spark, f"{data_dir}/sf0.001/tweets.parquet*", TWEET_SCHEMA)
    start = lambda checkpoint: run_to_end(lambda: stream_sentiment_scoring(tweets, corpus, f"{scratch}/t", f"{scratch}/{checkpoint}"))
    start("a")
    n = stored_stream_table(spark, f"{scratch}/t").count()
    start("a")
    assert stored_stream_table(spark, f"{scratch}/t").count() == n > 0
    with pytest.raises(Exception, match="another stream"):
        start("b")


def test_emoji_letters_and_retweet_prefixes(spark):
    texts = spark.createDataFrame([("see ℹ️ here",), ("RT https://x.io/a news",), ("RT word: a b",), ("RT @a: same Text",)], "content string")
    rows = texts.select(clean_text(texts.content), normalised_text(texts.content)).collect()
    assert rows[0][0] == "see  here"
    assert [r[1] for r in rows[1:]] == ["rt https://x.io/a news", "rt word: a b", "same text"]
