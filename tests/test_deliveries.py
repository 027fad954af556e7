"""Merging later deliveries, and the analysis refreshed or re-run under other rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import duckdb_over, rows_differ
from polarlens.functions.rules import SELECTION_TERMS, Rules
from polarlens.plans import deliveries, jobs
from polarlens.plans.analysis import Analysis
from polarlens.plans.reference_sql import MERGED_POSTS
from polarlens.sources import store
from polarlens.sources.corpus import TABLES


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_tweets_match_reference(spark, data_dir, scratch, folder):
    path = f"{data_dir}/{folder}"
    assert not rows_differ(deliveries.merge_new_posts_job(spark, path, scratch), duckdb_over(path), MERGED_POSTS)


def test_merging_twice_changes_nothing(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    once, _ = deliveries.merge_deliveries(spark, path, f"{scratch}/1")
    source = {t: once.table(t) for t in TABLES} | {"new_posts": spark.read.parquet(f"{path}/new_posts.parquet")}
    twice, _ = deliveries.merge_deliveries(spark, source, f"{scratch}/2")
    for table in ("tweets", "hashtags", "tweet_hashtags"):
        a, b = once.table(table), twice.table(table)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert once.hashtags.groupBy("id").count().where("count > 1").isEmpty()


def test_refreshed_outputs_equal_a_run_from_scratch(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    changes = deliveries.refresh_analysis_job(spark, path, scratch)
    assert not changes.isEmpty()
    merged, _ = deliveries.merge_deliveries(spark, path, f"{scratch}/again")
    fresh = Analysis(spark, merged)
    for name, want in {"tweets": fresh.tweets, "tweet_conspiracies": fresh.links, "top_hashtags": fresh.top_hashtags}.items():
        got = store.read_output(spark, scratch, name)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name


def test_rule_change_counts_equal_two_analyses(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    got = {r.conspiracy_id: r for r in jobs.rule_change_job(spark, path, ("911", "maga")).collect()}
    assert sorted(got) == list(range(1, 15))
    for side, terms in {"old": SELECTION_TERMS, "new": ("911", "maga")}.items():
        a = Analysis.from_source(spark, path, Rules(selection_terms=terms))
        linked = a.links.join(a.scores, F.col("tweet_id") == F.col("id")).groupBy("conspiracy_id")
        want = {r[0]: (r[1], r[2]) for r in linked.agg(F.count("id"), F.count_if(F.abs("compound") > 0.5)).collect()}
        for topic, row in got.items():
            assert (row[f"{side}_count"], row[f"{side}_extreme_count"]) == want.get(topic, (0, 0))
