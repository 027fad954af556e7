"""Edited and removed tweets per topic, with counts written by hand for made-up deliveries."""

from __future__ import annotations

from polarlens.operators.deliveries import latest_versions, topic_removals
from polarlens.plans import deliveries


def test_only_the_latest_state_counts(spark):
    tweets = spark.createDataFrame(
        [("a", "x", 0.9), ("b", "x", -0.6), ("c", "x", 0.5), ("d", "x", 0.0), ("e", "x", 0.8)], "id string, content string, compound double"
    )
    links = spark.createDataFrame([(t, 1) for t in "abcde"] + [("a", 2), ("e", 3)], "tweet_id string, conspiracy_id int")
    posts = [
        (1, "a", "y", None), (2, "a", None, True),  # edited, then removed
        (3, "b", "y", None), (4, "b", "x", None),  # an edit undone
        (5, "c", "X", False),  # edited
        (6, "d", None, None),  # its text is gone, but the post is not
        (7, None, "y", True), (8, "z", "y", True),  # no post, and one never collected
    ]
    delivered = spark.createDataFrame(posts, "seq long, post_id string, content string, removed boolean").selectExpr(
        "*", "'u' as author_id", "timestamp'2020-01-01' as happened_at", "array('h') as hashtags"
    )
    found = {r[0]: tuple(r)[1:] for r in topic_removals(tweets, links, latest_versions(delivered), 0.5).collect()}
    assert found == {1: (5, 4, 2, 1, 2, 1), 2: (1, 1, 0, 1, 1, 1), 3: (1, 0, 0, 0, 0, 0)}


def test_counts_of_stored_tables_fit_together(spark, data_dir):
    rows = deliveries.topic_removals(spark, f"{data_dir}/odd").collect()
    assert rows and sum(r["seen_count"] for r in rows) > 0
    for r in rows:
        assert r["removed_count"] + r["edited_count"] <= r["seen_count"] <= r["tweet_count"]
        assert r["removed_extreme_count"] <= min(r["removed_count"], r["seen_extreme_count"])
