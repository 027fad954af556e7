"""Groups of similar sets, repost campaigns and retweet influence against brute force."""

from __future__ import annotations

import itertools
import random

import pytest

from polarlens.operators.campaigns import account_networks, campaign_summary, campaign_tweets, retweet_edges, retweet_influence


def _chains(sets: dict, linked) -> dict:
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if linked(sets[a], sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def _rows(spark, sets):
    return spark.createDataFrame([(k, i) for k, s in sets.items() for i in s], "key bigint, item bigint")


def test_campaigns_and_networks(spark):
    # Made-up posts: three texts that accounts 1 and 2 both spread, one by a single account, one too rare.
    texts = {f"c{i}": f"text {i} of many words that people pass on" for i in range(5)}
    posts = [(f"{c}-{a}-{n}", text, a) for c, text in texts.items() if c < "c3" for a, n in ((1, 0), (1, 1), (2, 0), (None, 0))]
    posts += [(f"c3-3-{n}", texts["c3"], 3) for n in range(4)] + [(f"c4-{a}", texts["c4"], a) for a in (1, 3)]
    df = spark.createDataFrame(posts, "id string, cleaned string, author_id bigint").selectExpr("*", "cast(null as timestamp_ntz) happened_at")
    members = campaign_tweets(df, df)
    found = {r.campaign_id: (r.tweet_count, r.author_count, r.first_at) for r in campaign_summary(members).collect()}
    assert found == {f"c{i}-1-0": (4, 2, None) for i in range(3)}
    assert sorted(map(tuple, account_networks(members).collect())) == [(1, 1, 2, 3), (2, 1, 2, 3)]


def test_retweet_influence_matches_power_iteration(spark):
    # Made-up accounts and retweets; "Ann" and "ann" are one handle, and retweets of oneself do not count.
    accounts = spark.createDataFrame([(1, "Ann"), (2, "ann"), (3, "bob"), (4, None)], "id bigint, screen_name string")
    posts = [(1, "RT @bob: a"), (2, "RT @bob: b"), (2, "RT @cy: c"), (3, "RT @ann: d"), (1, "RT @Ann: e"), (4, "RT @bob: f"), (None, "RT @bob: g"), (3, "plain")]
    edges = retweet_edges(spark.createDataFrame(posts, "author_id bigint, content string"), accounts)
    assert {tuple(r) for r in edges.collect()} == {("ann", "bob", 2), ("ann", "cy", 1), ("bob", "ann", 1)}
    got = {r.handle: r for r in retweet_influence(edges).collect()}
    ann = bob = cy = 1 / 3
    for _ in range(200):
        rest = (0.15 + 0.85 * cy) / 3
        ann, bob, cy = rest + 0.85 * bob, rest + 0.85 * ann * 2 / 3, rest + 0.85 * ann / 3
    assert [got[h].score for h in ("ann", "bob", "cy")] == pytest.approx([ann, bob, cy], rel=1e-4)
    assert [got[h].retweet_count for h in ("ann", "bob", "cy")] == [1, 2, 1]
    assert retweet_influence(edges.where("weight > 9")).isEmpty()
