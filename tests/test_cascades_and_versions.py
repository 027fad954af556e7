"""Versions of posts between deliveries, and cascades of retweets, against plain versions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from polarlens.operators.campaigns import retweet_cascades
from polarlens.operators.deliveries import merged_hashtags, tweets_at
from polarlens.plans import deliveries
from polarlens.sources import store


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_corpus_after_any_delivery_can_be_restored(spark, data_dir, scratch, folder):
    path = f"{data_dir}/{folder}"
    versions = deliveries.corpus_at_delivery(spark, path, scratch)
    delivered = spark.read.parquet(f"{path}/new_posts.parquet")
    n_live = delivered.where("post_id is not null and not coalesce(removed, false)").count()
    assert versions.count() == spark.read.parquet(f"{path}/tweets.parquet").count() + n_live
    assert versions.where("valid_until <= valid_from").isEmpty()
    seqs = sorted(r[0] for r in delivered.select("seq").collect())
    for seq in (0, seqs[len(seqs) // 3], seqs[-1]):
        merged, _ = deliveries.merge_deliveries(spark, path, f"{scratch}/{seq}", seq)
        assert same_rows(merged.tweets, tweets_at(versions, seq))
    assert same_rows(store.read_output(spark, f"{scratch}/merged", "tweets"), tweets_at(versions, seqs[-1]))


def test_new_hashtag_ids_stay_clear_of_ids_that_only_links_name(spark):
    hashtags = spark.createDataFrame([(1, "old"), (5, "older")], "id long, value string")
    links = spark.createDataFrame([("a", 1), ("b", 6), ("c", 7)], "tweet_id string, hashtag_id long")
    posted = spark.createDataFrame([("d", "new"), ("d", "newer"), ("e", "old")], "tweet_id string, value string")
    rows = {r["value"]: r["id"] for r in merged_hashtags(hashtags, posted, links).collect()}
    assert rows == {"old": 1, "older": 5, "new": 8, "newer": 9} or rows == {"old": 1, "older": 5, "newer": 8, "new": 9}


def test_a_second_merge_of_the_same_files_reads_the_stored_tables(spark, data_dir, scratch):
    first, _ = deliveries.merge_deliveries(spark, f"{data_dir}/sf0.001", scratch)
    again, _ = deliveries.merge_deliveries(spark, f"{data_dir}/sf0.001", scratch)
    assert first.tweets.inputFiles() == again.tweets.inputFiles()


def plain_cascades(posts: list[tuple], names: dict) -> dict:
    """Follow each retweet to the latest earlier post under the handle it names, one by one."""
    up = {}
    for campaign, post, author, at, named in posts:
        earlier = [(t, p) for c, p, a, t, _ in posts if c == campaign and at and t and t < at and named and names.get(a) == named]
        if earlier:
            latest = max(t for t, _ in earlier)
            up[post] = min(p for t, p in earlier if t == latest)
    found = {}
    info = {p: (c, a, t) for c, p, a, t, _ in posts}
    for post in up:
        root, steps = post, 0
        while root in up:
            root, steps = up[root], steps + 1
        found.setdefault(root, []).append((post, steps))
    return {
        root: (
            info[root][0], len(below), len({info[p][1] for p in [root, *(b for b, _ in below)]} - {None}),
            max(s for _, s in below), max(info[p][2] for p, _ in below),
        )
        for root, below in found.items()
    }


def test_cascades_match_following_each_retweet(spark):
    # Made-up accounts and retweets, with equal times, missing times and authors, and a long chain.
    rng = random.Random(6)
    names = {1: "ann", 2: "bob", 3: "cy", 4: "ann"}
    start = datetime(2020, 1, 1)
    posts = [
        (f"c{rng.randrange(4)}", f"{i:03}", rng.choice([1, 2, 3, 4, 5, None]), rng.choice([None, *[start + timedelta(minutes=rng.randrange(60))] * 9]),
         rng.choice([None, "ann", "bob", "cy", "who"]))
        for i in range(300)
    ]
    posts += [("chain", f"x{i:02}", 1 + i % 2, start + timedelta(hours=i), names[2 - i % 2] if i else None) for i in range(40)]
    members = spark.createDataFrame([p[:4] for p in posts], "campaign_id string, id string, author_id long, happened_at timestamp_ntz")
    tweets = spark.createDataFrame([(p[1], f"RT @{p[4].title()}: x" if p[4] else "x") for p in posts], "id string, content string")
    accounts = spark.createDataFrame([(a, n.upper()) for a, n in names.items()] + [(5, None)], "id long, screen_name string")
    found = {r["root_id"]: tuple(r)[1:] for r in retweet_cascades(members, tweets, accounts).collect()}
    want = plain_cascades(posts, names)
    assert found == want and want["x00"][3] == 39
    assert retweet_cascades(members.limit(0), tweets, accounts).isEmpty()
