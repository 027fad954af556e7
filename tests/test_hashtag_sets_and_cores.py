"""Closed hashtag sets and cores of the co-use graph against plain versions, on made-up tables."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from polarlens.operators.graph import co_use_cores
from polarlens.operators.itemsets import hashtag_itemsets


def plain_closed_sets(tweets: dict[str, set], least: int) -> dict[tuple, int]:
    found = {}
    for size in range(3, 9):
        for group in itertools.combinations(sorted(set().union(*tweets.values())), size):
            on = [t for t in tweets.values() if t >= set(group)]
            if len(on) >= least and set.intersection(*on) == set(group):
                found[group] = len(on)
    return found


def test_closed_sets_match_trying_all_sets(spark):
    rng = random.Random(2)
    names = ["Ab", "b c", "é", "d", "ZZ", "f", "g#", "h"]
    slogans = [rng.sample(range(8), k) for k in (3, 4, 5, 6)]
    tweets = {}
    for i in range(160):
        tweets[f"t{i}"] = {*(rng.choice(slogans) if rng.random() < 0.6 else ()), *rng.sample(range(8), rng.randint(0, 3))}
    hashtags = [(k, n) for k, n in enumerate(names)] + [(k + 10, n.lower()) for k, n in enumerate(names)] + [(30, None)]
    links = [(t, k + 10 * rng.randint(0, 1)) for t, ks in tweets.items() for k in ks for _ in range(rng.randint(1, 2))]
    links += [(f"t{i}", 30 + i % 2) for i in range(40)] + [("other", k) for k in range(8)] * 9
    found = hashtag_itemsets(
        spark.createDataFrame([(t,) for t in tweets], "id string"),
        spark.createDataFrame(links, "tweet_id string, hashtag_id long"),
        spark.createDataFrame(hashtags, "id long, value string"),
    )
    want = plain_closed_sets({t: {names[k].lower() for k in ks} for t, ks in tweets.items()}, 5)
    rows = [(tuple(r["hashtags"]), r["tweet_count"]) for r in found.collect()]
    assert len(rows) == len(want) > 10 and dict(rows) == want


def test_one_long_slogan_is_one_set(spark):
    tweets = spark.range(6).select(F.col("id").cast("string").alias("id"))
    hashtags = spark.range(40).select("id", F.concat(F.lit("tag"), F.col("id")).alias("value"))
    links = tweets.select(F.col("id").alias("tweet_id")).join(hashtags.select(F.col("id").alias("hashtag_id")))
    assert [(len(r["hashtags"]), r["tweet_count"]) for r in hashtag_itemsets(tweets, links, hashtags).collect()] == [(40, 6)]


def plain_cores(edges: set) -> dict[int, tuple[int, int]]:
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    core, k = {}, 0
    left = {n: set(v) for n, v in near.items()}
    while left:
        weak = [n for n, v in left.items() if len(v) <= k]
        if not weak:
            k += 1
        for n in weak:
            core[n] = k
            for m in left.pop(n):
                if m in left:
                    left[m].discard(n)
    return {n: (core[n], len(near[n])) for n in near}


def test_cores_match_peeling(spark):
    rng = random.Random(3)
    edges = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(150)} | {(100, k) for k in range(101, 140)}
    edges |= set(itertools.combinations(range(200, 207), 2)) | {(206, 300), (300, 301), (301, 302)}
    table = spark.createDataFrame([(a, b, 5) for a, b in edges], "hashtag_a long, hashtag_b long, tweet_count long")
    assert {r[0]: (r[1], r[2]) for r in co_use_cores(table).collect()} == plain_cores(edges)
    assert co_use_cores(table.limit(0)).isEmpty()
