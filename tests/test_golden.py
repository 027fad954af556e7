"""A small hand-built corpus covering the semantics of selection, tagging, weeks and reports.

Scores are injected for the selected tweets so the relational stages are
checked apart from the scorer.  All rows are invented for the test.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from polarlens.operators.reports import top_accounts, top_hashtags
from polarlens.operators.selection import selected_tweets
from polarlens.operators.topics import classify_hashtags, tag_tweets, topic_dimension
from polarlens.operators.weekly import topic_timeline, weekly_topic_stats

ACCOUNTS = [(1, "Ada", "ada"), (2, "Bo", "bo"), (3, "Cy", "cy")]
HASHTAGS = [
    (1, "QAnon"), (2, "magazine"), (3, "DeepStateVirus"), (4, "BillGates"), (5, "Porsche911"),
    (6, "news"), (7, "QAnonDeepState"), (8, "FLATEARTH"), (9, None),
]
# id, author, time, hashtag ids, injected compound
TWEETS = [
    ("1", 1, datetime(2020, 3, 11), [1, 2, 6], 0.8),
    ("2", 1, datetime(2020, 3, 12), [1, 6, 6], -0.7),
    ("3", 2, datetime(2020, 3, 13), [2], 0.5),
    ("4", 2, datetime(2020, 3, 11), [3, 4], -0.5001),
    ("5", 3, datetime(2020, 3, 11), [4, 5], 0.9),
    ("6", 3, datetime(2021, 1, 1), [7], 0.9),
    ("7", 3, datetime(2019, 12, 30), [8], -0.5),
    ("8", None, datetime(2019, 1, 2), [8], 0.6),
    ("9", 1, datetime(2020, 3, 11), [9], 0.9),
    ("10", 2, datetime(2020, 3, 11), [], 0.9),
]


@pytest.fixture(scope="module")
def world(spark):
    tweets = spark.createDataFrame(
        [(t[0], f"text {t[0]}", t[1], t[2]) for t in TWEETS],
        "id string, content string, author_id bigint, happened_at timestamp_ntz",
    )
    bridge = spark.createDataFrame(
        [(t[0], h) for t in TWEETS for h in t[3]], "tweet_id string, hashtag_id bigint"
    )
    hashtags = spark.createDataFrame(HASHTAGS, "id bigint, value string")
    accounts = spark.createDataFrame(ACCOUNTS, "id bigint, name string, screen_name string")
    injected = spark.createDataFrame([(t[0], t[4]) for t in TWEETS], "id string, compound double")
    sel = selected_tweets(tweets, bridge, hashtags).select("id").join(injected, "id")
    scored = tweets.join(sel, "id", "left")
    links = tag_tweets(scored, bridge, classify_hashtags(hashtags))
    topics = topic_dimension(spark)
    return dict(tweets=tweets, bridge=bridge, hashtags=hashtags, accounts=accounts,
                scored=scored, links=links, topics=topics)


def test_selection_gates_scoring(world):
    scored = {r["id"]: r["compound"] for r in world["scored"].collect()}
    assert len(scored) == 10
    assert {k for k, v in scored.items() if v is None} == {"5", "9", "10"}


def test_topic_links(world):
    got = sorted((r["tweet_id"], r["conspiracy_id"]) for r in world["links"].collect())
    assert got == sorted([("1", 2), ("2", 2), ("3", 2), ("4", 1), ("4", 6), ("6", 1), ("7", 12), ("8", 12)])


def test_weekly_table_and_dates(world, spark):
    weekly = weekly_topic_stats(world["scored"], world["links"])
    timeline = topic_timeline(weekly, world["topics"])
    got = sorted(
        (r["conspiracy_id"], r["year"], r["week"], r["tweet_count"], r["tweet_extreme_count"],
         r["tweet_neutral_count"], r["tweet_ratio"])
        for r in weekly.collect()
    )
    assert got == [
        (1, 2020, 11, 1, 1, 0, None),
        (1, 2021, 53, 1, 1, 0, None),
        (2, 2020, 11, 3, 2, 1, 2.0),
        (6, 2020, 11, 1, 1, 0, None),
        (12, 2019, 1, 2, 1, 1, 1.0),
    ]
    dates = {(r["conspiracy_id"], r["year"], r["week"]): r["date"] for r in timeline.collect()}
    assert dates[(2, 2020, 11)] == date(2020, 3, 18)
    assert dates[(1, 2021, 53)] == date(2022, 1, 7)
    assert dates[(12, 2019, 1)] == date(2019, 1, 8)
    labels = {r["conspiracy_id"]: r["value"] for r in timeline.collect()}
    assert labels[12] == "FlatEarth"


def test_top_accounts_ties_and_unknown_authors(world):
    out = top_accounts(world["scored"], world["links"], world["accounts"], world["topics"])
    got = sorted((r["conspiracy_id"], r["rank"], r["id"], r["tweet_count"]) for r in out.collect())
    assert got == [(1, 1, 2, 1), (1, 2, 3, 1), (2, 1, 1, 2), (6, 1, 2, 1)]


def test_top_hashtags_count_every_use(world):
    out = top_hashtags(world["scored"], world["links"], world["bridge"], world["hashtags"], world["topics"])
    got = sorted((r["conspiracy_id"], r["rank"], r["id"], r["usage_count"]) for r in out.collect())
    assert got == [
        (1, 1, 3, 1), (1, 2, 4, 1), (1, 3, 7, 1),
        (2, 1, 6, 3), (2, 2, 1, 2), (2, 3, 2, 1),
        (6, 1, 3, 1), (6, 2, 4, 1),
        (12, 1, 8, 1),
    ]


def test_top_k_plans_a_partial_limit_before_the_shuffle(world):
    out = top_accounts(world["scored"], world["links"], world["accounts"], world["topics"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(world):
    a = weekly_topic_stats(world["scored"], world["links"])
    b = weekly_topic_stats(world["scored"].repartition(7), world["links"].repartition(3))
    assert sorted(a.collect()) == sorted(b.collect())
    assert F is not None
