"""Periods of sentiment against all divisions, and sketches of authors against exact counts."""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from polarlens.operators.dynamics import SCALE, active_authors, author_sketches, cheapest_division, sentiment_periods


def plain_cost(weeks: list[list[float]], ends: tuple, penalty: float) -> float:
    total = 0.0
    for start, end in zip((0, *ends), ends):
        values = [v for week in weeks[start:end] for v in week]
        mean = sum(values) / len(values)
        total += sum((v - mean) ** 2 for v in values) + penalty
    return total


def test_division_is_the_cheapest_of_all():
    rng = random.Random(1)
    for _ in range(60):
        weeks = [[round(rng.gauss(rng.choice([0, 0.6]), 0.1), 4) for _ in range(rng.randint(1, 4))] for _ in range(rng.randint(1, 9))]
        values = [v for week in weeks for v in week]
        mean = sum(values) / len(values)
        penalty = 2 * sum((v - mean) ** 2 for v in values) / len(values) * math.log(len(values))
        whole = [[round(v * SCALE) for v in week] for week in weeks]
        found = cheapest_division([len(w) for w in whole], [sum(w) for w in whole], [sum(v * v for v in w) for w in whole])
        cuts = range(1, len(weeks))
        every = [(*c, len(weeks)) for k in range(len(weeks)) for c in itertools.combinations(cuts, k)]
        assert plain_cost(weeks, tuple(found), penalty) <= min(plain_cost(weeks, e, penalty) for e in every) * (1 + 1e-6) + 1e-9


def test_periods_of_topics(spark):
    # Made-up scores: topic 1 turns for good in the eleventh week; topic 2 never changes; New Year splits no week.
    monday = datetime(2019, 11, 4)
    rows, links = [], []
    for week in range(20):
        for k in range(6):
            at = monday + timedelta(weeks=week, days=k)
            rows += [(f"{week}-{k}-a", at, (0.5 if week < 10 else -0.5) + k / 100), (f"{week}-{k}-b", at, 0.25)]
            links += [(f"{week}-{k}-a", 1), (f"{week}-{k}-b", 2)]
    rows.append(("undated", None, -1.0))
    links.append(("undated", 2))
    found = sentiment_periods(
        spark.createDataFrame(rows, "id string, happened_at timestamp_ntz, compound double"), spark.createDataFrame(links, "tweet_id string, conspiracy_id int")
    )
    got = sorted(map(tuple, found.collect()))
    last = date(2019, 11, 4) + timedelta(weeks=19)
    assert [r[:5] for r in got] == [
        (1, 1, date(2019, 11, 4), date(2020, 1, 6), 60), (1, 2, date(2020, 1, 13), last, 60), (2, 1, date(2019, 11, 4), last, 120)
    ]
    assert [r[5] for r in got] == pytest.approx([0.525, -0.475, 0.25])


def test_author_estimates_stay_close_to_exact_counts(spark):
    # Made-up posts; topic 3 has no known author.
    posts = spark.range(60_000).select(
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") % 50 > 0, F.pmod(F.xxhash64("id"), F.lit(9_000))).alias("author_id"),
        F.expr("timestamp_ntz'2020-01-01' + make_interval(0, 0, 0, cast(pow(id % 300, 2) / 900 as int), 3)").alias("happened_at"),
    )
    topic = F.when(F.col("id") % 50 == 0, 3).when(F.col("id") % 1000 == 1, 2).otherwise(1)
    links = posts.select(F.col("id").alias("tweet_id"), topic.alias("conspiracy_id"))
    found = {(r[0], r[1]): r[2] for r in active_authors(author_sketches(posts, links)).collect()}
    authors: dict[tuple, set] = {}
    for r in posts.join(links, F.col("id") == F.col("tweet_id")).collect():
        authors.setdefault((r["conspiracy_id"], r["happened_at"].date()), set()).add(r["author_id"])
    assert found.keys() == authors.keys()
    off = []
    for (topic, day), estimate in found.items():
        exact = len(set().union(*(v for (t, d), v in authors.items() if t == topic and timedelta(0) <= day - d < timedelta(28))) - {None})
        assert exact > 10 or estimate == exact
        off.append(abs(estimate - exact) / max(exact, 1))
    assert max(off) < 0.15 and sorted(off)[int(len(off) * 0.95)] < 0.05
