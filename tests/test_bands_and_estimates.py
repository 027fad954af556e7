"""Polarity bands at their bounds, and approximate reports within their stated errors."""

from __future__ import annotations

from compare import duckdb_over
from polarlens.operators.topics import polarity_band
from polarlens.plans import jobs
from polarlens.plans.analysis import Analysis


def test_bands_at_their_bounds(spark):
    scores = [0.5, -0.5, 0.5001, -0.5001, 0.0, None]
    rows = polarity_band(spark.createDataFrame([(str(i), c) for i, c in enumerate(scores)], "id string, compound double")).collect()
    assert [r["band"] for r in sorted(rows, key=lambda r: r["id"])] == ["neutral", "neutral", "extreme", "extreme", "neutral", None]


def linked(spark, path) -> dict[int, dict[str, tuple]]:
    """Compound, text and author of the tweets of each topic."""
    a = Analysis.from_source(spark, path)
    found: dict[int, dict[str, tuple]] = {}
    for r in a.links.join(a.tweets.withColumnRenamed("id", "tweet_id"), "tweet_id").collect():
        found.setdefault(r["conspiracy_id"], {})[r["tweet_id"]] = (r["compound"], r["content"], r["author_id"], r["happened_at"])
    return found


def test_quantiles_and_samples_of_compounds(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    topics = linked(spark, path)
    quantiles = jobs.compound_quantiles(spark, path).collect()
    assert {r["conspiracy_id"]: r["tweet_count"] for r in quantiles} == {t: len(rows) for t, rows in topics.items()}
    for r in quantiles:
        values = sorted(v[0] for v in topics[r["conspiracy_id"]].values())
        n = len(values)
        for name, share in {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}.items():
            low, high = values.index(r[name]) + 1, n - values[::-1].index(r[name])
            assert low - 0.01 * n - 1 <= share * n <= high + 0.01 * n + 1
    sample: dict[int, set] = {}
    for r in jobs.review_sample(spark, path).collect():
        compound, content, *_ = topics[r["conspiracy_id"]][r["id"]]
        assert abs(compound) > 0.5 and (r["compound"], r["content"]) == (compound, content)
        assert r["id"] not in sample.setdefault(r["conspiracy_id"], set())
        sample[r["conspiracy_id"]].add(r["id"])
    extreme = {t: sum(abs(v[0]) > 0.5 for v in rows.values()) for t, rows in topics.items()}
    assert {t: len(ids) for t, ids in sample.items()} == {t: min(100, n) for t, n in extreme.items() if n}


def test_estimated_authors_stay_close(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    exact = {(r["conspiracy_id"], r["year"], r["week"]): r[3] for r in jobs.exact_distinct_authors(spark, path).collect()}
    found = {(r["conspiracy_id"], r["year"], r["week"]): r["author_estimate"] for r in jobs.approx_distinct_authors(spark, path).collect()}
    assert found.keys() == exact.keys()
    off = sorted(abs(found[k] - n) / max(n, 1) for k, n in exact.items())
    assert all(found[k] == n for k, n in exact.items() if n <= 10) and off[-1] <= 0.15 and off[int(len(off) * 0.95)] <= 0.05


def test_heavy_hitters(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    counts = dict(duckdb_over(path).execute("SELECT hashtag_id, count(*) FROM tweet_hashtags GROUP BY 1").fetchall())
    n = sum(counts.values())
    found = {r["hashtag_id"]: r["estimated_count"] for r in jobs.heavy_hitter_hashtags(spark, path).collect()}
    assert {h for h, c in counts.items() if c > 0.01 * n} <= found.keys()
    assert all(counts[h] >= 0.009 * n and abs(c - counts[h]) <= 0.001 * n for h, c in found.items())
