"""Weekly statistics kept current from a stream of made-up tweets."""

from __future__ import annotations

from datetime import datetime

from polarlens.sources import store
from polarlens.sources.corpus import Corpus
from polarlens.streaming import jobs


def test_each_batch_is_scored_once(spark, scratch, monkeypatch):
    tweets = [("1", "good day", 1, datetime(2020, 5, 4)), ("2", "a day", 1, datetime(2020, 5, 5)), ("3", "good", 1, datetime(2020, 5, 5))]
    arriving = spark.createDataFrame(tweets, jobs.TWEET_SCHEMA)
    arriving.write.parquet(f"{scratch}/in")
    corpus = Corpus(
        arriving,
        spark.createDataFrame([(1, "a", "a")], "id long, name string, screen_name string"),
        spark.createDataFrame([(7, "qanon")], "id long, value string"),
        spark.createDataFrame([("1", 7), ("2", 7)], jobs.LINK_SCHEMA),
        spark.createDataFrame([("good", 2.5, 0.0, False)], "token string, valence double, boost double, negates boolean"),
    )
    plans, count = [], jobs._weekly_counts

    def watched(extended, *rest):
        plans.append(extended._jdf.queryExecution().optimizedPlan().toString())
        return count(extended, *rest)

    monkeypatch.setattr(jobs, "_weekly_counts", watched)
    jobs.run_to_end(lambda: jobs.stream_weekly_topic_stats(
        jobs.read_stream(spark, f"{scratch}/in", jobs.TWEET_SCHEMA), corpus, f"{scratch}/out", f"{scratch}/checkpoint"))
    stored = store.read_output(spark, f"{scratch}/out", "conspiracies_in_weeks").collect()
    assert [(r["week"], r["tweet_count"], r["tweet_extreme_count"], r["tweet_neutral_count"]) for r in stored] == [(19, 2, 1, 1)]
    assert len(plans) == 1 and "split(" not in plans[0]  # stored scores, not the texts' words
