"""Posting sessions from a stream with late tweets, and themes of made-up texts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from polarlens.sources import store
from polarlens.streaming.jobs import TWEET_SCHEMA, read_stream, run_to_end, stream_account_sessions


def plain_sessions(tweets: list[tuple]) -> set[tuple]:
    found = set()
    for account in {t[2] for t in tweets} - {None}:
        times = sorted(t[3] for t in tweets if t[2] == account and t[3])
        open_session = []
        for at in [*times, None]:
            if open_session and (at is None or at - open_session[-1] >= timedelta(minutes=30)):
                found.add((account, open_session[0], open_session[-1], len(open_session)))
                open_session = []
            open_session.append(at)
    return found


def test_sessions_do_not_depend_on_the_order_of_arrival(spark, scratch):
    # Made-up tweets over three days, some exactly 30 minutes apart, some at the same time.
    rng = random.Random(3)
    start = datetime(2020, 5, 1)
    tweets = [
        (str(i), "x", rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *[start + timedelta(minutes=5 * rng.randrange(900))] * 30]))
        for i in range(500)
    ]
    for part in range(5):
        rows = tweets[part::5]
        spark.createDataFrame(rows, TWEET_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{part}")
        if part in (1, 4):
            stream = read_stream(spark, f"{scratch}/in/*", TWEET_SCHEMA, 1)
            run_to_end(lambda: stream_account_sessions(stream, f"{scratch}/out", f"{scratch}/checkpoint"))
            stored = store.read_output(spark, f"{scratch}/out", "account_sessions").collect()
            arrived = [t for k in range(part + 1) for t in tweets[k::5]]
            assert len(stored) == len({tuple(r) for r in stored}) and {tuple(r) for r in stored} == plain_sessions(arrived)
