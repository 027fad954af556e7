"""Change over time: sentiment drift and periods of topics, their active authors, and burstiness of accounts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarlens.functions.calendar import seconds_between


def topic_sentiment_drift(weekly_means: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Weeks in which a topic's mean compound moves by more than ``deviations`` standard deviations.

    ``weekly_means`` has one row per topic and week, so a topic's series is short
    however many tweets it sums up.  The move is from the topic's previous week
    with tweets; weeks without a date take no part.
    """
    series = Window.partitionBy("conspiracy_id")
    return (
        weekly_means.where("year is not null and week is not null")
        .select(
            F.col("conspiracy_id").cast("int"),
            "year",
            "week",
            "mean_compound",
            F.lag("mean_compound").over(series.orderBy("year", "week")).alias("previous_mean"),
            F.stddev_samp("mean_compound").over(series).alias("series_stddev"),
        )
        .withColumn("change", F.col("mean_compound") - F.col("previous_mean"))
        .where(F.abs("change") > deviations * F.col("series_stddev"))
        .select("conspiracy_id", "year", "week", "mean_compound", "previous_mean", "change", "series_stddev")
    )


def account_burstiness(tweets: DataFrame, accounts: DataFrame, min_tweets: int = 10) -> DataFrame:
    """Known accounts whose tweets come in bursts, by the gaps between consecutive ones.

    Burstiness is ``(s - m) / (s + m)`` for the mean ``m`` and the standard
    deviation ``s`` of the gaps in seconds (Goh and Barabasi, 2008), and 1 if all
    gaps are 0.  Only accounts above 0 are returned.  Gaps are taken within each
    day first and then between days, so an account with very many tweets is
    spread over as many tasks as it has days.
    """
    day = Window.partitionBy("author_id", "day").orderBy("happened_at")
    days = (
        tweets.where("happened_at is not null")
        .join(accounts.select(F.col("id").alias("author_id")), "author_id", "left_semi")
        .select("author_id", "happened_at", F.to_date("happened_at").alias("day"))
        .withColumn("gap", seconds_between(F.lag("happened_at").over(day), F.col("happened_at")))
        .groupBy("author_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("happened_at").alias("first"),
            F.max("happened_at").alias("last"),
            F.coalesce(F.sum(F.col("gap") * F.col("gap")), F.lit(0.0)).alias("squares"),
        )
    )
    before = F.lag("last").over(Window.partitionBy("author_id").orderBy("day"))
    totals = (
        days.withColumn("gap", F.coalesce(seconds_between(before, F.col("first")), F.lit(0.0)))
        .groupBy("author_id")
        .agg(
            F.sum("n").alias("tweet_count"),
            seconds_between(F.min("first"), F.max("last")).alias("span"),
            F.sum(F.col("squares") + F.col("gap") * F.col("gap")).alias("squares"),
        )
        .where(F.col("tweet_count") >= max(min_tweets, 2))
    )
    gaps = F.col("tweet_count") - 1
    mean, spread = F.col("mean_gap"), F.col("stddev_gap")
    return (
        totals.withColumn("mean_gap", F.col("span") / gaps)
        .withColumn("stddev_gap", F.sqrt(F.greatest(F.col("squares") / gaps - mean * mean, F.lit(0.0))))
        .select(
            F.col("author_id").alias("account_id"),
            "tweet_count",
            "mean_gap",
            "stddev_gap",
            F.when(mean == 0, 1.0).otherwise(F.try_divide(spread - mean, spread + mean)).alias("burstiness"),
        )
        .where("burstiness > 0")
    )


SCALE = 10_000  # compound scores have four decimals, so sums of this many times them are exact


def cheapest_division(counts: list[int], sums: list[int], squares: list[int], penalty: float | None = None) -> list[int]:
    """Where the periods of a series of weeks end, for the least cost.

    Weeks are given by the number of their values, the sum and the sum of
    squares.  A period costs the squared deviations from its mean and a
    ``penalty``, by default twice the variance of all values times the logarithm of
    their number.  Of divisions that cost the same, one with the fewest periods
    is taken.
    """
    weeks = len(counts)
    n, s, q = (np.concatenate([[0], np.cumsum(np.array(v, object))]) for v in (counts, sums, squares))
    # cost[i, j]: deviations within the weeks from i to before j, in whole numbers up to the last division.
    size = np.maximum(n[None, :] - n[:, None], 1)
    cost = ((size * (q[None, :] - q[:, None]) - (s[None, :] - s[:, None]) ** 2) / size).astype(float)
    cost[np.tril_indices(weeks + 1)] = np.inf
    if penalty is None:
        penalty = 2 * cost[0, weeks] / float(n[-1]) * np.log(float(n[-1]))
    cost += penalty
    best = np.full(weeks + 1, np.inf)
    best[0] = 0
    for j in range(1, weeks + 1):
        best[j] = (best[:j] + cost[:j, j]).min()
    # The same again for one period, two periods and so on, until the least cost is reached.
    exact, starts = np.where(np.arange(weeks + 1) == 0, 0.0, np.inf), []
    while exact[weeks] > best[weeks] * (1 + 1e-9):
        through = exact[:, None] + cost
        starts.append(through.argmin(axis=0))
        exact = through.min(axis=0)
    ends, at = [], weeks
    for start in reversed(starts):
        ends.append(at)
        at = int(start[at])
    return ends[::-1]


def sentiment_periods(scored: DataFrame, links: DataFrame, penalty: float | None = None) -> DataFrame:
    """Periods of each topic between lasting changes of its mean compound.

    Weeks run from Monday to Sunday and are named by their Monday.  Tweets are
    summed up per topic and week first, so one topic's series is short however
    many tweets it has.  ``penalty`` is what one more period must save in squared
    deviations.
    """
    value = F.round(F.col("compound") * SCALE).cast("long")
    weekly = (
        links.join(scored.select(F.col("id").alias("tweet_id"), "happened_at", value.alias("value")), "tweet_id")
        .where("happened_at is not null")
        .groupBy("conspiracy_id", F.date_trunc("week", "happened_at").cast("date").alias("week"))
        .agg(F.count("value").alias("n"), F.sum("value").alias("s"), F.sum(F.col("value") * F.col("value")).alias("q"))
    )

    def divide(topic: pd.DataFrame) -> pd.DataFrame:
        topic = topic.sort_values("week").reset_index(drop=True)
        price = None if penalty is None else penalty * SCALE**2
        ends = cheapest_division(*(topic[c].tolist() for c in "nsq"), price)
        rows = []
        for period, (start, end) in enumerate(zip([0, *ends], ends), 1):
            part = topic.iloc[start:end]
            total = int(part["n"].sum())
            rows.append((topic["conspiracy_id"][0], period, part["week"].iloc[0], part["week"].iloc[-1], total, int(part["s"].sum()) / total / SCALE))
        return pd.DataFrame(rows, columns=["conspiracy_id", "period", "first_week", "last_week", "tweet_count", "mean_compound"])

    return weekly.groupBy("conspiracy_id").applyInPandas(
        divide, "conspiracy_id int, period int, first_week date, last_week date, tweet_count long, mean_compound double"
    )


def author_sketches(tweets: DataFrame, links: DataFrame, precision: int = 13) -> DataFrame:
    """``(conspiracy_id, day, authors)``: a sketch of the distinct authors of each topic and day.

    A sketch takes at most ``2 ** precision`` bytes, whatever it counts.
    """
    dated = tweets.where("happened_at is not null").select(F.col("id").alias("tweet_id"), F.to_date("happened_at").alias("day"), "author_id")
    return links.join(dated, "tweet_id").groupBy(F.col("conspiracy_id").cast("int").alias("conspiracy_id"), "day").agg(
        F.hll_sketch_agg("author_id", precision).alias("authors")
    )


def active_authors(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimated distinct authors of each topic over the ``days`` that end with each day on which it has tweets."""
    covered = F.sequence(F.col("day"), F.date_add("day", days - 1))
    spread = sketches.select("conspiracy_id", F.explode(covered).alias("day"), "authors")
    return (
        spread.join(sketches.select("conspiracy_id", "day"), ["conspiracy_id", "day"], "left_semi")
        .groupBy("conspiracy_id", "day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("active_authors"))
    )
