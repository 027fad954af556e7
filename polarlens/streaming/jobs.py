"""Structured Streaming versions of the analysis.

Each job reads one input table as a stream while the other tables stay
static, and keeps its result in a stored table that survives a stop and a
restart:

* state that Spark keeps itself (de-duplication, windowed counts, running
  hashtag counts) lives in the query's checkpoint folder;
* tables merged by ``foreachBatch`` are versioned outputs whose commit
  record names the last micro-batch folded in, so a batch that is replayed
  after a restart is recognised and skipped instead of counted twice.

Static sides that are costly to compute (scores and links of the whole
corpus) are written once and read back, so micro-batches join against a
stored table instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from polarlens.functions.rules import DEFAULT_RULES, Rules
from polarlens.operators.quality import require_valid_lexicon
from polarlens.operators.reports import top_k
from polarlens.operators.selection import matching_hashtags
from polarlens.operators.sentiment import attach_scores, clean_and_score
from polarlens.operators.topics import classify_hashtags, is_extreme, tag_tweets, topic_dimension
from polarlens.sources import store
from polarlens.sources.corpus import DECLARED, Corpus

TWEET_SCHEMA = ", ".join(f"{n} {t.simpleString()}" for n, t in DECLARED["tweets"])
LINK_SCHEMA = ", ".join(f"{n} {t.simpleString()}" for n, t in DECLARED["tweet_hashtags"])


def read_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A parquet folder read as a stream of arriving files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _selected_ids(corpus: Corpus, rules: Rules) -> DataFrame:
    """Ids of tweets a selecting hashtag names; built from the static tables only."""
    links = corpus.tweet_hashtags.join(
        matching_hashtags(corpus.hashtags, rules.selection_terms), "hashtag_id", "left_semi"
    )
    return links.select(F.col("tweet_id").alias("id")).distinct()


def score_batch(batch: DataFrame, corpus: Corpus, rules: Rules) -> DataFrame:
    """The extended rows of a batch of tweets: scores for the selected ones."""
    selected = batch.join(_selected_ids(corpus, rules), "id", "left_semi")
    return attach_scores(batch, clean_and_score(selected.select("id", "content"), corpus.lexicon, batch))


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint folder across restarts."""
    return spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]


def _already_folded(spark: SparkSession, target: str, name: str, batch_id: int, checkpoint: str) -> bool:
    """Whether this stream has stored the batch before; the output of another stream is an error."""
    last = store.latest_commit(spark, target, name)
    if last is None:
        return False
    stream, _, batch = last.fingerprint.partition(" batch=")
    if stream != _stream_id(spark, checkpoint):
        raise ValueError(f"{name} under {target} belongs to another stream; restart with its checkpoint or use a new target")
    return int(batch) >= batch_id


def _fold(spark: SparkSession, target: str, name: str, batch_id: int, merged: DataFrame, checkpoint: str) -> None:
    store.write_output(merged, target, name, store.new_run_id(), f"{_stream_id(spark, checkpoint)} batch={batch_id}")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Sentiment scores appended as tweets arrive --------------------------------------------------


def stream_sentiment_scoring(tweets: DataFrame, corpus: Corpus, target: str, checkpoint: str,
                             rules: Rules = DEFAULT_RULES, once: bool = True) -> StreamingQuery:
    """Append each arriving tweet, with its four scores, to ``<target>/tweets``.

    Each micro-batch becomes its own committed part, keyed by batch id; a
    replayed batch that already committed is skipped, so no tweet is stored
    twice and none is skipped.
    """
    require_valid_lexicon(corpus.lexicon)
    spark = tweets.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"tweets_batches/{batch_id:012d}"
        if not _already_folded(spark, target, name, batch_id, checkpoint):
            _fold(spark, target, name, batch_id, score_batch(batch, corpus, rules), checkpoint)

    writer = tweets.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer).start()


def stored_stream_table(spark: SparkSession, target: str, name: str = "tweets_batches") -> DataFrame:
    """Union of every committed micro-batch part of a streamed table."""
    records = (
        spark.read.schema(store.COMMIT_SCHEMA)
        .json(f"{target.rstrip('/')}/{name}/*/_commits/*")
        .select("path")
        .collect()
    )
    paths = [r["path"] for r in records]
    if not paths:
        raise FileNotFoundError(f"no committed batches of {name} under {target}")
    return spark.read.parquet(*paths)


# Weekly statistics kept current -------------------------------------------------------------

COUNT_COLUMNS = ("tweet_count", "tweet_extreme_count", "tweet_neutral_count")


def _weekly_counts(extended: DataFrame, corpus: Corpus, rules: Rules) -> DataFrame:
    links = tag_tweets(extended, corpus.tweet_hashtags, classify_hashtags(corpus.hashtags, rules.topic_rules))
    a = F.abs(F.col("compound"))
    rows = links.join(extended.select(F.col("id").alias("tweet_id"), "happened_at", "compound"), "tweet_id")
    return (
        rows.groupBy(
            F.weekofyear("happened_at").cast("int").alias("week"),
            F.year("happened_at").cast("int").alias("year"),
            F.col("conspiracy_id").cast("int").alias("conspiracy_id"),
        )
        .agg(
            F.count(F.lit(1)).alias("tweet_count"),
            F.count_if(a > rules.threshold).alias("tweet_extreme_count"),
            F.count_if(a <= rules.threshold).alias("tweet_neutral_count"),
        )
    )


def with_ratio(counts: DataFrame) -> DataFrame:
    return counts.select(
        "week", "year", "conspiracy_id", *COUNT_COLUMNS,
        F.try_divide(F.col("tweet_extreme_count").cast("double"),
                     F.col("tweet_neutral_count").cast("double")).alias("tweet_ratio"),
    )


def stream_weekly_topic_stats(tweets: DataFrame, corpus: Corpus, target: str, checkpoint: str,
                              rules: Rules = DEFAULT_RULES, once: bool = True) -> StreamingQuery:
    """Fold each batch's weekly counts into ``<target>/conspiracies_in_weeks``.

    Tweets may arrive in any order and arbitrarily late: counts are added to
    whatever week the tweet belongs to, so nothing is dropped.  The stored
    table is replaced by a new committed version per batch, whose record
    names the batch, so a replayed batch is not added twice.
    """
    require_valid_lexicon(corpus.lexicon)
    spark = tweets.sparkSession
    name = "conspiracies_in_weeks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _already_folded(spark, target, name, batch_id, checkpoint):
            return
        # Links and counts both read the scores, so they are stored instead of scoring every text twice.
        scored = store.frozen(score_batch(batch, corpus, rules).select("id", "happened_at", "compound"))
        fresh = _weekly_counts(scored, corpus, rules)
        previous = store.latest_commit(spark, target, name)
        merged = fresh
        if previous is not None:
            merged = spark.read.parquet(previous.path).select("week", "year", "conspiracy_id", *COUNT_COLUMNS)
            merged = merged.unionByName(fresh)
        merged = merged.groupBy("week", "year", "conspiracy_id").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
        )
        _fold(spark, target, name, batch_id, with_ratio(merged), checkpoint)

    writer = tweets.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer).start()


# Top hashtags of extreme tweets, counted as bridge rows arrive ---------------------------------


def stream_hashtag_counts(links_stream: DataFrame, extreme_links: DataFrame, hashtags: DataFrame,
                          target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running (topic, hashtag) use counts of extreme tweets, kept in Spark's state.

    ``extreme_links`` (tweet_id, conspiracy_id) is a stored static table.
    Each trigger writes the complete counts as a new committed version.
    """
    spark = links_stream.sparkSession
    known = hashtags.select(F.col("id").alias("hashtag_id"))
    counts = (
        links_stream.join(extreme_links, "tweet_id")
        .join(known, "hashtag_id", "left_semi")
        .groupBy("conspiracy_id", "hashtag_id")
        .agg(F.count(F.lit(1)).alias("usage_count"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _already_folded(spark, target, "hashtag_use_counts", batch_id, checkpoint):
            _fold(spark, target, "hashtag_use_counts", batch_id, batch, checkpoint)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def top_hashtags_from_counts(counts: DataFrame, hashtags: DataFrame, topics: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(
        counts.join(hashtags.select(F.col("id").alias("hashtag_id"), "id", "value"), "hashtag_id"),
        ["conspiracy_id"],
        [F.col("usage_count").desc(), F.col("id").asc()],
        k,
    )
    t = F.broadcast(topics.select(F.col("id").alias("conspiracy_id"), F.col("value").alias("conspiracy")))
    return ranked.join(t, "conspiracy_id").select(
        F.col("conspiracy_id").cast("int"), F.col("rank").cast("int"), "id", "value", "conspiracy",
        F.col("usage_count").cast("bigint"),
    )


# Posting sessions of accounts ------------------------------------------------------------------


def merge_sessions(sessions: DataFrame, pause: str, *within: Column) -> DataFrame:
    """Join sessions of an account that are less than ``pause`` apart; a tweet is a session of its own length zero.

    ``within`` limits the work to parts of an account's sessions.  The result
    does not depend on the order or the grouping in which sessions are joined.
    """
    order = Window.partitionBy("account_id", *within).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = before.isNull() | (F.col("started_at") >= before + F.expr(f"interval {pause}"))
    numbered = sessions.withColumn("_number", F.count_if(starts).over(order))
    return numbered.groupBy("account_id", *within, "_number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("tweet_count").alias("tweet_count")
    ).select(*SESSION_COLUMNS)


SESSION_COLUMNS = ("account_id", "started_at", "ended_at", "tweet_count")


def stream_account_sessions(tweets: DataFrame, target: str, checkpoint: str, pause: str = "30 minutes",
                            once: bool = True) -> StreamingQuery:
    """Keep ``<target>/account_sessions`` current: stretches in which an account never pauses for ``pause``.

    A late tweet, however old, may extend a session or join two, so each batch
    is joined with the stored sessions of its accounts; those of other accounts
    are copied as they are.  Within a batch, the tweets of each account and day
    are joined first, so the busiest account spreads over many tasks.
    """
    spark = tweets.sparkSession
    name = "account_sessions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if _already_folded(spark, target, name, batch_id, checkpoint):
            return
        single = batch.where("author_id is not null and happened_at is not null").select(
            F.col("author_id").alias("account_id"), F.col("happened_at").alias("started_at"),
            F.col("happened_at").alias("ended_at"), F.lit(1).cast("long").alias("tweet_count"),
        )
        fresh = store.frozen(merge_sessions(single, pause, F.to_date("started_at")))
        previous = store.latest_commit(spark, target, name)
        if previous is None:
            merged = merge_sessions(fresh, pause)
        else:
            stored, accounts = spark.read.parquet(previous.path), fresh.select("account_id").distinct()
            touched = stored.join(accounts, "account_id", "left_semi").unionByName(fresh)
            merged = stored.join(accounts, "account_id", "left_anti").unionByName(merge_sessions(touched, pause))
        _fold(spark, target, name, batch_id, merged, checkpoint)

    writer = tweets.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer).start()


# Distinct links stored once ----------------------------------------------------------------------


def stream_link_dedup(links_stream: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each distinct (tweet_id, hashtag_id) to ``<target>/distinct_links`` at first arrival.

    The seen pairs are Spark's de-duplication state in the checkpoint, and
    the file sink commits each batch exactly once.  A repeat can arrive at
    any later time, so the state holds every pair seen (use the RocksDB
    state store for large inputs).
    """
    writer = (
        links_stream.dropDuplicates(["tweet_id", "hashtag_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", f"{target.rstrip('/')}/distinct_links")
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


# Hourly counts closed after a lateness allowance ---------------------------------------------


def topic_links_without_scores(corpus: Corpus, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(tweet_id, conspiracy_id) of selected tweets, from the static tables only.

    A selected tweet with content is always scored, so these are its links;
    the tweet's own content decides at arrival whether it is scored.
    """
    sel = _selected_ids(corpus, rules).select(F.col("id").alias("tweet_id"))
    return (
        corpus.tweet_hashtags.join(classify_hashtags(corpus.hashtags, rules.topic_rules), "hashtag_id")
        .join(sel, "tweet_id", "left_semi")
        .select("tweet_id", "conspiracy_id")
        .distinct()
    )


def stream_hourly_counts(tweets: DataFrame, topic_links: DataFrame, target: str, checkpoint: str,
                         lateness: str = "2 hours", once: bool = True) -> StreamingQuery:
    """Tweets per topic and hour; an hour is final once the watermark passes it.

    Rows later than ``lateness`` behind the newest event time seen are
    dropped, and each closed hour is appended once to ``<target>/hourly_counts``.
    """
    counted = (
        tweets.filter(F.col("content").isNotNull() & F.col("happened_at").isNotNull())
        .withColumn("event_time", F.col("happened_at").cast("timestamp"))
        .withWatermark("event_time", lateness)
        .join(topic_links, F.col("id") == F.col("tweet_id"))
        .groupBy(F.window("event_time", "1 hour"), "conspiracy_id")
        .agg(F.count(F.lit(1)).alias("tweet_count"))
        .select(
            F.col("conspiracy_id").cast("int").alias("conspiracy_id"),
            F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
            F.col("window.end").cast("timestamp_ntz").alias("hour_end"),
            "tweet_count",
        )
    )
    writer = (
        counted.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", f"{target.rstrip('/')}/hourly_counts")
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query that stops by itself when the available input is done."""
    _run(start())


def topics(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return topic_dimension(spark, rules.topic_labels)


def extreme_topic_links(extended: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    ext = extended.filter(is_extreme(F.col("compound"), threshold)).select(F.col("id").alias("tweet_id"))
    return links.join(ext, "tweet_id", "left_semi").select("tweet_id", "conspiracy_id")
