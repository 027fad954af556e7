"""Mixing of sources to target weights by a low-discrepancy schedule.

The words of each source form a stream: its documents in shuffled order, begun
again when it ends.  The stream is cut into blocks of equal length.  A schedule
of slots says which source fills which slot: slot ``t`` of ``n`` has the
golden-ratio lattice point ``t * g mod n``, and the cumulative block counts map
that point to a source.  Every source is thus spread evenly over the mix.  The
r-th slot of a source takes the r-th block of its stream.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from polarlens.llm.common import BLANKS, WORD
from polarlens.sources.store import frozen

SHUFFLE_BUCKETS = 4096
RUN = 65536  # slots handled together when slots are numbered


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """One row per source: number, words, target and the first of its blocks.

    Sources in code-point order (null last) get ``weights`` in turn and divide
    ``share`` times all words by them.  A target stops at ``max_repeats`` times
    the words of its source; the excess goes to the others by weight.
    """
    everything = W.partitionBy()
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    filled = W.orderBy((F.col("cap") / F.col("weight")), "source_no")
    before = F.coalesce(F.sum("cap").over(filled.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    # Words per unit of weight if all sources that fill up earlier are full.  The largest is the final level.
    level = (share * F.sum("source_size").over(everything) - before) / F.sum("weight").over(filled.rowsBetween(0, W.unboundedFollowing))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("cap", max_repeats * F.col("source_size").cast("double"))
        .withColumn("level", level)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target", F.floor("target").alias("quota"))
    )


def slot_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """Slots of the mix: ``slot``, ``source_no`` and ``block``, the rank of the slot within its source."""
    blocks = F.ceil(F.col("quota") / block_words)
    counted = sources.withColumn("blocks", blocks).withColumn(
        "first", F.sum("blocks").over(W.orderBy("source_no")) - F.col("blocks")
    )
    total = int(counted.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0])
    step = max(1, round(total * (5**0.5 - 1) / 2))
    while gcd(step, max(total, 1)) > 1:
        step += 1
    back = pow(step, -1, total) if total > 1 else 0
    run_start = F.col("run") * RUN
    run_end = F.least(run_start + RUN, F.col("blocks")) - 1
    points = (
        counted.where("blocks > 0")
        .select("source_no", "blocks", "first", F.explode(F.sequence(F.lit(0), F.expr(f"(blocks - 1) div {RUN}"))).alias("run"))
        .repartition("source_no", "run")
        .select("source_no", F.explode(F.sequence(F.col("first") + run_start, F.col("first") + run_end)).alias("point"))
    )
    # The slot whose lattice point this is: point = slot * step mod total.
    slot = (F.col("point").cast("decimal(19,0)") * F.lit(back).cast("decimal(19,0)")) % F.lit(max(total, 1)).cast("decimal(19,0)")
    placed = points.select("source_no", slot.cast("long").alias("slot")).withColumn("run", F.expr(f"slot div {RUN}"))
    earlier = W.partitionBy("source_no").orderBy("run").rowsBetween(W.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source_no", "run").agg(F.count(F.lit(1)).alias("n"))
        .select("source_no", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    within = F.row_number().over(W.partitionBy("source_no", "run").orderBy("slot"))
    return placed.join(offsets, ["source_no", "run"]).select("slot", "source_no", (F.col("before") + within - 1).alias("block"))


def shuffled_streams(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Place each document in the stream of its source: ``start`` is the number of words before it."""
    mixed = F.xxhash64(F.lit(seed), "doc_id", "row")
    placed = (
        sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
        .drop(sources["source"])
        .withColumn("order", mixed)
        .withColumn("bucket", F.pmod(F.shiftright("order", 32), F.lit(SHUFFLE_BUCKETS)))
    )
    earlier = W.partitionBy("source_no").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
        .select("source_no", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    within = W.partitionBy("source_no", "bucket").orderBy("order", "doc_id", "row", "id").rowsBetween(W.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return placed.join(offsets, ["source_no", "bucket"]).withColumn("start", start)


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 2048,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns two tables.  The first has one row per document: ``id`` (its number
    in this plan), ``doc_id``, ``row`` (hash of the text), ``source``, ``size``
    in words, ``source_size`` and ``target`` of its source.  The second holds the
    mix: for each piece of a document its ``slot``, ``id``, ``doc_id``, ``row``,
    ``first_word`` and ``n_words``.  Each source gives its whole target, rounded
    down.  The same input gives the same mix.

    A null text has no words and is never taken.  A null source is a source of
    its own.  Repeated rows are separate documents.  Other columns are ignored.
    """
    sizes = frozen(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("row"),
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("id"),
        )
    )
    sources = source_targets(sizes, weights, share, max_repeats)
    streams = shuffled_streams(sizes, sources, seed)
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    passes = (
        streams.where("size > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("begin", begin)
        .withColumn("end", F.least(begin + F.col("size"), F.col("quota")))
        .where("begin < end")
    )
    low, high = F.col("block") * block_words, (F.col("block") + 1) * block_words
    pieces = passes.withColumn(
        "block", F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})"))
    ).select(
        "source_no", "block", "id", "doc_id", "row",
        (F.greatest("begin", low) - F.col("begin")).alias("first_word"),
        (F.least("end", high) - F.greatest("begin", low)).alias("n_words"),
    )
    mix = pieces.join(slot_schedule(sources, block_words), ["source_no", "block"]).drop("source_no", "block")
    return streams.select("id", "doc_id", "row", "source", "size", "source_size", "target"), mix


def words_taken(plan: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a plan with ``taken``, the words that the mix takes from each."""
    taken = mix.groupBy("id").agg(F.sum("n_words").alias("taken"))
    return plan.join(taken, "id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def cut_words(text: Column, first: Column, count: Column) -> Column:
    """``count`` words of a text from position ``first`` on, joined by single blanks."""
    words = F.split(F.btrim(text, F.lit(BLANKS)), r"[\x20\x09-\x0D]+")
    return F.array_join(F.slice(words, (first + 1).cast("int"), count.cast("int")), " ")


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``slot``, ``doc_id``, ``source``, ``n_words`` and ``text`` of each piece.

    Options are those of :func:`mix_sources`.  A document that a slot takes
    whole keeps its text unchanged; of a cut one, the words are joined by
    single blanks.  Sort by ``slot`` to read the mix in training order.
    """
    plan, mix = mix_sources(docs, **options)
    texts = docs.groupBy("doc_id", F.xxhash64("text").alias("row")).agg(F.first("text").alias("text"))
    pieces = mix.join(plan.select("id", "source", "size"), "id")
    same = pieces["doc_id"].eqNullSafe(texts["doc_id"]) & (pieces["row"] == texts["row"])
    whole = F.col("n_words") == F.col("size")
    return pieces.join(texts, same).select(
        "slot", pieces["doc_id"], "source", "n_words",
        F.when(whole, F.col("text")).otherwise(cut_words(F.col("text"), F.col("first_word"), F.col("n_words"))).alias("text"),
    )
