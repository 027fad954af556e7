"""Iterative algorithms over the hashtag co-use graph.

The graph's edges are the rows of ``hashtag_cooccurrence``: an undirected
edge between two hashtag ids, weighted by the number of selected tweets
that carry both.  Every algorithm keeps one row per node, joins it to the
edge list once per round and aggregates by node, so a round is two
shuffles keyed by node id whatever the graph's size.  Each round's state is
checkpointed to the shared checkpoint folder: the lineage stays one round
deep, and a lost executor costs at most one round of recomputation.  The
only values that reach the driver are per-round scalars (rows changed,
largest change) that decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarlens.sources.store import frozen


def arcs(edges: DataFrame, a: str = "hashtag_a", b: str = "hashtag_b",
         weight: str = "tweet_count") -> DataFrame:
    """Both directions of every undirected edge, as ``(src, dst, weight)``."""
    fwd = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), F.col(weight).alias("weight"))
    back = fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    return fwd.unionByName(back)


def connected_components(edges: DataFrame, a: str = "hashtag_a", b: str = "hashtag_b") -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id reachable.

    Alternates two contractions until every component is a star around its
    smallest node.  The first links each node's larger neighbours to its
    smallest neighbour, the second links each node and its smaller
    neighbours to the smallest of them.  Paths shrink geometrically, so the
    number of rounds grows with the logarithm of the graph's size, not with
    its diameter.  A node with very many links is aggregated before it is
    joined, so adaptive execution can split it.
    """
    pair = F.struct(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    links = frozen(edges.where(F.col(a) != F.col(b)).select(pair.alias("p")).select("p.*").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        low = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        raised = links.select(F.col("to").alias("node"), F.col("node").alias("up")).join(low, "node")
        links = raised.select(F.col("up").alias("node"), F.col("low").alias("to"))
        low = links.groupBy("node").agg(F.min("to").alias("low"))
        moved = links.join(low, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = frozen(moved.unionByName(low.withColumnRenamed("low", "to")).distinct())
        before, state = state, links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            break
    centres = links.select(F.col("to").alias("node"), "to").distinct()
    return links.unionByName(centres).withColumnRenamed("to", "component")


def hashtag_communities(cooccurrence: DataFrame) -> DataFrame:
    """Connected communities of the co-use graph, with their sizes.

    Sizes come from an aggregate joined back by component id rather than a
    window over the component, so one giant component is still counted by
    many tasks (partial aggregation) and joined with adaptive skew handling.
    """
    comps = connected_components(cooccurrence)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("community_size"))
    return comps.join(sizes, "component").select(
        F.col("node").cast("bigint").alias("hashtag_id"),
        F.col("component").cast("bigint").alias("community_id"),
        F.col("community_size").cast("bigint"),
    )


def core_numbers(edges: DataFrame, a: str = "hashtag_a", b: str = "hashtag_b") -> DataFrame:
    """``(node, core, neighbours)``: the greatest k for which a node has k neighbours in a group where all have k.

    Each node starts with its number of neighbours as the estimate.  A round
    lowers it to the greatest k for which at least k neighbours still have k or
    more, and the last round changes nothing (Montresor, De Pellegrini and
    Miorandi, 2013).  Neighbours with equal estimates are counted before a node's
    own are put in order, so a node with very many neighbours costs one row per
    different estimate.
    """
    both = frozen(arcs(edges.withColumn("_one", F.lit(1)), a, b, "_one").where("src != dst").select("src", "dst").distinct())
    state = frozen(both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("neighbours")).withColumn("core", F.col("neighbours")))
    down = Window.partitionBy("node").orderBy(F.desc("level"))
    while True:
        known = state.select(F.col("node").alias("dst"), F.col("core").alias("level"))
        levels = both.join(known, "dst").groupBy(F.col("src").alias("node"), "level").agg(F.count(F.lit(1)).alias("n"))
        reached = levels.withColumn("k", F.least("level", F.sum("n").over(down))).groupBy("node").agg(F.max("k").alias("k"))
        step = frozen(state.join(reached, "node").select("node", "neighbours", F.least("core", "k").alias("core"), (F.col("k") < F.col("core")).alias("moved")))
        state = step.drop("moved")
        if step.where("moved").isEmpty():
            return state.select("node", "core", "neighbours")


def co_use_cores(cooccurrence: DataFrame) -> DataFrame:
    """How deep in the core of the co-use graph each hashtag lies, and its number of neighbours."""
    return core_numbers(cooccurrence).select(
        F.col("node").alias("hashtag_id"), F.col("core").cast("int").alias("core"), F.col("neighbours").alias("neighbour_count")
    )


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7,
                      max_rounds: int = 500) -> DataFrame:
    """``(node, score)``: PageRank of a directed graph with rows ``(src, dst, weight)``.

    Each node passes ``damping`` of its score along its edges in proportion to
    their weight; a node without outgoing edges passes it to all nodes alike.
    Scores sum to one.  Rounds stop when no score moves by more than
    ``tolerance`` relative to itself; the distance to the fixed point is then
    below ``tolerance * damping / (1 - damping)``.
    """
    totals = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    share = frozen(
        edges.join(totals, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share"))
    )
    ends = share.select(F.col("src").alias("node"), F.lit(False).alias("end")).unionByName(
        share.select(F.col("dst").alias("node"), F.lit(True).alias("end"))
    )
    nodes = frozen(ends.groupBy("node").agg(F.bool_and("end").alias("end")))
    n, n_ends = nodes.agg(F.count(F.lit(1)), F.count_if("end")).first()
    scores = nodes.withColumn("score", F.lit(1.0 / max(n, 1)))
    if not n:
        return scores.select("node", "score")
    held = n_ends / n
    for _ in range(max_rounds):
        incoming = (
            share.join(scores, share.src == scores.node)
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("share") * F.col("score")).alias("flow"))
        )
        base = (1.0 - damping + damping * held) / n
        step = frozen(
            scores.withColumnRenamed("score", "before").join(incoming, "node", "left").select(
                "node",
                "end",
                (F.lit(base) + F.lit(damping) * F.coalesce("flow", F.lit(0.0))).alias("score"),
                "before",
            )
        )
        scores = step.drop("before")
        moved, held = step.agg(
            F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")),
            F.coalesce(F.sum(F.when(F.col("end"), F.col("score"))), F.lit(0.0)),
        ).first()
        if moved <= tolerance:
            return scores.select("node", "score")
    raise RuntimeError(f"scores still move by {moved} after {max_rounds} rounds")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7,
             max_rounds: int = 500) -> DataFrame:
    """``(node, score)``: weighted PageRank of an undirected graph."""
    return weighted_pagerank(arcs(edges), damping, tolerance, max_rounds)


def ranked(df: DataFrame, score: str, key: str, rank_col: str = "rank") -> DataFrame:
    """Add a global 1-based rank: ``score`` descending, ties by ``key`` ascending.

    The rows are range-partitioned and sorted, and each row takes its place
    within its partition from ``monotonically_increasing_id`` (the partition
    index in the upper bits, the position in the lower ones).  The numbered
    rows are stored once, so the partition layout is fixed; the row counts
    per partition, one row per partition, then give each partition its
    offset.  No task holds more than its own range, and nothing goes
    through Python.
    """
    numbered = frozen(
        df.orderBy(F.col(score).desc(), F.col(key).asc())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_place", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_place") + 1).cast("int").alias(rank_col),
    )


def hashtag_pagerank(cooccurrence: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every hashtag in the co-use graph, with its global rank."""
    scores = pagerank(cooccurrence, damping).select(
        F.col("node").cast("bigint").alias("hashtag_id"), F.col("score").cast("double")
    )
    return ranked(scores, "score", "hashtag_id")


def propagate_topics(cooccurrence: DataFrame, hashtag_topics: DataFrame,
                     max_rounds: int = 30) -> DataFrame:
    """Topics for unclassified hashtags, spread from classified ones.

    Seeds are graph nodes with a rule topic and never change.  In each round
    every other node takes the topic with the greatest total edge weight to
    neighbours labelled in the round before (ties to the smaller topic id);
    a node with no labelled neighbour keeps its state.  Stops when a round
    changes nothing, or after ``max_rounds``.  Returns
    ``(hashtag_id, conspiracy_id, support)`` for labelled non-seed nodes,
    ``support`` being the winning weight in the last round.
    """
    directed = frozen(arcs(cooccurrence))
    nodes = directed.select(F.col("src").alias("node")).distinct()
    seeds = frozen(nodes.join(
        hashtag_topics.select(F.col("hashtag_id").alias("node"), F.col("conspiracy_id").alias("topic")),
        "node",
    ))
    free = frozen(nodes.join(seeds, "node", "left_anti"))
    state = frozen(free.select(
        "node", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("bigint").alias("support")))
    best = Window.partitionBy("node").orderBy(F.col("weight").desc(), F.col("topic").asc())
    for _ in range(max_rounds):
        labelled = seeds.unionByName(state.filter(F.col("topic").isNotNull()).select("node", "topic"))
        votes = (
            directed.join(labelled, directed.src == labelled.node)
            .groupBy(F.col("dst").alias("node"), "topic")
            .agg(F.sum("weight").alias("weight"))
            .join(free, "node", "left_semi")
        )
        winners = (
            votes.withColumn("pick", F.row_number().over(best))
            .filter(F.col("pick") == 1)
            .select("node", F.col("topic").alias("new_topic"), F.col("weight").alias("new_support"))
        )
        step = frozen(
            state.join(winners, "node", "left").select(
                "node",
                F.coalesce("new_topic", "topic").alias("topic"),
                F.coalesce("new_support", "support").cast("bigint").alias("support"),
                F.coalesce(F.col("new_topic") != F.col("topic"),
                           F.col("new_topic").isNotNull() & F.col("topic").isNull(),
                           F.lit(False)).alias("changed"),
            )
        )
        state = step.select("node", "topic", "support")
        if step.filter("changed").isEmpty():
            break
    return state.filter(F.col("topic").isNotNull()).select(
        F.col("node").cast("bigint").alias("hashtag_id"),
        F.col("topic").cast("int").alias("conspiracy_id"),
        F.col("support").cast("bigint"),
    )
