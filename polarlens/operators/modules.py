"""Closely knit modules of a weighted graph, found by raising its modularity.

Connected components merge everything that one popular node connects.  Modules
do not: modularity weighs the edges inside a module against those that nodes of
this strength would share by chance.

Nodes move between modules, then whole modules join (Blondel et al., 2008), until
no single step helps.  Many steps are taken at once, after some bold first rounds
chosen so that together they still raise modularity.  A round is a few shuffles keyed by node or module, its
result is checkpointed, and only a few scalars reach the driver.  Tables with a row
for each node or module are broadcast only while their counted rows are few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarlens.functions.sizing import MAX_BROADCAST_ROWS, has_at_most
from polarlens.operators.graph import arcs, connected_components
from polarlens.sources.store import frozen_round

BOLD_ROUNDS = 12  # first rounds, in which nodes may move together though their joint gain is not certain
LEAST_GAIN = 1e-10  # steps that raise modularity by less are not taken, so rounding cannot keep a search going


Hint = Callable[[DataFrame], DataFrame]  # marks a table with at most a row for each node for its join


def _best_moves(links: DataFrame, state: DataFrame, twice: float, least_gain: float, hint: Hint) -> DataFrame:
    """``(node, strength, module, target, gain)``: the best move of each node that has one; a null target is a new module."""
    sums = state.groupBy("module").agg(F.sum("strength").alias("module_strength"))
    ties = (
        links.join(hint(state.select(F.col("node").alias("dst"), F.col("module").alias("target"))), "dst")
        .groupBy(F.col("src").alias("node"), "target")
        .agg(F.sum("weight").alias("tie"))
        .join(hint(sums.select(F.col("module").alias("target"), F.col("module_strength").alias("target_strength"))), "target")
    )
    k, other = F.col("strength"), F.col("target") != F.col("module")
    pull = 2 * F.col("tie") / twice - 2 * k * F.col("target_strength") / twice**2
    leave = 2 * k * (F.col("module_strength") - k) / twice**2 - 2 * F.coalesce("held", F.lit(0)) / twice
    to_other = F.coalesce(F.col("best.pull") > 0, F.lit(False))
    return (
        ties.join(hint(state.join(hint(sums), "module")), "node")
        .groupBy("node", "strength", "module", "module_strength")
        .agg(F.max(F.when(other, F.struct(pull.alias("pull"), "target"))).alias("best"), F.sum(F.when(~other, F.col("tie"))).alias("held"))
        .select(
            "node", "strength", "module",
            F.when(to_other, F.col("best.target")).alias("target"),
            (leave + F.when(to_other, F.col("best.pull")).otherwise(0.0)).alias("gain"),
        )
        .where(F.col("gain") > least_gain)
    )


def _joint_moves(moves: DataFrame, twice: float, least_gain: float, hint: Hint, bold: bool = False) -> DataFrame:
    """``(node, target)`` of moves that can be made together.

    A module either gives nodes or takes them, as its best move does.  A move then
    loses at most what the strength of better moves from and to the same modules
    costs it.  The best move of all is always among the chosen ones.  ``bold`` leaves
    that loss out of account.
    """
    place = F.struct("gain", "node").alias("place")
    ends = moves.select("module", place, F.lit(False).alias("takes")).unionByName(
        moves.where("target is not null").select(F.col("target").alias("module"), place, F.lit(True).alias("takes"))
    )
    roles = ends.groupBy("module").agg(F.max_by("takes", "place").alias("takes"))
    givers = roles.where("not takes").select("module")
    takers = roles.where("takes").select(F.col("module").alias("target"), F.lit(True).alias("taker"))
    fitting = moves.join(hint(givers), "module", "left_semi").join(hint(takers), "target", "left").where("target is null or taker")
    if bold:
        return fitting.select("node", "target", F.lit(True).alias("moves"))

    def better(*keys) -> F.Column:
        order = Window.partitionBy(*keys).orderBy(F.desc("gain"), F.desc("node")).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("strength").over(order), F.lit(0))

    lone = F.when(F.col("target").isNull(), F.col("node"))
    return (
        fitting.withColumn("left", better("module")).withColumn("came", better("target", lone))
        .where(F.col("gain") - 2 * F.col("strength") * (F.col("left") + F.col("came")) / twice**2 > least_gain)
        .select("node", "target", F.lit(True).alias("moves"))
    )


def _settle(links: DataFrame, state: DataFrame, twice: float, least_gain: float, bold_rounds: int = 0) -> tuple[DataFrame, bool]:
    """Move nodes until no move helps; returns the state, and whether any node moved.

    Every round after the first ``bold_rounds`` raises modularity, so the search ends.

    Within the search, a module is named by the node that opened it and the round.
    """
    named = state.withColumn("module", F.struct(F.col("module").alias("node"), F.lit(0).alias("round")))
    hint = F.broadcast if has_at_most(state, MAX_BROADCAST_ROWS) else lambda table: table
    turn = 0
    while True:
        moves = _best_moves(links, named, twice, least_gain, hint).persist()
        if not moves.count():
            moves.unpersist()
            break
        turn += 1
        fresh = F.struct("node", F.lit(turn).alias("round"))
        chosen = _joint_moves(moves, twice, least_gain, hint, turn <= bold_rounds)
        module = F.when(F.col("moves"), F.coalesce("target", fresh)).otherwise(F.col("module"))
        named = frozen_round(named.join(hint(chosen), "node", "left").select("node", "strength", module.alias("module")))
        moves.unpersist()
    if not turn:
        return state, False
    names = named.groupBy("module").agg(F.min("node").alias("name"))
    return frozen_round(named.join(names, "module").select("node", "strength", F.col("name").alias("module"))), True


def graph_modules(edges: DataFrame, a: str = "hashtag_a", b: str = "hashtag_b", weight: str = "tweet_count",
                  least_gain: float = LEAST_GAIN) -> DataFrame:
    """``(node, module)`` for every node with an edge; a module is named by its smallest node.

    Afterwards no node can move to another or a new module, and no two modules can
    join, so that modularity rises by more than ``least_gain``.  The edges inside
    each module connect it.
    """
    links = frozen_round(arcs(edges, a, b, weight).where("src != dst"))
    state = frozen_round(links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("strength")).withColumn("module", F.col("node")))
    twice = float(state.agg(F.sum("strength")).first()[0] or 0)
    bold_rounds = BOLD_ROUNDS
    while twice:
        state, _ = _settle(links, state, twice, least_gain, bold_rounds)
        bold_rounds = 0
        home = state.select("node", "module")
        inside = links.join(home.toDF("src", "from"), "src").join(home.toDF("dst", "to"), "dst")
        between = frozen_round(inside.groupBy("from", "to").agg(F.sum("weight").alias("weight")).where("from != to").toDF("src", "dst", "weight"))
        whole = state.groupBy("module").agg(F.sum("strength").alias("strength")).select(F.col("module").alias("node"), "strength", "module")
        joined, any_joined = _settle(between, frozen_round(whole), twice, least_gain)
        if any_joined:
            state = frozen_round(state.join(joined.select(F.col("node").alias("module"), F.col("module").alias("into")), "module").select("node", "strength", F.col("into").alias("module")))
            continue
        # Splitting a module that its own edges do not connect always raises modularity.
        pieces = connected_components(inside.where("from = to"), "src", "dst").select("node", "component")
        parted = frozen_round(state.join(pieces, "node", "left").select("node", "strength", F.coalesce("component", "node").alias("piece"), "module"))
        if parted.where("piece != module").isEmpty():
            break
        state = parted.select("node", "strength", F.col("piece").alias("module"))
    return state.select("node", "module")


def hashtag_modules(cooccurrence: DataFrame) -> DataFrame:
    """The module of each hashtag in the co-use graph, with the module's size."""
    found = graph_modules(cooccurrence)
    sizes = found.groupBy("module").agg(F.count(F.lit(1)).alias("module_size"))
    return found.join(sizes, "module").select(
        F.col("node").cast("long").alias("hashtag_id"), F.col("module").cast("long").alias("module_id"), "module_size"
    )
