"""Rendering of logged conversations after collapsing cumulative snapshots.

Chat services often log a conversation again after every turn, so a log holds
many snapshots that are prefixes of longer ones.  Rolling hashes over the turns
name every prefix, and anti-joins keep only conversations that no longer one
begins with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

PREFIX = ["position", "hash_a", "hash_b"]


def rolling_prefixes(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and hash the conversation up to each of them.

    The hash of a prefix is the exclusive-or of one hash per turn, which covers
    position, role and text.  Exact repeats of a turn count once.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.withColumn("position", F.row_number().over(order))
    upto = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    content = [F.col("position"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    return numbered.withColumns(
        {
            "hash_a": F.bit_xor(F.xxhash64(*content)).over(upto),
            "hash_b": F.bit_xor(F.xxhash64(F.lit("second"), *content)).over(upto),
            "n_turns": F.count(F.lit(1)).over(W.partitionBy("conv_id")),
        }
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Ids of conversations that are neither a prefix of a longer one nor a repeat of a smaller id."""
    final = F.col("position") == F.col("n_turns")
    longer = prefixes.where(~final).select(*PREFIX).distinct()
    ends = prefixes.where(final).select("conv_id", *PREFIX)
    return ends.join(longer, PREFIX, "left_anti").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"))


def render_turn(role: Column, text: Column) -> Column:
    """One turn in the chat template; template marks inside a text are broken up."""
    safe = F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("user")), F.lit("|>\n"), safe, F.lit("<|end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation: ``conv_id``, ``n_turns``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by number, then role and text.  A null role renders as ``user`` and
    a null text as an empty turn.  Rows with a null ``conv_id`` belong to no
    conversation and are left out.  Of identical conversations the smallest id
    stays.
    """
    prefixes = rolling_prefixes(turns.where(F.col("conv_id").isNotNull()))
    keep = maximal_conversations(prefixes).select("conv_id")
    piece = F.struct("position", render_turn(F.col("role"), F.col("text")).alias("piece"))
    return (
        prefixes.join(keep, "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.count(F.lit(1)).alias("n_turns"), F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select("conv_id", "n_turns", F.array_join("pieces.piece", "").alias("text"))
    )
