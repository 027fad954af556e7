"""The trie of all conversation beginnings, built from whole conversations.

Identical conversations are collapsed to one weighted sequence first, so that
only one of them is taken apart into its prefixes.  An anti-join against the
proper prefixes tells which sequences are leaves.  Sums over the weighted
prefixes then give every figure of a node.

A node is named by its depth and the smallest conversation that passes through
it.  That conversation is the node's only owner, which lets sums over subtrees
count every node once, without walking the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from polarlens.llm.common import WORD, wide_hash
from polarlens.sources.store import frozen

NODE = ["depth", "hash_a", "hash_b"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, hash_a, hash_b, above_a, above_b, words)``: each turn's place, and the hash of all turns up to it.

    The hash of a prefix is the exclusive-or of one hash per turn, which covers
    its place, role and text; ``above`` is that of the prefix one turn shorter.
    """
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    placed = filled.withColumn("depth", F.row_number().over(order).cast("long"))
    own_a, own_b = wide_hash(F.col("depth"), F.col("role"), F.col("text"))
    hashed = placed.select("conv_id", "depth", own_a.alias("own_a"), own_b.alias("own_b"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    upto = W.partitionBy("conv_id").orderBy("depth").rowsBetween(W.unboundedPreceding, W.currentRow)
    return hashed.withColumns({"hash_a": F.bit_xor("own_a").over(upto), "hash_b": F.bit_xor("own_b").over(upto)}).select(
        "conv_id", *NODE, F.expr("hash_a ^ own_a").alias("above_a"), F.expr("hash_b ^ own_b").alias("above_b"), "words"
    )


def zeros(*names: str) -> list[Column]:
    """Columns of zeros; the root has depth 0, and the hashes of no turns are 0 too."""
    return [F.lit(0).cast("long").alias(c) for c in names]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and the conversations that end at each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by number, null first, then by role and text.  A
    null role or text counts as empty, a repeated row as one more turn, and rows
    without ``conv_id`` are left out.  Ids in ``conversations`` take part even if
    they have no turns.  Without any conversation there is no node, not even the root.

    Returns ``nodes``: ``conv_id`` (the smallest conversation through the node),
    ``depth``, ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (words that need no second reading below and
    at the node if each distinct prefix is read once); and ``ends``: one row
    ``(conv_id, depth, end_id)`` for each conversation and the node where it ends.
    """
    rows = frozen(numbered_turns(turns))
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    last = F.max(F.struct(*NODE)).alias("last")
    places = rows.select("conv_id", *NODE).unionByName(ids.distinct().select("conv_id", *zeros(*NODE)))
    finals = frozen(places.groupBy("conv_id").agg(last).select("conv_id", "last.*"))

    sequences = frozen(finals.groupBy(*NODE).agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("weight")))
    lengths = sequences.select("first", "weight", F.col("depth").alias("length"))
    roots = lengths.select("*", *zeros(*NODE, "above_a", "above_b", "words"))
    paths = frozen(rows.withColumnRenamed("conv_id", "first").join(lengths, "first").unionByName(roots))
    leaves = sequences.join(paths.where("depth < length").select(*NODE).distinct(), NODE, "left_anti").select("first", F.lit(1).alias("leaf"))
    nodes = frozen(
        paths.join(leaves, "first", "left")
        .groupBy(*NODE)
        .agg(
            F.min("first").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
            *[F.max(c).alias(c) for c in ("above_a", "above_b", "words")],
        )
    )

    # Each node's own saving stands on its owner's path; sums from the end of a path upwards pass it on to all nodes above.
    own = nodes.select(F.col("conv_id").alias("first"), "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("own"))
    below = W.partitionBy("first").orderBy(F.desc("depth")).rowsBetween(W.unboundedPreceding, W.currentRow)
    saved = (
        paths.select("first", *NODE)
        .join(own, ["first", "depth"], "left")
        .withColumn("saved", F.sum(F.coalesce("own", F.lit(0))).over(below))
        .groupBy(*NODE)
        .agg(F.sum("saved").alias("saved_tokens"))
    )
    above = [(F.col("depth") - 1).alias("depth"), F.col("above_a").alias("hash_a"), F.col("above_b").alias("hash_b")]
    children = nodes.where("depth > 0").select(*above).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("above_a"), F.col("hash_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    full = (
        nodes.join(saved, NODE)
        .join(children, NODE, "left")
        .join(parents, ["depth", "above_a", "above_b"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens")
    )
    ends = finals.withColumnRenamed("conv_id", "end_id").join(nodes.select(*NODE, "conv_id"), NODE).select("conv_id", "depth", "end_id")
    return full, ends


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from rows sorted by node and id; holds one batch at a time."""
    node, running = None, None
    for batch in batches:
        keys = np.stack([batch.column("conv_id").to_numpy(), batch.column("depth").to_numpy()], axis=1)
        ends = batch.column("end_id").to_numpy()
        bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        done = []
        for start, end in zip(bounds, bounds[1:]):
            if start == end:
                continue
            text, key = ",".join(map(str, ends[start:end].tolist())), tuple(keys[start].tolist())
            if key == node:
                running.update(f",{text}".encode())
                continue
            if node:
                done.append((*node, running.hexdigest()))
            node, running = key, hashlib.sha256(text.encode())
        yield as_batch(done)
    if node:
        yield as_batch([(*node, running.hexdigest())])


def as_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["conv_id", "depth", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``(conv_id, depth, ends_sha256)``: a digest of the ascending list of conversations that end at each node.

    The list of a node is streamed through one task in order, as the digest
    demands, but never held there.
    """
    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "end_id")
    return ordered.mapInArrow(digest_ends, "conv_id long, depth long, ends_sha256 string")
