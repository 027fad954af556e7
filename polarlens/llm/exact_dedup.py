"""Exact duplicates by composable polynomial fingerprints, confirmed by comparing the texts.

A text is a polynomial whose coefficients are its bytes.  The polynomial of two
joined pieces is that of the first plus that of the second, shifted by the
length of the first.  So pieces of a very long text are hashed apart, in any
order, and a sum puts them together.

Texts with equal fingerprints are then compared piece by piece.  The least and
the greatest piece at a place are equal only if all are, and both come from a
partial aggregate, so a group of any size costs each task two pieces at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarlens.llm.common import lower_ascii
from polarlens.sources.store import frozen

PIECE = 2**16  # bytes of a piece
PRIME = 2**31 - 1
POINTS = (1_000_003, 1_812_433_253)  # where the polynomials are evaluated
PRINT = ["print_a", "print_b", "n_bytes"]
ROW = ["id", "known", "row"]


def pieces(text: Column) -> Column:
    """The UTF-8 bytes of a text in pieces of ``PIECE`` bytes, each with its number; an empty text has one empty piece."""
    data = F.encode(text, "utf-8")
    count = F.greatest(F.lit(1), F.ceil(F.octet_length(text) / PIECE)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: F.struct(i.alias("number"), F.substring(data, i * PIECE + 1, F.lit(PIECE)).alias("piece"))
    )


def power_table(point: int, prime: int, size: int) -> np.ndarray:
    """``point ** k % prime`` for all ``k`` below ``size``, doubled up from shorter tables."""
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * np.uint64(pow(point, len(powers), prime)) % np.uint64(prime)])
    return powers[:size]


def piece_hasher(prime: int):
    """A function for ``mapInArrow``: each piece's value at both points, shifted to the place of the piece in its text."""

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [power_table(point, prime, PIECE) for point in POINTS]
        for batch in batches:
            numbers = batch.column("number").to_numpy()
            found = np.zeros((len(POINTS), batch.num_rows), np.int64)
            sizes = np.zeros(batch.num_rows, np.int64)
            for i, piece in enumerate(batch.column("piece")):
                data = np.frombuffer(piece.as_buffer(), np.uint8).astype(np.uint64) + np.uint64(1)
                sizes[i] = len(data)
                for k, (point, table) in enumerate(zip(POINTS, tables)):
                    value = int((data * table[: len(data)]).sum()) % prime
                    found[k, i] = value * pow(point, int(numbers[i]) * PIECE, prime) % prime
            kept = [batch.column(name) for name in ROW]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(numbers == 0), *map(pa.array, found), pa.array(sizes)], [*ROW, "first", *PRINT]
            )

    return hash_pieces


def keyed(docs: DataFrame) -> DataFrame:
    """``(id, known, row, text)``: lower-cased texts, and a key without nulls that rows share only if id and text are equal."""
    text = lower_ascii(F.coalesce("text", F.lit("")))
    return docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.col("doc_id").isNotNull().alias("known"), text.alias("text")).select(
        "id", "known", F.xxhash64("text").alias("row"), "text"
    )


def fingerprints(texts: DataFrame, prime: int = PRIME) -> DataFrame:
    """One row per distinct key with its fingerprint and the number of rows (``copies``) that share the key.

    The sums over pieces are exact, so rows that repeat a key divide out.
    """
    split = texts.select(*ROW, F.explode(pieces(F.col("text"))).alias("p")).select(*ROW, "p.*")
    schema = "id long, known boolean, row long, first boolean, print_a long, print_b long, n_bytes long"
    sums = (
        split.mapInArrow(piece_hasher(prime), schema)
        .groupBy(*ROW)
        .agg(F.count_if("first").alias("copies"), *[F.sum(c).alias(c) for c in PRINT])
    )
    shifted = [F.expr(f"{c} div copies % {prime}").alias(c) for c in PRINT[:2]]
    return sums.select(*ROW, "copies", *shifted, F.expr("n_bytes div copies").alias("n_bytes"))


def differing(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Fingerprints that different texts share, found by comparing the texts of ``repeated`` keys piece by piece."""
    return (
        texts.join(repeated.select(*ROW, *PRINT), ROW)
        .select(*PRINT, F.explode(pieces(F.col("text"))).alias("p"))
        .groupBy(*PRINT, "p.number")
        .agg(F.min("p.piece").alias("least"), F.max("p.piece").alias("greatest"))
        .where("least != greatest")
        .select(*PRINT)
        .distinct()
    )


def label_duplicates(docs: DataFrame, prime: int = PRIME) -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Texts are equal when they differ at most in the case of A-Z; a null text
    counts as empty.  ``docs`` has ``doc_id`` and ``text``; other columns are
    ignored.  Returns one row per document: ``doc_id``, ``row`` (a hash of the
    lower-cased text), ``keep_id``, ``group_size`` and ``kept``.  The largest
    ``doc_id`` of a group stays, and null is smaller than any other.  Of rows
    that repeat an id and its text, one is marked as kept.  Texts may be of any
    length.  An empty table gives an empty one.

    Texts whose fingerprints agree by chance are told apart by the texts
    themselves.  ``prime`` bounds the values of a fingerprint.
    """
    texts = keyed(docs)
    prints = frozen(fingerprints(texts, prime).withColumn("other", F.lit(None).cast("string")))
    several = prints.groupBy(*PRINT).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    clashes = frozen(differing(texts, prints.join(several, PRINT, "left_semi")))
    if not clashes.isEmpty():
        unclear = prints.join(clashes, PRINT, "left_semi").drop("other")
        whole = texts.join(unclear, ROW, "left_semi").select(*ROW, F.col("text").alias("other")).distinct()
        prints = frozen(prints.join(clashes, PRINT, "left_anti").unionByName(unclear.join(whole, ROW)))

    group = [*PRINT, "other"]
    best = F.max(F.struct("known", "id"))
    groups = prints.groupBy(*group).agg(best.alias("best"), F.sum("copies").alias("group_size"), F.count(F.lit(1)).alias("n"))
    # Most texts are alone in their group and need no join.  Stored rows let Spark split the largest group in the join.
    shared = frozen(groups.where("n > 1").withColumnsRenamed({c: f"_{c}" for c in group}).drop("n"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) if c == "other" else F.col(c) == F.col(f"_{c}") for c in group]
    labelled = prints.join(shared, same, "left").select(
        *ROW, "copies", F.coalesce("best", F.struct("known", "id")).alias("best"), F.coalesce("group_size", "copies").alias("group_size")
    )
    return labelled.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select(
        F.when(F.col("known"), F.col("id")).alias("doc_id"),
        "row",
        F.when(F.col("best.known"), F.col("best.id")).alias("keep_id"),
        "group_size",
        ((F.col("copy") == 1) & (F.col("best") == F.struct("known", "id"))).alias("kept"),
    )


def remove_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns as they were; see :func:`label_duplicates`.

    Of rows that share an id and a text but differ in other columns, any one stays.
    """
    row = F.xxhash64(lower_ascii(F.coalesce("text", F.lit("")))).alias("row")
    rows = docs.select("doc_id", row, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).dropDuplicates(["doc_id", "row"])
    kept = label_duplicates(docs).where("kept").select(F.col("doc_id").alias("id"), F.col("row").alias("kept_row"))
    return rows.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("kept_row")), "left_semi").select("doc.*")
