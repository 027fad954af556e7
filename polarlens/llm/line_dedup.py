"""Removal of lines that recur across documents, through levelled sorted runs of line hashes.

A :class:`LineRuns` index grows batch by batch.  Each batch looks up its lines
in the runs stored so far with an anti-join, and stores only the keys that are
not settled yet as a new sorted run.  Runs of one level are merged into one run
of the next level as soon as ``fanout`` of them exist, so the index stays a
logarithmic number of sorted tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarlens.llm.common import BLANKS, lower_ascii, wide_hash
from polarlens.sources.store import frozen

KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def split_lines(text: Column) -> Column:
    """Lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line: document, row key, position and line hashes (null for short keys)."""
    key = line_key(F.col("line"))
    long_enough = F.char_length(key) >= min_chars
    a, b = wide_hash(key)
    return (
        docs.select("doc_id", F.xxhash64("text").alias("row"), F.posexplode(split_lines(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "row", "pos", F.when(long_enough, a).alias("key_a"), F.when(long_enough, b).alias("key_b"))
    )


class LineRuns:
    """Levelled sorted runs of (line hash, number of documents, largest document id).

    Batches must not share documents and must come in descending order of
    document id.  A key seen in ``min_docs`` documents is settled: its keeper,
    the largest id, can no longer change, so later batches skip it.
    """

    def __init__(self, min_docs: int = 3, fanout: int = 3):
        self.min_docs = min_docs
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, runs)
        return rows.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def _store(self, level: int, run: DataFrame) -> None:
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(frozen(run.sortWithinPartitions(*KEY)))
        if len(self.levels[level]) == self.fanout:
            runs, self.levels[level] = self.levels[level], []
            self._store(level + 1, self._merged(runs))

    def settled(self) -> DataFrame | None:
        """Keys found in at least ``min_docs`` documents, with the document that keeps them."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("docs") >= self.min_docs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Anti-join a batch of lines with the settled keys and store the rest as a new run."""
        run = (
            lines.where(F.col("key_a").isNotNull())
            .select(*KEY, "doc_id").distinct()
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
        )
        known = self.settled()
        if known is not None:
            run = run.join(known.select(*KEY), KEY, "left_anti")
        self._store(0, run)


def deduplicate_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Drop repeated lines from every document but the one with the largest id.

    A line counts as repeated when its key (see :func:`line_key`) has at least
    ``min_chars`` code points and occurs in at least ``min_docs`` documents.  The
    document with the largest id keeps all its lines with that key.

    Returns the rows and columns of ``docs`` with ``text`` replaced by the lines
    that stay, plus ``n_lines`` (before) and ``n_dropped``.  A null text has one
    empty line and becomes an empty text.  Rows that share a ``doc_id`` count as
    one document.  A null ``doc_id`` sorts below all others.  Columns of ``docs``
    named ``n_lines`` or ``n_dropped`` are replaced.
    """
    lines = frozen(document_lines(docs.select("doc_id", "text"), min_chars))
    bounds = [] if batches < 2 else lines.stat.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.02)
    edges = sorted({int(b) for b in bounds}, reverse=True)
    order = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    runs = LineRuns(min_docs)
    for low, high in zip(edges + [None], [None] + edges):  # from low up to but without high, largest ids first
        above = order >= low if low is not None else F.lit(True)
        below = order < high if high is not None else F.lit(True)
        runs.add(lines.where(above & below))
    keepers = runs.settled().select(*KEY, "keeper")

    repeated = lines.join(keepers, KEY, "left").withColumn(
        "drop", F.col("keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )
    # One flag per line in order, so that a document of any length is filtered in one pass.
    flags = (
        repeated.groupBy("doc_id", "row")
        .agg(F.max("drop").alias("any"), F.sort_array(F.collect_set(F.struct("pos", "drop"))).alias("flags"))
        .where("any")
        .select(F.col("doc_id").alias("_id"), F.col("row").alias("_row"), F.col("flags.drop").alias("_flags"))
    )
    joined = docs.drop("n_lines", "n_dropped").join(
        flags.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_row")), "left"
    )
    own = split_lines(F.col("text"))
    kept = F.filter(own, lambda line, i: ~F.get(F.col("_flags"), i))
    text = F.when(F.col("_flags").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(
        *columns,
        F.size(own).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("_flags", lambda f: f)), F.lit(0)).cast("long").alias("n_dropped"),
    )
