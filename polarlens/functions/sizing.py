"""Size checks that guard explicit broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast on purpose.  Beyond it the planner picks
# the join strategy from runtime statistics (adaptive execution).
MAX_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on a large
    input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if its row count is proven small."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def spread(df: DataFrame, key: str, source: DataFrame | None = None) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when its input has fewer partitions than cores.

    ``source`` is the scan ``df`` was derived from (``df`` itself when not
    given); its partition count comes from the file listing alone, so the
    check runs no job even when ``df`` holds joins.  Large inputs already
    arrive in many file splits and pass through untouched; a small input
    read from a few row groups is spread so that CPU-heavy per-row work
    (regular expressions over text) uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (source if source is not None else df).rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
