"""Storing result tables so that readers only ever see complete outputs.

Each write of an output goes to a fresh version folder
``<target>/<name>/<run_id>``.  Only when the data write has committed is a
commit record appended under ``<target>/<name>/_commits/``.  Readers resolve
an output through its newest commit record, so a stopped attempt, whose
folder has no record, is never read, and a new run replaces the earlier one
for every reader the moment its record lands.  Nothing is deleted: earlier
versions stay in place until their owner removes them.

The commit record also keeps a fingerprint of what produced the output
(stage, source, parameters), which lets a restarted run reuse outputs that
an interrupted attempt already completed.
"""

from __future__ import annotations

import gc
import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from time import sleep

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Commit:
    run_id: str
    path: str
    fingerprint: str


def new_run_id() -> str:
    """Sortable, unique id: UTC time to the microsecond plus a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def fingerprint(*parts) -> str:
    return hashlib.sha1("\x1f".join(repr(p) for p in parts).encode()).hexdigest()[:16]


def _join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Without that setting, the folder given to ``setCheckpointDir`` is used, which
    is the same in every session that gets it.  A session on one machine falls back to its SQL warehouse folder; on a
    cluster that could be a folder of one machine only, so it is an error.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if sc.getCheckpointDir():
        return folder_of_all_sessions(sc.getCheckpointDir())
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")


def folder_of_all_sessions(checkpoints: str) -> str:
    """The folder that a checkpoint folder was set to.

    Spark adds one of its own for each session, and :func:`ensure_checkpoint_dir`
    one for lineage.
    """
    return checkpoints.rstrip("/").rpartition("/")[0].removesuffix("/lineage")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_join(shared_folder(spark), "lineage"))


def frozen(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used where a costly intermediate result is read several times or is the
    state of an iterative job: downstream stages read the stored rows, and a
    lost executor recomputes nothing before this point.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def frozen_round(df: DataFrame) -> DataFrame:
    """:func:`frozen` for the state of a loop, stored with its measured size.

    Spark estimates the size of a join as the product of its sides, and a checkpoint
    keeps that estimate.  In a loop its digits would multiply with every round, until
    planning a round takes longer than running it.  A cached table has a measured size.
    """
    kept = df.persist()
    kept.count()
    state = frozen(kept.select("*"))
    kept.unpersist()
    return state


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that are stored by now.

    Spark removes them when garbage collection finds their plan unused, which
    can otherwise be long after the disk is needed.  The plan hangs on Python
    objects first, then on objects of the JVM, which go one after the other.
    """
    gc.collect()
    for _ in range(3):
        spark.sparkContext._jvm.System.gc()
        sleep(0.3)


def default_target(spark: SparkSession, source) -> str:
    """Output folder for a source when the caller names none."""
    return _join(shared_folder(spark), "polarlens-results", fingerprint(str(source)))


def write_output(
    df: DataFrame,
    target: str,
    name: str,
    run_id: str,
    fp: str = "",
    partition_by: tuple[str, ...] = (),
    sort_within: tuple[str, ...] = (),
) -> Commit:
    """Write ``df`` as a new version of output ``name`` and commit it.

    With ``sort_within``, each part of ``partition_by`` becomes one ordered file.
    """
    spark = df.sparkSession
    path = _join(target, name, run_id)
    whole = df.repartition(*partition_by) if partition_by and sort_within else df
    writer_df = whole.sortWithinPartitions(*partition_by, *sort_within) if sort_within else df
    writer = writer_df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return write_record(spark, target, name, Commit(run_id, path, fp))


def write_record(spark: SparkSession, target: str, name: str, commit: Commit) -> Commit:
    """Append a commit record, which makes it the newest of ``name``."""
    record = spark.createDataFrame([(commit.run_id, commit.path, commit.fingerprint)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(_join(target, name, "_commits", commit.run_id))
    return commit


def latest_commit(spark: SparkSession, target: str, name: str) -> Commit | None:
    """Newest commit record of an output, or None if it was never completed."""
    try:
        rows = (
            spark.read.schema(COMMIT_SCHEMA)
            .json(_join(target, name, "_commits", "*"))
            .orderBy(F.col("run_id").desc())
            .limit(1)
            .collect()
        )
    except AnalysisException:
        return None
    if not rows:
        return None
    r = rows[0]
    return Commit(r["run_id"], r["path"], r["fingerprint"])


def read_output(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The newest complete version of an output."""
    commit = latest_commit(spark, target, name)
    if commit is None:
        raise FileNotFoundError(f"no complete output {name} under {target}")
    return spark.read.parquet(commit.path)


def stored_once(spark: SparkSession, target: str, name: str, fp: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored output if ``fp`` tells that the same inputs made it, else a new version from ``build``.

    With an empty ``fp`` the inputs are unknown, and the output is always built.
    """
    done = latest_commit(spark, target, name) if fp else None
    if done is None or done.fingerprint != fp:
        done = write_output(build(), target, name, new_run_id(), fp)
    return spark.read.parquet(done.path)


def stored_row_counts(spark: SparkSession, commits: dict[str, Commit], label: str = "output_name") -> DataFrame:
    """One row per stored output with the rows read back from storage."""
    parts = [
        spark.read.parquet(c.path)
        .groupBy()
        .count()
        .select(F.lit(name).alias(label), F.col("count").cast("bigint").alias("row_count"))
        for name, c in commits.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
