"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from a
folder.  Each stage takes the session, the documents that the stage before it
kept, and the folder.  Its result is stored as Parquet before the next stage
reads it, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarlens.llm import decontaminate, jaccard_join, line_dedup, mixture, quality
from polarlens.llm.common import read_table
from polarlens.sources.store import shared_folder

MIN_QUALITY = 0.5


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars``, where documents have it, for a text that has changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least ``MIN_QUALITY``."""
    field = quality.train(docs, read_table(spark, folder, "labels"))
    scored = quality.score_quality(docs, field)
    return scored.where(F.col("score") >= MIN_QUALITY).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that at least two others share, except in the one with the largest id."""
    return _measured(line_dedup.deduplicate_lines(docs).select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Of rows that share an id, one stays.  Rows without an id all stay.
    """
    groups = jaccard_join.link_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    kept = docs.join(first, "doc_id", "left_semi").withColumn("_row", F.row_number().over(order)).where("_row = 1")
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items; those that mostly consist of them go."""
    return _measured(decontaminate.remove_contamination(docs, read_table(spark, folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: pieces of documents in slots, with each source at its target."""
    return mixture.mixed_texts(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    target = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
