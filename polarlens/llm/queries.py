"""Corpus operators applied to the stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarlens.llm import chat, decontaminate, exact_dedup, jaccard_join, language, line_dedup, mixture, passage_dedup, quality, secret_scan
from polarlens.llm.common import lower_ascii, read_table


def held_out() -> Column:
    """True for every fourth document, by a checksum of its id; these are kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the pattern findings, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs))

    def joined(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    base = F.filter("findings", lambda f: f["kind"] != "learned")
    counts = [F.expr(f"cast(size(filter(findings, f -> f.kind = '{k}')) as long)").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document before and after repeated ones go, with a digest of the text that stays."""
    result = line_dedup.deduplicate_lines(read_table(spark, folder, "documents"))
    return result.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    plan, mix = mixture.mix_sources(read_table(spark, folder, "documents"))
    return mixture.words_taken(plan, mix).select("doc_id", "size", "source_size", "target", "taken", "source")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all conversations that are not a snapshot of a longer one."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word 4-grams have a Jaccard similarity of 0.85 or more."""
    return jaccard_join.link_groups(read_table(spark, folder, "documents"), width=4, percent=85)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and which items those are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontaminate.find_contamination(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    field = quality.train(docs, read_table(spark, folder, "labels").where(~held_out()))
    return quality.score_quality(docs, field).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(~held_out()))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that lie in 100-byte strings seen earlier, with a digest of the rest."""
    result = passage_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all with the same text, and a digest of that text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    digests = exact_dedup.keyed(docs).select("id", "known", F.col("row").alias("text_row"), F.sha2("text", 256).alias("text_sha256")).distinct()
    same = F.coalesce("doc_id", F.lit(0)) == F.col("id"), F.col("doc_id").isNotNull() == F.col("known"), F.col("row") == F.col("text_row")
    return exact_dedup.label_duplicates(docs).join(digests, list(same)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
