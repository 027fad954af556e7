"""Fingerprints, chat texts and source mixing on small made-up tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from polarlens.llm.chat import format_conversations
from polarlens.llm.fingerprint import changed_paragraphs, fingerprint, likeness, merkle_tree
from polarlens.llm.mixture import mix_sources, mixed_texts, words_taken


def test_fingerprints_tell_equal_texts_and_locate_edits(spark):
    base = "First section, first line.\nIts second line is here.\n\nNext section."
    texts = [(0, base), (1, base), (2, base.replace("second", "other")), (3, None), (4, ""), (5, "ab\ncd"), (6, "ab\n\ncd"), (7, "Firstt\nab"), (8, "Firsttab")]
    trees = merkle_tree(spark.createDataFrame(texts, "doc_id long, text string").withColumn("tree", F.lit(1)))
    prints = {r[0]: r[1] for r in trees.select("doc_id", fingerprint(F.col("tree"))).collect()}
    assert prints[0] == prints[1] and prints[3] == prints[4]
    assert len(set(prints.values())) == 7
    pair = trees.where("doc_id = 0").select(F.col("tree").alias("a")).join(trees.select("doc_id", F.col("tree").alias("b")))
    row = {r["doc_id"]: r for r in pair.select("doc_id", likeness(F.col("a"), F.col("b")).alias("near"), changed_paragraphs(F.col("a"), F.col("b")).alias("at")).collect()}
    assert row[1]["near"] == 1 and row[1]["at"] == []
    assert 0.5 < row[2]["near"] < 1 and [tuple(x) for x in row[2]["at"]] == [(0, 1)]
    assert row[3]["near"] == 0


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns: 1 and 2 are snapshots of 3, 5 repeats 4.
    talk = ["hello", "hi", "how are you?"]
    rows = [(c, t, "user" if t % 2 == 0 else "bot", talk[t], "x") for c, n in ((1, 1), (2, 2), (3, 3)) for t in range(n)]
    rows += [(4, 0, None, "<|bot|>", "x"), (5, 0, None, "<|bot|>", "x"), (5, 0, None, "<|bot|>", "y"), (6, 0, "user", None, "x"), (None, 0, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_turns string")
    found = {r["conv_id"]: (r["n_turns"], r["text"]) for r in format_conversations(turns).collect()}
    assert found == {
        3: (3, "<|user|>\nhello<|end|>\n<|bot|>\nhi<|end|>\n<|user|>\nhow are you?<|end|>\n"),
        4: (1, "<|user|>\n< |bot|><|end|>\n"),
        6: (1, "<|user|>\n<|end|>\n"),
    }
    assert format_conversations(turns.limit(0)).count() == 0


def test_sources_reach_their_targets(spark):
    rows = [(i, " ".join(f"w{i}-{k}" for k in range(i % 37)), "abc"[i % 3] if i % 11 else None) for i in range(300)] + [(7, "same row", "a")] * 2 + [(8, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan, mix = mix_sources(docs, block_words=64)
    taken = words_taken(plan, mix).collect()
    assert len(taken) == len(rows)
    total = {}
    for r in taken:
        assert 0 <= r["taken"] <= 2 * r["size"]
        size, target, words = total.get(r["source"], (r["source_size"], r["target"], 0))
        total[r["source"]] = size, target, words + r["taken"]
    assert all(target - 1 < words <= target <= 2 * size for size, target, words in total.values())
    assert abs(sum(t[1] for t in total.values()) - 1.5 * sum(t[0] for t in total.values())) < 1e-6
    # Weights 5, 2, 1, 5; sources a and null fill up, and b and c share the rest 2 to 1.
    assert total["a"][1] == 2 * total["a"][0] or total["b"][1] / total["c"][1] == 2
    texts = mixed_texts(docs, block_words=64).collect()
    assert sum(len(r["text"].split()) for r in texts) == sum(t[2] for t in total.values())
    slots = sorted({r["slot"] for r in texts})
    assert slots == list(range(len(slots)))
    assert words_taken(*mix_sources(docs.limit(0))).count() == 0


def _likeness(spark, left, right):
    trees = [merkle_tree(spark.createDataFrame([(text,)], "text string")).select(F.col("tree").alias(name)) for name, text in (("a", left), ("b", right))]
    return trees[0].crossJoin(trees[1]).select(likeness(F.col("a"), F.col("b"))).first()[0]


def test_long_texts_with_nothing_in_common_are_not_alike(spark):
    rng = random.Random(1)
    left, right = ("".join(rng.choices("abcdefghijklmnopqrst ", k=400_000)) for _ in range(2))
    assert _likeness(spark, left, right) < 0.01


def test_a_word_inserted_early_leaves_texts_alike(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(300)]
    assert _likeness(spark, " ".join(words), " ".join([*words[:3], "inserted", *words[3:]])) > 0.9


@pytest.mark.parametrize("letters", ["aeinrst", "bcdlmoq", "αβγδεζ", "ابتثجح", "कखगघचछ", "가나다라마바", "的一是在不了有和人这中大为上个国"])
def test_a_word_inserted_early_leaves_texts_alike_in_any_script(spark, letters):
    rng = random.Random(3)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)]
    space = "" if "的" in letters else " "
    assert _likeness(spark, space.join(words), space.join([*words[:3], words[9], *words[3:]])) > 0.9
