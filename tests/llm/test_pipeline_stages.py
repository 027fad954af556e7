"""Each stage of the corpus pipeline on made-up documents: what goes, what stays, and in which columns."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts: dict):
    rows = [(i, text, "xx", "a" if i % 2 else None, None if text is None else len(text)) for i, text in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


def texts_of(result) -> dict:
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    rows = result.collect()
    assert all(r["text"] is None or r["n_chars"] == len(r["text"]) for r in rows)
    found = {r["doc_id"]: r["text"] for r in rows}
    assert len(found) == len(rows)
    return found


def words(rng, syllables, n) -> str:
    return " ".join("".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n))


def test_documents_of_low_quality_go(spark, scratch):
    rng = random.Random(1)
    bad = {i for i in range(120) if i % 4 == 0}
    docs = documents(spark, {i: words(rng, ["$$", "#{", "91"] if i in bad else ["an", "the", "re"], 40) for i in range(120)})
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in range(80)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    assert set(texts_of(pipeline.keep_good_documents(spark, docs, scratch))) == set(range(120)) - bad


def test_a_line_of_three_documents_stays_in_the_last(spark, scratch):
    line = "a line that many documents share"
    docs = documents(spark, {1: f"one\n{line}", 2: f"{line.upper()}\ntwo", 3: f"three\n{line}", 4: "four", 5: None})
    found = texts_of(pipeline.drop_repeated_lines(spark, docs, scratch))
    assert [found[i] for i in (1, 2, 3, 4)] == ["one", "two", f"three\n{line}", "four"] and not found[5]


def test_the_first_of_near_copies_stays(spark, scratch):
    rng = random.Random(2)
    text, other = words(rng, ["ka", "ti", "mo", "su"], 200), words(rng, ["ka", "ti", "mo", "su"], 200)
    texts = {4: text, 7: f"{text} more", 9: f"well {text}", 5: other, 6: None, 8: ""}
    assert texts_of(pipeline.keep_one_of_each_group(spark, documents(spark, texts), scratch)) == {k: texts[k] for k in (4, 5, 6, 8)}


def test_benchmark_passages_go(spark, scratch):
    rng = random.Random(3)
    item, around = words(rng, ["ka", "ti", "mo"], 15), words(rng, ["an", "the", "re"], 60)
    spark.createDataFrame([("i1", item), ("i2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, {1: f"{around} {item} {around}", 2: item, 3: around})
    found = texts_of(pipeline.drop_benchmark_passages(spark, docs, scratch))
    assert set(found) == {1, 3} and found[3] == around
    assert item not in found[1] and found[1].count(around) == 2


def test_the_mix_holds_whole_words_of_its_documents(spark, scratch):
    rng = random.Random(4)
    texts = {i: words(rng, ["an", "the", "re"], 30) for i in range(40)}
    pieces = pipeline.mix(spark, documents(spark, texts), scratch).collect()
    assert {p["source"] for p in pieces} == {"a", None}
    assert all(f" {p['text']} " in f" {texts[p['doc_id']]} " and len(p["text"].split()) == p["n_words"] for p in pieces)
    taken = {i: sum(p["n_words"] for p in pieces if p["doc_id"] == i) for i in texts}
    assert max(taken.values()) <= 60 and abs(sum(taken.values()) - 1.5 * 1200) < 60
