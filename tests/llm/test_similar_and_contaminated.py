"""Similarity groups and benchmark passages against plain-Python versions of the same rules."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from polarlens.llm.decontaminate import SuffixAutomaton, find_contamination, remove_contamination
from polarlens.llm.jaccard_join import link_groups

# Made-up rows without words, with few words, and with an id that occurs twice.
ODD = [(900, None), (901, ""), (902, " \t"), (903, "one two"), (904, "ONE  two"), (905, "two one"), (906, "x"), (906, "x"), (None, "one two")]


def _groups(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_groups_match_a_comparison_of_all_pairs(spark, width, percent):
    rng = random.Random(width)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([3, 8, 15, 40, 200]))
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, len(base) // 40])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string").repartition(4)
    found = link_groups(docs, width, percent).collect()
    assert len(found) == len(rows + ODD)
    expected = _groups(rows + ODD[:-1], width, percent)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == expected
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]


def test_the_automaton_finds_every_window():
    rng = random.Random(3)
    for _ in range(200):
        items = [(str(i), [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 9))]) for i in range(4)]
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(40)]
        hit, names = set(), set()
        for name, words in items:
            n = min(4, len(words))
            for i in range(len(words) - n + 1) if n else ():
                for j in range(len(text) - n + 1):
                    if text[j : j + n] == words[i : i + n]:
                        hit |= set(range(j, j + n))
                        names.add(name)
        spans, found = SuffixAutomaton(items, 4).match(text)
        assert {k for low, high in spans for k in range(low, high)} == hit
        assert sum(high - low for low, high in spans) == len(hit)
        assert found == names


def test_passages_go_and_clean_documents_stay(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, f"before it: {item.upper()}! After it, much more text follows than the item has in all its many words."), (2, "clean text"), (3, item), (4, None), (5, "")],
        "doc_id long, text string",
    ).selectExpr("doc_id", "text", "'mine' as items")
    items = spark.createDataFrame([(7, item), (8, None), (9, "...")], "item_id long, text string")
    kept = {r["doc_id"]: (r["text"], r["items"]) for r in remove_contamination(docs.drop("items"), items).selectExpr("*", "0 as items").collect()}
    assert kept == {1: ("before it: ! After it, much more text follows than the item has in all its many words.", 0), 2: ("clean text", 0), 4: (None, 0), 5: ("", 0)}
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_contamination(docs, items).collect()}
    assert found[3] == (11, 11, ["7"]) and found[2] == (2, 0, []) and found[4] == (0, 0, [])
    assert find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_items_in_several_blocks_give_the_same_result(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(rng.choices("abcdefgh", k=n))
    tests = [(i, words(rng.choice([5, 12, 30]))) for i in range(40)] + [(40, None), (None, words(12))]
    rows = [(i, f"{words(20)} {rng.choice(tests[:40])[1]}, {rng.choice(tests[:40])[1]} {words(9)}") for i in range(50)]
    docs = spark.createDataFrame(rows + rows[:2] + [(60, None), (61, "")], "doc_id long, text string")
    items = spark.createDataFrame(tests, "item_id long, text string")
    one, several = (sorted(map(repr, find_contamination(docs, items, keep_text=True, block_words=n).collect())) for n in (10_000, 100))
    assert one == several and len(one) == 54


def test_a_long_chain_of_documents_is_not_compared_as_a_whole(spark, monkeypatch):
    from polarlens.llm import jaccard_join

    monkeypatch.setattr(jaccard_join, "PART_DOCUMENTS", 100)
    near = spark.range(1, 3000).selectExpr("id", "id - 1 - id % 2 as other", "3 as band").where("other >= 0")
    sizes = spark.range(3000).selectExpr("id", "10L as n")
    rows = jaccard_join.meetings(near, sizes).collect()
    # All parts of the chain with all others would send each document about 30 times.
    assert len(rows) < 6 * 3000
    places = {}
    for r in rows:
        places.setdefault(r.id, set()).add((r.block, r.low, r.high))
    up = {r.id: r.other for r in near.collect()}
    for a, b in up.items():
        assert places[a] & places[b] and (b not in up or places[a] & places[up[b]])


def test_unlike_documents_with_a_common_phrase_do_not_meet(spark, monkeypatch):
    from polarlens.llm import jaccard_join

    monkeypatch.setattr(jaccard_join, "PART_DOCUMENTS", 100)
    monkeypatch.setattr(jaccard_join, "PART_DIGESTS", 250)
    random_sets = np.random.default_rng(4)
    bands = jaccard_join.Bands(80)
    band = bands.of(300)
    rows = []
    for i in range(0, 1000, 2):
        grams = random_sets.integers(0, 2**63, 310, dtype=np.uint64)
        # Of each two sets, one has a longer digest, as sets of the next band have.
        for k, part in enumerate((grams[:300], grams[10:])):
            rows.append((i + k, jaccard_join.digest(part, bands.digest_words(band) << k).tobytes()))
    near = spark.range(1, 1000).selectExpr("id", "0L as other", f"{band}L as band")
    sizes = spark.range(1000).selectExpr("id", "300L as n")
    met = jaccard_join.meetings(near, sizes, spark.createDataFrame(rows, "id long, digest binary")).collect()
    # All with all, in ten parts, would send each document nine times.
    assert sorted((r.id, r.block) for r in met) == [(i, i - i % 2) for i in range(1000)]
