"""Exact copies, conversation tries and periodic runs against plain versions, on made-up texts and turns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from polarlens.llm import exact_dedup
from polarlens.llm.exact_dedup import label_duplicates, remove_duplicates
from polarlens.llm.periodic_runs import find_runs, runs_of
from polarlens.llm.prefix_trie import end_digests, prefix_trie

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def odd_documents() -> list[tuple]:
    long = "Ab é\n" * 40_000  # several pieces
    texts = ["same", "SAME", "sAme ", "É", "é", None, "", long, long.upper().replace("É", "é"), long + "x", "x" + long]
    rows = [(i, text, f"s{i % 2}", i) for i, text in enumerate(texts * 2)]
    return rows + [(3, "É", "again", 0)] * 2 + [(None, "same", "none", 0), (None, "Same", "none", 1), (None, "alone", "none", 2)]


@pytest.mark.parametrize("prime", [exact_dedup.PRIME, 2])
def test_copies_are_labelled_even_where_fingerprints_clash(spark, prime):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, known string, row long")
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(-1 if doc_id is None else doc_id)
    want = sorted((i, max(ids), len(ids)) for ids in groups.values() for i in ids)
    blank = lambda v: -1 if v is None else v
    found = label_duplicates(docs, prime).collect()
    assert sorted((blank(r["doc_id"]), blank(r["keep_id"]), r["group_size"]) for r in found) == want
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_removing_copies_keeps_all_columns(spark):
    docs = spark.createDataFrame(odd_documents(), "doc_id long, text string, known string, row long")
    rest = remove_duplicates(docs)
    assert rest.columns == docs.columns
    texts = [(r["text"] or "").translate(LOWER) for r in rest.collect()]
    assert len(texts) == len(set(texts)) == len({(r[1] or "").translate(LOWER) for r in odd_documents()})
    assert remove_duplicates(docs.limit(0)).count() == 0


def plain_trie(conversations: dict[int, tuple]) -> dict[tuple[int, int], tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() if ids else None
    return {
        (min(ids), len(node)): (
            min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node], digest(ends[node])
        )
        for node, ids in members.items()
    }


def trie_rows(turns, conversations=None) -> dict[tuple[int, int], tuple]:
    nodes, ends = prefix_trie(turns, conversations)
    digests = {(r["conv_id"], r["depth"]): r["ends_sha256"] for r in end_digests(ends).collect()}
    columns = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return {(r["conv_id"], r["depth"]): (*[r[c] for c in columns], digests.get((r["conv_id"], r["depth"]))) for r in nodes.collect()}


def test_trie_matches_a_plain_one(spark):
    # Made-up chats that often begin alike; some are prefixes or repeats of others, and some have no turns.
    rng = random.Random(5)
    talk = [("user", "hello there"), ("bot", "hi"), ("user", None), (None, "a  b\tc"), ("bot", "")]
    chats = {c: [rng.choice(talk[:2] if d < 2 else talk) for d in range(rng.choice([0, 1, 2, 2, 3, 5]))] for c in range(-3, 150)}
    rows = [(c, None if d == 0 else d, *turn, "x") for c, turns in chats.items() for d, turn in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert trie_rows(turns, ids) == plain_trie({c: tuple((r or "", t or "") for r, t in turns) for c, turns in chats.items()})


def test_trie_of_nothing_is_empty(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie_rows(none) == {}
    assert trie_rows(none, spark.createDataFrame([(7,), (4,)], "conv_id long"))[(4, 0)][:5] == (None, 2, 0, 1, 0)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            run = words[i : end + q]
            smallest = all(any(run[k] != run[k + r] for k in range(len(run) - r)) for r in range(1, q))
            if len(run) >= max(6, 4 * q) and smallest:
                found.append((i, len(run), q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_all_periods():
    rng = random.Random(7)
    for _ in range(400):
        letters = rng.randint(1, 4)
        words = [rng.randint(1, letters) for _ in range(rng.randint(1, 50))]
        words[9:9] = [rng.randint(1, letters) for _ in range(rng.randint(1, 6))] * rng.randint(1, 8)
        assert runs_of(words) == plain_runs(words)


def test_texts_lose_the_repeats_of_runs(spark):
    rng = random.Random(8)
    texts = [None, "", "a", " x\ta\n a a  a a a y ", "one two three " * 5]
    for _ in range(60):
        words = [rng.choice("abcdefghij") * 2 for _ in range(rng.randint(0, 80))]
        words[5:5] = words[:7] * rng.randint(0, 6)
        texts.append(" ".join(words) + rng.choice(["", "\n"]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for row in find_runs(docs).collect():
        words = (texts[row["doc_id"]] or "").split()
        want = plain_runs(words)
        repeats = {i for start, length, q in want for i in range(start + q, start + length)}
        assert [tuple(r) for r in row["runs"]] == want and row["n_words"] == len(words)
        assert row["text"] == " ".join(w for i, w in enumerate(words) if i not in repeats)
    assert find_runs(docs.limit(0)).count() == 0


def test_a_very_long_text_with_one_long_run(spark):
    rng = random.Random(9)
    block = [f"w{rng.randrange(5000)}" for _ in range(4_000)]
    plain = [f"v{i}" for i in range(300_000)]
    docs = spark.createDataFrame([(1, " ".join([*plain, *block * 5]))], "doc_id long, text string")
    row = find_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(300_000, 20_000, 4_000)]
    assert row["text"] == " ".join([*plain, *block])
