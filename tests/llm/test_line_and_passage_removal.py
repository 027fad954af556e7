"""Repeated lines and passages against plain-Python versions of the same rules."""

from __future__ import annotations

import random

import pytest

from polarlens.llm.line_dedup import deduplicate_lines
from polarlens.llm.passage_dedup import front_code, merge_runs, remove_repeated_passages

# Made-up texts: shared lines in other case and with blanks, line ends of all kinds, no text at all.
NOTICE = "All rights to this example text are reserved."
LINES = [
    (1, f"first\n{NOTICE}\nend", "x"),
    (2, f"  {NOTICE.upper()}\t\nsecond", "x"),
    (3, NOTICE, None),
    (3, NOTICE, None),
    (4, None, "x"),
    (5, "", "x"),
    (6, f"{NOTICE}\n{NOTICE}\n", "x"),
    (None, f"{NOTICE}\nno id", "x"),
    (7, "only two share this longer line\nshort\r", "x"),
    (8, "only two share this longer line\nshort\r", "x"),
    (9, "é" * 25 + "\nshort", "x"),
]


def test_repeated_lines_stay_only_in_the_largest_document(spark):
    docs = spark.createDataFrame(LINES, "doc_id long, text string, n_lines string")
    rows = deduplicate_lines(docs, batches=3).collect()
    found = sorted(((r["doc_id"] or 0, r["text"], r["n_lines"], r["n_dropped"]) for r in rows))
    assert found == sorted(
        [
            (1, "first\nend", 3, 1), (2, "second", 2, 1), (3, "", 1, 1), (3, "", 1, 1), (4, "", 1, 0), (5, "", 1, 0),
            (6, f"{NOTICE}\n{NOTICE}\n", 3, 0), (0, "no id", 2, 1), (7, LINES[8][1], 2, 0), (8, LINES[8][1], 2, 0),
            (9, LINES[10][1], 2, 0),
        ]
    )


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert deduplicate_lines(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0


def test_merging_runs_gives_the_sorted_strings_and_their_common_prefixes():
    rng = random.Random(4)
    for runs in (1, 2, 5, 8):
        parts = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 30))) for _ in range(runs)]
        merged = list(merge_runs([front_code(p) for p in parts]))
        strings = [m[2] for m in merged]
        assert strings == sorted(s for p in parts for s in p)
        for before, (run, position, string, shared) in zip(strings, merged[1:]):
            assert parts[run][position] == string
            common = next((i for i, (a, b) in enumerate(zip(before, string)) if a != b), min(len(before), len(string)))
            assert shared == common


def _without_repeats(rows):
    """Bytes that stay, by the definition: every 100-byte string is looked up among all that start earlier."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        kept[doc_id] = bytes(b for b, g in zip(raw, gone) if not g)
    return kept


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_a_search_of_all_strings(spark, seed):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcdé \n", k=rng.randint(90, 400))) for _ in range(6)]
    rows = [(i, "".join(rng.choice(passages)[rng.randint(0, 60) :] for _ in range(rng.randint(1, 4)))) for i in range(60)]
    rows += [(60, "a" * 5000), (61, "a" * 250), (62, None), (63, ""), (64, rows[0][1]), (None, rows[1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_passages(docs).collect()}
    assert found == _without_repeats(rows)


@pytest.mark.parametrize("crowd", [0, 5])
def test_a_line_amid_other_text_in_each_document_needs_no_large_group(spark, crowd):
    rng = random.Random(3)
    notice = "".join(rng.choices("abcdefgh ", k=130))
    other = lambda: "".join(rng.choices("abcdé \n", k=150))
    rows = [(i, other() + notice + other()) for i in range(60)] + [(60, None), (61, "a" * 400), (62, "a" * 250)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeated_passages(docs, crowd=crowd).collect()}
    assert found == _without_repeats(rows)
