"""Phrases, 'no' and 'least' in sentiment scores: expected values, and a plain scorer over made-up texts."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from polarlens.operators.sentiment import SPECIAL_CASES, score_sentiment

# An invented test lexicon, not a published one.
LEXICON = {
    "good": (2.0, 0.0, False),
    "bad": (-2.5, 0.0, False),
    "death": (-1.6, 0.0, False),
    "kind": (0.9, 0.0, False),
    "no": (-1.0, 0.0, False),
    "very": (0.0, 0.293, False),
    "not": (0.0, 0.0, True),
}
SCHEMA = "token string, valence double, boost double, negates boolean"


def scores(spark, texts: list, special=SPECIAL_CASES) -> dict:
    lexicon = spark.createDataFrame([(t, *v) for t, v in LEXICON.items()], SCHEMA)
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, cleaned string")
    return {texts[r["id"]]: tuple(r)[1:] for r in score_sentiment(rows, lexicon, special=special).collect()}


def compound(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 4)


def test_special_cases_have_their_stated_effect(spark):
    expected = {
        "to die for": 3.0,
        "to die": 0.0,
        "the bomb, the BOMB": 3.0 + 3.0,
        "THE BOMB here": 3.733,
        "The Kiss Of Death": -1.5,  # the first letter is a Kelvin sign
        "bad ass": 1.5,
        "at the bus stop": 0.0,
        "yeah right good": -2.0 + 2.0,
        "kind of good": 2.0 - 0.293,
        "a kind offer": 0.9,
        "no good": 2.0 * -0.74,
        "no very good": -1.0 + 2.0 * -0.74 - 0.293,
        "no so very good": -1.0 + 2.293,
        "no no good": 0.74 * 0 + 2.0 * -0.74,
        "no": -1.0,
        "least good": 2.0 * -0.74,
        "at least good": 2.0,
        "the very least good": 2.0 + 0.293 * 0.95,
        "least very good": 2.293,
        "no to die for": 3.0 * -0.74,
    }
    found = scores(spark, list(expected))
    assert {t: row[3] for t, row in found.items()} == {t: compound(total) for t, total in expected.items()}


def plain_score(text: str) -> tuple:
    """(neg, neu, pos, compound) by the rules, one token after the other."""
    d = lambda x: Decimal(str(x))
    phrases = {tuple(p.split()): (v, b, False) for p, v, b in SPECIAL_CASES.phrases}
    words, merged = text.split(), []
    while words:
        size = next((n for n in (3, 2) if tuple(w.lower() for w in words[:n]) in phrases), 1)
        merged.append((tuple(words[:size]), phrases.get(tuple(w.lower() for w in words[:size])) or LEXICON.get(words[0].lower(), (0, 0, False))))
        words = words[size:]
    name = lambda i: " ".join(merged[i][0]).lower() if 0 <= i < len(merged) else None
    upper = [all(w.isupper() for w in tokens) for tokens, _ in merged]
    but = next((i for i in range(len(merged)) if name(i) == "but"), None)
    values = []
    for i, (_, (valence, _, _)) in enumerate(merged):
        v = d(valence)
        if name(i) == "no" and i + 1 < len(merged) and merged[i + 1][1][0]:
            v = d(0)
        if "no" in (name(i - 1), name(i - 2)):
            v *= d(-0.74)
        away = lambda v, by: v + by if v > 0 else v - by if v < 0 else v
        if any(upper) and not all(upper) and upper[i]:
            v = away(v, d(0.733))
        for back, factor in ((1, 1), (2, 0.95), (3, 0.9)):
            if i - back >= 0:
                _, boost, negates = merged[i - back][1]
                v = away(v, d(boost) * d(factor))
                v = v * d(-0.74) if negates else v
        if name(i - 1) == "least" and name(i - 2) not in ("at", "very"):
            v *= d(-0.74)
        if but is not None and i != but:
            v *= d(0.5) if i < but else d(1.5)
        values.append(v)
    total = float(sum(values))
    parts = [sum((1 - v for v in values if v < 0), d(0)), d(sum(v == 0 for v in values)), sum((v + 1 for v in values if v > 0), d(0))]
    share = lambda p: float((p / sum(parts)).quantize(d(0.001), ROUND_HALF_UP)) if values else 0.0
    return (*map(share, parts), compound(total))


def test_made_up_texts_score_as_by_the_plain_rules(spark):
    rng = random.Random(4)
    words = [*LEXICON, *" ".join(p[0] for p in SPECIAL_CASES.phrases).split(), "least", "at", "but", "sky"]
    phrases = [p[0] for p in SPECIAL_CASES.phrases]
    texts = []
    for _ in range(1500):
        pieces = [rng.choice(phrases if rng.random() < 0.2 else words) for _ in range(rng.randint(0, 9))]
        texts.append(" ".join(p.upper() if rng.random() < 0.2 else p for p in pieces))
    found = scores(spark, sorted(set(texts)))
    wrong = {t: (row, plain_score(t)) for t, row in found.items() if any(abs(a - b) > 1.01e-4 * (i == 3) + 1e-9 for i, (a, b) in enumerate(zip(row, plain_score(t))))}
    assert not wrong


def test_texts_without_special_words_keep_their_scores(spark):
    texts = ["good", "not very good but BAD", "kind people", "the nobel prize", "leastways bad", None, "", "of the right death"]
    assert scores(spark, texts) == scores(spark, texts, special=None)
