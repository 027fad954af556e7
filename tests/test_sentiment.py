"""Sentiment scores on a small invented lexicon, with the expected values of the rules."""

import pytest

from polarlens.operators.sentiment import score_sentiment

# An invented test lexicon, not a published one.
LEXICON = [
    ("good", 2.0, 0.0, False),
    ("great", 3.0, 0.0, False),
    ("bad", -2.5, 0.0, False),
    ("awful", -3.0, 0.0, False),
    (":)", 2.0, 0.0, False),
    ("very", 0.0, 0.293, False),
    ("slightly", 0.0, -0.293, False),
    ("not", 0.0, 0.0, True),
    ("never", 0.0, 0.0, True),
]

CASES = [
    ("the sky today", 0.0, 1.0, 0.0, 0.0),
    ("good", 0.0, 0.0, 1.0, 0.4588),
    ("very good", 0.0, 0.233, 0.767, 0.5095),
    ("slightly good", 0.0, 0.27, 0.73, 0.4033),
    ("not good", 0.713, 0.287, 0.0, -0.357),
    ("not very good", 0.574, 0.426, 0.0, -0.4013),
    ("GOOD news", 0.0, 0.211, 0.789, 0.5766),
    ("GOOD NEWS", 0.0, 0.25, 0.75, 0.4588),
    ("great!!!!!", 0.0, 0.0, 1.0, 0.7326),
    ("bad??", 1.0, 0.0, 0.0, -0.594),
    ("good but awful", 0.647, 0.118, 0.235, -0.6705),
    ("never that bad", 0.0, 0.412, 0.588, 0.431),
    ("hello :)", 0.0, 0.25, 0.75, 0.4588),
    ("", 0.0, 0.0, 0.0, 0.0),
    ("   ", 0.0, 0.0, 0.0, 0.0),
    (None, None, None, None, None),
]


@pytest.fixture(scope="module")
def scores(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, boost double, negates boolean")
    df = spark.createDataFrame([(str(i), c[0]) for i, c in enumerate(CASES)], "id string, cleaned string")
    out = score_sentiment(df, lex)
    return out, {r["id"]: r for r in out.collect()}


def test_score_cases(scores):
    _, rows = scores
    for i, case in enumerate(CASES):
        r = rows[str(i)]
        assert (r["neg"], r["neu"], r["pos"], r["compound"]) == case[1:], case[0]


def test_one_row_per_input(scores):
    out, _ = scores
    assert out.count() == len(CASES)


def test_plan_has_no_python_evaluation(scores):
    out, _ = scores
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_row_order_does_not_change_scores(spark, scores):
    _, rows = scores
    lex = spark.createDataFrame(LEXICON, "token string, valence double, boost double, negates boolean")
    df = spark.createDataFrame(
        [(str(i), c[0]) for i, c in reversed(list(enumerate(CASES)))], "id string, cleaned string"
    ).repartition(3)
    again = {r["id"]: r for r in score_sentiment(df, lex).collect()}
    assert again == rows
