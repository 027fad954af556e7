"""Text cleaning, tokens and handles, on hand-written strings."""

from pyspark.sql import functions as F

from polarlens.functions.text import clean_text, lower_per_char, mentions, retweeted_handle, tokens

CLEAN_CASES = [
    ("good \U0001F600 #tag @bob", "good   "),
    ("#ab\U0001F600cd ok", " ok"),
    ("me@example.com", "me.com"),
    ("#café", "é"),
    ("RT @a: see http://x.io/#top :)", "RT : see http://x.io/ :)"),
    ("#️⃣go 2020", "go 2020"),
    ("a\U0001F468‍\U0001F469‍\U0001F467b", "ab"),
    ("\U0001F44D\U0001F3FD\U0001F1F8\U0001F1F0❤️", ""),
    ("# @", "# @"),
    ("1 2 * # 3", "1 2 * # 3"),
    ("\t  spaced\n out  ", "\t  spaced\n out  "),
    ("", ""),
    (None, None),
]


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_cases(spark):
    got = _one(spark, clean_text, [c[0] for c in CLEAN_CASES])
    assert got == [c[1] for c in CLEAN_CASES]


def test_tokens_strip_punctuation_but_keep_short_tokens(spark):
    got = _one(spark, tokens, ["great!!!  :)  ok! 'quoted'\tdone.", "", None])
    assert got[0] == ["great", ":)", "ok!", "quoted", "done"]
    assert got[1] == []
    assert got[2] is None


def test_lower_per_char_maps_dotted_capital_i_to_one_letter(spark):
    got = _one(spark, lower_per_char, ["İlluminati", "ΟΔΟΣ", "QAnon"])
    assert got == ["illuminati", "οδοσ", "qanon"]


def test_mentions_need_a_non_word_character_before(spark):
    got = _one(spark, mentions, ["RT @Bob: hi @ann,@Cy me@mail.example @", None])
    assert got[0] == ["bob", "ann", "cy"]


def test_retweeted_handle(spark):
    got = _one(spark, retweeted_handle, ["RT @Some_One: x", "RT @: x", " RT @a: x", "rt @a", None])
    assert got == ["some_one", None, None, None, None]
