"""Lexicon-and-rules sentiment scoring as a Spark job.

The method follows Hutto and Gilbert's rule-based scorer (ICWSM 2014): token
valences from a lexicon, adjusted for capitals, degree modifiers, negation
and a contrasting "but", then summed, amplified by '!' and '?' and
normalised.  The lexicon is an input table, so any lexicon with the declared
columns can be used.

Plan shape: per-post features are computed in-row; tokens are exploded and
looked up in the broadcast lexicon (a hash join, so lookups cost the same
for any lexicon size); the three tokens before each sentiment word are
looked up the same way instead of through a window.  All tokens of a post
sit in one partition, so the partial aggregate collapses them to one row per
post before the only shuffle.  Sums are exact decimals, so no ordering of
rows can change a score, and shares are rounded half-up exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarlens.functions.sizing import broadcast_if_small, spread
from polarlens.functions.text import clean_text, is_upper, lower_per_char, tokens

# Constants of the scoring rules.
CAPS_BOOST = Decimal("0.733")
NEGATION_FACTOR = Decimal("-0.74")
DISTANCE_FACTORS = (Decimal("1"), Decimal("0.95"), Decimal("0.9"))
BEFORE_BUT = Decimal("0.5")
AFTER_BUT = Decimal("1.5")
EXCLAMATION_STEP = Decimal("0.292")
EXCLAMATION_MAX = 4
QUESTION_STEP = Decimal("0.18")
QUESTION_MANY = Decimal("0.96")
NORMALISATION_ALPHA = 15.0
CONTRAST_WORD = "but"

# Characters besides the letter itself and its capital that lower-case to it one by one: dotted I and the Kelvin sign.
ALSO_LOWER_TO = {"i": "\u0130", "k": "\u212A"}
# Joins the words of a phrase; it counts as white space, so no token contains it.
PHRASE_JOINT = "\x1f"

VALUE = T.DecimalType(18, 12)
SUM = T.DecimalType(28, 12)
SCORE_COLUMNS = ("neg", "neu", "pos", "compound")


@dataclass(frozen=True)
class SpecialCases:
    """Words that the plain rules misjudge.

    A phrase counts as one token with a ``(valence, boost)`` of its own.
    ``denial`` has no weight right before a sentiment word, and turns words up to
    ``denial_reach`` places after it.  ``least`` turns the word after it, unless a
    word of ``not_least`` comes right before ``least``.
    """

    phrases: tuple[tuple[str, float, float], ...] = (
        ("to die for", 3, 0),
        ("the bomb", 3, 0),
        ("bad ass", 1.5, 0),
        ("bus stop", 0, 0),
        ("kiss of death", -1.5, 0),
        ("yeah right", -2, 0),
        ("kind of", 0, -0.293),
    )
    denial: str = "no"
    denial_reach: int = 2
    least: str = "least"
    not_least: tuple[str, ...] = ("at", "very")


SPECIAL_CASES = SpecialCases()


def _any_case(word: str) -> str:
    """A pattern for a lower-case word in any case."""
    return "".join(f"[{c}{c.upper()}{ALSO_LOWER_TO.get(c, '')}]" if c.isalpha() else f"\\x{{{ord(c):x}}}" for c in word)


def join_phrases(words: Column, phrases: list[str]) -> Column:
    """An array of tokens with those of each phrase joined to one; longer phrases go first, then the leftmost."""
    text = F.array_join(words, " ")
    by_length = sorted({tuple(p.split()) for p in phrases}, key=lambda p: (-len(p), p))
    for size, group in groupby(by_length, len):
        found = "|".join(" ".join(map(_any_case, p)) for p in group)
        pattern = f"(?<![^ ])(?=(?:{found})(?![^ ]))" + " ".join(["([^ ]+)"] * size)
        text = F.regexp_replace(text, pattern, PHRASE_JOINT.join(f"${i + 1}" for i in range(size)))
    return F.filter(F.split(text, " "), lambda t: t != F.lit(""))


def with_phrases(lexicon: DataFrame, special: SpecialCases) -> DataFrame:
    """The lexicon with one more token for each phrase."""
    rows = [(PHRASE_JOINT.join(p.split()), float(valence), float(boost), False) for p, valence, boost in special.phrases]
    columns = ["token", "valence", "boost", "negates"]
    return lexicon.select(*columns).unionByName(
        lexicon.sparkSession.createDataFrame(rows, "token string, valence double, boost double, negates boolean")
    )


def _d(x) -> Column:
    return F.lit(Decimal(str(x)))


def _away(v: Column, amount: Column) -> Column:
    """Move ``v`` away from zero by ``amount`` (towards it if negative)."""
    return F.when(v > 0, v + amount).when(v < 0, v - amount).otherwise(v).cast(VALUE)


def emphasis(text: Column) -> Column:
    """Amplifier from '!' (0.292 each, at most four) and '?' (two or more)."""
    bangs = F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))
    marks = F.length(text) - F.length(F.replace(text, F.lit("?"), F.lit("")))
    bang_part = F.least(bangs, F.lit(EXCLAMATION_MAX)).cast(VALUE) * _d(EXCLAMATION_STEP)
    mark_part = (
        F.when(marks > 3, _d(QUESTION_MANY))
        .when(marks > 1, marks.cast(VALUE) * _d(QUESTION_STEP))
        .otherwise(_d(0))
    )
    return (bang_part + mark_part).cast(VALUE)


def _round_share(part: str, total: str) -> Column:
    """part / total rounded half-up to three places, computed exactly."""
    scale = 10**12
    return F.expr(
        f"CASE WHEN {total} = 0 THEN 0.0 ELSE "
        f"CAST((2000 * CAST({part} * {scale} AS DECIMAL(38,0)) "
        f"+ CAST({total} * {scale} AS DECIMAL(38,0))) "
        f"div (2 * CAST({total} * {scale} AS DECIMAL(38,0))) AS DOUBLE) / 1000.0 END"
    )


def score_sentiment(
    df: DataFrame,
    lexicon: DataFrame,
    id_col: str = "id",
    text_col: str = "cleaned",
    special: SpecialCases | None = None,
) -> DataFrame:
    """``(id, neg, neu, pos, compound)`` for every row of ``df``.

    ``text_col`` is scored as given.  NULL text gives four NULLs; text
    without tokens gives four zeros.  ``special`` adds rules for phrases and
    single words; texts without them score the same with and without it.
    """
    if special:
        lexicon = with_phrases(lexicon, special)
    lex = lexicon.select(
        F.col("token"),
        F.col("valence").cast(VALUE).alias("valence"),
        F.col("boost").cast(VALUE).alias("boost"),
        F.col("negates"),
    )
    valences = broadcast_if_small(
        lex.filter(F.col("valence") != 0).select(
            F.col("token").alias("_vt"), F.col("valence").alias("_val")
        )
    )
    modifiers = lex.filter((F.col("boost") != 0) | F.col("negates")).select(
        "token", "boost", "negates"
    )
    modifiers = broadcast_if_small(modifiers)

    text = F.col(text_col)
    words = tokens(text)
    posts = df.select(
        F.col(id_col).alias("_id"),
        text.isNull().alias("_null"),
        (join_phrases(words, [p[0] for p in special.phrases]) if special else words).alias("_tok"),
        emphasis(text).alias("_e"),
    ).select(
        "_id",
        "_null",
        "_tok",
        "_e",
        F.transform("_tok", lower_per_char).alias("_low"),
        F.size("_tok").alias("_n"),
        (F.exists("_tok", is_upper) & ~F.forall("_tok", is_upper)).alias("_capdiff"),
    ).withColumn("_but", F.array_position("_low", CONTRAST_WORD).cast("int"))
    # Each token row keeps only scalars: the word, its place, whether it is
    # upper case, and the three words before it.
    low, tok, pos = F.col("_low"), F.col("_tok"), F.col("_pos")
    rows = posts.select(
        "_id", "_null", "_e", "_n", "_capdiff", "_but", "_tok", "_low",
        F.posexplode_outer("_low").alias("_pos", "_word"),
    ).select(
        "_id", "_null", "_e", "_n", "_capdiff", "_but", "_pos", "_word",
        is_upper(F.get(tok, pos)).alias("_up"),
        F.get(low, pos - 1).alias("_w1"),
        F.get(low, pos - 2).alias("_w2"),
        F.get(low, pos - 3).alias("_w3"),
        *([F.when(F.col("_word") == special.denial, F.get(low, pos + 1)).alias("_next")] if special else []),
    )
    rows = rows.join(valences, F.col("_word") == F.col("_vt"), "left")
    rows = rows.withColumn("_v", F.coalesce(F.col("_val"), _d(0)).cast(VALUE))
    if special:
        rows = deny(rows, valences, special)
    # Only sentiment words carry weight; one row per post is kept so posts
    # without any still reach the aggregate.
    rows = rows.filter((F.col("_v") != 0) | F.col("_pos").isNull() | (F.col("_pos") == 0))
    for i in (1, 2, 3):
        m = modifiers.select(
            F.col("token").alias(f"_m{i}"),
            F.col("boost").alias(f"_b{i}"),
            F.col("negates").alias(f"_ng{i}"),
        )
        rows = rows.join(m, F.col(f"_w{i}") == F.col(f"_m{i}"), "left")

    # Each rule step is its own column, so every step refers to the one
    # before it by name instead of repeating its whole expression.
    v = F.col("_v")
    rows = rows.withColumn(
        "_v", F.when(F.col("_capdiff") & F.col("_up"), _away(v, _d(CAPS_BOOST))).otherwise(v)
    )
    for i, factor in zip((1, 2, 3), DISTANCE_FACTORS):
        b = (F.coalesce(F.col(f"_b{i}"), _d(0)) * _d(factor)).cast(VALUE)
        rows = rows.withColumn("_v", F.when(b != 0, _away(v, b)).otherwise(v))
        rows = rows.withColumn(
            "_v",
            F.when(F.coalesce(F.col(f"_ng{i}"), F.lit(False)), (v * _d(NEGATION_FACTOR)).cast(VALUE))
            .otherwise(v),
        )
    if special:
        turned = (F.col("_w1") == special.least) & ~F.coalesce(F.col("_w2").isin(*special.not_least), F.lit(False))
        rows = rows.withColumn("_v", F.when(turned, (v * _d(NEGATION_FACTOR)).cast(VALUE)).otherwise(v))
    place = F.col("_pos") + 1
    but = F.col("_but")
    rows = rows.select(
        "_id",
        "_null",
        "_e",
        "_n",
        F.when((but > 0) & (place < but), (v * _d(BEFORE_BUT)).cast(VALUE))
        .when((but > 0) & (place > but), (v * _d(AFTER_BUT)).cast(VALUE))
        .otherwise(v)
        .alias("v"),
    )

    sums = rows.groupBy("_id", "_null", "_e", "_n").agg(
        F.sum("v").cast(SUM).alias("_s"),
        F.sum(F.when(F.col("v") > 0, F.col("v") + 1)).cast(SUM).alias("_p"),
        F.sum(F.when(F.col("v") < 0, 1 - F.col("v"))).cast(SUM).alias("_ng"),
        F.count(F.when(F.col("v") != 0, 1)).alias("_nz"),
    )
    s = F.col("_s")
    e = F.col("_e")
    p0 = F.coalesce(F.col("_p"), _d(0))
    n0 = F.coalesce(F.col("_ng"), _d(0))
    scored = sums.select(
        F.col("_id").alias(id_col),
        "_null",
        F.when(s > 0, s + e).when(s < 0, s - e).otherwise(s).cast("double").alias("_sd"),
        F.when(p0 > n0, p0 + e).otherwise(p0).cast(SUM).alias("_pp"),
        F.when(n0 > p0, n0 + e).otherwise(n0).cast(SUM).alias("_nn"),
        (F.col("_n") - F.col("_nz")).cast(SUM).alias("_zz"),
    ).withColumn("_tt", (F.col("_pp") + F.col("_nn") + F.col("_zz")).cast(SUM))
    sd = F.col("_sd")
    compound = F.round(sd / F.sqrt(sd * sd + F.lit(NORMALISATION_ALPHA)), 4)
    null = F.col("_null")
    return scored.select(
        F.col(id_col),
        F.when(~null, _round_share("_nn", "_tt")).alias("neg"),
        F.when(~null, _round_share("_zz", "_tt")).alias("neu"),
        F.when(~null, _round_share("_pp", "_tt")).alias("pos"),
        F.when(~null, compound).alias("compound"),
    )


def deny(rows: DataFrame, valences: DataFrame, special: SpecialCases) -> DataFrame:
    """Give a denial before a sentiment word no weight, and turn the words within its reach."""
    following = valences.select(F.col("_vt").alias("_nt"), F.lit(True).alias("_weighty"))
    near = [F.coalesce(F.col(f"_w{i}") == special.denial, F.lit(False)) for i in range(1, special.denial_reach + 1)]
    v = F.col("_v")
    return rows.join(following, F.col("_next") == F.col("_nt"), "left").withColumn(
        "_v", F.when(F.col("_weighty"), _d(0)).when(reduce(or_, near), v * _d(NEGATION_FACTOR)).otherwise(v).cast(VALUE)
    )


def clean_and_score(
    posts: DataFrame, lexicon: DataFrame, source: DataFrame | None = None, special: SpecialCases | None = None
) -> DataFrame:
    """Scores of ``(id, content)`` rows: content cleaned, then scored.

    ``source`` is the table scan the posts come from, used only to decide
    whether a small input needs spreading over the cores.
    """
    cleaned = spread(posts, "id", source).select("id", clean_text(F.col("content")).alias("cleaned"))
    return score_sentiment(cleaned, lexicon, special=special)


def attach_scores(tweets: DataFrame, scores: DataFrame) -> DataFrame:
    """All tweets plus the score columns, NULL where a tweet has no score."""
    return tweets.join(scores, "id", "left")


SCORE_COLUMNS = ("neg", "neu", "pos", "compound")


def resume_scores(stored: DataFrame, selected: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The stored extended tweets, with scores added where a stopped run left none.

    Only selected tweets without a ``compound`` are cleaned and scored.
    Rows that already carry scores pass through untouched and are never
    shuffled; only the unscored rows are joined with their new scores.
    """
    done = stored.filter(F.col("compound").isNotNull())
    open_rows = stored.filter(F.col("compound").isNull())
    todo = open_rows.select("id", "content").join(selected.select("id"), "id", "left_semi")
    fresh = clean_and_score(todo, lexicon, stored).select(
        "id", *[F.col(c).alias(f"_new_{c}") for c in SCORE_COLUMNS]
    )
    patched = open_rows.join(fresh, "id", "left").select(
        *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in SCORE_COLUMNS else F.col(c)
          for c in stored.columns]
    )
    return done.unionByName(patched)
