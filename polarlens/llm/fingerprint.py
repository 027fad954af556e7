"""Merkle-tree fingerprints of documents.

A text is a tree: sections (separated by an empty line) hold paragraphs
(lines), and paragraphs hold short pieces.  Every node hashes its children, so
equal roots mean equal texts, and the nodes that differ show where two versions
of a document diverge.

A piece ends after a word whose own hash says so.  Pieces therefore line up again
soon after an insertion, in any language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One word in so many ends a piece, on average.
WORDS_A_PIECE = 4
# Scripts without spaces between words (Thai, Lao, Burmese, Khmer, kana and Han) have
# pieces that end after common signs of theirs, or after 64 characters.
UNSPACED = r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"
UNSPACED_PIECE = r"(?d).{0,63}?[、。，的のはาเ်្]|.{1,64}"


def _node(children: Column) -> Column:
    return F.xxhash64(F.size(children), children)


def merkle_tree(docs: DataFrame) -> DataFrame:
    """Add ``tree``: the struct (root, sections, paragraphs, pieces) of each text.

    ``root`` is a 128-bit hash in hexadecimal.  ``sections`` is an array of node
    hashes, ``paragraphs`` an array of such arrays (one for each section), and
    ``pieces`` the 32-bit leaf hashes of the whole text in order.  A null text
    counts as an empty one, which has one section, one paragraph and no piece.
    An existing column ``tree`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def ended(word: Column) -> Column:
        """The word, and a line end if a piece ends with it."""
        return F.when(F.pmod(F.xxhash64(word), F.lit(WORDS_A_PIECE)) == 0, F.concat(word, F.lit("\n"))).otherwise(word)

    def pieces(paragraph: Column) -> Column:
        by_words = F.split(F.array_join(F.transform(F.split(paragraph, " ", -1), ended), " "), "\n", -1)
        by_signs = F.regexp_extract_all(paragraph, F.lit(UNSPACED_PIECE), F.lit(0))
        cut = F.when(F.rlike(paragraph, F.lit(UNSPACED)), by_signs).otherwise(by_words)
        return F.transform(F.filter(cut, lambda p: p != ""), lambda p: F.xxhash64(p))

    leaves = F.transform(F.split(text, "\n\n", -1), lambda s: F.transform(F.split(s, "\n", -1), pieces))
    sections = F.transform("_paragraphs", _node)
    short = F.transform(F.flatten(F.flatten("_leaves")), lambda h: F.shiftright(h, 32).cast("int"))
    root = F.concat(
        *[F.lpad(F.lower(F.hex(h)), 16, "0") for h in (_node(F.col("_sections")), F.xxhash64(F.lit("second"), F.size("_sections"), "_sections"))]
    )
    return (
        docs.withColumn("_leaves", leaves)
        .withColumn("_paragraphs", F.transform("_leaves", lambda s: F.transform(s, _node)))
        .withColumn("_sections", sections)
        .withColumn(
            "tree",
            F.struct(root.alias("root"), F.col("_sections").alias("sections"), F.col("_paragraphs").alias("paragraphs"), short.alias("pieces")),
        )
        .drop("_leaves", "_paragraphs", "_sections")
    )


def fingerprint(tree: Column) -> Column:
    """A tree as text: its root, then eight hexadecimal digits for each piece."""
    leaves = F.transform(tree["pieces"], lambda p: F.right(F.lpad(F.lower(F.hex(p)), 8, "0"), F.lit(8)))
    return F.concat_ws(":", tree["root"], F.array_join(leaves, ""))


def likeness(left: Column, right: Column) -> Column:
    """Share of pieces that two trees have in common, from 0 to 1 (twice the common over all distinct pieces)."""
    a, b = F.array_distinct(left["pieces"]), F.array_distinct(right["pieces"])
    total = F.size(a) + F.size(b)
    return (
        F.when(left["root"] == right["root"], 1.0)
        .when(total == 0, 0.0)
        .otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)
    )


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Paragraphs of ``left`` that ``right`` lacks, as (section, paragraph) positions from 0.

    Sections whose node occurs in ``right`` are skipped without a look at their
    paragraphs.
    """
    known = F.flatten(right["paragraphs"])

    def inside(paragraphs: Column, section: Column) -> Column:
        marked = F.transform(
            paragraphs,
            lambda node, i: F.when(~F.array_contains(known, node), F.struct(section.alias("section"), i.alias("paragraph"))),
        )
        same = F.array_contains(right["sections"], F.get(left["sections"], section))
        return F.filter(F.when(same, F.slice(marked, 1, 0)).otherwise(marked), lambda m: m.isNotNull())

    return F.flatten(F.transform(left["paragraphs"], inside))
