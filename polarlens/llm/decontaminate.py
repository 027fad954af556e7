"""Removal of benchmark passages from training documents with a generalised suffix automaton.

The automaton accepts every run of words that occurs in a test item.  Each
document streams through it word by word; the state always knows the longest
run that ends at the current word and occurs in an item.

Many items are split into blocks of bounded size.  Each task builds the automaton
of one block and reads documents against it; what the blocks find is put together
for each text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarlens.llm.common import wide_hash

BLOCK_WORDS = 200_000  # words of test items in one automaton
MATCHED = "_spans array<struct<low:int,high:int>>, _items array<string>"
MATCH = (pa.string(), pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())])), pa.list_(pa.string()))

# Letters, digits and everything outside ASCII make words; A-Z count as a-z.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


class SuffixAutomaton:
    """Automaton over the words of several items, which reports windows of ``width`` words.

    A window is ``width`` consecutive words of an item, or the whole of a shorter item.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], width: int):
        self.width = width
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        ends: list[set[str]] = [set() for _ in self.next]
        short: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for name, words in items:
            state = 0
            for word in words:
                state = self.next[state][word]
                # Every state on the way up whose runs are windows or longer occurs in this item.
                up = state
                while self.length[up] >= width and name not in ends[up]:
                    ends[up].add(name)
                    up = self.link[up]
            if 0 < len(words) < width:
                short[state].append((len(words), name))
        self.items = [sorted(s) for s in ends]
        # Short items that end wherever a state is reached, its own and those of the states above it.
        self.short: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = short[state] + self.short[self.link[state]]
        self.vocabulary = {word for _, words in items for word in words}
        self.shortest = min([width, *(len(words) for _, words in items if words)])

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, before: int, word: bytes, state: int) -> int:
        """The state of the run ``before`` + ``word``, made apart from the longer runs of ``state``."""
        if self.length[state] == self.length[before] + 1:
            return state
        clone = self._state(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = clone
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = clone
            before = self.link[before]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words (end exclusive, in order, merged) inside windows, and the items that own the windows."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        vocabulary, shortest = self.vocabulary, self.shortest
        flags = bytes([word in vocabulary for word in words])
        start = flags.find(b"\x01" * shortest)
        while start >= 0:
            end = flags.find(b"\x00", start)
            end = len(words) if end < 0 else end
            self._follow(words, start, end, spans, found)
            start = flags.find(b"\x01" * shortest, end)
        return spans, found

    def _follow(self, words: list[bytes], start: int, end: int, spans: list[tuple[int, int]], found: set[str]) -> None:
        state = length = 0
        for i in range(start, end):
            word = words[i]
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            reach = 0
            if length >= self.width:
                reach = length
                up = state
                while self.length[self.link[up]] >= self.width:
                    up = self.link[up]
                found.update(self.items[up])
            for n, name in self.short[state]:
                if n <= length:
                    reach = max(reach, n)
                    found.add(name)
            if reach:
                low = i + 1 - reach
                while spans and spans[-1][1] >= low:
                    low = min(low, spans.pop()[0])
                spans.append((low, i + 1))


def item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """Ids and texts of all items with words, in blocks of about ``block_words`` words (or one item)."""
    n_words = F.size(F.regexp_extract_all("text", F.lit(WORD.pattern), F.lit(0)))
    own = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where(n_words > 0).distinct()
    total = own.agg(F.sum(n_words.cast("long"))).first()[0] or 0
    n_blocks = -(-total // block_words)
    for block in range(n_blocks):
        yield [tuple(row) for row in own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()]


def block_matches(texts: DataFrame, block: Broadcast, width: int) -> DataFrame:
    """Spans and items that one block finds, for each text (``_key``) with any."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton([(name, words_of(text)) for name, text in block.value], width)
        for batch in batches:
            rows = [(key, *automaton.match(words_of(text.as_py()))) for key, text in zip(batch.column("_key").to_pylist(), batch.column("text"))]
            rows = [(key, [{"low": a, "high": b} for a, b in spans], sorted(found)) for key, spans, found in rows if spans]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(MATCH)], ["_key", "_spans", "_items"])

    return texts.mapInArrow(scan, f"_key string, {MATCHED}")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(high, out[-1][1])
        else:
            out.append((low, high))
    return out


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the characters from the first to the last word of each span."""
    bounds = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for low, high in spans:
        kept.append(text[at : bounds[low][0]])
        at = bounds[high - 1][1]
    return "".join([*kept, text[at:]])


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 10, keep_text: bool = False, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Words of each document that lie in a passage of a test item.

    A passage is ``width`` consecutive words of an item, or the whole of a
    shorter item.  Words are runs of letters, digits and non-ASCII characters,
    with A-Z lower-cased.

    Returns the columns of ``docs`` plus ``n_words``, ``n_hit`` (words in
    passages), ``items`` (sorted ids of the items) and, with ``keep_text``,
    ``text`` without these passages; else ``text`` is left out.  A null text has
    no words.  Items without words never match; a null ``item_id`` counts as an
    empty one.  Columns of ``docs`` with the names of new ones are replaced.
    ``block_words`` bounds the memory of a task; it does not change the result.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in item_blocks(items, block_words)]
    new = ("n_words", "n_hit", "items")
    others = [c for c in docs.columns if c not in new and (keep_text or c != "text")]
    source = docs.select("text", *[c for c in others if c != "text"])
    single = blocks[0] if len(blocks) == 1 else None
    if len(blocks) > 1:
        key = F.concat_ws(":", *wide_hash(F.col("text")))
        texts = docs.where("text is not null").select(key.alias("_key"), "text")
        matches = reduce(DataFrame.union, [block_matches(texts, block, width) for block in blocks])
        matches = matches.groupBy("_key").agg(*(F.flatten(F.collect_set(c)).alias(c) for c in ("_spans", "_items")))
        source = source.withColumn("_key", key).join(matches, "_key", "left").drop("_key")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton([(name, words_of(text)) for name, text in single.value], width) if single else None
        for batch in batches:
            n_words, n_hit, names, texts = [], [], [], []
            gathered = "_spans" in batch.schema.names
            for i, value in enumerate(batch.column("text")):
                text = value.as_py()
                words = words_of(text)
                spans: list[tuple[int, int]] = []
                found: set[str] = set()
                if automaton:
                    spans, found = automaton.match(words)
                elif gathered:
                    spans = merged([(s["low"], s["high"]) for s in batch.column("_spans")[i].as_py() or ()])
                    found = set(batch.column("_items")[i].as_py() or ())
                n_words.append(len(words))
                n_hit.append(sum(high - low for low, high in spans))
                names.append(sorted(found))
                if keep_text:
                    texts.append(cut(text, spans) if spans else text)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in others]
            columns += [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(names, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, [*others, *new])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    return source.mapInArrow(scan, ", ".join([*fields, "n_words long", "n_hit long", "items array<string>"]))


def remove_contamination(docs: DataFrame, items: DataFrame, width: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without passages of test items, and without documents that mostly consist of them.

    A document goes if more than ``max_coverage`` of its words lie in passages;
    from the others the passages are cut out.  Documents without such passages
    stay as they are.  Keeps the columns of ``docs``.
    """
    found = find_contamination(docs.drop("n_words", "n_hit", "items"), items, width, keep_text=True)
    return found.where(F.col("n_hit") <= max_coverage * F.col("n_words")).select(*docs.columns)

