"""Runs of words that repeat with a period, such as stuck generators or pasted tables leave in a text.

A run of period q is a stretch of words that equal the words q places on.  Runs
of at least four periods are found in three steps:

1. Five words in a row that recur within a quarter of a stretch's length mark
   where runs can be.  Arrays do this for many texts at once, and it settles
   most texts.
2. Ukkonen's algorithm builds the suffix tree of each such stretch and of its
   reversal.  An Euler tour of a tree answers in constant time how far two
   places of the stretch agree, forwards or backwards.
3. The longest Lyndon word at each place, in both orders of the words, is the
   candidate for a period.  Each run has such a word as its root.  Extending it
   in both directions as far as the words agree gives the whole run.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from polarlens.llm.text_arrays import NOT_BLANK, SpanHash, each_on_own_line, mix, runs, slices, text_bytes

MIN_PERIODS = 4
MIN_WORDS = 6
GRAM = 5  # any run, also the shortest ones, repeats some words in a row of this number
WORDS = SpanHash(47)
FAR = 2**62


def compact(values: np.ndarray) -> array:
    """Integers that Python reads one by one, at 4 bytes each."""
    return array("i", values.astype(np.int32).tobytes())


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of positive symbols, with constant-time common prefixes of its suffixes."""

    def __init__(self, symbols: list[int]):
        text = [*symbols, 0]  # 0 ends the text and comes before all symbols
        self.size, width = len(text), max(text) + 1
        self.label, edges = self._build(text, width)
        keys = np.fromiter(edges, np.int64, len(edges))
        self.child = np.fromiter(edges.values(), np.int32, len(edges))
        del edges
        self.parent, self.symbol = (keys // width).astype(np.int32), (keys % width).astype(np.int32)
        self.rank, lows = self.tour(self.symbol)
        self.lowest = [np.array(lows, np.int32)]
        while 2 ** len(self.lowest) <= self.size:
            span, last = 2 ** (len(self.lowest) - 1), self.lowest[-1]
            self.lowest.append(np.minimum(last[:-span], last[span:]))

    @staticmethod
    def _build(text: list[int], width: int) -> tuple[np.ndarray, dict[int, int]]:
        """Length of the edge above each node, and the node below each (node, first symbol)."""
        size = len(text)
        start, end, link, below = array("i", [0]), array("i", [0]), array("i", [0]), {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                target = below.get(key)
                if target is None:
                    below[key] = len(start)
                    start.append(i)
                    end.append(size)
                    link.append(0)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    first = start[target]
                    span = end[target] - first
                    if length >= span:
                        node = target
                        edge += span
                        length -= span
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    split = len(start)
                    start.extend((first, i))
                    end.extend((first + length, size))
                    link.extend((0, 0))
                    below[key] = split
                    below[split * width + symbol] = split + 1
                    start[target] = first + length
                    below[split * width + text[first + length]] = target
                    if unlinked:
                        link[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        return np.array(end, np.int32) - np.array(start, np.int32), below

    def tour(self, order: np.ndarray) -> tuple[np.ndarray, array]:
        """Visit the leaves with the edges of each node in ``order``.

        Returns the place of each suffix in the tour, and for each leaf the depth
        of the lowest node passed since the leaf before.
        """
        by_parent = np.lexsort([-order, self.parent])
        children = compact(self.child[by_parent])
        nodes = len(self.label)
        bounds = compact(np.searchsorted(self.parent[by_parent], np.arange(nodes + 1)))
        label = compact(self.label)
        above, depths = array("i", bytes(4 * nodes)), array("i", bytes(4 * nodes))
        suffixes, lows, low = array("i"), array("i"), 0
        stack, last = [0], -1
        while stack:
            node = stack.pop()
            up = above[node]
            if up != last:
                low = depths[up]
            depth = depths[node] = depths[up] + label[node]
            last = node
            first, after = bounds[node], bounds[node + 1]
            if first == after:
                suffixes.append(self.size - depth)
                lows.append(low)
                continue
            for child in children[first:after]:
                above[child] = node
                stack.append(child)
        rank = np.empty(self.size, np.int64)
        rank[np.array(suffixes)] = np.arange(self.size)
        return rank, lows

    def reversed_rank(self) -> np.ndarray:
        """The order of the suffixes when greater symbols come first; the end of the text still comes before all."""
        return self.tour(np.where(self.symbol > 0, -self.symbol, self.symbol.min() - self.symbol.max() - 1))[0]

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at two different places share, for arrays of places."""
        a, b = self.rank[left], self.rank[right]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.lowest[k][first[at]], self.lowest[k][last[at] + 1 - 2**k])
        return out


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place: up to the next suffix that comes earlier in the order."""
    values = compact(rank)
    out, stack = array("i", [1]) * len(values), []
    for i in range(len(values) - 1, -1, -1):
        value = values[i]
        while stack and values[stack[-1]] > value:
            stack.pop()
        if stack:
            out[i] = stack[-1] - i
        stack.append(i)
    return np.array(out[:-1], np.int64)


def runs_of(symbols: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a sequence of positive symbols, by start and period."""
    n = len(symbols)
    forwards, backwards = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for rank in (forwards.rank, forwards.reversed_rank()):
        period = lyndon_lengths(rank)
        start = np.flatnonzero(period <= n // MIN_PERIODS)
        period = period[start]
        start, period = start[start + period < n], period[start + period < n]
        right = forwards.common(start, start + period)
        left = np.zeros(len(start), np.int64)
        inner = start > 0
        left[inner] = backwards.common(n - start[inner], n - start[inner] - period[inner])
        length = left + period + right
        whole = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found += zip((start - left)[whole].tolist(), length[whole].tolist(), period[whole].tolist())
    return sorted(set(found), key=lambda run: (run[0], run[2]))


def likely_stretches(hashes: np.ndarray, document: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches of words that can hold runs; every run lies in one of them as a whole."""
    n = len(hashes) - GRAM + 1
    if n <= 0:
        return
    grams = np.zeros(n, np.uint64)
    for k in range(GRAM):
        grams = mix(grams + hashes[k : k + n])
    grams = mix(grams + document[:n].astype(np.uint64))
    order = np.argsort(grams, kind="stable")
    gap = np.where(grams[order][1:] == grams[order][:-1], np.diff(order), FAR)
    nearest = np.empty(n, np.int64)
    nearest[order] = np.minimum(np.append(gap, FAR), np.append(FAR, gap))
    nearest[document[:n] != document[GRAM - 1 :]] = FAR
    places = np.flatnonzero(nearest < FAR)
    # A few passes settle nearly all stretches; one more would only narrow the rest.
    for _ in range(8):
        first = np.concatenate([[True], (np.diff(places) > 1) | (np.diff(document[places]) > 0)]) if len(places) else np.zeros(0, bool)
        stretch = np.cumsum(first) - 1
        spans = np.bincount(stretch) + GRAM - 1 if len(places) else np.zeros(0, np.int64)
        near = (nearest[places] * MIN_PERIODS <= spans[stretch]) & (spans[stretch] >= MIN_WORDS)
        if near.all():
            break
        places = places[near]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(places) > 1) | (np.diff(document[places]) > 0)])) if len(places) else places
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(places)]):
        yield int(places[a]), int(places[b - 1]) + GRAM


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: the runs of each text, and its words without the repeats."""
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(each_on_own_line(batch.column("text")))
        starts, ends = runs(NOT_BLANK[data], offsets)
        document = np.searchsorted(offsets, starts, side="right") - 1
        first_word = np.searchsorted(document, np.arange(batch.num_rows + 1))
        hashes = WORDS.spans(WORDS.prefix(data), starts, ends)
        whole = data.tobytes()
        found: list[list[dict[str, int]]] = [[] for _ in range(batch.num_rows)]
        cover = np.zeros(len(starts) + 1, np.int64)
        for a, b in likely_stretches(hashes, document):
            codes: dict[bytes, int] = {}
            symbols = [codes.setdefault(whole[s:e], len(codes) + 1) for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())]
            at = int(document[a])
            for start, length, period in runs_of(symbols):
                found[at].append({"start": a + start - int(first_word[at]), "length": length, "period": period})
                cover[a + start + period] += 1
                cover[a + start + length] -= 1
        kept = np.cumsum(cover[:-1]) == 0
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(first_word)), pa.array(found, RUNS), joined(data, starts[kept], ends[kept], document[kept], batch.num_rows)],
            ["doc_id", "n_words", "runs", "text"],
        )


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, document: np.ndarray, n_documents: int) -> pa.Array:
    """The given words of each document with one space between them; each word has a blank after it in ``data``."""
    more = np.append(document[1:] == document[:-1], False) if len(document) else np.zeros(0, bool)
    inside = np.zeros(len(data) + 1, np.int32)
    inside[starts] += 1
    np.add.at(inside, ends + more, -1)
    taken = np.cumsum(inside[:-1]) > 0
    text = data.copy()
    text[ends[more]] = 32
    sizes = np.bincount(document, ends - starts + more, n_documents).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.large_string(), n_documents, [None, pa.py_buffer(bounds), pa.py_buffer(text[taken])]).cast(pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """All runs of each text, and the text without their repeats.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per document: ``doc_id``, ``n_words``, ``runs`` as ``(start, length,
    period)`` in words, and ``text``.  A run has at least ``MIN_PERIODS`` periods
    and ``MIN_WORDS`` words; its period is the smallest one, and no neighbouring
    word continues it.  The words of a run after its first period go, and one
    space stands between the others.  A null or empty text has no words and no
    runs.  Memory grows with the longest stretch of one text in which words
    recur closely, and never with a whole table.
    """
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
