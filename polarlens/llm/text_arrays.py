"""Whole Arrow columns of text as byte arrays, with vectorised word bounds and hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MASK = 2**64 - 1


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1_500_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text; a longer text stands alone."""
    for batch in batches:
        lengths = np.diff(text_bytes(batch.column(column))[1])
        start, size = 0, 0
        for i, n in enumerate(lengths):
            if size and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)


def parts(texts: pa.Array, cut: re.Pattern, size: int = 1_500_000) -> Iterator[pa.Array]:
    """The texts as they are, or a lone long text in parts of about ``size`` characters.

    A part ends at a match of ``cut``, which is left out, so that memory for
    arrays over characters is bounded wherever matches are.
    """
    if len(texts) != 1 or len(texts[0].as_py() or "") <= size:
        yield texts
        return
    text, start = texts[0].as_py(), 0
    while start <= len(text):
        found = cut.search(text, start + size)
        end, after = found.span() if found else (len(text), len(text) + 1)
        yield pa.array([text[start:end]], pa.large_string())
        start = after


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and the bounds of each; null counts as empty."""
    filled = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)
    if not len(filled):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, which never cross a bound in ``offsets``."""
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHash:
    """64-bit hashes of any spans of a byte array, from one pass of prefix sums.

    ``same`` maps bytes to the byte whose value they share, so that hashes can
    ignore case.
    """

    def __init__(self, seed: int, same: dict[int, int] | None = None):
        random = np.random.default_rng(seed)
        self.values = random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for byte, other in (same or {}).items():
            self.values[byte] = self.values[other]
        self.base = int(random.integers(1, 2**60)) * 8 + 5
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, 2 * len(self.powers))
            for name, factor in (("powers", self.base), ("inverses", pow(self.base, -1, 2**64))):
                steps = np.full(size, factor & MASK, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def prefix(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=out[1:])
        return out

    def spans(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self.inverses[starts])


UPPER_AS_LOWER = {byte: byte + 32 for byte in range(65, 91)}
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[32, 9, 10, 11, 12, 13]] = False


def each_on_own_line(column: pa.Array) -> pa.Array:
    """The texts with a line end after each, so that words and lines end with their text; null counts as empty."""
    return pc.binary_join_element_wise(column.cast(pa.large_string()).fill_null(""), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))


def by_position(counts: np.ndarray, offsets: np.ndarray):
    """Walk many sequences at once: yields, for each position, the sequences that long and their item numbers.

    Sequences come longest first; ``counts`` and ``offsets`` give the items of
    each.  The cost is one step for each position of the longest sequence.
    """
    order = np.argsort(-counts, kind="stable")
    active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    for position, n in enumerate(active):
        rows = order[:n]
        yield rows, offsets[rows] + position


def chunks(bounds: np.ndarray, size: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut sequences into chunks of ``size`` items: starts, ends, place in the sequence, and whether it has several.

    Passes that go item by item can then walk all chunks of a very long sequence
    at once, after a first walk has found the state that each hands to the next.
    """
    count = np.diff(bounds)
    number = -(-count // size)
    owner = np.repeat(np.arange(len(count)), number)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    start = bounds[:-1][owner] + place * size
    return start, np.minimum(start + size, bounds[1:][owner]), place, number[owner] > 1
