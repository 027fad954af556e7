"""Secrets in texts: fixed patterns, and a character network for what the patterns miss.

The patterns find assignments to secret-like names, access keys and long
hexadecimal runs.  A small convolutional network then reads every other token
that stands after an assignment mark or mixes kinds of characters, with its
surroundings.  It learns from the pattern findings, with and without the telling
name, against prose and tokens that are ordinary for sure.  Tokens of unknown
kind, which may be secrets, teach it nothing.

Its scores are calibrated on held-out tokens.  Its threshold is even odds, or
lower where a required share of held-out findings would be missed otherwise.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarlens.sources.store import frozen

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "learned")
# A token worth a look has 8 characters or more, and stands after an assignment mark or mixes kinds of characters.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{7,}[A-Za-z0-9+/_-]={0,2}")
MARK = re.compile(r"[:=]\s?[\"']?\Z")
MIXED = re.compile(r"[0-9][+/_.-]*[A-Za-z]|[A-Za-z][+/_.-]*[0-9]|[a-z][A-Z]")
STEP = re.compile(r"[^/]{8,}")
DIGIT = re.compile(r"[0-9]")
# Words, numbers and words with a short number, joined by signs as in paths and titles.
PART = r"(?:(?:[A-Z]?[a-z]{1,20}|[A-Z]{1,12})[0-9]{0,2}|[0-9]+)"
ORDINARY = re.compile(rf"[./+_-]*{PART}(?:[./+_-]+{PART})*[./+_-]*")

FINDING, PLAIN, PROSE = range(3)  # kinds of examples
BEFORE, INSIDE, WIDTH = 24, 40, 80  # characters before a token, of it, and in all


def known_findings(text: str) -> list[tuple[int, int, int, int]]:
    """Pattern findings as (start, kind number, end, start of the value), sorted."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def other_tokens(text: str, known: list[tuple[int, int, int, int]]) -> list[tuple[int, int]]:
    """Tokens worth a look that overlap no pattern finding; the steps of a web address count one by one."""
    spans = []
    for m in TOKEN.finditer(text):
        start, end = m.span()
        if text.startswith("//", start):
            spans += [s.span() for s in STEP.finditer(text, start, end) if MIXED.search(s[0])]
        elif MIXED.search(m[0]) or MARK.search(text[max(0, start - 3) : start]):
            spans.append((start, end))
    if not known:
        return spans
    starts, reach = [k[0] for k in known], list(accumulate((k[2] for k in known), max))
    return [(a, b) for a, b in spans if not (n := bisect_left(starts, b)) or reach[n - 1] <= a]


def window(before: str, token: str, after: str) -> str:
    """``WIDTH`` characters: the last ones before a token, its first ones, and what follows it."""
    return before[-BEFORE:].rjust(BEFORE) + token[:INSIDE].ljust(INSIDE) + after[: WIDTH - BEFORE - INSIDE].ljust(WIDTH - BEFORE - INSIDE)


def surroundings(text: str, start: int, end: int) -> str:
    """The window of the token from ``start`` to ``end``."""
    return window(text[max(0, start - BEFORE) : start], text[start : min(end, start + INSIDE)], text[end : end + WIDTH])


def variants(text: str, finding: tuple[int, int, int, int]) -> list[str]:
    """Windows of a pattern finding: as it stands, and without its name and quotes.

    The latter come in both cases of letters, and cut to 8 to 19 characters, as
    a part of a secret looks like a short one.
    """
    start, _, end, value = finding
    before, token, after = text[max(0, start - BEFORE) : start], text[value:end], text[end : end + WIDTH].lstrip("\"'")
    short = token[: 8 + zlib.crc32(token.encode()) % 12]
    return [surroundings(text, value, end), *(window(before, t, after) for t in (token, token.swapcase(), short, short.swapcase()))]


def encode(windows: list[str]) -> np.ndarray:
    """Windows as arrays of character features: class, and position within the class."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, WIDTH)
    out = np.zeros((*codes.shape, 9), np.float32)
    for i, (low, high) in enumerate(((48, 57), (97, 102), (103, 122), (65, 70), (71, 90))):
        out[..., i] = (codes >= low) & (codes <= high)
    out[..., 5] = codes == 32
    out[..., 6] = np.isin(codes, [34, 39, 58, 61])
    out[..., 7] = np.isin(codes, [43, 45, 47, 95])
    out[..., 8] = codes > 127
    return out


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibration(raw: np.ndarray, label: np.ndarray, count: np.ndarray | float = 1.0) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, which are drawn in a little from 0 and 1."""
    count = np.broadcast_to(count, len(label))
    ones = (label * count).sum()
    aim = np.where(label, (ones + 1) / (ones + 2), 1 / (count.sum() - ones + 2))
    x = np.stack([raw, np.ones(len(raw))], 1)

    def loss(w: np.ndarray) -> float:
        return float((count * (np.logaddexp(0, x @ w) - aim * (x @ w))).sum())

    w = np.zeros(2)
    for _ in range(50):
        p = logistic(x @ w)
        step = np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (count * (p - aim)))
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
    return float(w[0]), float(w[1])


def set_aside(windows: list[str]) -> np.ndarray:
    """Whether each window is held out, by its token, so that all windows of one token are on the same side."""
    return np.array([zlib.crc32(w[BEFORE : BEFORE + 8].lower().encode("utf-8", "surrogatepass")) % 4 == 0 for w in windows], bool)


@dataclass
class CharacterNetwork:
    """One convolution over characters, the maximum and mean of each filter, and a logistic output."""

    filters: np.ndarray  # (span * features, filters)
    bias: np.ndarray
    out: np.ndarray
    threshold: float = 1.0
    span: int = 7
    scale: tuple[float, float] = (1.0, 0.0)  # from raw outputs to calibrated log odds

    @classmethod
    def fresh(cls, n_filters: int = 24, span: int = 7) -> CharacterNetwork:
        random = np.random.default_rng(5)
        return cls(random.normal(0, 0.2, (span * 9, n_filters)), np.zeros(n_filters), np.zeros(2 * n_filters + 1), span=span)

    def _forward(self, x: np.ndarray):
        patches = np.lib.stride_tricks.sliding_window_view(x, self.span, axis=1)
        patches = patches.reshape(len(x), WIDTH - self.span + 1, -1)
        raw = patches @ self.filters + self.bias
        active = np.maximum(raw, 0)
        pooled = np.concatenate([active.max(1), active.mean(1), np.ones((len(x), 1))], 1)
        return patches, active, pooled, logistic(pooled @ self.out)

    def raw(self, windows: list[str]) -> np.ndarray:
        parts = [self._forward(encode(windows[i : i + 512]))[2] @ self.out for i in range(0, len(windows), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def score(self, windows: list[str]) -> np.ndarray:
        """Calibrated probability of each window to hold a secret, among windows mixed as in training."""
        return logistic(self.raw(windows) * self.scale[0] + self.scale[1])

    def descend(self, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float = 0.01) -> None:
        """One step of gradient descent for each batch of encoded windows, labels and weights."""
        values = [self.filters, self.bias, self.out]
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        for step, (x, label, weight) in enumerate(batches, 1):
            patches, active, pooled, p = self._forward(x)
            error = (p - label) * weight / len(x)
            n = len(self.bias)
            top = (active == active.max(1, keepdims=True)) / np.maximum((active == active.max(1, keepdims=True)).sum(1, keepdims=True), 1)
            back = error[:, None, None] * (top * self.out[:n] + self.out[n : 2 * n] / active.shape[1]) * (active > 0)
            slopes = [np.einsum("bpk,bpf->kf", patches, back, optimize=True), back.sum((0, 1)), pooled.T @ error + 1e-4 * self.out]
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def settle(self, raw: np.ndarray, label: np.ndarray, count: np.ndarray | float, recall: float) -> None:
        """Calibrate on held-out outputs and set the threshold that keeps ``recall`` of their findings."""
        self.scale = calibration(raw, label, count)
        found = logistic(raw * self.scale[0] + self.scale[1])[label == 1]
        order = np.argsort(found)
        reached = np.cumsum(np.broadcast_to(count, len(label))[label == 1][order])
        # What is more likely a secret than not counts, and whatever else the recall requires.
        self.threshold = min(0.5, float(found[order][np.searchsorted(reached, (1 - recall) * reached[-1], "right")]))

    def fit(self, windows: list[str], label: np.ndarray, recall: float, epochs: int = 30) -> None:
        """Train on about three quarters of the tokens; calibrate and set the threshold on the rest.

        All windows of one token are on the same side.  If either side lacks a
        kind of window, as with few tokens, all windows serve for both.
        """
        x = encode(windows)
        random = np.random.default_rng(7)
        aside = set_aside(windows)
        held, own = np.flatnonzero(aside), np.flatnonzero(~aside)
        if min(len(set(label[held])), len(set(label[own]))) < 2:
            held, own = np.arange(len(label)), np.arange(len(label))
        balance = np.where(label, 0.5 / max(label.mean(), 1e-3), 0.5 / max(1 - label.mean(), 1e-3))

        def batches():
            for _ in range(epochs):
                random.shuffle(own)
                for at in np.array_split(own, max(1, len(own) // 64)):
                    yield x[at], label[at], balance[at]

        self.descend(batches())
        self.settle(self.raw([windows[i] for i in held]), label[held], 1.0, recall)


def learn_from_all(network: CharacterNetwork, examples: DataFrame, counts: dict[int, int], most: int, recall: float, passes: int = 3) -> None:
    """Train a network further on every example, and calibrate it on every held-out one.

    In a pass, each task goes once through its own examples, and the networks of all
    tasks are averaged.  A kind weighs as much as ``most`` examples at most, however
    many there are.
    """
    mass = {k: min(n, most) for k, n in counts.items()}
    other = sum(m for k, m in mass.items() if k != FINDING)
    total = sum(counts.values())
    weight = np.zeros(3)
    for k, n in counts.items():
        weight[k] = total / n * (0.5 if k == FINDING else 0.5 * mass[k] / other)
    tasks = total // 50_000 + 1
    dealt = frozen(examples.repartition(tasks, "window").sortWithinPartitions(F.xxhash64("window"), "window", "kind"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = CharacterNetwork(network.filters.copy(), network.bias.copy(), network.out.copy(), span=network.span)
        seen = 0

        def steps():
            nonlocal seen
            for batch in batches:
                windows, kinds = batch.column("window").to_pylist(), batch.column("kind").to_numpy()
                kept = np.flatnonzero(~set_aside(windows))
                seen += len(kept)
                for at in np.array_split(kept, max(1, len(kept) // 64)) if len(kept) else ():
                    yield encode([windows[i] for i in at]), (kinds[at] == FINDING).astype(int), weight[kinds[at]]

        own.descend(steps(), 0.002)
        if seen:
            # Whole numbers add up to the same sum in any order.
            values = np.rint(np.concatenate([own.filters.ravel(), own.bias, own.out]) * 2**30).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch.column("window").to_pylist()
            level = np.floor(np.clip(network.raw(windows), -30, 30) * 100).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.array(set_aside(windows)), pa.array(level)], ["kind", "aside", "level"])

    for _ in range(passes):
        sums = dealt.mapInArrow(learn, "place long, value long").groupBy("place").agg(F.sum("value").alias("value"), F.count("value").alias("n"))
        rows = sorted(sums.collect())
        if rows:
            values = np.array([r["value"] / r["n"] / 2**30 for r in rows])
            cuts = np.cumsum([network.filters.size, network.bias.size])
            filters, network.bias, network.out = np.split(values, cuts)
            network.filters = filters.reshape(network.filters.shape)
    levels = dealt.mapInArrow(outputs, "kind int, aside boolean, level int").groupBy("kind", "aside", "level").count().orderBy("kind", "aside", "level").collect()
    held = [r for r in levels if r["aside"]]
    if len({r["kind"] == FINDING for r in held}) < 2:
        held = levels
    label = np.array([int(r["kind"] == FINDING) for r in held])
    count = np.array([r["count"] * mass[r["kind"]] / counts[r["kind"]] for r in held])
    network.settle(np.array([r["level"] / 100 for r in held]), label, count, recall)


def train(docs: DataFrame, sample: int = 2000, recall: float = 0.95) -> CharacterNetwork | None:
    """Train a network on all findings, ordinary tokens and pieces of prose.

    It starts from at most ``sample`` of each, picked by hash.  If there are more,
    every example then trains it further, and all held-out ones set its threshold.

    ``recall`` is the share of held-out findings that the threshold keeps at least.
    Returns None if the texts have no finding, or neither ordinary tokens nor prose.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, windows = [], []
            for text in batch.column("text"):
                text = text.as_py()
                known = known_findings(text)
                for finding in known:
                    for shown in variants(text, finding):
                        kinds.append(FINDING), windows.append(shown)
                for start, end in other_tokens(text, known):
                    if ORDINARY.fullmatch(text, start, end):
                        kinds.append(PLAIN), windows.append(surroundings(text, start, end))
                if not known and len(text) > 60:
                    # Plain prose is the background that long tokens stand in.
                    middle = text[len(text) // 2 :][:30]
                    if not DIGIT.search(middle):
                        kinds.append(PROSE), windows.append(surroundings(text, len(text) // 2, len(text) // 2 + 30))
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(windows, pa.string())], ["kind", "window"])

    rows = docs.select("text").where("text is not null").mapInArrow(examples, "kind int, window string")
    known = frozen(rows.distinct())
    counts = {r["kind"]: r["count"] for r in known.groupBy("kind").count().collect()}
    first = [known.where(F.col("kind") == k).orderBy(F.xxhash64("window"), "window").limit(sample) for k in sorted(counts)]
    found = [r for part in first for r in part.collect()]
    labels = np.array([int(r["kind"] == FINDING) for r in found])
    if len(set(labels)) < 2:
        return None
    network = CharacterNetwork.fresh()
    network.fit([r["window"] for r in found], labels, recall)
    if len(found) < sum(counts.values()):
        learn_from_all(network, known, counts, sample, recall)
    return network


def find_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """``docs`` with ``findings``: kind, start and end of every secret, by start and kind.

    Positions count code points, ends exclusive.  Kinds are ``assign``,
    ``access``, ``hex`` and, where the network finds a secret that no pattern
    does, ``learned``.  A null text counts as an empty one.  Time grows with the
    length of a text, however long.  ``text`` is left out, and an existing column
    ``findings`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "findings")]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, open_tokens, windows = [], [], []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                known = known_findings(text)
                rows.append([(start, number, end) for start, number, end, _ in known])
                for start, end in other_tokens(text, known) if network else ():
                    open_tokens.append((i, start, end))
                    windows.append(surroundings(text, start, end))
            for (i, start, end), score in zip(open_tokens, network.score(windows) if windows else ()):
                if score >= network.threshold:
                    rows[i].append((start, 3, end))
            findings = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(row)] for row in rows]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(findings, kind)], [*others, "findings"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    return docs.select("text", *others).mapInArrow(scan, ", ".join([*fields, "findings array<struct<kind:string,start:bigint,end:bigint>>"]))
