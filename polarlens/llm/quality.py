"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The field scores a line by features of the line and
of its neighbours, and rewards equal labels of adjacent lines.  The probability
that each line is good, from a forward and a backward pass, is averaged over
the document with line lengths as weights and calibrated to the share of good
documents.

Only documents are labelled.  Which of their lines are good is hidden: a good
document is mostly good text, and a bad one may hold good lines beside bad ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarlens.llm.text_arrays import NOT_BLANK, SpanHash, by_position, chunks, each_on_own_line, mix, parts, runs, slices, text_bytes

KINDS = {"upper": range(65, 91), "digit": range(48, 58), "mark": b"#$%&*|<>{}[]\\^~=_@+", "stop": b"!?", "comma": b".,;:'\"()-"}
WORDS = SpanHash(23)
N_FEATURES = 12
MOST_GOOD = (0.5, 0.95)  # a bad document has at most the first share of good text, a good one at least the second
LINE_END = re.compile("\n")


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the length of every line in bytes, and the bounds of the lines of each text."""
    data, offsets = text_bytes(each_on_own_line(texts))
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    length = (ends - starts).astype(np.float64)
    size = np.maximum(length, 1)
    columns = [np.ones(len(ends))]
    for members in KINDS.values():
        table = np.zeros(256, np.int32)
        table[list(members)] = 1
        count = np.concatenate([[0], np.cumsum(table[data])])
        columns.append((count[ends] - count[starts]) / size)
    low, high = runs(NOT_BLANK[data], offsets)
    words = WORDS.spans(WORDS.prefix(data), low, high)
    line = np.searchsorted(ends, low)
    n = np.bincount(line, minlength=len(ends))
    many = np.maximum(n, 1)
    again = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    first = np.unique(mix(words + line.astype(np.uint64)), return_index=True)[1]
    columns += [
        np.bincount(line[1:][again], minlength=len(ends)) / many,
        1 - np.bincount(line[first], minlength=len(ends)) / many,
        np.log1p(length) / 5,
        np.bincount(line, high - low, len(ends)) / many / 10,
        (length == 0).astype(float),
        (n < 3).astype(float),
    ]
    return np.stack(columns, 1), length, np.searchsorted(ends, offsets)


def with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Features of the line before, the line itself and the line after; outside the text they are 0."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    first, last = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0] - 1
    before[first], after[last] = 0, 0
    return np.concatenate([features, before, after], 1)


@dataclass
class LineField:
    """Weights of the field; ``stay`` rewards equal labels of adjacent lines (bad, good)."""

    weights: np.ndarray
    stay: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def _pass_on(self, odds: np.ndarray) -> np.ndarray:
        """Log odds that a line passes to the next one."""
        return np.logaddexp(odds + self.stay[1], 0) - np.logaddexp(odds, self.stay[0])

    def _messages(self, own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """What each line hears from all lines before it in its text, as log odds.

        A line's message is a ratio of two linear functions of the one before, so
        a chunk of a long text acts as a product of small matrices.  These tell
        what each chunk hears first; then all chunks are walked at once.
        """
        message = np.zeros(len(own))
        start, end, place, several = chunks(bounds)
        long = np.flatnonzero(several)
        if len(long):
            good, bad = np.exp(self.stay[1]), np.exp(self.stay[0])
            through = np.tile(np.eye(2), (len(long), 1, 1))
            for rows, at in by_position(end[long] - start[long], start[long]):
                weight = np.exp(np.clip(own[at], -300, 300))
                step = np.stack([good * weight, np.ones(len(at)), weight, np.full(len(at), bad)], 1).reshape(-1, 2, 2)
                step = step @ through[rows]
                through[rows] = step / step.max((1, 2), keepdims=True)
            state = np.ones(2)
            for chunk, passed in zip(long, through):
                if place[chunk] == 0:
                    state = np.ones(2)
                message[start[chunk]] = np.log(state[0]) - np.log(state[1])
                state = passed @ state
                state /= state.max()
        for _, at in list(by_position(end - start, start))[1:]:
            message[at] = self._pass_on(own[at - 1] + message[at - 1])
        return message

    def marginals(self, own: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds that each line is good, and the messages from the lines before and the lines after."""
        before = self._messages(own, bounds)
        after = self._messages(own[::-1], len(own) - bounds[::-1])[::-1]
        return own + before + after, before, after

    def score(self, own: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quality of each document, and the probability that each line is good, from what each line says for itself."""
        odds = np.clip(self.marginals(own, bounds)[0], -30, 30)
        good = 1 / (1 + np.exp(-odds))
        document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        weight = length + 1
        share = np.bincount(document, weight * good, len(bounds) - 1) / np.bincount(document, weight, len(bounds) - 1)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return 1 / (1 + np.exp(-self.slope * np.log(share / (1 - share)) - self.offset)), good

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Quality of each text, the probability that each line is good, and the bounds of the lines of each text.

        Of the features, only what they say for a line and its neighbours is kept,
        so a very long text is read in parts.
        """
        said, lengths, bounds = [], [], np.zeros(1, np.int64)
        for part in parts(texts, LINE_END):
            values, length, bounds = line_features(part)
            said.append(values @ self.weights.reshape(3, -1).T)
            lengths.append(length)
        said, length = np.concatenate(said), np.concatenate(lengths)
        if len(lengths) > 1:
            bounds = np.array([0, len(length)])
        own, first = said[:, 0].copy(), np.zeros(len(said) + 1, bool)
        first[bounds] = True
        inner = np.flatnonzero(~first[:-1])
        own[inner] += said[inner - 1, 1]
        own[inner - 1] += said[inner, 2]
        return *self.score(own, length, bounds), bounds

    def _expect(self, own: np.ndarray, bounds: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and that the ``inner`` ones and the lines before them are both bad or both good."""
        odds, before, after = self.marginals(own, bounds)
        left, right = (own + before)[inner - 1], (own + after)[inner]
        table = np.stack([np.full(len(inner), self.stay[0]), right, left, left + right + self.stay[1]])
        table = np.exp(table - table.max(0))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30))), table[[0, 3]] / table.sum(0)

    def _agreeing(self, own: np.ndarray, length: np.ndarray, bounds: np.ndarray, label: np.ndarray) -> np.ndarray:
        """``own``, moved by one amount for each document so far that its share of good text agrees with its label.

        This is the nearest distribution over line labels that keeps the bound
        (posterior regularisation: Ganchev et al., 2010).
        """
        document = np.repeat(np.arange(len(label)), np.diff(bounds))
        weight = (length + 1) / np.bincount(document, length + 1)[document]
        near, far = np.zeros(len(label)), np.where(label == 1, 20.0, -20.0)
        move = near
        for _ in range(14):
            odds = self.marginals(own + move[document], bounds)[0]
            share = np.bincount(document, weight / (1 + np.exp(-np.clip(odds, -30, 30))))
            agrees = np.where(label == 1, share >= MOST_GOOD[1], share <= MOST_GOOD[0])
            near, far = np.where(agrees, near, move), np.where(agrees, move, far)
            move = (near + far) / 2
        return own + far[document]

    def fit(self, features: np.ndarray, length: np.ndarray, bounds: np.ndarray, label: np.ndarray, steps: int = 250) -> None:
        """Maximise the likelihood of the document labels, then calibrate.

        In the first half of the steps, lines take their document's label, which says
        nothing of adjacent lines, so each counts for itself.  From then on, lines take
        what the field expects within the bounds of that label.
        """
        counts = np.diff(bounds)
        y = np.repeat(label, counts).astype(float)
        first = np.zeros(len(y), bool)
        first[bounds[:-1]] = True
        weight = 1 / np.sqrt(np.repeat(counts, counts))  # long documents count more, but not in proportion
        value = np.concatenate([self.weights, self.stay])
        mean, square = np.zeros_like(value), np.zeros_like(value)
        inner = np.flatnonzero(~first)
        seen = np.stack([(1 - y[inner]) * (1 - y[inner - 1]), y[inner] * y[inner - 1]])
        for step in range(1, steps + 1):
            self.weights, self.stay = value[:-2], value[-2:]
            own = features @ self.weights
            if step > steps // 2 and step % 10 == 0:
                y, seen = self._expect(self._agreeing(own, length, bounds, label), bounds, inner)
            good, both = self._expect(own, bounds, inner)
            slope = np.concatenate([features.T @ (weight * (y - good)), ((seen - both) * weight[inner]).sum(1)]) / weight.sum()
            slope -= 1e-4 * value
            if step <= steps // 2:
                slope[-2:] = 0
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            value = value + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.stay = value[:-2], value[-2:]
        self.slope, self.offset = 1.0, 0.0
        score = self.score(features @ self.weights, length, bounds)[0]
        x = np.stack([np.log(score / (1 - score)), np.ones(len(score))], 1)
        w = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (label - p) - 0.05 * (w - [1, 0]))
        self.slope, self.offset = max(float(w[0]), 1e-3), float(w[1])


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> LineField:
    """Fit the field on ``sample`` labelled documents at most, picked by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); null values are ignored,
    and the smallest label of a document counts.  Only features of the picked
    documents reach the driver.  Without labels of both kinds, every document
    scores the share of good labels (0.5 without any).
    """
    picked = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, length, bounds = line_features(batch.column("text"))
            flat = np.concatenate([values, length[:, None]], 1).astype(np.float32)
            lines = [flat[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(lines, pa.binary())], ["doc_id", "label", "lines"])

    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text")
    found = sorted(map(tuple, rows.mapInArrow(features, "doc_id long, label int, lines binary").collect()))
    label = np.array([r[1] for r in found])
    field = LineField(np.zeros(3 * N_FEATURES), np.zeros(2))
    if len(set(label)) < 2:
        share = np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99)
        field.slope, field.offset = 0.0, float(np.log(share / (1 - share)))
        return field
    parts = [np.frombuffer(r[2], np.float32).reshape(-1, N_FEATURES + 1).astype(float) for r in found]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    table = np.concatenate(parts)
    field.fit(with_neighbours(table[:, :-1], bounds), table[:, -1], bounds, label)
    return field


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``good_lines``, the probability of each line to be good.

    A null text counts as an empty one, which has one empty line.  A very long
    text is read in parts, and its lines are passed in chunks side by side.
    Existing columns of these names are replaced.
    """
    others = [c for c in docs.columns if c not in ("score", "good_lines")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            quality, good, bounds = field.read(batch.column("text"))
            lines = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(good.astype(np.float32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(quality), lines], [*others, "score", "good_lines"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    return docs.select(*others).mapInArrow(score, ", ".join([*fields, "score double", "good_lines array<float>"]))
