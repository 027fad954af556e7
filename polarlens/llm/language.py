"""Language of documents and of spans within them.

Each word is scored for each language by its character trigrams.  The scripts
of a word's letters rule out languages that do not use them.  A Viterbi pass
over the words, with a penalty for each switch, labels spans of mixed text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarlens.llm.text_arrays import by_position, chunks, each_on_own_line, parts, runs, slices, text_bytes

TABLE = 1 << 16
# First UTF-8 bytes of the letters of each script.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": range(0xD0, 0xD4),
    "hebrew and arabic": range(0xD6, 0xDE),
    "south asian": [0xE0],
    "han, kana and hangul": range(0xE3, 0xEE),
}
SCRIPT = np.full(256, len(SCRIPTS), np.uint8)
for _number, _bytes in enumerate(SCRIPTS.values()):
    SCRIPT[list(_bytes)] = _number
NO_LETTER = re.compile(r"[^A-Za-z\u0080-\U0010FFFF]")
# Letters as they are, A-Z in lower case, everything else in ASCII as a blank.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram code at each byte; start, end and script of each word; bounds of the words of each text.

    The trigram at a byte covers it and the bytes beside it, blanks included.
    """
    data, offsets = text_bytes(each_on_own_line(texts))
    folded = FOLD[data]
    starts, ends = runs(folded != 32, offsets)
    wide = np.concatenate([[32], folded, [32]]).astype(np.uint32)
    code = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    return code, starts, ends, SCRIPT[data[starts]], np.searchsorted(starts, offsets)


@dataclass
class LanguageModel:
    names: list[str]
    scores: np.ndarray  # log probability of each trigram code (rows) in each language
    scripts: np.ndarray  # 0 where a language (columns) uses a script (rows), else a large penalty
    switch: float = 12.0

    def word_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of each word in each language, length of each word, and bounds of the words of each text."""
        scores, sizes, bounds = [], [], np.zeros(1, np.int64)
        for part in parts(texts, NO_LETTER):
            code, starts, ends, script, bounds = trigrams(part)
            edges = np.stack([starts, ends], 1).ravel()
            found = [np.add.reduceat(np.append(column[code], 0), edges)[::2] if len(edges) else edges for column in self.scores.T]
            scores.append(np.stack(found, 1) + self.scripts[script])
            sizes.append(ends - starts)
        size = np.concatenate(sizes)
        return np.concatenate(scores), size, bounds if len(sizes) == 1 else np.array([0, len(size)])

    def after(self, best: np.ndarray) -> np.ndarray:
        """Best score of paths, by the language of their last word, before they take the next one in each language."""
        return np.maximum(best, best.max(-1, keepdims=True) - self.switch)

    def label_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number and length of each word, and the bounds of the words of each text.

        Very long texts are cut into chunks.  A first walk finds the best path
        through each chunk for each pair of languages at its ends, so that all
        chunks can be labelled side by side as one text.
        """
        best, sizes, bounds = self.word_scores(texts)
        start, end, place, several = chunks(bounds)
        long, languages = np.flatnonzero(several), len(self.names)
        moved = np.zeros(best.shape, bool)
        if len(long):
            through = np.where(np.eye(languages, dtype=bool), 0.0, -np.inf) + np.zeros((len(long), 1, 1))
            for rows, at in by_position(end[long] - start[long], start[long]):
                through[rows] = best[at][:, None, :] + self.after(through[rows])
            for chunk, path in zip(long, through):
                state = np.zeros(languages) if place[chunk] == 0 else state
                if place[chunk]:
                    moved[start[chunk]] = state.max() - self.switch > state
                    best[start[chunk]] += self.after(state)
                state = (state[:, None] + path).max(0)
        steps = list(by_position(end - start, start))
        for _, at in steps[1:]:
            stay = best[at - 1]
            moved[at] = stay.max(1, keepdims=True) - self.switch > stay
            best[at] += self.after(stay)
        label = best.argmax(1)  # where a path ends, or switches
        if len(long):
            came = np.tile(np.arange(languages), (len(long), 1))  # language before a chunk, for each one at its end
            for rows, at in reversed(list(by_position(end[long] - start[long], start[long]))):
                switched = np.take_along_axis(moved[at], came[rows], 1)
                came[rows] = np.where(switched, label[at - 1][:, None], came[rows])
            for chunk, origin in zip(long[::-1], came[::-1]):
                if place[chunk]:
                    label[start[chunk] - 1] = origin[label[end[chunk] - 1]]
        for _, at in steps[:0:-1]:
            kept = ~moved[at, label[at]]
            label[at[kept] - 1] = label[at[kept]]
        return label, sizes, bounds


def train(docs: DataFrame) -> LanguageModel:
    """Count the trigrams of all ``docs`` with a text and a ``lang``.

    What reaches the driver is one table of counts for each language, whatever
    the number of documents.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            names = np.array(batch.column("lang").to_pylist())
            code, starts, ends, script, bounds = trigrams(batch.column("text"))
            word = np.repeat(np.arange(len(starts)), ends - starts)
            inside = np.arange(len(word)) - np.repeat(np.cumsum(ends - starts) - (ends - starts), ends - starts) + starts[word]
            name_of_word = np.repeat(names, np.diff(bounds))
            for name in np.unique(names):
                own = name_of_word == name
                table = total.setdefault(str(name), np.zeros(TABLE + len(SCRIPTS) + 1, np.int64))
                table[:TABLE] += np.bincount(code[inside[own[word]]], minlength=TABLE)
                table[TABLE:] += np.bincount(script[own], minlength=len(SCRIPTS) + 1)
        for name, table in total.items():
            code = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(code), pa.string()), pa.array(code), pa.array(table[code])], ["lang", "code", "n"])

    rows = docs.where("text is not null and lang is not null").select("text", "lang")
    found = rows.mapInArrow(counts, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(found.column("lang").to_pylist()))
    table = np.zeros((TABLE + len(SCRIPTS) + 1, len(names)))
    table[found.column("code").to_numpy(), np.searchsorted(names, found.column("lang").to_pylist()) if names else []] = found.column("n").to_numpy()
    grams, scripts = table[:TABLE] + 0.5, table[TABLE:]
    used = scripts > 0.01 * scripts.sum(0)
    # A script that no language uses rules none out.
    penalty = np.where(used | ~used.any(1, keepdims=True), 0.0, -50.0)
    return LanguageModel(names, np.log(grams / grams.sum(0)).astype(np.float32), penalty)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists the language, first word and number of words of each span.
    ``lang_pred`` is the language with most letters and ``score`` its share of
    them.  A text that is null or has no letter is ``und`` with score 0, as is
    every text if the model knows no language.  A very long text is read in parts.
    Existing columns of these names are replaced; ``text`` is left out.
    """
    new = ("lang_pred", "score", "spans")
    others = [c for c in docs.columns if c not in (*new, "text")]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            words, sizes, bounds = model.label_words(texts) if model.names else ([], [], np.zeros(len(texts) + 1, int))
            names, scores, spans = [], [], []
            for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
                own = words[low:high]
                letters = high > low and (texts[i].as_py().isascii() or any(map(str.isalpha, texts[i].as_py())))
                if not letters:
                    names.append("und"), scores.append(0.0), spans.append([])
                    continue
                share = np.bincount(own, sizes[low:high], len(model.names))
                top = int(share.argmax())
                names.append(model.names[top]), scores.append(float(share[top] / share.sum()))
                first = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1, [len(own)]])
                spans.append([{"lang": model.names[own[a]], "first_word": int(a), "n_words": int(b - a)} for a, b in zip(first[:-1], first[1:])])
            kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
            columns = [batch.column(c) for c in others] + [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, [*others, *new])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema]
    added = "lang_pred string, score double, spans array<struct<lang:string,first_word:bigint,n_words:bigint>>"
    return docs.select("text", *others).mapInArrow(label, ", ".join([*fields, added]))
