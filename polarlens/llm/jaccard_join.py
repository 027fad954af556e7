"""Exact grouping of near-duplicate documents by the Jaccard similarity of their word n-grams.

Candidates come from PartEnum signatures.  Two sets of at most ``high`` elements
that are similar enough differ in at most ``k`` elements.  If the hash domain is
cut into more than ``k`` parts, the sets agree on some of the parts, and a
signature for each part (or each pair of parts, for small sets) meets its twin.
Sets are handled by bands of size, so ``k`` fits the sets that it is used for.

Sets that share signatures of a band form blocks.  Common phrases chain sets into
blocks that grow faster than their number, so large blocks are first split by a
short digest of each set, which rules out unlike sets and no similar ones.  Each
block is then compared exactly, and only links that connect a group leave a task,
never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarlens.llm.text_arrays import NOT_BLANK, UPPER_AS_LOWER, SpanHash, mix, runs, slices, text_bytes
from polarlens.operators.graph import connected_components
from polarlens.sources.store import frozen, release_shuffles

# One side of a comparison holds about so many n-grams and documents, so that a task needs tens of MB.
PART_SHINGLES = 400_000
PART_DOCUMENTS = 1_500
# Of the digests of sets, a few MB.
PART_DIGESTS = 8_000
DIGESTED_SHINGLES = 16_000_000
WORDS = SpanHash(11, UPPER_AS_LOWER)
DOCUMENT, SAME, CANDIDATE = 0, 1, 2


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the word ``width``-grams of each text; a shorter text is one gram."""
    data, offsets = text_bytes(texts)
    starts, ends = runs(NOT_BLANK[data], offsets)
    words = WORDS.spans(WORDS.prefix(data), starts, ends)
    first = np.searchsorted(starts, offsets)
    grams = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        grams = mix(grams + words[i : i + len(grams)])
    for low, high in zip(first[:-1], first[1:]):
        if high - low >= width:
            yield np.unique(grams[low : high - width + 1])
        elif high > low:
            gram = np.array([high - low], np.uint64)
            for i in range(low, high):
                gram = mix(gram + words[i : i + 1])
            yield gram
        else:
            yield np.zeros(0, np.uint64)


class Bands:
    """Bands of set size and the signature plan of each, for a threshold of ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.highs = [0]
        self._edges: dict[int, np.ndarray] = {}
        self._agreeing: dict[int, int] = {}

    def _add(self) -> None:
        self.highs.append((self.highs[-1] + 1) * 100 // self.percent)

    def of(self, size: int) -> int:
        while self.highs[-1] < size:
            self._add()
        return int(np.searchsorted(self.highs, size))

    def differences(self, band: int) -> int:
        """Most elements in which two linked sets can differ if the larger is in the band."""
        while len(self.highs) <= band:
            self._add()
        return 2 * self.highs[band] * (100 - self.percent) // (100 + self.percent)

    def agreeing(self, band: int) -> int:
        """Parts on which two linked sets agree at least; the hash domain is cut into so many more than can differ.

        Among many parts some hold no element of a set.  The number is high
        enough that hardly any set has so many empty parts.
        """
        k = self.differences(band)
        if k <= 4:
            return 1 if k == 0 else 2
        if band not in self._agreeing:
            smallest, agree, empty = self.highs[band - 2] + 1, 4, k
            while agree < empty + 5 * sqrt(empty) + 1 and agree < k:
                agree += 1
                empty = (k + agree) * exp(-smallest / (k + agree))
            self._agreeing[band] = agree
        return self._agreeing[band]

    def digest_words(self, band: int) -> int:
        """64-bit words of a digest for sets of the band; a power of two, so that longer digests fold to it."""
        self.differences(band)
        return 1 << max((self.highs[band] - 1).bit_length() - 6, 0)

    def edges(self, parts: int) -> np.ndarray:
        """Bounds that cut the 64-bit hashes into equal parts."""
        if parts not in self._edges:
            self._edges[parts] = np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)
        return self._edges[parts]


def signatures(grams: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a set, and the band of each: its own, or the next, where it may be the smaller partner."""
    out, of = [], []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    own = bands.of(len(grams))
    for band in (own, own + 1):
        k = bands.differences(band)
        agree = bands.agreeing(band)
        parts = k + agree
        cuts = np.concatenate([[0], np.searchsorted(grams, bands.edges(parts)), [len(grams)]])
        values = mix(sums[cuts[1:]] - sums[cuts[:-1]]) + np.arange(1, parts + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        if 0 < k <= 4:
            # Two parts at least agree; pairs of parts are more selective.
            pairs = np.array(list(combinations(range(parts), 2)))
            values = mix(values[pairs[:, 0]]) + values[pairs[:, 1]]
        elif k:
            # Small parts often hold nothing but common phrases.  Of the parts on which two sets agree, the largest
            # has at least ``agree - 1`` others below it in both, so each set can leave out so many of its smallest.
            values = values[np.lexsort((values, np.diff(cuts)))[agree - 1 :]]
        out.append(mix(values + np.uint64(band << 32)))
        of.append(np.full(len(values), band))
    return np.concatenate(out), np.concatenate(of)


def digest(grams: np.ndarray, words: int) -> np.ndarray:
    """Bits that each tell whether an odd number of elements falls on it; sets that differ in k elements differ in k bits at most."""
    places = (grams & np.uint64(64 * words - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=64 * words) & 1, bitorder="little").view(np.uint64)


LINKS = "kind int, key long, id long, other long, n long, digest binary"


def signature_rows(width: int, percent: int):
    """Rows for one shuffle: each document with its set size, and keys under which sets meet.

    Within a batch, equal keys keep one row and turn into direct links, so a key
    that very many documents share sends one row for each batch.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in slices(batches, "text"):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            ids = np.where(known, ids, 0).astype(np.int64)
            sizes = np.zeros(len(ids), np.int64)
            sets: dict[tuple[int, int], int] = {}
            digests: list[bytes | None] = [None] * len(ids)
            same, keys, levels, owners = [], [], [], []
            for i, grams in enumerate(shingle_sets(batch.column("text"), width)):
                sizes[i] = len(grams)
                if not len(grams) or not known[i]:
                    continue
                whole = int(mix(grams).sum()), int(np.bitwise_xor.reduce(grams))
                first = sets.setdefault(whole, i)
                if first != i:
                    same.append((ids[i], ids[first]))
                    continue
                key, level = signatures(grams, bands)
                # The set may also be the smaller partner in the next band.
                digests[i] = digest(grams, bands.digest_words(bands.of(len(grams)) + 1)).tobytes()
                keys.append(key)
                levels.append(level)
                owners.append(np.full(len(key), ids[i]))
            total = [(DOCUMENT, None, ids, None, sizes)]
            if same:
                left, right = np.array(same).T
                total.append((SAME, None, left, right, None))
            if keys:
                whole, check = np.array(list(sets), np.uint64).T
                total.append((SAME, np.ascontiguousarray(whole), ids[list(sets.values())], None, np.ascontiguousarray(check).view(np.int64)))
                key, level, owner = np.concatenate(keys), np.concatenate(levels), np.concatenate(owners)
                key, first, back = np.unique(key, return_index=True, return_inverse=True)
                total.append((CANDIDATE, key, owner[first], None, level[first]))
                near = np.unique(np.stack([owner, owner[first][back], level], 1)[owner != owner[first][back]], axis=0)
                total.append((CANDIDATE, None, *np.ascontiguousarray(near.T)))
            for kind, key, left, right, n in total:
                # Rows that need no partner are dealt out by their own id.
                dealt = mix(left.astype(np.uint64)) if key is None else key
                columns = [np.full(len(left), kind, np.int32), dealt.view(np.int64), left, right, n]
                arrays = [pa.nulls(len(left), pa.int64()) if c is None else pa.array(c) for c in columns]
                if kind == DOCUMENT:
                    arrays[2] = pa.array(left, mask=~known)
                arrays.append(pa.array(digests, pa.binary()) if kind == DOCUMENT else pa.nulls(len(left), pa.binary()))
                yield pa.RecordBatch.from_arrays(arrays, ["kind", "key", "id", "other", "n", "digest"])

    return rows


def connected_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that links lead to (links: Jaccard of at least ``percent`` / 100)."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column, minlength=len(grams)) > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = 4096
    for start in range(0, int(shared.sum()), step):
        low, high = np.searchsorted(column, [start, start + step])
        part = np.zeros((len(sets), step), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    group = np.full(len(sets), -1)
    for i in range(len(sets)):
        if group[i] < 0:
            frontier = np.array([i])
            group[i] = i
            while len(frontier):
                frontier = np.flatnonzero(linked[frontier].any(0) & (group < 0))
                group[frontier] = i
    return group


def compare_block(width: int, percent: int):
    """Links that connect the groups among the texts of one block."""

    def links(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [s for chunk in table.column("text").chunks for s in shingle_sets(chunk, width)]
        group = connected_groups(sets, percent)
        away = ids != ids[group]
        return pa.table({"id": ids[away], "other": ids[group][away]})

    return links


def digest_groups(digests: np.ndarray, most: int) -> np.ndarray:
    """For each digest, the first that leads to it in steps of at most ``most`` different bits."""
    group = np.full(len(digests), -1)
    left, columns = np.arange(len(digests)), np.ascontiguousarray(digests.T)
    for i in range(len(digests)):
        if group[i] >= 0:
            continue
        group[i] = i
        reached = [i]
        while reached:
            own = digests[reached.pop()]
            differ = np.zeros(len(left), np.int32)
            for column, word in zip(columns, own):
                differ += np.bitwise_count(column ^ word)
            near = left[differ <= most]
            near = near[group[near] < 0]
            group[near] = i
            reached.extend(near.tolist())
        still = group[left] < 0
        if 2 * still.sum() < len(left):
            left, columns = left[still], np.ascontiguousarray(columns[:, still])
    return group


def compare_digests(percent: int):
    """Links that connect the documents of one block whose digests allow them to be similar."""

    def links(table: pa.Table) -> pa.Table:
        bands = Bands(percent)
        band = table.column("band")[0].as_py()
        words = bands.digest_words(band)
        ids, digests = [], []
        for doc_id, data in zip(table.column("id").to_pylist(), table.column("digest").to_pylist()):
            bits = np.frombuffer(data, np.uint64)
            while len(bits) > words:
                bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
            # A shorter digest is that of another text of the document, too short for this band.
            if len(bits) == words:
                ids.append(doc_id)
                digests.append(bits)
        if not ids:
            return pa.table({"band": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        group = digest_groups(np.array(digests), bands.differences(band))
        found = np.array(ids, np.int64)
        away = found != found[group]
        return pa.table({"band": np.full(int(away.sum()), band, np.int64), "id": found[away], "other": found[group][away]})

    return links


def _parts(members: DataFrame, shingles: int | None = None, documents: int | None = None) -> DataFrame:
    """``(band, block, parts, copies)``: how many parts each block is dealt into, and how often its documents are sent in all."""
    parts = F.ceil(F.greatest(F.sum("n") / (shingles or PART_SHINGLES), F.count(F.lit(1)) / (documents or PART_DOCUMENTS))).cast("int")
    return members.groupBy("band", "block").agg(parts.alias("parts"), (F.count(F.lit(1)) * parts).alias("copies"))


def _smaller_blocks(near: DataFrame, members: DataFrame, parts: DataFrame) -> DataFrame:
    """``members`` with large blocks replaced by the documents around each meeting point, where that sends fewer copies.

    Common phrases chain documents into ever larger blocks that have little in
    common.  Documents with one key lead to the same document in at most two steps,
    so those that do are all that must be compared.
    """
    large = frozen(members.join(parts.where("parts > 1"), ["band", "block"]).select("band", "block", "id", "n", "copies"))
    if large.isEmpty():
        return members
    steps = near.join(large.select("band", "id"), ["band", "id"], "left_semi").distinct()
    second = steps.select("band", F.col("id").alias("other"), F.col("other").alias("point"))
    around = (
        steps.select("band", "id", F.col("other").alias("point"))
        .unionByName(steps.join(second, ["band", "other"]).select("band", "id", "point"))
        .unionByName(large.select("band", "id", F.col("id").alias("point")))
        .distinct()
    )
    alone = around.groupBy("band", "point").count().where("count > 1").select("band", "point")
    points = frozen(around.join(alone, ["band", "point"], "left_semi").join(large, ["band", "id"]))
    inside = points.select("band", F.col("point").alias("block"), "id", "n")
    whole = points.select("band", F.col("point"), F.col("block").alias("whole"), F.col("copies").alias("before")).distinct()
    cost = _parts(inside).withColumnRenamed("block", "point").join(whole, ["band", "point"])
    split = frozen(cost.groupBy("band", "whole").agg(F.sum("copies").alias("after"), F.first("before").alias("before"))
                   .where("after < before").select("band", F.col("whole").alias("block")))
    taken = points.join(split, ["band", "block"], "left_semi").select("band", F.col("point").alias("block"), "id", "n")
    return members.join(split, ["band", "block"], "left_anti").select("band", "block", "id", "n").unionByName(taken)


def _dealt(members: DataFrame, parts: DataFrame) -> DataFrame:
    """``(id, band, block, low, high)``: a block too large for one task is dealt into parts, and each two parts meet in one task."""
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    return (
        members.join(parts, ["band", "block"])
        .withColumn("part", part)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("parts = 1 or part != with")
        .select("id", "band", "block", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    )


def _alike(members: DataFrame, digests: DataFrame, percent: int) -> DataFrame:
    """``members`` with large blocks replaced by groups of documents whose digests allow them to be similar.

    Digests are much shorter than texts, so comparing all of them costs little where sending all texts would not.
    """
    large = frozen(members.join(_parts(members).where("parts > 1"), ["band", "block"], "left_semi").select("band", "block", "id", "n"))
    if large.isEmpty():
        return members
    dealt = _dealt(large, _parts(large, DIGESTED_SHINGLES, PART_DIGESTS)).join(digests, "id")
    links = dealt.groupBy("band", "block", "low", "high").applyInArrow(compare_digests(percent), "band long, id long, other long")
    ends = links.select(F.struct("band", "id").alias("a"), F.struct("band", F.col("other").alias("id")).alias("b"))
    groups = connected_components(ends, "a", "b").select("node.*", F.col("component.id").alias("block"))
    taken = groups.join(large.select("band", "id", "n").distinct(), ["band", "id"]).select("band", "block", "id", "n")
    rest = members.join(large.select("band", "block").distinct(), ["band", "block"], "left_anti").select("band", "block", "id", "n")
    return frozen(rest.unionByName(taken).distinct())


def meetings(near: DataFrame, sizes: DataFrame, digests: DataFrame | None = None, percent: int = 80) -> DataFrame:
    """``(id, band, block, low, high)``: the tasks in which each document is compared with others.

    ``near`` leads each document with a key to one that has the same key, in one or
    two steps ``(id, other, band)``; ``sizes`` holds each set's size ``n``.  With the
    ``digest`` of each set, documents of large blocks meet only where they may be
    similar by ``percent`` / 100.
    """
    # Sets meet only in the band of the larger one, so each band has blocks of its own.
    ends = near.select(F.struct("band", "id").alias("a"), F.struct("band", F.col("other").alias("id")).alias("b"))
    blocks = connected_components(ends, "a", "b").select("node.*", F.col("component.id").alias("block"))
    members = frozen(blocks.join(sizes, "id").select("band", "block", "id", "n"))
    members = _smaller_blocks(near, members, _parts(members))
    if digests is not None:
        members = _alike(members, digests, percent)
    return _dealt(members, _parts(members))


def link_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    A document's set holds its distinct word ``width``-grams with A-Z lower-cased;
    a text of fewer words is one gram, and one without words links with nothing.
    Returns ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the
    smallest ``doc_id`` that links lead to, for every row of ``docs``.

    Every link between different texts counts: no pair is missed, and no group is
    cut short.  Rows that share a ``doc_id`` are in one group.  A row without
    ``doc_id`` links with nothing and has no group.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    met = F.min("id").over(Window.partitionBy("kind", "key", "n"))
    found = frozen(
        texts.mapInArrow(signature_rows(width, percent), LINKS)
        .withColumn("other", F.coalesce("other", F.when(F.col("kind") != DOCUMENT, met)))
        .where(f"kind = {DOCUMENT} or id != other")
        .groupBy("kind", "id", "other", F.when(F.col("kind") != SAME, F.col("n")).alias("n"), "digest").agg(F.count(F.lit(1)).alias("rows"))
    )
    release_shuffles(docs.sparkSession)
    same = found.where(f"kind = {SAME}").select("id", "other")
    # A set that occurs in several batches is compared once, under its smallest id.
    first = same.groupBy("id").agg(F.min("other").alias("first"))
    near = found.where(f"kind = {CANDIDATE}").select("id", "other", F.col("n").alias("band"))
    for side in ("id", "other"):
        name = first.select(F.col("id").alias(side), "first")
        near = near.join(name, side, "left").withColumn(side, F.coalesce("first", side)).drop("first")
    sizes = found.where(f"kind = {DOCUMENT}").groupBy("id").agg(F.max("n").alias("n"))
    digests = found.where(f"kind = {DOCUMENT} and digest is not null").select("id", "digest")
    pairs = meetings(near, sizes, digests, percent).withColumnRenamed("id", "doc_id")
    linked = frozen(texts.join(pairs, "doc_id").groupBy("band", "block", "low", "high").applyInArrow(compare_block(width, percent), "id long, other long"))
    release_shuffles(docs.sparkSession)
    groups = connected_components(same.unionByName(linked), "id", "other")
    every = found.where(f"kind = {DOCUMENT}").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    return every.join(groups, every["id"] == groups["node"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )

