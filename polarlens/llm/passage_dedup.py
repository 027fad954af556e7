"""Removal of byte strings that occur earlier in the collection, through sorted runs of suffixes.

A text has as many suffixes as bytes, too many to exchange.  Only suffixes at
anchors take part: in each window of ``LENGTH`` bytes, the 24-byte string with
the smallest hash is the anchor, so equal windows have equal anchors at equal
places.  Neighbouring windows with the same anchor form a context.

1. Hashes of contexts are exchanged.  A context that occurs earlier is removed
   whole, and one whose anchor occurs nowhere else is done.
2. The suffixes at the anchors of the other contexts are sorted within each
   task, front-coded and exchanged as runs.  A loser tree merges the runs.  It
   knows how much each suffix shares with the last one it gave out, and compares
   only what lies beyond.
3. Common prefixes bound which windows can recur; those are compared in full.

An anchor with more open contexts than a task should hold, such as a licence line
with other text around it in each document, takes another way: hashes of all
windows in these contexts are exchanged, and all but the earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarlens.llm.text_arrays import SpanHash, mix, slices, text_bytes
from polarlens.sources.store import frozen, release_shuffles

LENGTH = 100
ANCHOR = 24
BYTES = SpanHash(31)
RUN_SUFFIXES = 40_000  # suffixes that one task merges, on average
LAST = 2**63 - 1
# A place packs the first window of a context, the number of its windows and a tag of the text.
TAG_BITS, COUNT_BITS = 15, 8


def pack(start: np.ndarray, count: np.ndarray, tag: np.ndarray) -> np.ndarray:
    return (start.astype(np.int64) << (TAG_BITS + COUNT_BITS)) | (count.astype(np.int64) << TAG_BITS) | tag


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return place >> (TAG_BITS + COUNT_BITS), (place >> TAG_BITS) & (2**COUNT_BITS - 1)


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor position and prefix sums of hashes for all contexts."""
    prefix = BYTES.prefix(data)
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(windows):
        return windows, windows, windows, prefix
    n = len(data) - ANCHOR + 1
    hashes = mix((prefix[ANCHOR:] - prefix[:n]) * BYTES.inverses[:n])
    low = np.uint64(2**31 - 1)
    least = (hashes & ~low) | np.arange(n, dtype=np.uint64)
    width, span = LENGTH - ANCHOR + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least[windows] & low).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)]))
    return windows[new], np.diff(np.append(new, len(windows))), anchor[new], prefix


def context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts of all texts by anchor and content; of equal ones in a batch, all but the first are known repeats."""
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        first, count, anchor, prefix = contexts(data, offsets)
        document = np.searchsorted(offsets, first, side="right") - 1
        ids = batch.column("id").to_numpy()[document]
        place = pack(first - offsets[document], count, batch.column("tag").to_numpy()[document])
        anchors = BYTES.spans(prefix, anchor, anchor + ANCHOR)
        content = BYTES.spans(prefix, first, first + count + LENGTH - 1)
        order = np.lexsort([place, ids, content, anchors])
        repeat = np.zeros(len(order), bool)
        repeat[1:] = (anchors[order][1:] == anchors[order][:-1]) & (content[order][1:] == content[order][:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors[order].view(np.int64)), pa.array(content[order].view(np.int64)), pa.array(ids[order]), pa.array(place[order]), pa.array(repeat)],
            ["anchor", "content", "id", "place", "repeat"],
        )


def common_prefix(left: bytes, right: bytes, start: int) -> int:
    """Length of the common prefix of two strings that agree up to ``start``."""
    end = min(len(left), len(right))
    if left[start:end] == right[start:end]:
        return end
    differ = int.from_bytes(left[start:end], "little") ^ int.from_bytes(right[start:end], "little")
    return start + ((differ & -differ).bit_length() - 1) // 8


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For each string of a sorted list, the length it shares with the one before, and its other bytes."""
    shared = [0, *(common_prefix(a, b, 0) for a, b in zip(suffixes, suffixes[1:]))]
    return shared[: len(suffixes)], [s[n:] for s, n in zip(suffixes, shared)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge sorted front-coded runs: run, position, string, and the length shared with the string before.

    A loser tree whose nodes keep, for each waiting string, the length it shares
    with the last string given out.  Of two strings, the one that shares more
    comes first; only if both share the same length are bytes beyond it compared.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    at = [0] * len(runs)
    strings: list[bytes | None] = [run[1][0] if run[1] else None for run in runs] + [None] * (leaves - len(runs))
    shared = [0] * leaves
    losers = [-1] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length then refers to the winner."""
        left, right = strings[a], strings[b]
        if right is None:
            return a, b
        if left is None:
            return b, a
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common_prefix(left, right, shared[a])
        winner, loser = (a, b) if left[n:] <= right[n:] else (b, a)
        shared[loser] = n
        return winner, loser

    def build(node: int) -> int:
        if node >= leaves:
            return node - leaves
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while strings[winner] is not None:
        string = strings[winner]
        yield winner, at[winner], string, shared[winner]
        at[winner] += 1
        lengths, rests = runs[winner]
        if at[winner] < len(rests):
            shared[winner] = lengths[at[winner]]
            strings[winner] = string[: shared[winner]] + rests[at[winner]]
        else:
            strings[winner] = None
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


RUN_SCHEMA = "part int, shared array<int>, rests array<binary>, heads array<binary>, ids array<long>, places array<long>"


def suffix_runs(parts: int):
    """Sorted front-coded runs of the suffixes at the anchors of open contexts, one for each part and batch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found: dict[int, list[tuple[bytes, bytes, int, int]]] = {}
            data, offsets = text_bytes(batch.column("text"))
            places = batch.column("open").combine_chunks() if isinstance(batch.column("open"), pa.ChunkedArray) else batch.column("open")
            place = places.flatten().to_numpy()
            document = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
            first, count = unpack(place)
            first = first + offsets[document]
            known, _, anchor, prefix = contexts(data, offsets)
            anchor = anchor[np.searchsorted(known, first)]
            part = BYTES.spans(prefix, anchor, anchor + ANCHOR) % np.uint64(parts)
            ids = batch.column("id").to_numpy()[document]
            raw = data.tobytes()
            for p, i, where, a, b, c in zip(part.tolist(), ids.tolist(), place.tolist(), first.tolist(), anchor.tolist(), (first + count + LENGTH - 1).tolist()):
                found.setdefault(p, []).append((raw[b:c], raw[a:b], i, where))
            out = []
            for p, items in found.items():
                items.sort()
                out.append((p, *front_code([x[0] for x in items]), *(list(x) for x in list(zip(*items))[1:])))
            kinds = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = list(zip(*out)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "shared", "rests", "heads", "ids", "places"])

    return rows


def repeated_windows(table: pa.Table) -> pa.Table:
    """Merge the suffix runs of one part and find windows that occur earlier, as places."""
    columns = {name: table.column(name).to_pylist() for name in ("shared", "rests", "heads", "ids", "places")}
    merged = list(merge_runs(list(zip(columns["shared"], columns["rests"]))))
    shared = np.array([m[3] for m in merged] + [0])
    reach = np.maximum(shared[:-1], shared[1:])  # longest prefix shared with any other suffix
    keep = np.flatnonzero(reach >= ANCHOR).tolist()
    heads = [columns["heads"][merged[i][0]][merged[i][1]] for i in keep]
    ids = np.array([columns["ids"][merged[i][0]][merged[i][1]] for i in keep], np.int64)
    place = np.array([columns["places"][merged[i][0]][merged[i][1]] for i in keep], np.int64)
    order = np.lexsort([place, ids])
    ids, place = ids[order], place[order]
    texts = [heads[i] + merged[keep[i]][2] for i in order]
    first, count = unpack(place)
    # A window can only recur if the suffix shares all of the window that lies beyond the anchor.
    count = np.minimum(count, reach[np.array(keep, int)[order]] + np.array([len(heads[i]) for i in order], int) - LENGTH + 1).clip(0)
    data = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.cumsum([0, *map(len, texts)])[:-1]
    owner = np.repeat(np.arange(len(texts)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = begin[owner] + step if len(owner) else owner
    hashes = BYTES.spans(BYTES.prefix(data), at, at + LENGTH)
    repeat = np.ones(len(owner), bool)
    repeat[np.unique(hashes, return_index=True)[1]] = False
    hit = np.flatnonzero(repeat)
    new = np.flatnonzero(np.concatenate([[True], (owner[hit][1:] != owner[hit][:-1]) | (hit[1:] != hit[:-1] + 1)])) if len(hit) else hit
    owner, start = owner[hit[new]], step[hit[new]]
    size = np.diff(np.append(new, len(hit))) if len(hit) else hit
    return pa.table({"id": ids[owner], "place": pack(first[owner] + start, size, place[owner] & (2**TAG_BITS - 1))})


def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every window in the open contexts of each text."""
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        lists = batch.column("open")
        place = lists.flatten().to_numpy()
        document = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        first, count = unpack(place)
        owner = np.repeat(np.arange(len(place)), count)
        start = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        at = offsets[document[owner]] + start
        hashes = BYTES.spans(BYTES.prefix(data), at, at + LENGTH)
        places = pack(start, np.ones(len(start), np.int64), place[owner] & (2**TAG_BITS - 1))
        ids = batch.column("id").to_numpy()[document[owner]]
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(places)], ["hash", "id", "place"])


def later_windows(windows: DataFrame) -> DataFrame:
    """Windows whose hash also occurs earlier, as id and place."""
    at = F.struct("id", "place")
    earliest = windows.groupBy("hash").agg(F.min(at).alias("earliest"), F.max(at).alias("latest")).where("earliest != latest")
    return windows.join(earliest, "hash").where(at != F.col("earliest")).select("id", "place")


def remove_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the windows at the given places out of each text."""
    for batch in batches:
        kept, counts = [], []
        for text, *lists in zip(batch.column("text"), batch.column("repeats"), batch.column("windows")):
            raw = text.as_py().encode("utf-8", "surrogatepass")
            places = np.concatenate([np.array(x.as_py() or [], np.int64) for x in lists])
            if not len(places):
                kept.append(raw), counts.append((len(raw), 0, 0))
                continue
            start, count = unpack(places)
            depth = np.zeros(len(raw) + 1, np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + count + LENGTH - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes()), counts.append((len(raw), int(gone.sum()), spans))
        numbers = np.array(counts, np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c) for c in numbers.T], pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_repeated_passages(docs: DataFrame, crowd: int = RUN_SUFFIXES) -> DataFrame:
    """Remove every byte inside a 100-byte string that also starts earlier in the collection.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one.  Strings are judged on the texts as given and never cross documents.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the other bytes, for every row.  A null text counts as an empty one.
    A null ``doc_id`` comes last.  Repeated rows keep what the first row with that
    ``doc_id`` and text keeps.  Other columns are ignored.  ``crowd`` is the
    number of open contexts with one anchor that a single task takes; it does not
    change the result.
    """
    text = F.coalesce("text", F.lit(""))
    tag = F.xxhash64(text).bitwiseAND(F.lit(2**TAG_BITS - 1))
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), tag.alias("tag"), text.alias("text"))
    same = Window.partitionBy("known", "anchor", "content").orderBy("id", "place")
    anchors = Window.partitionBy("known", "anchor")
    found = (
        texts.select("id", "tag", "text")
        .mapInArrow(context_rows, "anchor long, content long, id long, place long, repeat boolean")
        # Known repeats need no partner; they are dealt out by document.
        .select("anchor", "content", "id", "place", F.when(F.col("repeat"), F.xxhash64("id").bitwiseOR(F.lit(1))).otherwise(0).alias("known"))
        .withColumn("earliest", F.first(F.struct("id", "place")).over(same))
        .withColumn("others", F.min("content").over(anchors) != F.max("content").over(anchors))
        .withColumn("repeat", (F.col("known") != 0) | (F.struct("id", "place") != F.col("earliest")))
        .withColumn("crowded", F.sum(F.when(F.col("repeat"), 0).otherwise(1)).over(anchors) > crowd)
        .where("repeat or others")
    )
    tag_of = F.col("place").bitwiseAND(F.lit(2**TAG_BITS - 1)).alias("tag")
    marks = frozen(
        found.groupBy("id", tag_of).agg(
            F.collect_set(F.when(F.col("repeat"), F.col("place"))).alias("repeats"),
            F.collect_set(F.when(~F.col("repeat") & ~F.col("crowded"), F.col("place"))).alias("open"),
            F.collect_set(F.when(~F.col("repeat") & F.col("crowded"), F.col("place"))).alias("crowded"),
        )
    )
    release_shuffles(docs.sparkSession)
    n_open, n_crowded = marks.agg(*(F.coalesce(F.sum(F.size(c)), F.lit(0)) for c in ("open", "crowded"))).first()
    parts = max(1, -(-n_open // RUN_SUFFIXES))
    windows = (
        texts.join(marks.where(F.size("open") > 0), ["id", "tag"])
        # With the same columns as below, the texts are dealt out once for both joins.
        .select("doc_id", "id", "text", "open")
        .mapInArrow(suffix_runs(parts), RUN_SCHEMA)
        .groupBy("part").applyInArrow(repeated_windows, "id long, place long")
    )
    if n_crowded:
        crowded = texts.join(marks.where(F.size("crowded") > 0), ["id", "tag"]).select("id", "text", F.col("crowded").alias("open"))
        windows = windows.union(later_windows(crowded.mapInArrow(single_windows, "hash long, id long, place long")))
    windows = windows.groupBy("id", tag_of).agg(F.collect_set("place").alias("windows"))
    return (
        texts.join(marks.select("id", "tag", "repeats"), ["id", "tag"], "left").join(windows, ["id", "tag"], "left")
        .select("doc_id", "text", "repeats", "windows")
        .mapInArrow(remove_places, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
