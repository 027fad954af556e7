"""Hashtags that keep appearing together, in sets of any size.

All frequent sets would be far too many: twenty hashtags on a few tweets have a
million subsets.  Only closed sets are found, those that no further hashtag
joins on all of their tweets.

The work is dealt out by hashtag, as in parallel frequent-pattern growth (Li et
al., RecSys 2008).  Each set is found with its rarest hashtag, from the tweets
that carry it and their more common hashtags alone.  A very common hashtag has
few that are more common, so its tweets collapse to few distinct rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarlens.functions.text import lower_per_char
from polarlens.sources.store import frozen

FOUND = "hashtags array<string>, tweet_count long, mark_a long, mark_b long"


def weight_planes(weights: np.ndarray) -> list[int]:
    """Rows as bits of one integer for each binary digit of their weights, so that sums are counts of bits."""
    bits = max(int(weights.max()).bit_length(), 1)
    return [int.from_bytes(np.packbits((weights >> b) & 1, bitorder="little").tobytes(), "little") for b in range(bits)]


def closed_sets(rows: list[list[str]], weights: np.ndarray, least: int) -> Iterator[tuple[list[str], int, int]]:
    """All closed sets of items on rows that weigh at least ``least``, as ``(items, weight, rows as bits)``.

    Each set is grown from one smaller closed set only (Uno et al., 2004), so
    none is found twice and none has to be remembered.
    """
    held: dict[str, int] = {}
    for i, row in enumerate(rows):
        for item in row:
            held[item] = held.get(item, 0) | 1 << i
    planes = weight_planes(weights)
    weigh = lambda on: sum((on & plane).bit_count() << b for b, plane in enumerate(planes))
    items = sorted(i for i, on in held.items() if weigh(on) >= least)
    places = [held[i] for i in items]
    everywhere = (1 << len(rows)) - 1
    closure = lambda on: [k for k, at in enumerate(places) if at & on == on]
    open_sets = [(everywhere, closure(everywhere), -1)] if weigh(everywhere) >= least else []
    while open_sets:
        on, members, last = open_sets.pop()
        yield [items[k] for k in members], weigh(on), on
        inside = set(members)
        for k in range(last + 1, len(items)):
            both = on & places[k]
            if k in inside or weigh(both) < least:
                continue
            grown = closure(both)
            if all(m in inside for m in grown if m < k):
                open_sets.append((both, grown, k))


def hashtag_itemsets(selected: DataFrame, tweet_hashtags: DataFrame, hashtags: DataFrame, min_tweets: int = 5, min_size: int = 3) -> DataFrame:
    """``(hashtags, tweet_count)``: closed sets of at least ``min_size`` hashtags on at least ``min_tweets`` tweets.

    Hashtags are compared in lower case.  Repeated links, links to unknown
    hashtags and those without text count for nothing.
    """
    values = hashtags.where("value is not null").select(F.col("id").alias("hashtag_id"), lower_per_char(F.col("value")).alias("item"))
    carried = frozen(
        tweet_hashtags.join(selected.select(F.col("id").alias("tweet_id")), "tweet_id", "left_semi")
        .join(values, "hashtag_id")
        .select("tweet_id", "item")
        .distinct()
    )
    common = carried.groupBy("item").agg(F.count(F.lit(1)).alias("uses")).where(F.col("uses") >= min_tweets)
    ordered = F.reverse(F.array_sort(F.collect_list(F.struct("uses", "item"))))
    sets = carried.join(common, "item").groupBy("tweet_id").agg(ordered["item"].alias("items")).where(F.size("items") >= min_size)
    marks = ["mark_a", "mark_b"]
    same = sets.groupBy("items").agg(F.count(F.lit(1)).alias("tweets"), *[F.bit_xor(F.xxhash64(F.lit(n), "tweet_id")).alias(n) for n in marks])
    places = F.sequence(F.lit(min_size), F.size("items"))
    beginnings = (
        same.select("*", F.explode(places).alias("place"))
        .select(F.get("items", F.col("place") - 1).alias("rarest"), F.slice("items", 1, F.col("place") - 1).alias("others"), "tweets", *marks)
        .groupBy("rarest", "others")
        .agg(F.sum("tweets").alias("tweets"), *[F.bit_xor(n).alias(n) for n in marks])
    )

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        rarest, weights = group["rarest"].iloc[0], group["tweets"].to_numpy()
        marked = [group[n].to_numpy() for n in marks]
        out = []
        for items, weight, on in closed_sets([list(r) for r in group["others"]], weights, min_tweets):
            if len(items) + 1 >= min_size:
                bits = np.frombuffer(on.to_bytes(len(group) // 8 + 1, "little"), np.uint8)
                at = np.unpackbits(bits, count=len(group), bitorder="little").astype(bool)
                out.append((sorted([rarest, *items]), weight, *[int(np.bitwise_xor.reduce(m[at])) for m in marked]))
        return pd.DataFrame(out, columns=["hashtags", "tweet_count", *marks])

    found = beginnings.groupBy("rarest").applyInPandas(grow, FOUND)
    # Sets on exactly the same tweets have equal marks; the largest of them is the closed one.
    return found.groupBy("tweet_count", *marks).agg(F.max_by("hashtags", F.size("hashtags")).alias("hashtags")).select("hashtags", "tweet_count")
