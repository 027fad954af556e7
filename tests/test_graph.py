"""Graph jobs against plain-Python versions of the same algorithms."""

from __future__ import annotations

import random

import pytest

from polarlens.operators.graph import hashtag_communities, hashtag_pagerank, propagate_topics

SCHEMA = "hashtag_a bigint, hashtag_b bigint, tweet_count bigint"


def _random_edges(seed: int, nodes: int = 40, edges: int = 45):
    rng = random.Random(seed)
    out = set()
    while len(out) < edges:
        a, b = rng.sample(range(1, nodes + 1), 2)
        out.add((min(a, b), max(a, b)))
    return [(a, b, rng.randint(5, 30)) for a, b in sorted(out)]


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b, _ in edges for n in (a, b)}
    comp = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    sizes = {c: sum(1 for v in comp.values() if v == c) for c in set(comp.values())}
    return {n: (c, sizes[c]) for n, c in comp.items()}


def _pagerank(edges, d=0.85, rounds=300):
    nbrs = {}
    for a, b, w in edges:
        nbrs.setdefault(a, []).append((b, w))
        nbrs.setdefault(b, []).append((a, w))
    n = len(nbrs)
    score = {v: 1.0 / n for v in nbrs}
    for _ in range(rounds):
        nxt = {v: (1 - d) / n for v in nbrs}
        for u, lst in nbrs.items():
            total = sum(w for _, w in lst)
            for v, w in lst:
                nxt[v] += d * score[u] * w / total
        score = nxt
    return score


def _propagate(edges, seeds, rounds=30):
    nbrs = {}
    for a, b, w in edges:
        nbrs.setdefault(a, []).append((b, w))
        nbrs.setdefault(b, []).append((a, w))
    seeds = {n: t for n, t in seeds.items() if n in nbrs}
    state = {n: (None, None) for n in nbrs if n not in seeds}
    for _ in range(rounds):
        label = dict(seeds)
        label.update({n: t for n, (t, _) in state.items() if t is not None})
        nxt, changed = {}, False
        for n, (t, s) in state.items():
            votes = {}
            for m, w in nbrs[n]:
                if m in label:
                    votes[label[m]] = votes.get(label[m], 0) + w
            if votes:
                best = min(votes, key=lambda k: (-votes[k], k))
                changed |= best != t
                nxt[n] = (best, votes[best])
            else:
                nxt[n] = (t, s)
        state = nxt
        if not changed:
            break
    return {n: v for n, v in state.items() if v[0] is not None}


@pytest.mark.parametrize("seed", [1, 2])
def test_communities_match_union_find(spark, seed):
    edges = _random_edges(seed)
    got = hashtag_communities(spark.createDataFrame(edges, SCHEMA)).collect()
    assert {r.hashtag_id: (r.community_id, r.community_size) for r in got} == _components(edges)


def test_communities_do_not_depend_on_edge_order(spark):
    edges = _random_edges(3)
    a = hashtag_communities(spark.createDataFrame(edges, SCHEMA)).collect()
    b = hashtag_communities(spark.createDataFrame(list(reversed(edges)), SCHEMA).repartition(3)).collect()
    assert sorted(a) == sorted(b)


def test_pagerank_matches_power_iteration(spark):
    edges = _random_edges(4)
    got = hashtag_pagerank(spark.createDataFrame(edges, SCHEMA)).collect()
    want = _pagerank(edges)
    assert abs(sum(r.score for r in got) - 1.0) < 1e-6
    for r in got:
        assert r.score == pytest.approx(want[r.hashtag_id], rel=1e-4)
    ranks = sorted(got, key=lambda r: r.rank)
    assert [r.rank for r in ranks] == list(range(1, len(got) + 1))
    assert all(x.score >= y.score for x, y in zip(ranks, ranks[1:]))


def test_label_propagation_matches_simulation(spark):
    edges = _random_edges(5, nodes=30, edges=40)
    seeds = {1: 3, 2: 7, 9: 3, 100: 5}  # 100 is not in the graph and must not seed anything
    topics = spark.createDataFrame(list(seeds.items()), "hashtag_id bigint, conspiracy_id int")
    got = propagate_topics(spark.createDataFrame(edges, SCHEMA), topics).collect()
    assert {r.hashtag_id: (r.conspiracy_id, r.support) for r in got} == _propagate(edges, seeds)


def test_global_rank_over_many_partitions(spark):
    from polarlens.operators.graph import ranked

    rng = random.Random(9)
    rows = [(i, float(rng.randint(0, 50))) for i in range(2000)]  # many ties
    df = spark.createDataFrame(rows, "hashtag_id bigint, score double").repartition(7)
    got = {r.hashtag_id: r.rank for r in ranked(df, "score", "hashtag_id").collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(order)}


def test_a_long_chain_is_one_community_after_few_rounds(spark, monkeypatch):
    from polarlens.operators import graph

    stored = []
    monkeypatch.setattr(graph, "frozen", lambda df, keep=graph.frozen: stored.append(1) or keep(df))
    chain = spark.createDataFrame([(i, i + 1, 5) for i in range(1, 1000)], SCHEMA)
    labels = graph.connected_components(chain).collect()
    assert len(labels) == 1000
    assert {r["component"] for r in labels} == {1}
    assert len(stored) <= 20
