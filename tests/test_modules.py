"""Modules of a graph: no single step may raise modularity, tried one by one on made-up graphs."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from polarlens.operators.modules import hashtag_modules
from polarlens.sources.store import frozen_round


def modularity(edges: dict, module: dict) -> float:
    total = sum(edges.values())
    inside, strength = {}, {}
    for (a, b), w in edges.items():
        for node in (a, b):
            strength[module[node]] = strength.get(module[node], 0) + w
        if module[a] == module[b]:
            inside[module[a]] = inside.get(module[a], 0) + w
    return sum(inside.get(m, 0) / total - (d / (2 * total)) ** 2 for m, d in strength.items())


def best_step(edges: dict, module: dict) -> float:
    now, names = modularity(edges, module), set(module.values())
    moves = [module | {node: to} for node in module for to in names | {"new"}]
    joins = [{n: a if m == b else m for n, m in module.items()} for a, b in itertools.combinations(names, 2)]
    return max(modularity(edges, changed) - now for changed in moves + joins)


def connected(edges: dict, nodes: set) -> bool:
    seen, todo = set(), [min(nodes)]
    while todo:
        node = todo.pop()
        if node not in seen:
            seen.add(node)
            todo += [b if a == node else a for a, b in edges if node in (a, b) and {a, b} <= nodes]
    return seen == nodes


def found(spark, edges: dict) -> dict:
    table = spark.createDataFrame([(*e, w) for e, w in edges.items()], "hashtag_a long, hashtag_b long, tweet_count long")
    rows = hashtag_modules(table).collect()
    module = {r["hashtag_id"]: r["module_id"] for r in rows}
    assert len(rows) == len(module) and set(module) == set(itertools.chain(*edges))
    for r in rows:
        nodes = {n for n, m in module.items() if m == r["module_id"]}
        assert r["module_id"] == min(nodes) and r["module_size"] == len(nodes)
    return module


def test_one_popular_hashtag_does_not_merge_themes(spark):
    themes = [range(k, k + 6) for k in (10, 20, 30, 40)]
    edges = {pair: 9 for theme in themes for pair in itertools.combinations(theme, 2)}
    edges |= {(1, node): 5 for theme in themes for node in theme}
    module = found(spark, edges)
    assert len({module[theme[0]] for theme in themes}) == 4
    assert all(module[node] == module[theme[0]] for theme in themes for node in theme)


def test_no_single_step_raises_modularity(spark):
    rng = random.Random(1)
    edges = {tuple(sorted(rng.sample(range(40), 2))): rng.randint(5, 60) for _ in range(90)}
    edges |= {(100, k): 5 for k in range(101, 115)} | {(200, 201): 7, (-3, 200): 5}
    module = found(spark, edges)
    assert best_step(edges, module) <= 1e-9
    assert all(connected(edges, {n for n, m in module.items() if m == name}) for name in set(module.values()))


def test_a_graph_without_edges_has_no_modules(spark):
    assert hashtag_modules(spark.createDataFrame([], "hashtag_a long, hashtag_b long, tweet_count long")).isEmpty()


def test_the_estimated_size_of_a_loops_state_does_not_grow(spark):
    state = spark.range(50).withColumn("n", F.lit(1))
    for _ in range(6):
        sums = state.groupBy("id").agg(F.sum("n").alias("more"))
        state = frozen_round(state.join(sums, "id").select("id", F.col("more").alias("n")))
    plan = state._jdf.queryExecution().optimizedPlan()
    assert state.count() == 50 and plan.stats().sizeInBytes() < 100_000
