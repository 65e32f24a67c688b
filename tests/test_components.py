"""Connected components against a plain union-find, long chains included."""

import random

from jobmart.operators import components
from jobmart.operators.components import connected_components


def reference(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    order = list(range(400))
    rng.shuffle(order)
    edges = list(zip(order, order[1:]))
    edges += [(1000, n) for n in range(1001, 1400)] + [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)]
    edges += edges[:20]
    want = reference([e for e in edges if e[0] != e[1]])
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == want


def test_hubs_are_linked_like_other_nodes(spark, monkeypatch):
    monkeypatch.setattr(components, "HUB_EDGES", 20)
    rng = random.Random(5)
    edges = [(hub, rng.randrange(100, 3000)) for hub in (3050, 40, 1500) for _ in range(300)] + [(n, n + 1) for n in range(4000, 4050)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == reference([e for e in edges if e[0] != e[1]])


def test_stars_need_no_round(spark, monkeypatch):
    monkeypatch.setattr(components, "_towards_minimum", None)
    edges = [("a", "c"), ("d", "a"), ("b", "e"), ("e", "b")]
    got = sorted(map(tuple, connected_components(spark.createDataFrame(edges, "x string, y string")).collect()))
    assert got == [("a", "a"), ("b", "b"), ("c", "a"), ("d", "a"), ("e", "b")]


def test_no_edges_and_nulls(spark):
    rows = [(None, 1), (2, None), (3, 3)]
    assert connected_components(spark.createDataFrame(rows, "x long, y long")).count() == 0
    assert connected_components(spark.createDataFrame([], "x string, y string")).count() == 0
