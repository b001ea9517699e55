"""Adjacency parsing, degrees and breadth-first search on small graphs,
checked against hand-worked answers and a plain-Python search."""

from __future__ import annotations

import random
from collections import deque


from kestrel.operators import graph as G
from kestrel.plans.heroes import least_connected_of, most_connected_of


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def edges_of(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def test_adjacency_and_degrees(spark):
    df = lines(spark, ["1 2 3 ", "1 4", "5", "\t6  7"])
    edges = G.parse_adjacency(df)
    assert sorted(edges.collect(), key=str) == sorted(
        [(1, 2), (1, 3), (1, 4), (5, None), (6, 7)], key=str)
    degrees = {r.id: r.degree for r in G.vertex_degrees(edges).collect()}
    assert degrees == {1: 3, 5: 0, 6: 1}
    literal = {r.id: r.degree for r in G.literal_degree(df).collect()}
    assert literal[1] == 4 and literal[5] == 0


def test_search_hand_worked(spark):
    e = edges_of(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5)])
    r = G.breadth_first(e, 1, 10, target=4)
    assert (r.distance, r.hits) == (2, 2)
    r = G.breadth_first(e, 1, 10, target=5)
    assert (r.distance, r.hits) == (3, 1)
    r = G.breadth_first(e, 5, 10, target=1)
    assert (r.distance, r.hits) == (None, 0)
    r = G.breadth_first(e, 1, 10, target=1)
    assert (r.distance, r.hits) == (0, 0)
    r = G.breadth_first(e, 1, 1, target=5)
    assert (r.distance, r.hits) == (None, 0)


def test_repeated_edges_count_as_hits(spark):
    e = edges_of(spark, [(1, 2), (1, 2), (2, 3), (2, 3), (2, 3), (1, 1)])
    r = G.breadth_first(e, 1, 10, target=3)
    assert (r.distance, r.hits) == (2, 3)


def _python_distances(pairs, source, depth):
    adj = {}
    for s, d in pairs:
        adj.setdefault(s, []).append(d)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        if dist[v] == depth:
            continue
        for w in adj.get(v, []):
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    return dist


def test_distances_equal_plain_search_on_random_graph(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    for depth in (2, 10):
        got = G.breadth_first(edges_of(spark, pairs), 0, depth).distances
        assert {r.id: r.distance for r in got.collect()} == _python_distances(pairs, 0, depth)


def test_search_plan_has_no_cartesian_product(spark):
    e = edges_of(spark, [(1, 2), (2, 3)])
    frontier = spark.createDataFrame([(1,)], "id bigint")
    plan = G.expand_frontier(frontier, G.edge_multiset(e), frontier)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan


def test_most_and_least_connected_with_names(spark):
    e = edges_of(spark, [(1, 2), (1, 3), (2, 3), (4, None), (5, 1)])
    names = spark.createDataFrame([(1, "ONE"), (5, "FIVE")], "id bigint, name string")
    assert [tuple(r) for r in most_connected_of(e, names).collect()] == [(1, "ONE", 2)]
    assert [tuple(r) for r in least_connected_of(e, names).collect()] == []
    names = names.union(spark.createDataFrame([(4, "FOUR")], "id bigint, name string"))
    assert [tuple(r) for r in least_connected_of(e, names).collect()] == [(4, "FOUR", 0)]
