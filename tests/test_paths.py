"""Paths, landmark distances and reach on random graphs, against plain searches."""

from __future__ import annotations

import random
from collections import deque

import numpy as np
import pyarrow as pa
import pytest

from kestrel.operators import paths as P
from kestrel.operators import sketches as S


def distances(neighbours, start):
    found, queue = {start: 0}, deque([start])
    while queue:
        own = queue.popleft()
        for other in neighbours.get(own, ()):
            if other not in found:
                found[other] = found[own] + 1
                queue.append(other)
    return found


def smallest_path(neighbours, source, target, max_depth):
    """Breadth first over whole paths, smaller ids first."""
    paths, seen = [[source]], {source}
    for _ in range(max_depth + 1):
        done = [path for path in paths if path[-1] == target]
        if done:
            return min(done)
        paths = sorted(path + [other] for path in paths for other in neighbours.get(path[-1], ()) if other not in seen)
        shortest = {}
        for path in paths:
            shortest.setdefault(path[-1], path)
        seen |= set(shortest)
        paths = list(shortest.values())
    return []


@pytest.fixture(scope="module")
def graph():
    draw = random.Random(3)
    pairs = [(draw.randint(1, 30), draw.randint(1, 45)) for _ in range(70)]
    pairs += [(i, i + 1) for i in range(60, 70)] + pairs[:5] + [(7, 7), (90, None)]
    neighbours = {}
    for src, dst in pairs:
        if dst is not None:
            neighbours.setdefault(src, set()).add(dst)
    return pairs, neighbours


def test_paths_equal_plain_search(spark, graph):
    pairs, neighbours = graph
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    for source, target, depth in [(1, 45, 10), (5, 31, 10), (12, 3, 10), (60, 70, 10), (60, 70, 9), (4, 4, 10), (90, 1, 10),
                                  (1, next(iter(neighbours[1])), 1), (1000, 1, 10)]:
        assert P.separation_path(edges, source, target, depth) == smallest_path(neighbours, source, target, depth)


def test_landmark_distances_equal_plain_searches(spark, graph):
    pairs, neighbours = graph
    backwards = {}
    for src, others in neighbours.items():
        for dst in others:
            backwards.setdefault(dst, set()).add(src)
    landmarks = [1, 60, 70, 90]
    expected = set()
    for own in landmarks:
        away, back = distances(neighbours, own), distances(backwards, own)
        expected |= {(own, other, away.get(other), back.get(other)) for other in {*away, *back}}
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    found = P.landmark_distances(edges, landmarks).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    # The true distance lies between the bounds that any landmark gives.
    away, back = ({(row[0], row[1]): row[i] for row in found if row[i] is not None} for i in (2, 3))
    for u in range(1, 20):
        for v, apart in distances(neighbours, u).items():
            for own in landmarks:
                if (own, u) in back and (own, v) in away:
                    assert apart <= back[own, u] + away[own, v]
                if (own, u) in away and (own, v) in away:
                    assert apart >= away[own, v] - away[own, u]


def test_reach_profile_is_close_to_the_truth(spark, graph):
    pairs, neighbours = graph
    ids = {own for pair in pairs for own in pair if own is not None}
    found = P.reach_profile(spark.createDataFrame(pairs, "src bigint, dst bigint"), 12).collect()
    apart = [value for own in ids for value in distances(neighbours, own).values()]
    assert [row["distance"] for row in found] == list(range(13))
    for row in found:
        assert row["pairs_within"] == pytest.approx(sum(value <= row["distance"] for value in apart), rel=0.05)
    assert [row["pairs_within"] for row in found[:2]] == [sum(value <= i for value in apart) for i in (0, 1)]
    empty = P.reach_profile(spark.createDataFrame([], "src bigint, dst bigint"), 2).collect()
    assert [tuple(row) for row in empty] == [(0, 0.0), (1, 0.0), (2, 0.0)]


def test_reach_profile_is_the_same_however_vertices_are_dealt_out(spark, graph, monkeypatch):
    edges = spark.createDataFrame(graph[0], "src bigint, dst bigint")
    whole = [row["pairs_within"] for row in P.reach_profile(edges, 6).collect()]
    monkeypatch.setattr(P, "BLOCK_SIZE", 12)
    assert [row["pairs_within"] for row in P.reach_profile(edges, 6).collect()] == pytest.approx(whole, rel=1e-9)


def test_only_what_is_new_travels_between_blocks():
    """Vertices 1 to 3 of block 0 lead to 10 and 11 of block 1, and to one another."""
    key = (pa.scalar(0, pa.int32()),)
    vertices = pa.table({"id": [3, 1, 2], "hash": [5 << 40 | 7, 1 << 60 | 7, 1 << 50 | 9]})
    links = pa.table({"of": [1, 2, 3, 3, 1], "into": [10, 10, 11, 1, 3], "to": pa.array([1, 1, 1, 0, 0], pa.int32())})
    rounds = S.first_sketches(key, vertices, links)
    sent = []
    for _ in range(3):
        news = S.news_for_others(key, rounds)
        sent.append([(np.frombuffer(row["ids"], np.int64).tolist(),
                      np.count_nonzero(S._unpacked(row["registers"], len(row["ids"]) // 8), axis=1).tolist())
                     for row in news.to_pylist()])
        rounds = pa.concat_tables([rounds, S.next_sketches(key, rounds, news.slice(0, 0))])
    # Both own registers at first; then the one that 3 hears from 1 or 1 from 3; then nothing.
    assert sent[0] == [([10, 11], [2, 1])] and len(sent[1]) == 1 and sent[1][0][1] == [1] and sent[2] == []
