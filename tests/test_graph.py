"""Network reports against brute-force computations over the same edges."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.jobs import common as c
from tarmac.plans import flights as fl


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def flights(spark, root, request):
    return c.flights(spark, os.path.join(root, request.param))


def takeoff_pairs(flights):
    rows = flights.where(F.col("tipo_de_movimiento") == "Despegue").select("aeropuerto", "origen_destino").collect()
    return [(a, b) for a, b in rows]


def test_reachability_hops_matches_bfs(spark, flights):
    adjacency = defaultdict(set)
    for a, b in takeoff_pairs(flights):
        if a is not None and b is not None and a != b:
            adjacency[a].add(b)
    expected = {"AER": 0}
    queue = deque(["AER"])
    while queue:
        node = queue.popleft()
        for nxt in adjacency[node]:
            if nxt not in expected:
                expected[nxt] = expected[node] + 1
                queue.append(nxt)
    got = {r[0]: r[1] for r in fl.airport_reachability_hops(spark, flights).collect()}
    assert got == expected


def test_components_match_union_find(spark, flights):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = flights.select("aeropuerto", "origen_destino").collect()
    for a, b in rows:
        for x in (a, b):
            if x is not None:
                parent.setdefault(x, x)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    expected = {}
    for group in members.values():
        for x in group:
            expected[x] = (min(group), len(group))
    got = {r[0]: (r[1], r[2]) for r in fl.airport_network_components(spark, flights).collect()}
    assert got == expected


def test_pagerank_matches_dense_power_iteration(spark, flights):
    pairs = takeoff_pairs(flights)
    nodes = sorted({x for pair in pairs for x in pair if x is not None})
    index = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            weights[index[a], index[b]] += 1
    out = weights.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0] / out[out > 0]) @ weights[out > 0]
        updated = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(updated - rank).max() < 1e-15:
            rank = updated
            break
        rank = updated
    got = {r[0]: r[1] for r in fl.airport_pagerank(spark, flights).collect()}
    assert set(got) == set(nodes)
    for x in nodes:
        assert abs(got[x] - rank[index[x]]) <= 1e-4 * rank[index[x]], x
    assert abs(sum(got.values()) - 1.0) < 1e-6
