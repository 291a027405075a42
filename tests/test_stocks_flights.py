"""Tick and flight-graph analyses against DuckDB statements of the same results and fixtures."""

from __future__ import annotations

import datetime as dt
from collections import deque

import numpy as np
import pytest

from tessera.operators.graph import bfs_hops, connected_components
from tessera.plans import flights as fl
from tessera.sources.tables import SCHEMAS
from tests.compare import assert_matches_sql


def _ticks(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ticks"])


def _graph(spark, edges, n):
    v = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges or [(0, 0)], "src long, dst long")
    if not edges:
        e = e.where("false")
    return v, e


def test_hops_to_target_direction(spark):
    # a(0) -> u(1) -> b(2): only a reaches u
    v, e = _graph(spark, [(0, 1), (1, 2)], 3)
    got = {r.id: r.hops for r in bfs_hops(e, v.where("id = 1"), reverse=True).collect()}
    assert got == {1: 0, 0: 1}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_plain_search(spark, seed):
    rng = np.random.default_rng(seed)
    n = 60
    edges = [(int(a), int(b)) for a, b in rng.integers(0, n, size=(45, 2))]
    v, e = _graph(spark, edges, n)
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    adj = {i: set() for i in range(n)}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    exp = {}
    for s in range(n):
        if s in exp:
            continue
        comp, q = {s}, deque([s])
        while q:
            x = q.popleft()
            for y in adj[x] - comp:
                comp.add(y)
                q.append(y)
        for x in comp:
            exp[x] = min(comp)
    assert got == exp


def test_component_sizes(spark):
    v, e = _graph(spark, [(1, 2), (3, 4), (4, 5)], 6)
    comp = connected_components(v, e).withColumnRenamed("id", "airport_id")
    assert fl.large_components(comp).count() == 1


def test_route_counts_match_enumeration(spark):
    import itertools
    rng = np.random.default_rng(5)
    n = 12
    edges = [(int(a), int(b)) for a, b in rng.integers(0, n, size=(70, 2))]
    airports = spark.createDataFrame([(i, f"a{i}", "c", "x", None, 0.0, 0.0) for i in range(n)], SCHEMAS["airports"])
    routes = spark.createDataFrame([(1, a, b) for a, b in edges], SCHEMAS["routes"])
    got = {r.hops: int(r.n_routes) for r in fl.route_counts(airports, routes, origin=0).collect()}
    legs = [(a, b) for a, b in edges if a != b]
    exp = {1: 0, 2: 0, 3: 0}
    for k in (1, 2, 3):
        for path in itertools.product(legs, repeat=k):
            if path[0][0] != 0 or any(path[i][1] != path[i + 1][0] for i in range(k - 1)):
                continue
            end = path[-1][1]
            if end == 0 or (k == 3 and end == path[0][1]):
                continue
            exp[k] += 1
    assert got == exp
