"""Graph jobs on a small made-up network, checked by brute force."""

from __future__ import annotations

from collections import deque

import numpy as np

from punctual.operators import network

EDGES = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "D", 1), ("E", "F", 4), ("G", "E", 1), ("B", "H", 2)]


def _edges(spark):
    return spark.createDataFrame(EDGES, "src string, dst string, legs long")


def test_hops_breadth_first(spark):
    source = spark.createDataFrame([("A",)], "airport string")
    got = {r["airport"]: r["hops"] for r in network.hops_from(_edges(spark), source).collect()}
    adj: dict = {}
    for s, d, _ in EDGES:
        adj.setdefault(s, []).append(d)
    dist, queue = {"A": 0}, deque(["A"])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, []):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    assert got == dist


def test_components_smallest_code(spark):
    got = {r["airport"]: (r["component"], r["size"]) for r in network.connected_components(_edges(spark)).collect()}
    assert got["D"] == ("A", 5) and got["H"] == ("A", 5)
    assert got["G"] == ("E", 3) and got["F"] == ("E", 3)


def test_pagerank_matches_dense_solution(spark):
    got = {r["airport"]: (r["score"], r["rank_pos"]) for r in network.pagerank(_edges(spark)).collect()}
    nodes = sorted({x for s, d, _ in EDGES for x in (s, d)})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, d, w in EDGES:
        m[idx[d], idx[s]] += w
        out[idx[s]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
        else:
            m[:, j] = 1.0 / n
    a = np.eye(n) - 0.85 * m
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    r /= r.sum()
    for name in nodes:
        assert abs(got[name][0] - r[idx[name]]) < 1e-9
    order = sorted(nodes, key=lambda x: (-r[idx[x]], x))
    assert [got[x][1] for x in order] == list(range(1, n + 1))


def test_no_ranks_without_edges(spark):
    assert network.pagerank(_edges(spark).limit(0)).collect() == []
