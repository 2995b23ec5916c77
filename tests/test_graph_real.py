"""Graph-metric jobs on the sf0.01 stop graphs against plain Python."""

import itertools
from collections import deque

import numpy as np
import pytest

from transitflow.plans import network_jobs as nj


@pytest.fixture(scope="module")
def graphs(spark, sf001):
    base = nj.base_network(spark, sf001).select("node_a", "node_b").collect()
    temporal = nj.temporal_networks(spark, sf001).select("graph", "node_a", "node_b").collect()
    stops = [r.stop_id for r in spark.read.parquet(f"{sf001}/stops.parquet").select("stop_id").collect()]
    out = {"base": (set(stops) | {r.node_a for r in base} | {r.node_b for r in base}, {(r.node_a, r.node_b) for r in base})}
    for r in temporal:
        nodes, edges = out.setdefault(r.graph, (set(), set()))
        nodes.update([r.node_a, r.node_b])
        edges.add((r.node_a, r.node_b))
    adj = {}
    for g, (nodes, edges) in out.items():
        a = {v: set() for v in nodes}
        for x, y in edges:
            a[x].add(y)
            a[y].add(x)
        adj[g] = a
    return adj


def bfs(adj, s):
    dist, sigma, order, preds = {s: 0}, {s: 1}, [], {}
    q = deque([s])
    while q:
        v = q.popleft()
        order.append(v)
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                sigma[w] = 0
                preds[w] = []
                q.append(w)
            if dist[w] == dist[v] + 1:
                sigma[w] += sigma[v]
                preds[w].append(v)
    return dist, sigma, order, preds


@pytest.fixture(scope="module")
def expected(graphs):
    exp = {}
    for g, adj in graphs.items():
        n = len(adj)
        bc = {v: 0.0 for v in adj}
        close, ecc, comp = {}, {}, {}
        for s in adj:
            dist, sigma, order, preds = bfs(adj, s)
            delta = {v: 0.0 for v in order}
            for w in reversed(order):
                for v in preds.get(w, []):
                    delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
                if w != s:
                    bc[w] += delta[w]
            r = len(dist) - 1
            close[s] = 0.0 if r == 0 else (r / sum(dist.values())) * (r / (n - 1))
            ecc[s] = max(dist.values())
            comp[s] = (min(dist), len(dist))
        tri = {v: sum(1 for a, b in itertools.combinations(adj[v], 2) if b in adj[a]) for v in adj}
        exp[g] = {
            "n": n,
            "bc": {v: (x / ((n - 1) * (n - 2)) if n > 2 else 0.0) for v, x in bc.items()},
            "close": close,
            "ecc": ecc,
            "comp": comp,
            "tri": tri,
        }
    return exp


def test_components_and_paths(spark, sf001, graphs, expected):
    got = {(r.graph, r.node_id): (r.component, r.component_size) for r in nj.connected_components(spark, sf001).collect()}
    for g, e in expected.items():
        for v, c in e["comp"].items():
            assert got[(g, v)] == c
    pm = {r.graph: r for r in nj.path_metrics(spark, sf001).collect()}
    for g, e in expected.items():
        connected = len({c for c, _ in e["comp"].values()}) == 1
        assert pm[g].is_connected == connected
        if connected:
            assert pm[g].diameter == max(e["ecc"].values()) and pm[g].radius == min(e["ecc"].values())


def test_centralities(spark, sf001, expected):
    bet = {(r.graph, r.node_id): r.betweenness for r in nj.betweenness_centrality(spark, sf001).collect()}
    clo = {(r.graph, r.node_id): r.closeness for r in nj.closeness_centrality(spark, sf001).collect()}
    for g, e in expected.items():
        for v in e["bc"]:
            assert bet[(g, v)] == pytest.approx(e["bc"][v], abs=1e-12)
            assert clo[(g, v)] == pytest.approx(e["close"][v], abs=1e-12)


def test_clustering_and_eigenvector(spark, sf001, graphs, expected):
    clu = {(r.graph, r.node_id): r.triangles for r in nj.clustering_coefficients(spark, sf001).collect()}
    for g, e in expected.items():
        for v, t in e["tri"].items():
            assert clu[(g, v)] == t
    eig = {(r.graph, r.node_id): (r.eigenvector, r.converged) for r in nj.eigenvector_centrality(spark, sf001).collect()}
    for g, adj in graphs.items():
        names = sorted(adj)
        ix = {v: i for i, v in enumerate(names)}
        A = np.zeros((len(names), len(names)))
        for v in names:
            for w in adj[v]:
                A[ix[v], ix[w]] = 1
        x = np.full(len(names), 1 / len(names))
        ok = False
        for _ in range(1000):
            last = x
            x = last + A @ last
            x = x / np.linalg.norm(x)
            if np.abs(x - last).sum() < len(names) * 1e-6:
                ok = True
                break
        for v in names:
            assert eig[(g, v)][1] == ok
            assert eig[(g, v)][0] == pytest.approx(x[ix[v]] if ok else 0.0, rel=1e-4, abs=1e-6)
