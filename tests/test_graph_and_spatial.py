"""Graph metrics, proximity joins, clustering and vector top-k against
plain-Python brute force on small graphs and point sets built here."""

import itertools
import math
import random
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitflow.operators import graph as gr
from transitflow.operators import sequence as sq


def random_graph(seed, n=14, p=0.18):
    rnd = random.Random(seed)
    names = [f"n{i:02d}" for i in range(n)]
    edges = {(a, b) for a, b in itertools.combinations(names, 2) if rnd.random() < p}
    return names, sorted(edges)


def frames(spark, graphs):
    nodes = [(g, v) for g, (names, _) in graphs.items() for v in names]
    edges = [(g, a, b) for g, (_, es) in graphs.items() for a, b in es]
    n = spark.createDataFrame(nodes, "graph string, node_id string")
    e = spark.createDataFrame(edges, "graph string, node_a string, node_b string")
    return n, e


def adj_of(names, edges):
    adj = {v: set() for v in names}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    return adj


def bfs(adj, s):
    dist, sigma, order, preds = {s: 0}, {s: 1}, [], {v: [] for v in adj}
    q = deque([s])
    while q:
        v = q.popleft()
        order.append(v)
        for w in sorted(adj[v]):
            if w not in dist:
                dist[w] = dist[v] + 1
                sigma[w] = 0
                q.append(w)
            if dist[w] == dist[v] + 1:
                sigma[w] += sigma[v]
                preds[w].append(v)
    return dist, sigma, order, preds


def brandes(adj):
    bc = {v: 0.0 for v in adj}
    for s in adj:
        dist, sigma, order, preds = bfs(adj, s)
        delta = {v: 0.0 for v in adj}
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    n = len(adj)
    return {v: (x / ((n - 1) * (n - 2)) if n > 2 else 0.0) for v, x in bc.items()}


GRAPHS = {"g1": random_graph(1), "g2": random_graph(2, n=10, p=0.3), "path": (["a", "b", "c"], [("a", "b"), ("b", "c")])}


@pytest.fixture(scope="module")
def graph_frames(spark):
    return frames(spark, GRAPHS)


def test_components_and_degrees(graph_frames):
    nodes, edges = graph_frames
    got = {(r.graph, r.node_id): (r.component, r.component_size) for r in gr.connected_components(nodes, edges).collect()}
    for g, (names, es) in GRAPHS.items():
        adj = adj_of(names, es)
        for v in names:
            comp = set(bfs(adj, v)[0])
            assert got[(g, v)] == (min(comp), len(comp))
    deg = {(r.graph, r.node_id): r.degree_centrality for r in gr.degree_centrality(nodes, edges).collect()}
    for g, (names, es) in GRAPHS.items():
        adj = adj_of(names, es)
        for v in names:
            assert deg[(g, v)] == pytest.approx(len(adj[v]) / (len(names) - 1))


def test_shortest_path_metrics(graph_frames):
    nodes, edges = graph_frames
    levels = gr.shortest_path_levels(nodes, edges)
    dist = gr.distances(levels)
    clo = {(r.graph, r.node_id): r.closeness for r in gr.closeness_centrality(nodes, dist).collect()}
    bet = {(r.graph, r.node_id): r.betweenness for r in gr.betweenness_centrality(nodes, edges, levels).collect()}
    for g, (names, es) in GRAPHS.items():
        adj = adj_of(names, es)
        n = len(names)
        want_b = brandes(adj)
        for v in names:
            d = bfs(adj, v)[0]
            r, s = len(d) - 1, sum(d.values())
            want_c = 0.0 if r == 0 else (r / s) * (r / (n - 1))
            assert clo[(g, v)] == pytest.approx(want_c)
            assert bet[(g, v)] == pytest.approx(want_b[v])
    assert bet[("path", "b")] == pytest.approx(1.0) and bet[("path", "a")] == 0.0
    assert clo[("path", "a")] == pytest.approx(2 / 3)


def test_hop_counts_equal_the_searched_levels(spark, graph_frames):
    nodes, edges = graph_frames
    # A node without edges, and numbers spread over many partitions, so that sets span pages.
    nodes = nodes.unionByName(spark.createDataFrame([("g1", "alone")], "graph string, node_id string")).repartition(7)
    hops = gr.hop_counts(nodes, edges)
    got = {(r.graph, r.node_id, r.d): r.met for r in hops.collect()}
    want = {}
    for g, (names, es) in GRAPHS.items():
        adj = adj_of(names, es)
        for v in names:
            for d in bfs(adj, v)[0].values():
                if d:
                    want[(g, v, d)] = want.get((g, v, d), 0) + 1
    assert got == want
    alone = gr.closeness_centrality(nodes, hops).where("node_id = 'alone'").first()
    assert (alone.reachable, alone.closeness) == (0, 0.0)


def test_clustering(graph_frames):
    nodes, edges = graph_frames
    rows = gr.clustering_coefficients(nodes, edges).collect()
    got = {(r.graph, r.node_id): (r.triangles, r.clustering, r.transitivity) for r in rows}
    for g, (names, es) in GRAPHS.items():
        adj = adj_of(names, es)
        tri_total, triples = 0, 0
        for v in names:
            t = sum(1 for a, b in itertools.combinations(sorted(adj[v]), 2) if b in adj[a])
            d = len(adj[v])
            assert got[(g, v)][0] == t
            assert got[(g, v)][1] == pytest.approx(0.0 if d < 2 else 2 * t / (d * (d - 1)))
            tri_total += t
            triples += d * (d - 1) / 2
        want_t = 0.0 if triples == 0 else tri_total / triples
        assert got[(g, names[0])][2] == pytest.approx(want_t)


def test_eigenvector_matches_power_iteration(graph_frames):
    nodes, edges = graph_frames
    got = {(r.graph, r.node_id): (r.eigenvector, r.converged) for r in gr.eigenvector_centrality(nodes, edges, steps_per_round=4).collect()}
    for g, (names, es) in GRAPHS.items():
        ix = {v: i for i, v in enumerate(names)}
        A = np.zeros((len(names), len(names)))
        for a, b in es:
            A[ix[a], ix[b]] = A[ix[b], ix[a]] = 1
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
            assert got[(g, v)][1] == ok
            assert got[(g, v)][0] == pytest.approx(x[ix[v]] if ok else 0.0, rel=1e-6, abs=1e-9)


def test_weighted_shortest_paths(spark):
    rnd = random.Random(5)
    names, es = random_graph(3, n=9, p=0.35)
    w = {(a, b): round(rnd.uniform(1, 5), 3) for a, b in es}
    df = spark.createDataFrame([(a, b, x) for (a, b), x in w.items()], "node_a string, node_b string, travel_time double")
    got = {(r.s, r.t): (r.dist, r.hops) for r in gr.weighted_shortest_paths(df, "travel_time").collect()}
    adj = {v: {} for v in names}
    for (a, b), x in w.items():
        adj[a][b] = x
        adj[b][a] = x
    for s in names:
        best = {s: (0.0, 0)}
        frontier = [s]
        for _ in range(len(names)):
            nxt = []
            for u in list(best):
                for v, x in adj[u].items():
                    cand = (best[u][0] + x, best[u][1] + 1)
                    if v not in best or cand[0] < best[v][0] - 1e-9 or (abs(cand[0] - best[v][0]) <= 1e-9 and cand[1] < best[v][1]):
                        best[v] = cand
                        nxt.append(v)
            if not nxt:
                break
        for t, (d, h) in best.items():
            if t != s:
                assert got[(s, t)][0] == pytest.approx(d)
                assert got[(s, t)][1] == h


def test_modularity_improves(graph_frames):
    nodes, edges = graph_frames
    n = nodes.where("graph = 'g1'")
    e = edges.where("graph = 'g1'")
    single = n.withColumn("community", F.col("node_id"))
    q0 = gr.modularity(e, single).first()["modularity"]
    comm = gr.louvain_communities(n, e)
    q1 = gr.modularity(e, comm).first()["modularity"]
    assert comm.count() == n.count()
    assert q1 >= q0


def test_bucketed_neighbour_equals_plain_window(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(400):
        rows.append((rnd.choice(["k1", "k2", None]), rnd.randint(0, 5 * 86400), i))
    df = spark.createDataFrame(rows, "k string, t long, id long").withColumn("ts", F.timestamp_seconds("t"))
    got = {r.id: (r.next_id, r.prev_id) for r in
           sq.with_neighbour(sq.with_neighbour(df, ["k"], ["ts", "id"], ["id"], "next"), ["k"], ["ts", "id"], ["id"], "prev").collect()}
    for k in ("k1", "k2", None):
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        for j, r in enumerate(seq):
            nxt = seq[j + 1][2] if j + 1 < len(seq) else None
            prv = seq[j - 1][2] if j > 0 else None
            assert got[r[2]] == (nxt, prv)


def test_iterates_take_one_row_per_node_and_step(spark):
    # On a star, the second power of the matrix already links all pairs.
    n, steps = 40, 3
    links = [("g", a, b) for a in range(n) for b in range(n) if a == b or 0 in (a, b)]
    links = spark.createDataFrame(links, "graph string, src long, dst long")
    x = spark.createDataFrame([("g", i, float(i)) for i in range(n)], "graph string, node_id long, x double")
    got = {(r.j, r.node_id): r.y for r in gr._next_iterates(x, links, steps).collect()}
    assert len(got) == n * steps
    matrix = np.eye(n)
    matrix[0] = matrix[:, 0] = 1
    want = np.arange(n, dtype=float)
    for j in range(1, steps + 1):
        want = matrix @ want
        assert [got[(j, i)] for i in range(n)] == want.tolist()
