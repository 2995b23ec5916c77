"""Graph metrics on node and edge DataFrames.

Graphs are ``nodes(graph, node_id)`` and undirected ``edges(graph, node_a,
node_b)`` tables; several graphs share one loop through the ``graph`` key, so
job overhead is paid once for all variants.  Iterative algorithms run one
join per round and cut lineage with ``checkpoint`` in the session's shared
checkpoint folder; only per-graph convergence scalars reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.session import checkpoint_dir
from transitflow.sources.sinks import published


def materialised(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of every undirected edge, self-loops dropped."""
    e = edges.where(F.col("node_a") != F.col("node_b"))
    return (
        e.select("graph", F.col("node_a").alias("src"), F.col("node_b").alias("dst"))
        .unionByName(e.select("graph", F.col("node_b").alias("src"), F.col("node_a").alias("dst")))
        .distinct()
    )


def graph_sizes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    n = nodes.groupBy("graph").agg(F.count(F.lit(1)).alias("nodes"))
    m = (
        adjacency(edges)
        .where(F.col("src") < F.col("dst"))
        .groupBy("graph")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    return n.join(m, "graph", "left").select(
        "graph", "nodes", F.coalesce("edges", F.lit(0)).cast("long").alias("edges")
    )


def graph_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    s = graph_sizes(nodes, edges)
    n, m = F.col("nodes").cast("double"), F.col("edges").cast("double")
    return s.select(
        "graph",
        "nodes",
        "edges",
        F.when(F.col("nodes") < 2, 0.0).otherwise(2 * m / (n * (n - 1))).alias("density"),
        (2 * m / n).alias("avg_degree"),
    )


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    d = adjacency(edges).groupBy("graph", F.col("src").alias("node_id")).agg(
        F.count(F.lit(1)).alias("degree")
    )
    return nodes.join(d, ["graph", "node_id"], "left").select(
        "graph", "node_id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
    )


def degree_centrality(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    n = nodes.groupBy("graph").agg(F.count(F.lit(1)).alias("n"))
    return degrees(nodes, edges).join(n, "graph").select(
        "graph",
        "node_id",
        "degree",
        F.when(F.col("n") <= 1, 0.0).otherwise(F.col("degree") / (F.col("n") - 1)).alias(
            "degree_centrality"
        ),
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Smallest node id of each node's component, and the component size.

    Min-label propagation over edges plus pointer jumping (a node adopts its
    label's label), iterated to a fixed point.
    """
    adj = materialised(adjacency(edges))
    labels = materialised(nodes.select("graph", "node_id", F.col("node_id").alias("label")))
    for _ in range(max_rounds):
        spread = (
            adj.join(labels.withColumnRenamed("node_id", "src"), ["graph", "src"])
            .select("graph", F.col("dst").alias("node_id"), "label")
            .unionByName(labels)
            .groupBy("graph", "node_id")
            .agg(F.min("label").alias("label"))
        )
        hop = labels.select("graph", F.col("node_id").alias("label"), F.col("label").alias("label2"))
        jumped = spread.join(hop, ["graph", "label"], "left").select(
            "graph", "node_id", F.least("label", F.coalesce("label2", "label")).alias("label")
        )
        jumped = materialised(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), ["graph", "node_id"])
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("graph", "label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["graph", "label"]).select(
        "graph", "node_id", F.col("label").alias("component"), "component_size"
    )


def component_counts(components: DataFrame) -> DataFrame:
    return components.groupBy("graph").agg(
        F.count_distinct("component").alias("components"),
        (F.count_distinct("component") == 1).alias("is_connected"),
    )


def clustering_coefficients(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Local clustering, its mean over all nodes, and transitivity.

    Triangles are listed once each by orienting edges from lower to higher
    (degree, id) and closing each oriented wedge; orientation keeps the wedge
    count near O(m^1.5) instead of the sum of squared degrees.
    """
    deg = degrees(nodes, edges)
    adj = adjacency(edges)
    rank = deg.select("graph", F.col("node_id").alias("v"), F.struct("degree", "node_id").alias("r"))
    oriented = (
        adj.join(rank.withColumnRenamed("v", "src").withColumnRenamed("r", "rs"), ["graph", "src"])
        .join(rank.withColumnRenamed("v", "dst").withColumnRenamed("r", "rd"), ["graph", "dst"])
        .where(F.col("rs") < F.col("rd"))
        .select("graph", "src", "dst", "rd")
    )
    o1 = oriented.alias("a")
    o2 = oriented.alias("b")
    wedges = o1.join(
        o2,
        (F.col("a.graph") == F.col("b.graph"))
        & (F.col("a.src") == F.col("b.src"))
        & (F.col("a.rd") < F.col("b.rd")),
    ).select(
        F.col("a.graph").alias("graph"),
        F.col("a.src").alias("u"),
        F.col("a.dst").alias("v"),
        F.col("b.dst").alias("w"),
    )
    closing = oriented.select("graph", F.col("src").alias("v"), F.col("dst").alias("w"))
    tri = wedges.join(closing, ["graph", "v", "w"], "left_semi")
    per_node = (
        tri.select("graph", F.explode(F.array("u", "v", "w")).alias("node_id"))
        .groupBy("graph", "node_id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    local = deg.join(per_node, ["graph", "node_id"], "left").select(
        "graph",
        "node_id",
        "degree",
        F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"),
    )
    local = local.withColumn(
        "clustering",
        F.when(F.col("degree") < 2, 0.0).otherwise(
            2.0 * F.col("triangles") / (F.col("degree") * (F.col("degree") - 1))
        ),
    )
    per_graph = local.groupBy("graph").agg(
        F.avg("clustering").alias("avg_clustering"),
        (F.sum("triangles") / 3).alias("_tri"),
        F.sum(F.col("degree") * (F.col("degree") - 1) / 2).alias("_triples"),
    ).select(
        "graph",
        "avg_clustering",
        F.when(F.col("_triples") == 0, 0.0).otherwise(3 * F.col("_tri") / F.col("_triples")).alias(
            "transitivity"
        ),
    )
    return local.join(per_graph, "graph")


def shortest_path_levels(nodes: DataFrame, edges: DataFrame, sources: DataFrame | None = None):
    """Breadth-first search from every source node of every graph at once.

    Returns the list of level tables ``(graph, s, v, d, sigma)`` where sigma
    counts shortest s-v paths; level 0 holds the sources.  Each level is one
    join of the frontier with the adjacency, minus visited pairs.
    """
    adj = materialised(adjacency(edges))
    src = sources if sources is not None else nodes
    frontier = materialised(
        src.select(
            "graph",
            F.col("node_id").alias("s"),
            F.col("node_id").alias("v"),
            F.lit(0).alias("d"),
            F.lit(1.0).alias("sigma"),
        )
    )
    levels = [frontier]
    visited = frontier.select("graph", "s", "v")
    depth = 0
    while True:
        depth += 1
        step = (
            frontier.join(adj.withColumnRenamed("src", "v"), ["graph", "v"])
            .groupBy("graph", "s", F.col("dst").alias("v"))
            .agg(F.sum("sigma").alias("sigma"))
            .join(visited, ["graph", "s", "v"], "left_anti")
            .select("graph", "s", "v", F.lit(depth).alias("d"), "sigma")
        )
        step = materialised(step)
        if step.limit(1).count() == 0:
            break
        levels.append(step)
        # A union of checkpointed levels: wide but shallow, so no new checkpoint.
        visited = visited.unionByName(step.select("graph", "s", "v"))
        frontier = step
    return levels


def distances(levels) -> DataFrame:
    """How many nodes each source meets at each hop distance, from its levels."""
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.where(F.col("d") > 0).groupBy("graph", F.col("s").alias("node_id"), "d").agg(F.count(F.lit(1)).alias("met"))


def hop_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """How many nodes each node meets at each hop distance.

    Returns ``(graph, node_id, d, met)`` for d >= 1.  Every node keeps the set
    of nodes within d hops as bitmap pages of 32,768 nodes.  One step merges
    the pages of its neighbours into its own; what the set has gained lies
    exactly d hops away.  Only nodes whose set grew send it on, so a round
    costs a page per edge and no row per pair of nodes is ever built.
    """
    adj = materialised(adjacency(edges)).withColumnRenamed("src", "node_id")
    # Stored first: the numbers must not change between rounds.
    numbered = materialised(nodes.select("graph", "node_id").withColumn("_no", F.monotonically_increasing_id()))
    reach = numbered.groupBy("graph", "node_id", F.bitmap_bucket_number("_no").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_no")).alias("bits")
    )
    reach = materialised(reach.withColumn("gained", F.lit(1).cast("long")))
    found = None
    d = 0
    while True:
        d += 1
        sent = (
            reach.where(F.col("gained") > 0)
            .join(adj, ["graph", "node_id"])
            .select("graph", F.col("dst").alias("node_id"), "page", "bits", F.lit(0).cast("long").alias("before"))
        )
        kept = reach.select("graph", "node_id", "page", "bits", F.bitmap_count("bits").alias("before"))
        merged = kept.unionByName(sent).groupBy("graph", "node_id", "page").agg(
            F.bitmap_or_agg("bits").alias("bits"), F.max("before").alias("before")
        )
        reach = materialised(
            merged.select("graph", "node_id", "page", "bits", (F.bitmap_count("bits") - F.col("before")).alias("gained"))
        )
        step = (
            reach.where(F.col("gained") > 0)
            .groupBy("graph", "node_id")
            .agg(F.sum("gained").alias("met"))
            .select("graph", "node_id", F.lit(d).alias("d"), "met")
        )
        step = materialised(step)
        found = step if found is None else found.unionByName(step)
        if step.isEmpty():
            return found


def closeness_centrality(nodes: DataFrame, hops: DataFrame) -> DataFrame:
    """Closeness from the table of ``hop_counts``."""
    n = nodes.groupBy("graph").agg(F.count(F.lit(1)).alias("n"))
    per = hops.groupBy("graph", "node_id").agg(
        F.sum("met").alias("reachable"), F.sum(F.col("d") * F.col("met")).alias("total")
    )
    j = nodes.join(per, ["graph", "node_id"], "left").join(n, "graph")
    r = F.coalesce(F.col("reachable"), F.lit(0)).cast("long")
    return j.select(
        "graph",
        "node_id",
        r.alias("reachable"),
        F.when((r == 0) | (F.col("n") <= 1), 0.0)
        .otherwise((r / F.col("total")) * (r / (F.col("n") - 1)))
        .alias("closeness"),
    )


def betweenness_centrality(nodes: DataFrame, edges: DataFrame, levels, scale: DataFrame | None = None) -> DataFrame:
    """Brandes' accumulation over the BFS levels, deepest level first.

    ``scale`` (graph, factor) multiplies the dependency sums, used when only a
    sample of sources was searched.
    """
    adj = materialised(adjacency(edges))
    deeper = levels[-1].select("graph", "s", "v", "sigma", F.lit(0.0).alias("delta"))
    deps = [deeper]
    for lv in reversed(levels[1:-1]):
        w = deeper.select(
            "graph", "s", F.col("v").alias("w"), F.col("sigma").alias("sigma_w"), F.col("delta").alias("delta_w")
        )
        contrib = (
            lv.join(adj.withColumnRenamed("src", "v").withColumnRenamed("dst", "w"), ["graph", "v"])
            .join(w, ["graph", "s", "w"])
            .groupBy("graph", "s", "v")
            .agg(F.sum(F.col("sigma") / F.col("sigma_w") * (1 + F.col("delta_w"))).alias("delta"))
        )
        cur = lv.join(contrib, ["graph", "s", "v"], "left").select(
            "graph", "s", "v", "sigma", F.coalesce("delta", F.lit(0.0)).alias("delta")
        )
        deeper = materialised(cur)
        deps.append(deeper)
    total = None
    for dp in deps:
        part = dp.where(F.col("s") != F.col("v")).select("graph", "v", "delta")
        total = part if total is None else total.unionByName(part)
    sums = total.groupBy("graph", F.col("v").alias("node_id")).agg(F.sum("delta").alias("dep"))
    n = nodes.groupBy("graph").agg(F.count(F.lit(1)).alias("n"))
    j = nodes.join(sums, ["graph", "node_id"], "left").join(n, "graph")
    if scale is not None:
        j = j.join(scale, "graph", "left")
        dep = F.coalesce("dep", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    else:
        dep = F.coalesce("dep", F.lit(0.0))
    return j.select(
        "graph",
        "node_id",
        F.when(F.col("n") <= 2, 0.0)
        .otherwise(dep / ((F.col("n") - 1) * (F.col("n") - 2)))
        .alias("betweenness"),
    )


def path_metrics(nodes: DataFrame, hops: DataFrame, components: DataFrame) -> DataFrame:
    """Mean path length, diameter and radius from the table of ``hop_counts``."""
    cc = component_counts(components)
    n = nodes.groupBy("graph").agg(F.count(F.lit(1)).alias("n"))
    pairs = hops.groupBy("graph").agg((F.sum(F.col("d") * F.col("met")) / F.sum("met")).alias("avg_path_length"))
    ecc = hops.groupBy("graph", "node_id").agg(F.max("d").alias("ecc"))
    er = ecc.groupBy("graph").agg(F.max("ecc").alias("diameter"), F.min("ecc").alias("radius"))
    j = cc.join(n, "graph").join(pairs, "graph", "left").join(er, "graph", "left")
    ok = F.col("is_connected") & (F.col("n") >= 2)
    return j.select(
        "graph",
        "is_connected",
        F.when(ok, F.col("avg_path_length")).alias("avg_path_length"),
        F.when(ok, F.col("diameter")).cast("int").alias("diameter"),
        F.when(ok, F.col("radius")).cast("int").alias("radius"),
    )


def _next_iterates(x: DataFrame, links: DataFrame, steps: int) -> DataFrame:
    """(A + I)^j x for j = 1..steps as (graph, j, node_id, y).

    ``x`` has (graph, node_id, x), ``links`` the entries of A + I as (graph,
    src, dst).  Every step sums over the links alone, so its cost follows the
    edges and no power of the matrix, which soon links all pairs, is built.
    Earlier iterates travel over each node's link to itself.
    """
    y = x.select("graph", "node_id", F.col("x").alias("y_0"))
    itself = F.col("node_id") == F.col("dst")
    for j in range(1, steps + 1):
        y = (
            y.join(links.withColumnRenamed("src", "node_id"), ["graph", "node_id"])
            .groupBy("graph", F.col("dst").alias("node_id"))
            .agg(
                F.sum(f"y_{j - 1}").alias(f"y_{j}"),
                *[F.sum(F.when(itself, F.col(f"y_{i}"))).alias(f"y_{i}") for i in range(1, j)],
            )
        )
    iterates = F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"y_{j}").alias("y")) for j in range(1, steps + 1)])
    return materialised(y.select("graph", "node_id", F.inline(iterates)))


def eigenvector_centrality(
    nodes: DataFrame, edges: DataFrame, max_iter: int = 1000, tol: float = 1e-6, steps_per_round: int = 16
) -> DataFrame:
    """Power iteration on A + I from x = 1/n, L2-normalised each iteration,
    until the L1 change is below n * tol (per graph) or ``max_iter`` iterations.

    Normalisation is scale-invariant, so the iterate j steps ahead is
    (A + I)^j x / norm.  Each Spark round therefore produces
    ``steps_per_round`` consecutive iterates and their changes, and stops at
    the first iteration that meets the tolerance, exactly as the one-step loop
    would.  A graph that
    does not converge gets zeros.
    """
    adj = adjacency(edges)
    n = materialised(nodes.groupBy("graph").agg(F.count(F.lit(1)).alias("n")))
    sizes = {r["graph"]: r["n"] for r in n.collect()}
    J = max(1, steps_per_round)
    itself = nodes.select("graph", F.col("node_id").alias("src"), F.col("node_id").alias("dst"))
    links = materialised(adj.unionByName(itself))
    x = materialised(nodes.join(n, "graph").select("graph", "node_id", (1.0 / F.col("n")).alias("x")))
    done_at: dict[str, int] = {}
    results: list[DataFrame] = []
    active = set(sizes)
    k = 0
    while active and k < max_iter:
        xa = x.where(F.col("graph").isin(sorted(active)))
        y = _next_iterates(xa, links, J)
        norm = y.groupBy("graph", "j").agg(F.sqrt(F.sum(F.col("y") * F.col("y"))).alias("norm"))
        z = y.join(norm, ["graph", "j"]).select(
            "graph", "j", "node_id", (F.col("y") / F.when(F.col("norm") == 0, 1.0).otherwise(F.col("norm"))).alias("z")
        )
        z = materialised(z.unionByName(xa.select("graph", F.lit(0).alias("j"), "node_id", F.col("x").alias("z"))))
        prev = z.select("graph", (F.col("j") + 1).alias("j"), "node_id", F.col("z").alias("zp"))
        change = (
            z.where(F.col("j") >= 1)
            .join(prev, ["graph", "j", "node_id"])
            .groupBy("graph", "j")
            .agg(F.sum(F.abs(F.col("z") - F.col("zp"))).alias("c"))
        )
        first: dict[str, int] = {}
        for r in change.collect():
            g, j, c = r["graph"], r["j"], r["c"]
            if k + j <= max_iter and c < sizes[g] * tol and (g not in first or j < first[g]):
                first[g] = j
        for g, j in first.items():
            done_at[g] = k + j
            results.append(z.where((F.col("graph") == g) & (F.col("j") == j)).select("graph", "node_id", F.col("z").alias("x")))
        active -= set(first)
        x = materialised(z.where(F.col("j") == J).select("graph", "node_id", F.col("z").alias("x")))
        k += J
    if results:
        final = results[0]
        for r in results[1:]:
            final = final.unionByName(r)
    else:
        final = nodes.select("graph", "node_id", F.lit(0.0).alias("x")).limit(0)
    converged = F.col("graph").isin(sorted(done_at))
    return nodes.join(final, ["graph", "node_id"], "left").select(
        "graph",
        "node_id",
        F.when(converged, F.col("x")).otherwise(0.0).alias("eigenvector"),
        F.coalesce(converged, F.lit(False)).alias("converged"),
    )


def weighted_shortest_paths(
    edges: DataFrame, weight: str, max_rounds: int = 10_000, eps: float = 1e-9, cut_every: int = 4
) -> DataFrame:
    """Least total weight between all connected node pairs, with the fewest
    hops among paths within ``eps`` of the least weight.  ``edges`` are
    undirected (node_a, node_b, weight), weights positive.

    Bellman-Ford from every source at once: each round extends only the
    pairs improved in the previous round by one edge, reduces those
    candidates per pair, and merges the improvements into the current best
    (an anti-join plus a union of the improved pairs).  The round ends when
    nothing improves.
    """
    e = edges.where(F.col("node_a") != F.col("node_b"))
    arcs = materialised(
        e.select(F.col("node_a").alias("u"), F.col("node_b").alias("w"), F.col(weight).alias("wt"))
        .unionByName(e.select(F.col("node_b").alias("u"), F.col("node_a").alias("w"), F.col(weight).alias("wt")))
        .groupBy("u", "w")
        .agg(F.min("wt").alias("wt"))
    )

    def reduce(c: DataFrame) -> DataFrame:
        m = c.groupBy("s", "t").agg(F.min("dist").alias("mind"))
        return (
            c.join(m, ["s", "t"])
            .where(F.col("dist") <= F.col("mind") + eps)
            .groupBy("s", "t")
            .agg(F.min("mind").alias("dist"), F.min("hops").alias("hops"))
        )

    best = materialised(reduce(arcs.select(F.col("u").alias("s"), F.col("w").alias("t"), F.col("wt").alias("dist"), F.lit(1).alias("hops"))))
    changed = best
    for rnd in range(max_rounds):
        cand = (
            changed.join(arcs.withColumnRenamed("u", "t"), "t")
            .select("s", F.col("w").alias("t"), (F.col("dist") + F.col("wt")).alias("dist"), (F.col("hops") + 1).alias("hops"))
            .where(F.col("s") != F.col("t"))
        )
        c = reduce(cand)
        old = best.select("s", "t", F.col("dist").alias("od"), F.col("hops").alias("oh"))
        cmp = c.join(old, ["s", "t"], "left")
        better = F.col("od").isNull() | (F.col("dist") < F.col("od") - eps)
        tie_fewer = (F.abs(F.col("dist") - F.col("od")) <= eps) & (F.col("hops") < F.col("oh"))
        improved = cmp.where(better | tie_fewer).select(
            "s",
            "t",
            F.when(better, F.col("dist")).otherwise(F.least("dist", "od")).alias("dist"),
            "hops",
        )
        changed = materialised(improved)
        if changed.limit(1).count() == 0:
            break
        best = best.join(changed.select("s", "t"), ["s", "t"], "left_anti").unionByName(changed)
        if (rnd + 1) % cut_every == 0:
            best = materialised(best)
    return best


def modularity(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Per graph: Q = sum_c (L_c / m - (D_c / 2m)^2) for undirected edges."""
    adj = adjacency(edges)
    m = adj.groupBy("graph").agg((F.count(F.lit(1)) / 2).alias("m"))
    c = communities.select("graph", "node_id", "community")
    deg = adj.groupBy("graph", F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("k"))
    dc = c.join(deg, ["graph", "node_id"], "left").groupBy("graph", "community").agg(F.sum(F.coalesce("k", F.lit(0))).alias("D"))
    inner = (
        adj.join(c.withColumnRenamed("node_id", "src").withColumnRenamed("community", "cs"), ["graph", "src"])
        .join(c.withColumnRenamed("node_id", "dst").withColumnRenamed("community", "cd"), ["graph", "dst"])
        .where(F.col("cs") == F.col("cd"))
        .groupBy("graph", F.col("cs").alias("community"))
        .agg((F.count(F.lit(1)) / 2).alias("L"))
    )
    per = dc.join(inner, ["graph", "community"], "left").join(m, "graph")
    return per.groupBy("graph").agg(
        F.sum(F.coalesce("L", F.lit(0.0)) / F.col("m") - F.pow(F.col("D") / (2 * F.col("m")), 2)).alias("modularity")
    )


def _as_table(df: DataFrame) -> DataFrame:
    """``df`` written and read back.  Unlike a checkpoint, a table has its true
    size, so joins over many rounds don't add up to ever larger estimates."""
    return published(df, "communities")


def _partition_quality(arcs: DataFrame, communities: DataFrame, total: float) -> float:
    """Modularity of a weighted graph given as arcs in both directions."""
    own = communities.select("graph", "node_id", "community")
    source = own.select("graph", F.col("node_id").alias("src"), F.col("community").alias("cs"))
    target = own.select("graph", F.col("node_id").alias("dst"), F.col("community").alias("cd"))
    per = (
        arcs.join(source, ["graph", "src"])
        .join(target, ["graph", "dst"])
        .groupBy("graph", "cs")
        .agg(F.sum("weight").alias("all"), F.sum(F.when(F.col("cs") == F.col("cd"), F.col("weight")).otherwise(0.0)).alias("inside"))
    )
    return per.agg(F.sum(F.col("inside") / total - F.pow(F.col("all") / total, 2))).first()[0] or 0.0


def _moved_communities(nodes: DataFrame, arcs: DataFrame, total: float, seed: int) -> DataFrame:
    """Local moving: each node may join the neighbouring community that raises
    modularity most.

    In a round only half of the nodes move (by a hash that differs between
    rounds), so neighbours don't swap back and forth.  A round counts only if
    modularity rises; after three that don't, the partition stands.
    """
    own = _as_table(nodes.select("graph", "node_id", F.col("node_id").alias("community")))
    degree = _as_table(arcs.groupBy("graph", F.col("src").alias("node_id")).agg(F.sum("weight").alias("k")))
    apart = arcs.where("src <> dst")
    quality, rounds, stale = _partition_quality(arcs, own, total), 0, 0
    while stale < 3:
        rounds += 1
        ranked = own.join(degree, ["graph", "node_id"])
        size = ranked.groupBy("graph", "community").agg(F.sum("k").alias("size"))
        links = (
            apart.join(own.select("graph", F.col("node_id").alias("dst"), "community"), ["graph", "dst"])
            .groupBy("graph", F.col("src").alias("node_id"), "community")
            .agg(F.sum("weight").alias("links"))
        )
        stay = ranked.select("graph", "node_id", "community", F.lit(0.0).alias("links"))
        options = (
            links.unionByName(stay)
            .groupBy("graph", "node_id", "community")
            .agg(F.sum("links").alias("links"))
            .join(size, ["graph", "community"])
            .join(ranked.select("graph", "node_id", "k", F.col("community").alias("now")), ["graph", "node_id"])
        )
        here = F.col("community") == F.col("now")
        others = F.col("size") - F.when(here, F.col("k")).otherwise(0.0)
        gain = F.round(F.col("links") - others * F.col("k") / total, 9)
        best = options.groupBy("graph", "node_id").agg(F.max_by("community", F.struct(gain, here, "community")).alias("best"))
        may_move = F.pmod(F.xxhash64("node_id", F.lit(seed + rounds)), F.lit(2)) == 0
        proposal = _as_table(
            own.join(best, ["graph", "node_id"], "left").select(
                "graph", "node_id", F.when(may_move, F.coalesce("best", "community")).otherwise(F.col("community")).alias("community")
            )
        )
        new_quality = _partition_quality(arcs, proposal, total)
        if new_quality > quality + 1e-12:
            own, quality, stale = proposal, new_quality, 0
        else:
            stale += 1
    return own


def louvain_communities(nodes: DataFrame, edges: DataFrame, seed: int = 7) -> DataFrame:
    """Communities of one graph by modularity (Louvain, Blondel et al. 2008).

    Nodes move between communities, then every community becomes one node of a
    smaller weighted graph, whose nodes move again, until none does.  Nodes
    without edges stay alone.
    """
    arcs = _as_table(adjacency(edges).groupBy("graph", "src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    total = arcs.agg(F.sum("weight")).first()[0]
    found = _as_table(nodes.select("graph", "node_id", F.col("node_id").alias("community")))
    while total:
        level = arcs.select("graph", F.col("src").alias("node_id")).distinct()
        joined = _moved_communities(level, arcs, total, seed)
        if joined.where("community <> node_id").isEmpty():
            break
        larger = joined.select("graph", F.col("node_id").alias("community"), F.col("community").alias("larger"))
        found = _as_table(
            found.join(larger, ["graph", "community"], "left").select("graph", "node_id", F.coalesce("larger", "community").alias("community"))
        )
        end = lambda side: larger.select("graph", F.col("community").alias(side), F.col("larger").alias(f"new_{side}"))
        arcs = _as_table(
            arcs.join(end("src"), ["graph", "src"])
            .join(end("dst"), ["graph", "dst"])
            .groupBy("graph", F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
            .agg(F.sum("weight").alias("weight"))
        )
    return found
