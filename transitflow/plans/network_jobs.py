"""Jobs over the stop networks: construction and graph metrics.

All variants ('base' and the four dayparts) are computed together where a
query covers several graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.operators import dedupe as dd
from transitflow.operators import flows as fl
from transitflow.operators import graph as gr
from transitflow.operators import network as nw
from transitflow.sources.tables import read_table


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _base(spark: SparkSession, d: str) -> DataFrame:
    return nw.base_network(nw.route_connections(_t(spark, d, "gps_pings"), _t(spark, d, "routes")))


def _graphs(spark: SparkSession, d: str, only_base: bool = False) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges, built once: metrics read them many times over."""
    stops = _t(spark, d, "stops")
    base = _base(spark, d)
    if only_base:
        temporal = base.limit(0).select(
            F.lit("x").alias("graph"), "node_a", "node_b"
        )
    else:
        temporal = nw.temporal_networks(_t(spark, d, "gps_pings"), _t(spark, d, "routes"), stops)
    nodes, edges = nw.graph_tables(base, temporal, stops)
    return gr.materialised(nodes), gr.materialised(edges)


def route_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.route_connections(_t(spark, tables_dir, "gps_pings"), _t(spark, tables_dir, "routes"))


def base_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _base(spark, tables_dir)


def temporal_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nw.temporal_networks(
        _t(spark, tables_dir, "gps_pings"), _t(spark, tables_dir, "routes"), _t(spark, tables_dir, "stops")
    )


def weighted_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    fares = dd.fare_store(_t(spark, tables_dir, "fare_taps"))
    return nw.weighted_networks(_base(spark, tables_dir), fl.od_matrix(fl.od_trips(fares)))


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.graph_summary(*_graphs(spark, tables_dir))


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.connected_components(*_graphs(spark, tables_dir))


def clustering_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.clustering_coefficients(*_graphs(spark, tables_dir))


def degree_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.degree_centrality(*_graphs(spark, tables_dir))


def closeness_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graphs(spark, tables_dir)
    return gr.closeness_centrality(nodes, gr.hop_counts(nodes, edges))


def betweenness_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graphs(spark, tables_dir)
    return gr.betweenness_centrality(nodes, edges, gr.shortest_path_levels(nodes, edges))


def betweenness_sampled(spark: SparkSession, tables_dir: str, k: int = 200, seed: int = 42) -> DataFrame:
    """Betweenness of the base graph from ``k`` seeded random sources, scaled by n / k."""
    nodes, edges = _graphs(spark, tables_dir, only_base=True)
    nodes = nodes.where(F.col("graph") == "base")
    sources = nodes.orderBy(F.xxhash64("node_id", F.lit(seed)), "node_id").limit(k)
    n = nodes.groupBy("graph").agg(F.count(F.lit(1)).alias("n"))
    kk = sources.groupBy("graph").agg(F.count(F.lit(1)).alias("k"))
    scale = n.join(kk, "graph").select("graph", (F.col("n") / F.col("k")).alias("factor"))
    levels = gr.shortest_path_levels(nodes, edges, sources=sources)
    return gr.betweenness_centrality(nodes, edges, levels, scale=scale).select("node_id", "betweenness")


def eigenvector_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.eigenvector_centrality(*_graphs(spark, tables_dir))


def path_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graphs(spark, tables_dir)
    return gr.path_metrics(nodes, gr.hop_counts(nodes, edges), gr.connected_components(nodes, edges))


def _node_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graphs(spark, tables_dir, only_base=True)
    nodes = nodes.where(F.col("graph") == "base")
    levels = gr.shortest_path_levels(nodes, edges)
    dist = gr.distances(levels)
    deg = gr.degree_centrality(nodes, edges)
    bet = gr.betweenness_centrality(nodes, edges, levels)
    clo = gr.closeness_centrality(nodes, dist)
    eig = gr.eigenvector_centrality(nodes, edges)
    clu = gr.clustering_coefficients(nodes, edges)
    stops = _t(spark, tables_dir, "stops").select(
        F.col("stop_id").alias("node_id"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )
    keys = ["graph", "node_id"]
    return (
        deg.join(bet, keys)
        .join(clo.select(*keys, "closeness"), keys)
        .join(eig.select(*keys, "eigenvector"), keys)
        .join(clu.select(*keys, "clustering"), keys)
        .join(stops, "node_id", "left")
        .select(
            "node_id",
            "degree",
            "degree_centrality",
            "betweenness",
            "closeness",
            "eigenvector",
            "clustering",
            "latitude",
            "longitude",
        )
    )


def node_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _node_features(spark, tables_dir)


def critical_nodes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most central base-graph nodes under four measures."""
    nf = _node_features(spark, tables_dir)
    measures = ["degree_centrality", "betweenness", "closeness", "eigenvector"]
    long = nf.select(
        "node_id",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
        ).alias("m"),
    ).select("node_id", "m.measure", "m.value")
    # Eigenvector values within 1e-9 are ties, broken by node id.
    sort_value = F.when(F.col("measure") == "eigenvector", F.bround("value", 9)).otherwise(F.col("value"))
    w = Window.partitionBy("measure").orderBy(sort_value.desc(), F.col("node_id").asc())
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("measure", "rank", "node_id", "value")
    )


def network_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, edges = _graphs(spark, tables_dir)
    summary = gr.graph_summary(nodes, edges)
    comps = gr.connected_components(nodes, edges)
    counts = gr.component_counts(comps)
    clu = gr.clustering_coefficients(nodes, edges).select("graph", "avg_clustering", "transitivity").distinct()
    paths = gr.path_metrics(nodes, gr.hop_counts(nodes, edges), comps).drop("is_connected")
    names = _t(spark, tables_dir, "stops").select(F.col("stop_id").alias("node_id"), F.col("name"))
    deg = gr.degrees(nodes, edges).join(names, "node_id", "left")
    top = deg.groupBy("graph").agg(
        F.slice(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        (-F.col("degree")).alias("nd"),
                        F.col("node_id"),
                        F.coalesce(F.col("name"), F.col("node_id")).alias("label"),
                    )
                )
            ),
            1,
            3,
        ).alias("top")
    ).select("graph", F.transform("top", lambda s: s["label"]).alias("top_stops"))
    return (
        summary.join(counts, "graph")
        .join(clu, "graph")
        .join(paths, "graph")
        .join(top, "graph", "left")
        .select(
            "graph",
            "nodes",
            "edges",
            "density",
            "avg_degree",
            F.col("components").cast("long").alias("components"),
            "is_connected",
            "avg_clustering",
            "transitivity",
            "avg_path_length",
            "diameter",
            "radius",
            "top_stops",
        )
    )


def network_robustness(spark: SparkSession, tables_dir: str, steps: int = 5, seed: int = 42) -> DataFrame:
    """Components of the base graph after removing its top-degree nodes
    cumulatively, and after removing ``steps`` seeded random nodes."""
    nodes, edges = _graphs(spark, tables_dir, only_base=True)
    nodes = nodes.where(F.col("graph") == "base")
    edges = edges.where(F.col("graph") == "base")
    deg = gr.degrees(nodes, edges)
    ranked = deg.orderBy(F.col("degree").desc(), F.col("node_id").asc()).limit(steps).withColumn(
        "r", F.row_number().over(Window.orderBy(F.col("degree").desc(), F.col("node_id").asc()))
    )
    grid = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("step"))
    targeted = grid.join(ranked, F.col("r") <= F.col("step")).select(
        F.lit("targeted").alias("scenario"), "step", "node_id"
    )
    random_pick = nodes.orderBy(F.xxhash64("node_id", F.lit(seed)), "node_id").limit(steps).select(
        F.lit("random").alias("scenario"), F.lit(1).alias("step"), "node_id"
    )
    removed = targeted.unionByName(random_pick).withColumn(
        "graph", F.concat_ws(":", "scenario", F.col("step").cast("string"))
    )
    scen = removed.select("graph", "scenario", "step").distinct()
    s_nodes = (
        scen.join(nodes.select("node_id"))
        .join(removed.select("graph", "node_id"), ["graph", "node_id"], "left_anti")
        .select("graph", "node_id")
    )
    drop = removed.select("graph", F.col("node_id").alias("x"))
    s_edges = (
        scen.join(edges.select("node_a", "node_b"))
        .join(drop, (drop.graph == scen.graph) & ((drop.x == F.col("node_a")) | (drop.x == F.col("node_b"))), "left_anti")
        .select(scen.graph.alias("graph"), "node_a", "node_b")
    )
    all_nodes = s_nodes.unionByName(nodes.select("graph", "node_id"))
    all_edges = s_edges.unionByName(edges.select("graph", "node_a", "node_b"))
    counts = gr.component_counts(gr.connected_components(all_nodes, all_edges))
    c0 = counts.where(F.col("graph") == "base").select(F.col("components").alias("c0"))
    lists = removed.groupBy("graph", "scenario", "step").agg(F.sort_array(F.collect_list("node_id")).alias("removed"))
    return (
        lists.join(counts, "graph", "left")
        .crossJoin(F.broadcast(c0))
        .select(
            "scenario",
            "step",
            "removed",
            F.coalesce("components", F.lit(0)).cast("long").alias("components"),
            (F.coalesce("components", F.lit(0)) / F.col("c0")).alias("ratio"),
        )
    )


def fastest_paths(spark: SparkSession, tables_dir: str, requests=None) -> DataFrame:
    """Least travel time and fewest hops among fastest paths, for requested
    (origin, destination) pairs or all ordered pairs."""
    best = gr.weighted_shortest_paths(_base(spark, tables_dir), "travel_time")
    out = best.select(
        F.col("s").alias("origin"),
        F.col("t").alias("destination"),
        F.col("dist").alias("travel_time"),
        F.col("hops").cast("int").alias("hops"),
    ).where(F.col("origin") != F.col("destination"))
    if requests is not None:
        req = spark.createDataFrame(list(requests), "origin string, destination string")
        out = out.join(req, ["origin", "destination"], "left_semi")
    return out


def detect_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base-graph nodes with their community and the partition's modularity."""
    nodes, edges = _graphs(spark, tables_dir, only_base=True)
    nodes = nodes.where(F.col("graph") == "base")
    edges = edges.where(F.col("graph") == "base")
    comm = gr.louvain_communities(nodes, edges)
    sizes = comm.groupBy("graph", "community").agg(F.count(F.lit(1)).alias("community_size"))
    q = gr.modularity(edges, comm)
    return comm.join(sizes, ["graph", "community"]).join(q, "graph", "left").select(
        "node_id", "community", "community_size", "modularity"
    )


def headway_regularity(spark: SparkSession, tables_dir: str, break_s: int = 7200) -> DataFrame:
    """Per route stop: arrivals and the regularity of the gaps between them."""
    arrivals = nw.stop_arrivals(_t(spark, tables_dir, "gps_pings"), _t(spark, tables_dir, "routes"))
    return nw.headway_regularity(arrivals, break_s)
