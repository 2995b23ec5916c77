"""Stop networks built from observed vehicle movements.

A connection is two consecutive pings of one vehicle on one route whose stop
sequences map to stops of the route.  Connections become an undirected stop
graph (``base``) and one graph per daypart.  Graph metrics live in
``transitflow.operators.graph``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.calendar import daypart
from transitflow.operators.sequence import with_neighbour
from transitflow.sources.tables import broadcast_if_small

# Routes are a dimension; beyond this many rows the route join shuffles.
ROUTE_BROADCAST_ROWS = 1_000_000


def _stop_at(stop_ids, seq) -> F.Column:
    return F.when(
        seq.isNotNull() & (seq >= 1) & (seq <= F.size(stop_ids)),
        F.try_element_at(stop_ids, seq),
    )


def route_connections(pings: DataFrame, routes: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Consecutive ping pairs per (vehicle, route) mapped to stop ids.

    ``partition`` adds keys that split the series (for example a daypart), so
    pairs never span them.
    """
    extra = list(partition or [])
    p = pings.where(F.col("route_id").isNotNull()).select(
        *extra,
        "ping_id",
        "vehicle_id",
        "route_id",
        "ts",
        "stop_sequence",
        F.col("speed").cast("double").alias("speed"),
        "occupancy_level",
    )
    paired = with_neighbour(
        p,
        keys=extra + ["vehicle_id", "route_id"],
        order=["ts", "ping_id"],
        cols=["ts", "stop_sequence"],
        direction="next",
    )
    paired = paired.where(
        F.col("stop_sequence").isNotNull()
        & F.col("next_stop_sequence").isNotNull()
        & (F.col("next_ts") > F.col("ts"))
    )
    r = broadcast_if_small(routes.select("route_id", "stop_ids"), ROUTE_BROADCAST_ROWS)
    j = paired.join(r, "route_id")
    out = j.select(
        *extra,
        "ping_id",
        "vehicle_id",
        "route_id",
        _stop_at(F.col("stop_ids"), F.col("stop_sequence")).alias("from_stop"),
        _stop_at(F.col("stop_ids"), F.col("next_stop_sequence")).alias("to_stop"),
        ((F.unix_micros("next_ts") - F.unix_micros("ts")) / 1e6).alias("travel_time"),
        "speed",
        "occupancy_level",
        "ts",
    )
    return out.where(F.col("from_stop").isNotNull() & F.col("to_stop").isNotNull())


def base_network(connections: DataFrame) -> DataFrame:
    """One undirected edge per observed stop pair: routes, mean time, count."""
    c = connections.where(F.col("from_stop") != F.col("to_stop"))
    return c.groupBy(
        F.least("from_stop", "to_stop").alias("node_a"),
        F.greatest("from_stop", "to_stop").alias("node_b"),
    ).agg(
        F.sort_array(F.collect_set("route_id")).alias("routes"),
        F.avg("travel_time").alias("travel_time"),
        F.count(F.lit(1)).alias("connections"),
    )


def temporal_networks(pings: DataFrame, routes: DataFrame, stops: DataFrame) -> DataFrame:
    """One graph per daypart from that daypart's pings only; both ends must be
    known stops; attributes from the last connection in (vehicle, route, ts,
    ping) order."""
    p = pings.withColumn("graph", daypart("ts"))
    conns = route_connections(p, routes, partition=["graph"])
    known = stops.select(F.col("stop_id")).distinct()
    conns = (
        conns.where(F.col("from_stop") != F.col("to_stop"))
        .join(known.withColumnRenamed("stop_id", "from_stop"), "from_stop", "left_semi")
        .join(known.withColumnRenamed("stop_id", "to_stop"), "to_stop", "left_semi")
    )
    return conns.groupBy(
        "graph",
        F.least("from_stop", "to_stop").alias("node_a"),
        F.greatest("from_stop", "to_stop").alias("node_b"),
    ).agg(
        F.max_by(
            F.struct("travel_time", "route_id"), F.struct("vehicle_id", "route_id", "ts", "ping_id")
        ).alias("last"),
        F.count(F.lit(1)).alias("connections"),
    ).select("graph", "node_a", "node_b", "last.route_id", "last.travel_time", "connections")


def weighted_networks(base: DataFrame, od: DataFrame) -> DataFrame:
    """Time, flow and combined weights of base edges; flow sums both directions."""
    flows = od.select(
        F.least("origin_stop_id", "destination_stop_id").alias("node_a"),
        F.greatest("origin_stop_id", "destination_stop_id").alias("node_b"),
        "passengers",
    ).groupBy("node_a", "node_b").agg(F.sum("passengers").alias("passenger_flow"))
    j = base.join(flows, ["node_a", "node_b"], "left")
    pf = F.coalesce(F.col("passenger_flow"), F.lit(0)).cast("long")
    fw = F.when(pf == 0, F.lit(1.0)).otherwise(pf.cast("double"))
    return j.select(
        "node_a",
        "node_b",
        F.col("travel_time").alias("time_weight"),
        pf.alias("passenger_flow"),
        fw.alias("flow_weight"),
        (0.6 * F.col("travel_time") + 0.4 * fw).alias("combined_weight"),
    )


def graph_tables(base: DataFrame, temporal: DataFrame, stops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Node and undirected-edge tables of all graphs: 'base' (all stops plus
    edge ends) and each daypart (its edge ends)."""
    base_edges = base.select(F.lit("base").alias("graph"), "node_a", "node_b")
    edges = base_edges.unionByName(temporal.select("graph", "node_a", "node_b"))
    ends = edges.select("graph", F.col("node_a").alias("node_id")).unionByName(
        edges.select("graph", F.col("node_b").alias("node_id"))
    )
    nodes = ends.unionByName(
        stops.select(F.lit("base").alias("graph"), F.col("stop_id").alias("node_id"))
    ).distinct()
    return nodes, edges


# DuckDB reference queries.
ROUTE_CONNECTIONS_SQL = """
WITH p AS (SELECT ping_id, vehicle_id, route_id, ts, stop_sequence, CAST(speed AS DOUBLE) AS speed, occupancy_level,
                  lead(ts) OVER w AS nts, lead(stop_sequence) OVER w AS nseq
           FROM gps_pings WHERE route_id IS NOT NULL
           WINDOW w AS (PARTITION BY vehicle_id, route_id ORDER BY ts, ping_id))
SELECT p.ping_id, p.vehicle_id, p.route_id,
       r.stop_ids[p.stop_sequence] AS from_stop, r.stop_ids[p.nseq] AS to_stop,
       (epoch_us(nts) - epoch_us(ts)) / 1e6 AS travel_time, p.speed, p.occupancy_level, p.ts
FROM p JOIN routes r ON r.route_id = p.route_id
WHERE p.stop_sequence IS NOT NULL AND p.nseq IS NOT NULL AND p.nts > p.ts
  AND p.stop_sequence BETWEEN 1 AND len(r.stop_ids) AND p.nseq BETWEEN 1 AND len(r.stop_ids)
"""

BASE_NETWORK_SQL = f"""
SELECT least(from_stop, to_stop) AS node_a, greatest(from_stop, to_stop) AS node_b,
       list_sort(list(DISTINCT route_id)) AS routes, avg(travel_time) AS travel_time, count(*) AS connections
FROM ({ROUTE_CONNECTIONS_SQL}) c WHERE from_stop <> to_stop GROUP BY 1, 2
"""

TEMPORAL_NETWORKS_SQL = """
WITH g AS (SELECT *, CASE WHEN hour(ts) >= 7 AND hour(ts) < 10 THEN 'morning_rush'
                          WHEN hour(ts) >= 10 AND hour(ts) < 16 THEN 'midday'
                          WHEN hour(ts) >= 16 AND hour(ts) < 20 THEN 'evening_rush' ELSE 'night' END AS graph
           FROM gps_pings WHERE route_id IS NOT NULL),
p AS (SELECT *, lead(ts) OVER w AS nts, lead(stop_sequence) OVER w AS nseq FROM g
      WINDOW w AS (PARTITION BY graph, vehicle_id, route_id ORDER BY ts, ping_id)),
c AS (SELECT p.graph, p.vehicle_id, p.route_id, p.ts, p.ping_id,
             r.stop_ids[p.stop_sequence] AS f, r.stop_ids[p.nseq] AS t,
             (epoch_us(nts) - epoch_us(p.ts)) / 1e6 AS travel_time
      FROM p JOIN routes r ON r.route_id = p.route_id
      WHERE p.stop_sequence IS NOT NULL AND p.nseq IS NOT NULL AND p.nts > p.ts
        AND p.stop_sequence BETWEEN 1 AND len(r.stop_ids) AND p.nseq BETWEEN 1 AND len(r.stop_ids)),
k AS (SELECT * FROM c WHERE f <> t AND f IN (SELECT stop_id FROM stops) AND t IN (SELECT stop_id FROM stops))
SELECT graph, least(f, t) AS node_a, greatest(f, t) AS node_b,
       arg_max(route_id, (vehicle_id, route_id, ts, ping_id)) AS route_id,
       arg_max(travel_time, (vehicle_id, route_id, ts, ping_id)) AS travel_time,
       count(*) AS connections
FROM k GROUP BY 1, 2, 3
"""



GRAPH_SUMMARY_SQL = f"""
WITH e AS (SELECT 'base' AS graph, node_a, node_b FROM ({BASE_NETWORK_SQL}) b
           UNION ALL SELECT graph, node_a, node_b FROM ({TEMPORAL_NETWORKS_SQL}) t),
n AS (SELECT graph, node_a AS node_id FROM e UNION SELECT graph, node_b FROM e
      UNION SELECT 'base', stop_id FROM stops),
nc AS (SELECT graph, count(*) AS nodes FROM n GROUP BY 1),
ec AS (SELECT graph, count(*) AS edges FROM e GROUP BY 1)
SELECT nc.graph, nc.nodes, coalesce(ec.edges, 0) AS edges,
       CASE WHEN nodes < 2 THEN 0.0 ELSE 2.0 * coalesce(edges, 0) / (nodes * (nodes - 1)) END AS density,
       2.0 * coalesce(edges, 0) / nodes AS avg_degree
FROM nc LEFT JOIN ec USING (graph)
"""

DEGREE_CENTRALITY_SQL = f"""
WITH e AS (SELECT 'base' AS graph, node_a, node_b FROM ({BASE_NETWORK_SQL}) b
           UNION ALL SELECT graph, node_a, node_b FROM ({TEMPORAL_NETWORKS_SQL}) t),
n AS (SELECT graph, node_a AS node_id FROM e UNION SELECT graph, node_b FROM e
      UNION SELECT 'base', stop_id FROM stops),
d AS (SELECT graph, x AS node_id, count(*) AS degree FROM
        (SELECT graph, node_a AS x FROM e UNION ALL SELECT graph, node_b FROM e) GROUP BY 1, 2),
nc AS (SELECT graph, count(*) AS n FROM n GROUP BY 1)
SELECT n.graph, n.node_id, coalesce(d.degree, 0) AS degree,
       CASE WHEN nc.n <= 1 THEN 0.0 ELSE coalesce(d.degree, 0) / (nc.n - 1) END AS degree_centrality
FROM n JOIN nc USING (graph) LEFT JOIN d ON d.graph = n.graph AND d.node_id = n.node_id
"""


def stop_arrivals(pings: DataFrame, routes: DataFrame) -> DataFrame:
    """A vehicle arrives at a route stop on the first ping of each run of
    pings with that stop sequence (per vehicle and route, in time order)."""
    p = pings.where(F.col("route_id").isNotNull()).select("ping_id", "vehicle_id", "route_id", "ts", "stop_sequence")
    prev = with_neighbour(p, ["vehicle_id", "route_id"], ["ts", "ping_id"], ["stop_sequence"], "prev")
    arrivals = prev.where(
        F.col("stop_sequence").isNotNull()
        & (F.col("prev_stop_sequence").isNull() | (F.col("prev_stop_sequence") != F.col("stop_sequence")))
    )
    r = broadcast_if_small(routes.select("route_id", "stop_ids"), ROUTE_BROADCAST_ROWS)
    return arrivals.join(r, "route_id").select(
        "ping_id", "vehicle_id", "route_id", _stop_at(F.col("stop_ids"), F.col("stop_sequence")).alias("stop_id"), "ts"
    ).where(F.col("stop_id").isNotNull())


def headway_regularity(arrivals: DataFrame, break_s: int = 7200) -> DataFrame:
    """Per route stop: arrivals, and the mean, spread and coefficient of
    variation of the gaps between successive arrivals.  ``breaks`` counts the
    gaps above ``break_s`` seconds, which are in those figures too."""
    gaps = with_neighbour(arrivals, ["route_id", "stop_id"], ["ts", "ping_id"], ["ts"], "prev")
    g = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6
    gaps = gaps.withColumn("headway", F.when(F.col("prev_ts").isNotNull(), g))
    out = gaps.groupBy("route_id", "stop_id").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count("headway").alias("headways"),
        F.count_if(F.col("headway") > break_s).alias("breaks"),
        F.avg("headway").alias("avg_headway_s"),
        F.stddev_samp("headway").alias("std_headway_s"),
    )
    return out.withColumn(
        "headway_cv", F.when(F.col("avg_headway_s") > 0, F.col("std_headway_s") / F.col("avg_headway_s"))
    )


# DuckDB reference query for ``headway_regularity`` over ``gps_pings`` and ``routes``.
HEADWAY_REGULARITY_SQL = """
WITH p AS (SELECT ping_id, vehicle_id, route_id, ts, stop_sequence,
                  lag(stop_sequence) OVER (PARTITION BY vehicle_id, route_id ORDER BY ts, ping_id) AS prev_seq
           FROM gps_pings WHERE route_id IS NOT NULL),
a AS (SELECT p.ping_id, p.route_id, r.stop_ids[p.stop_sequence] AS stop_id, p.ts
      FROM p JOIN routes r ON r.route_id = p.route_id
      WHERE p.stop_sequence IS NOT NULL AND (p.prev_seq IS NULL OR p.prev_seq <> p.stop_sequence)
        AND p.stop_sequence BETWEEN 1 AND len(r.stop_ids)),
g AS (SELECT route_id, stop_id,
             (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY route_id, stop_id ORDER BY ts, ping_id))) / 1e6 AS gap
      FROM a),
h AS (SELECT route_id, stop_id, gap AS headway FROM g)
SELECT route_id, stop_id, count(*) AS arrivals, count(headway) AS headways,
       count(*) FILTER (WHERE headway > 7200) AS breaks, avg(headway) AS avg_headway_s,
       stddev_samp(headway) AS std_headway_s,
       CASE WHEN avg(headway) > 0 THEN stddev_samp(headway) / avg(headway) END AS headway_cv
FROM h GROUP BY 1, 2
"""
