"""Fuel levels of fleet snapshots, and communities found by contraction."""

import random
from transitflow.operators import graph as gr
from transitflow.operators.sequence import as_of_join
from transitflow.plans import model_jobs
from transitflow.sources.tables import read_table

FUEL_SQL = """
SELECT f.vehicle_id, f.snapshot, r.fuel_level
FROM fleet f ASOF LEFT JOIN (
  SELECT vehicle_id, ts, max(fuel_level)::DOUBLE AS fuel_level FROM fuel_readings WHERE fuel_level BETWEEN 0 AND 100 GROUP BY ALL
) r ON f.vehicle_id = r.vehicle_id AND f.snapshot >= r.ts
"""


def test_values_are_carried_over_days(spark):
    known = [("a", "2025-03-01 10:00:00", 5), ("a", "2025-03-01 09:00:00", 7), ("a", "2025-03-05 00:00:00", 9), ("a", "2025-03-06 08:00:00", None)]
    asked = [("a", t, 0) for t in ("2025-03-01 08:00:00", "2025-03-01 10:00:00", "2025-03-04 12:00:00", "2025-03-05 00:00:00", "2025-03-09 00:00:00")]
    frame = lambda rows: spark.createDataFrame(rows, "k string, t string, v int").withColumn("t", gr.F.to_timestamp("t"))
    got = as_of_join(frame([*asked, ("b", asked[0][1], 0)]).drop("v"), frame(known), "k", "t", "t", "v").orderBy("k", "t").collect()
    assert [r["v"] for r in got] == [None, 5, 5, 9, 9, None]


def test_service_scores_use_fuel(spark, odd):
    scores = model_jobs.system_score(spark, odd).collect()
    assert scores and any(r["mean_fuel"] is not None for r in scores)
    for r in scores:
        waiting = 2.0 if r["total_waiting"] < 50 else -1.0 if r["total_waiting"] > 200 else 0.0
        assert abs(r["score"] - waiting - 0.5 * ((r["mean_fuel"] or 0) > 50) - r["occupied_share"]) < 1e-9


def test_planted_communities_are_found(spark):
    # A ring of dense groups, made up for the test.
    rng = random.Random(2)
    group = {f"n{i:02d}": i // 8 for i in range(48)}
    names = list(group)
    pairs = {(a, b) for a in names for b in names if a < b and group[a] == group[b] and rng.random() < 0.8}
    pairs |= {(names[8 * g], names[(8 * g + 9) % 48]) for g in range(6)}
    edges = spark.createDataFrame([("g", *sorted(p)) for p in pairs], "graph string, node_a string, node_b string")
    nodes = spark.createDataFrame([("g", n) for n in [*names, "alone"]], "graph string, node_id string")
    found = gr.louvain_communities(nodes, edges)
    got = {r["node_id"]: r["community"] for r in found.collect()}
    assert len(got) == 49 and len(set(got.values())) == 7
    assert all((got[a] == got[b]) == (group[a] == group[b]) for a in names for b in names)
