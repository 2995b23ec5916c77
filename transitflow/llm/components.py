"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.llm.common import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node on an edge ``a``, ``b`` (long ids).

    Each round points every node to the smallest id next to it, follows that
    pointer once more, and merges nodes that point to the same one, so the
    graph shrinks until no edge is left.  Stars, which near-duplicate buckets
    are, vanish in a round or two.  All steps are aggregations and joins on a
    node id; nothing is collected.
    """
    rounds = []
    edges = stored(edges.where("a <> b").distinct(), "edges")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
            "node", F.least("node", "b").alias("next")
        )
        nearest = stored(nearest, "pointers")
        further = nearest.select(F.col("node").alias("next"), F.col("next").alias("after"))
        pointers = stored(nearest.join(further, "next").select("node", F.col("after").alias("next")), "pointers")
        rounds.append(pointers)
        first = pointers.select(F.col("node").alias("a"), F.col("next").alias("x"))
        second = pointers.select(F.col("node").alias("b"), F.col("next").alias("y"))
        edges = stored(
            edges.join(first, "a").join(second, "b").where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(),
            "edges",
        )
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[0].select("node", F.col("next").alias("root"))
    for pointers in rounds[1:]:
        later = pointers.select(F.col("node").alias("root"), F.col("next").alias("then"))
        roots = roots.join(later, "root", "left").select("node", F.coalesce("then", "root").alias("root"))
    return roots
