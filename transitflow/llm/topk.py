"""Exact top-k search by inner product with KD-trees.

The vectors are dealt into shards, and each shard builds a KD-tree of median
splits whose leaves carry tight bounding boxes.  No vector in a box can score
more than the box's best corner, so a query visits leaves from the best bound
down and stops where the bound falls below its kth score so far.  A first pass
over a few vectors gives every query a kth score to start from in all shards.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.llm.common import stored
from transitflow.sources.tables import read_table


class Tree(NamedTuple):
    """Leaves of a KD-tree: row numbers and the corners of each box."""

    leaves: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray


def build_tree(vectors: np.ndarray, leaf_size: int = 128) -> Tree:
    """Split at the median of the widest dimension until a leaf is small; rows
    that are all equal are split as well, so leaves never grow."""
    leaves, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf_size:
            leaves.append(rows)
            continue
        values = vectors[rows]
        axis = np.argmax(values.max(axis=0) - values.min(axis=0))
        order = np.argpartition(values[:, axis], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return Tree(
        leaves,
        np.array([vectors[rows].min(axis=0) for rows in leaves]),
        np.array([vectors[rows].max(axis=0) for rows in leaves]),
    )


def search(
    tree: Tree, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of each query's best k vectors that score at least
    ``floor``; ties go to the smaller id, and a query never finds its own id."""
    bounds = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = np.tile(floor[:, None], (1, k)).astype(np.float64)
    kth = best.min(axis=1)
    hits = []
    for nth in range(len(tree.leaves)):
        leaf = visits[:, nth]
        active = np.flatnonzero(np.take_along_axis(bounds, leaf[:, None], 1)[:, 0] >= kth)
        if not len(active):
            break
        active = active[np.argsort(leaf[active], kind="stable")]
        for group in np.split(active, np.flatnonzero(np.diff(leaf[active])) + 1):
            rows = tree.leaves[leaf[group[0]]]
            scores = queries[group] @ vectors[rows].T
            scores[query_ids[group][:, None] == ids[rows][None, :]] = -np.inf
            q, r = np.nonzero((scores >= kth[group][:, None]) & (scores > -np.inf))
            hits.append((group[q], ids[rows[r]], scores[q, r]))
            merged = np.concatenate([best[group], scores], axis=1)
            best[group] = -np.partition(-merged, k - 1, axis=1)[:, :k]
            kth[group] = best[group].min(axis=1)
    if not hits:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    q, found, score = (np.concatenate(x) for x in zip(*hits))
    order = np.lexsort((found, -score, q))
    q, found, score = q[order], found[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], found[rank < k], score[rank < k]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    if (vectors.map(len) == width).all():
        return np.stack(vectors.to_numpy()).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = 16_384,
    query_rows: int = 4_096,
    pilot_rows: int = 2_048,
) -> DataFrame:
    """``query_id``, ``rank``, the id and the score of each query's k best others.

    All rows are candidates, and those where ``is_query`` holds are queries.
    Ties go to the smaller id.  Null vectors, vectors with null or non-finite
    components and rows without an id take no part; a shorter vector counts as
    if it ended in zeros.  A repeated row is found as often as it occurs, but
    asks only once; an id never finds itself.  Scores are doubles, exact for
    whole numbers below 2**53.

    Blocks of queries meet shards of vectors, both of bounded size, so every
    task holds one shard and one block.  A shard returns only what reaches the
    query's kth score from the first pass.
    """
    vector = F.col(vector_col)
    usable = vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    usable_rows = vectors.where(F.col(id_col).isNotNull()).where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), vector.cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    base = stored(usable_rows.withColumn("row_no", F.monotonically_increasing_id()), "vectors")
    total, asked = base.select(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = -(-total // shard_rows) or 1, -(-asked // query_rows) or 1
    place = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "row_no"), F.lit(n)).cast("int")
    queries = (
        base.where("is_query")
        .groupBy("id")
        .agg(F.min_by("vector", "row_no").alias("vector"), F.min("row_no").alias("row_no"))
        .select("id", "vector", place(blocks, 1).alias("block"))
    )
    queries = stored(queries, "queries")
    pilots = base.orderBy(F.xxhash64(F.lit(2), "row_no")).limit(pilot_rows).select("id", "vector")

    def meet(candidates: DataFrame, asking: DataFrame, pieces: int) -> DataFrame:
        """Search every block of queries in every shard."""

        def run(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
            if not len(found) or not len(wanted):
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            width = max(found["vector"].map(len).max(), wanted["vector"].map(len).max(), 1)
            ids, values = found["id"].to_numpy(), _matrix(found["vector"], width)
            query_ids = wanted["id"].to_numpy()
            q, other, score = search(
                build_tree(values), ids, values, query_ids, _matrix(wanted["vector"], width), wanted["floor"].to_numpy(), k
            )
            return pd.DataFrame({"query_id": query_ids[q], "vec_id": other, "score": score})

        left = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        right = asking.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
        keys = ["shard", "block"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
            run, "query_id long, vec_id long, score double"
        )

    lowest = F.lit(float("-inf"))
    first = meet(pilots.withColumn("shard", F.lit(0)), queries.withColumn("floor", lowest), 1)
    floors = first.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(lowest).alias("floor")
    )
    started = stored(
        queries.join(floors, F.col("id") == F.col("query_id"), "left").select(
            "id", "vector", "block", F.coalesce("floor", lowest).alias("floor")
        ),
        "queries",
    )
    hits = meet(base.select("id", "vector", place(shards, 3).alias("shard")), started, shards)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("vec_id").alias(id_col), "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best others for every twentieth embedding, on components scaled
    to whole numbers."""
    rows = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("scaled"), "embedding"
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = rows.select("vec_id", F.when(finite, F.col("scaled")).cast("array<double>").alias("vector"))
    return top_k(scaled, F.col("vec_id") % 20 == 0).withColumn("score", F.col("score").cast("long"))


NEAREST_EMBEDDINGS_SQL = """
WITH scaled AS (
    SELECT vec_id, [floor(x::DOUBLE * 64) FOR x IN embedding] AS v
    FROM embeddings
    WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
      AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM scaled q JOIN scaled c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""
