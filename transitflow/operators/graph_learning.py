"""Node and flow prediction from stop-graph neighbourhoods.

Neighbourhood features follow simplified graph convolution (Wu et al. 2019):
X_k = S^k X with S = D^-1/2 (A + I) D^-1/2, computed as ``hops`` rounds of
one join and one aggregation over the edge table.  A linear model is then
fitted with MLlib on the propagated features, so training scales with rows.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.operators.graph import adjacency
from transitflow.session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def propagate(nodes: DataFrame, edges: DataFrame, features: list[str], hops: int = 3) -> DataFrame:
    """(node_id, x0 .. x<hops> arrays): features and their 1..hops-hop smoothings."""
    adj = adjacency(edges).select(F.col("src"), F.col("dst"))
    deg = adj.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("d"))
    nd = nodes.join(deg, "node_id", "left").select("node_id", (F.coalesce("d", F.lit(0)) + 1).alias("d"))
    loops = nd.select(F.col("node_id").alias("src"), F.col("node_id").alias("dst"))
    arcs = adj.unionByName(loops)
    w = _cut(
        arcs.join(nd.select(F.col("node_id").alias("src"), F.col("d").alias("ds")), "src")
        .join(nd.select(F.col("node_id").alias("dst"), F.col("d").alias("dd")), "dst")
        .select("src", "dst", (1.0 / F.sqrt(F.col("ds") * F.col("dd"))).alias("w"))
    )
    cur = _cut(nodes.select("node_id", F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]).alias("x")))
    out = cur.select("node_id", F.col("x").alias("x0"))
    k = len(features)
    for h in range(1, hops + 1):
        nxt = (
            w.join(cur.withColumnRenamed("node_id", "src"), "src")
            .groupBy(F.col("dst").alias("node_id"))
            .agg(*[F.sum(F.col("w") * F.col("x")[i]).alias(f"v{i}") for i in range(k)])
            .select("node_id", F.array(*[F.col(f"v{i}") for i in range(k)]).alias("x"))
        )
        cur = _cut(nxt)
        out = out.join(cur.withColumnRenamed("x", f"x{h}"), "node_id", "left")
    return _cut(out.select("node_id", F.flatten(F.array(*[F.col(f"x{h}") for h in range(hops + 1)])).alias("graph_features")))


def fit_and_predict(rows: DataFrame, feature_col: str, label: str, train_col: str = "is_train", reg: float = 1e-2) -> DataFrame:
    """Standardised ridge regression fitted on training rows, applied to all."""
    # Fitting passes over the rows several times; keep them materialised.
    data = rows.withColumn("_f", array_to_vector(F.col(feature_col))).withColumn("label", F.col(label).cast("double")).cache()
    pipe = Pipeline(
        stages=[
            StandardScaler(inputCol="_f", outputCol="_fs", withMean=True, withStd=True),
            LinearRegression(featuresCol="_fs", labelCol="label", regParam=reg, elasticNetParam=0.0),
        ]
    )
    model = pipe.fit(data.where(F.col(train_col)))
    return model.transform(data).drop("_f", "_fs").withColumnRenamed("prediction", "predicted")
