"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  Toxic documents go,
then exact copies, then near copies; what is left is mixed to the sources'
target weights and packed into sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.llm.common import held_out
from transitflow.llm.exact_dedup import drop_copies
from transitflow.llm.jaccard_join import drop_similar
from transitflow.llm.mixing import mix_sources
from transitflow.llm.packing import pack_documents
from transitflow.llm.toxicity import drop_toxic
from transitflow.session import checkpoint_dir
from transitflow.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return drop_toxic(docs, labels)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs, (3.0, 1.0, 2.0))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn; each one's result is written to the shared folder
    before the next begins."""
    folder = os.path.join(checkpoint_dir(spark), "corpus", f"pipeline-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
