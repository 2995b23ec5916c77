"""Exactly-once sinks for ``foreachBatch``.

Each micro-batch is written under ``batch_id=<n>`` of the target table with
dynamic partition overwrite, so a batch replayed after a failure replaces its
own earlier output and never duplicates it.  Readers see the union of all
batch partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch; ``partition_by`` names folders above the batch's."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def read_batches(spark, path: str, schema=None, before: int | None = None) -> DataFrame:
    """All committed batches of a table (optionally only those before a batch)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df if before is None else df.where(F.col("batch_id") < before)


def table_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
