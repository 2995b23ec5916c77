"""Batch sinks: feed-store tables as Parquet, partitioned by event date."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.session import checkpoint_dir

EXPORT_FORMATS = ("csv", "json", "parquet")

# Text exports keep microseconds and the zone offset of timestamps.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# CSV keeps blanks at the ends of a text, quotes and line breaks.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TEXT_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def write_table(df: DataFrame, path: str, mode: str = "append", date_col: str | None = None) -> None:
    """Write a result table; with ``date_col`` it is partitioned by that
    column's date so readers prune by day."""
    out = df
    writer_cols: list[str] = []
    if date_col:
        out = df.withColumn("date", F.to_date(F.col(date_col)))
        writer_cols = ["date"]
    w = out.write.mode(mode)
    if writer_cols:
        w = w.partitionBy(*writer_cols)
    w.parquet(path)


def published(df: DataFrame, name: str, out: str | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a result table and return it as stored.

    ``out`` is the table's folder; a rerun replaces what it holds.  By default
    each run gets a folder of its own under the shared checkpoint folder."""
    path = out or os.path.join(checkpoint_dir(df.sparkSession), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def export(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` as CSV (with header), JSON lines or Parquet into ``path``."""
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"format must be one of {EXPORT_FORMATS}")
    w = df.write.mode("errorifexists")
    if fmt == "csv":
        w.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        w.option("timestampFormat", TEXT_TIMESTAMP_FORMAT).json(path)
    else:
        w.parquet(path)


def read_export(spark, path: str, fmt: str, schema) -> DataFrame:
    if fmt == "csv":
        return (
            spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)
        )
    if fmt == "json":
        return spark.read.schema(schema).option("timestampFormat", TEXT_TIMESTAMP_FORMAT).json(path)
    return spark.read.schema(schema).parquet(path)
