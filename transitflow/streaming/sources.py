"""Streaming sources over landing folders of Parquet files.

A feed lands as files in a folder; ``read_stream`` follows the folder and
picks up new files as micro-batches.  A table stored as a single file is read
through a glob that matches exactly that file, because the file source lists
folders or globs, not single files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from transitflow.sources.tables import table_path


def stream_path(path: str) -> str:
    if path.endswith("/") or os.path.isdir(path):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Follow one feed table; its schema is taken from the stored files."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    return read_stream(spark, path, schema, max_files_per_trigger)
