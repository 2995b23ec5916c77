"""Feed tables stored as Parquet, one folder per table set.

Every job reads its inputs through ``read_table`` so that column pruning and
filter pushdown reach the Parquet scan: callers select and filter the returned
DataFrame lazily and Catalyst pushes both into the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The tables of a transit operator's feed store.
TABLES = (
    "routes",
    "stops",
    "vehicles",
    "gps_pings",
    "fare_taps",
    "gate_counts",
    "weather_obs",
    "event_notices",
    "device_messages",
    "anomaly_alerts",
    "kb_files",
    "assistant_log",
    "fuel_readings",
    "embeddings",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_where(
    spark: SparkSession, tables_dir: str, name: str, condition: str | None = None
) -> DataFrame:
    """Table scan with an optional SQL predicate, pushed into the scan."""
    df = read_table(spark, tables_dir, name)
    return df.where(F.expr(condition)) if condition else df


def lookback(df: DataFrame, ts_col: str, as_of, days: int) -> DataFrame:
    """Rows with ``ts_col >= as_of - days`` and no upper bound."""
    start = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")
    return df.where(F.col(ts_col) >= start)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count runs on the (already reduced) side itself; above the limit the
    DataFrame is returned unchanged and the join shuffles both sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
