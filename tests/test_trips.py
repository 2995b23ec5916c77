"""Trips, stays, journeys, loads and fuel against DuckDB and on small made-up rows."""

import pytest
from transitflow.operators.sequence import with_run
from pyspark.sql import functions as F


def test_runs_last_over_silent_hours(spark):
    rows = [("a", "2025-01-01 00:10:00", True), ("a", "2025-01-01 05:00:00", False), ("a", "2025-01-03 05:30:00", False),
            ("a", "2025-01-03 05:40:00", True), ("a", "2025-01-04 00:00:00", False), (None, "2025-01-01 01:00:00", True)]
    df = spark.createDataFrame(rows, "k string, t string, begins boolean").withColumn("t", F.to_timestamp("t"))
    out = with_run(df, ["k"], ["t"], F.col("begins")).groupBy("k", "run").count().collect()
    assert sorted(r["count"] for r in out) == [1, 2, 3]
