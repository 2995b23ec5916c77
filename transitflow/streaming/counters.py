"""Live counts per stop, kept as summaries of short stretches of time.

A counter that never falls below zero turns a count x into max(x + total,
floor) over any stretch, and two such steps make another one.  So a stretch is
summarised once, a late row only re-evaluates its own stretch, and the current
count combines summaries instead of reading all rows again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.operators.live import STRETCH, count_summaries
from transitflow.streaming.sinks import read_batches, write_batch


def count_batch(changes: DataFrame, base: str, batch_id: int, idle_s: int) -> None:
    """Add a micro-batch of changes (stop_id, ts, event_id, change) to the
    counts kept under ``base``.

    Changes are stored by day; those of stretches that the batch touches are
    read back, whatever batch brought them, and summarised anew.
    """
    spark = changes.sparkSession
    rows, summaries = os.path.join(base, "changes"), os.path.join(base, "summaries")
    placed = changes.withColumn("stretch", F.expr(STRETCH.format(idle_s=idle_s))).withColumn(
        "day", F.to_date(F.timestamp_seconds(F.col("stretch") * idle_s))
    )
    write_batch(placed, rows, batch_id, partition_by=("day",))
    known = read_batches(spark, rows, before=batch_id + 1)
    touched = known.where(F.col("batch_id") == batch_id).select("day", "stop_id", "stretch").distinct()
    write_batch(count_summaries(known.join(touched, ["day", "stop_id", "stretch"], "left_semi")), summaries, batch_id)


def latest_summaries(spark, base: str) -> DataFrame:
    """Each stretch as its last batch summarised it."""
    summaries = read_batches(spark, os.path.join(base, "summaries"))
    fields = [c for c in summaries.columns if c not in ("stop_id", "stretch", "batch_id")]
    return (
        summaries.groupBy("stop_id", "stretch")
        .agg(F.max_by(F.struct(*fields), "batch_id").alias("latest"))
        .select("stop_id", "stretch", "latest.*")
    )
