"""Time windows appended to a table once they close.

Every micro-batch leaves mergeable partial aggregates, stored by day.  A window
is written to the table when the latest time seen has passed its end; a row
that comes later still has its window evaluated again, and readers take the
newest version.  A batch that is run again replaces what it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.streaming.sinks import read_batches, write_batch


class Windows(NamedTuple):
    """How windows of one kind are put together.

    ``merge`` turns partial aggregates, one DataFrame for each of ``parts``,
    into result rows.  ``start`` is the windows' begin in the partial
    aggregates, ``result_start`` in the result.
    """

    merge: Callable[..., DataFrame]
    parts: tuple[str, ...]
    start: str
    result_start: str
    length_s: int


def _after(clock, length_s: int, start: str):
    """Whether a window is still open when ``clock`` is the latest time seen."""
    return F.col(start) + F.make_interval(secs=F.lit(length_s)) > F.lit(clock).cast("timestamp")


def window_batch(kind: Windows, partials: list[DataFrame], latest: DataFrame, base: str, batch_id: int) -> None:
    """Add a micro-batch under ``base`` and write the windows that it closes or
    corrects.  ``latest`` has the batch's largest time in ``ts``."""
    spark: SparkSession = latest.sparkSession
    paths = [os.path.join(base, name) for name in kind.parts]
    for df, path in zip(partials, paths):
        write_batch(df.withColumn("day", F.to_date(kind.start)), path, batch_id, ("day",))
    clock_path = os.path.join(base, "clock")
    write_batch(latest, clock_path, batch_id)
    clocks = read_batches(spark, clock_path, before=batch_id + 1)
    clock, before = clocks.agg(F.max("ts"), F.max(F.when(F.col("batch_id") < batch_id, F.col("ts")))).first()

    stored = [read_batches(spark, path, before=batch_id + 1) for path in paths]
    keys = ["day", kind.start]
    due = stored[0].where(F.col("batch_id") == batch_id).select(*keys)
    if before is not None:
        still_open = F.to_date(F.lit(before)) - F.lit(kind.length_s // 86400 + 1)
        due = due.union(stored[0].where((F.col("day") >= still_open) & _after(before, kind.length_s, kind.start)).select(*keys))
    due = due.where(~_after(clock, kind.length_s, kind.start)).distinct()
    closed = kind.merge(*[df.join(due, keys, "left_semi") for df in stored])
    write_batch(closed.withColumn("day", F.to_date(kind.result_start)), os.path.join(base, "windows"), batch_id, ("day",))


def closed_windows(kind: Windows, spark: SparkSession, base: str) -> DataFrame:
    """Every closed window once, in its newest version."""
    rows = read_batches(spark, os.path.join(base, "windows"))
    newest = rows.groupBy("day", kind.result_start).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["day", kind.result_start, "batch_id"], "left_semi").drop("day", "batch_id")


def all_windows(kind: Windows, spark: SparkSession, base: str) -> DataFrame:
    """Closed windows, and those still open as far as they are known."""
    clock = read_batches(spark, os.path.join(base, "clock")).agg(F.max("ts")).first()[0]
    stored = [read_batches(spark, os.path.join(base, name)) for name in kind.parts]
    unfinished = kind.merge(*[df.where(_after(clock, kind.length_s, kind.start)) for df in stored])
    return closed_windows(kind, spark, base).unionByName(unfinished)
