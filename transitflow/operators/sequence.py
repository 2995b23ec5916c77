"""Neighbour rows within an ordered series, without one task per hot key.

A plain ``lead``/``lag`` over ``Window.partitionBy(key)`` puts a whole series
in one task, and one card or vehicle may hold a large share of all rows.
Here the series is cut into time buckets (hours by default): the window runs
per (key, bucket), and only the edge rows of each bucket are patched with the
first (or last) row of the neighbouring non-empty bucket of the same key.
That patch works on one row per key-bucket, so no task sees a whole series.
Longer frames get copies of the rows around each bucket instead, unless all
series are short enough to stay whole (``series_size``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows up to which a key's series is not cut into buckets.
LONGEST_WHOLE = 25_000


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    direction: str = "next",
    prefix: str | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``<prefix><col>`` holding ``col`` of the next (or previous) row.

    ``order`` must be a total order within a key whose first column is a
    timestamp; ``bucket`` must not decrease along it (default: its hour, so
    one task holds at most an hour of one key).
    Keys may be null; null keys form their own series.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    prefix = prefix if prefix is not None else f"{direction}_"
    keys, order, cols = list(keys), list(order), list(cols)
    bucket = bucket if bucket is not None else F.date_trunc("hour", F.col(order[0]))
    b = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    shift = F.lead if direction == "next" else F.lag
    b = b.withColumns({f"{prefix}{c}": shift(c).over(w) for c in cols}).withColumn(
        "_edge", shift(F.lit(1)).over(w).isNull()
    )

    # The row each bucket hands to its neighbour: first row for "next"
    # (it follows the previous bucket's last row), last row for "prev".
    pick = F.min_by if direction == "next" else F.max_by
    ends = b.groupBy(*keys, "_bkt").agg(
        pick(F.struct(*[F.col(c).alias(f"{prefix}{c}") for c in cols]), F.struct(*order)).alias(
            "_end"
        )
    )
    wb = Window.partitionBy(*keys).orderBy("_bkt")
    # Bucket that receives this bucket's end row.
    ends = ends.withColumn(
        "_target", (F.lag if direction == "next" else F.lead)("_bkt").over(wb)
    ).where(F.col("_target").isNotNull())

    edge = b.where(F.col("_edge")).drop(*[f"{prefix}{c}" for c in cols])
    e = ends.alias("e")
    patched = edge.alias("x").join(
        e,
        _null_safe_on(edge.alias("x"), e, keys) & (F.col("x._bkt") == F.col("e._target")),
        "left",
    )
    patched = patched.select(
        *[F.col(f"x.{c}") for c in edge.columns],
        *[F.col(f"e._end.{prefix}{c}").alias(f"{prefix}{c}") for c in cols],
    )
    inner = b.where(~F.col("_edge"))
    return inner.unionByName(patched).drop("_bkt", "_edge")


def with_run(df: DataFrame, keys: Sequence[str], order: Sequence[str], begins: Column) -> DataFrame:
    """Add ``run``: the ``order`` values of the row that began each row's run.

    ``begins`` marks the first row of every run; ``order`` must be a total
    order that starts with a timestamp.  Starts are found inside hour buckets,
    and a bucket's last start is carried into the buckets after it, so a run
    may last for days while no task holds a key's whole series.  Group by keys
    and ``run`` to aggregate runs.
    """
    groups = [*keys, "_bkt"]
    b = df.withColumns({"_bkt": F.date_trunc("hour", F.col(order[0])), "_start": F.when(begins, F.struct(*order))})
    so_far = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        b.groupBy(*groups)
        .agg(F.max("_start").alias("_last"))
        .select(*groups, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    )
    x, c = b.withColumn("run", F.last("_start", ignorenulls=True).over(so_far)).alias("x"), carried.alias("c")
    same = F.lit(True)
    for g in groups:
        same = same & F.col(f"x.{g}").eqNullSafe(F.col(f"c.{g}"))
    return x.join(c, same, "left").select(
        *[F.col(f"x.{n}") for n in df.columns], F.coalesce("x.run", "c._carried").alias("run")
    )


def with_overlap(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    unit: str = "day",
    after: bool = False,
    size: int | None = None,
) -> DataFrame:
    """Cut each key's series into buckets and copy into every bucket the up to
    ``n`` rows of the key that precede it (or follow it, with ``after``).

    Adds ``_bucket`` and ``_copy``.  Frames of up to ``n`` rows back (or ahead)
    are then whole within (key, ``_bucket``); drop the copies once they are
    evaluated.  ``order`` must be a total order that starts with a timestamp.
    Keys may be null; null keys form their own series.  ``size``, the number of
    rows if it is known, bounds what a task sorts.
    """
    towards = (lambda c: F.col(c).asc()) if after else (lambda c: F.col(c).desc())
    rows = df.withColumn("_bucket", F.date_trunc(unit, F.col(order[0])))
    inward = Window.partitionBy(*keys, "_bucket").orderBy(*map(towards, order))
    dealt = rows if size is None else in_series(rows, keys, size)
    edges = (
        dealt.withColumn("_place", F.row_number().over(inward))
        .where(F.col("_place") <= n)
        .groupBy(*keys, "_bucket")
        .agg(F.sort_array(F.collect_list(F.struct("_place", F.struct(*df.columns).alias("row")))).alias("edge"))
    )
    # From each bucket, the neighbours in the order in which they are met.
    around = Window.partitionBy(*keys).orderBy(towards("_bucket")).rowsBetween(1, n)
    copies = (
        edges.select("_bucket", F.flatten(F.collect_list("edge").over(around)).alias("near"))
        .select("_bucket", F.explode(F.slice("near", 1, n)).alias("near"))
        .select("near.row.*", "_bucket", F.lit(True).alias("_copy"))
    )
    return rows.withColumn("_copy", F.lit(False)).unionByName(copies)


def tasks_for(df: DataFrame, rows: int, rows_per_task: int = 125_000) -> int:
    """Tasks for ``rows`` rows, so that what one of them sorts and widens takes
    as much memory at any input size."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(rows / rows_per_task), min(cores, rows // 10_000))


def series_size(df: DataFrame, keys: Sequence[str]) -> tuple[int, bool]:
    """The number of rows, and whether every key's series is short enough to
    be sorted whole beside others in one task."""
    found = df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    return found[0] or 0, (found[1] or 0) <= LONGEST_WHOLE


def in_series(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Deal the series of each key, or of each key and ``_bucket`` if they are
    cut, out to as many tasks as ``rows`` rows need.  Windows over them need no
    further shuffle."""
    return df.repartition(tasks_for(df, rows), *keys, *[c for c in df.columns if c == "_bucket"])


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, value: str) -> DataFrame:
    """``left`` with the last non-null ``value`` that ``right`` has for the
    same key at or before each row's time, or null.

    Each key's series is cut by day.  The last value of earlier days is carried
    into a day as one more row, so no task holds a key's whole history.  Of
    values with one time the largest counts.
    """
    day = lambda ts: F.to_date(ts).alias("_day")
    rows = left.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(left_ts).alias("_ts"), day(left_ts))
    known = right.where(F.col(value).isNotNull() & F.col(right_ts).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_ts).alias("_ts"), day(right_ts), F.col(value).alias("_value")
    )
    ends = known.groupBy("_key", "_day").agg(F.max_by("_value", F.struct("_ts", "_value")).alias("_value"))
    days = rows.select("_key", "_day").distinct().join(ends, ["_key", "_day"], "full")
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "_key", F.col("_day").cast("timestamp").alias("_ts"), "_day", F.last("_value", ignorenulls=True).over(earlier).alias("_value")
    ).where(F.col("_value").isNotNull())
    # At equal times the carried value comes first and left rows last.
    steps = (
        carried.withColumn("_step", F.lit(0))
        .unionByName(known.withColumn("_step", F.lit(1)))
        .unionByName(rows.withColumn("_step", F.lit(2)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("_key", "_day").orderBy("_ts", "_step", "_value").rowsBetween(Window.unboundedPreceding, 0)
    return (
        steps.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far))
        .where("_step = 2")
        .select("_row.*", F.col("_value").alias(value))
    )
