"""Congestion alerts kept current on the ping stream.

The alert table is stored by day.  A micro-batch evaluates the routes it
touches again, from the first alert that its earliest minute can change, and
writes the days that differ anew.  Readers take each day's latest version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.operators.alerts import congestion_alerts
from transitflow.streaming.flows import congestion_partials, merge_congestion_partials
from transitflow.streaming.sinks import read_batches, table_exists, write_batch

ALERTS = (
    "location_id string, detected_at timestamp, resolved_at timestamp, anomaly_type string, "
    "severity_score double, minutes long, last_minute timestamp, day date"
)


def stored_alerts(spark, base: str, before: int | None = None) -> DataFrame:
    """All alerts, each day as its last batch wrote it."""
    path = os.path.join(base, "alerts")
    if not table_exists(spark, path):
        return spark.createDataFrame([], ALERTS)
    rows = read_batches(spark, path, before=before)
    latest = rows.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["day", "batch_id"]).where("location_id IS NOT NULL").drop("batch_id")


def alert_batch(pings: DataFrame, base: str, batch_id: int, gap_min: int = 15) -> None:
    """Bring the alert table under ``base`` up to date with a micro-batch of pings."""
    spark = pings.sparkSession
    minutes_path, clock_path = os.path.join(base, "minutes"), os.path.join(base, "clock")
    write_batch(congestion_partials(pings).withColumn("day", F.to_date("minute")), minutes_path, batch_id, ("day",))
    write_batch(pings.agg(F.max("ts").alias("ts")), clock_path, batch_id)
    clock = read_batches(spark, clock_path, before=batch_id + 1).agg(F.max("ts")).first()[0]

    minutes = read_batches(spark, minutes_path, before=batch_id + 1).where("route_id IS NOT NULL")
    known = stored_alerts(spark, base, before=batch_id)
    # Routes with new minutes, and those whose open alert may have ended meanwhile.
    changed = minutes.where(F.col("batch_id") == batch_id).select("route_id", F.col("minute").alias("since"))
    waiting = known.where("resolved_at IS NULL").select(F.col("location_id").alias("route_id"), F.col("detected_at").alias("since"))
    changed = changed.union(waiting).groupBy("route_id").agg(F.min("since").alias("since"))
    within_reach = F.col("last_minute") >= F.col("since") - F.expr(f"INTERVAL {int(gap_min)} MINUTES")
    since = (
        changed.join(known, (F.col("route_id") == F.col("location_id")) & within_reach, "left")
        .groupBy("route_id")
        .agg(F.least(F.min("since"), F.min("detected_at")).alias("since"))
        .persist()
    )
    first_day = since.agg(F.to_date(F.min("since"))).first()[0]
    again = minutes.where(F.col("day") >= F.lit(first_day)).join(since, "route_id").where("minute >= since")
    alerts = congestion_alerts(merge_congestion_partials(again), clock, gap_min=gap_min).withColumn("day", F.to_date("detected_at"))

    judged = known.join(since.withColumnRenamed("route_id", "location_id"), "location_id", "left")
    kept = judged.where("since IS NULL OR detected_at < since").drop("since")
    days = judged.where("detected_at >= since").select("day").union(alerts.select("day")).distinct()
    # A row without a route marks a day that may have lost its last alert.
    table = kept.join(days, "day", "left_semi").unionByName(alerts).unionByName(days, allowMissingColumns=True)
    write_batch(table, os.path.join(base, "alerts"), batch_id, ("day",))
    since.unpersist()
