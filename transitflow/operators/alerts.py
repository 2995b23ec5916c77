"""Reports over the anomaly alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitflow.operators.congestion import ROUTE_CONGESTION_SQL

from transitflow.functions.bands import severity_band
from transitflow.functions.calendar import weekday

ALERT_COUNTS_SQL = """
SELECT anomaly_type,
       CASE WHEN severity_score * 100 < 30 THEN 'low' WHEN severity_score * 100 < 60 THEN 'medium'
            WHEN severity_score * 100 < 80 THEN 'high' ELSE 'critical' END AS severity,
       count(*) AS alerts, count(*) FILTER (WHERE resolved_at IS NULL) AS open_alerts
FROM anomaly_alerts GROUP BY ALL
"""

RECENT_ANOMALIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, alert_id DESC) AS INTEGER) AS rank,
       alert_id, model_name, location_id, anomaly_type, severity_score, detected_at, resolved_at
FROM anomaly_alerts
WHERE detected_at >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 24 HOUR
  AND detected_at <= TIMESTAMPTZ '2025-03-31 00:00:00+00'
ORDER BY detected_at DESC, alert_id DESC LIMIT 50
"""

ACTIVE_ANOMALIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY severity_score DESC, detected_at DESC, alert_id) AS INTEGER) AS rank,
       alert_id, location_id, anomaly_type, severity_score, detected_at
FROM anomaly_alerts
WHERE detected_at >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 1 HOUR
  AND detected_at <= TIMESTAMPTZ '2025-03-31 00:00:00+00' AND resolved_at IS NULL
ORDER BY severity_score DESC, detected_at DESC, alert_id LIMIT 10
"""


def alert_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(
        "anomaly_type",
        severity_band(F.col("severity_score").cast("double") * 100).alias("severity"),
    ).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("resolved_at").isNull()).alias("open_alerts"),
    )


def _ranked(df: DataFrame, order, limit: int) -> DataFrame:
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def recent_anomalies(alerts: DataFrame, as_of, hours: int = 24, min_severity=None, limit: int = 50) -> DataFrame:
    t = F.lit(as_of).cast("timestamp")
    rows = alerts.where(
        (F.col("detected_at") >= t - F.expr(f"INTERVAL {int(hours)} HOURS"))
        & (F.col("detected_at") <= t)
    )
    if min_severity is not None:
        rows = rows.where(F.col("severity_score") >= F.lit(min_severity))
    order = [F.col("detected_at").desc(), F.col("alert_id").desc()]
    return _ranked(rows, order, limit).select(
        "rank",
        "alert_id",
        "model_name",
        "location_id",
        "anomaly_type",
        "severity_score",
        "detected_at",
        "resolved_at",
    )


def active_anomalies(alerts: DataFrame, as_of, hours: int = 1, limit: int = 10) -> DataFrame:
    t = F.lit(as_of).cast("timestamp")
    rows = alerts.where(
        (F.col("detected_at") >= t - F.expr(f"INTERVAL {int(hours)} HOURS"))
        & (F.col("detected_at") <= t)
        & F.col("resolved_at").isNull()
    )
    order = [F.col("severity_score").desc(), F.col("detected_at").desc(), F.col("alert_id").asc()]
    return _ranked(rows, order, limit).select(
        "rank", "alert_id", "location_id", "anomaly_type", "severity_score", "detected_at"
    )


def _top3(df: DataFrame, key_col: str, name: str) -> DataFrame:
    """Per model: the three values of ``key_col`` with most alerts (count desc,
    value asc).  Each model holds at most 24 (hours) or 7 (weekdays) counts."""
    counts = df.groupBy("model_name", key_col).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("model_name").agg(
        F.transform(
            F.slice(F.sort_array(F.collect_list(F.struct(-F.col("n"), F.col(key_col)))), 1, 3),
            lambda s: s[key_col],
        ).alias(name)
    )


def anomaly_report(alerts: DataFrame) -> DataFrame:
    """Per model (and 'all'): count, share, first and last time, peak hours and weekdays."""
    rows = alerts.select(
        F.explode(F.array("model_name", F.lit("all"))).alias("model_name"),
        "detected_at",
        F.hour("detected_at").alias("h"),
        weekday("detected_at").alias("wd"),
    )
    total = alerts.agg(F.count(F.lit(1)).alias("total"))
    base = rows.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("detected_at").alias("first_detected"),
        F.max("detected_at").alias("last_detected"),
    )
    return (
        base.crossJoin(F.broadcast(total))
        .join(_top3(rows, "h", "peak_hours"), "model_name")
        .join(_top3(rows, "wd", "peak_weekdays"), "model_name")
        .select(
            "model_name",
            "alerts",
            (100.0 * F.col("alerts") / F.col("total")).alias("rate_pct"),
            "first_detected",
            "last_detected",
            "peak_hours",
            "peak_weekdays",
        )
    )

ANOMALY_REPORT_SQL = """
WITH a AS (SELECT model_name AS m, detected_at FROM anomaly_alerts
           UNION ALL SELECT 'all', detected_at FROM anomaly_alerts),
h AS (SELECT m, list(h ORDER BY n DESC, h) AS peak FROM (
        SELECT m, CAST(hour(detected_at) AS INTEGER) AS h, count(*) AS n FROM a GROUP BY 1, 2) GROUP BY 1),
d AS (SELECT m, list(d ORDER BY n DESC, d) AS peak FROM (
        SELECT m, CAST(isodow(detected_at) - 1 AS INTEGER) AS d, count(*) AS n FROM a GROUP BY 1, 2) GROUP BY 1)
SELECT a.m AS model_name, count(*) AS alerts, 100.0 * count(*) / (SELECT count(*) FROM anomaly_alerts) AS rate_pct,
       min(detected_at) AS first_detected, max(detected_at) AS last_detected,
       any_value(h.peak)[1:3] AS peak_hours, any_value(d.peak)[1:3] AS peak_weekdays
FROM a JOIN h ON h.m = a.m JOIN d ON d.m = a.m GROUP BY a.m
"""


def congestion_alerts(minutes: DataFrame, clock, critical: float = 80.0, gap_min: int = 15) -> DataFrame:
    """Spells of critical congestion per route, from route congestion per minute.

    An alert is a longest run of successive rows with a score of at least
    ``critical``, none more than ``gap_min`` minutes after the one before.  It
    is resolved by the route's next row, or ``gap_min`` minutes after its last
    one if none comes by then; until ``clock`` (the latest time seen) gets
    there it stays open.  Rows without a route or a score don't count.
    """
    by_time = Window.partitionBy("route_id").orderBy("minute")
    near = lambda later, earlier: F.unix_micros(later) - F.unix_micros(earlier) <= gap_min * 60_000_000
    is_critical = F.col("overall_congestion_score") >= critical
    goes_on = F.lag(is_critical).over(by_time) & near(F.col("minute"), F.lag("minute").over(by_time))
    rows = minutes.where("route_id IS NOT NULL AND overall_congestion_score IS NOT NULL").select(
        "route_id",
        "minute",
        "overall_congestion_score",
        is_critical.alias("critical"),
        F.lead("minute").over(by_time).alias("next_minute"),
        F.coalesce(goes_on, F.lit(False)).alias("goes_on"),
    )
    runs = rows.where("critical").withColumn("run", F.count_if(~F.col("goes_on")).over(by_time))
    timeout = F.col("last_minute") + F.expr(f"INTERVAL {int(gap_min)} MINUTES")
    return (
        runs.groupBy(F.col("route_id").alias("location_id"), "run")
        .agg(
            F.min("minute").alias("detected_at"),
            F.max("minute").alias("last_minute"),
            F.max_by("next_minute", "minute").alias("next_minute"),
            F.least(F.max("overall_congestion_score") / 100, F.lit(1.0)).alias("severity_score"),
            F.count(F.lit(1)).alias("minutes"),
        )
        .select(
            "location_id",
            "detected_at",
            F.when(near(F.col("next_minute"), F.col("last_minute")), F.col("next_minute"))
            .when(timeout <= F.lit(clock).cast("timestamp"), timeout)
            .alias("resolved_at"),
            F.lit("congestion_anomaly").alias("anomaly_type"),
            "severity_score",
            "minutes",
            "last_minute",
        )
    )


CONGESTION_ALERTS_SQL = f"""
WITH m AS (
  SELECT route_id, minute, overall_congestion_score AS score,
         lag(minute) OVER w AS before, lag(overall_congestion_score) OVER w AS score_before, lead(minute) OVER w AS after
  FROM ({ROUTE_CONGESTION_SQL}) WHERE route_id IS NOT NULL AND overall_congestion_score IS NOT NULL
  WINDOW w AS (PARTITION BY route_id ORDER BY minute)
), r AS (
  SELECT *, sum(CASE WHEN score_before >= 80 AND minute - before <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY route_id ORDER BY minute) AS run
  FROM m WHERE score >= 80
), a AS (
  SELECT route_id, min(minute) AS detected_at, max(minute) AS last, arg_max(coalesce(after, TIMESTAMPTZ '9999-01-01'), minute) AS after,
         least(max(score) / 100, 1.0) AS severity_score, count(*) AS minutes
  FROM r GROUP BY route_id, run
)
SELECT route_id AS location_id, detected_at,
       CASE WHEN after - last <= INTERVAL 15 MINUTE THEN after
            WHEN last + INTERVAL 15 MINUTE <= (SELECT max(ts) FROM gps_pings) THEN last + INTERVAL 15 MINUTE END AS resolved_at,
       'congestion_anomaly' AS anomaly_type, severity_score, minutes
FROM a
"""
