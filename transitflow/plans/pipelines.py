"""Composed jobs: the nightly batch over the last week and the data export."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import congestion as cg
from transitflow.operators import dedupe as dd
from transitflow.operators import features as ft
from transitflow.operators import flows as fl
from transitflow.operators import profiles as pr
from transitflow.operators import timeseries as tsr
from transitflow.plans.defaults import REPORT_AS_OF
from transitflow.session import checkpoint_dir
from transitflow.sources.sinks import export, read_export, write_table
from transitflow.sources.tables import lookback, read_table

# Feed tables that can be exported, by export name.
EXPORT_TABLES = {"gps": "gps_pings", "fares": "fare_taps", "gates": "gate_counts", "weather": "weather_obs"}


def _out_dir(spark: SparkSession, name: str, given: str | None) -> str:
    return given or os.path.join(checkpoint_dir(spark), name, uuid.uuid4().hex[:12])


def congestion_metric_rows(route_rows: DataFrame, stop_rows: DataFrame) -> DataFrame:
    """Route-minute and stop-hour congestion in the congestion-metrics table shape."""
    routes = route_rows.where(F.col("route_id").isNotNull()).select(
        F.col("route_id").alias("location_id"),
        F.lit("route").alias("location_type"),
        F.col("overall_congestion_score").alias("congestion_level"),
        F.col("avg_occupancy").alias("occupancy_rate"),
        F.col("avg_speed"),
        F.col("minute").alias("timestamp"),
    )
    stops = (
        stop_rows.where(F.col("stop_id").isNotNull())
        .groupBy("stop_id", "hour_window")
        .agg(F.max("congestion_level").alias("congestion_level"))
        .select(
            F.col("stop_id").alias("location_id"),
            F.lit("stop").alias("location_type"),
            F.col("congestion_level").cast("double").alias("congestion_level"),
            F.lit(None).cast("double").alias("occupancy_rate"),
            F.lit(None).cast("double").alias("avg_speed"),
            F.col("hour_window").alias("timestamp"),
        )
    )
    return routes.unionByName(stops)


def batch_processing(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, days: int = 7, out_dir: str | None = None
) -> DataFrame:
    """Nightly job over the last ``days`` of pings, fares and weather.

    Produces stop flows, origin-destination flows, route and stop congestion,
    calendar features, z-score anomalies, weather impact, segment travel
    times, stop connectivity and hourly metrics, writes each to a table under
    ``out_dir`` and returns (table, rows) read back from the written tables.
    """
    base = _out_dir(spark, "batch", out_dir)
    pings = lookback(read_table(spark, tables_dir, "gps_pings"), "ts", as_of, days)
    pings = pings.persist(StorageLevel.MEMORY_AND_DISK)
    fares = dd.fare_store(lookback(read_table(spark, tables_dir, "fare_taps"), "ts", as_of, days))
    weather = lookback(read_table(spark, tables_dir, "weather_obs"), "ts", as_of, days)

    flows = fl.passenger_flows(fares)
    route_rows = cg.route_congestion(pings)
    stop_rows = fl.station_congestion(flows)
    scored = tsr.rolling_zscore(pings)
    segments = tsr.segment_travel_times(pings)
    results = {
        "stop_flows": (flows, "hour_window"),
        "passenger_flows": (fl.od_trips(fares), "time_window_start"),
        "congestion_metrics": (congestion_metric_rows(route_rows, stop_rows), "timestamp"),
        "calendar_features": (ft.calendar_features(pings), None),
        "anomaly_detections": (tsr.zscore_alerts(scored), "detected_at"),
        "weather_impact": (ft.weather_impact(pings, weather), None),
        "segment_travel_times": (segments, None),
        "stop_connectivity": (tsr.stop_connectivity(segments), None),
        "hourly_metrics": (pr.hourly_metrics(pings), "hour"),
    }
    summary = None
    for name, (df, date_col) in results.items():
        path = os.path.join(base, name)
        write_table(df, path, mode="overwrite", date_col=date_col)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path")
        )
        summary = part if summary is None else summary.unionByName(part)
    pings.unpersist()
    return summary


def data_export(
    spark: SparkSession,
    tables_dir: str,
    data_type: str = "gps",
    start: str | None = None,
    end: str | None = None,
    fmt: str = "parquet",
    filters: dict | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export one feed table's rows with start <= ts < end and the equality
    ``filters`` as CSV, JSON or Parquet files; returns the rows read back."""
    if data_type not in EXPORT_TABLES:
        raise ValueError(f"data_type must be one of {sorted(EXPORT_TABLES)}")
    table = read_table(spark, tables_dir, EXPORT_TABLES[data_type])
    rows = table
    if start is not None:
        rows = rows.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("ts") < F.lit(end).cast("timestamp"))
    for col, value in (filters or {}).items():
        rows = rows.where(F.col(col) == F.lit(value))
    path = os.path.join(_out_dir(spark, "exports", out_dir), f"{data_type}.{fmt}")
    export(rows, path, fmt)
    return read_export(spark, path, fmt, table.schema)
