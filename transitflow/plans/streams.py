"""Streaming jobs: follow a feed table as a stream, keep state or partial
aggregates through exactly-once sinks, and return the current result.

Each job runs its query over everything that has landed (resuming from the
checkpoint in ``work_dir`` when given one) and then returns a batch view of
its sink tables.  Pass a stable ``work_dir`` to resume; by default a fresh
folder under the session's checkpoint folder is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.functions.calendar import day_of_week, is_weekend
from transitflow.operators import ingest as ing
from transitflow.operators import live as lv
from transitflow.operators.dedupe import FARE_COLUMNS
from transitflow.streaming.alerts import alert_batch, stored_alerts
from transitflow.streaming.counters import count_batch, latest_summaries
from transitflow.streaming.flows import (
    congestion_partials,
    flow_partials,
    merge_congestion_partials,
    merge_flow_partials,
    store_fare_batch,
)
from transitflow.streaming.runner import drain, work_dir
from transitflow.streaming.sinks import read_batches, table_exists, write_batch
from transitflow.streaming.sources import read_table_stream
from transitflow.streaming.windows import Windows, all_windows, window_batch


def _dir(spark: SparkSession, name: str, given: str | None) -> str:
    return given or work_dir(spark, name)


def _run_foreach(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    drain(q)


def _landed(spark: SparkSession, stream: DataFrame, name: str, wd: str | None, reduce=lambda df: df) -> DataFrame:
    """What each micro-batch left after ``reduce``, as one table.

    Every row counts, however late it arrives: batches are only combined when
    the state is read.
    """
    base = _dir(spark, name, wd)
    state = os.path.join(base, "state")

    def handler(df, batch_id):
        write_batch(reduce(df), state, batch_id)

    _run_foreach(stream, handler, os.path.join(base, "checkpoint"))
    if not table_exists(spark, state):
        return spark.createDataFrame([], stream.schema)
    return read_batches(spark, state).select(*stream.columns)


def _latest_rows(key: str, order: list[str]):
    """Keeps each key's latest row of a micro-batch."""

    def reduce(df: DataFrame) -> DataFrame:
        row = F.max_by(F.struct(*df.columns), F.struct(*order))
        return df.where(F.col("ts").isNotNull()).groupBy(F.col(key).alias("_key")).agg(row.alias("_row")).select("_row.*")

    return reduce


def latest_vehicle_positions(
    spark: SparkSession, tables_dir: str, ttl_s: int = 300, as_of=None, wd: str | None = None
) -> DataFrame:
    """Live map state: each vehicle's latest ping, dropped after ``ttl_s``."""
    pings = read_table_stream(spark, tables_dir, "gps_pings").select(
        "vehicle_id", "ping_id", "route_id", "latitude", "longitude", "speed", "heading", "occupancy_level", "ts"
    )
    latest = _landed(spark, pings, "vehicles", wd, _latest_rows("vehicle_id", ["ts", "ping_id"]))
    return lv.latest_vehicle_positions(latest, ttl_s, as_of)


def _decoded_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.decode(read_table_stream(spark, tables_dir, "device_messages"))


def latest_vessel_positions(
    spark: SparkSession, tables_dir: str, ttl_s: int = 300, as_of=None, wd: str | None = None
) -> DataFrame:
    """Each vessel's latest position, dropped after ``ttl_s``."""
    stream = ing.normalize_ais(_decoded_stream(spark, tables_dir))
    latest = _landed(spark, stream, "vessels", wd, _latest_rows("vessel_id", ["ts", "msg_offset"]))
    return lv.latest_vessel_positions(latest, ttl_s, as_of)


def _sensor_rows(decoded: DataFrame) -> DataFrame:
    cols = ["msg_offset", "sensor_id", "sensor_type", "location_id", "value", "unit", "ts"]
    return ing.normalize_vehicle_sensors(decoded).select(*cols).unionByName(ing.normalize_sensors(decoded).select(*cols))


def latest_sensor_readings(
    spark: SparkSession, tables_dir: str, ttl_s: int = 600, types=None, as_of=None, wd: str | None = None
) -> DataFrame:
    """Each sensor's latest reading, dropped after ``ttl_s``."""
    stream = _sensor_rows(_decoded_stream(spark, tables_dir))
    latest = _landed(spark, stream, "sensors", wd, _latest_rows("sensor_id", ["ts", "msg_offset"]))
    return lv.latest_sensor_readings(latest, ttl_s, types, as_of)


def current_weather(
    spark: SparkSession, tables_dir: str, ttl_s: int = 1800, as_of=None, wd: str | None = None
) -> DataFrame:
    """Each zone's latest observation, dropped after ``ttl_s``."""
    stream = read_table_stream(spark, tables_dir, "weather_obs")
    latest = _landed(spark, stream, "weather", wd, _latest_rows("location", ["ts", "obs_id"]))
    return lv.current_weather(latest, ttl_s, as_of)


def _stop_counts(
    spark: SparkSession, stream: DataFrame, name: str, wd: str | None, idle_s: int, as_of, changes
) -> DataFrame:
    """Current count of every stop with a row in the last ``idle_s`` seconds.

    ``changes(batch, base, batch_id)`` gives a micro-batch's changes and the
    rows whose latest time is the clock.  Each idle time keeps counts of its own.
    """
    base = os.path.join(_dir(spark, name, wd), f"idle-{idle_s}")

    def handler(df, batch_id):
        rows, changed = changes(df, base, batch_id)
        count_batch(changed, base, batch_id, idle_s)
        write_batch(rows.agg(F.max("ts").alias("ts")), os.path.join(base, "clock"), batch_id)

    _run_foreach(stream, handler, os.path.join(base, "checkpoint"))
    if not table_exists(spark, os.path.join(base, "clock")):
        return spark.createDataFrame([], "stop_id string, total long, floored long, last_ts timestamp")
    clock = as_of or read_batches(spark, os.path.join(base, "clock")).agg(F.max("ts")).first()[0]
    age = F.unix_micros(F.lit(clock).cast("timestamp")) - F.unix_micros("last_ts")
    return lv.counts_now(latest_summaries(spark, base), idle_s).where(age <= idle_s * 1_000_000)


def live_passenger_count(
    spark: SparkSession, tables_dir: str, idle_s: int = 3600, as_of=None, wd: str | None = None
) -> DataFrame:
    """Per stop: +1 per tap-in, -1 per tap-out, restarting after an idle hour.

    Of repeats of a transaction id the first arrival counts."""

    def changes(df, base, batch_id):
        fares = store_fare_batch(spark, df, os.path.join(base, "fares"), batch_id)
        taps = fares.where(F.col("stop_id").isNotNull() & F.col("transaction_type").isin("tap_in", "tap_out"))
        change = F.when(F.col("transaction_type") == "tap_in", 1).otherwise(-1)
        return fares, taps.select("stop_id", "ts", F.col("transaction_id").alias("event_id"), change.alias("change"))

    counts = _stop_counts(spark, read_table_stream(spark, tables_dir, "fare_taps"), "taps", wd, idle_s, as_of, changes)
    return counts.select("stop_id", F.col("total").alias("passenger_count"), "last_ts")


def station_occupancy(
    spark: SparkSession, tables_dir: str, idle_s: int = 3600, as_of=None, wd: str | None = None
) -> DataFrame:
    """People in each station from its gate counts, restarting after an idle hour."""

    def changes(df, base, batch_id):
        change = F.when(F.col("direction") == "entry", F.col("count")).otherwise(-F.col("count"))
        return df, df.select("stop_id", "ts", F.col("gate_event_id").alias("event_id"), change.alias("change"))

    counts = _stop_counts(spark, read_table_stream(spark, tables_dir, "gate_counts"), "gates", wd, idle_s, as_of, changes)
    return counts.select("stop_id", F.col("floored").alias("occupancy"), "last_ts")


ROUTE_MINUTES = Windows(merge_congestion_partials, ("minutes",), "minute", "minute", 60)
STOP_HOURS = Windows(merge_flow_partials, ("counts", "cards"), "hour_window", "window_start", 3600)


def stream_route_congestion(spark: SparkSession, tables_dir: str, wd: str | None = None) -> DataFrame:
    """Route congestion per minute kept current on the ping stream; closed
    minutes are appended to a table."""
    base = _dir(spark, "congestion", wd)

    def handler(df, batch_id):
        window_batch(ROUTE_MINUTES, [congestion_partials(df)], df.agg(F.max("ts").alias("ts")), base, batch_id)

    _run_foreach(read_table_stream(spark, tables_dir, "gps_pings"), handler, os.path.join(base, "checkpoint"))
    return all_windows(ROUTE_MINUTES, spark, base)


def congestion_alerts(spark: SparkSession, tables_dir: str, wd: str | None = None) -> DataFrame:
    """Alerts for critically congested routes, raised, extended and resolved in
    the alert table as pings arrive, however late."""
    base = _dir(spark, "alerts", wd)
    pings = read_table_stream(spark, tables_dir, "gps_pings").select("route_id", "ts", "speed", "occupancy_level")
    _run_foreach(pings, lambda df, batch_id: alert_batch(df, base, batch_id), os.path.join(base, "checkpoint"))
    return stored_alerts(spark, base).drop("last_minute", "day")


def stream_passenger_flows(spark: SparkSession, tables_dir: str, wd: str | None = None) -> DataFrame:
    """Hourly passenger flows kept current on the fare stream; closed hours are
    appended to a table.  Fares are stored once per transaction id on the way."""
    base = _dir(spark, "flows", wd)

    def handler(df, batch_id):
        fresh = store_fare_batch(spark, df, os.path.join(base, "fares"), batch_id)
        window_batch(STOP_HOURS, [*flow_partials(fresh)], df.agg(F.max("ts").alias("ts")), base, batch_id)
        fresh.unpersist()

    _run_foreach(read_table_stream(spark, tables_dir, "fare_taps"), handler, os.path.join(base, "checkpoint"))
    return all_windows(STOP_HOURS, spark, base)


def fare_store(
    spark: SparkSession, tables_dir: str, wd: str | None = None, expected_ids: int = 4_000_000
) -> DataFrame:
    """The fare table with one row per transaction id, first arrival winning,
    filled from the fare stream; re-runs add no row.  ``expected_ids`` is the
    size that a new store's id filters are planned for."""
    base = _dir(spark, "fare_store", wd)
    store = os.path.join(base, "fares")

    def handler(df, batch_id):
        store_fare_batch(spark, df, store, batch_id, expected_ids).unpersist()

    _run_foreach(read_table_stream(spark, tables_dir, "fare_taps"), handler, os.path.join(base, "checkpoint"))
    return read_batches(spark, store).select(*FARE_COLUMNS)


def gps_stream_to_table(spark: SparkSession, tables_dir: str, wd: str | None = None) -> DataFrame:
    """Typed pings with calendar fields appended to a table from the gps-data
    stream; the file sink and checkpoint make restarts exactly-once."""
    base = _dir(spark, "gps_table", wd)
    pings = ing.normalize_gps(_decoded_stream(spark, tables_dir)).select(
        "msg_offset",
        "vehicle_id",
        "route_id",
        "latitude",
        "longitude",
        "speed",
        "heading",
        "stop_sequence",
        "occupancy_level",
        "ts",
        F.hour("ts").alias("hour_of_day"),
        day_of_week("ts").alias("day_of_week"),
        is_weekend("ts").cast("int").alias("is_weekend"),
    )
    q = (
        pings.writeStream.format("parquet")
        .option("path", os.path.join(base, "table"))
        .option("checkpointLocation", os.path.join(base, "checkpoint"))
        .start()
    )
    drain(q)
    return spark.read.schema(pings.schema).parquet(os.path.join(base, "table"))


def device_ingest(spark: SparkSession, tables_dir: str, wd: str | None = None) -> DataFrame:
    """Raw device messages to typed feed tables and a quarantine, one
    classification per micro-batch; returns each message's status."""
    base = _dir(spark, "ingest", wd)
    stream = read_table_stream(spark, tables_dir, "device_messages")

    def handler(df, batch_id):
        classified = ing.classify_messages(ing.decode(df)).persist()
        ok = classified.where(F.col("status") == "ok")
        for name, fn in ing.FEEDS.items():
            write_batch(fn(ok), os.path.join(base, name), batch_id)
        write_batch(
            classified.where(F.col("status") == "quarantined").select(
                "msg_offset", "topic", "payload", "received_at", "kafka_topic", "reason"
            ),
            os.path.join(base, "quarantine"),
            batch_id,
        )
        write_batch(
            classified.select("msg_offset", "kafka_topic", "entity_id", "status", "reason"),
            os.path.join(base, "status"),
            batch_id,
        )
        classified.unpersist()

    _run_foreach(stream, handler, os.path.join(base, "checkpoint"))
    return read_batches(spark, os.path.join(base, "status")).drop("batch_id")
