"""Streams resumed from a checkpoint equal the batch result over the whole table."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from transitflow.operators import dedupe as dd
from transitflow.plans import streams


def _same(a, b, key):
    pa, pb = a.toPandas(), b.toPandas()
    cols = list(pa.columns)
    ra = sorted(rows_of(pa, cols), key=lambda r: [str(r[cols.index(k)]) for k in key])
    rb = sorted(rows_of(pb, cols), key=lambda r: [str(r[cols.index(k)]) for k in key])
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


def _land(spark, src_dir, name, landing, parts, order="ts"):
    """Write a table as ``parts`` files of consecutive rows into a landing
    folder copy, returning the file paths in order."""
    staged = os.path.join(landing, "_staged", name)
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    df.repartitionByRange(parts, order).write.parquet(staged)
    return sorted(
        os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet")
    )


def _publish(files, tables_dir, name):
    target = os.path.join(tables_dir, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(target, f"part-{i:03d}-{os.path.basename(f)}"))


def test_fare_store_rerun_adds_nothing(spark, sf001, scratch_dir):
    wd = os.path.join(scratch_dir, "work")
    first = streams.fare_store(spark, sf001, wd=wd).count()
    # A second job over the same input with a new checkpoint but the same store.
    store_only = os.path.join(scratch_dir, "work2")
    os.makedirs(store_only)
    shutil.copytree(os.path.join(wd, "fares"), os.path.join(store_only, "fares"))
    again = streams.fare_store(spark, sf001, wd=store_only).count()
    assert first == again == dd.fare_store(spark.read.parquet(f"{sf001}/fare_taps.parquet")).count()


def _arrivals(spark, scratch, name, schema, batches):
    """Land a table whose rows arrive in the given micro-batches, running the
    job after each."""
    tables, wd = os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    for rows in batches:
        df = spark.createDataFrame(rows, schema).withColumn("ts", F.to_timestamp("ts"))
        df.coalesce(1).write.mode("append").parquet(os.path.join(tables, f"{name}.parquet"))
        yield tables, wd


def test_late_gate_counts_are_counted(spark, scratch_dir):
    batches = [
        [(1, "S1", "entry", 5, "2025-03-03 10:00:00"), (2, "S2", "entry", 1, "2025-03-03 10:45:00")],
        [(3, "S1", "entry", 7, "2025-03-03 10:20:00")],
    ]
    schema = "gate_event_id long, stop_id string, direction string, count int, ts string"
    for tables, wd in _arrivals(spark, scratch_dir, "gate_counts", schema, batches):
        got = {r["stop_id"]: r["occupancy"] for r in streams.station_occupancy(spark, tables, wd=wd).collect()}
    assert got == {"S1": 12, "S2": 1}


def test_late_weather_is_current_within_its_lifetime(spark, scratch_dir):
    measures = "temperature double, humidity double, precipitation double, wind_speed double"
    row = lambda i, zone, ts: (i, zone, 20.0, 50.0, 0.0, 5.0, "clear", ts)
    batches = [[row(1, "zone_a", "2025-03-03 10:30:00")], [row(2, "zone_b", "2025-03-03 10:15:00")]]
    schema = f"obs_id long, location string, {measures}, weather_condition string, ts string"
    for tables, wd in _arrivals(spark, scratch_dir, "weather_obs", schema, batches):
        got = {r["location"] for r in streams.current_weather(spark, tables, wd=wd).collect()}
    assert got == {"zone_a", "zone_b"}


def test_a_fare_sent_again_with_another_date_is_stored_once(spark, scratch_dir):
    columns = "card_id stop_id route_id vehicle_id transaction_type passenger_category".split()
    schema = "transaction_id string, " + ", ".join(f"{c} string" for c in columns) + ", amount decimal(10,2), ts string"
    batches = [[("t1", *"cabde", "adult", None, "2025-03-03 10:00:00")], [("t1", *"cabde", "adult", None, "2025-03-04 10:00:00")]]
    tables, wd = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "work")
    for rows in batches:
        df = spark.createDataFrame(rows, schema).withColumn("ts", F.to_timestamp("ts")).withColumn("received_at", F.col("ts"))
        df.write.mode("append").parquet(os.path.join(tables, "fare_taps.parquet"))
        stored = streams.fare_store(spark, tables, wd=wd).collect()
    assert [r["ts"].day for r in stored] == [3]


def test_a_late_row_summarises_only_its_own_hour(spark, scratch_dir):
    schema = "gate_event_id long, stop_id string, direction string, count int, ts string"
    rows = [(i, "S1", "entry", 1, f"2025-03-03 {6 + i:02d}:00:00") for i in range(10)]
    late = [(90, "S1", "exit", 5, "2025-03-03 08:30:00")]
    for tables, wd in _arrivals(spark, scratch_dir, "gate_counts", schema, [rows, late]):
        got = streams.station_occupancy(spark, tables, wd=wd).collect()
    assert [r["occupancy"] for r in got] == [7]  # 3 people at 08:00 leave, 7 come later
    summaries = spark.read.parquet(os.path.join(wd, "idle-3600", "summaries"))
    assert [tuple(r)[1:] for r in summaries.where("batch_id = 1").select("stop_id", "total", "floor").collect()] == [(-4, 0)]


def test_congestion_alerts_equal_sql_whatever_arrives_when(spark, odd, scratch_dir):
    from tests.oracle import assert_same, duck
    from transitflow.operators.alerts import CONGESTION_ALERTS_SQL

    con = duck(odd)
    assert assert_same(streams.congestion_alerts(spark, odd), con, CONGESTION_ALERTS_SQL) > 10
    tables, wd = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "work")
    files = _land(spark, odd, "gps_pings", scratch_dir, 4, order="ts")
    for part in ([files[2]], files[1:3], files):  # the newest quarter and the oldest come last
        _publish(part, tables, "gps_pings")
        streams.congestion_alerts(spark, tables, wd=wd)
    got = streams.congestion_alerts(spark, tables, wd=wd)  # a restart adds nothing
    pings = spark.read.parquet(os.path.join(tables, "gps_pings.parquet"))
    con.execute("DROP VIEW gps_pings")
    con.execute(f"CREATE VIEW gps_pings AS SELECT * FROM read_parquet('{tables}/gps_pings.parquet/*.parquet')")
    assert pings.count() > 0 and assert_same(got, con, CONGESTION_ALERTS_SQL) > 10


def test_windows_are_appended_once_they_close(spark, scratch_dir):
    # Pings made up for the test: the third batch is late for a closed minute.
    from transitflow.streaming.windows import closed_windows

    ping = lambda minute, speed: ("R1", f"2025-03-03 10:{minute:02d}:30", speed, 10)
    batches = [[ping(0, 10.0), ping(1, 20.0)], [ping(3, 30.0)], [ping(0, 30.0)]]
    wanted = [{0: 10.0}, {0: 10.0, 1: 20.0}, {0: 20.0, 1: 20.0}]
    arriving = _arrivals(spark, scratch_dir, "gps_pings", "route_id string, ts string, speed double, occupancy_level int", batches)
    for (tables, wd), want in zip(arriving, wanted):
        shown = streams.stream_route_congestion(spark, tables, wd=wd)
        closed = closed_windows(streams.ROUTE_MINUTES, spark, wd).collect()
        assert {r["minute"].minute: r["avg_speed"] for r in closed} == want and len(closed) == len(want)
    assert shown.count() == 3
    written = spark.read.parquet(os.path.join(wd, "windows")).groupBy("batch_id").count().collect()
    assert {r["batch_id"]: r["count"] for r in written} == {0: 1, 1: 1, 2: 1}
