"""Bucketed series helpers against plain Python over rows built here."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from transitflow.operators import sequence as sq
from transitflow.operators.timeseries import anomaly_features


@pytest.mark.parametrize("after", [False, True])
def test_frames_over_overlapping_buckets_equal_plain_history(spark, after):
    rnd = random.Random(21)
    rows = []
    # A hot key with most rows, sparse keys with gaps of hours and days,
    # repeated timestamps and null values.
    for i in range(900):
        k = "hot" if rnd.random() < 0.7 else rnd.choice(["k1", "k2", None])
        t = rnd.randint(0, 3 * 86400) if k != "k2" else rnd.choice([0, 3600 * 5, 86400 * 2]) + rnd.randint(0, 5)
        v = None if rnd.random() < 0.1 else float(rnd.randint(0, 100))
        rows.append((k, t, i, v))
    df = spark.createDataFrame(rows, "k string, t long, id long, v double").withColumn("ts", F.timestamp_seconds("t"))
    for n in (1, 3, 24):
        frame = Window.partitionBy("k", "_bucket").orderBy("ts", "id").rowsBetween(*((1, n) if after else (-n, -1)))
        near = F.transform(F.collect_list(F.struct("v")).over(frame), lambda s: s["v"])
        cut = sq.with_overlap(df, ["k"], ["ts", "id"], n, unit="hour", after=after).withColumn("near", near)
        got = {r.id: r.near for r in cut.where("NOT _copy").collect()}
        assert len(got) == len(rows)
        for key in ("hot", "k1", "k2", None):
            seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
            for j, r in enumerate(seq):
                want = [x[3] for x in (seq[j + 1 : j + 1 + n] if after else seq[max(0, j - n) : j])]
                assert got[r[2]] == want, (n, key, j)


def test_tasks_grow_with_the_rows_of_series(spark):
    rows = spark.range(1000).select(F.lit("bus").alias("k"), F.timestamp_seconds(F.col("id") * 600).alias("_bucket"))
    assert sq.in_series(rows, ["k"], 50_000_000).rdd.getNumPartitions() == 400
    assert sq.in_series(rows, ["k"], 5_000_000).rdd.getNumPartitions() == 40


def test_features_of_whole_series_equal_those_cut_by_day(spark, monkeypatch):
    rnd = random.Random(4)
    rows = [
        (i, rnd.choice(["a", "b", None]), rnd.randint(0, 5 * 86400), *[None if rnd.random() < 0.2 else float(rnd.randint(0, 90)) for _ in range(2)])
        for i in range(600)
    ]
    df = spark.createDataFrame(rows, "ping_id long, vehicle_id string, t long, speed double, occupancy_level double")
    df = df.withColumn("ts", F.timestamp_seconds("t"))
    whole = anomaly_features(df)
    # Short series are dealt out and sorted once.
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    monkeypatch.setattr(sq, "LONGEST_WHOLE", 100)
    cut = {r.ping_id: r for r in anomaly_features(df).collect()}
    found = whole.collect()
    assert len(found) == len(cut) == 600
    for r in found:
        assert all(a == pytest.approx(b) for a, b in zip(r, cut[r.ping_id]))


def test_features_return_only_the_derived_columns_asked_for(spark):
    rows = [(i, "a", 600 * i, None if i % 4 == 0 else float(i * i % 70), float(i % 9)) for i in range(60)]
    df = spark.createDataFrame(rows, "ping_id long, vehicle_id string, t long, speed double, occupancy_level double")
    df = df.withColumn("ts", F.timestamp_seconds("t"))
    only = ["speed_mean_6", "occupancy_level_z_24"]
    some = anomaly_features(df, only=tuple(only))
    assert [c for c in some.columns if c.startswith(("speed", "occupancy"))] == only
    every = anomaly_features(df).select("ping_id", *only)
    assert some.select("ping_id", *only).orderBy("ping_id").collect() == every.orderBy("ping_id").collect()
