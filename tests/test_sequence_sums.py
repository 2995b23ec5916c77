"""Rolling z-scores against plain Python over rows built here."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from transitflow.operators.timeseries import rolling_zscore


def test_scores_equal_plain_history(spark):
    rnd = random.Random(23)
    rows = []
    # A hot key with most rows, sparse keys with long gaps, null values.
    for i in range(700):
        k = "hot" if rnd.random() < 0.7 else rnd.choice(["k1", "k2", None])
        t = rnd.randint(0, 3 * 86400) if k != "k2" else rnd.choice([0, 3600 * 5, 86400 * 2]) + rnd.randint(0, 5)
        v = None if rnd.random() < 0.1 else float(rnd.randint(0, 100))
        rows.append((k, t, i, v))
    df = spark.createDataFrame(rows, "vehicle_id string, t long, ping_id long, v double")
    df = df.withColumn("ts", F.timestamp_seconds("t"))
    for n in (1, 10, 24):
        got = {r.ping_id: r for r in rolling_zscore(df, "v", window_size=n).collect()}
        assert len(got) == len(rows)
        for key in ("hot", "k1", "k2", None):
            seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
            for j, r in enumerate(seq):
                known = [x[3] for x in seq[max(0, j - n) : j] if x[3] is not None]
                g = got[r[2]]
                assert g.rolling_mean == (pytest.approx(statistics.fmean(known)) if known else None)
                assert g.rolling_std == (pytest.approx(statistics.stdev(known)) if len(known) > 1 else None)


def test_a_constant_history_gives_no_score(spark):
    rows = [(i, "v", 1_700_000_000 + 60 * i, 41.37 if i < 40 else 41.38) for i in range(41)]
    df = spark.createDataFrame(rows, "ping_id long, vehicle_id string, t long, speed double")
    scored = rolling_zscore(df.withColumn("ts", F.timestamp_seconds("t")), "speed")
    assert scored.where("z_score IS NOT NULL OR is_anomaly = 1").count() == 0
