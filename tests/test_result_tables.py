"""Jobs leave their result tables behind, and a rerun adds nothing."""

import os

import pytest
from pyspark.sql import functions as F

from transitflow.operators import ingest as ing
from transitflow.plans import jobs


@pytest.mark.parametrize("job", [jobs.route_congestion, jobs.passenger_flows, jobs.od_trips, jobs.encode_messages])
def test_a_rerun_replaces_the_table(spark, sf0001, scratch_dir, job):
    out = os.path.join(scratch_dir, "table")
    rows = job(spark, sf0001, out=out).count()
    assert rows > 0 and job(spark, sf0001, out=out).count() == rows == spark.read.parquet(out).count()


def test_pings_are_parted_into_clean_and_quarantined(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "pings")
    checked = jobs.validate_pings(spark, odd, out=out)
    for valid in (True, False):
        stored = spark.read.parquet(os.path.join(out, f"valid={str(valid).lower()}"))
        assert stored.count() == checked.where(F.col("valid") == valid).count() > 0


def test_flagged_pings_become_alerts(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "alerts")
    flagged = jobs.rolling_zscore(spark, sf001, alerts_out=out).where("is_anomaly = 1").count()
    assert spark.read.parquet(out).count() == flagged


def test_every_ok_message_is_encoded_and_stored(spark):
    rows = [(1, "station/S1/turnstile", '{"direction": "entry", "count": null}', "2025-03-03 10:00:00")]
    messages = spark.createDataFrame(rows, "msg_offset long, topic string, payload string, received_at string")
    messages = messages.withColumn("received_at", F.to_timestamp("received_at"))
    ok = ing.device_ingest(messages).where("status = 'ok'").count()
    assert ing.encode_messages(messages).count() == ok == ing.split_feeds(messages)["turnstiles"].count()


def test_notices_are_merged_into_stored_events(spark, odd, scratch_dir):
    notices = spark.read.parquet(os.path.join(odd, "event_notices.parquet"))
    middle = notices.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    notices.where(F.col("received_at") <= F.lit(middle)).write.parquet(os.path.join(scratch_dir, "event_notices.parquet"))
    stored, merged = os.path.join(scratch_dir, "stored"), os.path.join(scratch_dir, "merged")
    earlier = jobs.event_upsert(spark, scratch_dir, out=stored)
    now = jobs.event_upsert(spark, odd, stored=stored, out=merged)
    anew = jobs.event_upsert(spark, odd)
    assert now.exceptAll(anew).count() == anew.exceptAll(now).count() == 0 < earlier.count()
    again = jobs.event_upsert(spark, odd, stored=merged)
    assert again.exceptAll(anew).count() == 0


def test_late_notices_are_merged(spark, odd):
    from transitflow.operators import dedupe as dd

    notices = spark.read.parquet(f"{odd}/event_notices.parquet").orderBy("received_at").toPandas()
    whole = spark.read.parquet(f"{odd}/event_notices.parquet")
    times = sorted(notices["received_at"].drop_duplicates())
    late = whole.where(F.col("received_at").isin([t.to_pydatetime() for t in times[3::7]]))
    stored = dd.event_upsert(whole.join(late.select("event_id", "received_at"), ["event_id", "received_at"], "left_anti"))
    want = sorted(map(str, dd.event_upsert(whole).collect()))
    assert sorted(map(str, dd.merge_feed(stored, whole).collect())) == want
    # New events that land late are merged from the new notices alone as well.
    fresh = late.join(stored, "event_id", "left_anti")
    assert dd.merge_feed(stored, fresh).count() == stored.count() + fresh.select("event_id").distinct().count()
