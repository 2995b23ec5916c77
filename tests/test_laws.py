"""Checks of stated laws for jobs whose exact output is open: chunk
constraints, forecast accuracy against the seasonal-naive forecast,
approximate distinct-count error, export round trips and event merges."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from transitflow.operators import dedupe as dd
from transitflow.plans import jobs, model_jobs, pipelines


def _check_chunks(text, chunks, size=1000, overlap=200):
    for c in chunks:
        assert 1 <= len(c) <= size
    # Every non-white-space character is covered, in order.
    pos = 0
    covered = set()
    for c in chunks:
        start = text.find(c, max(0, pos - overlap))
        assert start >= 0
        covered.update(range(start, start + len(c)))
        pos = start + len(c)
    missing = [i for i, ch in enumerate(text) if not ch.isspace() and i not in covered]
    assert not missing
    for a, b in zip(chunks, chunks[1:]):
        ov = 0
        for k in range(min(len(a), len(b), overlap + 50), 0, -1):
            if a.endswith(b[:k]):
                ov = k
                break
        assert ov <= overlap


def _words(seed: int, n: int) -> list[str]:
    import random

    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rnd.randint(2, 9))) for _ in range(n)]


# Made-up texts of random letters: paragraphs, one long line of words, a run
# without any separator, and lines followed by an unbroken run.
TEXTS = [
    "",
    "   \n\n  ",
    "short text",
    "\n\n".join(" ".join(_words(i, 12)) for i in range(300)),
    " ".join(_words(1, 900)),
    "".join(_words(2, 500))[:2600],
    "\n".join(" ".join(_words(100 + i, 5)) for i in range(80)) + "".join(_words(3, 400))[:1500] + "\n\nend",
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_unique_riders_error(spark, request, tables):
    d = request.getfixturevalue(tables)
    fares = spark.read.parquet(f"{d}/fare_taps.parquet").where("card_id IS NOT NULL AND stop_id IS NOT NULL")
    exact = fares.groupBy("stop_id", F.to_date("ts").alias("date")).agg(F.count_distinct("card_id").alias("exact"))
    got = jobs.approx_unique_riders(spark, d).join(exact, ["stop_id", "date"], "full").toPandas()
    assert got.riders.notna().all() and got.exact.notna().all()
    err = (got.riders - got.exact).abs()
    ok = err <= (0.05 * got.exact).clip(lower=1)
    assert ok.mean() >= 0.95
    assert (err <= 0.15 * got.exact.clip(lower=1)).all()


def test_forecaster_beats_seasonal_naive(spark, sf001):
    preds = model_jobs.fit_forecaster(spark, sf001).toPandas()
    seqs = model_jobs.make_sequences(spark, sf001).where("split = 'validation'").toPandas()
    naive = []
    for inputs, targets in zip(seqs.inputs, seqs.targets):
        for s in range(1, 7):
            naive.append(abs(targets[s - 1] - inputs[s - 1]))
    assert len(preds) == len(naive)
    model_mae = (preds.actual - preds.predicted).abs().mean()
    assert model_mae <= sum(naive) / len(naive) + 1e-12


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_export_round_trip(spark, sf001, scratch_dir, fmt):
    out = pipelines.data_export(
        spark, sf001, "gps", "2025-03-10 00:00:00", "2025-03-12 00:00:00", fmt, {"route_id": "R001"},
        out_dir=os.path.join(scratch_dir, "exp"),
    )
    src = spark.read.parquet(f"{sf001}/gps_pings.parquet").where(
        "ts >= '2025-03-10 00:00:00' AND ts < '2025-03-12 00:00:00' AND route_id = 'R001'"
    )
    assert out.schema == src.schema
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    listed = os.listdir(os.path.join(scratch_dir, "exp", f"gps.{fmt}"))
    assert all(re.match(r"(part-|_SUCCESS|\.)", f) for f in listed)


def test_event_merge_equals_upsert_of_all_versions(spark, sf001):
    notices = spark.read.parquet(f"{sf001}/event_notices.parquet")
    cut = notices.agg(F.expr("percentile_approx(unix_micros(received_at), 0.5)").alias("c")).first()["c"]
    early = notices.where(F.unix_micros("received_at") <= cut)
    late = notices.where(F.unix_micros("received_at") > cut)
    merged = dd.merge_events(dd.event_upsert(early), late)
    whole = dd.event_upsert(notices)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
