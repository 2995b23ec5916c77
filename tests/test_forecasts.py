"""Demand forecasts: saved models, cut-offs and the promised rows."""

import os

from pyspark.sql import functions as F

from transitflow.operators.forecast import Forecaster
from transitflow.plans import model_jobs


def test_a_saved_model_forecasts_alike(spark, sf0001, scratch_dir):
    path = os.path.join(scratch_dir, "model")
    validation = model_jobs.fit_forecaster(spark, sf0001, path)
    model = Forecaster.load(spark, path)
    samples = model_jobs.make_sequences(spark, sf0001).where("split = 'validation'")
    again = model.predict(samples).select("stop_id", "sample_index", "step", F.col("predicted").alias("again"))
    pairs = validation.join(again, ["stop_id", "sample_index", "step"])
    assert pairs.count() == validation.count() > 0
    assert pairs.where(F.abs(F.col("predicted") - F.col("again")) > 1e-9).count() == 0

    rows = model_jobs.forecast_demand(spark, sf0001, horizon=3, model_path=path).collect()
    stops = spark.read.parquet(os.path.join(sf0001, "stops.parquet")).select("stop_id").distinct().count()
    assert len({(r.stop_id, r.step) for r in rows}) == len(rows) == 3 * stops
    assert all(r.lower <= r.predicted <= r.upper for r in rows) and {r.method for r in rows} <= {"model", "baseline"}


def test_forecasts_ignore_what_came_later(spark, sf0001, scratch_dir):
    as_of = "2025-03-20 00:00:00"
    for name in ("stops", "fare_taps"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        known = table.where(F.col("ts") < as_of) if name == "fare_taps" else table
        known.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    full, cut = (
        {(r.stop_id, r.step): r.predicted for r in model_jobs.forecast_recursive(spark, d, as_of, 2).collect()}
        for d in (sf0001, scratch_dir)
    )
    assert full.keys() == cut.keys() and all(abs(full[k] - cut[k]) < 1e-6 for k in full)


def test_scoring_uses_the_saved_model_and_logs_each_prediction_once(spark, sf0001, scratch_dir, monkeypatch):
    as_of, model, log = "2025-03-20 08:00:00", os.path.join(scratch_dir, "m"), os.path.join(scratch_dir, "log")
    stops = spark.read.parquet(os.path.join(sf0001, "stops.parquet"))
    fares = spark.read.parquet(os.path.join(sf0001, "fare_taps.parquet"))
    first = {(r.location_id, r.step): r for r in model_jobs.score_saved_forecaster(spark, sf0001, as_of, model, log).collect()}
    assert len(first) == 6 * stops.count()
    assert all(r.predicted_value >= 0 and r.prediction_horizon == 60 * r.step for r in first.values())
    taps = fares.where("transaction_type = 'tap_in' AND ts >= '2025-03-20 08:00:00' AND ts < '2025-03-20 14:00:00'")
    known = stops.select("stop_id").join(taps.dropDuplicates(["transaction_id"]), "stop_id").count()
    assert sum(r.actual_value for r in first.values()) == known

    def no_training(*_, **__):
        raise AssertionError("trained again")

    monkeypatch.setattr(model_jobs, "fit_forecaster", no_training)
    # Fares end at the cut-off here: same forecasts, and nothing to set beside them.
    cut = os.path.join(scratch_dir, "cut")
    stops.write.parquet(f"{cut}/stops.parquet")
    fares.where(F.col("ts") < as_of).write.parquet(f"{cut}/fare_taps.parquet")
    for tables, ended in ((sf0001, False), (cut, True)):
        again = model_jobs.score_saved_forecaster(spark, tables, as_of, model, log).collect()
        assert {(r.location_id, r.step): r.predicted_value for r in again} == {k: r.predicted_value for k, r in first.items()}
        assert all((r.actual_value is None) == ended for r in again)
        assert spark.read.parquet(log).count() == len(first)
