"""Jobs for forecasting, spatial dispatch analytics and stop clustering."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import congestion as cg
from transitflow.operators import dedupe as dd
from transitflow.operators import dispatch as dp
from transitflow.operators import features as ft
from transitflow.operators import flows as fl
from transitflow.operators import forecast as fc
from transitflow.operators import live as lv
from transitflow.operators import spatial as sp
from transitflow.plans.defaults import BACKTEST_AS_OF, EVENT_MAP_AS_OF, REPORT_AS_OF, TRAIN_SPLIT_AT
from transitflow.session import checkpoint_dir
from transitflow.sources.tables import read_table
from transitflow.streaming.sinks import table_exists


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _fares(spark: SparkSession, d: str) -> DataFrame:
    return dd.fare_store(_t(spark, d, "fare_taps"))


def graph_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.graph_snapshots(_t(spark, tables_dir, "stops"), _fares(spark, tables_dir))


def make_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.make_sequences(graph_snapshots(spark, tables_dir))


def _stop_ids(spark: SparkSession, d: str) -> DataFrame:
    fares = _t(spark, d, "fare_taps").select("stop_id").where(F.col("stop_id").isNotNull())
    return _t(spark, d, "stops").select("stop_id").unionByName(fares).distinct()


def baseline_forecast(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, horizon: int = 24) -> DataFrame:
    demand = fl.historical_demand(_fares(spark, tables_dir))
    return fc.baseline_forecast(demand, _stop_ids(spark, tables_dir), as_of, horizon)


def regression_metrics(spark: SparkSession, tables_dir: str, as_of: str = BACKTEST_AS_OF, horizon: int = 24) -> DataFrame:
    """Back-test of the baseline forecast against the tap-ins that happened."""
    fares = _fares(spark, tables_dir)
    stops = _t(spark, tables_dir, "stops").select("stop_id")
    pred = fc.baseline_forecast(fl.historical_demand(fares), stops, as_of, horizon)
    actual = fc.graph_snapshots(_t(spark, tables_dir, "stops"), fares).select(
        "stop_id", F.col("hour").alias("time_point"), F.col("tap_ins").alias("actual")
    )
    pairs = pred.join(actual, ["stop_id", "time_point"], "left").select(
        F.coalesce("actual", F.lit(0)).alias("actual"), "predicted"
    )
    return fc.regression_metrics(pairs, "demand")


def saved_forecaster(spark: SparkSession, tables_dir: str) -> str:
    """Where the forecaster of a table folder is kept unless a path is given."""
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(checkpoint_dir(spark), "forecasters", name)


def fit_forecaster(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, as_of: str | None = None
) -> DataFrame:
    """Validation forecasts of the per-step model trained on training samples.

    The models with their scaling statistics and parameters (chosen family and
    hold-out errors per step, feature list) are saved at ``model_path``, by
    default ``saved_forecaster``, and the train and validation errors beside
    them.  With ``as_of`` only fares before it are used.
    """
    path = model_path or saved_forecaster(spark, tables_dir)
    fares = _fares(spark, tables_dir)
    if as_of:
        fares = fares.where(F.col("ts") < F.lit(as_of).cast("timestamp"))
    seqs = fc.make_sequences(fc.graph_snapshots(_t(spark, tables_dir, "stops"), fares)).cache()
    model = fc.fit_forecaster(seqs)
    model.save(path)
    preds = model.predict(seqs.where(F.col("split") == "validation"))
    train = fc.forecast_errors(model.predict(seqs.where(F.col("split") == "train"))).withColumn("split", F.lit("train"))
    val = fc.forecast_errors(preds).withColumn("split", F.lit("validation"))
    train.unionByName(val).write.mode("overwrite").parquet(os.path.join(path, "errors"))
    return preds.select(
        "stop_id", F.col("sample_index").cast("int").alias("sample_index"), F.col("step").cast("int").alias("step"),
        F.col("actual").cast("long").alias("actual"), "predicted",
    )


def score_saved_forecaster(
    spark: SparkSession, tables_dir: str, as_of: str = BACKTEST_AS_OF, model_path: str | None = None, out: str | None = None
) -> DataFrame:
    """Forecast each stop's next six hours with the saved forecaster and log
    the predictions beside what then happened.

    Nothing is trained unless no forecaster is saved yet; then one is fitted on
    the fares before ``as_of``.  The log (``out``, by default beside the model)
    has a folder per model version and cut-off, which a rerun replaces.
    """
    path = model_path or saved_forecaster(spark, tables_dir)
    if not table_exists(spark, os.path.join(path, "params")):
        fit_forecaster(spark, tables_dir, path, as_of)
    model = fc.Forecaster.load(spark, path)
    scored = fc.score_stops(model, _t(spark, tables_dir, "stops"), _fares(spark, tables_dir), as_of).select(
        F.lit("stop_demand_forecaster").alias("model_name"),
        F.lit(model.version).alias("model_version"),
        F.col("stop_id").alias("location_id"),
        F.lit("passenger_count").alias("prediction_type"),
        F.col("step").cast("int").alias("step"),
        (60 * F.col("step")).cast("int").alias("prediction_horizon"),
        F.col("hour").alias("prediction_timestamp"),
        F.col("predicted").alias("predicted_value"),
        F.col("actual").alias("actual_value"),
    )
    made_at = F.date_format(F.lit(as_of).cast("timestamp"), "yyyy-MM-dd'T'HH")
    log = out or os.path.join(path, "predictions")
    logged = scored.withColumn("made_at", made_at)
    (
        logged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model_version", "made_at")
        .parquet(log)
    )
    rows = spark.read.schema(logged.schema).parquet(log)
    return rows.where((F.col("model_version") == model.version) & (F.col("made_at") == made_at)).select(*scored.columns)


def _forecaster_at(spark: SparkSession, tables_dir: str, as_of: str, model_path: str | None) -> fc.Forecaster:
    """The saved forecaster, or one fitted on what was known at ``as_of``."""
    if model_path:
        return fc.Forecaster.load(spark, model_path)
    known = _fares(spark, tables_dir).where(F.col("ts") < F.lit(as_of).cast("timestamp"))
    return fc.fit_forecaster(fc.make_sequences(fc.graph_snapshots(_t(spark, tables_dir, "stops"), known)))


def forecast_recursive(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, horizon: int = 168, model_path: str | None = None
) -> DataFrame:
    """Hourly tap-in forecasts per stop, each step fed back into the next.
    ``model_path`` names a model that ``fit_forecaster`` saved."""
    model = _forecaster_at(spark, tables_dir, as_of, model_path)
    windows = fc.last_window(graph_snapshots(spark, tables_dir), as_of)
    return fc.forecast_recursive(windows, model, as_of, horizon)


def forecast_demand(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, horizon: int = 24, locations=None, min_history: int = 24,
    model_path: str | None = None,
) -> DataFrame:
    """Hourly tap-in forecasts: the fitted model fed recursively for stops
    with at least ``min_history`` hourly rows before ``as_of``, the baseline
    otherwise; fixed 0.8x - 1.2x band.  ``model_path`` names a saved model."""
    if not 1 <= horizon <= 168:
        raise ValueError("horizon must be within 1..168")
    fares = _fares(spark, tables_dir)
    stops = _t(spark, tables_dir, "stops").select("stop_id")
    if locations is not None:
        stops = stops.where(F.col("stop_id").isin(list(locations)))
    demand = fl.historical_demand(fares)
    t = F.lit(as_of).cast("timestamp")
    history = demand.where(F.col("period_start") < t).groupBy("stop_id").agg(F.count(F.lit(1)).alias("rows"))
    eligible = stops.join(history.where(F.col("rows") >= min_history), "stop_id", "left_semi")
    model = _forecaster_at(spark, tables_dir, as_of, model_path)
    windows = fc.last_window(fc.graph_snapshots(_t(spark, tables_dir, "stops"), fares), as_of).join(eligible, "stop_id", "left_semi")
    modelled = fc.forecast_recursive(windows, model, as_of, horizon).withColumn("method", F.lit("model"))
    rest = stops.join(windows.select("stop_id"), "stop_id", "left_anti")
    base = fc.baseline_forecast(demand, rest, as_of, horizon).withColumn("method", F.lit("baseline"))
    out = modelled.unionByName(base)
    return fc.with_band(out).select("stop_id", "step", "time_point", "predicted", "lower", "upper", "method")


def forecast_congestion(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, horizon: int = 6, routes=None
) -> DataFrame:
    if not 1 <= horizon <= 48:
        raise ValueError("horizon must be within 1..48")
    congestion = cg.route_congestion(_t(spark, tables_dir, "gps_pings"))
    return fc.congestion_forecast(congestion, congestion.select("route_id"), as_of, horizon, routes)


# --- spatial and dispatch ---------------------------------------------------------


def _live(spark: SparkSession, d: str) -> DataFrame:
    return lv.latest_vehicle_positions(_t(spark, d, "gps_pings"))


def _occupancy(spark: SparkSession, d: str) -> DataFrame:
    return lv.station_occupancy(_t(spark, d, "gate_counts"))


def nearby_demand(spark: SparkSession, tables_dir: str, radius: float = 0.1) -> DataFrame:
    return sp.nearby_demand(_live(spark, tables_dir), _t(spark, tables_dir, "stops"), _occupancy(spark, tables_dir), radius)


def vehicles_at_stops(spark: SparkSession, tables_dir: str, radius: float = 0.05) -> DataFrame:
    return sp.vehicles_at_stops(
        _live(spark, tables_dir), _t(spark, tables_dir, "stops"), _occupancy(spark, tables_dir),
        _t(spark, tables_dir, "vehicles"), radius,
    )


def event_impact(spark: SparkSession, tables_dir: str, as_of: str = EVENT_MAP_AS_OF) -> DataFrame:
    return sp.event_impact(dd.event_upsert(_t(spark, tables_dir, "event_notices")), _t(spark, tables_dir, "stops"), as_of)


def cluster_stops(spark: SparkSession, tables_dir: str, eps: float = 0.01, min_points: int = 3) -> DataFrame:
    return sp.cluster_stops(_t(spark, tables_dir, "stops"), eps, min_points)


def _vehicle_state(spark: SparkSession, d: str) -> DataFrame:
    """Live vehicles with capacity, nearby demand, route congestion of the
    last hour and total waiting passengers."""
    pings = _t(spark, d, "gps_pings")
    live = lv.latest_vehicle_positions(pings)
    near = nearby_demand(spark, d)
    # The latest time is read first, so that it can prune the second scan.
    latest = F.timestamp_micros(F.lit(live.agg(F.unix_micros(F.max("ts"))).first()[0]))
    congestion = cg.route_congestion(cg.pings_behind(pings, latest, "1 HOUR")).where(
        (F.col("minute") >= latest - F.expr("INTERVAL 1 HOUR")) & (F.col("minute") <= latest)
    ).groupBy("route_id").agg(F.avg("overall_congestion_score").alias("route_congestion"))
    total = _occupancy(spark, d).agg(F.coalesce(F.sum("occupancy"), F.lit(0)).alias("total_waiting"))
    return (
        live.select("vehicle_id", "route_id")
        .join(_t(spark, d, "vehicles").select("vehicle_id", "capacity"), "vehicle_id", "left")
        .join(near, "vehicle_id", "left")
        .join(congestion, "route_id", "left")
        .crossJoin(F.broadcast(total))
    )


def score_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.action_scores(_vehicle_state(spark, tables_dir)).select(
        "vehicle_id", "route_id", "adjustment", "dispatch", "nearby_waiting", "capacity", "route_congestion", "total_waiting", "score"
    )


def recommend_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.recommend(dp.action_scores(_vehicle_state(spark, tables_dir)))


def _snapshots(spark: SparkSession, d: str):
    pings = _t(spark, d, "gps_pings")
    fleet = dp.with_fuel(dp.fleet_snapshots(pings), _t(spark, d, "fuel_readings"))
    return fleet, dp.station_load(_t(spark, d, "gate_counts"))


def system_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet, load = _snapshots(spark, tables_dir)
    return dp.system_score(fleet, load)


def fleet_state_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    fleet, load = _snapshots(spark, tables_dir)
    weather = ft.hourly_weather(_t(spark, tables_dir, "weather_obs"))
    events = dd.event_upsert(_t(spark, tables_dir, "event_notices"))
    snaps = fleet.select("snapshot").distinct()
    active = (
        snaps.join(events, (F.col("start_time") <= F.col("snapshot")) & (F.col("snapshot") < F.col("end_time")), "left")
        .groupBy("snapshot")
        .agg(F.count("event_id").alias("events"))
    )
    congestion = cg.route_congestion(_t(spark, tables_dir, "gps_pings"))
    bounds = _t(spark, tables_dir, "stops").agg(
        F.min(F.col("latitude").cast("double")).alias("lat_lo"),
        F.max(F.col("latitude").cast("double")).alias("lat_hi"),
        F.min(F.col("longitude").cast("double")).alias("lon_lo"),
        F.max(F.col("longitude").cast("double")).alias("lon_hi"),
    )
    return dp.fleet_state_features(fleet, load, weather, active, congestion, bounds)


def service_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service day: passengers served (tap-ins), waiting per passenger,
    pings per vehicle (activity per unit of fleet), the fleet's mean fuel level
    and the mean snapshot score; then the mean and population std of each across days."""
    fleet, load = _snapshots(spark, tables_dir)
    scores = dp.system_score(fleet, load).groupBy(F.to_date("snapshot").alias("date")).agg(
        F.avg("score").alias("score"), F.sum("total_waiting").alias("waiting"), F.avg("mean_fuel").alias("mean_fuel")
    )
    served = _fares(spark, tables_dir).where(F.col("transaction_type") == "tap_in").groupBy(
        F.to_date("ts").alias("date")
    ).agg(F.count(F.lit(1)).alias("served"))
    activity = _t(spark, tables_dir, "gps_pings").groupBy(F.to_date("ts").alias("date")).agg(
        (F.count(F.lit(1)) / F.greatest(F.count_distinct("vehicle_id"), F.lit(1))).alias("pings_per_vehicle")
    )
    days = scores.join(served, "date", "full").join(activity, "date", "full").select(
        "date",
        F.coalesce("served", F.lit(0)).alias("served"),
        (F.coalesce("waiting", F.lit(0)) / F.greatest(F.coalesce("served", F.lit(0)), F.lit(1))).alias("wait_per_passenger"),
        F.coalesce("pings_per_vehicle", F.lit(0.0)).alias("pings_per_vehicle"),
        "mean_fuel",
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    metrics = ["served", "wait_per_passenger", "pings_per_vehicle", "mean_fuel", "score"]
    per_day = days.select(
        F.lit("day").alias("level"), "date", *[F.col(m).cast("double").alias(m) for m in metrics]
    )
    mean = days.agg(*[F.avg(m).alias(m) for m in metrics]).select(F.lit("mean").alias("level"), F.lit(None).cast("date").alias("date"), *metrics)
    std = days.agg(*[F.stddev_pop(m).alias(m) for m in metrics]).select(F.lit("std").alias("level"), F.lit(None).cast("date").alias("date"), *metrics)
    return per_day.unionByName(mean).unionByName(std)


# --- graph learning -------------------------------------------------------------


def _stop_graph_features(spark: SparkSession, d: str, before) -> DataFrame:
    """Per base-graph node: 3-hop smoothed stop features from fares before ``before``."""
    from transitflow.operators import graph_learning as gl
    from transitflow.operators import network as nw

    stops = _t(spark, d, "stops")
    base = nw.base_network(nw.route_connections(_t(spark, d, "gps_pings"), _t(spark, d, "routes")))
    nodes, edges = nw.graph_tables(base, base.limit(0).select(F.lit("x").alias("graph"), "node_a", "node_b"), stops)
    nodes = nodes.where(F.col("graph") == "base").select("node_id")
    edges = edges.where(F.col("graph") == "base")
    fares = _fares(spark, d).where(F.col("ts") < F.lit(before).cast("timestamp"))
    per_stop = fares.groupBy(F.col("stop_id").alias("node_id")).agg(
        F.count_if(F.col("transaction_type") == "tap_in").alias("tap_ins"),
        F.count_if(F.col("transaction_type") == "tap_out").alias("tap_outs"),
    )
    pos = stops.select(
        F.col("stop_id").alias("node_id"),
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
    )
    x = nodes.join(per_stop, "node_id", "left").join(pos, "node_id", "left")
    return gl.propagate(x, edges.select("graph", "node_a", "node_b"), ["tap_ins", "tap_outs", "lat", "lon"], hops=3)


def predict_nodes(spark: SparkSession, tables_dir: str, split: str = TRAIN_SPLIT_AT) -> DataFrame:
    """Each stop's tap-ins after ``split`` regressed on its 3-hop neighbourhood
    features from before it; a seeded 80% of stops train the model."""
    from transitflow.operators import graph_learning as gl

    feats = _stop_graph_features(spark, tables_dir, split)
    target = _fares(spark, tables_dir).where(
        (F.col("ts") >= F.lit(split).cast("timestamp")) & (F.col("transaction_type") == "tap_in")
    ).groupBy(F.col("stop_id").alias("node_id")).agg(F.count(F.lit(1)).alias("target"))
    rows = feats.join(target, "node_id", "left").withColumns(
        {
            "target": F.coalesce("target", F.lit(0)).cast("double"),
            "is_train": F.abs(F.xxhash64("node_id", F.lit(7))) % 10 < 8,
        }
    )
    out = gl.fit_and_predict(rows, "graph_features", "target")
    return out.select("node_id", F.when(F.col("is_train"), "train").otherwise("test").alias("split"), F.col("target").alias("actual"), "predicted")


def predict_spatiotemporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-hour tap-ins per stop from its previous 24 hours plus its 3-hop
    neighbourhood features; trained on the chronological training samples."""
    from transitflow.operators import graph_learning as gl

    seqs = make_sequences(spark, tables_dir)
    first_val = seqs.where(F.col("split") == "validation").agg(F.min("start_hour").alias("t")).first()["t"]
    feats = _stop_graph_features(spark, tables_dir, first_val).withColumnRenamed("node_id", "stop_id")
    rows = seqs.join(feats, "stop_id").select(
        "stop_id",
        "sample_index",
        "split",
        F.concat(F.transform("inputs", lambda v: v.cast("double")), "graph_features").alias("features"),
        F.col("targets")[0].cast("double").alias("target"),
        (F.col("split") == "train").alias("is_train"),
    )
    out = gl.fit_and_predict(rows, "features", "target")
    return out.select("stop_id", "sample_index", "split", F.col("target").alias("actual"), F.greatest("predicted", F.lit(0.0)).alias("predicted"))


def predict_od_flows(spark: SparkSession, tables_dir: str, split: str = TRAIN_SPLIT_AT) -> DataFrame:
    """Hourly passengers per (origin, destination) from both ends' neighbourhood
    features and cyclical time features; trained on hours before ``split``."""
    from transitflow.functions.calendar import cyclical_columns
    from transitflow.operators import graph_learning as gl

    feats = _stop_graph_features(spark, tables_dir, split)
    trips = fl.od_trips(_fares(spark, tables_dir)).where(
        F.col("origin_stop_id").isNotNull() & F.col("destination_stop_id").isNotNull()
    )
    trips = trips.groupBy("origin_stop_id", "destination_stop_id", "time_window_start").agg(
        F.sum("passenger_count").alias("passengers")
    )
    cyc = cyclical_columns("time_window_start", with_month=False)
    rows = (
        trips.join(feats.select(F.col("node_id").alias("origin_stop_id"), F.col("graph_features").alias("fo")), "origin_stop_id")
        .join(feats.select(F.col("node_id").alias("destination_stop_id"), F.col("graph_features").alias("fd")), "destination_stop_id")
        .select(
            "origin_stop_id",
            "destination_stop_id",
            "time_window_start",
            F.concat("fo", "fd", F.array(*[c.cast("double") for c in cyc.values()])).alias("features"),
            F.col("passengers").cast("double").alias("target"),
            (F.col("time_window_start") < F.lit(split).cast("timestamp")).alias("is_train"),
        )
    )
    out = gl.fit_and_predict(rows, "features", "target")
    return out.select(
        "origin_stop_id", "destination_stop_id", "time_window_start",
        F.when(F.col("is_train"), "train").otherwise("test").alias("split"),
        F.col("target").alias("actual"), F.greatest("predicted", F.lit(0.0)).alias("predicted"),
    )
