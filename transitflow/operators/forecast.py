"""Demand and congestion forecasting on hourly series.

Series are built as a zero-filled (hour x stop) grid by exploding each stop's
hour range, never by a cross join with fact rows.  Sliding windows use
bounded row frames per stop.  Models are fitted with MLlib; only their
parameters reach the driver, and recursive forecasts run per partition with
those parameters.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.functions.bands import severity_band
from transitflow.functions.calendar import RUSH_HOURS

INPUT_HOURS = 24
TARGET_HOURS = 6


def graph_snapshots(stops: DataFrame, fares: DataFrame) -> DataFrame:
    """Every stop at every hour between the first and last fare hour, with
    tap-in and tap-out counts (0 when none); node_index orders stops by id."""
    nodes = stops.select("stop_id").distinct().withColumn(
        "node_index", (F.row_number().over(Window.orderBy("stop_id")) - 1).cast("int")
    )
    span = fares.agg(F.date_trunc("hour", F.min("ts")).alias("lo"), F.date_trunc("hour", F.max("ts")).alias("hi"))
    grid = nodes.crossJoin(F.broadcast(span)).select(
        "stop_id", "node_index", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    counts = fares.groupBy("stop_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count_if(F.col("transaction_type") == "tap_in").alias("tap_ins"),
        F.count_if(F.col("transaction_type") == "tap_out").alias("tap_outs"),
    )
    return grid.join(counts, ["stop_id", "hour"], "left").select(
        "hour",
        "node_index",
        "stop_id",
        F.coalesce("tap_ins", F.lit(0)).cast("long").alias("tap_ins"),
        F.coalesce("tap_outs", F.lit(0)).cast("long").alias("tap_outs"),
    )


def make_sequences(
    snapshots: DataFrame, value: str = "tap_ins", inputs: int = INPUT_HOURS, targets: int = TARGET_HOURS, train_share: float = 0.8
) -> DataFrame:
    """Stride-1 samples of ``inputs`` hours and the next ``targets`` hours per
    stop, numbered in time order and split chronologically."""
    span = inputs + targets
    w = Window.partitionBy("stop_id").orderBy("hour")
    win = w.rowsBetween(0, span - 1)
    s = snapshots.select(
        "stop_id", "hour", F.collect_list(value).over(win).alias("vals"), F.row_number().over(w).alias("rn")
    ).where(F.size("vals") == span)
    n = s.groupBy("stop_id").agg(F.count(F.lit(1)).alias("samples"))
    return s.join(n, "stop_id").select(
        "stop_id",
        (F.col("rn") - 1).cast("int").alias("sample_index"),
        F.col("hour").alias("start_hour"),
        F.slice("vals", 1, inputs).alias("inputs"),
        F.slice("vals", inputs + 1, targets).alias("targets"),
        F.when(F.col("rn") - 1 < F.floor(train_share * F.col("samples")), "train").otherwise("validation").alias("split"),
    )


def hour_profile_factor(hour) -> F.Column:
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.when(h.between(7, 9), 1.8).when(h.between(17, 19), 2.0).when(h.between(10, 16), 1.0).otherwise(0.3)


def baseline_forecast(
    demand_hourly: DataFrame, stop_ids: DataFrame, as_of, horizon: int = 24, default_base: float = 100.0
) -> DataFrame:
    """Rule-based demand: the stop's mean hourly demand before ``as_of`` (or
    ``default_base``) times a fixed hour-of-day factor."""
    t = F.lit(as_of).cast("timestamp")
    base = demand_hourly.where(F.col("period_start") < t).groupBy("stop_id").agg(F.avg("demand").alias("base"))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    rows = stop_ids.join(base, "stop_id", "left").select(
        "stop_id", F.coalesce("base", F.lit(default_base)).alias("base"), F.explode(steps).alias("step")
    )
    tp = t + F.make_interval(hours=F.col("step"))
    return rows.select(
        "stop_id",
        F.col("step").cast("int").alias("step"),
        tp.alias("time_point"),
        (F.col("base") * hour_profile_factor(F.hour(tp))).alias("predicted"),
    )


def regression_metrics(pairs: DataFrame, target: str = "demand") -> DataFrame:
    """MAE, MSE, RMSE, R^2 and MAPE of (actual, predicted) pairs in one aggregate."""
    y, p = F.col("actual").cast("double"), F.col("predicted").cast("double")
    agg = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.sum((y - p) * (y - p)).alias("ss_res"),
        F.avg(y).alias("ybar"),
        F.sum(y * y).alias("syy"),
        F.sum(y).alias("sy"),
        (100.0 * F.avg(F.abs((y - p) / (y + 1e-8)))).alias("mape"),
    )
    ss_tot = F.col("syy") - F.col("sy") * F.col("sy") / F.col("pairs")
    return agg.select(
        F.lit(target).alias("target"),
        "pairs",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(ss_tot > 1e-12, 1 - F.col("ss_res") / ss_tot).alias("r2"),
        "mape",
    )


# --- fitted forecaster ------------------------------------------------------------


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.transform("inputs", lambda v: v.cast("double"))))


class Forecaster:
    """Per-step models: MLlib linear regression on the previous 24 hours, or
    the seasonal-naive forecast (the value 24 hours earlier) where that was
    more accurate on the last part of the training samples."""

    def __init__(self, models: dict[int, PipelineModel | None], params: dict):
        self.models = models
        self.params = params

    def predict(self, samples: DataFrame) -> DataFrame:
        """Rows (stop_id, sample_index, step, actual, predicted) for samples."""
        out = None
        feats = _features(samples)
        for step, model in self.models.items():
            if model is None:
                pred = feats.withColumn("prediction", F.col("inputs")[step - 1].cast("double"))
            else:
                pred = model.transform(feats)
            part = pred.select(
                "stop_id",
                "sample_index",
                F.lit(step).alias("step"),
                F.col("targets")[step - 1].alias("actual"),
                F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted"),
            )
            out = part if out is None else out.unionByName(part)
        return out

    def one_step(self) -> tuple[np.ndarray | None, float]:
        """Coefficients and intercept of the step-1 model (None: seasonal naive)."""
        m = self.models.get(1)
        if m is None:
            return None, 0.0
        scaler, lr = m.stages
        std = scaler.std.toArray()
        coef = np.divide(lr.coefficients.toArray(), std, out=np.zeros_like(std), where=std > 0)
        return coef, float(lr.intercept - coef @ scaler.mean.toArray())

    @property
    def version(self) -> str:
        """Name of the fitted state: the same for the same models."""
        fitted = {step: (float(m.stages[-1].intercept), m.stages[-1].coefficients.toArray().tolist()) for step, m in self.models.items() if m}
        return "v" + hashlib.sha256(json.dumps([self.params, fitted], sort_keys=True).encode()).hexdigest()[:12]

    def save(self, path: str) -> None:
        for step, model in self.models.items():
            if model is not None:
                model.write().overwrite().save(os.path.join(path, f"step_{step}"))
        spark = _active()
        spark.createDataFrame([(json.dumps(self.params),)], "params string").write.mode("overwrite").text(
            os.path.join(path, "params")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        """A forecaster that ``save`` wrote."""
        params = json.loads(spark.read.text(os.path.join(path, "params")).first()[0])
        params["steps"] = {int(step): chosen for step, chosen in params["steps"].items()}
        models = {
            step: PipelineModel.load(os.path.join(path, f"step_{step}")) if chosen["model"] == "linear" else None
            for step, chosen in params["steps"].items()
        }
        return cls(models, params)


def _active():
    return SparkSession.getActiveSession()


def fit_forecaster(sequences: DataFrame, steps: int = TARGET_HOURS, holdout_share: float = 0.25, reg: float = 1e-3) -> Forecaster:
    """Fit on training samples only (squared loss).  For each step the linear
    model is kept when its MAE on the last ``holdout_share`` of each stop's
    training samples beats the seasonal-naive forecast, then refitted on all
    training samples."""
    train = sequences.where(F.col("split") == "train")
    n = train.groupBy("stop_id").agg(F.max("sample_index").alias("last"))
    marked = train.join(n, "stop_id").withColumn(
        "holdout", F.col("sample_index") > F.col("last") * (1 - holdout_share)
    )
    marked = _features(marked).cache()
    models: dict[int, PipelineModel | None] = {}
    params: dict = {"features": [f"tap_ins_lag_{INPUT_HOURS - i}" for i in range(INPUT_HOURS)], "steps": {}}
    for step in range(1, steps + 1):
        data = marked.withColumn("label", F.col("targets")[step - 1].cast("double"))
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
        lr = LinearRegression(featuresCol="scaled", labelCol="label", regParam=reg, solver="normal")
        fit = Pipeline(stages=[scaler, lr]).fit(data.where(~F.col("holdout")))
        scored = fit.transform(data.where(F.col("holdout")))
        cmp = scored.agg(
            F.avg(F.abs(F.col("label") - F.greatest(F.col("prediction"), F.lit(0.0)))).alias("model"),
            F.avg(F.abs(F.col("label") - F.col("inputs")[step - 1])).alias("naive"),
        ).first()
        use_model = cmp["model"] is not None and cmp["naive"] is not None and cmp["model"] < cmp["naive"]
        models[step] = Pipeline(stages=[scaler, lr]).fit(data) if use_model else None
        params["steps"][step] = {
            "model": "linear" if use_model else "seasonal_naive",
            "holdout_mae_model": cmp["model"],
            "holdout_mae_naive": cmp["naive"],
        }
    marked.unpersist()
    return Forecaster(models, params)


def forecast_errors(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
        F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2)).alias("rmse"),
        F.count(F.lit(1)).alias("rows"),
    )


def last_window(snapshots: DataFrame, as_of, hours: int = INPUT_HOURS) -> DataFrame:
    """Each stop's ``hours`` hourly values before ``as_of``, oldest first; hours
    with no row (outside the recorded span) count as 0."""
    t = F.lit(as_of).cast("timestamp")
    stops = snapshots.select("stop_id").distinct()
    grid = stops.select(
        "stop_id",
        F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("back"),
    ).withColumn("hour", t - F.make_interval(hours=F.col("back")))
    vals = grid.join(snapshots.select("stop_id", "hour", "tap_ins"), ["stop_id", "hour"], "left")
    return vals.groupBy("stop_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("hour", F.coalesce("tap_ins", F.lit(0)).alias("v")))),
            lambda s: s["v"].cast("double"),
        ).alias("window")
    )


def forecast_recursive(windows: DataFrame, forecaster: Forecaster, as_of, horizon: int) -> DataFrame:
    """Feed each one-step prediction back into the window, ``horizon`` times.

    Runs per partition on the stops' windows with the step-1 model's
    parameters; every stop is independent, so no shuffle is needed.
    """
    coef, intercept = forecaster.one_step()

    def roll(batches):
        for pdf in batches:
            rows = []
            for sid, w in zip(pdf["stop_id"], pdf["window"]):
                win = list(np.asarray(w, dtype=float))
                for step in range(1, horizon + 1):
                    if coef is None:
                        p = win[-INPUT_HOURS]
                    else:
                        p = float(np.dot(coef, np.asarray(win[-INPUT_HOURS:])) + intercept)
                    p = max(p, 0.0)
                    rows.append((sid, step, p))
                    win.append(p)
            yield pd.DataFrame(rows, columns=["stop_id", "step", "predicted"])

    out = windows.mapInPandas(roll, "stop_id string, step int, predicted double")
    t = F.lit(as_of).cast("timestamp")
    return out.select("stop_id", "step", (t + F.make_interval(hours=F.col("step"))).alias("time_point"), "predicted")


def score_stops(forecaster: Forecaster, stops: DataFrame, fares: DataFrame, as_of) -> DataFrame:
    """Tap-ins expected at each stop in the hours from ``as_of`` on, beside
    those that came: 0 where nobody tapped in, null for hours that begin after
    the last fare.  Only fares before ``as_of`` reach the forecast."""
    t = F.lit(as_of).cast("timestamp")
    known = last_window(graph_snapshots(stops, fares.where(F.col("ts") < t)), as_of)
    samples = stops.select("stop_id").join(known, "stop_id", "left").select(
        "stop_id",
        F.lit(0).alias("sample_index"),
        F.coalesce("window", F.array_repeat(F.lit(0.0), INPUT_HOURS)).alias("inputs"),
        F.array_repeat(F.lit(None).cast("long"), TARGET_HOURS).alias("targets"),
    )
    hour = t + F.make_interval(hours=F.col("step") - 1)
    expected = forecaster.predict(samples).select("stop_id", "step", hour.alias("hour"), "predicted")
    until = t + F.make_interval(hours=F.lit(TARGET_HOURS))
    came = (
        fares.where((F.col("transaction_type") == "tap_in") & (F.col("ts") >= t) & (F.col("ts") < until))
        .groupBy("stop_id", F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("tap_ins"))
    )
    last = F.broadcast(fares.agg(F.max("ts").alias("last_ts")))
    return expected.join(came, ["stop_id", "hour"], "left").crossJoin(last).select(
        "stop_id",
        "step",
        "hour",
        "predicted",
        F.when(F.col("hour") <= F.col("last_ts"), F.coalesce("tap_ins", F.lit(0).cast("long"))).alias("actual"),
    )


def with_band(df: DataFrame) -> DataFrame:
    return df.withColumns({"lower": 0.8 * F.col("predicted"), "upper": 1.2 * F.col("predicted")})


def congestion_forecast(
    congestion: DataFrame, route_ids: DataFrame, as_of, horizon: int = 6, routes=None, min_history: int = 24
) -> DataFrame:
    """Per route and hour ahead: an hour-of-day profile of its history (mean
    score per hour of day, else its overall mean), or the fixed baseline when
    it has fewer than ``min_history`` hours of history."""
    t = F.lit(as_of).cast("timestamp")
    hist = congestion.where(F.col("route_id").isNotNull() & (F.col("minute") < t))
    if routes is not None:
        hist = hist.where(F.col("route_id").isin(list(routes)))
    hourly = hist.groupBy("route_id", F.date_trunc("hour", "minute").alias("hour")).agg(
        F.avg("overall_congestion_score").alias("score")
    )
    ids = route_ids.select("route_id").where(F.col("route_id").isNotNull()).distinct()
    if routes is not None:
        ids = ids.where(F.col("route_id").isin(list(routes)))
    stats = hourly.groupBy("route_id").agg(F.count(F.lit(1)).alias("hours"), F.avg("score").alias("overall"))
    per_route = ids.join(stats, "route_id", "left").select(
        "route_id", F.coalesce("hours", F.lit(0)).alias("hours"), "overall"
    )
    profile = hourly.groupBy("route_id", F.hour("hour").alias("h")).agg(F.avg("score").alias("profile"))
    steps = per_route.select("route_id", "hours", "overall", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    tp = t + F.make_interval(hours=F.col("step"))
    steps = steps.withColumns({"time_point": tp, "h": F.hour(tp)}).join(profile, ["route_id", "h"], "left")
    base = F.when(F.col("h").isin(*RUSH_HOURS), 80.0).when((F.col("h") >= 22) | (F.col("h") <= 5), 20.0).otherwise(50.0)
    model = F.least(F.greatest(F.coalesce("profile", "overall"), F.lit(0.0)), F.lit(100.0))
    use_model = F.col("hours") >= min_history
    out = steps.select(
        "route_id",
        F.col("step").cast("int").alias("step"),
        "time_point",
        F.when(use_model, model).otherwise(base).alias("predicted"),
        F.when(use_model, "model").otherwise("baseline").alias("method"),
    )
    return with_band(out).withColumn("severity", severity_band("predicted")).select(
        "route_id", "step", "time_point", "predicted", "lower", "upper", "severity", "method"
    )


_FARES_ONCE = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM fare_taps) WHERE rn = 1)"

# DuckDB reference queries.
GRAPH_SNAPSHOTS_SQL = f"""
WITH f AS {_FARES_ONCE},
span AS (SELECT date_trunc('hour', min(ts)) AS lo, date_trunc('hour', max(ts)) AS hi FROM f),
n AS (SELECT stop_id, CAST(row_number() OVER (ORDER BY stop_id) - 1 AS INTEGER) AS node_index
      FROM (SELECT DISTINCT stop_id FROM stops)),
h AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span),
c AS (SELECT stop_id, date_trunc('hour', ts) AS hour,
             count(*) FILTER (WHERE transaction_type = 'tap_in') AS ti,
             count(*) FILTER (WHERE transaction_type = 'tap_out') AS tout FROM f GROUP BY ALL)
SELECT h.hour, n.node_index, n.stop_id, coalesce(c.ti, 0) AS tap_ins, coalesce(c.tout, 0) AS tap_outs
FROM n CROSS JOIN h LEFT JOIN c ON c.stop_id = n.stop_id AND c.hour = h.hour
"""

MAKE_SEQUENCES_SQL = f"""
WITH g AS ({GRAPH_SNAPSHOTS_SQL}),
w AS (SELECT stop_id, hour, list(tap_ins) OVER (PARTITION BY stop_id ORDER BY hour
             ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS v,
             row_number() OVER (PARTITION BY stop_id ORDER BY hour) - 1 AS i FROM g),
s AS (SELECT *, count(*) OVER (PARTITION BY stop_id) AS samples FROM w WHERE len(v) = 30)
SELECT stop_id, CAST(i AS INTEGER) AS sample_index, hour AS start_hour, v[1:24] AS inputs, v[25:30] AS targets,
       CASE WHEN i < floor(0.8 * samples) THEN 'train' ELSE 'validation' END AS split
FROM s
"""

BASELINE_FORECAST_SQL = f"""
WITH d AS (SELECT stop_id, date_trunc('hour', ts) AS p, count(*) AS demand FROM {_FARES_ONCE}
           WHERE transaction_type = 'tap_in' GROUP BY 1, 2),
b AS (SELECT stop_id, avg(demand) AS base FROM d WHERE p < TIMESTAMPTZ '2025-03-31 00:00:00+00' GROUP BY 1),
s AS (SELECT stop_id FROM stops UNION SELECT stop_id FROM fare_taps WHERE stop_id IS NOT NULL),
x AS (SELECT s.stop_id, coalesce(b.base, 100.0) AS base, g.step,
             TIMESTAMPTZ '2025-03-31 00:00:00+00' + g.step * INTERVAL 1 HOUR AS time_point
      FROM s LEFT JOIN b ON b.stop_id = s.stop_id CROSS JOIN range(1, 25) g(step))
SELECT stop_id, CAST(step AS INTEGER) AS step, time_point,
       base * CASE WHEN hour(time_point) BETWEEN 7 AND 9 THEN 1.8 WHEN hour(time_point) BETWEEN 17 AND 19 THEN 2.0
                   WHEN hour(time_point) BETWEEN 10 AND 16 THEN 1.0 ELSE 0.3 END AS predicted
FROM x
"""

REGRESSION_METRICS_SQL = f"""
WITH d AS (SELECT stop_id, date_trunc('hour', ts) AS p, count(*) AS demand FROM {_FARES_ONCE}
           WHERE transaction_type = 'tap_in' GROUP BY 1, 2),
b AS (SELECT stop_id, avg(demand) AS base FROM d WHERE p < TIMESTAMPTZ '2025-03-30 00:00:00+00' GROUP BY 1),
x AS (SELECT s.stop_id, coalesce(b.base, 100.0) AS base,
             TIMESTAMPTZ '2025-03-30 00:00:00+00' + g.step * INTERVAL 1 HOUR AS time_point
      FROM stops s LEFT JOIN b ON b.stop_id = s.stop_id CROSS JOIN range(1, 25) g(step)),
p AS (SELECT x.stop_id, base * CASE WHEN hour(time_point) BETWEEN 7 AND 9 THEN 1.8
                                    WHEN hour(time_point) BETWEEN 17 AND 19 THEN 2.0
                                    WHEN hour(time_point) BETWEEN 10 AND 16 THEN 1.0 ELSE 0.3 END AS predicted,
             CAST(coalesce(g.tap_ins, 0) AS DOUBLE) AS actual
      FROM x LEFT JOIN ({GRAPH_SNAPSHOTS_SQL}) g ON g.stop_id = x.stop_id AND g.hour = x.time_point)
SELECT 'demand' AS target, count(*) AS pairs, avg(abs(actual - predicted)) AS mae,
       avg((actual - predicted) ^ 2) AS mse, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       CASE WHEN sum((actual - (SELECT avg(actual) FROM p)) ^ 2) > 1e-12
            THEN 1 - sum((actual - predicted) ^ 2) / sum((actual - (SELECT avg(actual) FROM p)) ^ 2) END AS r2,
       100 * avg(abs((actual - predicted) / (actual + 1e-8))) AS mape
FROM p
"""
