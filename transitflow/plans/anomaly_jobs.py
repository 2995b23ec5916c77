"""Jobs running the anomaly detectors on per-ping features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import anomaly as an
from transitflow.operators import timeseries as tsr
from transitflow.plans.defaults import TRAIN_SPLIT_AT
from transitflow.sources.sinks import published
from transitflow.sources.tables import read_table

# Features the detectors use: current speed and occupancy, their 24-ping
# z-scores, and the hour of day as a cycle.
DETECTOR_FEATURES = ["speed", "occupancy_level", "speed_z_24", "occupancy_level_z_24", "hour_sin", "hour_cos"]
DIMS = len(DETECTOR_FEATURES)


def detector_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ping: the detectors' features, with gaps in speed and occupancy
    filled by their recent mean."""
    derived = tsr.anomaly_features(
        read_table(spark, tables_dir, "gps_pings"),
        windows=(6, 24),
        lags=(),
        keep=("ts", "speed", "occupancy_level"),
        only=("speed_mean_6", "occupancy_level_mean_6", "speed_z_24", "occupancy_level_z_24"),
    )
    out = derived.select(
        "ping_id",
        "vehicle_id",
        "ts",
        F.coalesce("speed", "speed_mean_6").alias("speed"),
        F.coalesce("occupancy_level", "occupancy_level_mean_6").alias("occupancy_level"),
        *DETECTOR_FEATURES[2:],
    )
    # Detectors scan these rows several times (scaling, sampling, scoring);
    # materialise them once in the shared checkpoint folder.
    return published(out, "detector_features")


def _in_training() -> Column:
    """Rows that the reconstruction detector is fitted on."""
    return F.col("ts") < F.lit(TRAIN_SPLIT_AT).cast("timestamp")


def _rows(feats: DataFrame) -> DataFrame:
    return an.feature_matrix(feats.withColumn("entity", F.col("vehicle_id")), DETECTOR_FEATURES, keep=("entity", "ts"))


def _out(det: DataFrame) -> DataFrame:
    return det.select(F.col("row_id").alias("ping_id"), "method", "score", (F.col("flag") == 1).alias("is_anomaly"))


def isolation_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out(an.isolation_forest(an.standardize(_rows(detector_features(spark, tables_dir)), DIMS)))


def one_class_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out(an.one_class_rff(an.standardize(_rows(detector_features(spark, tables_dir)), DIMS), DIMS))


def reconstruction_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out(an.reconstruction_anomalies(_rows(detector_features(spark, tables_dir)), _in_training(), DIMS))


def sequence_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _out(an.sequence_anomalies(_rows(detector_features(spark, tables_dir)), DIMS))


def _detections(feats: DataFrame) -> DataFrame:
    rows = _rows(feats)
    scaled = an.standardize(rows, DIMS)
    return reduce(
        DataFrame.unionByName,
        [
            an.isolation_forest(scaled),
            an.one_class_rff(scaled, DIMS),
            an.reconstruction_anomalies(rows, _in_training(), DIMS),
            an.sequence_anomalies(rows, DIMS),
        ],
    )


def ensemble_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    votes = an.ensemble(_detections(detector_features(spark, tables_dir)))
    return votes.select(F.col("row_id").alias("ping_id"), "vote_share", "ensemble_score", "methods", "is_anomaly")


def classify_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = detector_features(spark, tables_dir)
    flagged = an.ensemble(_detections(feats)).where("is_anomaly")
    return an.classify(flagged, feats).select(F.col("row_id").alias("ping_id"), "anomaly_type")


def anomaly_detection_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per method (and the ensemble): rows scored, rows flagged, flag rate,
    first and last flagged time, and the most common anomaly type."""
    feats = detector_features(spark, tables_dir)
    found = _detections(feats)
    votes = published(an.ensemble(found), "votes")
    decided = votes.select("row_id", F.lit("ensemble").alias("method"), F.col("is_anomaly").cast("int").alias("flag"))
    flags = found.select("row_id", "method", "flag").unionByName(decided)
    types = an.classify(votes.where("is_anomaly"), feats)
    times = an.by_row(feats.select(F.col("ping_id").alias("row_id"), "ts"), feats.count())
    rates = flags.groupBy("method").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("flag").cast("long").alias("flagged"),
        (100.0 * F.avg("flag")).alias("rate_pct"),
    )
    # Only flagged rows need their time and type.
    found_at = (
        flags.where("flag = 1")
        .join(times, "row_id")
        .join(types, "row_id", "left")
        .groupBy("method")
        .agg(F.min("ts").alias("first_flagged"), F.max("ts").alias("last_flagged"), F.mode("anomaly_type").alias("main_type"))
    )
    return rates.join(found_at, "method", "left")
