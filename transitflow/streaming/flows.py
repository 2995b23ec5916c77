"""Stream forms of the fare store, route congestion and passenger flows.

Each micro-batch is reduced to mergeable partial aggregates (sums and counts
per key, distinct (key, card) pairs) appended through an exactly-once batch
sink; the current result is the merge of all partials.  This keeps no
unbounded state, counts every row once whatever its delay, and a replayed
batch overwrites its own partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators.congestion import with_congestion_score
from transitflow.operators.dedupe import FARE_COLUMNS, first_arrival
from transitflow.streaming.id_filters import bucket_of, has_filters, store_filter, stored_near
from transitflow.streaming.sinks import table_exists, write_batch


def congestion_partials(pings: DataFrame) -> DataFrame:
    return pings.groupBy("route_id", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("speed_n"),
        F.sum("occupancy_level").cast("long").alias("occ_sum"),
        F.count("occupancy_level").alias("occ_n"),
        F.count(F.lit(1)).alias("pings"),
    )


def merge_congestion_partials(partials: DataFrame) -> DataFrame:
    """Route congestion per minute from all appended partials."""
    merged = partials.groupBy("route_id", "minute").agg(
        (F.sum("speed_sum").cast("double") / F.sum("speed_n")).alias("avg_speed"),
        (F.sum("occ_sum").cast("double") / F.sum("occ_n")).alias("avg_occupancy"),
        F.sum("pings").cast("long").alias("vehicle_count"),
    )
    return with_congestion_score(merged).select(
        "route_id",
        "minute",
        (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        "avg_speed",
        "avg_occupancy",
        "vehicle_count",
        "speed_congestion_score",
        "overall_congestion_score",
    )


def new_fares(spark: SparkSession, batch: DataFrame, store_path: str, batch_id: int) -> DataFrame:
    """Fares of one micro-batch not yet stored: first arrival per id within the
    batch, minus ids already in earlier batches of the store.  The store is
    partitioned by a hash of the id, so an id is recognised whatever else has
    changed in a copy that is sent again; of its folders only those are read
    that may hold an id of the batch."""
    fresh = first_arrival(batch.select(*FARE_COLUMNS), "transaction_id", "received_at").withColumn(
        "bucket", bucket_of("transaction_id")
    )
    if not table_exists(spark, store_path):
        return fresh
    stored = stored_near(spark, fresh, "transaction_id", store_path, batch_id)
    return fresh.join(stored.select("transaction_id", "bucket"), ["transaction_id", "bucket"], "left_anti")


def store_fare_batch(
    spark: SparkSession, batch: DataFrame, store_path: str, batch_id: int, expected_ids: int = 4_000_000
) -> DataFrame:
    """Append a micro-batch's new fares to the store, and the filter of their ids.

    ``expected_ids`` sizes the filters when a store begins."""
    fresh = new_fares(spark, batch, store_path, batch_id).persist()
    # A store begun without filters stays without: half of its ids would be missing.
    if has_filters(spark, store_path) or not table_exists(spark, store_path):
        store_filter(fresh, "transaction_id", store_path, batch_id, expected_ids)
    write_batch(fresh.repartition("bucket"), store_path, batch_id, ("bucket",))
    return fresh


def flow_partials(fares: DataFrame) -> tuple[DataFrame, DataFrame]:
    taps = fares.where(F.col("transaction_type").isin("tap_in", "tap_out"))
    keys = ["stop_id", "route_id", F.date_trunc("hour", "ts").alias("hour_window"), "passenger_category"]
    counts = taps.groupBy(*keys).agg(
        F.count_if(F.col("transaction_type") == "tap_in").alias("entries"),
        F.count_if(F.col("transaction_type") == "tap_out").alias("exits"),
    )
    cards = taps.where(F.col("card_id").isNotNull()).select(*keys, "card_id").distinct()
    return counts, cards


def merge_flow_partials(counts: DataFrame, cards: DataFrame) -> DataFrame:
    keys = ["stop_id", "route_id", "hour_window", "passenger_category"]
    c = counts.groupBy(*keys).agg(
        F.sum("entries").cast("long").alias("entries"), F.sum("exits").cast("long").alias("exits")
    )
    u = cards.groupBy(*keys).agg(F.count_distinct("card_id").alias("unique_passengers"))
    j = c.join(u, [c[k].eqNullSafe(u[k]) for k in keys], "left").select(
        *[c[k] for k in keys], "entries", "exits", F.coalesce(u["unique_passengers"], F.lit(0)).alias("unique_passengers")
    )
    return j.select(
        "stop_id",
        "route_id",
        F.col("hour_window").alias("window_start"),
        (F.col("hour_window") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "passenger_category",
        "entries",
        "exits",
        "unique_passengers",
        (F.col("entries") - F.col("exits")).alias("net_flow"),
    )
