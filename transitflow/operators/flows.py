"""Passenger flows from fare taps.

Inputs are fares already reduced to one row per transaction id
(``dedupe.fare_store``).  Every aggregate is keyed so that Spark's partial
aggregation collapses rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.bands import station_congestion_level
from transitflow.functions.calendar import weekday
from transitflow.operators.sequence import with_neighbour

_DEDUP = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM fare_taps) WHERE rn = 1)"

# DuckDB reference queries over ``fare_taps``.
PASSENGER_FLOWS_SQL = f"""
SELECT stop_id, route_id, date_trunc('hour', ts) AS hour_window, passenger_category,
       count(*) FILTER (WHERE transaction_type = 'tap_in') AS entries,
       count(*) FILTER (WHERE transaction_type = 'tap_out') AS exits,
       count(DISTINCT card_id) AS unique_passengers,
       count(*) FILTER (WHERE transaction_type = 'tap_in')
         - count(*) FILTER (WHERE transaction_type = 'tap_out') AS net_flow
FROM {_DEDUP} f
WHERE transaction_type IN ('tap_in', 'tap_out')
GROUP BY stop_id, route_id, date_trunc('hour', ts), passenger_category
"""

STATION_CONGESTION_SQL = f"""
SELECT stop_id, route_id, hour_window, passenger_category, net_flow,
       CAST(CASE WHEN net_flow > 100 THEN 90 WHEN net_flow > 50 THEN 70
                 WHEN net_flow > 20 THEN 50 ELSE 30 END AS INTEGER) AS congestion_level
FROM ({PASSENGER_FLOWS_SQL}) p
"""

OD_TRIPS_SQL = f"""
WITH f AS (SELECT * FROM {_DEDUP} WHERE card_id IS NOT NULL),
s AS (SELECT *, lead(transaction_type) OVER w AS nt, lead(ts) OVER w AS nts,
             lead(stop_id) OVER w AS nstop
      FROM f WINDOW w AS (PARTITION BY card_id ORDER BY ts, transaction_id)),
t AS (SELECT stop_id AS origin_stop_id, nstop AS destination_stop_id, route_id,
             date_trunc('hour', ts) AS time_window_start,
             (epoch_us(nts) - epoch_us(ts)) / 1e6 AS dur
      FROM s WHERE transaction_type = 'tap_in' AND nt = 'tap_out'
        AND nts > ts AND nts <= ts + INTERVAL 3 HOUR)
SELECT origin_stop_id, destination_stop_id, route_id, time_window_start,
       time_window_start + INTERVAL 1 HOUR AS time_window_end,
       CAST(isodow(time_window_start) - 1 AS INTEGER) AS day_of_week,
       count(*) AS passenger_count, avg(dur) AS avg_travel_time
FROM t GROUP BY ALL
"""

OD_MATRIX_SQL = f"""
SELECT origin_stop_id, destination_stop_id, CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM ({OD_TRIPS_SQL}) o
WHERE origin_stop_id IS NOT NULL AND destination_stop_id IS NOT NULL
  AND origin_stop_id <> destination_stop_id
GROUP BY ALL
"""

HISTORICAL_DEMAND_SQL = f"""
SELECT stop_id, date_trunc('hour', ts) AS period_start, count(*) AS demand
FROM {_DEDUP} f WHERE transaction_type = 'tap_in'
GROUP BY ALL
"""

TRANSACTIONS_BY_HOUR_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour,
       nullif(count(*) FILTER (WHERE transaction_type = 'tap_in'), 0) AS tap_in,
       nullif(count(*) FILTER (WHERE transaction_type = 'tap_out'), 0) AS tap_out,
       nullif(count(*) FILTER (WHERE transaction_type = 'purchase'), 0) AS purchase
FROM {_DEDUP} f GROUP BY ALL
"""


def passenger_flows(fares: DataFrame, window: str = "hour") -> DataFrame:
    """Per (stop, route, hour, category): entries, exits, distinct cards, net flow."""
    taps = fares.where(F.col("transaction_type").isin("tap_in", "tap_out"))
    return taps.groupBy(
        "stop_id",
        "route_id",
        F.date_trunc(window, "ts").alias("hour_window"),
        "passenger_category",
    ).agg(
        F.count_if(F.col("transaction_type") == "tap_in").alias("entries"),
        F.count_if(F.col("transaction_type") == "tap_out").alias("exits"),
        F.count_distinct("card_id").alias("unique_passengers"),
        (
            F.count_if(F.col("transaction_type") == "tap_in")
            - F.count_if(F.col("transaction_type") == "tap_out")
        ).alias("net_flow"),
    )


def station_congestion(flows: DataFrame) -> DataFrame:
    return flows.select(
        "stop_id",
        "route_id",
        "hour_window",
        "passenger_category",
        "net_flow",
        station_congestion_level("net_flow").alias("congestion_level"),
    )


def card_trips(fares: DataFrame, max_duration_s: int = 3 * 3600) -> DataFrame:
    """Pair each card's tap-in with its next tap if that is a tap-out within
    ``max_duration_s``: one row per trip, ``ts`` and the stop, route and amount
    of the tap-in beside those of the tap-out as ``next_*``.  The card series
    is cut by hour (see ``sequence``), so a heavy commuter card does not pin
    one task."""
    taps = fares.where(F.col("card_id").isNotNull()).select(
        "card_id", "transaction_id", "ts", "transaction_type", "stop_id", "route_id", "amount"
    )
    paired = with_neighbour(
        taps,
        keys=["card_id"],
        order=["ts", "transaction_id"],
        cols=["transaction_type", "ts", "stop_id", "amount"],
        direction="next",
    )
    dur = (F.unix_micros("next_ts") - F.unix_micros("ts")) / 1e6
    return paired.where(
        (F.col("transaction_type") == "tap_in")
        & (F.col("next_transaction_type") == "tap_out")
        & (dur > 0)
        & (dur <= max_duration_s)
    ).withColumn("dur", dur)


def od_trips(fares: DataFrame, max_duration_s: int = 3 * 3600) -> DataFrame:
    """Trips (see ``card_trips``) counted, with mean seconds, per origin,
    destination, route and hour."""
    trips = card_trips(fares, max_duration_s).select(
        F.col("stop_id").alias("origin_stop_id"),
        F.col("next_stop_id").alias("destination_stop_id"),
        "route_id",
        F.date_trunc("hour", "ts").alias("time_window_start"),
        "dur",
    )
    return (
        trips.groupBy("origin_stop_id", "destination_stop_id", "route_id", "time_window_start")
        .agg(F.count(F.lit(1)).alias("passenger_count"), F.avg("dur").alias("avg_travel_time"))
        .select(
            "origin_stop_id",
            "destination_stop_id",
            "route_id",
            "time_window_start",
            (F.col("time_window_start") + F.expr("INTERVAL 1 HOUR")).alias("time_window_end"),
            weekday("time_window_start").alias("day_of_week"),
            "passenger_count",
            "avg_travel_time",
        )
    )


def od_matrix(trips: DataFrame) -> DataFrame:
    """Total passengers per directed stop pair; no diagonal."""
    return (
        trips.where(
            F.col("origin_stop_id").isNotNull()
            & F.col("destination_stop_id").isNotNull()
            & (F.col("origin_stop_id") != F.col("destination_stop_id"))
        )
        .groupBy("origin_stop_id", "destination_stop_id")
        .agg(F.sum("passenger_count").cast("long").alias("passengers"))
    )


def historical_demand(
    fares: DataFrame,
    start=None,
    end=None,
    aggregation: str = "hourly",
    location_id: str | None = None,
) -> DataFrame:
    """Tap-ins per stop and hour, day, Monday week or month in [start, end)."""
    unit = {"hourly": "hour", "daily": "day", "weekly": "week", "monthly": "month"}[aggregation]
    taps = fares.where(F.col("transaction_type") == "tap_in")
    if start is not None:
        taps = taps.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        taps = taps.where(F.col("ts") < F.lit(end).cast("timestamp"))
    if location_id is not None:
        taps = taps.where(F.col("stop_id") == location_id)
    return taps.groupBy("stop_id", F.date_trunc(unit, "ts").alias("period_start")).agg(
        F.count(F.lit(1)).alias("demand")
    )


TRANSACTION_TYPES = ("tap_in", "tap_out", "purchase")


def transactions_by_hour(fares: DataFrame) -> DataFrame:
    """Hour of day x transaction type counts; an absent cell is null."""
    return fares.groupBy(F.hour("ts").alias("hour")).agg(
        *[
            F.nullif(F.count_if(F.col("transaction_type") == t), F.lit(0)).alias(t)
            for t in TRANSACTION_TYPES
        ]
    )


def approx_unique_riders(fares: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cards per stop and UTC day (HyperLogLog++).

    A fixed-size sketch per group is merged across tasks, so the cost does not
    grow with the number of distinct cards; ``rsd`` 0.01 keeps nearly every
    group within 5% of the exact count.
    """
    return (
        fares.where(F.col("card_id").isNotNull() & F.col("stop_id").isNotNull())
        .groupBy("stop_id", F.to_date("ts").alias("date"))
        .agg(F.approx_count_distinct("card_id", rsd).alias("riders"))
    )


def location_history(trips: DataFrame, station_levels: DataFrame, as_of, days: int = 30) -> DataFrame:
    """OD flows of each origin stop with that stop's largest congestion level
    in the flow's hour window."""
    t = F.lit(as_of).cast("timestamp")
    od = trips.where(
        F.col("origin_stop_id").isNotNull()
        & (F.col("time_window_start") >= t - F.expr(f"INTERVAL {int(days)} DAYS"))
        & (F.col("time_window_start") < t)
    )
    # Stop-hour levels: hour_window values are whole hours, as are the windows.
    levels = (
        station_levels.where(F.col("stop_id").isNotNull())
        .groupBy("stop_id", "hour_window")
        .agg(F.max("congestion_level").alias("congestion_level"))
    )
    o = od.alias("o")
    lv = levels.alias("l")
    joined = o.join(
        lv,
        (F.col("o.origin_stop_id") == F.col("l.stop_id"))
        & (F.col("l.hour_window") >= F.col("o.time_window_start"))
        & (F.col("l.hour_window") < F.col("o.time_window_end"))
        & (F.col("l.hour_window") == F.col("o.time_window_start")),
        "left",
    )
    return joined.select(
        "o.origin_stop_id",
        "o.destination_stop_id",
        "o.route_id",
        "o.time_window_start",
        "o.passenger_count",
        "o.avg_travel_time",
        F.col("l.congestion_level").cast("int").alias("congestion_level"),
    )


LOCATION_HISTORY_SQL = f"""
WITH c AS (SELECT stop_id, hour_window, max(congestion_level) AS congestion_level
           FROM ({STATION_CONGESTION_SQL}) GROUP BY 1, 2)
SELECT origin_stop_id, destination_stop_id, route_id, time_window_start, passenger_count, avg_travel_time,
       c.congestion_level
FROM ({OD_TRIPS_SQL}) t LEFT JOIN c ON c.stop_id = t.origin_stop_id AND c.hour_window = t.time_window_start
WHERE origin_stop_id IS NOT NULL AND time_window_start < TIMESTAMPTZ '2025-03-31 00:00:00+00'
  AND time_window_start >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 30 DAY
"""
