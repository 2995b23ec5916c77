"""Descriptive profiles of pings, fares and gate counts.

All are single keyed aggregations (partial + final), or joins of a few such
one-row-per-key results.  Global scalars (a maximum, quartiles, min/max for
bins) are computed as one-row aggregates and attached with a cross join of
that single row, which Spark broadcasts; no window spans the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.functions.calendar import RUSH_HOURS, is_rush_hour, weekday

def _speed():
    return F.col("speed").cast("double")


def _occ():
    return F.col("occupancy_level").cast("double")

# DuckDB reference queries.
HOURLY_METRICS_SQL = """
SELECT route_id, date_trunc('hour', ts) AS hour,
       avg(CAST(speed AS DOUBLE)) AS avg_speed, max(CAST(speed AS DOUBLE)) AS max_speed,
       min(CAST(speed AS DOUBLE)) AS min_speed, stddev_samp(CAST(speed AS DOUBLE)) AS std_speed,
       avg(CAST(occupancy_level AS DOUBLE)) AS avg_occupancy_level,
       max(occupancy_level) AS max_occupancy_level, min(occupancy_level) AS min_occupancy_level,
       stddev_samp(CAST(occupancy_level AS DOUBLE)) AS std_occupancy_level
FROM gps_pings GROUP BY ALL
"""

HOURLY_PROFILE_SQL = """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(DISTINCT vehicle_id) AS vehicles,
       avg(CAST(occupancy_level AS DOUBLE)) AS avg_occupancy, avg(CAST(speed AS DOUBLE)) AS avg_speed
FROM gps_pings GROUP BY ALL
"""

WEEKEND_PROFILE_SQL = """
SELECT isodow(ts) >= 6 AS is_weekend, CAST(hour(ts) AS INTEGER) AS hour,
       avg(CAST(occupancy_level AS DOUBLE)) AS avg_occupancy, avg(CAST(speed AS DOUBLE)) AS avg_speed
FROM gps_pings GROUP BY ALL
"""

RUSH_HOUR_COMPARISON_SQL = """
SELECT hour(ts) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour, count(*) AS pings,
       avg(CAST(occupancy_level AS DOUBLE)) AS avg_occupancy, avg(CAST(speed AS DOUBLE)) AS avg_speed
FROM gps_pings GROUP BY ALL
"""

OCCUPANCY_MATRIX_SQL = """
SELECT CAST(hour(ts) AS INTEGER) AS hour,
""" + ",\n".join(
    f"       avg(occupancy_level) FILTER (WHERE isodow(ts) - 1 = {d}) AS d{d}" for d in range(7)
) + """
FROM gps_pings WHERE occupancy_level IS NOT NULL GROUP BY ALL
"""

ROUTE_PERFORMANCE_SQL = """
SELECT route_id,
       round_even(avg(CAST(speed AS DOUBLE)), 2) AS avg_speed,
       round_even(stddev_samp(CAST(speed AS DOUBLE)), 2) AS std_speed,
       round_even(avg(CAST(occupancy_level AS DOUBLE)), 2) AS avg_occupancy,
       max(occupancy_level) AS max_occupancy, count(DISTINCT vehicle_id) AS vehicles
FROM gps_pings WHERE route_id IS NOT NULL GROUP BY ALL
"""

STOP_ACTIVITY_SQL = """
WITH g AS (SELECT stop_id,
                  CAST(coalesce(sum(count) FILTER (WHERE direction = 'entry'), 0) AS BIGINT) AS entries,
                  CAST(coalesce(sum(count) FILTER (WHERE direction = 'exit'), 0) AS BIGINT) AS exits,
                  CAST(sum(count) AS BIGINT) AS total_passengers
           FROM gate_counts GROUP BY stop_id),
j AS (SELECT g.stop_id, s.name, CAST(s.latitude AS DOUBLE) AS latitude,
             CAST(s.longitude AS DOUBLE) AS longitude, entries, exits, total_passengers
      FROM g JOIN stops s ON s.stop_id = g.stop_id)
SELECT *, total_passengers / nullif(max(total_passengers) OVER (), 0) AS share FROM j
"""

BUSIEST_STOPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_passengers DESC, stop_id) AS INTEGER) AS rank,
       stop_id, name, total_passengers
FROM ({STOP_ACTIVITY_SQL}) a
ORDER BY total_passengers DESC, stop_id LIMIT 10
"""

SPEED_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(CAST(speed AS DOUBLE), 0.25) AS p25,
                  quantile_cont(CAST(speed AS DOUBLE), 0.75) AS p75 FROM gps_pings),
b AS (SELECT p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper FROM q)
SELECT ping_id, CAST(speed AS DOUBLE) AS speed, lower, upper
FROM gps_pings, b
WHERE CAST(speed AS DOUBLE) < lower OR CAST(speed AS DOUBLE) > upper
"""


def hourly_metrics(pings: DataFrame, metrics=("speed", "occupancy_level")) -> DataFrame:
    """Per route and hour: mean, max, min and sample std of each metric."""
    aggs = []
    for m in metrics:
        v = F.col(m).cast("double") if m == "speed" else F.col(m)
        aggs += [
            F.avg(F.col(m).cast("double")).alias(f"avg_{m}"),
            F.max(v).alias(f"max_{m}"),
            F.min(v).alias(f"min_{m}"),
            F.stddev_samp(F.col(m).cast("double")).alias(f"std_{m}"),
        ]
    return pings.groupBy("route_id", F.date_trunc("hour", "ts").alias("hour")).agg(*aggs)


def hourly_profile(pings: DataFrame) -> DataFrame:
    return pings.groupBy(F.hour("ts").alias("hour")).agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.avg(_occ()).alias("avg_occupancy"),
        F.avg(_speed()).alias("avg_speed"),
    )


def weekend_profile(pings: DataFrame) -> DataFrame:
    return pings.groupBy(
        (weekday("ts") >= 5).alias("is_weekend"), F.hour("ts").alias("hour")
    ).agg(F.avg(_occ()).alias("avg_occupancy"), F.avg(_speed()).alias("avg_speed"))


def rush_hour_comparison(pings: DataFrame) -> DataFrame:
    return pings.groupBy(is_rush_hour("ts").alias("is_rush_hour")).agg(
        F.count(F.lit(1)).alias("pings"),
        F.avg(_occ()).alias("avg_occupancy"),
        F.avg(_speed()).alias("avg_speed"),
    )


def occupancy_matrix(pings: DataFrame) -> DataFrame:
    """Mean occupancy, hour of day x weekday (d0 = Monday .. d6 = Sunday)."""
    wd = weekday("ts")
    return (
        pings.where(F.col("occupancy_level").isNotNull())
        .groupBy(F.hour("ts").alias("hour"))
        .agg(*[F.avg(F.when(wd == d, _occ())).alias(f"d{d}") for d in range(7)])
    )


def route_performance(pings: DataFrame) -> DataFrame:
    """Per route: speed and occupancy statistics, rounded half-even to 2 places."""
    return (
        pings.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.bround(F.avg(_speed()), 2).alias("avg_speed"),
            F.bround(F.stddev_samp(_speed()), 2).alias("std_speed"),
            F.bround(F.avg(_occ()), 2).alias("avg_occupancy"),
            F.max("occupancy_level").alias("max_occupancy"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
    )


def top_k(df: DataFrame, value: str, key: str, k: int, label: str) -> DataFrame:
    """The ``k`` rows of largest ``value`` (nulls last, ties by smaller key)."""
    order = [F.col(value).desc_nulls_last(), F.col(key).asc()]
    top = df.orderBy(*order).limit(k)
    return top.select(
        F.lit(label).alias("ranking"),
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.col(key).alias("route_id"),
        F.col(value).cast("double").alias("value"),
    )


def top_routes(performance: DataFrame) -> DataFrame:
    return (
        top_k(performance, "avg_speed", "route_id", 5, "speed_top5")
        .unionByName(top_k(performance, "avg_occupancy", "route_id", 5, "occupancy_top5"))
        .unionByName(top_k(performance, "avg_occupancy", "route_id", 10, "occupancy_top10"))
    )


def histogram(
    spark: SparkSession, values: DataFrame, column: str, bins: int = 20
) -> DataFrame:
    """Equal-width histogram from min to max; the last bin is closed.

    Only the one-row min/max aggregate and the ``bins``-row result are
    attached to the values; counting is a partial aggregation by bin.
    """
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = v.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / bins
    counted = (
        v.crossJoin(F.broadcast(bounds))
        .select(
            F.least(
                F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)
            ).alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    # bounds is empty when there are no values: every bin then has null edges.
    edges = grid.crossJoin(F.broadcast(bounds)).select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("upper"),
    )
    return edges.join(counted, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def speed_outliers(pings: DataFrame) -> DataFrame:
    """Pings outside [p25 - 1.5 IQR, p75 + 1.5 IQR] of all speeds.

    ``percentile`` is exact with linear interpolation; it keeps a count per
    distinct value, and speed is a decimal(5,2), so its state stays bounded
    (at most 100,000 distinct values) however many pings there are.
    """
    fences = pings.agg(
        F.percentile(_speed(), [0.25, 0.75]).alias("q")
    ).select(
        (F.col("q")[0] - 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("lower"),
        (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("upper"),
    )
    return (
        pings.select("ping_id", _speed().alias("speed"))
        .crossJoin(F.broadcast(fences))
        .where((F.col("speed") < F.col("lower")) | (F.col("speed") > F.col("upper")))
    )


def stop_activity(gates: DataFrame, stops: DataFrame) -> DataFrame:
    """Entries, exits and total per stop known to ``stops``, with share of the
    busiest stop."""
    per_stop = gates.groupBy("stop_id").agg(
        F.coalesce(F.sum(F.when(F.col("direction") == "entry", F.col("count"))), F.lit(0))
        .cast("long")
        .alias("entries"),
        F.coalesce(F.sum(F.when(F.col("direction") == "exit", F.col("count"))), F.lit(0))
        .cast("long")
        .alias("exits"),
        F.sum("count").cast("long").alias("total_passengers"),
    )
    joined = per_stop.join(
        stops.select(
            "stop_id",
            "name",
            F.col("latitude").cast("double").alias("latitude"),
            F.col("longitude").cast("double").alias("longitude"),
        ),
        "stop_id",
    )
    top = joined.agg(F.max("total_passengers").alias("top"))
    return joined.crossJoin(F.broadcast(top)).select(
        "stop_id",
        "name",
        "latitude",
        "longitude",
        "entries",
        "exits",
        "total_passengers",
        F.try_divide(F.col("total_passengers").cast("double"), F.nullif(F.col("top"), F.lit(0))).alias(
            "share"
        ),
    )


def busiest_stops(activity: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_passengers").desc(), F.col("stop_id").asc()]
    return activity.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "stop_id",
        "name",
        "total_passengers",
    )


def _transactions_by(fares: DataFrame, key, name: str) -> DataFrame:
    return fares.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("transactions"))


def weekday_profile(fares: DataFrame, pings: DataFrame) -> DataFrame:
    tx = _transactions_by(fares, weekday("ts"), "weekday")
    pg = pings.groupBy(weekday("ts").alias("weekday")).agg(
        F.avg(_speed()).alias("avg_speed"), F.avg(_occ()).alias("avg_occupancy")
    )
    return tx.join(pg, "weekday", "full").select(
        "weekday", "transactions", "avg_speed", "avg_occupancy"
    )


def monthly_profile(fares: DataFrame, pings: DataFrame) -> DataFrame:
    tx = _transactions_by(fares, F.month("ts"), "month")
    pg = pings.groupBy(F.month("ts").alias("month")).agg(F.avg(_occ()).alias("avg_occupancy"))
    return tx.join(pg, "month", "full").select("month", "transactions", "avg_occupancy")


def weather_ridership(weather: DataFrame, fares: DataFrame) -> DataFrame:
    """Daily weather summary with the modal condition, joined to daily fares."""
    daily = weather.groupBy(F.to_date("ts").alias("date")).agg(
        F.avg(F.col("temperature").cast("double")).alias("avg_temperature"),
        F.sum(F.col("precipitation").cast("double")).alias("total_precipitation"),
        F.avg(F.col("wind_speed").cast("double")).alias("avg_wind_speed"),
    )
    modal = (
        weather.where(F.col("weather_condition").isNotNull())
        .groupBy(F.to_date("ts").alias("date"), "weather_condition")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("date")
        .agg(
            F.min_by("weather_condition", F.struct(-F.col("n"), F.col("weather_condition"))).alias(
                "condition"
            )
        )
    )
    tx = _transactions_by(fares, F.to_date("ts"), "date")
    return (
        daily.join(modal, "date", "left")
        .join(tx, "date")
        .select(
            "date",
            "avg_temperature",
            "total_precipitation",
            "avg_wind_speed",
            "condition",
            "transactions",
        )
    )


def peak_periods(pings: DataFrame, fares: DataFrame) -> DataFrame:
    """Peak mean-occupancy hour and weekday, and peak fare hour (ties to smaller)."""

    def peak(df: DataFrame, key, value, name: str) -> DataFrame:
        g = df.groupBy(key.alias("k")).agg(value.alias("v")).where(F.col("v").isNotNull())
        return g.agg(F.min_by("k", F.struct(-F.col("v"), F.col("k"))).alias(name))

    occ = pings.where(F.col("occupancy_level").isNotNull())
    return (
        peak(occ, F.hour("ts"), F.avg(_occ()), "peak_occupancy_hour")
        .crossJoin(peak(occ, weekday("ts"), F.avg(_occ()), "peak_occupancy_weekday"))
        .crossJoin(peak(fares, F.hour("ts"), F.count(F.lit(1)), "peak_activity_hour"))
    )


def mobility_insights(pings: DataFrame, fares: DataFrame, stops: DataFrame) -> DataFrame:
    """One-row headline summary with peaks, means and warning flags.

    Inputs are already restricted to the reporting window.
    """
    p = pings.agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("route_id").alias("routes"),
        F.avg(_occ()).alias("avg_occupancy"),
        F.avg(_speed()).alias("avg_speed"),
        F.avg(F.when(F.hour("ts").isin(*RUSH_HOURS), _occ())).alias("rush_occupancy"),
    )
    peak_hour = (
        pings.where(F.col("occupancy_level").isNotNull())
        .groupBy(F.hour("ts").alias("k"))
        .agg(F.avg(_occ()).alias("v"))
        .agg(F.min_by("k", F.struct(-F.col("v"), F.col("k"))).alias("peak_hour"))
    )
    peak_day = (
        fares.groupBy(weekday("ts").alias("k"))
        .agg(F.count(F.lit(1)).alias("v"))
        .agg(F.min_by("k", F.struct(-F.col("v"), F.col("k"))).alias("peak_weekday"))
    )
    tx = fares.agg(F.count(F.lit(1)).alias("transactions"))
    st = stops.agg(F.count(F.lit(1)).alias("stops"))
    return (
        p.crossJoin(st)
        .crossJoin(tx)
        .crossJoin(peak_hour)
        .crossJoin(peak_day)
        .select(
            "vehicles",
            "routes",
            "stops",
            "transactions",
            "peak_hour",
            "peak_weekday",
            "avg_occupancy",
            "avg_speed",
            (F.col("avg_occupancy") > 70).alias("high_occupancy"),
            (F.col("avg_speed") < 20).alias("low_speed"),
            (F.col("rush_occupancy") > 1.5 * F.col("avg_occupancy")).alias("rush_overcrowding"),
        )
    )


_FARES_ONCE = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS rn FROM fare_taps) WHERE rn = 1)"

WEEKDAY_PROFILE_SQL = f"""
WITH t AS (SELECT CAST(isodow(ts) - 1 AS INTEGER) AS weekday, count(*) AS transactions FROM {_FARES_ONCE} GROUP BY 1),
p AS (SELECT CAST(isodow(ts) - 1 AS INTEGER) AS weekday, avg(CAST(speed AS DOUBLE)) AS avg_speed,
             avg(CAST(occupancy_level AS DOUBLE)) AS avg_occupancy FROM gps_pings GROUP BY 1)
SELECT coalesce(t.weekday, p.weekday) AS weekday, t.transactions, p.avg_speed, p.avg_occupancy
FROM t FULL JOIN p ON t.weekday = p.weekday
"""

MONTHLY_PROFILE_SQL = f"""
WITH t AS (SELECT CAST(month(ts) AS INTEGER) AS month, count(*) AS transactions FROM {_FARES_ONCE} GROUP BY 1),
p AS (SELECT CAST(month(ts) AS INTEGER) AS month, avg(CAST(occupancy_level AS DOUBLE)) AS avg_occupancy FROM gps_pings GROUP BY 1)
SELECT coalesce(t.month, p.month) AS month, t.transactions, p.avg_occupancy
FROM t FULL JOIN p ON t.month = p.month
"""

WEATHER_RIDERSHIP_SQL = f"""
WITH w AS (SELECT CAST(ts AS DATE) AS date, avg(CAST(temperature AS DOUBLE)) AS avg_temperature,
                  sum(CAST(precipitation AS DOUBLE)) AS total_precipitation,
                  avg(CAST(wind_speed AS DOUBLE)) AS avg_wind_speed FROM weather_obs GROUP BY 1),
c AS (SELECT date, weather_condition AS condition FROM (
        SELECT CAST(ts AS DATE) AS date, weather_condition, count(*) AS n,
               row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY count(*) DESC, weather_condition) AS r
        FROM weather_obs WHERE weather_condition IS NOT NULL GROUP BY 1, 2) WHERE r = 1),
t AS (SELECT CAST(ts AS DATE) AS date, count(*) AS transactions FROM {_FARES_ONCE} GROUP BY 1)
SELECT w.date, w.avg_temperature, w.total_precipitation, w.avg_wind_speed, c.condition, t.transactions
FROM w LEFT JOIN c USING (date) JOIN t USING (date)
"""

PEAK_PERIODS_SQL = f"""
SELECT
  (SELECT CAST(h AS INTEGER) FROM (SELECT hour(ts) AS h, avg(occupancy_level) AS v FROM gps_pings
     WHERE occupancy_level IS NOT NULL GROUP BY 1) ORDER BY v DESC, h LIMIT 1) AS peak_occupancy_hour,
  (SELECT CAST(d AS INTEGER) FROM (SELECT isodow(ts) - 1 AS d, avg(occupancy_level) AS v FROM gps_pings
     WHERE occupancy_level IS NOT NULL GROUP BY 1) ORDER BY v DESC, d LIMIT 1) AS peak_occupancy_weekday,
  (SELECT CAST(h AS INTEGER) FROM (SELECT hour(ts) AS h, count(*) AS v FROM {_FARES_ONCE} GROUP BY 1)
     ORDER BY v DESC, h LIMIT 1) AS peak_activity_hour
"""

MOBILITY_INSIGHTS_SQL = """
WITH p AS (SELECT * FROM gps_pings WHERE ts >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 30 DAY),
f AS (SELECT * FROM fare_taps WHERE ts >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 30 DAY),
a AS (SELECT count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT route_id) AS routes,
             avg(CAST(occupancy_level AS DOUBLE)) AS avg_occupancy, avg(CAST(speed AS DOUBLE)) AS avg_speed,
             avg(CAST(occupancy_level AS DOUBLE)) FILTER (WHERE hour(ts) IN (7, 8, 9, 17, 18, 19)) AS rush FROM p)
SELECT a.vehicles, a.routes, (SELECT count(*) FROM stops) AS stops, (SELECT count(*) FROM f) AS transactions,
  (SELECT CAST(h AS INTEGER) FROM (SELECT hour(ts) AS h, avg(occupancy_level) AS v FROM p
     WHERE occupancy_level IS NOT NULL GROUP BY 1) ORDER BY v DESC, h LIMIT 1) AS peak_hour,
  (SELECT CAST(d AS INTEGER) FROM (SELECT isodow(ts) - 1 AS d, count(*) AS v FROM f GROUP BY 1)
     ORDER BY v DESC, d LIMIT 1) AS peak_weekday,
  a.avg_occupancy, a.avg_speed, a.avg_occupancy > 70 AS high_occupancy, a.avg_speed < 20 AS low_speed,
  a.rush > 1.5 * a.avg_occupancy AS rush_overcrowding
FROM a
"""

TOP_ROUTES_SQL = f"""
WITH r AS ({ROUTE_PERFORMANCE_SQL})
SELECT 'speed_top5' AS ranking, CAST(rank AS INTEGER) AS rank, route_id, value FROM (
  SELECT route_id, avg_speed AS value, row_number() OVER (ORDER BY avg_speed DESC NULLS LAST, route_id) AS rank FROM r)
  WHERE rank <= 5
UNION ALL
SELECT 'occupancy_top5', CAST(rank AS INTEGER), route_id, value FROM (
  SELECT route_id, avg_occupancy AS value, row_number() OVER (ORDER BY avg_occupancy DESC NULLS LAST, route_id) AS rank FROM r)
  WHERE rank <= 5
UNION ALL
SELECT 'occupancy_top10', CAST(rank AS INTEGER), route_id, value FROM (
  SELECT route_id, avg_occupancy AS value, row_number() OVER (ORDER BY avg_occupancy DESC NULLS LAST, route_id) AS rank FROM r)
  WHERE rank <= 10
"""

SPEED_HISTOGRAM_SQL = f"""
WITH v AS (SELECT avg_speed AS v FROM ({ROUTE_PERFORMANCE_SQL}) WHERE avg_speed IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
c AS (SELECT least(CAST(floor((v - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) AS bin, count(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 20 AS lower, lo + g.bin * (hi - lo) / 20 AS upper,
       coalesce(c.n, 0) AS count
FROM range(1, 21) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""
