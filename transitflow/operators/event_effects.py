"""What special events really do to ridership, measured against other weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.operators.dedupe import EVENT_UPSERT_SQL, fare_store
from transitflow.operators.flows import _DEDUP
from transitflow.operators.trips import EARTH_RADIUS_KM

# DuckDB reference: every event against every stop and every tap.
EVENT_RIDERSHIP_EFFECT_SQL = f"""
WITH f AS {_DEDUP},
span AS (SELECT min(ts) AS lo, max(ts) AS hi FROM fare_taps),
e AS (SELECT event_id, latitude AS la, longitude AS lo_, CAST(impact_radius AS DOUBLE) AS km, start_time AS s, end_time AS t
      FROM ({EVENT_UPSERT_SQL}) u, span
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND impact_radius IS NOT NULL
        AND start_time < end_time AND start_time >= lo AND end_time <= hi),
n AS (SELECT event_id, stop_id FROM e, stops p
      WHERE 2 * 6371 * asin(sqrt(least(1.0, sin(radians(p.latitude::DOUBLE - la) / 2) ** 2
            + cos(radians(la)) * cos(radians(p.latitude::DOUBLE)) * sin(radians(p.longitude::DOUBLE - lo_) / 2) ** 2))) <= km),
w AS (SELECT event_id, k, s + to_days(CAST(7 * k AS INTEGER)) AS s, t + to_days(CAST(7 * k AS INTEGER)) AS t
      FROM e, range(-4, 5) r(k), span
      WHERE s + to_days(CAST(7 * k AS INTEGER)) >= lo AND t + to_days(CAST(7 * k AS INTEGER)) <= hi),
c AS (SELECT w.event_id, k, count(f.transaction_id) AS taps
      FROM w LEFT JOIN n ON n.event_id = w.event_id
             LEFT JOIN f ON f.stop_id = n.stop_id AND f.transaction_type = 'tap_in' AND f.ts >= w.s AND f.ts < w.t
      GROUP BY 1, 2)
SELECT event_id, (SELECT count(*) FROM n WHERE n.event_id = c.event_id) AS nearby_stops,
       CAST(sum(taps) FILTER (WHERE k = 0) AS BIGINT) AS tap_ins, CAST(count(*) FILTER (WHERE k <> 0) AS INTEGER) AS usual_weeks,
       avg(taps) FILTER (WHERE k <> 0) AS usual_tap_ins,
       CASE WHEN avg(taps) FILTER (WHERE k <> 0) > 0
            THEN sum(taps) FILTER (WHERE k = 0) / avg(taps) FILTER (WHERE k <> 0) END AS effect
FROM c GROUP BY event_id
"""

# Cells halve in size from level to level; at the last they are about 400 m wide.
LEVELS = 15


def _point(latitude: Column, longitude: Column) -> list[Column]:
    """A position on the unit sphere, where no pole or date line disturbs cells."""
    la, lo = F.radians(latitude.cast("double")), F.radians(longitude.cast("double"))
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def stops_within(events: DataFrame, stops: DataFrame) -> DataFrame:
    """Pairs (event_id, stop_id) at most ``impact_radius`` km apart.

    An equi-join on cells of the unit sphere: each event uses the level whose
    cells are just wider than its radius, so it looks into 27 cells whatever
    its size.
    """
    # Straight-line distance through the sphere that belongs to the radius.
    angle = F.least(F.col("impact_radius").cast("double") / EARTH_RADIUS_KM, F.lit(3.141592653589793))
    e = events.select("event_id", F.array(*_point(F.col("latitude"), F.col("longitude"))).alias("at"), angle.alias("angle"))
    reach = 2 * F.sin(F.col("angle") / 2) + 1e-9
    level = F.greatest(F.least(F.floor(-F.log2(reach)), F.lit(LEVELS)), F.lit(-1))
    around = F.array(*[F.array(*[F.lit(d) for d in (x, y, z)]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    cell = lambda at, lvl: F.transform(at, lambda c: F.floor(c * F.pow(F.lit(2.0), lvl)))
    e = (
        e.withColumn("level", level.cast("int"))
        .withColumn("step", F.explode(around))
        .withColumn("cell", F.zip_with(cell(F.col("at"), F.col("level")), "step", lambda c, d: c + d))
    )
    s = (
        stops.dropna(subset=["latitude", "longitude"])
        .select("stop_id", F.array(*_point(F.col("latitude"), F.col("longitude"))).alias("stop_at"))
        .withColumn("level", F.explode(F.sequence(F.lit(-1), F.lit(LEVELS))))
        .withColumn("cell", cell(F.col("stop_at"), F.col("level")))
    )
    apart = F.sqrt(F.aggregate(F.zip_with("at", "stop_at", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda t, v: t + v))
    near = e.join(s, ["level", "cell"]).where(2 * F.asin(F.least(apart / 2, F.lit(1.0))) <= F.col("angle"))
    return near.select("event_id", "stop_id")


def event_ridership_effect(events: DataFrame, stops: DataFrame, fare_taps: DataFrame, weeks: int = 4) -> DataFrame:
    """Per event, tap-ins at the stops within its radius while it ran, and the
    mean over the same hours of up to ``weeks`` weeks before and after.

    Events without a position or radius, or not wholly within the time that
    the fares cover, are left out; so are other weeks that reach beyond it.
    A fare sent more than once counts once.
    """
    span = F.broadcast(fare_taps.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    inside = (F.col("begins") >= F.col("first_ts")) & (F.col("ends") <= F.col("last_ts"))
    placed = events.dropna(subset=["latitude", "longitude", "impact_radius"]).where("start_time < end_time")
    shift = F.make_dt_interval(days=F.col("week") * 7)
    times = (
        placed.select("event_id", "start_time", "end_time", F.explode(F.sequence(F.lit(-weeks), F.lit(weeks))).alias("week"))
        .select("event_id", "week", (F.col("start_time") + shift).alias("begins"), (F.col("end_time") + shift).alias("ends"))
        .crossJoin(span)
        .where(inside)
        .select("event_id", "week", "begins", "ends")
    )
    near = stops_within(placed, stops)
    # Taps meet events by stop and day, then by time.
    days = F.explode(F.sequence(F.to_date("begins"), F.to_date("ends"))).alias("day")
    watched = times.select("*", days).join(near, "event_id")
    taps = fare_store(fare_taps).where("transaction_type = 'tap_in'").select("stop_id", "ts", F.to_date("ts").alias("day"))
    counts = (
        taps.join(watched, ["stop_id", "day"])
        .where((F.col("ts") >= F.col("begins")) & (F.col("ts") < F.col("ends")))
        .groupBy("event_id", "week")
        .agg(F.count(F.lit(1)).alias("taps"))
    )
    n = F.coalesce("taps", F.lit(0))
    usual = F.when(F.col("week") != 0, n)
    per_event = times.join(counts, ["event_id", "week"], "left").groupBy("event_id").agg(
        F.max(F.when(F.col("week") == 0, n)).alias("tap_ins"),
        F.count(usual).cast("int").alias("usual_weeks"),
        F.avg(usual).alias("usual_tap_ins"),
    )
    found = near.groupBy("event_id").agg(F.count(F.lit(1)).alias("nearby_stops"))
    return per_event.where(F.col("tap_ins").isNotNull()).join(found, "event_id", "left").select(
        "event_id",
        F.coalesce("nearby_stops", F.lit(0).cast("long")).alias("nearby_stops"),
        "tap_ins",
        "usual_weeks",
        "usual_tap_ins",
        F.when(F.col("usual_tap_ins") > 0, F.col("tap_ins") / F.col("usual_tap_ins")).alias("effect"),
    )
