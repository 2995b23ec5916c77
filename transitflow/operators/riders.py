"""Where riders go, completed from their next ride and fit for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.operators.flows import _DEDUP, card_trips
from transitflow.operators.sequence import with_neighbour
from transitflow.operators.trips import _distance_km

_TRIPS = f"""
SELECT * FROM (SELECT transaction_id, card_id, transaction_type, ts, stop_id, lead(transaction_type) OVER w AS next_type,
                      lead(ts) OVER w AS next_ts, lead(stop_id) OVER w AS next_stop_id
               FROM {_DEDUP} f WHERE card_id IS NOT NULL WINDOW w AS (PARTITION BY card_id ORDER BY ts, transaction_id))
WHERE transaction_type = 'tap_in' AND next_type = 'tap_out' AND next_ts > ts AND next_ts <= ts + INTERVAL 3 HOUR
"""

# DuckDB reference: the tap-out's stop, or the route's stop nearest to the card's next tap-in of the day.
TRIP_DESTINATIONS_SQL = f"""
WITH t AS ({_TRIPS}),
i AS (SELECT transaction_id, card_id, route_id, ts, stop_id,
             CASE WHEN lead(transaction_id) OVER w IS NULL
                  THEN first(stop_id) OVER (PARTITION BY card_id, CAST(ts AS DATE) ORDER BY ts, transaction_id)
                  ELSE lead(stop_id) OVER w END AS target
      FROM {_DEDUP} f WHERE transaction_type = 'tap_in'
      WINDOW w AS (PARTITION BY card_id, CAST(ts AS DATE) ORDER BY ts, transaction_id)),
s AS (SELECT stop_id, radians(latitude::DOUBLE) AS la, radians(longitude::DOUBLE) AS lo FROM stops),
r AS (SELECT DISTINCT route_id, unnest(stop_ids) AS stop_id FROM routes),
k AS (SELECT route_id, g.stop_id AS target, s.stop_id,
             2 * 6371 * asin(sqrt(least(1.0, sin((s.la - g.la) / 2) ** 2 + cos(s.la) * cos(g.la) * sin((s.lo - g.lo) / 2) ** 2))) AS km
      FROM r JOIN s USING (stop_id), s g),
n AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY route_id, target ORDER BY km, stop_id) = 1),
o AS (SELECT i.*, t.transaction_id IS NOT NULL AS tapped, t.next_stop_id,
             CASE WHEN i.card_id IS NOT NULL AND n.km <= 1 AND n.stop_id <> i.stop_id
                       AND i.stop_id IN (SELECT stop_id FROM stops) THEN n.stop_id END AS near
      FROM i LEFT JOIN t USING (transaction_id) LEFT JOIN n ON n.route_id = i.route_id AND n.target = i.target)
SELECT transaction_id, card_id, route_id, ts, stop_id AS origin_stop_id,
       CASE WHEN tapped THEN next_stop_id ELSE near END AS destination_stop_id,
       CASE WHEN tapped THEN 'tapped' WHEN near IS NOT NULL THEN 'inferred' ELSE 'unknown' END AS method
FROM o
"""


def trip_destinations(fares: DataFrame, routes: DataFrame, stops: DataFrame, max_walk_km: float = 1.0) -> DataFrame:
    """Every tap-in with the stop where the rider got off.

    Without a tap-out, riders are taken to leave their route near the stop
    where the card taps in next on that day; the day's last ride leads back to
    the first tap-in.  The route's stop nearest to it counts if it lies within
    ``max_walk_km`` and isn't the origin.  Otherwise, and where card, route or
    a stop is null or not known, the destination is null.
    """
    columns = ["transaction_id", "card_id", "route_id", "ts", "stop_id"]
    taps = fares.where("transaction_type = 'tap_in'").select(*columns)
    tapped = card_trips(fares).select("transaction_id", F.col("next_stop_id").alias("left_at"), F.lit(True).alias("tapped"))

    day = ["card_id", "_date"]
    order = ["ts", "transaction_id"]
    carded = taps.where(F.col("card_id").isNotNull()).withColumn("_date", F.to_date("ts"))
    following = with_neighbour(carded, day, order, ["transaction_id", "stop_id"], "next")
    first = carded.groupBy(*day).agg(F.min_by(F.struct("stop_id"), F.struct(*order)).alias("first"))
    targets = following.join(first, day).select(
        "transaction_id",
        F.when(F.col("next_transaction_id").isNull(), F.col("first.stop_id")).otherwise(F.col("next_stop_id")).alias("target"),
    )

    # One search for each route and target that occur together, not one per rider.
    place = lambda name: stops.select(F.col("stop_id").alias(name), F.struct("latitude", "longitude").alias(f"{name}_at"))
    served = routes.select("route_id", F.explode("stop_ids").alias("near")).distinct().join(place("near"), "near")
    rides = taps.join(targets, "transaction_id", "left")
    km = _distance_km("near_at.latitude", "near_at.longitude", "target_at.latitude", "target_at.longitude")
    nearest = (
        rides.select("route_id", "target")
        .distinct()
        .join(place("target"), "target")
        .join(served, "route_id")
        .groupBy("route_id", "target")
        .agg(F.min(F.struct(km.alias("km"), F.col("near"))).alias("n"))
        .where(F.col("n.km") <= max_walk_km)
        .select("route_id", "target", "n.near")
    )
    known = stops.select("stop_id", F.lit(True).alias("known"))
    inferred = F.when(F.col("known") & (F.col("near") != F.col("stop_id")), F.col("near"))
    return (
        rides.join(tapped, "transaction_id", "left")
        .join(nearest, ["route_id", "target"], "left")
        .join(known, "stop_id", "left")
        .select(
            *columns[:-1],
            F.col("stop_id").alias("origin_stop_id"),
            F.when(F.col("tapped"), F.col("left_at")).otherwise(inferred).alias("destination_stop_id"),
            F.when(F.col("tapped"), "tapped").when(inferred.isNotNull(), "inferred").otherwise("unknown").alias("method"),
        )
    )


# Levels of published flows, finest first: places and period.
FLOW_LEVELS = (
    ("stop_hour", "stop_id", "hour"),
    ("zone_hour", "zone", "hour"),
    ("zone_day", "zone", "day"),
    ("zone_month", "zone", "month"),
)


def _level_sql(n: int) -> str:
    """Groups of one level (g), and the trips that stay for the next one (t)."""
    level, place, unit = FLOW_LEVELS[n]
    origin, destination = ("stop_id", "next_stop_id") if place == "stop_id" else ("origin_zone", "destination_zone")
    key = f"{origin}, {destination}, date_trunc('{unit}', ts)"
    return f"""
r{n} AS (SELECT *, {origin} IS NOT NULL AND {destination} IS NOT NULL
                   AND count(DISTINCT card_id) OVER (PARTITION BY {key}) >= 5 AS released FROM t{n}),
g{n} AS (SELECT '{level}' AS level, {origin} AS origin, {destination} AS destination,
                date_trunc('{unit}', ts) AS period_start, count(*) AS passengers FROM r{n} WHERE released GROUP BY ALL),
t{n + 1} AS (SELECT * EXCLUDE (released) FROM r{n} WHERE NOT released)"""


# DuckDB reference: trips released at the finest level at which five riders share a group.
ANONYMOUS_FLOWS_SQL = f"""
WITH t0 AS (SELECT t.*, a.zone AS origin_zone, b.zone AS destination_zone FROM ({_TRIPS}) t
            LEFT JOIN stops a ON a.stop_id = t.stop_id LEFT JOIN stops b ON b.stop_id = t.next_stop_id),
{",".join(_level_sql(n) for n in range(len(FLOW_LEVELS)))}
{" UNION ALL ".join(f"SELECT * FROM g{n}" for n in range(len(FLOW_LEVELS)))}
"""


def anonymous_flows(trips: DataFrame, stops: DataFrame, min_riders: int = 5) -> DataFrame:
    """Passengers by origin, destination and period, each row standing for at
    least ``min_riders`` cards.

    ``trips`` are those of ``flows.card_trips``.  A trip counts at the finest of
    ``FLOW_LEVELS`` at which enough riders share its group; what is left behind
    the coarsest level is not published.  Trips without a stop, or without a
    zone, skip the levels that need it.
    """
    zone = lambda stop, name: stops.select(F.col("stop_id").alias(stop), F.col("zone").alias(name))
    left = (
        trips.groupBy("stop_id", "next_stop_id", F.date_trunc("hour", "ts").alias("hour"), "card_id")
        .agg(F.count(F.lit(1)).alias("trips"))
        .join(zone("stop_id", "zone"), "stop_id", "left")
        .join(zone("next_stop_id", "next_zone"), "next_stop_id", "left")
    )
    key = ["origin", "destination", "period_start"]
    levels = []
    for level, place, unit in FLOW_LEVELS:
        left = left.withColumns(
            {"origin": F.col(place), "destination": F.col(f"next_{place}"), "period_start": F.date_trunc(unit, "hour")}
        ).checkpoint()
        released = (
            left.dropna(subset=key)
            .groupBy(*key)
            .agg(F.count_distinct("card_id").alias("riders"), F.sum("trips").alias("passengers"))
            .where(F.col("riders") >= min_riders)
        )
        levels.append(released.select(F.lit(level).alias("level"), *key, "passengers"))
        left = left.join(released.select(*key), key, "left_anti")
    flows = levels[0]
    for coarser in levels[1:]:
        flows = flows.unionByName(coarser)
    return flows
