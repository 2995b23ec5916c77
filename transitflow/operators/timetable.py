"""When vehicles come: arrivals ahead of live vehicles, and departure times that
suit a route's riders."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.operators.sequence import with_neighbour
from transitflow.operators.trips import _seconds, trip_pings

DAY_MINUTES = 1440

# DuckDB reference: time since each live vehicle's last stop, and mean section times from there on.
STOP_ARRIVALS_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY ping_id) AS rn FROM gps_pings
                          WHERE ts <= TIMESTAMPTZ '2025-03-28 17:15:00+00') WHERE rn = 1 AND route_id IS NOT NULL),
b AS (SELECT *, CASE WHEN lag(route_id) OVER w = route_id AND epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 300000000
                     THEN 0 ELSE 1 END AS begins
      FROM p WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts)),
t AS (SELECT *, sum(begins) OVER (PARTITION BY vehicle_id ORDER BY ts) AS trip FROM b),
a AS (SELECT * FROM t WHERE stop_sequence IS NOT NULL
      QUALIFY stop_sequence IS DISTINCT FROM lag(stop_sequence) OVER (PARTITION BY vehicle_id, trip ORDER BY ts)),
n AS (SELECT route_id, stop_sequence AS s, lead(stop_sequence) OVER w AS s2, (epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 1e6 AS sec
      FROM a WINDOW w AS (PARTITION BY vehicle_id, trip ORDER BY ts)),
m AS (SELECT route_id, s, avg(sec) AS sec FROM n WHERE s2 = s + 1 GROUP BY 1, 2),
l AS (SELECT vehicle_id, max(trip) AS trip, max(ts) AS seen FROM t GROUP BY 1 HAVING max(ts) >= TIMESTAMPTZ '2025-03-28 17:10:00+00'),
v AS (SELECT a.vehicle_id, a.route_id, a.stop_sequence AS s, a.ts FROM a JOIN l USING (vehicle_id, trip)
      QUALIFY row_number() OVER (PARTITION BY a.vehicle_id ORDER BY a.ts DESC) = 1),
r AS (SELECT route_id, stop_ids, unnest(range(1, len(stop_ids) + 1)) AS pos FROM routes)
SELECT vehicle_id, v.route_id, CAST(pos AS INTEGER) AS stop_sequence, any_value(stop_ids[pos]) AS stop_id,
       CASE WHEN count(m.sec) = pos - any_value(v.s)
            THEN greatest(0, sum(m.sec) + epoch_us(any_value(v.ts)) / 1e6 - epoch_us(TIMESTAMPTZ '2025-03-28 17:15:00+00') / 1e6) END AS seconds_away
FROM v JOIN r ON r.route_id = v.route_id AND pos > v.s
LEFT JOIN m ON m.route_id = v.route_id AND m.s >= v.s AND m.s < pos
GROUP BY vehicle_id, v.route_id, pos
"""


def stop_arrivals(pings: DataFrame, routes: DataFrame, as_of: str, live_s: int = 300) -> DataFrame:
    """Seconds until each live vehicle reaches the stops ahead of it.

    A vehicle is live when its latest trip (see ``trips.vehicle_trips``) was
    seen at most ``live_s`` before ``as_of``.  Each section ahead takes as long
    as it did on average; a stop behind a section that nobody has driven yet
    gets null.
    """
    now = F.lit(as_of).cast("timestamp")
    p = trip_pings(pings.where(F.col("ts") <= now), ["route_id", "stop_sequence"], live_s)
    trip = ["vehicle_id", "trip_start"]
    at_stops = with_neighbour(p.dropna(subset=["stop_sequence"]), trip, ["ts"], ["stop_sequence"], "prev")
    arrivals = at_stops.where(~F.col("stop_sequence").eqNullSafe(F.col("prev_stop_sequence"))).drop("prev_stop_sequence")
    sections = (
        with_neighbour(arrivals, trip, ["ts"], ["stop_sequence", "ts"], "next")
        .where(F.col("next_stop_sequence") == F.col("stop_sequence") + 1)
        .groupBy("route_id", F.col("next_stop_sequence").alias("stop_sequence"))
        .agg(F.avg(_seconds("next_ts", "ts")).alias("section_s"))
    )
    live = (
        p.groupBy("vehicle_id")
        .agg(F.max("trip_start").alias("trip_start"), F.max("ts").alias("seen"))
        .where(_seconds(now, "seen") <= live_s)
    )
    last = (
        arrivals.join(live, trip)
        .groupBy("vehicle_id")
        .agg(F.max(F.struct("ts", "route_id", "stop_sequence")).alias("last"))
        .select("vehicle_id", "last.route_id", F.col("last.ts").alias("last_ts"), F.col("last.stop_sequence").alias("passed"))
    )
    stops = routes.select("route_id", F.posexplode("stop_ids").alias("place", "stop_id")).select(
        "route_id", (F.col("place") + 1).alias("stop_sequence"), "stop_id"
    )
    ahead = last.join(stops.join(sections, ["route_id", "stop_sequence"], "left"), "route_id").where("stop_sequence > passed")
    way = Window.partitionBy("vehicle_id").orderBy("stop_sequence").rowsBetween(Window.unboundedPreceding, 0)
    known = F.count("section_s").over(way) == F.col("stop_sequence") - F.col("passed")
    seconds = F.greatest(F.lit(0.0), F.sum("section_s").over(way) - _seconds(now, "last_ts"))
    return ahead.select("vehicle_id", "route_id", "stop_sequence", "stop_id", F.when(known, seconds).alias("seconds_away"))


def best_departures(riders: np.ndarray, departures: int) -> tuple[list[int], int]:
    """Minutes of the day at which ``departures`` vehicles should leave, and the
    minutes that all riders then wait.

    ``riders`` counts those who come at each minute.  They take the next
    departure, or wait until the day ends.  Only minutes at which somebody comes
    are worth a departure, so the best way to serve everyone up to such a minute
    is found for one departure more at a time.
    """
    comes = np.flatnonzero(riders)
    if departures >= len(comes):
        return comes.tolist() + [int(comes[-1])] * (departures - len(comes)), 0
    n = len(comes)
    until = np.append(comes, len(riders))
    count = np.concatenate([[0], np.cumsum(riders[comes])])
    minutes = np.concatenate([[0], np.cumsum(riders[comes] * comes)])
    # wait[i, j]: riders i..j-1 of the list all leave at until[j - 1]; the last column is the end of the day.
    ends = np.arange(1, n + 1)
    wait = until[ends - 1] * (count[ends] - count[:n, None]) - (minutes[ends] - minutes[:n, None])
    wait = np.where(ends > np.arange(n)[:, None], wait, np.iinfo(np.int64).max // 4)
    total, choices = wait[0], []
    for _ in range(departures - 1):
        ways = total[:-1, None] + wait[1:]
        choices.append(ways.argmin(axis=0))
        total = ways.min(axis=0)
    stranded = until[n] * (count[n] - count[ends]) - (minutes[n] - minutes[ends])
    at = int((total + stranded).argmin())
    waited = int((total + stranded)[at])
    chosen = [at]
    for choice in reversed(choices):
        at = int(choice[at])
        chosen.append(at)
    return comes[chosen[::-1]].tolist(), waited


def optimize_schedules(fares: DataFrame, trips: DataFrame) -> DataFrame:
    """Per route and kind of day, the departure times with the least waiting.

    Tap-ins and trip starts (see ``trips.vehicle_trips``) count at their minute
    of the UTC day.  The schedule has as many departures as an average day with
    service has today, rounded up.  Routes without riders or departures have no
    row.  Everything is counted by minute first, so a task holds 1,440 numbers
    for a route, however many riders it has.
    """
    minute = lambda ts: (F.hour(ts) * 60 + F.minute(ts)).alias("minute")
    day = ["route_id", "date"]
    key = ["route_id", "is_weekend"]

    def counted(rows: DataFrame, ts: str, name: str) -> DataFrame:
        return (
            rows.where(F.col("route_id").isNotNull())
            .groupBy("route_id", F.to_date(ts).alias("date"), minute(ts))
            .agg(F.count(F.lit(1)).alias(name))
        )

    taps = counted(fares.where("transaction_type = 'tap_in'"), "ts", "riders")
    starts = counted(trips, "trip_start", "starts")
    later = Window.partitionBy(*day).orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, 0)
    leaves = F.min(F.when(F.col("starts") > 0, F.col("minute"))).over(later)
    minutes = (
        taps.join(starts, [*day, "minute"], "full")
        .withColumn("wait", F.col("riders") * (F.coalesce(leaves, F.lit(DAY_MINUTES)) - F.col("minute")))
        .groupBy("route_id", F.weekday("date").isin(5, 6).alias("is_weekend"), "minute")
        .agg(F.sum("riders").alias("riders"), F.sum("wait").alias("wait"))
    )
    service = starts.groupBy("route_id", F.weekday("date").isin(5, 6).alias("is_weekend")).agg(
        F.ceil(F.sum("starts") / F.count_distinct("date")).cast("int").alias("departures")
    )

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        riders = np.zeros(DAY_MINUTES, np.int64)
        riders[rows["minute"]] = rows["riders"].fillna(0)
        everyone = riders.sum()
        if not everyone:
            return pd.DataFrame()
        one = rows.iloc[0]
        schedule, waited = best_departures(riders, int(one["departures"]))
        return pd.DataFrame(
            [[one["route_id"], one["is_weekend"], one["departures"], schedule, rows["wait"].sum() / everyone, waited / everyone]],
            columns=[*key, "departures", "optimized_schedule", "current_wait", "optimized_wait"],
        )

    plans = (
        minutes.join(service, key)
        .groupBy(*key)
        .applyInPandas(
            plan,
            "route_id string, is_weekend boolean, departures int, optimized_schedule array<int>, "
            "current_wait double, optimized_wait double",
        )
    )
    saved = 100 * (F.col("current_wait") - F.col("optimized_wait")) / F.col("current_wait")
    return plans.withColumn("expected_improvement", F.when(F.col("current_wait") > 0, saved))
