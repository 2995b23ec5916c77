"""Keyed de-duplication and merges of the fare and event feeds.

Both run as one hash aggregation keyed by the business id (``min_by`` /
``max_by`` over structs), which Spark computes partially on the map side, so
a re-sent id never costs a sort of the whole feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FARE_COLUMNS = (
    "transaction_id",
    "card_id",
    "stop_id",
    "route_id",
    "vehicle_id",
    "transaction_type",
    "amount",
    "ts",
    "passenger_category",
    "received_at",
)

# DuckDB reference: one row per transaction id, first arrival wins.
FARE_STORE_SQL = """
SELECT transaction_id, card_id, stop_id, route_id, vehicle_id, transaction_type,
       amount, ts, passenger_category, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY received_at) AS rn
      FROM fare_taps) t
WHERE rn = 1
"""


def first_arrival(df: DataFrame, key: Sequence[str] | str, arrival: str) -> DataFrame:
    """The earliest-arriving row of each key, all columns unchanged."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*others), F.col(arrival)).alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def fare_store(fares: DataFrame) -> DataFrame:
    """Fares with one row per transaction id, the first arrival winning."""
    return first_arrival(fares.select(*FARE_COLUMNS), "transaction_id", "received_at")


def insert_if_absent(stored: DataFrame, incoming: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Rows of ``incoming`` whose key is not yet stored (ON CONFLICT DO NOTHING)."""
    keys = [key] if isinstance(key, str) else list(key)
    return incoming.join(stored.select(*keys), keys, "left_anti")


EVENT_LATEST_FIELDS = ("name", "description", "start_time", "end_time", "expected_attendance")
EVENT_FIRST_FIELDS = (
    "event_type",
    "location",
    "impact_radius",
    "transport_impact_level",
    "latitude",
    "longitude",
)

EVENT_UPSERT_SQL = """
SELECT e.event_id,
       l.name, l.description, f.event_type, l.start_time, l.end_time, f.location,
       l.expected_attendance, f.impact_radius, f.transport_impact_level,
       f.latitude, f.longitude,
       e.first_received_at, e.last_received_at, e.versions
FROM (SELECT event_id, min(received_at) AS first_received_at,
             max(received_at) AS last_received_at, count(*) AS versions
      FROM event_notices GROUP BY event_id) e
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                     ORDER BY received_at DESC) rn FROM event_notices) WHERE rn = 1) l
  ON l.event_id = e.event_id
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                     ORDER BY received_at) rn FROM event_notices) WHERE rn = 1) f
  ON f.event_id = e.event_id
"""


def event_upsert(notices: DataFrame) -> DataFrame:
    """One current row per event: editable fields from the latest version,
    the rest from the first; no validation."""
    agg = notices.groupBy("event_id").agg(
        F.max_by(F.struct(*EVENT_LATEST_FIELDS), F.col("received_at")).alias("l"),
        F.min_by(F.struct(*EVENT_FIRST_FIELDS), F.col("received_at")).alias("f"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(
        "event_id",
        "l.name",
        "l.description",
        "f.event_type",
        "l.start_time",
        "l.end_time",
        "f.location",
        "l.expected_attendance",
        "f.impact_radius",
        "f.transport_impact_level",
        "f.latitude",
        "f.longitude",
        "first_received_at",
        "last_received_at",
        "versions",
    )


def merge_events(stored: DataFrame, notices: DataFrame) -> DataFrame:
    """Merge new notices into a stored event table (both in ``event_upsert``
    shape): inserts new ids and updates existing ones by the same rules."""
    def as_versions(df: DataFrame, at: str) -> DataFrame:
        versions = (
            F.col("versions")
            if "versions" in df.columns
            else F.lit(1).cast("long").alias("versions")
        )
        first = (
            F.col("first_received_at")
            if "first_received_at" in df.columns
            else F.col(at).alias("first_received_at")
        )
        return df.select(
            "event_id",
            *EVENT_LATEST_FIELDS,
            *EVENT_FIRST_FIELDS,
            F.col(at).alias("received_at"),
            versions,
            first,
        )

    both = as_versions(stored, "last_received_at").unionByName(
        as_versions(
            notices.withColumn("last_received_at", F.col("received_at")), "last_received_at"
        )
    )
    agg = both.groupBy("event_id").agg(
        F.max_by(F.struct(*EVENT_LATEST_FIELDS), F.col("received_at")).alias("l"),
        F.min_by(F.struct(*EVENT_FIRST_FIELDS), F.col("first_received_at")).alias("f"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.sum("versions").alias("versions"),
    )
    return agg.select(
        "event_id",
        "l.name",
        "l.description",
        "f.event_type",
        "l.start_time",
        "l.end_time",
        "f.location",
        "l.expected_attendance",
        "f.impact_radius",
        "f.transport_impact_level",
        "f.latitude",
        "f.longitude",
        "first_received_at",
        "last_received_at",
        "versions",
    )


def merge_feed(stored: DataFrame, notices: DataFrame) -> DataFrame:
    """Bring a stored event table up to date with the notice feed, however late
    a notice landed.

    An event of which the feed still holds every version is built anew.  Of
    other events, the feed's notices from before or after the stored versions
    are merged in.
    """
    seen = stored.select("event_id", "first_received_at", "last_received_at", "versions")
    held = notices.groupBy("event_id").agg(F.count(F.lit(1)).alias("held"), F.min("received_at").alias("held_from"))
    whole = held.join(seen, "event_id").where("held >= versions AND held_from <= first_received_at").select("event_id")
    kept = stored.join(whole, "event_id", "left_anti")
    known = kept.select("event_id", F.col("first_received_at").alias("known_from"), F.col("last_received_at").alias("known_to"))
    new = notices.join(known, "event_id", "left").where(
        "known_to IS NULL OR received_at > known_to OR received_at < known_from"
    )
    return merge_events(kept, new.select(*notices.columns))
