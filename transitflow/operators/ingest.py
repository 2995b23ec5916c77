"""Device messages: topic routing, payload decoding, per-feed normalisation,
validation and encoding for the broker.

Everything is a projection or filter over the message table (or stream), so
the whole ingest is one narrow stage per micro-batch: no shuffle, no state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.functions.payload import (
    as_double,
    as_int,
    as_timestamp,
    default_if_absent,
    has,
    is_bad,
    parse_object,
    raw,
)

# Topic patterns in priority order ('+' is exactly one segment) and the
# broker topic each routes to.
TOPIC_ROUTES = (
    ("vehicle/+/gps", "gps-data"),
    ("vehicle/+/sensors", "sensor-data"),
    ("ferry/+/ais", "ais-data"),
    ("station/+/turnstile", "turnstile-data"),
    ("station/+/sensors", "sensor-data"),
    ("train/+/sensors", "sensor-data"),
    ("weather/+", "weather-data"),
    ("events/+", "special-events"),
)

# Envelope of the raw message feed.
ENVELOPE_SCHEMA = "msg_offset long, topic string, payload string, received_at timestamp"


def _matches(pattern: str, parts: Column) -> Column:
    segs = pattern.split("/")
    cond = F.size(parts) == len(segs)
    for i, s in enumerate(segs):
        if s != "+":
            cond = cond & (F.try_element_at(parts, F.lit(i + 1)) == s)
    return cond


def _pattern_of(topic: Column) -> Column:
    parts = F.split(topic, "/", -1)
    expr = None
    for pattern, _ in TOPIC_ROUTES:
        expr = (F.when if expr is None else expr.when)(_matches(pattern, parts), F.lit(pattern))
    return expr


def route_topics(messages: DataFrame) -> DataFrame:
    """Broker topic and entity id of each message by the first matching pattern."""
    return _routed(messages).select("msg_offset", "topic", "kafka_topic", F.col("entity_id").alias("entity"))


def _routed(messages: DataFrame) -> DataFrame:
    pattern = _pattern_of(F.col("topic"))
    mapping = F.create_map(*[F.lit(x) for route in TOPIC_ROUTES for x in route])
    return messages.withColumn("pattern", pattern).withColumns(
        {
            "kafka_topic": F.try_element_at(mapping, F.col("pattern")),
            "entity_id": F.when(
                F.col("pattern").isNotNull(), F.split(F.col("topic"), "/", -1).getItem(1)
            ),
        }
    )


def decode(messages: DataFrame) -> DataFrame:
    """Routed messages with the parsed payload map ``m`` and the event time."""
    d = _routed(messages).withColumn("m", parse_object("payload"))
    return d.withColumn(
        "event_ts",
        F.when(~has("timestamp"), F.col("received_at")).otherwise(as_timestamp("timestamp")),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    d = decode(messages)
    return d.select(
        "msg_offset",
        F.col("m").isNotNull().alias("parsed"),
        F.array_sort(F.array_distinct(F.map_keys("m"))).alias("keys"),
        F.when(
            F.col("m").isNotNull(),
            F.array_sort(F.array_distinct(F.map_keys(F.map_filter("m", lambda k, v: v.isNull())))),
        ).alias("null_keys"),
        "event_ts",
    )


# --- per-feed normalisers (input: ``decode`` output) --------------------------


def _feed(d: DataFrame, pattern_cond: Column) -> DataFrame:
    return d.where(pattern_cond & F.col("m").isNotNull())


def normalize_gps(d: DataFrame) -> DataFrame:
    rows = _feed(d, F.col("pattern") == "vehicle/+/gps").where(
        as_double("latitude").isNotNull() & as_double("longitude").isNotNull()
    )
    return rows.select(
        "msg_offset",
        F.col("entity_id").alias("vehicle_id"),
        as_double("latitude").alias("latitude"),
        as_double("longitude").alias("longitude"),
        default_if_absent("speed", as_double("speed"), 0.0).alias("speed"),
        default_if_absent("heading", as_double("heading"), 0.0).alias("heading"),
        raw("route_id").alias("route_id"),
        as_int("stop_sequence").alias("stop_sequence"),
        default_if_absent("occupancy_level", as_int("occupancy_level"), 0).alias("occupancy_level"),
        F.col("event_ts").alias("ts"),
    )


def normalize_vehicle_sensors(d: DataFrame) -> DataFrame:
    rows = _feed(d, F.col("pattern") == "vehicle/+/sensors").where(as_double("value").isNotNull())
    stype = default_if_absent("sensor_type", raw("sensor_type"), "unknown")
    return rows.select(
        "msg_offset",
        F.concat(F.col("entity_id"), F.lit("_"), stype).alias("sensor_id"),
        stype.alias("sensor_type"),
        F.col("entity_id").alias("location_id"),
        as_double("value").alias("value"),
        default_if_absent("unit", raw("unit"), "").alias("unit"),
        F.col("event_ts").alias("ts"),
        F.col("entity_id").alias("metadata_vehicle_id"),
        default_if_absent("metadata", raw("metadata"), "{}").alias("metadata_extra"),
    )


def normalize_sensors(d: DataFrame) -> DataFrame:
    rows = _feed(
        d, F.col("pattern").isin("station/+/sensors", "train/+/sensors")
    ).where(raw("sensor_type").isNotNull() & as_double("value").isNotNull())
    return rows.select(
        "msg_offset",
        default_if_absent(
            "sensor_id", raw("sensor_id"), None
        ).alias("_sid"),
        raw("sensor_type").alias("sensor_type"),
        F.col("entity_id").alias("location_id"),
        as_double("value").alias("value"),
        default_if_absent("unit", raw("unit"), "").alias("unit"),
        F.col("event_ts").alias("ts"),
        default_if_absent("metadata", raw("metadata"), "{}").alias("metadata"),
        has("sensor_id").alias("_has_sid"),
    ).select(
        "msg_offset",
        F.when(
            F.col("_has_sid"), F.col("_sid")
        ).otherwise(F.concat_ws("_", F.col("location_id"), F.col("sensor_type"))).alias("sensor_id"),
        "sensor_type",
        "location_id",
        "value",
        "unit",
        "ts",
        "metadata",
    )


def normalize_ais(d: DataFrame) -> DataFrame:
    rows = _feed(d, F.col("pattern") == "ferry/+/ais").where(
        as_double("latitude").isNotNull() & as_double("longitude").isNotNull()
    )
    return rows.select(
        "msg_offset",
        F.col("entity_id").alias("vessel_id"),
        raw("mmsi").alias("mmsi"),
        as_double("latitude").alias("latitude"),
        as_double("longitude").alias("longitude"),
        default_if_absent("speed_over_ground", as_double("speed_over_ground"), 0.0).alias(
            "speed_over_ground"
        ),
        default_if_absent("course_over_ground", as_double("course_over_ground"), 0.0).alias(
            "course_over_ground"
        ),
        default_if_absent("heading", as_double("heading"), 0.0).alias("heading"),
        F.col("event_ts").alias("ts"),
        default_if_absent("vessel_type", raw("vessel_type"), "ferry").alias("vessel_type"),
        raw("destination").alias("destination"),
        as_timestamp("eta").alias("eta"),
    )


def normalize_turnstiles(d: DataFrame, counted_only: bool = True) -> DataFrame:
    """Turnstile passages; a count that is null in the message makes a row
    only without ``counted_only``."""
    count = default_if_absent("count", as_int("count"), 1)
    rows = _feed(d, F.col("pattern") == "station/+/turnstile").where(
        raw("direction").isNotNull() & (count.isNotNull() | F.lit(not counted_only))
    )
    return rows.select(
        "msg_offset",
        default_if_absent(
            "turnstile_id", raw("turnstile_id"), None
        ).alias("_tid"),
        has("turnstile_id").alias("_has_tid"),
        F.col("entity_id").alias("stop_id"),
        raw("direction").alias("direction"),
        count.alias("count"),
        F.col("event_ts").alias("ts"),
    ).select(
        "msg_offset",
        F.when(F.col("_has_tid"), F.col("_tid"))
        .otherwise(F.concat(F.col("stop_id"), F.lit("_turnstile")))
        .alias("turnstile_id"),
        "stop_id",
        "direction",
        "count",
        "ts",
    )


WEATHER_MEASURES = ("temperature", "humidity", "precipitation", "wind_speed", "wind_direction", "visibility")


def normalize_weather(d: DataFrame) -> DataFrame:
    rows = _feed(d, F.col("pattern") == "weather/+")
    return rows.select(
        "msg_offset",
        F.col("entity_id").alias("location"),
        *[as_double(c).alias(c) for c in WEATHER_MEASURES],
        raw("condition").alias("weather_condition"),
        F.col("event_ts").alias("ts"),
    )


def normalize_events(d: DataFrame) -> DataFrame:
    rows = _feed(d, F.col("pattern") == "events/+").where(
        raw("event_id").isNotNull()
        & raw("name").isNotNull()
        & as_timestamp("start_time").isNotNull()
        & as_timestamp("end_time").isNotNull()
    )
    return rows.select(
        "msg_offset",
        raw("event_id").alias("event_id"),
        raw("name").alias("name"),
        raw("description").alias("description"),
        raw("event_type").alias("event_type"),
        as_timestamp("start_time").alias("start_time"),
        as_timestamp("end_time").alias("end_time"),
        raw("location").alias("location"),
        as_int("expected_attendance").alias("expected_attendance"),
        as_double("impact_radius").alias("impact_radius"),
        default_if_absent("transport_impact_level", as_int("transport_impact_level"), 3).alias(
            "transport_impact_level"
        ),
    )


# --- validation ------------------------------------------------------------------

# Required fields, typed fields and range rules per topic pattern.
_REQUIRED = {
    "vehicle/+/gps": ("latitude", "longitude"),
    "ferry/+/ais": ("latitude", "longitude"),
    "vehicle/+/sensors": ("value",),
    "station/+/sensors": ("value", "sensor_type"),
    "train/+/sensors": ("value", "sensor_type"),
    "station/+/turnstile": ("direction",),
    "weather/+": (),
    "events/+": ("event_id", "name", "start_time", "end_time"),
}

_DOUBLE, _INT, _TS = "double", "int", "timestamp"
_TYPED = {
    "vehicle/+/gps": {
        "latitude": _DOUBLE, "longitude": _DOUBLE, "speed": _DOUBLE, "heading": _DOUBLE,
        "stop_sequence": _INT, "occupancy_level": _INT, "timestamp": _TS,
    },
    "ferry/+/ais": {
        "latitude": _DOUBLE, "longitude": _DOUBLE, "speed_over_ground": _DOUBLE,
        "course_over_ground": _DOUBLE, "heading": _DOUBLE, "eta": _TS, "timestamp": _TS,
    },
    "vehicle/+/sensors": {"value": _DOUBLE, "timestamp": _TS},
    "station/+/sensors": {"value": _DOUBLE, "timestamp": _TS},
    "train/+/sensors": {"value": _DOUBLE, "timestamp": _TS},
    "station/+/turnstile": {"count": _INT, "timestamp": _TS},
    "weather/+": {**{c: _DOUBLE for c in WEATHER_MEASURES}, "timestamp": _TS},
    "events/+": {
        "start_time": _TS, "end_time": _TS, "expected_attendance": _INT,
        "impact_radius": _DOUBLE, "transport_impact_level": _INT,
    },
}

_READ = {_DOUBLE: as_double, _INT: as_int, _TS: as_timestamp}


def _out_of_range(pattern: str) -> Column:
    def out(key: str, lo=None, hi=None) -> Column:
        v = as_double(key)
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (v < lo)
        if hi is not None:
            cond = cond | (v > hi)
        return F.coalesce(cond, F.lit(False))

    if pattern == "vehicle/+/gps":
        return (
            out("latitude", -90, 90) | out("longitude", -180, 180) | out("occupancy_level", 0, 100)
            | out("speed", 0) | out("heading", 0, 360)
        )
    if pattern == "ferry/+/ais":
        return (
            out("latitude", -90, 90) | out("longitude", -180, 180) | out("speed_over_ground", 0)
            | out("heading", 0, 360)
        )
    if pattern == "events/+":
        level = default_if_absent("transport_impact_level", as_int("transport_impact_level"), 3)
        bad_level = F.coalesce((level < 1) | (level > 5), F.lit(False))
        bad_span = F.coalesce(as_timestamp("end_time") <= as_timestamp("start_time"), F.lit(False))
        return bad_level | bad_span
    return F.lit(False)


def _by_pattern(rule) -> Column:
    expr = None
    for pattern in _REQUIRED:
        c = F.col("pattern") == pattern
        expr = (F.when if expr is None else expr.when)(c, rule(pattern))
    return expr.otherwise(F.lit(False))


def classify_messages(d: DataFrame) -> DataFrame:
    """Adds ``status`` ('ok' or 'quarantined') and the first failing ``reason``."""

    def missing(pattern: str) -> Column:
        cond = F.lit(False)
        for k in _REQUIRED[pattern]:
            cond = cond | raw(k).isNull()
        return cond

    def bad(pattern: str) -> Column:
        cond = F.lit(False)
        for k, t in _TYPED[pattern].items():
            cond = cond | is_bad(k, _READ[t](k))
        return cond

    reason = (
        F.when(F.col("pattern").isNull(), "unrouted")
        .when(F.col("m").isNull(), "unparseable")
        .when(_by_pattern(missing), "missing_field")
        .when(_by_pattern(bad), "bad_value")
        .when(_by_pattern(_out_of_range), "out_of_range")
    )
    return d.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantined")
    )


def device_ingest(messages: DataFrame) -> DataFrame:
    c = classify_messages(decode(messages))
    return c.select("msg_offset", "kafka_topic", "entity_id", "status", "reason")


FEEDS = {
    "gps": normalize_gps,
    "vehicle_sensors": normalize_vehicle_sensors,
    "sensors": normalize_sensors,
    "ais": normalize_ais,
    "turnstiles": partial(normalize_turnstiles, counted_only=False),
    "weather": normalize_weather,
    "events": normalize_events,
}


def split_feeds(messages: DataFrame) -> dict[str, DataFrame]:
    """Ok rows normalised per feed, plus ``quarantine`` rows with their reason."""
    c = classify_messages(decode(messages))
    ok = c.where(F.col("status") == "ok")
    out = {name: fn(ok) for name, fn in FEEDS.items()}
    out["quarantine"] = c.where(F.col("status") == "quarantined").select(
        "msg_offset", "topic", "payload", "received_at", "kafka_topic", "reason"
    )
    return out


def encode_messages(messages: DataFrame) -> DataFrame:
    """Broker records of ok messages: topic, partition key and JSON value."""
    c = classify_messages(decode(messages)).where(F.col("status") == "ok")
    records = []
    for name, fn in FEEDS.items():
        n = fn(c)
        payload_cols = [x for x in n.columns if x != "msg_offset"]
        if name == "gps":
            key = F.col("vehicle_id")
        elif name == "ais":
            key = F.col("vessel_id")
        elif name in ("vehicle_sensors", "sensors"):
            key = F.col("sensor_id")
        else:
            key = F.lit(None).cast("string")
        records.append(
            n.select(
                "msg_offset",
                F.nullif(key, F.lit("")).alias("message_key"),
                F.to_json(F.struct(*payload_cols), {"ignoreNullFields": "false"}).alias("value"),
            )
        )
    enc = records[0]
    for r in records[1:]:
        enc = enc.unionByName(r)
    return c.select("msg_offset", "kafka_topic").join(enc, "msg_offset").select(
        "msg_offset", "kafka_topic", "message_key", "value"
    )


# --- stored ping validation ------------------------------------------------------

PING_RULES = (
    ("latitude_range", lambda: (F.col("latitude") < -90) | (F.col("latitude") > 90)),
    ("longitude_range", lambda: (F.col("longitude") < -180) | (F.col("longitude") > 180)),
    ("null_island", lambda: (F.col("latitude") == 0) & (F.col("longitude") == 0)),
    ("speed_negative", lambda: F.col("speed") < 0),
    ("heading_range", lambda: (F.col("heading") < 0) | (F.col("heading") > 360)),
    ("occupancy_range", lambda: (F.col("occupancy_level") < 0) | (F.col("occupancy_level") > 100)),
    ("unknown_vehicle", lambda: F.col("vehicle_id").isNotNull() & F.col("_known").isNull()),
)


def validate_pings(pings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every ping with its list of violated rules (in rule order) and ``valid``.

    The vehicle dimension is reduced to distinct ids and joined; Catalyst
    broadcasts it by its measured size and shuffles otherwise.
    """
    known = vehicles.select("vehicle_id").distinct().withColumn("_known", F.lit(True))
    j = pings.join(known, "vehicle_id", "left")
    violations = F.filter(
        F.array(
            *[F.when(F.coalesce(rule(), F.lit(False)), F.lit(name)) for name, rule in PING_RULES]
        ),
        lambda x: x.isNotNull(),
    )
    out = j.withColumn("violations", violations).withColumn(
        "valid", F.size("violations") == 0
    )
    return out.drop("_known")
