"""Device-message ingest against a plain-Python reading of the same messages."""

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from transitflow.operators import ingest as ing
from transitflow.plans import jobs

PATTERNS = [
    ("vehicle/+/gps", "gps-data"),
    ("vehicle/+/sensors", "sensor-data"),
    ("ferry/+/ais", "ais-data"),
    ("station/+/turnstile", "turnstile-data"),
    ("station/+/sensors", "sensor-data"),
    ("train/+/sensors", "sensor-data"),
    ("weather/+", "weather-data"),
    ("events/+", "special-events"),
]


def py_route(topic):
    parts = topic.split("/")
    for pat, dest in PATTERNS:
        segs = pat.split("/")
        if len(segs) == len(parts) and all(s == "+" or s == p for s, p in zip(segs, parts)):
            return pat, dest, parts[1]
    return None, None, None


def py_obj(payload):
    if payload is None:
        return None
    try:
        v = json.loads(payload)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def py_float(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return f


def py_ts(v):
    if not isinstance(v, str):
        return None
    s = v.strip().replace("Z", "")
    try:
        return dt.datetime.fromisoformat(s)
    except ValueError:
        return None


def messages(path):
    return pq.read_table(path).to_pylist()


def test_route_topics_match_python(spark, odd):
    got = {r.msg_offset: (r.kafka_topic, r.entity) for r in jobs.route_topics(spark, odd).collect()}
    for m in messages(f"{odd}/device_messages.parquet"):
        _, dest, ent = py_route(m["topic"])
        assert got[m["msg_offset"]] == (dest, ent), m["topic"]


def test_decode_matches_python(spark, odd):
    got = {r.msg_offset: r for r in jobs.decode_messages(spark, odd).collect()}
    for m in messages(f"{odd}/device_messages.parquet"):
        obj = py_obj(m["payload"])
        r = got[m["msg_offset"]]
        assert r.parsed == (obj is not None)
        if obj is None:
            assert r.keys is None
            continue
        assert r.keys == sorted(obj)
        assert r.null_keys == sorted(k for k, v in obj.items() if v is None)
        if "timestamp" not in obj:
            want = m["received_at"].replace(tzinfo=None)
        else:
            want = py_ts(obj["timestamp"])
        assert r.event_ts == want


def test_normalize_gps_matches_python(spark, odd):
    got = {r.msg_offset: r for r in jobs.normalize_gps(spark, odd).collect()}
    want = {}
    for m in messages(f"{odd}/device_messages.parquet"):
        pat, _, ent = py_route(m["topic"])
        obj = py_obj(m["payload"])
        if pat != "vehicle/+/gps" or obj is None:
            continue
        lat, lon = py_float(obj.get("latitude")), py_float(obj.get("longitude"))
        if lat is None or lon is None:
            continue
        want[m["msg_offset"]] = (
            ent,
            lat,
            lon,
            0.0 if "speed" not in obj else py_float(obj["speed"]),
            0 if "occupancy_level" not in obj else (
                None if py_float(obj["occupancy_level"]) is None else int(py_float(obj["occupancy_level"]))
            ),
        )
    assert set(got) == set(want)
    for k, w in want.items():
        r = got[k]
        assert (r.vehicle_id, r.latitude, r.longitude) == w[:3]
        assert (r.speed is None and w[3] is None) or math.isclose(r.speed, w[3])
        assert r.occupancy_level == w[4]


def test_ingest_status_counts_add_up(spark, odd):
    out = jobs.device_ingest(spark, odd)
    total = out.count()
    assert total == pq.read_metadata(f"{odd}/device_messages.parquet").num_rows
    feeds = ing.split_feeds(spark.read.parquet(f"{odd}/device_messages.parquet"))
    ok = out.where("status = 'ok'").count()
    assert ok == sum(feeds[n].count() for n in ing.FEEDS)
    assert total - ok == feeds["quarantine"].count()


EDGE_MESSAGES = [
    # Made-up device messages for the test.
    (1, "vehicle/V1/gps", '{"latitude": "45.1", "longitude": 11.2, "speed": null, "timestamp": "2025-03-03 08:00:00"}'),
    (2, "vehicle/V1/gps", '{"latitude": "n/a", "longitude": 11.2}'),
    (3, "vehicle/V1/gps", '{"latitude": 95.0, "longitude": 11.2}'),
    (4, "vehicle/V1/gps", '{"latitude": 45.0, "longitude": 11.2, "speed": "fast"}'),
    (5, "vehicle//gps", '{"latitude": 45.0, "longitude": 11.2, "occupancy_level": 2.7}'),
    (6, "Vehicle/V1/GPS", '{"latitude": 45.0, "longitude": 11.2}'),
    (7, "station/S1/turnstile", '{"direction": "entry", "count": 2.7}'),
    (8, "station/S1/turnstile", '{"count": 3}'),
    (9, "events/E1", '{"event_id": "E1", "name": "x", "start_time": "2025-03-03T10:00:00", "end_time": "2025-03-03T09:00:00"}'),
    (10, "weather/zone_a", '{"temperature": "12.5", "condition": "rain"}'),
    (11, "weather/zone_a", "null"),
    (12, "train/T1/sensors", '{"sensor_type": "temperature", "value": 3, "sensor_id": "T1-x"}'),
    (13, "vehicle/V2/sensors", '{"value": 1.5}'),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(
        [(o, t, p, dt.datetime(2025, 3, 3, 12)) for o, t, p in EDGE_MESSAGES],
        ing.ENVELOPE_SCHEMA,
    )


def test_edge_statuses(edge):
    got = {r.msg_offset: (r.status, r.reason) for r in ing.device_ingest(edge).collect()}
    assert got[1] == ("ok", None)
    assert got[2] == ("quarantined", "bad_value")
    assert got[3] == ("quarantined", "out_of_range")
    assert got[4] == ("quarantined", "bad_value")
    assert got[5] == ("ok", None)
    assert got[6] == ("quarantined", "unrouted")
    assert got[8] == ("quarantined", "missing_field")
    assert got[9] == ("quarantined", "out_of_range")
    assert got[11] == ("quarantined", "unparseable")


def test_edge_normalisation(edge):
    d = ing.decode(edge)
    gps = {r.msg_offset: r for r in ing.normalize_gps(d).collect()}
    assert gps[1].speed is None and gps[1].heading == 0.0 and gps[1].latitude == 45.1
    assert gps[1].ts == dt.datetime(2025, 3, 3, 8)
    assert gps[5].vehicle_id == "" and gps[5].occupancy_level == 2
    gates = {r.msg_offset: r for r in ing.normalize_turnstiles(d).collect()}
    assert gates[7]["count"] == 2 and gates[7].turnstile_id == "S1_turnstile"
    assert 8 not in gates
    w = ing.normalize_weather(d).collect()
    assert [(r.location, r.temperature, r.weather_condition) for r in w] == [("zone_a", 12.5, "rain")]
    s = {r.msg_offset: r for r in ing.normalize_sensors(d).collect()}
    assert s[12].sensor_id == "T1-x" and s[12].metadata == "{}"
    vs = {r.msg_offset: r for r in ing.normalize_vehicle_sensors(d).collect()}
    assert vs[13].sensor_id == "V2_unknown" and vs[13].unit == ""
    enc = {r.msg_offset: r for r in ing.encode_messages(edge).collect()}
    assert enc[13].message_key == "V2_unknown" and enc[7].message_key is None
    assert json.loads(enc[1].value)["speed"] is None


def test_validate_pings_rules(spark):
    pings = spark.createDataFrame(
        [
            (1, "V1", 0.0, 0.0, 10.0, 10.0, 50),
            (2, "V9", 91.0, 181.0, -1.0, 361.0, 101),
            (3, "V1", None, 10.0, None, None, None),
        ],
        "ping_id long, vehicle_id string, latitude double, longitude double, speed double, heading double, occupancy_level int",
    )
    vehicles = spark.createDataFrame([("V1",)], "vehicle_id string")
    got = {r.ping_id: (r.valid, r.violations) for r in ing.validate_pings(pings, vehicles).collect()}
    assert got[1] == (False, ["null_island"])
    assert got[2] == (
        False,
        ["latitude_range", "longitude_range", "speed_negative", "heading_range", "occupancy_range", "unknown_vehicle"],
    )
    assert got[3] == (True, [])
