"""Event effects and feed quality against DuckDB; the sphere's cells on made-up points."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from transitflow.operators import event_effects as ee
from transitflow.operators import quality as ql
from transitflow.plans import jobs

CASES = [
    (jobs.event_ridership_effect, ee.EVENT_RIDERSHIP_EFFECT_SQL, ["event_id"]),
    (jobs.feed_quality_report, ql.FEED_QUALITY_SQL, ["feed", "date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql, key):
    d = request.getfixturevalue(tables)
    assert assert_same(job(spark, d), duck(d), sql, key=key, rel=1e-7, abs_tol=1e-7) > 0


def test_stops_within_any_radius_anywhere(spark):
    rnd = random.Random(5)
    places = [(0.0, 179.999), (0.0, -179.999), (89.99, 10.0), (89.99, -170.0), (0.0, 0.0)]
    places += [(math.degrees(math.asin(rnd.uniform(-1, 1))), rnd.uniform(-180, 180)) for _ in range(60)]
    radii = [0.0, 0.3, 5.0, 800.0, 9000.0, 30000.0]
    stops = spark.createDataFrame([(f"s{i}", *p) for i, p in enumerate(places)], "stop_id string, latitude double, longitude double")
    events = [(f"{i}/{r}", *places[i], r) for i in range(12) for r in radii]
    got = {tuple(x) for x in ee.stops_within(
        spark.createDataFrame(events, "event_id string, latitude double, longitude double, impact_radius double"), stops).collect()}

    def km(a, b):
        (la, lo), (lb, lp) = (map(math.radians, x) for x in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, h)))

    want = {(e, f"s{j}") for e, la, lo, r in events for j, p in enumerate(places) if km((la, lo), p) <= r}
    assert got == want
