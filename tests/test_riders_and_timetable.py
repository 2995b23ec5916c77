"""Destinations, published flows, arrivals and schedules against DuckDB and brute force."""

from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F
from transitflow.operators import riders, timetable


def waited(riders_at, schedule, day):
    """Minutes that all riders wait, one minute of arrival at a time."""
    return sum(n * (min([d for d in schedule if d >= m], default=day) - m) for m, n in enumerate(riders_at))


def test_departures_are_the_best_of_all():
    rng = np.random.default_rng(7)
    for _ in range(150):
        day = int(rng.integers(3, 9))
        riders_at = rng.integers(0, 4, day) * rng.integers(0, 2, day)
        riders_at[rng.integers(day)] += 1
        for k in range(1, 5):
            schedule, total = timetable.best_departures(riders_at, k)
            assert len(schedule) == k and schedule == sorted(schedule)
            assert total == waited(riders_at, schedule, day)
            assert total == min(waited(riders_at, s, day) for s in combinations_with_replacement(range(day), k))


def test_schedules_measure_todays_wait(spark):
    # Two weekdays and a Saturday of a made-up route; the second weekday has one departure more.
    taps = [("R", "2025-03-03 08:00:30"), ("R", "2025-03-03 08:10:00"), ("R", "2025-03-04 08:00:00"), ("R", "2025-03-04 23:50:00"),
            ("R", "2025-03-08 09:00:00"), (None, "2025-03-03 08:00:00"), ("no service", "2025-03-03 08:00:00")]
    starts = [("R", "2025-03-03 08:05:00"), ("R", "2025-03-04 08:00:59"), ("R", "2025-03-04 12:00:00"), ("no riders", "2025-03-04 12:00:00")]
    time = lambda rows, name: spark.createDataFrame(rows, f"route_id string, {name} string").withColumn(name, F.to_timestamp(name))
    fares = time(taps, "ts").withColumn("transaction_type", F.lit("tap_in"))
    rows = timetable.optimize_schedules(fares, time(starts, "trip_start")).collect()
    assert [(r.route_id, r.is_weekend, r.departures) for r in rows] == [("R", False, 2)]
    assert rows[0].current_wait == (5 + 950 + 0 + 10) / 4
    assert rows[0].optimized_schedule == [480, 490]
    assert rows[0].optimized_wait == 10 / 4
    assert rows[0].expected_improvement == pytest.approx(100 * (965 - 10) / 965)
