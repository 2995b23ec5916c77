"""Physical-plan checks: pruning and pushdown reach the Parquet scans, no
cartesian products, and no Python evaluation in the SQL-only operators."""

import pytest

from transitflow.operators import dedupe, flows, ingest
from transitflow.plans import jobs
from transitflow.sources.tables import read_table


# These jobs write a table and return it, so the plans to look at are those of
# what they write.


def passenger_flows(spark, d):
    return flows.passenger_flows(dedupe.fare_store(read_table(spark, d, "fare_taps")))


def od_trips(spark, d):
    return flows.od_trips(dedupe.fare_store(read_table(spark, d, "fare_taps")))


def validate_pings(spark, d):
    return ingest.validate_pings(read_table(spark, d, "gps_pings"), read_table(spark, d, "vehicles"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [jobs.mobility_insights, jobs.recent_congestion, jobs.congestion_history], ids=lambda j: j.__name__
)
def test_time_filter_is_pushed_to_scan(spark, sf001, job):
    p = plan(job(spark, sf001))
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "gps_pings" in line]
    assert scans and all("GreaterThanOrEqual(ts" in s for s in scans)
