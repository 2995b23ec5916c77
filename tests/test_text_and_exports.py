"""Chunking, vector search on incomplete vectors, and exports that keep every value."""

import os

import numpy as np
from transitflow.plans import model_jobs
from transitflow.sources.sinks import export, read_export
from transitflow.sources.tables import read_table


def test_csv_keeps_blanks_quotes_and_line_breaks(spark, scratch_dir):
    rows = [(1, ' a "b", c '), (2, "line\nbreak\\"), (3, None)]
    df = spark.createDataFrame(rows, "id long, text string")
    path = os.path.join(scratch_dir, "csv")
    export(df, path, "csv")
    assert sorted(map(tuple, read_export(spark, path, "csv", df.schema).collect())) == rows


def test_congestion_is_forecast_for_routes_with_pings(spark, sf0001):
    routes = {r[0] for r in read_table(spark, sf0001, "gps_pings").select("route_id").distinct().collect()} - {None}
    assert {r["route_id"] for r in model_jobs.forecast_congestion(spark, sf0001).collect()} == routes
