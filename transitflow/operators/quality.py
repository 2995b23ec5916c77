"""How complete, unique and punctual the rows of each feed are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per feed: the column with a row's time of arrival, and the number that the
# store gives each row, which says nothing about its content.
FEEDS = {
    "gps_pings": ("created_at", "ping_id"),
    "fare_taps": ("received_at", None),
    "gate_counts": ("received_at", "gate_event_id"),
    "fuel_readings": ("received_at", "reading_id"),
}

# DuckDB reference: the same figures feed by feed.
FEED_QUALITY_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{feed}' AS feed, date, count(*) AS row_count, count(*) - count(DISTINCT content) AS repeated_rows,
       count(*) FILTER (WHERE incomplete) AS incomplete_rows, CAST(24 - count(DISTINCT hour(ts)) AS INTEGER) AS silent_hours,
       quantile_disc(delay, 0.99) AS p99_delay, max(delay) AS max_delay
FROM (SELECT t.ts, CAST(t.ts AS DATE) AS date, (epoch_us(t.{arrival}) - epoch_us(t.ts)) / 1e6 AS delay,
             CAST(to_json(t) AS VARCHAR) LIKE '%:null%' AS incomplete,
             CAST(to_json(c) AS VARCHAR) AS content
      FROM {feed} t POSITIONAL JOIN (SELECT * EXCLUDE ({', '.join(filter(None, skipped))}) FROM {feed}) c)
GROUP BY date"""
    for feed, skipped in FEEDS.items()
    for arrival in skipped[:1]
)


def feed_quality(rows: DataFrame, feed: str, arrival: str, row_id: str | None = None) -> DataFrame:
    """Per date of ``ts``: rows, repeated and incomplete rows, hours without a
    row, and the 99th percentile and maximum of the seconds until arrival.

    Rows are repeats if they differ in nothing but ``arrival`` and ``row_id``.
    The percentile comes from a sketch that Spark merges across tasks.
    """
    date = F.to_date("ts").alias("date")
    delay = (F.unix_micros(arrival) - F.unix_micros("ts")) / 1e6
    gap = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rows.columns])
    per_day = rows.groupBy(date).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(gap).alias("incomplete_rows"),
        (24 - F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(ts))")))).cast("int").alias("silent_hours"),
        F.percentile_approx(delay, 0.99).alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )
    content = rows.drop(arrival, *([row_id] if row_id else []))
    different = content.distinct().groupBy(date).agg(F.count(F.lit(1)).alias("different"))
    return per_day.join(different, "date").select(
        F.lit(feed).alias("feed"),
        "date",
        "row_count",
        (F.col("row_count") - F.col("different")).alias("repeated_rows"),
        "incomplete_rows",
        "silent_hours",
        "p99_delay",
        "max_delay",
    )
