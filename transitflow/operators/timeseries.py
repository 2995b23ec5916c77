"""Per-entity time-series operators on pings and daily fare counts.

Windows are partitioned by the entity (vehicle, route) and ordered by event
time with the row id as tie-breaker, so every ordering is total.  Frames are
bounded row frames, which Spark evaluates in one streaming pass over the
sorted partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.functions.calendar import cyclical_columns
from transitflow.operators.sequence import in_series, series_size, with_neighbour, with_overlap


def _z(value: Column, mean: Column, std: Column) -> Column:
    return F.when(
        value.isNotNull() & mean.isNotNull() & std.isNotNull() & (std != 0),
        (value - mean) / std,
    )


ROLLING_ZSCORE_SQL = """
WITH s AS (
  SELECT ping_id, vehicle_id, ts, CAST(occupancy_level AS DOUBLE) AS metric,
         avg(CAST(occupancy_level AS DOUBLE)) OVER w AS rolling_mean,
         stddev_samp(CAST(occupancy_level AS DOUBLE)) OVER w AS rolling_std
  FROM gps_pings
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, ping_id
               ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, CASE WHEN rolling_std IS NOT NULL AND rolling_std <> 0
                     THEN (metric - rolling_mean) / rolling_std END AS z_score FROM s)
SELECT *, CASE WHEN abs(z_score) > 3 THEN 1 ELSE 0 END AS is_anomaly,
       CASE WHEN abs(z_score) > 4 THEN 'high' WHEN abs(z_score) > 3 THEN 'medium'
            ELSE 'low' END AS severity
FROM z
"""

OCCUPANCY_ANOMALIES_SQL = """
WITH s AS (
  SELECT ping_id, vehicle_id, occupancy_level,
         count(*) OVER w AS n, count(occupancy_level) OVER w AS nn,
         avg(CAST(occupancy_level AS DOUBLE)) OVER w AS rolling_mean,
         stddev_samp(CAST(occupancy_level AS DOUBLE)) OVER w AS rolling_std
  FROM gps_pings
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, ping_id
               ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)),
z AS (SELECT ping_id, vehicle_id, occupancy_level, rolling_mean, rolling_std,
             (occupancy_level - rolling_mean) / rolling_std AS z_score
      FROM s WHERE n = 10 AND nn = 10 AND rolling_std <> 0 AND occupancy_level IS NOT NULL)
SELECT * FROM z WHERE abs(z_score) > 3
"""

RIDERSHIP_ANOMALIES_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                          ORDER BY received_at) AS rn FROM fare_taps) WHERE rn = 1),
d AS (SELECT CAST(ts AS DATE) AS date, count(*) AS transactions FROM f GROUP BY 1),
w AS (SELECT date, transactions, count(*) OVER w7 AS n,
             avg(CAST(transactions AS DOUBLE)) OVER w7 AS m,
             stddev_samp(CAST(transactions AS DOUBLE)) OVER w7 AS s
      FROM d WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
z AS (SELECT date, transactions,
             CASE WHEN n >= 7 THEN m END AS rolling_mean,
             CASE WHEN n >= 7 THEN s END AS rolling_std FROM w)
SELECT *, CASE WHEN rolling_std <> 0 THEN (transactions - rolling_mean) / rolling_std END AS z_score,
       coalesce(abs(CASE WHEN rolling_std <> 0 THEN (transactions - rolling_mean) / rolling_std END) > 2,
                false) AS is_anomaly
FROM z
"""

SEGMENT_TRAVEL_TIMES_SQL = """
WITH p AS (SELECT route_id, stop_sequence,
                  lag(stop_sequence) OVER w AS prev_sequence,
                  epoch(date_trunc('second', ts)) - epoch(date_trunc('second', lag(ts) OVER w)) AS tt
           FROM gps_pings WINDOW w AS (PARTITION BY vehicle_id, route_id ORDER BY ts, ping_id))
SELECT route_id, prev_sequence, stop_sequence, avg(tt) AS avg_travel_time,
       stddev_samp(tt) AS std_travel_time, count(*) AS trips
FROM p WHERE tt > 0 GROUP BY ALL
"""

STOP_CONNECTIVITY_SQL = f"""
WITH s AS ({SEGMENT_TRAVEL_TIMES_SQL})
SELECT route_id, prev_sequence AS stop_sequence, 'outbound' AS direction,
       count(*) AS connections, avg(avg_travel_time) AS avg_travel_time FROM s GROUP BY 1, 2
UNION ALL
SELECT route_id, stop_sequence, 'inbound' AS direction,
       count(*) AS connections, avg(avg_travel_time) AS avg_travel_time FROM s GROUP BY 1, 2
"""


def _history(df: DataFrame, key: str, order: tuple[str, ...], value: str, n: int) -> DataFrame:
    """Add what the up to ``n`` rows before each row of its key hold: their
    number, non-null values, mean and sample std (null below two values)."""
    before = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(-n, -1)
    return (
        with_overlap(df, [key], order, n)
        .withColumns(
            {
                "rows": F.count(F.lit(1)).over(before),
                "present": F.count(value).over(before),
                "rolling_mean": F.avg(value).over(before),
                "rolling_std": F.stddev_samp(value).over(before),
            }
        )
        .where(~F.col("_copy"))
    )


def rolling_zscore(
    df: DataFrame,
    metric: str = "occupancy_level",
    key: str = "vehicle_id",
    order=("ts", "ping_id"),
    id_col: str = "ping_id",
    window_size: int = 24,
    threshold: float = 3.0,
) -> DataFrame:
    """z-score of each row against the previous ``window_size`` rows of its key.

    Windows run per key and day, so a busy vehicle's series is spread over
    many tasks.
    """
    base = df.select(id_col, key, *[c for c in order if c not in (id_col, key)], F.col(metric).cast("double").alias("metric"))
    out = _history(base, key, order, "metric", window_size).select(
        id_col, key, order[0], "metric", "rolling_mean", "rolling_std"
    )
    out = out.withColumn("z_score", _z(F.col("metric"), F.col("rolling_mean"), F.col("rolling_std")))
    az = F.abs("z_score")
    return out.withColumns(
        {
            "is_anomaly": F.when(az > threshold, 1).otherwise(0),
            "severity": F.when(az > 4, "high").when(az > 3, "medium").otherwise("low"),
        }
    )


def zscore_alerts(scored: DataFrame, model_name: str = "rolling_zscore") -> DataFrame:
    """Flagged rows in the shape of the anomaly table; severity min(|z|/5, 1)."""
    return scored.where(F.col("is_anomaly") == 1).select(
        F.lit(model_name).alias("model_name"),
        F.col("vehicle_id").alias("location_id"),
        F.lit("occupancy_zscore").alias("anomaly_type"),
        F.least(F.abs("z_score") / 5.0, F.lit(1.0)).cast("decimal(5,4)").alias("severity_score"),
        F.format_string("z-score %.2f (%s)", F.col("z_score"), F.col("severity")).alias("description"),
        F.col("ts").alias("detected_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
    )


def occupancy_anomalies(pings: DataFrame, window_size: int = 10, threshold: float = 3.0) -> DataFrame:
    """Rows more than ``threshold`` sample stds from the previous ``window_size``
    readings; rows with a short or incomplete history are not scored."""
    base = pings.select("ping_id", "vehicle_id", "ts", "occupancy_level", F.col("occupancy_level").cast("double").alias("occ"))
    s = _history(base, "vehicle_id", ("ts", "ping_id"), "occ", window_size).where(
        (F.col("rows") == window_size)
        & (F.col("present") == window_size)
        & (F.col("rolling_std") != 0)
        & F.col("occupancy_level").isNotNull()
    ).withColumn("z_score", (F.col("occupancy_level") - F.col("rolling_mean")) / F.col("rolling_std"))
    return s.where(F.abs("z_score") > threshold).select(
        "ping_id", "vehicle_id", "occupancy_level", "rolling_mean", "rolling_std", "z_score"
    )


def ridership_anomalies(fares: DataFrame, window_days: int = 7, threshold: float = 2.0) -> DataFrame:
    """Daily transaction counts against the trailing ``window_days`` present days.

    The window runs over the per-day aggregate (one row per date), never over
    fare rows.
    """
    daily = fares.groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    w = Window.orderBy("date").rowsBetween(-(window_days - 1), 0)
    t = F.col("transactions").cast("double")
    full = F.count(F.lit(1)).over(w) >= window_days
    s = daily.select(
        "date",
        "transactions",
        F.when(full, F.avg(t).over(w)).alias("rolling_mean"),
        F.when(full, F.stddev_samp(t).over(w)).alias("rolling_std"),
    )
    s = s.withColumn(
        "z_score", _z(F.col("transactions").cast("double"), F.col("rolling_mean"), F.col("rolling_std"))
    )
    return s.withColumn("is_anomaly", F.coalesce(F.abs("z_score") > threshold, F.lit(False)))


def _rolling(x: np.ndarray, present: np.ndarray, place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Over each row and up to ``size`` - 1 before it in its series: the mean
    and sample std of the present values, and whether there are any."""
    rows, total, mean, squares = (np.zeros(len(x)) for _ in range(4))
    for back in range(min(size, len(x)) - 1, -1, -1):
        now, before = slice(back, None), slice(None, len(x) - back)
        here = present[before] & (place[now] > back)
        value = np.where(here, x[before], 0.0)
        rows[now] += here
        off = np.where(here, value - mean[now], 0.0)
        step = off / np.maximum(rows[now], 1)
        squares[now] += off * (off - step)
        mean[now] += step
        total[now] += value
    return total / np.maximum(rows, 1), np.sqrt(squares / np.maximum(rows - 1, 1)), rows > 0


def _derived(x: np.ndarray, present: np.ndarray, place: np.ndarray, windows, lags) -> list[tuple[np.ndarray, np.ndarray]]:
    """One feature's rolling means, stds and z-scores, then its lags, as pairs
    of values and which of them exist."""
    found = []
    for size in windows:
        mean, std, known = _rolling(x, present, place, size)
        found += [(mean, known), (std, known), ((x - mean) / (std + 1e-8), present)]
    for k in lags:
        earlier, there = np.zeros(len(x)), np.zeros(len(x), bool)
        earlier[k:], there[k:] = x[: len(x) - k], present[: len(x) - k] & (place[k:] > k)
        found.append((earlier, there))
    return found


def anomaly_features(
    pings: DataFrame,
    features=("speed", "occupancy_level"),
    windows=(6, 12, 24),
    lags=(1, 2, 6, 12),
    key: str = "vehicle_id",
    order=("ts", "ping_id"),
    keep: tuple[str, ...] = (),
    only: tuple[str, ...] | None = None,
) -> DataFrame:
    """Rolling mean/std/z over the current row and up to w-1 before it, lags,
    and cyclical time per row; derived gaps are filled backward, then forward,
    within the key.

    Tasks grow in number with the rows.  Short series stay whole and take one
    pass.  If there is a long one, rows are sorted per key and day instead, with
    copies of the rows before each day, so no task holds a long series: a first
    pass finds every day's first and last derived values; a scan over days
    carries them to the days around, where a second pass fills gaps.
    ``keep`` names columns of ``order`` and ``features`` (as double) to return
    as well, ``only`` the derived columns to return if not all are needed.
    """
    every = [
        f"{f}_{name}" for f in features
        for name in [*[f"{kind}_{w}" for w in windows for kind in ("mean", "std", "z")], *[f"lag_{k}" for k in lags]]
    ]
    names = [name for name in every if only is None or name in only]
    base = pings.select(key, *order, *[F.col(f).cast("double").alias(f) for f in features])
    columns = [*base.columns, *names]
    size, whole = series_size(pings, [key])
    ends_of = [f"{side}_{name}" for side in ("first", "last") for name in names]
    rows = base.withColumn("_copy", F.lit(False)) if whole else with_overlap(base, [key], order, max(*windows, *lags), size=size)

    def days(batches):
        """Per task: the day's own rows, their derived values, and the bounds of every day."""
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        place = table["place"].to_numpy()
        # Carried rows are in the second pass only.
        carried, table, place = table.filter(place == 0), table.filter(place > 0), place[place > 0]
        own = ~table["_copy"].to_numpy()
        derived = []
        for f in features:
            present = table[f].is_valid().to_numpy()
            x = np.where(present, table[f].fill_null(0.0).to_numpy(), 0.0)
            derived += _derived(x, present, place, windows, lags)
        derived = [(value[own], known[own]) for name, (value, known) in zip(every, derived) if name in names]
        starts = np.cumsum(place == 1)[own]
        begins = np.flatnonzero(np.diff(starts, prepend=0))
        yield table.filter(own), derived, begins, np.append(begins[1:], len(starts)), carried

    def near(known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the places of the next and the previous known value, itself included."""
        rows = np.arange(len(known))
        after = np.minimum.accumulate(np.where(known, rows, len(known))[::-1])[::-1]
        return after, np.maximum.accumulate(np.where(known, rows, -1))

    def bounds(batches):
        for table, derived, begins, ends, _ in days(batches):
            first, last = [], []
            for value, known in derived:
                after, before = near(known)
                first.append(pa.array(value[np.minimum(after[begins], len(value) - 1)], mask=after[begins] >= ends))
                last.append(pa.array(value[before[ends - 1]], mask=before[ends - 1] < begins))
            day = table.select([key, "_bucket"]).take(begins)
            yield from pa.Table.from_arrays([*day.columns, *first, *last], names=[key, "_bucket", *ends_of]).to_batches()

    def filled(batches):
        for table, derived, begins, ends, carried in days(batches):
            day = np.repeat(np.arange(len(begins)), ends - begins)
            # Nothing is carried to a whole series.
            around, there_is = np.zeros((len(begins), 2 * len(names))), np.zeros((len(begins), 2 * len(names)), bool)
            if len(carried):
                values = carried["carried"].combine_chunks().flatten()
                around, there_is = (np.asarray(v).reshape(around.shape) for v in (values.fill_null(0.0), values.is_valid()))
            for i, (name, (value, known)) in enumerate(zip(names, derived)):
                after, before = near(known)
                later, earlier = i, i + len(names)
                result, there = np.zeros(len(value)), np.zeros(len(value), bool)
                # The last source that has a value counts.
                for source, at, has in (
                    (around[:, earlier], day, there_is[day, earlier]),
                    (value, before, before >= begins[day]),
                    (around[:, later], day, there_is[day, later]),
                    (value, after, after < ends[day]),
                ):
                    result[has], there = source[at[has]], there | has
                table = table.append_column(name, pa.array(result, mask=~there))
            yield from table.select(columns).to_batches(max_chunksize=10_000)

    def fields(df: DataFrame, doubles: list[str]) -> str:
        return ", ".join([*[f"`{c.name}` {c.dataType.simpleString()}" for c in df.schema], *[f"`{name}` double" for name in doubles]])

    cyclical = cyclical_columns(order[0], with_month=False)
    result = ["ping_id", key, *keep, *names, *[c.alias(n) for n, c in cyclical.items()]]
    if whole:
        place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
        return in_series(rows, [key], size).withColumn("place", place).mapInArrow(filled, fields(base, names)).select(*result)

    series = Window.partitionBy(key, "_bucket")
    ends = (
        in_series(rows, [key], size)
        .withColumn("place", F.row_number().over(series.orderBy(*order)))
        .mapInArrow(bounds, fields(rows.select(key, "_bucket"), ends_of))
    )
    scan = lambda way: Window.partitionBy(key).orderBy(way).rowsBetween(Window.unboundedPreceding, -1)
    later, earlier = scan(F.col("_bucket").desc()), scan(F.col("_bucket").asc())
    carried = ends.select(
        key,
        "_bucket",
        F.array(*[F.last(c, ignorenulls=True).over(later if c.startswith("first_") else earlier) for c in ends_of]).alias("carried"),
    )
    # What is carried to a day comes before the day's rows, with place 0.
    first = series.orderBy(F.col("carried").isNull(), *order)
    complete = (
        in_series(rows.unionByName(carried, allowMissingColumns=True), [key], size)
        .withColumn("place", F.row_number().over(first) - 1)
        .mapInArrow(filled, fields(base, names))
    )
    return complete.select(*result)


def fit_scalers(rows: DataFrame, features=("speed", "occupancy_level")) -> DataFrame:
    """One row per feature: min, max, mean and population std of the non-null
    training values (a single global aggregate)."""
    aggs = []
    for f in features:
        v = F.col(f).cast("double")
        aggs.append(
            F.struct(
                F.lit(f).alias("feature"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
                F.avg(v).alias("mean"),
                F.stddev_pop(v).alias("std"),
            )
        )
    return rows.agg(F.array(*aggs).alias("s")).select(F.inline("s"))


def apply_scalers(
    rows: DataFrame, stats: DataFrame, features=("speed", "occupancy_level"), id_col: str = "ping_id"
) -> DataFrame:
    """Min-max and standard scaling with fitted statistics; constants map to 0."""
    wide = stats.agg(
        *[
            F.first(F.when(F.col("feature") == f, F.struct("min", "max", "mean", "std")), True).alias(
                f"_s_{f}"
            )
            for f in features
        ]
    )
    joined = rows.crossJoin(F.broadcast(wide))
    cols = [F.col(id_col)]
    for f in features:
        v = F.col(f).cast("double")
        s = F.col(f"_s_{f}")
        rng = s["max"] - s["min"]
        cols.append(
            F.when(v.isNull(), None)
            .when(rng == 0, 0.0)
            .otherwise((v - s["min"]) / rng)
            .alias(f"{f}_minmax")
        )
        cols.append(
            F.when(v.isNull(), None)
            .when(s["std"] == 0, 0.0)
            .otherwise((v - s["mean"]) / s["std"])
            .alias(f"{f}_std")
        )
    return joined.select(*cols)


def segment_travel_times(pings: DataFrame) -> DataFrame:
    """Whole-second gaps between consecutive pings per (vehicle, route),
    summarised per (route, previous sequence, sequence)."""
    p = pings.select("vehicle_id", "route_id", "ts", "ping_id", "stop_sequence")
    paired = with_neighbour(
        p,
        keys=["vehicle_id", "route_id"],
        order=["ts", "ping_id"],
        cols=["ts", "stop_sequence"],
        direction="prev",
    )
    tt = (F.unix_seconds("ts") - F.unix_seconds("prev_ts")).cast("double")
    return (
        paired.where(tt > 0)
        .groupBy("route_id", F.col("prev_stop_sequence").alias("prev_sequence"), "stop_sequence")
        .agg(
            F.avg(tt).alias("avg_travel_time"),
            F.stddev_samp(tt).alias("std_travel_time"),
            F.count(F.lit(1)).alias("trips"),
        )
    )


def stop_connectivity(segments: DataFrame) -> DataFrame:
    """Outbound and inbound connection counts per route sequence, stacked."""
    out = segments.groupBy("route_id", F.col("prev_sequence").alias("stop_sequence")).agg(
        F.count(F.lit(1)).alias("connections"), F.avg("avg_travel_time").alias("avg_travel_time")
    )
    inb = segments.groupBy("route_id", "stop_sequence").agg(
        F.count(F.lit(1)).alias("connections"), F.avg("avg_travel_time").alias("avg_travel_time")
    )
    cols = ["route_id", "stop_sequence", "direction", "connections", "avg_travel_time"]
    return out.withColumn("direction", F.lit("outbound")).select(*cols).unionByName(
        inb.withColumn("direction", F.lit("inbound")).select(*cols)
    )


def _anomaly_features_sql() -> str:
    feats = ("speed", "occupancy_level")
    sel, wins = [], []
    for w in (6, 12, 24):
        wins.append(f"w{w} AS (w ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)")
    names = []
    for f in feats:
        for w in (6, 12, 24):
            std = f"CASE WHEN count({f}) OVER w{w} = 1 THEN 0.0 ELSE stddev_samp({f}) OVER w{w} END"
            sel.append(f"avg({f}) OVER w{w} AS {f}_mean_{w}")
            sel.append(f"{std} AS {f}_std_{w}")
            sel.append(f"({f} - avg({f}) OVER w{w}) / ({std} + 1e-8) AS {f}_z_{w}")
            names += [f"{f}_mean_{w}", f"{f}_std_{w}", f"{f}_z_{w}"]
        for k in (1, 2, 6, 12):
            sel.append(f"lag({f}, {k}) OVER w AS {f}_lag_{k}")
            names.append(f"{f}_lag_{k}")
    fill = ",\n       ".join(
        f"coalesce(first_value({n} IGNORE NULLS) OVER fa, last_value({n} IGNORE NULLS) OVER fb) AS {n}" for n in names
    )
    return f"""
WITH b AS (SELECT ping_id, vehicle_id, ts, CAST(speed AS DOUBLE) AS speed,
                  CAST(occupancy_level AS DOUBLE) AS occupancy_level FROM gps_pings),
d AS (SELECT ping_id, vehicle_id, ts, {", ".join(sel)}
      FROM b WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, ping_id), {", ".join(wins)})
SELECT ping_id, vehicle_id,
       {fill},
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(ts) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS dow_cos,
       CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(ts) IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END AS is_rush_hour
FROM d WINDOW fa AS (PARTITION BY vehicle_id ORDER BY ts, ping_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
              fb AS (PARTITION BY vehicle_id ORDER BY ts, ping_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# DuckDB reference query for ``anomaly_features`` over ``gps_pings``.
ANOMALY_FEATURES_SQL = _anomaly_features_sql()


SCALE_FEATURES_SQL = """
WITH p AS (SELECT ping_id, ts, CAST(speed AS DOUBLE) AS s, CAST(occupancy_level AS DOUBLE) AS o FROM gps_pings),
f AS (SELECT min(s) AS s_lo, max(s) - min(s) AS s_range, avg(s) AS s_mean, stddev_pop(s) AS s_std,
             min(o) AS o_lo, max(o) - min(o) AS o_range, avg(o) AS o_mean, stddev_pop(o) AS o_std
      FROM p WHERE ts < TIMESTAMPTZ '2025-03-25 00:00:00+00')
SELECT ping_id,
       CASE WHEN s_range = 0 THEN s * 0 ELSE (s - s_lo) / s_range END AS speed_minmax,
       CASE WHEN s_std = 0 THEN s * 0 ELSE (s - s_mean) / s_std END AS speed_std,
       CASE WHEN o_range = 0 THEN o * 0 ELSE (o - o_lo) / o_range END AS occupancy_level_minmax,
       CASE WHEN o_std = 0 THEN o * 0 ELSE (o - o_mean) / o_std END AS occupancy_level_std
FROM p, f
"""
