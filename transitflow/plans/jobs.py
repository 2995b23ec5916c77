"""Jobs over a folder of feed tables: ``job(spark, tables_dir) -> DataFrame``.

Each job reads only the tables it needs (column pruning and predicate pushdown
reach the Parquet scans) and composes operators; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import alerts as al
from transitflow.operators import congestion as cg
from transitflow.operators import dedupe as dd
from transitflow.operators import event_effects as ee
from transitflow.operators import features as ft
from transitflow.operators import flows as fl
from transitflow.operators import ingest as ing
from transitflow.operators import live as lv
from transitflow.operators import profiles as pr
from transitflow.operators import quality as ql
from transitflow.operators import timeseries as tsr
from transitflow.plans.defaults import REPORT_AS_OF, RUSH_REPORT_AS_OF, TRAIN_SPLIT_AT
from transitflow.sources.sinks import published
from transitflow.sources.tables import lookback, read_table


def _pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gps_pings")


def route_congestion(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per route and minute: mean speed and occupancy, pings and a score,
    written to the congestion table."""
    return published(cg.route_congestion(_pings(spark, tables_dir)), "route_congestion", out)


def congestion_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cg.congestion_severity(cg.route_congestion(_pings(spark, tables_dir)))


def recent_congestion(
    spark: SparkSession, tables_dir: str, as_of: str = RUSH_REPORT_AS_OF
) -> DataFrame:
    pings = cg.pings_behind(_pings(spark, tables_dir), as_of, "15 MINUTES")
    return cg.recent_congestion(cg.route_congestion(pings), as_of)


def congestion_history(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, days: int = 7, routes=None
) -> DataFrame:
    pings = cg.pings_behind(_pings(spark, tables_dir), as_of, f"{int(days)} DAYS")
    return cg.congestion_history(cg.route_congestion(pings), as_of, days, routes)


def congestion_overview(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF
) -> DataFrame:
    return cg.congestion_overview(
        cg.route_congestion(_pings(spark, tables_dir)),
        read_table(spark, tables_dir, "anomaly_alerts"),
        as_of,
    )


def status_bands(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    pings = _pings(spark, tables_dir)
    return cg.status_bands(pings, cg.route_congestion(cg.pings_behind(pings, as_of, "1 HOUR")), as_of)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fares with one row per transaction id (first arrival)."""
    return dd.fare_store(_t(spark, tables_dir, "fare_taps"))


# --- stores and merges -------------------------------------------------------


def fare_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fares(spark, tables_dir)


def event_upsert(
    spark: SparkSession, tables_dir: str, stored: str | None = None, out: str | None = None
) -> DataFrame:
    """One current row per special event, written to the event table.

    ``stored`` is the folder of an earlier event table: notices that it doesn't
    hold yet are merged into it, late ones too, and the result goes to ``out``,
    another folder."""
    notices = _t(spark, tables_dir, "event_notices")
    if stored is None:
        return published(dd.event_upsert(notices), "events", out)
    return published(dd.merge_feed(spark.read.parquet(stored), notices), "events", out)


def event_ridership_effect(spark: SparkSession, tables_dir: str, weeks: int = 4) -> DataFrame:
    """Tap-ins near each special event against the same hours of other weeks."""
    events = dd.event_upsert(_t(spark, tables_dir, "event_notices"))
    return ee.event_ridership_effect(events, _t(spark, tables_dir, "stops"), _t(spark, tables_dir, "fare_taps"), weeks)


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated, incomplete and late rows of each feed and day."""
    parts = [ql.feed_quality(_t(spark, tables_dir, f), f, *columns) for f, columns in ql.FEEDS.items()]
    return reduce(DataFrame.unionByName, parts)


# --- fare flows ---------------------------------------------------------------


def passenger_flows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Taps per stop, route, hour and category, written to the stop-flow table."""
    return published(fl.passenger_flows(_fares(spark, tables_dir)), "passenger_flows", out)


def station_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.station_congestion(fl.passenger_flows(_fares(spark, tables_dir)))


def od_trips(
    spark: SparkSession, tables_dir: str, max_duration_s: int = 3 * 3600, out: str | None = None
) -> DataFrame:
    """Journeys from tap-in to tap-out, written to the passenger-flow table."""
    return published(fl.od_trips(_fares(spark, tables_dir), max_duration_s), "od_trips", out)


def od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.od_matrix(fl.od_trips(_fares(spark, tables_dir)))


def historical_demand(
    spark: SparkSession,
    tables_dir: str,
    start=None,
    end=None,
    aggregation: str = "hourly",
    location_id: str | None = None,
) -> DataFrame:
    return fl.historical_demand(_fares(spark, tables_dir), start, end, aggregation, location_id)


def transactions_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.transactions_by_hour(_fares(spark, tables_dir))


def approx_unique_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.approx_unique_riders(_t(spark, tables_dir, "fare_taps"))


def location_history(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, days: int = 30
) -> DataFrame:
    fares = _fares(spark, tables_dir)
    return fl.location_history(
        fl.od_trips(fares), fl.station_congestion(fl.passenger_flows(fares)), as_of, days
    )


# --- ping and fare profiles ---------------------------------------------------


def hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.hourly_metrics(_pings(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.hourly_profile(_pings(spark, tables_dir))


def weekend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.weekend_profile(_pings(spark, tables_dir))


def rush_hour_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.rush_hour_comparison(_pings(spark, tables_dir))


def occupancy_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.occupancy_matrix(_pings(spark, tables_dir))


def route_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.route_performance(_pings(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.top_routes(pr.route_performance(_pings(spark, tables_dir)))


def speed_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    return pr.histogram(spark, pr.route_performance(_pings(spark, tables_dir)), "avg_speed", bins)


def speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.speed_outliers(_pings(spark, tables_dir))


def stop_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.stop_activity(_t(spark, tables_dir, "gate_counts"), _t(spark, tables_dir, "stops"))


def busiest_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.busiest_stops(stop_activity(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.weekday_profile(_fares(spark, tables_dir), _pings(spark, tables_dir))


def monthly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.monthly_profile(_fares(spark, tables_dir), _pings(spark, tables_dir))


def weather_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.weather_ridership(_t(spark, tables_dir, "weather_obs"), _fares(spark, tables_dir))


def peak_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.peak_periods(_pings(spark, tables_dir), _fares(spark, tables_dir))


def mobility_insights(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, days: int = 30
) -> DataFrame:
    return pr.mobility_insights(
        lookback(_pings(spark, tables_dir), "ts", as_of, days),
        lookback(_t(spark, tables_dir, "fare_taps"), "ts", as_of, days),
        _t(spark, tables_dir, "stops"),
    )


# --- features -----------------------------------------------------------------


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.calendar_features(_pings(spark, tables_dir))


def cyclical_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.cyclical_features(_pings(spark, tables_dir))


def assign_daypart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.assign_daypart(_pings(spark, tables_dir))


def demand_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.demand_factors(_t(spark, tables_dir, "weather_obs"))


def traffic_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.traffic_factors(_t(spark, tables_dir, "weather_obs"))


def weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ft.weather_impact(_pings(spark, tables_dir), _t(spark, tables_dir, "weather_obs"))


# --- time series --------------------------------------------------------------


def rolling_zscore(
    spark: SparkSession, tables_dir: str, metric: str = "occupancy_level", alerts_out: str | None = None
) -> DataFrame:
    """z-score of every ping; flagged pings are written to the anomaly table."""
    scored = tsr.rolling_zscore(_pings(spark, tables_dir), metric=metric)
    published(tsr.zscore_alerts(scored), "zscore_alerts", alerts_out)
    return scored


def occupancy_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tsr.occupancy_anomalies(_pings(spark, tables_dir))


def ridership_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tsr.ridership_anomalies(_fares(spark, tables_dir))


def anomaly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tsr.anomaly_features(_pings(spark, tables_dir))


def scale_features(
    spark: SparkSession, tables_dir: str, split: str = TRAIN_SPLIT_AT, stats_path: str | None = None
) -> DataFrame:
    """Scale speed and occupancy with statistics fitted on rows before ``split``.

    The fitted statistics are written to ``stats_path``, by default a new table
    in the shared folder, so later scoring jobs apply exactly the same scaling.
    """
    pings = _pings(spark, tables_dir)
    stats = tsr.fit_scalers(pings.where(pings.ts < F.lit(split).cast("timestamp")))
    stats = published(stats, "scalers", stats_path)
    return tsr.apply_scalers(pings, stats)


def segment_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tsr.segment_travel_times(_pings(spark, tables_dir))


def stop_connectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tsr.stop_connectivity(tsr.segment_travel_times(_pings(spark, tables_dir)))


# --- alerts -------------------------------------------------------------------


def alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.alert_counts(_t(spark, tables_dir, "anomaly_alerts"))


def recent_anomalies(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, hours: int = 24, min_severity=None
) -> DataFrame:
    return al.recent_anomalies(_t(spark, tables_dir, "anomaly_alerts"), as_of, hours, min_severity)


def active_anomalies(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return al.active_anomalies(_t(spark, tables_dir, "anomaly_alerts"), as_of)


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.anomaly_report(_t(spark, tables_dir, "anomaly_alerts"))


# --- device ingest ------------------------------------------------------------


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "device_messages")


def route_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.route_topics(_messages(spark, tables_dir))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.decode_messages(_messages(spark, tables_dir))


def normalize_gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.normalize_gps(ing.decode(_messages(spark, tables_dir)))


def normalize_vehicle_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.normalize_vehicle_sensors(ing.decode(_messages(spark, tables_dir)))


def normalize_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.normalize_sensors(ing.decode(_messages(spark, tables_dir)))


def normalize_ais(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.normalize_ais(ing.decode(_messages(spark, tables_dir)))


def normalize_turnstiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.normalize_turnstiles(ing.decode(_messages(spark, tables_dir)))


def normalize_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.normalize_weather(ing.decode(_messages(spark, tables_dir)))


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.normalize_events(ing.decode(_messages(spark, tables_dir)))


def device_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.device_ingest(_messages(spark, tables_dir))


def encode_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Broker records of all ok messages, written to one folder per topic."""
    return published(ing.encode_messages(_messages(spark, tables_dir)), "broker", out, ("kafka_topic",))


def validate_pings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Violated rules of every ping.  The pings are written in two parts:
    ``valid=true`` is the clean table and ``valid=false`` the quarantine."""
    checked = ing.validate_pings(_pings(spark, tables_dir), _t(spark, tables_dir, "vehicles"))
    return published(checked, "validated_pings", out, ("valid",)).select("ping_id", "valid", "violations")


# --- live state (batch forms) ----------------------------------------------------


def vehicle_status(spark: SparkSession, tables_dir: str, route_id: str | None = None) -> DataFrame:
    return lv.vehicle_status(
        lv.latest_vehicle_positions(_pings(spark, tables_dir)), _t(spark, tables_dir, "vehicles"), route_id
    )


def fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lv.fleet_summary(_t(spark, tables_dir, "vehicles"), lv.latest_vehicle_positions(_pings(spark, tables_dir)))


def stop_status(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, zone: str | None = None
) -> DataFrame:
    return lv.stop_status(
        _t(spark, tables_dir, "stops"),
        lv.station_occupancy(_t(spark, tables_dir, "gate_counts")),
        fl.station_congestion(fl.passenger_flows(_fares(spark, tables_dir))),
        as_of,
        zone,
    )
