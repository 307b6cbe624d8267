"""Queries about zone activity, driver tracks and leaderboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.operators import leader_log, ranking, rollups, sessions, spatial, tracks
from zonepulse.operators.cleaning import valid_zones
from zonepulse.plans.core import PING_COLUMNS, leaders, pings_and_zones, session_table, zoned_pings
from zonepulse.plans.tables import table
from zonepulse.session import scratch_path
from zonepulse.sources.sinks import store_version


def zone_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    return rollups.zone_hourly_activity(zoned_pings(spark, root))


def zone_window_counts(spark: SparkSession, root: str) -> DataFrame:
    return rollups.zone_window_counts(zoned_pings(spark, root))


def zone_day_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollups.zone_day_rollup(zoned_pings(spark, root))


def zone_weekday_hour_cube(spark: SparkSession, root: str) -> DataFrame:
    return rollups.zone_weekday_hour_cube(zoned_pings(spark, root))


def zone_distinct_drivers_approx(spark: SparkSession, root: str) -> DataFrame:
    return rollups.zone_distinct_drivers_approx(zoned_pings(spark, root))


def zone_session_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return rollups.zone_session_percentiles(session_table(spark, root))


def zone_session_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return rollups.zone_session_quantiles_approx(session_table(spark, root))


def zone_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return rollups.zone_cooccurrence(zoned_pings(spark, root))


def zone_activity(spark: SparkSession, root: str) -> DataFrame:
    zones = valid_zones(table(spark, root, "zones"))
    return rollups.zone_activity(zones, zoned_pings(spark, root), session_table(spark, root))


def driver_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    pings, zones = pings_and_zones(spark, root)
    located = spatial.assign_zone(pings.select(*PING_COLUMNS), zones)
    return rollups.driver_daily_summary(located, session_table(spark, root))


def top_sessions_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_sessions_per_zone(session_table(spark, root))


def daily_zone_leaders(spark: SparkSession, root: str) -> DataFrame:
    return ranking.daily_zone_leaders(session_table(spark, root))


def driver_session_lists(spark: SparkSession, root: str) -> DataFrame:
    return ranking.driver_session_lists(session_table(spark, root))


def driver_home_zone(spark: SparkSession, root: str) -> DataFrame:
    return ranking.driver_home_zone(session_table(spark, root))


def driver_rank(spark: SparkSession, root: str) -> DataFrame:
    return ranking.driver_rank(session_table(spark, root), zoned_pings(spark, root))


def session_length_sweep(spark: SparkSession, root: str, minutes=(1, 5, 10, 30, 60)) -> DataFrame:
    """Zone leaders for several session lengths over the same zoned pings."""
    zoned = zoned_pings(spark, root).select("driver", "timestamp", "id_zone")
    out = None
    for m in minutes:
        s = sessions.sessionize(zoned, dt.timedelta(minutes=m))
        n = s.groupBy("id_zone").agg(F.count(F.lit(1)).alias("n_sessions"))
        part = ranking.top_driver_per_zone(s).join(n, "id_zone").select(
            F.lit(m).cast("int").alias("length_minutes"), "id_zone", "driver", "session_created_at", "count", "n_sessions"
        )
        out = part if out is None else out.unionByName(part)
    return out


def session_stats(spark: SparkSession, root: str) -> DataFrame:
    return tracks.session_stats(sessions.assign_sessions(zoned_pings(spark, root)))


def session_gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    return tracks.session_gap_sessions(zoned_pings(spark, root))


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    return tracks.speed_outliers(table(spark, root, "pings").select(*PING_COLUMNS))


def driver_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    return tracks.driver_daily_distance(table(spark, root, "pings").select(*PING_COLUMNS))


def _located(spark: SparkSession, root: str) -> DataFrame:
    pings, zones = pings_and_zones(spark, root)
    return tracks.located_pings(pings, zones)


def zone_entries(spark: SparkSession, root: str) -> DataFrame:
    return tracks.zone_entries(_located(spark, root))


def zone_visits(spark: SparkSession, root: str) -> DataFrame:
    return tracks.zone_visits(_located(spark, root))


def zone_transitions(spark: SparkSession, root: str) -> DataFrame:
    return tracks.zone_transitions(zoned_pings(spark, root))


def driver_last_position(spark: SparkSession, root: str) -> DataFrame:
    """Latest fix of every driver (ties to later arrival, larger lat, larger lng) and its zone.

    The pings are merged into a stored table of positions, one row per driver.
    """
    from zonepulse.operators.positions import latest_positions, upsert_positions

    pings, zones = pings_and_zones(spark, root)
    folder = scratch_path(spark, "positions")
    stored = store_version(latest_positions(pings, zones), folder, 0)
    return store_version(upsert_positions(stored, pings, zones), folder, 1)


def leader_log_latest(spark: SparkSession, root: str) -> DataFrame:
    return leader_log.leader_log_latest(table(spark, root, "leader_log"))


def leader_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Runs appended more than once; the log is also stored anew without exact copies."""
    log = table(spark, root, "leader_log")
    store_version(leader_log.dedup_leader_log(log), scratch_path(spark, "leader-log"), 0)
    return leader_log.leader_log_dedup(log)


def leader_changes(spark: SparkSession, root: str) -> DataFrame:
    return leader_log.leader_changes(table(spark, root, "leader_log"))


def leader_frequency(spark: SparkSession, root: str) -> DataFrame:
    return leader_log.leader_frequency(table(spark, root, "leader_log"))


def leader_vs_log(spark: SparkSession, root: str) -> DataFrame:
    latest = leader_log.leader_log_latest(table(spark, root, "leader_log"))
    return leader_log.leader_vs_log(leaders(spark, root), latest)


def leader_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of leaders after merging in freshly computed ones."""
    folder = scratch_path(spark, "leaders")
    stored = store_version(leader_log.leader_log_latest(table(spark, root, "leader_log")), folder, 0)
    return store_version(leader_log.leader_merge(stored, leaders(spark, root)), folder, 1)


def boundary_crossings(spark: SparkSession, root: str) -> DataFrame:
    pings, zones = pings_and_zones(spark, root)
    return tracks.boundary_crossings(pings.select(*PING_COLUMNS), zones)


def zone_crossing_counts(spark: SparkSession, root: str) -> DataFrame:
    return tracks.zone_crossing_counts(boundary_crossings(spark, root))


def ping_sample_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return spatial.sample_per_zone(zoned_pings(spark, root).select(*PING_COLUMNS, "id_zone"))


def map_to_zone_as_of(spark: SparkSession, root: str) -> DataFrame:
    from zonepulse.sources.zone_files import zone_history

    versions = zone_history(table(spark, root, "zone_files"))
    pings = table(spark, root, "pings").select(*PING_COLUMNS)
    return spatial.map_to_zone_as_of(pings, versions).select(*PING_COLUMNS, "id_zone")


def _transitions(spark: SparkSession, root: str) -> DataFrame:
    return tracks.zone_transitions(zoned_pings(spark, root))


def zone_hops(spark: SparkSession, root: str, source: int = 150) -> DataFrame:
    from zonepulse.operators.graph import zone_hops as hops

    ids = valid_zones(table(spark, root, "zones")).select("id_zone")
    return hops(spark, _transitions(spark, root), ids, source)


def zone_pagerank(spark: SparkSession, root: str) -> DataFrame:
    from zonepulse.operators.graph import zone_pagerank as pagerank

    return pagerank(spark, _transitions(spark, root))


def hotspot_components(spark: SparkSession, root: str) -> DataFrame:
    from zonepulse.operators.cleaning import clean_pings, finite_position
    from zonepulse.operators.graph import hotspot_components as components

    valid = clean_pings(table(spark, root, "pings")).filter(finite_position())
    return components(spark, valid)


def next_zone_model(spark: SparkSession, root: str) -> DataFrame:
    from zonepulse.operators.models import next_zone_model as model

    return model(session_table(spark, root))


def hotspot_kmeans(spark: SparkSession, root: str) -> DataFrame:
    from zonepulse.operators.cleaning import clean_pings, finite_position
    from zonepulse.operators.models import hotspot_kmeans as kmeans

    valid = clean_pings(table(spark, root, "pings")).filter(
        finite_position() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    return kmeans(valid)


def zone_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    from zonepulse.operators.models import zone_demand_forecast as forecast

    return forecast(zoned_pings(spark, root))


def ping_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    from zonepulse.operators.cleaning import clean_pings
    from zonepulse.operators.models import ping_anomaly_scores as scores

    return scores(spark, clean_pings(table(spark, root, "pings")))


def zone_dwell_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """How long drivers stay per visit in each zone, for staffing and pricing zones."""
    return tracks.zone_dwell_quantiles(tracks.zone_visits(_located(spark, root)))


def driver_shift_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily working pattern of each driver: shifts, active time and sessions."""
    return tracks.driver_shift_report(tracks.session_gap_sessions(zoned_pings(spark, root)))
