"""Queries about where drivers stand, meet and work, for planning ranks, zones and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.operators import demand, early_leaders, erasure, meetings, spatial, stops, tracks, zone_change
from zonepulse.plans.core import PING_COLUMNS, pings_and_zones
from zonepulse.plans.tables import table
from zonepulse.session import scratch_path
from zonepulse.sources import zone_files


def drivers_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of drivers who move together."""
    return meetings.drivers_together(table(spark, root, "pings").select(*PING_COLUMNS))


def driver_stops(spark: SparkSession, root: str) -> DataFrame:
    """Places where drivers stood for five minutes or more."""
    pings, zones = pings_and_zones(spark, root)
    return stops.driver_stops(pings.select(*PING_COLUMNS), zones)


def zone_peak_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Most drivers present in each zone at one moment of each day."""
    return demand.zone_peak_drivers(tracks.zone_visits(tracks.located_pings(*pings_and_zones(spark, root))))


def balanced_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of similar demand, as a draft for new zones."""
    return demand.balanced_cells(table(spark, root, "pings").select(*PING_COLUMNS))


def driver_zone_time_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each driver's active time inside zones."""
    return demand.driver_zone_time_share(tracks.located_pings(*pings_and_zones(spark, root)))


def map_positions_to_zone(spark: SparkSession, root: str) -> DataFrame:
    """Zones of bare positions, whoever and whenever they belong to."""
    pings, zones = pings_and_zones(spark, root)
    return spatial.map_to_zone(pings.select("latitude", "longitude", "received_at"), zones)


def zone_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """What changed for pings and zone leaders from the first published zone document to the last."""
    docs = table(spark, root, "zone_files")
    old, new = (
        zone_files.read_zone_files(docs.where(F.col("file_id") == i)).select("id_zone", "polygon")
        for i in zone_files.first_and_last_documents(docs)
    )
    return zone_change.zone_change_impact(table(spark, root, "pings"), old, new)


def publish_zone_document(spark: SparkSession, root: str) -> DataFrame:
    """The current zones published as a document, and read back from it."""
    path = zone_files.publish_zone_document(table(spark, root, "zones"), scratch_path(spark, "zone-documents"))
    return zone_files.read_zones(spark, path)


def early_leader_check(spark: SparkSession, root: str) -> DataFrame:
    """Daily zone leaders as known an hour after midnight, against the final ones."""
    return early_leaders.early_leader_check(spatial.map_to_zone(*pings_and_zones(spark, root)))


def driver_erasure(spark: SparkSession, root: str, drivers: list[str] | None = None) -> DataFrame:
    """Erase drivers from the stored pings and the leader log, and publish the zone leaders that remain.

    Without ``drivers``, the busiest one is erased. A new folder receives the
    rewritten files of both tables, the leaders, and the list of old files
    that the tables' owner must delete.
    """
    pings, zones = pings_and_zones(spark, root)
    log = table(spark, root, "leader_log")
    drivers = erasure.busiest_driver(pings) if drivers is None else drivers
    out = scratch_path(spark, "erasure")
    pings_left = erasure.erase_from_table(pings, drivers, f"{out}/pings")
    log_left = erasure.erase_from_table(log, drivers, f"{out}/leader_log")
    old = [(file,) for file in pings_left.superseded + log_left.superseded]
    spark.createDataFrame(old, "file string").write.parquet(f"{out}/files_to_delete")
    erasure.leaders_after_erasure(pings, zones, log, drivers).write.parquet(f"{out}/leaders")
    return spark.read.parquet(f"{out}/leaders")
