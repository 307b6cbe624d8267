"""The zone-leader job's stages as queries over a data set folder.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.operators import cleaning, ranking, sessions, spatial
from zonepulse.plans.tables import table

PING_COLUMNS = ["driver", "timestamp", "latitude", "longitude"]
ZONED_COLUMNS = PING_COLUMNS + ["id_zone"]


def pings_and_zones(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, root, "pings"), table(spark, root, "zones")


def zoned_pings(spark: SparkSession, root: str) -> DataFrame:
    pings, zones = pings_and_zones(spark, root)
    return spatial.map_to_zone(pings.select(*PING_COLUMNS), zones)


def session_table(spark: SparkSession, root: str, length=sessions.DEFAULT_LENGTH) -> DataFrame:
    return sessions.sessionize(zoned_pings(spark, root), length)


def leaders(spark: SparkSession, root: str, length=sessions.DEFAULT_LENGTH) -> DataFrame:
    return ranking.top_driver_per_zone(session_table(spark, root, length))


def clean_pings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_pings(table(spark, root, "pings")).select(*PING_COLUMNS, "received_at")


def valid_zones(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.valid_zones(table(spark, root, "zones")).select("id_zone", "polygon")


def zone_audit(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.zone_audit(table(spark, root, "zones"))


def zone_matches(spark: SparkSession, root: str) -> DataFrame:
    pings, zones = pings_and_zones(spark, root)
    return spatial.zone_matches(pings.select(*PING_COLUMNS), zones).select(*ZONED_COLUMNS)


def map_to_zone(spark: SparkSession, root: str) -> DataFrame:
    return zoned_pings(spark, root).select(*ZONED_COLUMNS)


def boundary_pings(spark: SparkSession, root: str) -> DataFrame:
    pings, zones = pings_and_zones(spark, root)
    return spatial.boundary_pings(pings.select(*PING_COLUMNS), zones).select(*ZONED_COLUMNS)


def assign_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.assign_sessions(zoned_pings(spark, root)).select(*ZONED_COLUMNS, "session_created_at")


def session_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    z = zoned_pings(spark, root).select("driver", "timestamp", "id_zone")
    return sessions.session_zone_counts(sessions.assign_sessions(z))


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    return session_table(spark, root)


def top_driver_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return leaders(spark, root)


def nearest_zone_for_unzoned(spark: SparkSession, root: str) -> DataFrame:
    pings, zones = pings_and_zones(spark, root)
    return spatial.nearest_zone_for_unzoned(pings.select(*PING_COLUMNS), zones).select(
        *ZONED_COLUMNS, "distance_deg"
    )


def unzoned_ping_cells(spark: SparkSession, root: str) -> DataFrame:
    pings, zones = pings_and_zones(spark, root)
    return spatial.unzoned_ping_cells(pings.select(*PING_COLUMNS), zones)




def zone_adjacency(spark: SparkSession, root: str) -> DataFrame:
    from zonepulse.operators.zone_pairs import zone_adjacency as adjacency

    return adjacency(table(spark, root, "zones"))


def zone_overlaps(spark: SparkSession, root: str) -> DataFrame:
    from zonepulse.operators.zone_pairs import zone_overlaps as overlaps

    return overlaps(table(spark, root, "zones"))
