"""Latest known position of every driver, kept as an upserted table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.operators.cleaning import clean_pings, finite_position
from zonepulse.operators.spatial import assign_zone

POSITION_COLUMNS = ["driver", "timestamp", "latitude", "longitude", "received_at"]


def _newest(df: DataFrame) -> DataFrame:
    """One row per driver: greatest fix time, then later arrival, larger lat, larger lng.

    A ``max`` over a struct, so each task keeps one row per driver before
    the shuffle; a late ping with an older fix time never wins.
    """
    key = F.struct("timestamp", "received_at", "latitude", "longitude")
    return df.groupBy("driver").agg(F.max(key).alias("_k")).select(
        "driver",
        F.col("_k.timestamp").alias("timestamp"),
        F.col("_k.latitude").alias("latitude"),
        F.col("_k.longitude").alias("longitude"),
        F.col("_k.received_at").alias("received_at"),
    )


def latest_positions(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Newest valid finite fix of each driver with its zone (null when in none).

    The zone lookup runs after the reduction, on one row per driver.
    """
    p = clean_pings(pings).filter(finite_position()).select(*POSITION_COLUMNS)
    return assign_zone(_newest(p), zones).select(*POSITION_COLUMNS, "id_zone")


def upsert_positions(stored: DataFrame, pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Merge new pings into a stored position table keyed by driver.

    The result keeps, per driver, the newest fix of the stored row and the
    new pings, so re-applying the same pings or applying late ones leaves it
    unchanged unless a newer fix arrives.
    """
    fresh = clean_pings(pings).filter(finite_position()).select(*POSITION_COLUMNS)
    merged = _newest(stored.select(*POSITION_COLUMNS).unionByName(fresh))
    return assign_zone(merged, zones).select(*POSITION_COLUMNS, "id_zone")
