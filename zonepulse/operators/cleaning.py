"""Row-level validity rules for pings and zone rings.

Both are plain filters: Catalyst merges them with neighbouring filters and
pushes the null checks into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.geometry import finite, shoelace_area
from zonepulse.schemas import PING_SPEC, ZONE_SPEC, require

PING_FIELDS = ["driver", "timestamp", "latitude", "longitude"]


def valid_ping(driver="driver", timestamp="timestamp", latitude="latitude", longitude="longitude") -> Column:
    """All four fields present and the driver holds a character other than a space."""
    return (
        F.col(driver).isNotNull()
        & F.col(timestamp).isNotNull()
        & F.col(latitude).isNotNull()
        & F.col(longitude).isNotNull()
        & (F.trim(F.col(driver)) != "")
    )


def clean_pings(pings: DataFrame) -> DataFrame:
    """Valid pings: drop rows with a missing field or a blank driver.

    Values are kept exactly as written (drivers are not trimmed or folded;
    NaN and out-of-range coordinates stay), and repeated rows all stay.
    """
    require(pings, PING_SPEC, "clean_pings")
    return pings.filter(valid_ping())


def finite_position(lat="latitude", lng="longitude") -> Column:
    return finite(F.col(lat)) & finite(F.col(lng))


def _bad_vertex(v: Column) -> Column:
    return v.isNull() | v["lat"].isNull() | v["lng"].isNull() | F.isnan(v["lat"]) | F.isnan(v["lng"])


def _has_null_vertex(p: Column) -> Column:
    return F.exists(p, lambda v: v.isNull() | v["lat"].isNull() | v["lng"].isNull())


def _ends_equal(p: Column) -> Column:
    first = F.get(p, 0)
    last = F.get(p, F.size(p) - 1)
    return (first["lat"] == last["lat"]) & (first["lng"] == last["lng"])


def ring_is_valid(polygon="polygon") -> Column:
    """Non-null ring of at least three vertices, no null or NaN coordinate, first == last."""
    p = F.col(polygon) if isinstance(polygon, str) else polygon
    return F.coalesce(
        p.isNotNull()
        & (F.size(p) >= 3)
        & ~F.exists(p, _bad_vertex)
        & _ends_equal(p),
        F.lit(False),
    )


def valid_zones(zones: DataFrame, strict: bool = False) -> DataFrame:
    """Zone rows whose ring is closed and usable; others are dropped.

    With ``strict=True`` the first invalid ring raises ``ValueError`` instead
    (this runs a small Spark job over the zone table).
    """
    require(zones, ZONE_SPEC, "valid_zones")
    ok = ring_is_valid()
    if strict:
        bad = zones.filter(~ok).select("id_zone").limit(1).collect()
        if bad:
            raise ValueError(f"valid_zones: zone {bad[0]['id_zone']} has an invalid ring")
    return zones.filter(ok).withColumn("id_zone", F.col("id_zone").cast("bigint"))


def zone_audit(zones: DataFrame) -> DataFrame:
    """Quality report on every zone row: vertex count, closure, signed area, winding."""
    require(zones, ZONE_SPEC, "zone_audit")
    p = F.col("polygon")
    n = F.coalesce(F.size(p), F.lit(0))
    closed = F.coalesce(
        p.isNotNull() & (F.size(p) >= 1) & ~_has_null_vertex(p) & _ends_equal(p), F.lit(False)
    )
    has_nan = F.exists(p, lambda v: F.isnan(v["lat"]) | F.isnan(v["lng"]))
    area = F.when(closed & (n >= 3) & ~has_nan, shoelace_area(p))
    winding = (
        F.when(area > 0, "ccw").when(area < 0, "cw").when(area == 0, "degenerate")
    )
    return zones.select(
        F.col("id_zone").cast("bigint").alias("id_zone"),
        n.cast("int").alias("n_vertices"),
        closed.alias("closed"),
        area.alias("signed_area"),
        winding.alias("winding"),
        ring_is_valid().alias("valid"),
    )
