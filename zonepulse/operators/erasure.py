"""Removing drivers from stored tables and from the zone leaders, for erasure requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.operators.cleaning import clean_pings
from zonepulse.operators.ranking import top_driver_per_zone
from zonepulse.operators.sessions import DEFAULT_LENGTH, sessionize
from zonepulse.operators.spatial import map_to_zone
from zonepulse.session import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _person(driver: Column) -> Column:
    """A driver string without outer spaces and with A-Z read as a-z."""
    return F.translate(F.trim(driver), _UPPER, _UPPER.lower())


def is_listed(driver: Column, drivers: list[str]) -> Column:
    """Whether ``driver`` is one of ``drivers``, whatever the outer spaces and the case of A-Z; false for null."""
    listed = F.array(*[_person(F.lit(d)) for d in drivers]) if drivers else F.array().cast("array<string>")
    return F.coalesce(F.array_contains(listed, _person(driver)), F.lit(False))


def busiest_driver(pings: DataFrame) -> list[str]:
    """The driver string with the most valid pings, the larger one of equals; empty without valid pings."""
    counts = clean_pings(pings).groupBy("driver").agg(F.count(F.lit(1)).alias("n"))
    return [r.driver for r in counts.orderBy(F.desc("n"), F.desc("driver")).limit(1).collect()]


@dataclass(frozen=True)
class Erased:
    """A stored table after an erasure: its rows, and the old files that must go."""

    rows: DataFrame
    superseded: list[str]


def erase_from_table(stored: DataFrame, drivers: list[str], out: str) -> Erased:
    """Write the files that hold rows of ``drivers`` anew under ``out``, without these rows.

    ``stored`` is a table as read from its files, with a column ``driver``. Files
    without such rows are neither rewritten nor copied, so the work beyond one
    scan of ``driver`` grows with the files concerned. Nothing is deleted: the
    table's owner replaces the ``superseded`` files by those under ``out``, and
    until then they still hold the erased rows. A table without such rows stays
    as it is, so a second erasure changes nothing.
    """
    file = F.col("_metadata.file_path")
    listed = is_listed(F.col("driver"), drivers)
    held = sorted(r.file for r in stored.where(listed).select(file.alias("file")).distinct().collect())
    if not held:
        return Erased(stored, [])
    stored.where(file.isin(held) & ~listed).write.parquet(out)
    rewritten = stored.sparkSession.read.schema(stored.schema).parquet(out)
    return Erased(stored.where(~file.isin(held)).unionByName(rewritten), held)


def leaders_after_erasure(
    pings: DataFrame, zones: DataFrame, leader_log: DataFrame, drivers: list[str], length=DEFAULT_LENGTH
) -> DataFrame:
    """Zone leaders without ``drivers``, for each zone that had a leader or loses rows of the leader log.

    Returns ``id_zone, leader_erased, driver, session_created_at, count,
    n_log_removed``; the leader's columns are null where nobody is left. Drivers'
    sessions don't depend on each other, so one table of sessions gives the
    leaders before and after.
    """
    zoned = map_to_zone(pings.select("driver", "timestamp", "latitude", "longitude"), zones)
    sessions = materialize(pings.sparkSession, sessionize(zoned, length))
    listed = is_listed(F.col("driver"), drivers)
    before = top_driver_per_zone(sessions).select("id_zone", listed.alias("was_erased"))
    after = top_driver_per_zone(sessions.where(~listed)).select("id_zone", "driver", "session_created_at", "count")
    removed = leader_log.where(listed).groupBy("id_zone").agg(F.count(F.lit(1)).alias("n_removed"))
    return (
        before.join(removed, "id_zone", "full")
        .join(after, "id_zone", "left")
        .select(
            "id_zone",
            F.coalesce("was_erased", F.lit(False)).alias("leader_erased"),
            "driver",
            "session_created_at",
            "count",
            F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_log_removed"),
        )
    )
