"""Whether a day's zone leaders can be published early: as known soon after midnight, against the final ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.timecols import MICROS_PER_DAY, micros
from zonepulse.operators.ranking import daily_zone_leaders
from zonepulse.operators.sessions import DEFAULT_LENGTH, assign_sessions, dominant_zone, session_zone_counts, sessionize, to_micros
from zonepulse.session import materialize, scratch_path
from zonepulse.sources.sinks import store_version

# Digits that hold any day's number, put before a driver's name to keep days apart.
DAY_DIGITS = 12


def _day(us: Column) -> Column:
    return F.floor(us / MICROS_PER_DAY)


def early_sessions(assigned: DataFrame, final: DataFrame, wait=dt.timedelta(hours=1), length=DEFAULT_LENGTH) -> DataFrame:
    """Sessions of each UTC day as formed from the pings that had arrived ``wait`` after its end.

    ``assigned`` holds zoned pings with ``received_at`` and their session among all pings, ``final`` these
    sessions. Returns rows like those of ``final``, at most one per driver and start on each start day.

    Only what missing pings can change is formed anew: a driver's sessions from the one that the first missing
    ping belongs to until the end of the day. All others are taken from ``final``. A ping that came n days late
    is looked at for n days.
    """
    length_us, wait_us = to_micros(length), to_micros(wait)
    at, came = micros("timestamp"), micros("received_at")
    # Days that had ended ``wait`` ago when the ping came, and whose sessions it could be in.
    first, last = _day(at - length_us), _day(came - wait_us) - 1
    missing = (
        assigned.where(first <= last)
        .select("driver", micros("session_created_at").alias("start"), F.explode(F.sequence(first, last)).alias("day"))
        .groupBy("driver", "day")
        .agg(F.min("start").alias("anew"))
    )
    missing = materialize(assigned.sparkSession, missing)
    read = missing.select("driver", "day", "anew", F.explode(F.sequence(F.least(_day(F.col("anew")), "day"), F.col("day") + 1)).alias("on"))
    end = (F.col("day") + 1) * MICROS_PER_DAY
    # The days to read fit a hash table, so the pings aren't sorted for the join.
    known = assigned.withColumn("on", _day(at)).join(read.hint("shuffle_hash"), ["driver", "on"]).where(
        (at >= F.col("anew")) & (at < end + length_us) & (came < end + wait_us)
    )
    named = F.concat(F.format_string(f"%0{DAY_DIGITS}d", "day"), "driver").alias("driver")
    again = sessionize(known.select(named, "timestamp", "id_zone"), length).select(
        F.substring("driver", 1, DAY_DIGITS).cast("bigint").alias("day"),
        F.expr(f"substring(driver, {DAY_DIGITS + 1})").alias("driver"),
        *[c for c in final.columns if c != "driver"],
    )
    start = micros("session_created_at")
    unchanged = final.withColumn("day", _day(start)).join(missing, ["driver", "day"], "left").where(
        F.col("anew").isNull() | (start < F.col("anew"))
    )
    return unchanged.select(final.columns).unionByName(again.where(F.col("day") == _day(start)).select(final.columns))


def early_leader_check(zoned: DataFrame, wait=dt.timedelta(hours=1), length=DEFAULT_LENGTH) -> DataFrame:
    """Per UTC day and zone, the leader known ``wait`` after the day's end and the final one.

    ``zoned`` holds zoned pings with ``received_at``. Returns ``day, id_zone, early_driver, early_count,
    final_driver, final_count, settled``; a missing leader is null, and ``settled`` means that both exist
    and are the same session with the same count.
    """
    slim = zoned.select("driver", "timestamp", "id_zone", "received_at")
    # Stored as a table, whose size tells how many tasks the second round of sessions needs.
    assigned = store_version(assign_sessions(slim, length), scratch_path(zoned.sparkSession, "assigned-pings"), 0)
    final = materialize(zoned.sparkSession, dominant_zone(session_zone_counts(assigned)))
    early = early_sessions(assigned, final, wait, length)
    leader = F.struct("driver", "session_created_at", "count")
    sides = [daily_zone_leaders(s).select("day", "id_zone", leader.alias(name)) for s, name in ((early, "early"), (final, "final"))]
    return sides[0].join(sides[1], ["day", "id_zone"], "full").select(
        "day",
        "id_zone",
        F.col("early.driver").alias("early_driver"),
        F.col("early.count").alias("early_count"),
        F.col("final.driver").alias("final_driver"),
        F.col("final.count").alias("final_count"),
        F.coalesce(F.col("early") == F.col("final"), F.lit(False)).alias("settled"),
    )
