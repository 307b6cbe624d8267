"""Zone leaders and leaderboards over sessions.

A zone leader is the single session with the highest count among sessions
whose busiest zone it is; ties go to the larger driver string by code point
(Spark compares strings by UTF-8 bytes, which is code point order), then to
the earliest session. Leaders are a ``max`` over a struct ordered that way,
which Spark aggregates partially before the shuffle, so a zone holding a
third of all sessions still ships one row per zone per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.timecols import micros, utc_date
from zonepulse.schemas import SESSION_SPEC, require

LEADER_COLUMNS = ["id_zone", "driver", "session_created_at", "count"]


def _leader_key() -> Column:
    return F.struct(
        F.col("count").cast("int").alias("count"),
        F.col("driver").alias("driver"),
        (-micros("session_created_at")).alias("neg_start"),
        F.col("session_created_at").alias("session_created_at"),
    )


def leaders_by(sessions: DataFrame, keys: list) -> DataFrame:
    """Winning session per group of ``keys`` (which must include the zone)."""
    return sessions.groupBy(*keys).agg(F.max(_leader_key()).alias("_w")).select(
        *keys,
        F.col("_w.driver").alias("driver"),
        F.col("_w.session_created_at").alias("session_created_at"),
        F.col("_w.count").alias("count"),
    )


def top_driver_per_zone(sessions: DataFrame) -> DataFrame:
    """Zone leaders: one row per zone that is the busiest zone of some session."""
    require(sessions, SESSION_SPEC, "top_driver_per_zone")
    s = sessions.withColumn("id_zone", F.col("id_zone").cast("bigint"))
    return leaders_by(s, ["id_zone"]).select(*LEADER_COLUMNS)


def leader_order() -> list[Column]:
    return [F.desc("count"), F.desc("driver"), F.asc("session_created_at")]


def top_sessions_per_zone(sessions: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best sessions of each zone ranked as leaders are chosen.

    ``row_number() <= k`` plans as a group limit before and after the
    shuffle, so each task ships at most ``k`` rows per zone.
    """
    require(sessions, SESSION_SPEC, "top_sessions_per_zone")
    w = Window.partitionBy("id_zone").orderBy(*leader_order())
    return (
        sessions.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            F.col("id_zone").cast("bigint").alias("id_zone"),
            F.col("rank").cast("int").alias("rank"),
            "driver",
            "session_created_at",
            F.col("count").cast("int").alias("count"),
        )
    )


def daily_zone_leaders(sessions: DataFrame) -> DataFrame:
    """Leader per (UTC start day, zone); a session belongs to its start day."""
    require(sessions, SESSION_SPEC, "daily_zone_leaders")
    s = sessions.withColumn("day", utc_date("session_created_at"))
    return leaders_by(s, ["day", "id_zone"]).select("day", *LEADER_COLUMNS)


def driver_session_lists(sessions: DataFrame) -> DataFrame:
    """One nested row per driver listing its sessions in time order.

    The list of one driver is built in one task, so it is bounded by that
    driver's session count (sessions, not pings).
    """
    require(sessions, SESSION_SPEC, "driver_session_lists")
    item = F.struct(
        "session_created_at",
        F.col("id_zone").cast("bigint").alias("id_zone"),
        F.col("count").cast("int").alias("count"),
    )
    return sessions.groupBy("driver").agg(F.array_sort(F.collect_list(item)).alias("sessions")).select(
        "driver", F.size("sessions").cast("int").alias("n_sessions"), "sessions"
    )


def driver_home_zone(sessions: DataFrame) -> DataFrame:
    """Each driver's home zone: busiest zone of most of its sessions, ties to the larger id."""
    require(sessions, SESSION_SPEC, "driver_home_zone")
    per_zone = sessions.groupBy("driver", "id_zone").agg(F.count(F.lit(1)).alias("n"))
    best = per_zone.groupBy("driver").agg(
        F.max(F.struct("n", F.col("id_zone").cast("bigint").alias("id_zone"))).alias("_b"),
        F.sum("n").alias("_total"),
    )
    return best.select(
        "driver",
        F.col("_b.id_zone").alias("id_zone"),
        F.col("_b.n").cast("bigint").alias("n_sessions"),
        (F.col("_b.n") / F.col("_total")).alias("share"),
    )


def driver_rank(sessions: DataFrame, zoned: DataFrame, top: int = 100) -> DataFrame:
    """Drivers ranked by sessions, then zoned pings, then driver; the best ``top``.

    The global order is a top-k: Spark keeps ``top`` rows per task and merges.
    """
    s = sessions.groupBy("driver").agg(F.count(F.lit(1)).alias("n_sessions"))
    z = zoned.groupBy("driver").agg(F.count(F.lit(1)).alias("n_zoned_pings"))
    ranked = (
        s.join(z, "driver", "left")
        .select("driver", "n_sessions", F.coalesce("n_zoned_pings", F.lit(0)).cast("bigint").alias("n_zoned_pings"))
        .orderBy(F.desc("n_sessions"), F.desc("n_zoned_pings"), F.asc("driver"))
        .limit(top)
    )
    w = Window.orderBy(F.desc("n_sessions"), F.desc("n_zoned_pings"), F.asc("driver"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "driver", "n_sessions", "n_zoned_pings"
    )
