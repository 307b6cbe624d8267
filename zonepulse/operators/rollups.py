"""Zone activity aggregates: per hour, per window, rollups, cubes and distributions.

Every aggregate here is partial-then-final, so a zone holding a third of all
pings is pre-aggregated in each task before the shuffle. Distinct counts use
Spark's exact distinct aggregation or, where the report allows, HyperLogLog++
sketches; percentiles are computed from the per-zone histogram of session
counts, which is bounded by the largest session, not by the number of
sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE, iso_weekday, truncate, utc_date, utc_hour_of_day
from zonepulse.operators.cleaning import clean_pings
from zonepulse.operators.ranking import top_driver_per_zone
from zonepulse.session import materialize


def zone_hourly_activity(zoned: DataFrame) -> DataFrame:
    """Zoned pings and distinct drivers per zone and UTC hour."""
    return zoned.groupBy("id_zone", truncate("timestamp", MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_pings"), F.countDistinct("driver").alias("n_drivers")
    )


def zone_window_counts(zoned: DataFrame, minutes: int = 10) -> DataFrame:
    """Zoned pings and distinct drivers per zone in epoch-aligned tumbling windows."""
    return zoned.groupBy("id_zone", truncate("timestamp", minutes * MICROS_PER_MINUTE).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_pings"), F.countDistinct("driver").alias("n_drivers")
    )


def zone_day_rollup(zoned: DataFrame) -> DataFrame:
    """Zoned ping counts for (zone, day), (zone) and overall; level 2, 1 and 0.

    Pings are counted per zone, day and driver first, so that only these counts
    are repeated for the levels. The overall row comes from a global aggregate,
    so it appears even when there are no pings.
    """
    z = zoned.groupBy("id_zone", utc_date("timestamp").alias("day"), "driver").agg(F.count(F.lit(1)).alias("_n"))
    counts = F.coalesce(F.sum("_n"), F.lit(0)).alias("n_pings"), F.countDistinct("driver").alias("n_drivers")
    sets = z.rollup("id_zone", "day").agg(F.grouping_id().alias("_g"), *counts).filter(F.col("_g") != 3)
    level = F.when(F.col("_g") == 0, 2).otherwise(1)
    parts = sets.select(level.cast("int").alias("level"), "id_zone", "day", "n_pings", "n_drivers")
    total = z.agg(*counts).select(
        F.lit(0).alias("level"), F.lit(None).cast("bigint").alias("id_zone"), F.lit(None).cast("date").alias("day"),
        "n_pings", "n_drivers",
    )
    return parts.unionByName(total)


def zone_weekday_hour_cube(zoned: DataFrame) -> DataFrame:
    """Cube of zoned ping counts over zone, UTC weekday and hour of day.

    ``mask`` has bit 4 for a rolled-up zone, 2 for weekday and 1 for hour. Pings
    are counted at the finest level first, and only these counts are repeated.
    """
    finest = ["id_zone", iso_weekday("timestamp").alias("weekday"), utc_hour_of_day("timestamp").alias("hour_of_day")]
    z = zoned.groupBy(*finest).agg(F.count(F.lit(1)).alias("_n"))
    n_pings = F.coalesce(F.sum("_n"), F.lit(0)).alias("n_pings")
    cube = z.cube("id_zone", "weekday", "hour_of_day").agg(F.grouping_id().alias("mask"), n_pings).filter(F.col("mask") != 7)
    total = z.agg(n_pings).select(
        F.lit(7).alias("mask"), F.lit(None).cast("bigint").alias("id_zone"), F.lit(None).cast("int").alias("weekday"),
        F.lit(None).cast("int").alias("hour_of_day"), "n_pings",
    )
    return cube.select(F.col("mask").cast("int").alias("mask"), "id_zone", "weekday", "hour_of_day", "n_pings").unionByName(total)


def zone_distinct_drivers_approx(zoned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct drivers per zone and UTC day (HyperLogLog++ sketches)."""
    return zoned.groupBy("id_zone", utc_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("driver", rsd).alias("approx_drivers")
    )


def _count_histogram(sessions: DataFrame) -> DataFrame:
    """Per zone and session count: how many sessions, with cumulative totals."""
    h = sessions.groupBy("id_zone", "count").agg(F.count(F.lit(1)).alias("_f"))
    w = Window.partitionBy("id_zone").orderBy("count")
    return h.select(
        "id_zone",
        "count",
        F.sum("_f").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_f").over(Window.partitionBy("id_zone")).alias("_n"),
    )


def zone_session_percentiles(sessions: DataFrame, ps=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact session-count percentiles per busiest zone: the k-th smallest, k = ceil(p n)."""
    h = _count_histogram(sessions)

    def pick(p):
        k = F.greatest(F.ceil(F.col("_n") * F.lit(p)), F.lit(1))
        return F.min(F.when(F.col("_cum") >= k, F.col("count"))).cast("int")

    names = {0.5: "p50", 0.9: "p90", 0.99: "p99"}
    return h.groupBy("id_zone").agg(
        F.first("_n").alias("n_sessions"),
        *[pick(p).alias(names[p]) for p in ps],
        F.max("count").cast("int").alias("max_count"),
    )


def zone_session_quantiles_approx(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of session counts per zone (rank error <= n / accuracy)."""
    q = F.percentile_approx("count", [0.5, 0.9], accuracy)
    return sessions.groupBy("id_zone").agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("_q")).select(
        "id_zone", "n_sessions", F.get("_q", 0).cast("int").alias("p50"), F.get("_q", 1).cast("int").alias("p90")
    )


def heavy_drivers(spark: SparkSession, pings: DataFrame, share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``share`` of valid pings, with their counts.

    Counts are exact (a partial aggregate per driver, materialised once);
    the total is summed from them, so the pings are scanned once and the
    threshold is applied without a global window.
    """
    valid = clean_pings(pings).select("driver")
    counts = materialize(spark, valid.groupBy("driver").agg(F.count(F.lit(1)).alias("approx_pings")))
    total = counts.agg(F.sum("approx_pings")).first()[0] or 0
    return counts.filter(F.col("approx_pings") >= F.lit(share * total))


def zone_cooccurrence(zoned: DataFrame) -> DataFrame:
    """Pairs of zones visited by the same driver on the same UTC day.

    Pairs are formed within one driver-day's distinct zones, which the zone
    table bounds, never within a growing group.
    """
    dz = zoned.select("driver", utc_date("timestamp").alias("day"), "id_zone").distinct()
    a = dz.alias("a")
    b = dz.alias("b")
    pairs = a.join(b, (F.col("a.driver") == F.col("b.driver")) & (F.col("a.day") == F.col("b.day")) & (F.col("a.id_zone") < F.col("b.id_zone")))
    return pairs.groupBy(F.col("a.id_zone").alias("zone_a"), F.col("b.id_zone").alias("zone_b")).agg(
        F.count(F.lit(1)).alias("n_driver_days"), F.countDistinct(F.col("a.driver")).alias("n_drivers")
    )


def zone_activity(valid_zone_rows: DataFrame, zoned: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per valid zone id: zoned pings, distinct drivers, sessions it dominates and its leader."""
    ids = valid_zone_rows.select("id_zone").distinct()
    pz = zoned.groupBy("id_zone").agg(F.count(F.lit(1)).alias("n_pings"), F.countDistinct("driver").alias("n_drivers"))
    sz = sessions.groupBy("id_zone").agg(F.count(F.lit(1)).alias("n_sessions"))
    lead = top_driver_per_zone(sessions).select(
        "id_zone", F.col("driver").alias("leader_driver"), F.col("count").alias("leader_count")
    )
    return (
        ids.join(pz, "id_zone", "left")
        .join(sz, "id_zone", "left")
        .join(lead, "id_zone", "left")
        .select(
            "id_zone",
            F.coalesce("n_pings", F.lit(0)).cast("bigint").alias("n_pings"),
            F.coalesce("n_drivers", F.lit(0)).cast("bigint").alias("n_drivers"),
            F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
            "leader_driver",
            "leader_count",
        )
    )


def driver_daily_summary(located_all: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per driver and UTC day: valid pings, zoned pings, sessions, distinct zones, first and last fix.

    ``located_all`` is every valid ping with its zone or null.
    """
    day = utc_date("timestamp").alias("day")
    d = located_all.groupBy("driver", day).agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count("id_zone").alias("n_zoned"),
        F.countDistinct("id_zone").alias("n_zones"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    s = sessions.groupBy("driver", utc_date("session_created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions")
    )
    return d.join(s, ["driver", "day"], "left").select(
        "driver", "day", "n_pings", "n_zoned",
        F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
        "n_zones", "first_ts", "last_ts",
    )
