"""Maintenance of the appended zone-leader output.

Each run of the leader job appends one row per zone. Runs that were appended
twice leave exact copies; these operators compact, audit and compare the log.
Per-zone windows here run over one row per run, so they are bounded by the
number of runs, not by the pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.timecols import micros

LOG_COLUMNS = ["run_id", "run_started_at", "id_zone", "driver", "session_created_at", "count"]


def dedup_leader_log(log: DataFrame) -> DataFrame:
    """The log rewritten without exact copies."""
    return log.select(*LOG_COLUMNS).distinct()


def leader_log_latest(log: DataFrame) -> DataFrame:
    """Most recent leader per zone: the row of the latest run holding it (ties to larger run_id)."""
    key = F.struct(
        F.col("run_started_at"), F.col("run_id"), F.col("driver"), F.col("session_created_at"), F.col("count")
    )
    return log.groupBy("id_zone").agg(F.max(key).alias("_l")).select(
        "id_zone",
        F.col("_l.run_id").alias("run_id"),
        F.col("_l.run_started_at").alias("run_started_at"),
        F.col("_l.driver").alias("driver"),
        F.col("_l.session_created_at").alias("session_created_at"),
        F.col("_l.count").alias("count"),
    )


def leader_log_dedup(log: DataFrame) -> DataFrame:
    """Per run: rows, distinct rows, zones, and how many times it was appended."""
    per_row = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    per_run = per_row.groupBy("run_id").agg(
        F.max("run_started_at").alias("run_started_at"),
        F.sum("_k").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.countDistinct("id_zone").alias("n_zones"),
        F.min("_k").alias("_lo"),
        F.max("_k").alias("_hi"),
    )
    copies = F.when(F.col("_lo") == F.col("_hi"), F.floor(F.col("n_rows") / F.col("n_distinct")))
    return per_run.select(
        "run_id", "run_started_at", "n_rows", "n_distinct", "n_zones", copies.cast("int").alias("copies")
    )


def leader_changes(log: DataFrame) -> DataFrame:
    """Each time a zone's recorded leader changed from one run covering it to the next."""
    runs = log.select("id_zone", "run_id", "run_started_at", "driver").distinct()
    w = Window.partitionBy("id_zone").orderBy("run_started_at", "run_id")
    prev = runs.withColumn("previous_driver", F.lag("driver").over(w))
    return prev.filter(F.col("previous_driver").isNotNull() & (F.col("previous_driver") != F.col("driver"))).select(
        "id_zone", "run_id", "run_started_at", "previous_driver", "driver"
    )


def leader_frequency(log: DataFrame) -> DataFrame:
    """How often each driver led each zone across distinct runs."""
    return dedup_leader_log(log).groupBy("id_zone", "driver").agg(
        F.countDistinct("run_id").alias("n_runs"),
        F.min("run_started_at").alias("first_run_at"),
        F.max("run_started_at").alias("last_run_at"),
        F.max("count").alias("best_count"),
    )


def leader_vs_log(new: DataFrame, latest: DataFrame) -> DataFrame:
    """Fresh leaders beside the latest recorded ones: same, changed, new_only or log_only."""
    n = new.select(
        "id_zone", F.col("driver").alias("new_driver"), F.col("session_created_at").alias("_ns"), F.col("count").alias("_nc")
    )
    o = latest.select(
        "id_zone", F.col("driver").alias("log_driver"), F.col("session_created_at").alias("_os"), F.col("count").alias("_oc")
    )
    j = n.join(o, "id_zone", "full")
    same = (F.col("new_driver") == F.col("log_driver")) & (micros("_ns") == micros("_os")) & (F.col("_nc") == F.col("_oc"))
    status = (
        F.when(F.col("log_driver").isNull(), F.lit("new_only"))
        .when(F.col("new_driver").isNull(), F.lit("log_only"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return j.select("id_zone", status.alias("status"), "new_driver", "log_driver")


def leader_merge(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert fresh leaders into compacted ones, keeping the better session per zone.

    Higher count wins, then the larger driver by code point, then the
    earlier session; a full tie keeps the old row.
    """
    def side(df, tag, rank):
        return df.select(
            "id_zone",
            F.struct(
                F.col("count").cast("int").alias("count"),
                F.col("driver").alias("driver"),
                (-micros("session_created_at")).alias("neg_start"),
                F.lit(rank).alias("pref"),
                F.col("session_created_at").alias("session_created_at"),
                F.lit(tag).alias("source"),
            ).alias("_k"),
        )

    both = side(old, "old", 1).unionByName(side(new, "new", 0))
    best = both.groupBy("id_zone").agg(F.max("_k").alias("_b"))
    return best.select(
        "id_zone",
        F.col("_b.driver").alias("driver"),
        F.col("_b.session_created_at").alias("session_created_at"),
        F.col("_b.count").alias("count"),
        F.col("_b.source").alias("source"),
    )
