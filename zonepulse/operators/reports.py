"""Feed monitoring reports over raw pings: quality, lateness, copies, arrival order.

All are aggregations that Spark computes partially before the shuffle. The
arrival-order report needs a running maximum per driver, which is split by
hour of arrival so no driver's whole history lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.geometry import finite
from zonepulse.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, micros, utc_date
from zonepulse.operators.cleaning import clean_pings

FIX = ["driver", "timestamp", "latitude", "longitude"]


def ping_quality_report(pings: DataFrame) -> DataFrame:
    """Counts of each kind of dirty ping per UTC arrival date; a row may count in several."""
    d, lat, lng = F.col("driver"), F.col("latitude"), F.col("longitude")
    any_null = d.isNull() | F.col("timestamp").isNull() | lat.isNull() | lng.isNull()
    blank = d.isNotNull() & (F.trim(d) == "")
    padded = d.isNotNull() & (F.trim(d) != "") & (d.startswith(" ") | d.endswith(" "))
    nonfinite = (lat.isNotNull() & ~finite(lat)) | (lng.isNotNull() & ~finite(lng))
    out_of_range = (finite(lat) & ((lat < -90) | (lat > 90))) | (finite(lng) & ((lng < -180) | (lng > 180)))
    island = (lat == 0) & (lng == 0)

    def n(c):
        return F.count(F.when(c, 1))

    return pings.groupBy(utc_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(any_null).alias("n_null_field"),
        n(blank).alias("n_blank_driver"),
        n(padded).alias("n_padded_driver"),
        n(nonfinite).alias("n_nonfinite"),
        n(out_of_range).alias("n_out_of_range"),
        n(island).alias("n_null_island"),
    )


def late_ping_report(pings: DataFrame) -> DataFrame:
    """Arrival delay per UTC arrival date: how many pings came late and how late."""
    p = pings.filter(F.col("timestamp").isNotNull())
    delay = micros("received_at") - micros("timestamp")
    return p.groupBy(utc_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count(F.when(delay > 5 * MICROS_PER_MINUTE, 1)).alias("n_over_5m"),
        F.count(F.when(delay > MICROS_PER_HOUR, 1)).alias("n_over_1h"),
        F.count(F.when(delay > MICROS_PER_DAY, 1)).alias("n_over_1d"),
        F.count(F.when(delay < 0, 1)).alias("n_negative"),
        (F.max(delay) / 1e6).alias("max_delay_seconds"),
    )


def ping_dedup(pings: DataFrame) -> DataFrame:
    """One row per fix (driver, time, position; NaN equals NaN) with its first arrival."""
    return clean_pings(pings).groupBy(*FIX).agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).cast("int").alias("n_copies")
    )


def duplicate_ping_report(pings: DataFrame) -> DataFrame:
    """Per driver: exact copies (same arrival) and re-sends (later arrival) of a fix."""
    per_fix = clean_pings(pings).groupBy(*FIX).agg(
        F.count(F.lit(1)).alias("r"), F.countDistinct("received_at").alias("e")
    )
    return (
        per_fix.groupBy("driver")
        .agg(
            F.sum("r").alias("n_rows"),
            F.sum(F.col("r") - F.col("e")).alias("n_exact"),
            F.sum(F.col("e") - 1).alias("n_resent"),
        )
        .filter((F.col("n_exact") > 0) | (F.col("n_resent") > 0))
    )


def arrival_order_report(pings: DataFrame, bucket_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Per driver: rows, rows arriving after a later fix, and the largest such shortfall.

    A row is out of order when its fix time is before the latest fix time
    among the driver's rows that arrived strictly earlier. The running
    maximum is taken within (driver, arrival hour) and topped up with the
    maxima of earlier hours from a small per-hour summary.
    """
    p = pings.filter(F.col("driver").isNotNull() & F.col("timestamp").isNotNull()).select(
        "driver", micros("received_at").alias("_r"), micros("timestamp").alias("_t")
    )
    p = p.withColumn("_b", F.floor(F.col("_r") / bucket_us))
    w_in = Window.partitionBy("driver", "_b").orderBy("_r").rangeBetween(Window.unboundedPreceding, -1)
    inner = p.withColumn("_in", F.max("_t").over(w_in))
    per = p.groupBy("driver", "_b").agg(F.max("_t").alias("_bm"))
    w_b = Window.partitionBy("driver").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = per.select("driver", "_b", F.max("_bm").over(w_b).alias("_before"))
    j = inner.join(before, ["driver", "_b"]).withColumn("_prev", F.greatest("_in", "_before"))
    late = F.col("_t") < F.col("_prev")
    return j.groupBy("driver").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_out_of_order"),
        F.coalesce(F.max(F.when(late, (F.col("_prev") - F.col("_t")) / 1e6)), F.lit(0.0)).alias("max_lag_seconds"),
    )
