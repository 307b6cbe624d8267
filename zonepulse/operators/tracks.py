"""Operators over each driver's track of consecutive pings.

"Previous ping of the same driver" is a ``lag`` over the driver's pings in
time order. A plain ``Window.partitionBy("driver")`` sends each driver to one
task, and one driver may hold a large share of all rows. Here the window is
partitioned by (driver, hour bucket) instead, and the first row of each
bucket takes its predecessor from a small per-(driver, bucket) summary whose
own window is bounded by the number of buckets, not by the number of pings.
The same split gives carried-forward values (run starts) for visits and
shifts. Joining the summary back uses the (driver, bucket) partitioning the
bucket window already produced, so the big side is shuffled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.geometry import haversine_km
from zonepulse.functions.rows import keep_where
from zonepulse.functions.timecols import MICROS_PER_HOUR, micros, seconds_between, utc_date
from zonepulse.operators.cleaning import clean_pings, finite_position
from zonepulse.operators.sessions import assign_sessions, to_micros
from zonepulse.schemas import PING_SPEC, require

BUCKET = MICROS_PER_HOUR


def _by_bucket(df: DataFrame, keys: list[str], ts: str, bucket_us: int) -> DataFrame:
    """Rows distributed by (keys, time bucket ``_b``); rows without one of these are left out."""
    parts = [*keys, "_b"]
    rows = df.withColumn("_b", F.floor(micros(ts) / bucket_us))
    for part in parts:
        rows = rows.filter(F.col(part).isNotNull())
    return rows.repartition(*parts)


def with_previous(
    df: DataFrame, key: str | None, order: list[str], carry: list[str], bucket_us: int = BUCKET, skip_copies: bool = False
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row of
    the same ``key`` in ``order`` (whose first column is a timestamp); null on a
    key's first row. ``order`` should be a total order within each key; with
    ``skip_copies`` rows may repeat in it, and copies share the row before them all.
    Without a ``key`` all rows form one track.
    """
    keys = [key] if key else []
    b = _by_bucket(df, keys, order[0], bucket_us)
    w_in = Window.partitionBy(*keys, "_b").orderBy(*order)
    if skip_copies:
        b_ranked = b.withColumn("_rank", F.dense_rank().over(w_in))
        before = Window.partitionBy(*keys, "_b").orderBy("_rank").rangeBetween(Window.unboundedPreceding, -1)
        lags = [F.last(c).over(before).alias(f"_lag_{c}") for c in carry]
        inner = b_ranked.select(*b.columns, (F.col("_rank") == 1).alias("_first"), *lags)
    else:
        lags = [F.lag(c).over(w_in).alias(f"_lag_{c}") for c in carry]
        inner = b.select("*", (F.row_number().over(w_in) == 1).alias("_first"), *lags)
    # The struct takes every column, so both branches read the same shuffled rows.
    rest = [c for c in df.columns if c not in order]
    last = b.groupBy(*keys, "_b").agg(F.max(F.struct(*order, *rest)).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_b")
    summary = last.select(*keys, "_b", F.lag("_last").over(w_b).alias("_prev_last"))
    j = inner.join(summary, [*keys, "_b"], "left")
    return j.select(
        *df.columns,
        *[
            F.when(F.col("_first"), F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )


def carry_forward_max(
    df: DataFrame, key: str | None, order: list[str], value: Column, name: str, bucket_us: int = BUCKET
) -> DataFrame:
    """Add ``name``: the largest ``value`` over rows of the same key up to and
    including this one in ``order``. With ``value`` set only on run-start rows
    (and growing along the order), this labels each row with its run's start.
    Without a ``key`` all rows form one track.
    """
    keys = [key] if key else []
    # The value is worked out after the shuffle, so both branches below ask for the same columns of it.
    b = _by_bucket(df, keys, order[0], bucket_us).withColumn("_v", value)
    # A range frame includes rows tied with the current one, so exact copies
    # always see each other's run starts.
    w_in = Window.partitionBy(*keys, "_b").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inner = b.withColumn("_in", F.max("_v").over(w_in))
    # Taking every column along keeps both branches on the same shuffled rows.
    per = b.groupBy(*keys, "_b").agg(F.max(F.struct("_v", *df.columns)).alias("_bm"))
    w_b = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = per.select(*keys, "_b", F.max("_bm").over(w_b)["_v"].alias("_before"))
    j = inner.join(summary, [*keys, "_b"], "left")
    return j.select(*df.columns, F.greatest("_in", "_before").alias(name))


def _fixes(pings: DataFrame) -> DataFrame:
    """``driver, timestamp, latitude, longitude`` of valid pings with finite coordinates; copies stay."""
    require(pings, PING_SPEC, "pings")
    return clean_pings(pings).filter(finite_position()).select("driver", "timestamp", "latitude", "longitude")


def fixes_in_range(pings: DataFrame) -> DataFrame:
    """Distinct ``driver, timestamp, latitude, longitude`` of valid pings with coordinates that exist on Earth."""
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return _fixes(pings).filter(on_earth).distinct()


def _pairs(pings: DataFrame) -> DataFrame:
    f = fixes_in_range(pings)
    prev = with_previous(f, "driver", ["timestamp", "latitude", "longitude"], ["timestamp", "latitude", "longitude"])
    return prev.filter(F.col("prev_timestamp").isNotNull()).select(
        "driver",
        F.col("prev_timestamp").alias("from_ts"),
        F.col("timestamp").alias("to_ts"),
        F.col("prev_latitude").alias("from_lat"),
        F.col("prev_longitude").alias("from_lng"),
        F.col("latitude").alias("to_lat"),
        F.col("longitude").alias("to_lng"),
        haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude").alias("distance_km"),
        seconds_between("timestamp", "prev_timestamp").alias("_secs"),
    )


def speed_outliers(pings: DataFrame, max_kmh: float = 200.0) -> DataFrame:
    """Consecutive fixes of a driver implying a speed above ``max_kmh`` (GPS jumps).

    A jump with no elapsed time but some distance has a null speed.
    """
    p = _pairs(pings)
    speed = F.when(F.col("_secs") > 0, F.col("distance_km") / (F.col("_secs") / 3600.0))
    return p.select("driver", "from_ts", "to_ts", "distance_km", speed.alias("speed_kmh"), "_secs").filter(
        ((F.col("_secs") > 0) & (F.col("speed_kmh") > max_kmh)) | ((F.col("_secs") == 0) & (F.col("distance_km") > 0))
    ).drop("_secs")


def driver_daily_distance(pings: DataFrame, max_gap=dt.timedelta(minutes=10), max_kmh: float = 200.0) -> DataFrame:
    """Distance per driver and UTC day, skipping GPS jumps and gaps between shifts."""
    gap_s = to_micros(max_gap) / 1e6
    p = _pairs(pings)
    legs = p.filter(
        (F.col("_secs") > 0) & (F.col("_secs") <= gap_s) & (F.col("distance_km") / (F.col("_secs") / 3600.0) <= max_kmh)
    ).groupBy("driver", utc_date("to_ts").alias("day")).agg(
        F.sum("distance_km").alias("distance_km"), F.count(F.lit(1)).alias("n_legs")
    )
    days = clean_pings(pings).select("driver", utc_date("timestamp").alias("day")).distinct()
    return days.join(legs, ["driver", "day"], "left").select(
        "driver",
        "day",
        F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
        F.coalesce("n_legs", F.lit(0)).cast("bigint").alias("n_legs"),
    )


TRACK_ORDER = ["timestamp", "received_at", "latitude", "longitude"]


def zone_entries(located: DataFrame) -> DataFrame:
    """Each time a driver's consecutive pings move into a zone.

    ``located`` holds valid finite pings with ``received_at`` and a nullable
    ``id_zone``. Null counts as a zone value, and a driver's first ping counts
    when it is in a zone.
    """
    prev = with_previous(located, "driver", TRACK_ORDER, ["id_zone", "timestamp"])
    return prev.filter(
        F.col("id_zone").isNotNull() & ~F.col("id_zone").eqNullSafe(F.col("prev_id_zone"))
    ).select("driver", "timestamp", "id_zone", F.col("prev_id_zone").alias("from_zone"))


def zone_visits(located: DataFrame, max_gap=dt.timedelta(minutes=10)) -> DataFrame:
    """Uninterrupted visits: runs of consecutive pings in one zone with no gap over ``max_gap``."""
    gap_us = to_micros(max_gap)
    prev = with_previous(located, "driver", TRACK_ORDER, ["id_zone", "timestamp"])
    start = (
        F.col("prev_timestamp").isNull()
        | ~F.col("id_zone").eqNullSafe(F.col("prev_id_zone"))
        | (micros("timestamp") - micros("prev_timestamp") > gap_us)
    )
    key = F.struct(*TRACK_ORDER)
    # Rows without a zone end runs but belong to no visit; the next zoned row
    # after them differs from their null zone and so starts a visit.
    labelled = carry_forward_max(
        prev, "driver", TRACK_ORDER, F.when(F.col("id_zone").isNotNull() & start, key), "_visit"
    ).filter(F.col("id_zone").isNotNull())
    return labelled.groupBy("driver", "_visit", "id_zone").agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.count(F.lit(1)).alias("n_pings")
    ).select(
        "driver", "id_zone", "start_ts", "end_ts", "n_pings", seconds_between("end_ts", "start_ts").alias("dwell_seconds")
    )


def zone_transitions(zoned: DataFrame, max_gap=dt.timedelta(minutes=30)) -> DataFrame:
    """Origin-destination counts of a driver's next zoned ping landing in another zone."""
    gap_us = to_micros(max_gap)
    order = ["timestamp", "latitude", "longitude", "id_zone"]
    z = zoned.select("driver", *order).distinct()
    prev = with_previous(z, "driver", order, ["id_zone", "timestamp"])
    moves = prev.filter(
        F.col("prev_id_zone").isNotNull()
        & (F.col("prev_id_zone") != F.col("id_zone"))
        & (micros("timestamp") - micros("prev_timestamp") <= gap_us)
    )
    return moves.groupBy(F.col("prev_id_zone").alias("from_zone"), F.col("id_zone").alias("to_zone")).agg(
        F.count(F.lit(1)).alias("n_moves"), F.countDistinct("driver").alias("n_drivers")
    )


def session_gap_sessions(zoned: DataFrame, max_gap=dt.timedelta(minutes=30), length=dt.timedelta(minutes=10)) -> DataFrame:
    """Shifts (runs without a gap over ``max_gap``) beside the anchored sessions inside them."""
    gap_us = to_micros(max_gap)
    # A gap as long as a session always ends it, so shifts consist of whole sessions, which are far fewer than
    # pings. Shorter gaps can split a session; then its times are looked at one by one.
    split = ["timestamp"] if gap_us < to_micros(length) else []
    parts = assign_sessions(zoned.select("driver", "timestamp"), length).groupBy("driver", "session_created_at", *split).agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count(F.lit(1)).alias("n")
    ).select("driver", "session_created_at", "start", "end", "n")
    prev = with_previous(parts, "driver", ["start"], ["end"])
    after_gap = F.col("prev_end").isNull() | (micros("start") - micros("prev_end") > gap_us)
    labelled = carry_forward_max(prev, "driver", ["start"], F.when(after_gap, F.col("start")), "shift_start")
    return labelled.groupBy("driver", "shift_start").agg(
        F.max("end").alias("shift_end"),
        F.sum("n").alias("n_pings"),
        F.countDistinct("session_created_at").alias("n_anchored"),
    )


def session_stats(assigned: DataFrame) -> DataFrame:
    """Per session: pings, duration, distinct zones, first and last zone, distance.

    Sessions are bounded by the session length, so ordering a session's
    pings inside one group is bounded work.
    """
    pt = F.struct("timestamp", "latitude", "longitude")
    first_key = F.struct(F.col("timestamp"), (-F.col("id_zone")).alias("neg"))
    last_key = F.struct(F.col("timestamp"), F.col("id_zone"))
    g = assigned.groupBy("driver", "session_created_at").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.min("timestamp").alias("_t0"),
        F.max("timestamp").alias("_t1"),
        F.countDistinct("id_zone").alias("n_zones"),
        F.min(first_key).alias("_first"),
        F.max(last_key).alias("_last"),
        F.array_sort(F.collect_list(pt)).alias("_pts"),
    )
    n = F.size("_pts")
    legs = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.when(
            i < n,
            haversine_km(
                F.get("_pts", i - 1)["latitude"], F.get("_pts", i - 1)["longitude"],
                F.get("_pts", i)["latitude"], F.get("_pts", i)["longitude"],
            ),
        ).otherwise(0.0),
    )
    return g.select(
        "driver",
        "session_created_at",
        "n_pings",
        seconds_between("_t1", "_t0").alias("duration_seconds"),
        "n_zones",
        (-F.col("_first.neg")).alias("first_zone"),
        F.col("_last.id_zone").alias("last_zone"),
        F.aggregate(legs, F.lit(0.0), lambda a, x: a + x).alias("distance_km"),
    )


def located_pings(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid pings with finite coordinates and their zone (null when in none)."""
    from zonepulse.operators.spatial import assign_zone

    p = clean_pings(pings).filter(finite_position())
    return assign_zone(p, zones)



def driver_legs(pings: DataFrame) -> DataFrame:
    """Each driver's legs between consecutive distinct valid finite fixes.

    Fixes are ordered by time, then latitude, then longitude; equal fixes
    collapse and legs of zero length are skipped. Copies follow each other in this
    order, so the legs between them have no length and need no separate step.
    """
    order = ["timestamp", "latitude", "longitude"]
    prev = with_previous(_fixes(pings), "driver", order, order)
    moved = ~((F.col("prev_latitude") == F.col("latitude")) & (F.col("prev_longitude") == F.col("longitude")))
    return prev.filter(F.col("prev_timestamp").isNotNull() & moved).select(
        "driver",
        F.col("prev_timestamp").alias("from_ts"),
        F.col("timestamp").alias("to_ts"),
        F.col("prev_longitude").alias("x0"),
        F.col("prev_latitude").alias("y0"),
        F.col("longitude").alias("x1"),
        F.col("latitude").alias("y1"),
    )


def boundary_crossings(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Legs joined to the zone edges they meet: 'cross' for proper crossings, else 'touch'."""
    from zonepulse.operators.spatial import segment_zone_edges

    hits = segment_zone_edges(driver_legs(pings), zones)
    return hits.select("driver", "from_ts", "to_ts", "id_zone", "edge_index", "kind")


def zone_crossing_counts(crossings: DataFrame) -> DataFrame:
    """Per zone: legs properly crossing its ring, crossing rows and distinct drivers."""
    # An ordinary filter would move the exact test into the lookup of edges and run it for every candidate.
    c = keep_where(crossings, F.col("kind") == "cross")
    return c.groupBy("id_zone").agg(
        F.countDistinct("driver", "from_ts", "to_ts").alias("n_legs"),
        F.count(F.lit(1)).alias("n_crossings"),
        F.countDistinct("driver").alias("n_drivers"),
    )


def zone_dwell_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zone: visits, drivers, total and mean dwell, and approximate dwell percentiles.

    Percentiles come from Spark's mergeable quantile sketches, so a zone
    with a third of all visits is summarised in each task before the shuffle.
    """
    q = F.percentile_approx("dwell_seconds", [0.5, 0.9, 0.99], accuracy)
    return visits.groupBy("id_zone").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.countDistinct("driver").alias("n_drivers"),
        F.sum("dwell_seconds").alias("total_dwell_seconds"),
        F.avg("dwell_seconds").alias("mean_dwell_seconds"),
        q.alias("_q"),
    ).select(
        "id_zone", "n_visits", "n_drivers", "total_dwell_seconds", "mean_dwell_seconds",
        F.get("_q", 0).alias("p50_dwell_seconds"),
        F.get("_q", 1).alias("p90_dwell_seconds"),
        F.get("_q", 2).alias("p99_dwell_seconds"),
    )


def driver_shift_report(shifts: DataFrame) -> DataFrame:
    """Per driver and UTC day of shift start: shifts, active time, pings and anchored sessions.

    ``shifts`` is the output of ``session_gap_sessions``; a shift belongs to
    the day it starts.
    """
    return shifts.groupBy("driver", utc_date("shift_start").alias("day")).agg(
        F.count(F.lit(1)).alias("n_shifts"),
        F.sum(seconds_between("shift_end", "shift_start")).alias("active_seconds"),
        F.sum("n_pings").alias("n_pings"),
        F.sum("n_anchored").alias("n_sessions"),
        F.min("shift_start").alias("first_start"),
        F.max("shift_end").alias("last_end"),
    )
