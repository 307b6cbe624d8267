"""How much goes on where: drivers present at once, active time in zones, and cells of similar demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, micros, utc_date
from zonepulse.operators.cleaning import clean_pings
from zonepulse.operators.sessions import to_micros
from zonepulse.operators.tracks import TRACK_ORDER, with_previous
from zonepulse.schemas import PING_SPEC, require
from zonepulse.session import materialize


def _split_time(start: Column, end: Column, step: int) -> Column:
    """The span from ``start`` to ``end`` (microseconds, end exclusive) cut at multiples of ``step``."""
    last = F.floor((end - 1) / step)
    return F.transform(
        F.sequence(F.floor(start / step), F.greatest(last, F.floor(start / step))),
        lambda i: F.struct(F.greatest(start, i * step).alias("start"), F.least(end, (i + 1) * step).alias("end")),
    )


def zone_peak_drivers(visits: DataFrame) -> DataFrame:
    """Most drivers present at one moment per zone and UTC day: ``id_zone, day, peak_drivers, peak_at``.

    ``visits`` are those of ``zone_visits``. A driver is present from a visit's start up to, but not
    including, its end. ``peak_at`` is the day's earliest moment with that many drivers.

    Visits are cut at full hours, so every hour of a zone can be counted through by itself, and a busy
    zone spreads over many tasks. Arrivals and departures at one moment are netted first.
    """
    start, end = micros("start_ts"), micros("end_ts")
    spans = visits.where(start < end).select("id_zone", F.inline(_split_time(start, end, MICROS_PER_HOUR)))
    hour = F.floor(F.col("start") / MICROS_PER_HOUR).alias("hour")
    change = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))
    net = spans.select("id_zone", hour, F.inline(change)).groupBy("id_zone", "hour", "at").agg(F.sum("n").alias("n"))
    turn = Window.partitionBy("id_zone", "hour").orderBy("at")
    present = net.select("id_zone", "hour", "at", F.sum("n").over(turn).alias("present")).where("present > 0")
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day")
    best = present.groupBy("id_zone", day).agg(F.max(F.struct("present", (-F.col("at")).alias("before"))).alias("b"))
    return best.select(
        "id_zone", "day", F.col("b.present").alias("peak_drivers"), F.timestamp_micros(-F.col("b.before")).alias("peak_at")
    )


def driver_zone_time_share(located: DataFrame, max_gap=dt.timedelta(minutes=10)) -> DataFrame:
    """Active seconds per driver and UTC day, those inside zones, and their share.

    ``located`` holds valid finite pings with a nullable ``id_zone``. The time from a ping to the
    driver's next is active if it is at most ``max_gap``, and is spent where the earlier ping lies. Time over
    midnight counts on both days. Days without active time have no row; copies of rows change nothing.
    """
    before = with_previous(located, "driver", TRACK_ORDER, ["timestamp", "id_zone"])
    start, end = micros("prev_timestamp"), micros("timestamp")
    spans = before.where((end > start) & (end - start <= to_micros(max_gap))).select(
        "driver", F.col("prev_id_zone").isNotNull().alias("inside"), F.inline(_split_time(start, end, MICROS_PER_DAY))
    )
    length = F.col("end") - F.col("start")
    days = spans.groupBy("driver", utc_date(F.timestamp_micros("start")).alias("day")).agg(
        F.sum(length).alias("active"), F.sum(F.when(F.col("inside"), length).otherwise(0)).alias("zoned")
    )
    return days.select(
        "driver",
        "day",
        (F.col("active") / 1e6).alias("active_seconds"),
        (F.col("zoned") / 1e6).alias("zone_seconds"),
        (F.col("zoned") / F.col("active")).alias("zone_share"),
    )


def balanced_cells(pings: DataFrame, parts: int = 100, finest: int = 14) -> DataFrame:
    """The map cut into cells holding at most one ``parts``-th of all pings each: ``level, cell_lat, cell_lng, n_pings``.

    A cell of level k has sides of 2^-k degrees. Cells with more pings than that are replaced by
    their four parts, down to level ``finest``. Uses valid pings in range, repeated rows counted.

    Pings are read once, to count the finest cells; all other levels add these up. A level has fewer than
    ``parts`` crowded cells, so the list of them is small whatever the number of pings.
    """
    require(pings, PING_SPEC, "pings")
    placed = clean_pings(pings).where("latitude between -90 and 90 and longitude between -180 and 180")
    cell = lambda c: F.floor(F.col(c) * 2.0**finest).cast("int")
    fine = materialize(
        pings.sparkSession,
        placed.groupBy(cell("latitude").alias("lat"), cell("longitude").alias("lng")).agg(F.count("*").alias("n")),
    )
    levels = [
        F.struct(F.lit(k).alias("level"), F.shiftright("lat", finest - k).alias("cell_lat"), F.shiftright("lng", finest - k).alias("cell_lng"))
        for k in range(finest + 1)
    ]
    counts = materialize(
        pings.sparkSession,
        fine.select("n", F.inline(F.array(*levels))).groupBy("level", "cell_lat", "cell_lng").agg(F.sum("n").alias("n_pings")),
    )
    total = fine.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    crowded = F.col("n_pings") * parts > total
    split = counts.where(crowded & (F.col("level") < finest)).select(
        (F.col("level") + 1).alias("level"), F.col("cell_lat").alias("up_lat"), F.col("cell_lng").alias("up_lng")
    )
    whole = counts.where(~crowded | (F.col("level") == finest))
    below = whole.withColumns({"up_lat": F.shiftright("cell_lat", 1), "up_lng": F.shiftright("cell_lng", 1)}).join(
        F.broadcast(split), ["level", "up_lat", "up_lng"]
    )
    columns = ["level", "cell_lat", "cell_lng", "n_pings"]
    return whole.where("level = 0").select(columns).unionByName(below.select(columns))
