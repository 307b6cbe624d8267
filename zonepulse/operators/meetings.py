"""Drivers whose pings meet in space and time: a shared car, a copied device, or one driver under two names."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.geometry import EARTH_RADIUS_KM, haversine_km
from zonepulse.functions.timecols import micros, utc_date
from zonepulse.operators.sessions import to_micros
from zonepulse.operators.tracks import fixes_in_range

# A cell's side in multiples of the reach: larger cells copy fewer pings, smaller ones compare fewer.
CELL_REACHES = 6


def drivers_together(pings: DataFrame, reach_km: float = 0.1, window=dt.timedelta(seconds=60)) -> DataFrame:
    """Pairs of drivers with pings at most ``window`` and ``reach_km`` apart, and how often they meet.

    Uses valid pings in range, each fix once, without those at latitude and
    longitude zero. Returns ``driver_a, driver_b, n_meetings, n_days, first_at, last_at``,
    ``driver_a`` being the smaller string; days are those of the earlier ping of each meeting.

    Positions are taken as points in space and put in cubes, times in slots, so that
    poles and the date line need no care. Each ping lies in its own cell, and copies of it in
    the few cells within reach at its time or later; an equality join on cells finds each pair once, from its
    earlier ping. Cells go by one hash: a ping has one copy per hash, so that equal hashes of two cells
    repeat no pair. Since
    cells end with their time slot, a place where cars always wait spreads over many, and
    adaptive execution splits those that are still crowded. Meetings are counted before
    the pairs are shuffled, so one busy pair isn't gathered in one task.
    """
    window_us, cell = to_micros(window), CELL_REACHES * reach_km
    lat, lng = F.col("latitude") * (math.pi / 180), F.col("longitude") * (math.pi / 180)
    place = {
        "x": F.cos(lat) * F.cos(lng) * EARTH_RADIUS_KM,
        "y": F.cos(lat) * F.sin(lng) * EARTH_RADIUS_KM,
        "z": F.sin(lat) * EARTH_RADIUS_KM,
        "t": micros("timestamp"),
    }
    widths = {"x": cell, "y": cell, "z": cell, "t": max(1, CELL_REACHES * window_us)}
    margin = reach_km * (1 + 1e-6) + 1e-6  # rounding may not hide a neighbour
    reaches = {"x": margin, "y": margin, "z": margin, "t": window_us}
    fixes = fixes_in_range(pings).where("latitude <> 0 or longitude <> 0").select("*", *[c.alias(k) for k, c in place.items()])
    cell_of = lambda c, k: F.floor(c / widths[k])
    own = fixes.select(
        F.col("driver").alias("driver_b"),
        F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lng_b"),
        F.col("t").alias("t_b"),
        F.xxhash64(*[cell_of(F.col(k), k) for k in place]).alias("cell"),
    )
    near = fixes.select("driver", "latitude", "longitude", F.col("t").alias("t_a"), "x", "y", "z", "t")
    along = {
        k: F.sequence(cell_of(F.col(k) - (0 if k == "t" else reaches[k]), k), cell_of(F.col(k) + reaches[k], k)) for k in place
    }

    def hashes_from(cell: list) -> Column:
        """Hashes of all cells within reach whose first numbers are ``cell``."""
        if len(cell) == len(along):
            return F.array(F.xxhash64(*cell))
        return F.flatten(F.transform(list(along.values())[len(cell)], lambda i: hashes_from([*cell, i])))

    hashes = F.array_distinct(hashes_from([]))
    near = near.select(F.col("driver").alias("driver_a"), "latitude", "longitude", "t_a", F.explode(hashes).alias("cell"))
    later = F.col("t_b") - F.col("t_a")
    met = near.join(own, "cell").where(
        (F.col("driver_a") != F.col("driver_b"))
        & ((later > 0) | ((later == 0) & (F.col("driver_a") < F.col("driver_b"))))
        & (later <= window_us)
        & (haversine_km("latitude", "longitude", "lat_b", "lng_b") <= reach_km)
    )
    first, last = F.col("t_a"), F.col("t_b")
    met = met.select(
        F.least("driver_a", "driver_b").alias("driver_a"), F.greatest("driver_a", "driver_b").alias("driver_b"), "t_a", "t_b"
    )
    by_day = met.groupBy("driver_a", "driver_b", utc_date(F.timestamp_micros(first)).alias("day")).agg(
        F.count("*").alias("n"), F.min(first).alias("first"), F.max(last).alias("last")
    )
    return by_day.groupBy("driver_a", "driver_b").agg(
        F.sum("n").alias("n_meetings"),
        F.count("*").alias("n_days"),
        F.timestamp_micros(F.min("first")).alias("first_at"),
        F.timestamp_micros(F.max("last")).alias("last_at"),
    )
