"""Where and how long drivers stand still.

Whether a ping begins a stop depends on where the stop before it ended, so a track
has to be followed in order. Yet a ping that no stop can reach over is certain to be
looked at as a start: one after a long pause, or one with far pings shortly before and
shortly after it. Between two such pings a track can be followed by itself.

Pings are therefore scanned in buckets of a driver's track. Each bucket settles all
between its first and its last such ping, and only what lies around the seams of
buckets goes on to be followed per driver. A driver who never pauses but moves is so spread over many
tasks; only standing time that spans buckets is read a second time.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.geometry import EARTH_RADIUS_KM
from zonepulse.functions.timecols import micros
from zonepulse.operators.sessions import to_micros
from zonepulse.operators.spatial import assign_zone
from zonepulse.operators.tracks import fixes_in_range
from zonepulse.session import materialize

FOUND = "driver string, t bigint, latitude double, longitude double, last bigint, n bigint, sure boolean"


def _km(lat1: float, lng1: float, lat2: float, lng2: float) -> float:
    r = math.pi / 180.0
    a = math.sin((lat2 - lat1) * r / 2) ** 2 + math.cos(lat1 * r) * math.cos(lat2 * r) * math.sin((lng2 - lng1) * r / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))


class Track:
    """A stretch of one driver's pings in order, as lists of times and positions."""

    def __init__(self, t: list, lat: list, lng: list, reach_km: float, least_us: int, gap_us: int):
        self.t, self.lat, self.lng = t, lat, lng
        self.reach_km, self.least_us, self.gap_us = reach_km, least_us, gap_us

    def km(self, i: int, j: int) -> float:
        return _km(self.lat[i], self.lng[i], self.lat[j], self.lng[j])

    def stops(self, start: int, end: int):
        """First and last ping of each stop, starting to look at ``start``."""
        i = start
        while i < end:
            j = i
            while j + 1 < end and self.t[j + 1] - self.t[j] <= self.gap_us and self.km(i, j + 1) <= self.reach_km:
                j += 1
            if self.t[j] - self.t[i] >= self.least_us:
                yield i, j
                i = j + 1
            else:
                i += 1

    def _far(self, i: int, step: int) -> bool:
        """A ping under half a stop's least time away in that direction is too far to share a stop with ``i``."""
        j = i + step
        while 0 <= j < len(self.t) and 2 * abs(self.t[j] - self.t[i]) < self.least_us:
            if self.km(i, j) > 2 * self.reach_km * (1 + 1e-9):
                return True
            j += step
        return False

    def surely_looked_at(self, i: int) -> bool:
        return i > 0 and (self.t[i] - self.t[i - 1] > self.gap_us or self._far(i, -1) and self._far(i, 1))


def _runs(batches, begins):
    """Arrow tables of consecutive rows, cut where ``begins`` (of each row and the one before) holds."""
    import numpy as np
    import pyarrow as pa

    held, last = [], None
    for rows in batches:
        if rows.num_rows == 0:
            continue
        both = pa.Table.from_batches([rows] if last is None else [last, rows]).combine_chunks()
        cuts = np.flatnonzero(begins(both)) + (last is None)
        at = 0
        for cut in cuts.tolist():
            if held or cut > at:
                yield pa.Table.from_batches([*held, rows.slice(at, cut - at)])
            held, at = [], cut
        held.append(rows.slice(at))
        last = rows.slice(rows.num_rows - 1)
    if held:
        yield pa.Table.from_batches(held)


def _differ(rows, name: str):
    """Whether each row but the first has another value than the row before."""
    import pyarrow.compute as pc

    column = rows.column(name).combine_chunks()
    return pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False).astype(bool)


def driver_stops(
    pings: DataFrame,
    zones: DataFrame,
    reach_km: float = 0.2,
    least=dt.timedelta(minutes=5),
    max_gap=dt.timedelta(minutes=10),
    bucket=dt.timedelta(hours=6),
) -> DataFrame:
    """Stops of all drivers: ``driver, start_ts, end_ts, n_pings, latitude, longitude, id_zone``.

    From a starting ping, the following ones belong to its stop while each is within
    ``reach_km`` of the start and at most ``max_gap`` after the ping before. It is a stop if it lasts
    ``least``; the next start is then the ping after it, else the one after the start.
    Position and zone (null if none) are those of the starting ping. Uses valid pings in range,
    each fix once. ``bucket`` is how much of a track one task follows at a time and doesn't change the result.
    """
    limits = reach_km, to_micros(least), to_micros(max_gap)
    bucket_us = max(to_micros(bucket), 1)
    names = [c.split()[0] for c in FOUND.split(", ")]

    def table(rows):
        import pyarrow as pa

        kinds = [pa.string(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def followed(rows):
        columns = [rows.column(c).to_pylist() for c in ("t", "latitude", "longitude")]
        return rows.column("driver")[0].as_py(), Track(*columns, *limits)

    def stop_rows(driver, track, start, end):
        return [(driver, track.t[i], track.lat[i], track.lng[i], track.t[j], j - i + 1, False) for i, j in track.stops(start, end)]

    def settle_buckets(batches):
        for rows in _runs(batches, lambda both: _differ(both, "driver") | _differ(both, "bucket")):
            driver, track = followed(rows)
            n = len(track.t)
            first = next((i for i in range(n) if track.surely_looked_at(i)), n)
            last = next((i for i in range(n - 1, first, -1) if track.surely_looked_at(i)), first)
            left = [*range(first), *range(last, n)]
            out = stop_rows(driver, track, first, last)
            out += [(driver, track.t[i], track.lat[i], track.lng[i], None, None, i == last) for i in left]
            yield table(out)

    def follow_seams(batches):
        def begins(both):
            import numpy as np

            pause = np.diff(both.column("t").to_numpy()) > limits[2]
            return _differ(both, "driver") | pause | both.column("sure").to_numpy()[1:].astype(bool)

        for rows in _runs(batches, begins):
            driver, track = followed(rows)
            if out := stop_rows(driver, track, 0, len(track.t)):
                yield table(out)

    order = ["t", "latitude", "longitude"]
    fixes = fixes_in_range(pings).select("driver", micros("timestamp").alias("t"), "latitude", "longitude")
    buckets = fixes.withColumn("bucket", F.floor(F.col("t") / bucket_us)).repartition("driver", "bucket")
    settled = buckets.sortWithinPartitions("driver", "bucket", *order).mapInArrow(settle_buckets, FOUND)
    settled = materialize(pings.sparkSession, settled)
    seams = settled.where("n is null").repartition("driver").sortWithinPartitions("driver", *order)
    found = settled.where("n is not null").unionByName(seams.mapInArrow(follow_seams, FOUND))
    stops = found.select(
        "driver", F.timestamp_micros("t").alias("timestamp"), "latitude", "longitude", F.timestamp_micros("last").alias("end_ts"), "n"
    )
    return assign_zone(stops, zones).select(
        "driver", F.col("timestamp").alias("start_ts"), "end_ts", F.col("n").alias("n_pings"), "latitude", "longitude", "id_zone"
    )
