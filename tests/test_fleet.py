"""Stops, meetings, peaks, time shares and balanced cells against plain loops on made-up tracks."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from zonepulse.operators import demand, meetings, stops

T0 = dt.datetime(2024, 3, 4, 22, 0, tzinfo=dt.timezone.utc)
PINGS = "driver string, timestamp timestamp, latitude double, longitude double"
SECOND = dt.timedelta(seconds=1)


def km(a, b):
    (lat1, lng1), (lat2, lng2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def tracks(seed=1, drivers=6, n=500, pause=True):
    """Drivers who drive, stand and, if ``pause``, switch off now and then."""
    rng = random.Random(seed)
    rows = []
    for d in range(drivers):
        at, lat, lng = T0 + rng.randrange(300) * SECOND, 40.0 + rng.random() / 50, 179.99 + rng.random() / 50
        standing = 0
        for _ in range(n):
            at += (rng.choice([0, 15, 20, 25, 60]) if not pause or rng.random() < 0.98 else rng.randrange(500, 9000)) * SECOND
            standing = standing - 1 if standing else rng.choice([0] * 20 + [10, 20, 60])
            step = 0.0003 if standing else 0.003
            lat, lng = lat + rng.uniform(-step, step), lng + rng.uniform(-step, step)
            rows.append((f"d{d}", at, lat, lng if lng <= 180 else lng - 360))
    return rows + rows[:20]


def plain_stops(rows):
    found = []
    for driver in {r[0] for r in rows}:
        track = sorted({r[1:] for r in rows if r[0] == driver})
        i = 0
        while i < len(track):
            j = i
            while j + 1 < len(track) and track[j + 1][0] - track[j][0] <= 600 * SECOND and km(track[i][1:], track[j + 1][1:]) <= 0.2:
                j += 1
            stop = track[j][0] - track[i][0] >= 300 * SECOND
            if stop:
                found.append((driver, track[i][0], track[j][0], j - i + 1))
            i = j + 1 if stop else i + 1
    return sorted(found)


def utc(t):
    return t.astimezone(dt.timezone.utc)


@pytest.mark.parametrize("pause,hours", [(True, 6), (False, 6), (False, 0.25)])
def test_stops_equal_a_plain_walk(spark, pause, hours):
    rows = tracks(seed=3, pause=pause)
    rows += [("still", T0 + 30 * i * SECOND, 10.0, 10.0 + (i % 3) * 1e-4) for i in range(300)]
    zones = spark.createDataFrame([], "id_zone long, polygon array<struct<lat:double,lng:double>>")
    found = stops.driver_stops(spark.createDataFrame(rows, PINGS).repartition(5), zones, bucket=dt.timedelta(hours=hours)).collect()
    got = sorted((r.driver, utc(r.start_ts), utc(r.end_ts), r.n_pings) for r in found)
    assert got == plain_stops(rows) and len(got) > 10


def test_meetings_equal_all_pairs(spark):
    rows = tracks(seed=5, n=150, pause=False)
    rows += [("twin", t + 10 * SECOND, lat, lng) for d, t, lat, lng in rows if d == "d1"]
    rows += [(f"pole{i}", T0, 89.9999, 120.0 * i - 120) for i in range(3)] + [(f"zero{i}", T0, 0.0, 0.0) for i in range(2)]
    rows += [("D1", T0, None, 1.0), ("far", T0, 91.0, 0.0), ("far2", T0, 91.0, 0.0)]
    points = sorted({r for r in rows if r[2] is not None and abs(r[2]) <= 90 and r[2:] != (0.0, 0.0)})
    want = defaultdict(list)
    for a in points:
        for b in points:
            if a[0] < b[0] and abs(a[1] - b[1]) <= 60 * SECOND and km(a[2:], b[2:]) <= 0.1:
                want[a[0], b[0]].append(sorted([a[1], b[1]]))
    found = meetings.drivers_together(spark.createDataFrame(rows, PINGS)).collect()
    got = {(r.driver_a, r.driver_b): (r.n_meetings, r.n_days, utc(r.first_at), utc(r.last_at)) for r in found}
    assert got == {
        k: (len(m), len({t[0].date() for t in m}), min(t[0] for t in m), max(t[1] for t in m)) for k, m in want.items()
    }
    assert ("d1", "twin") in got and ("pole0", "pole1") in got and len(got) == len(found)


def test_peaks_equal_a_count_at_every_arrival(spark):
    rng = random.Random(7)
    visits = []
    for i in range(300):
        start = T0 + rng.randrange(0, 30_000, 100) * SECOND
        visits.append((f"d{i}", rng.choice([1, 1, 2]), start, start + rng.choice([0, 100, 700, 9000, 100_000]) * SECOND))
    frame = spark.createDataFrame(visits, "driver string, id_zone long, start_ts timestamp, end_ts timestamp")
    want = {}
    midnights = [dt.datetime(2024, 3, d, tzinfo=dt.timezone.utc) for d in range(4, 9)]
    for zone in (1, 2):
        own = [(s, e) for _, z, s, e in visits if z == zone and s < e]
        for moment in sorted({s for s, _ in own} | set(midnights)):
            n = sum(s <= moment < e for s, e in own)
            if n and n > want.get((zone, moment.date()), (0,))[0]:
                want[zone, moment.date()] = n, moment
    got = {(r.id_zone, r.day): (r.peak_drivers, utc(r.peak_at)) for r in demand.zone_peak_drivers(frame).collect()}
    assert got == want and len(want) >= 4


def test_time_shares_split_at_midnight(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    rows = [("a", at(m), at(m), 1.0, 1.0, z) for m, z in ((0, 5), (10, None), (21, 5), (116, 7), (124, None), (130, 7))]
    rows += [rows[3], ("b", at(0), at(0), 1.0, 1.0, 5)]
    frame = spark.createDataFrame(rows, "driver string, timestamp timestamp, received_at timestamp, latitude double, longitude double, id_zone long")
    got = {(r.driver, r.day.day): (r.active_seconds, r.zone_seconds) for r in demand.driver_zone_time_share(frame).collect()}
    # 22:00 to 22:10 and 23:56 to midnight, then until 00:04 in a zone and until 00:10 outside.
    assert got == {("a", 4): (840.0, 840.0), ("a", 5): (600.0, 240.0)}


def test_balanced_cells_equal_repeated_cutting(spark):
    rng = random.Random(9)
    points = [(rng.gauss(0, 0.3), rng.gauss(-3, 0.2)) for _ in range(1500)] + [(1.25, -3.5)] * 80 + [(-90.0, 180.0), (90.0, -180.0)]
    rows = [("d", T0, *p) for p in points] + [("d", T0, math.nan, 0.0), ("d", T0, 91.0, 0.0), (" ", T0, 1.0, 1.0)]
    want, waiting = {}, [(0, points)]
    while waiting:
        level, held = waiting.pop()
        cells = defaultdict(list)
        for lat, lng in held:
            cells[math.floor(lat * 2**level), math.floor(lng * 2**level)].append((lat, lng))
        for cell, inside in cells.items():
            if len(inside) * 100 > len(points) and level < 14:
                waiting.append((level + 1, inside))
            else:
                want[level, *cell] = len(inside)
    got = Counter({(r.level, r.cell_lat, r.cell_lng): r.n_pings for r in demand.balanced_cells(spark.createDataFrame(rows, PINGS)).collect()})
    assert got == want and got.total() == len(points) and max(k[0] for k in got) == 14
