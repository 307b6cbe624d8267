"""Anchored sessions, busiest zones and zone leaders on hand-made tracks."""

import datetime as dt
import random

import pytest

from zonepulse.operators import ranking

SCHEMA = "driver string, timestamp timestamp, latitude double, longitude double, id_zone bigint"


def at(day, hms):
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(*day, h, m, s, tzinfo=dt.timezone.utc)


def zoned(spark, day, rows, shuffle=True):
    data = [(d, at(day, t), 123.0, 124.0, z) for d, t, z in rows]
    if shuffle:
        random.Random(3).shuffle(data)
    return spark.createDataFrame(data, SCHEMA)


def hms(ts):
    """UTC clock time of a collected timestamp (returned in the process's local time)."""
    return ts.astimezone(dt.timezone.utc).strftime("%H:%M:%S")


def session_rows(df):
    return sorted((r.driver, hms(r.session_created_at), r.id_zone, r["count"]) for r in df.collect())


def brute_force_anchors(times, length):
    out, anchor = {}, None
    for t in sorted(times):
        if anchor is None or t >= anchor + length:
            anchor = t
        out[t] = anchor
    return [out[t] for t in times]


def leaders(spark, rows):
    df = spark.createDataFrame(
        [(z, d, at((2024, 5, 6), t), c) for z, d, t, c in rows],
        "id_zone bigint, driver string, session_created_at timestamp, count int",
    )
    return sorted(
        (r.id_zone, r.driver, hms(r.session_created_at), r["count"])
        for r in ranking.top_driver_per_zone(df).collect()
    )


def test_single_best_session_not_driver_total(spark):
    rows = [(70, "ida", "05:00:00", 6), (70, "jon", "04:00:00", 5), (70, "jon", "05:30:00", 5), (71, "jon", "07:00:00", 1)]
    assert leaders(spark, rows) == [(70, "ida", "05:00:00", 6), (71, "jon", "07:00:00", 1)]


def test_driver_ties_compare_as_strings_then_earliest(spark):
    rows = [(3, "9", "10:00:00", 4), (3, "10", "09:00:00", 4), (4, "b", "10:00:00", 2), (4, "B", "09:00:00", 2),
            (5, "x", "11:00:00", 3), (5, "x", "10:30:00", 3)]
    assert leaders(spark, rows) == [(3, "9", "10:00:00", 4), (4, "b", "10:00:00", 2), (5, "x", "10:30:00", 3)]


def test_leader_input_is_checked(spark):
    bad = spark.createDataFrame([(1, "a", "x", 1)], "id_zone bigint, driver string, session_created_at string, count int")
    with pytest.raises(ValueError):
        ranking.top_driver_per_zone(bad)


def test_dwell_quantiles_from_visits(spark):
    from zonepulse.operators.tracks import zone_dwell_quantiles

    rows = [("a", 7, 60.0), ("b", 7, 120.0), ("a", 7, 0.0), ("c", 8, 30.0)]
    visits = spark.createDataFrame(rows, "driver string, id_zone bigint, dwell_seconds double")
    got = {r.id_zone: r for r in zone_dwell_quantiles(visits).collect()}
    assert (got[7].n_visits, got[7].n_drivers, got[7].total_dwell_seconds, got[7].p50_dwell_seconds) == (3, 2, 180.0, 60.0)
    assert got[8].p99_dwell_seconds == 30.0


def test_shift_report_adds_up_shifts(spark):
    from zonepulse.operators.tracks import driver_shift_report, session_gap_sessions

    rows = [("A", "08:00:00", 1), ("A", "08:05:00", 1), ("A", "09:00:00", 2), ("A", "09:20:00", 2), ("B", "23:50:00", 1)]
    shifts = session_gap_sessions(zoned(spark, (2024, 3, 4), rows))
    got = {(r.driver, str(r.day)): r for r in driver_shift_report(shifts).collect()}
    a = got[("A", "2024-03-04")]
    assert (a.n_shifts, a.active_seconds, a.n_pings, a.n_sessions) == (2, 1500.0, 4, 3)
    assert got[("B", "2024-03-04")].n_shifts == 1
