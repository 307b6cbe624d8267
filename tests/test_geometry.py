"""Containment, boundary and crossing rules on small hand-made rings."""

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from zonepulse.functions.geometry import exact_sign
from zonepulse.operators import spatial
from zonepulse.operators.cleaning import zone_audit

T0 = dt.datetime(2024, 3, 4, 12, 0, tzinfo=dt.timezone.utc)


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"lat": float(a), "lng": float(b)} for a, b in pts]


def zones_df(spark, rows):
    return spark.createDataFrame(rows, "id_zone bigint, polygon array<struct<lat:double,lng:double>>")


def pings_df(spark, points):
    rows = [("d1", T0 + dt.timedelta(seconds=i), float(a), float(b)) for i, (a, b) in enumerate(points)]
    return spark.createDataFrame(rows, "driver string, timestamp timestamp, latitude double, longitude double")


SQUARE = ring((0, 0), (10, 0), (10, 10), (0, 10))

# (ring, point, expected): points are (latitude, longitude).
CASES = [
    (SQUARE, (20, 20), "exterior"),
    (SQUARE, (5, 5), "interior"),
    (SQUARE, (10, 0), "boundary"),
    (ring((-20, 0), (-10, 0), (-10, 10), (-20, 10)), (-15, 0), "boundary"),
    (ring((-20, 0), (-10, 0), (-20, 10)), (-15, 5), "boundary"),
    (ring((-20, 5), (-15, 0), (-10, 5), (-15, 10)), (-15, 5), "interior"),
    (ring((-20, 0), (-10, 5), (-20, 10)), (-25, 5), "exterior"),
    (ring((-5, 0), (5, 0), (5, 10), (-5, 10)), (2, 5), "interior"),
    (ring((-5, 0), (5, 0), (5, 10), (-5, 10)), (8, 5), "exterior"),
]


@pytest.mark.parametrize("polygon,point,expected", CASES)
def test_containment_cases(spark, polygon, point, expected):
    zones = zones_df(spark, [(1, polygon)])
    pings = pings_df(spark, [point])
    inside = spatial.zone_matches(pings, zones).count()
    on = spatial.boundary_pings(pings, zones).count()
    assert (inside, on) == {"interior": (1, 0), "boundary": (0, 1), "exterior": (0, 0)}[expected]


def test_winding_and_start_vertex_do_not_matter(spark):
    pts = [(1, 1), (1, 7), (3, 7), (3, 3), (7, 3), (7, 1)]
    variants = [ring(*pts), ring(*reversed(pts)), ring(*(pts[2:] + pts[:2]))]
    probes = [(2, 2), (2, 5), (5, 2), (5, 5), (1, 4), (3, 3), (0.5, 0.5), (6.5, 2.5)]
    answers = []
    for i, v in enumerate(variants):
        z = zones_df(spark, [(i, v)])
        p = pings_df(spark, probes)
        answers.append(sorted((r.latitude, r.longitude) for r in spatial.zone_matches(p, z).collect()))
    assert answers[0] == answers[1] == answers[2]
    assert (5.0, 5.0) not in answers[0] and (2.0, 2.0) in answers[0]


def test_largest_id_wins_and_boundary_of_one_zone_maps_to_another(spark):
    zones = zones_df(spark, [(7, SQUARE), (101, ring((-5, -5), (20, -5), (20, 20), (-5, 20)))])
    pings = pings_df(spark, [(5, 5), (10, 5), (30, 30)])
    got = sorted((r.latitude, r.id_zone) for r in spatial.map_to_zone(pings, zones).collect())
    assert got == [(5.0, 101), (10.0, 101)]


def test_nan_and_infinite_pings_match_nothing_and_duplicates_repeat(spark):
    zones = zones_df(spark, [(1, SQUARE)])
    pings = pings_df(spark, [(float("nan"), 5), (5, float("inf")), (5, 5), (5, 5)])
    assert spatial.map_to_zone(pings, zones).count() == 2
    assert spatial.zone_matches(pings, zones).count() == 2


def test_dirty_rings_are_dropped(spark):
    rows = [
        (1, SQUARE),
        (2, SQUARE[:-1]),
        (3, []),
        (4, None),
        (5, [{"lat": 0.0, "lng": 0.0}, {"lat": 0.0, "lng": 0.0}]),
        (6, [{"lat": 0.0, "lng": 0.0}, None, {"lat": 1.0, "lng": 1.0}, {"lat": 0.0, "lng": 0.0}]),
        (-7, ring((0, 0), (0, 1), (1, 1))),
    ]
    audit = {r.id_zone: r for r in zone_audit(zones_df(spark, rows)).collect()}
    assert [k for k, r in sorted(audit.items()) if r.valid] == [-7, 1]
    assert audit[1].winding == "cw" and audit[-7].winding == "ccw"
    assert audit[3].n_vertices == 0 and audit[4].n_vertices == 0 and not audit[2].closed


def test_large_zone_over_small_ones(spark):
    big = ring((-40, -40), (40, -40), (40, 40), (-40, 40))
    small = [(100 + i, ring((i, 0), (i + 0.25, 0), (i + 0.25, 0.25), (i, 0.25))) for i in range(20)]
    zones = zones_df(spark, [(1, big)] + small)
    pings = pings_df(spark, [(i + 0.125, 0.125) for i in range(20)] + [(30, 30)])
    got = sorted(r.id_zone for r in spatial.map_to_zone(pings, zones).collect())
    assert got == [1] + [100 + i for i in range(20)]


def test_leg_crossings(spark):
    zones = zones_df(spark, [(1, SQUARE)])
    rows = [
        ("a", T0, 5.0, -5.0),
        ("a", T0 + dt.timedelta(seconds=10), 5.0, 5.0),
        ("a", T0 + dt.timedelta(seconds=20), 10.0, 5.0),
        ("a", T0 + dt.timedelta(seconds=30), 12.0, 5.0),
    ]
    pings = spark.createDataFrame(rows, "driver string, timestamp timestamp, latitude double, longitude double")
    from zonepulse.operators.tracks import boundary_crossings

    got = sorted((r.from_ts.second, r.edge_index, r.kind) for r in boundary_crossings(pings, zones).collect())
    # The first leg crosses the x = 0 edge properly; the next ones touch the y = 10 edge.
    assert [k for _, _, k in got].count("cross") == 1
    assert [k for _, _, k in got].count("touch") == 2


def test_sides_are_exact_for_decimal_coordinates(spark):
    """Triangles and points with one decimal, which doubles can't hold exactly."""
    rng = random.Random(5)
    near = lambda: (rng.randint(-60, 60) / 10, rng.randint(-60, 60) / 10)
    shapes = [ring(near(), near(), near()) for _ in range(40)] + [ring((0.4, 2.7), (6.0, 4.1), (0.0, 4.5))]
    points = [(lat / 10, lng / 10) for lat in range(-60, 62, 3) for lng in range(-60, 61, 3)] + [(2.0, 3.1)]
    zones, pings = zones_df(spark, list(enumerate(shapes))), pings_df(spark, points)
    place = lambda r: (r.id_zone, r.latitude, r.longitude)
    want_in, want_on = set(), set()
    for i, shape in enumerate(shapes):
        v = [(Fraction(p["lng"]), Fraction(p["lat"])) for p in shape]
        for lat, lng in points:
            x, y = Fraction(lng), Fraction(lat)
            sides = [(cx - ax) * (y - ay) - (cy - ay) * (x - ax) for (ax, ay), (cx, cy) in zip(v, v[1:])]
            within = [min(a[0], c[0]) <= x <= max(a[0], c[0]) and min(a[1], c[1]) <= y <= max(a[1], c[1]) for a, c in zip(v, v[1:])]
            if any(s == 0 and w for s, w in zip(sides, within)):
                want_on.add((i, lat, lng))
            elif all(s > 0 for s in sides) or all(s < 0 for s in sides):
                want_in.add((i, lat, lng))
    assert {place(r) for r in spatial.zone_matches(pings, zones).collect()} == want_in
    assert {place(r) for r in spatial.boundary_pings(pings, zones).collect()} == want_on
    assert (40, 2.0, 3.1) not in want_on and len(want_on) > 10


def test_exact_sums_of_doubles(spark):
    rng = random.Random(6)
    rows = [[rng.choice([1, -1]) * rng.random() * 2.0 ** rng.randint(-60, 60) for _ in range(6)] for _ in range(200)]
    rows = [r + [-x for x in r[: rng.randint(0, 6)]] + [rng.choice([0.0, 1e-40, -1e-40])] for r in rows]
    found = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, r array<double>").select("i", exact_sign(F.col("r")).alias("s"))
    for i, s in found.collect():
        total = sum(map(Fraction, rows[i]))
        assert s == (total > 0) - (total < 0)
