"""Results that must not depend on how large, long or far away a value is."""

import math
import os

import numpy as np
import pytest

from zonepulse.operators import cleaning, graph, spatial
from zonepulse.plans.tables import table


def ring(*points):
    return [(float(lat), float(lng)) for lat, lng in points]


ZONE = "id_zone long, polygon array<struct<lat:double,lng:double>>"


def edge_distance(x, y, a, b):
    (ay, ax), (by, bx) = a, b
    length = (bx - ax) ** 2 + (by - ay) ** 2
    t = 0.0 if length == 0 else min(1.0, max(0.0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length))
    return math.hypot(x - ax - t * (bx - ax), y - ay - t * (by - ay))


def test_nearest_zone_matches_all_distances(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    pings, zones = table(spark, root, "pings"), table(spark, root, "zones")
    rings = [(r.id_zone, [tuple(p) for p in r.polygon]) for r in cleaning.valid_zones(zones).collect()]
    placed = spatial.assign_zone(cleaning.clean_pings(pings), zones).where("id_zone is null").select("latitude", "longitude")
    want = {}
    for y, x in {tuple(r) for r in placed.collect()}:  # every distinct position
        if math.isfinite(x) and math.isfinite(y):
            distances = [(min(edge_distance(x, y, a, b) for a, b in zip(p, p[1:])), i) for i, p in rings]
            if (least := min(distances)[0]) <= 0.018:
                want[y, x] = (max(i for d, i in distances if d <= least + 1e-12), least)
    got = spatial.nearest_zone_for_unzoned(pings, zones).collect()
    assert {(r.latitude, r.longitude) for r in got} == set(want) and len(want) > 50
    for r in got:
        own, d = want[r.latitude, r.longitude]
        assert r.distance_deg == pytest.approx(d, abs=1e-12) and r.id_zone == own


def test_zones_of_any_size_and_tables_of_positions_only(spark):
    far = 1e15
    zones = spark.createDataFrame(
        [(1, ring((0, 0), (0, 1), (1, 1), (1, 0), (0, 0))), (2, ring((far, far), (far, 2 * far), (2 * far, 2 * far), (2 * far, far), (far, far)))],
        ZONE,
    )
    points = spark.createDataFrame([(0.5, 0.5, "a"), (1.5 * far, 1.5 * far, "b"), (5.0, 5.0, "c"), (None, 0.5, "d")], "latitude double, longitude double, note string")
    assert {(r.note, r.id_zone) for r in spatial.map_to_zone(points, zones).collect()} == {("a", 1), ("b", 2)}


def test_legs_of_any_length_meet_zone_edges(spark):
    zones = spark.createDataFrame([(i, ring((i, 0), (i, 0.5), (i + 0.5, 0.5), (i + 0.5, 0), (i, 0))) for i in range(-3, 4)], ZONE)
    legs = spark.createDataFrame([("near", 0.25, -0.1, 0.25, 0.1), ("all", 0.25, -1e9, 0.25, 1e9), ("past", 9.0, -90.0, 9.0, 90.0)], "leg string, x0 double, y0 double, x1 double, y1 double")
    found = spatial.segment_zone_edges(legs, zones)
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
    rows = [(r.leg, r.id_zone) for r in found.collect()]
    assert sorted(rows) == sorted([("near", 0)] + [("all", i) for i in range(-3, 4) for _ in range(2)])


LONG = "x" * 100_000
REASONS = [
    (",2024-03-05T12:24:25Z,1,2", "driver"),
    (",2024-03-05T12:24:25Z,1", "field_count"),
    (",2024-03-05T12:24:25Z,1,2,3", "field_count"),
    (f'"{LONG}",2024-03-05T12:24:25Z,1,2', None),
    (f'"{LONG},2024-03-05T12:24:25Z,1,2', "field_count"),
    ('"' + '""' * 50_000 + '",2024-03-05T12:24:25Z,1,2', None),
    ("," * 100_000, "field_count"),
]


def test_pagerank_with_dangling_zones_matches_power_iteration(spark):
    moves = [(1, 2, 3), (2, 3, 1), (2, 1, 1), (4, 1, 2), (3, 5, 7)]  # zone 5 has no way out
    n, p = 5, np.zeros((5, 5))
    for a, b, w in moves:
        p[a - 1, b - 1] = w
    sums = p.sum(axis=1, keepdims=True)
    p = np.where(sums > 0, p / np.where(sums > 0, sums, 1), 1 / n)
    rank = np.full(n, 1 / n)
    for _ in range(300):
        rank = 0.15 / n + 0.85 * rank @ p
    got = graph.zone_pagerank(spark, spark.createDataFrame(moves, "from_zone long, to_zone long, n_moves long")).collect()
    assert np.allclose([r.rank for r in sorted(got)], rank, atol=1e-9)
