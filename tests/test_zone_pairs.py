"""Overlap areas and shared boundaries of hand-made rings."""

import pytest

from zonepulse.operators import zone_pairs


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"lat": float(a), "lng": float(b)} for a, b in pts]


def zones_df(spark, rows):
    return spark.createDataFrame(rows, "id_zone bigint, polygon array<struct<lat:double,lng:double>>")


SQ = ring((0, 0), (0, 4), (4, 4), (4, 0))


@pytest.mark.parametrize(
    "other,area",
    [
        (ring((2, 2), (2, 6), (6, 6), (6, 2)), 4.0),
        (ring((4, 0), (4, 4), (8, 4), (8, 0)), 0.0),
        (ring((1, 1), (1, 3), (3, 3), (3, 1)), 4.0),
        (ring((0, 0), (0, 4), (4, 0)), 8.0),
        (ring((-1, -1), (-1, 5), (5, 5), (2, 2), (5, -1)), 16.0 - 4.0),
    ],
)
def test_overlap_area(other, area):
    assert zone_pairs.overlap_area(SQ, other) == pytest.approx(area)
    assert zone_pairs.overlap_area(other, SQ) == pytest.approx(area)


def test_bow_tie_counts_both_lobes():
    bow = ring((0, 0), (4, 4), (4, 0), (0, 4))
    assert zone_pairs.overlap_area(SQ, bow) == pytest.approx(8.0)


def test_overlaps_and_adjacency_tables(spark):
    zones = zones_df(
        spark,
        [
            (1, SQ),
            (2, ring((0, 4), (0, 8), (4, 8), (4, 4))),
            (3, ring((2, 2), (2, 6), (6, 6), (6, 2))),
            (4, ring((4, 4), (4, 5), (5, 5), (5, 4))),
            (1, ring((10, 10), (10, 11), (11, 11))),
            (3, ring((2, 2), (2, 6), (6, 6), (6, 2))),
        ],
    )
    over = {(r.zone_a, r.zone_b): round(r.overlap_area, 9) for r in zone_pairs.zone_overlaps(zones).collect()}
    assert over == {(1, 3): 4.0, (2, 3): 4.0, (3, 4): 1.0}
    adj = {(r.zone_a, r.zone_b): round(r.shared_length, 9) for r in zone_pairs.zone_adjacency(zones).collect()}
    assert adj[(1, 2)] == 4.0
    assert (1, 4) not in adj
