"""Planar geometry as Spark column expressions.

Coordinates are degrees with x = longitude and y = latitude. Which side of a
line a point lies on is decided exactly, with no tolerance: where rounding
could hide the sign of a cross product, it is added up without rounding.

Rings are arrays of ``struct<lat, lng>`` that repeat the first vertex at the
end; ``ring_edges`` turns one into an array of edges once, so per-point tests
walk precomputed edges with a single ``aggregate`` pass and no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
INF = float("inf")


def finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def ring_edges(polygon: Column) -> Column:
    """Edges between consecutive vertices: ``array<struct<i, ax, ay, cx, cy>>``.

    ``i`` is the 0-based position of the edge's first vertex in the ring.
    """
    n = F.size(polygon)
    return F.when(
        n >= 2,
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.struct(
                i.alias("i"),
                F.get(polygon, i)["lng"].alias("ax"),
                F.get(polygon, i)["lat"].alias("ay"),
                F.get(polygon, i + 1)["lng"].alias("cx"),
                F.get(polygon, i + 1)["lat"].alias("cy"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<i:int,ax:double,ay:double,cx:double,cy:double>>"))


def ring_bounds(polygon: Column) -> dict[str, Column]:
    lngs = F.transform(polygon, lambda v: v["lng"])
    lats = F.transform(polygon, lambda v: v["lat"])
    return {
        "minx": F.array_min(lngs),
        "maxx": F.array_max(lngs),
        "miny": F.array_min(lats),
        "maxy": F.array_max(lats),
    }


def cross(ax, ay, cx, cy, px, py) -> Column:
    """z of (c - a) x (p - a): positive when p is left of a -> c."""
    return (cx - ax) * (py - ay) - (cy - ay) * (px - ax)


def _exact_products(a: Column, b: Column) -> Column:
    """Products of two arrays of doubles, each as its rounded value and the error of that."""

    def halves(x):
        big = x * 134217729.0
        high = big - (big - x)
        return F.struct(x.alias("x"), high.alias("high"), (x - high).alias("low"))

    def both(f, g):
        product = f["x"] * g["x"]
        error = f["low"] * g["low"] - (((product - f["high"] * g["high"]) - f["low"] * g["high"]) - f["high"] * g["low"])
        return F.array(product, error)

    return F.flatten(F.zip_with(F.transform(a, halves), F.transform(b, halves), both))


def exact_sign(terms: Column) -> Column:
    """Sign (-1.0, 0.0 or 1.0) of the sum of an array of doubles, as if added without rounding.

    The sum is kept as a list of doubles of growing size that don't overlap, so
    the last one other than zero has its sign.
    """
    none = F.array().cast("array<double>")

    def add(parts, term):
        def step(acc, x):
            total = acc["q"] + x
            rest = total - acc["q"]
            error = (acc["q"] - (total - rest)) + (x - rest)
            kept = F.when(error != 0, F.concat(acc["parts"], F.array(error))).otherwise(acc["parts"])
            return F.struct(total.alias("q"), kept.alias("parts"))

        start = F.struct(term.alias("q"), none.alias("parts"))
        return F.aggregate(parts, start, step, lambda acc: F.concat(acc["parts"], F.array(acc["q"])))

    return F.aggregate(F.aggregate(terms, none, add), F.lit(0.0), lambda sign, x: F.when(x != 0, F.signum(x)).otherwise(sign))


def on_grid(*coordinates) -> Column:
    """All coordinates are multiples of 2^-16 up to 512, so that products of their differences are exact."""
    steps = [c * 65536 for c in coordinates]
    if len(steps) > 2:
        return F.forall(F.array(*steps), lambda c: (F.abs(c) <= 2.0**25) & (F.rint(c) == c))
    (x, y) = steps
    return (F.rint(x) == x) & (F.rint(y) == y) & (F.abs(x) <= 2.0**25) & (F.abs(y) <= 2.0**25)


# A rounded cross product this many times its terms' size or less may have the wrong sign.
_DOUBT = 3.4e-16


def _side(left: Column, right: Column, ax, ay, cx, cy, px, py) -> Column:
    """Sign of ``left - right``, the two products of the cross product of a -> c and a -> p."""
    apart = left - right
    doubt = (F.abs(left) + F.abs(right)) * _DOUBT
    exact = exact_sign(_exact_products(F.array(cx, -cx, -ax, -cy, cy, ay), F.array(py, ay, py, px, ax, px)))
    near = F.when(F.isnan(apart), 1.0).when(on_grid(px, py, ax, ay, cx, cy), F.signum(apart)).otherwise(exact)
    return F.when(F.abs(apart) > doubt, F.signum(apart)).otherwise(near)


def turn(ax, ay, cx, cy, px, py) -> Column:
    """1.0 if p lies left of a -> c, -1.0 if right, 0.0 if exactly on the line.

    The rounded cross product settles all but points very near the line, and also these
    on the grid of ``on_grid``.
    """
    products = F.array(F.struct(((cx - ax) * (py - ay)).alias("left"), ((cy - ay) * (px - ax)).alias("right")))
    return F.get(F.transform(products, lambda p: _side(p["left"], p["right"], ax, ay, cx, cy, px, py)), 0)


def _in_edge_box(e, px, py) -> Column:
    return (
        (px >= F.least(e["ax"], e["cx"]))
        & (px <= F.greatest(e["ax"], e["cx"]))
        & (py >= F.least(e["ay"], e["cy"]))
        & (py <= F.greatest(e["ay"], e["cy"]))
    )


def _edge_turn(e, px, py) -> Column:
    return turn(e["ax"], e["ay"], e["cx"], e["cy"], px, py)


def point_status(edges: Column, px: Column, py: Column, plain: bool = False) -> Column:
    """``struct<on: boolean, odd: boolean>`` of a point against a ring's edges.

    ``on``: the point lies on some edge, endpoints included. ``odd``: a ray
    toward increasing x crosses an odd number of edges, counting an edge when
    exactly one endpoint lies above the point and the crossing is strictly
    east of it (the half-open rule, so vertices are never counted twice).
    The point is strictly inside when ``odd and not on``. ``plain`` uses rounded
    products, for coordinates that are ``on_grid`` and for points well off all edges.
    """
    side = (lambda e: cross(e["ax"], e["ay"], e["cx"], e["cy"], px, py)) if plain else (lambda e: _edge_turn(e, px, py))
    level = F.filter(edges, lambda e: (F.least(e["ay"], e["cy"]) <= py) & (F.greatest(e["ay"], e["cy"]) >= py))
    sides = F.transform(level, lambda e: F.struct(e.alias("e"), side(e).alias("side")))

    def step(acc, s):
        e = s["e"]
        crosses = ((e["ay"] > py) != (e["cy"] > py)) & ((s["side"] > 0) == (e["cy"] > e["ay"]))
        on = (s["side"] == 0) & (px >= F.least(e["ax"], e["cx"])) & (px <= F.greatest(e["ax"], e["cx"]))
        return F.struct((acc["on"] | on).alias("on"), (acc["odd"] != crosses).alias("odd"))

    init = F.struct(F.lit(False).alias("on"), F.lit(False).alias("odd"))
    return F.aggregate(sides, init, step)


def segment_distance(edges: Column, px: Column, py: Column) -> Column:
    """Least planar distance from a point to any edge; exactly 0 on the boundary."""

    def dist(e):
        dx = e["cx"] - e["ax"]
        dy = e["cy"] - e["ay"]
        len2 = dx * dx + dy * dy
        t = F.when(len2 > 0, ((px - e["ax"]) * dx + (py - e["ay"]) * dy) / len2).otherwise(0.0)
        t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
        qx = e["ax"] + t * dx
        qy = e["ay"] + t * dy
        return F.when(_in_edge_box(e, px, py) & (_edge_turn(e, px, py) == 0), F.lit(0.0)).otherwise(
            F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))
        )

    return F.array_min(F.transform(edges, dist))


def segment_contact(p1x, p1y, q1x, q1y, e) -> Column:
    """'cross', 'touch' or null for segment p1 -> q1 against edge struct ``e``.

    'cross' when each segment's endpoints lie strictly on opposite sides of
    the other's line; 'touch' when the closed segments share a point
    otherwise; null when they are disjoint.
    """
    o1 = turn(p1x, p1y, q1x, q1y, e["ax"], e["ay"])
    o2 = turn(p1x, p1y, q1x, q1y, e["cx"], e["cy"])
    o3 = _edge_turn(e, p1x, p1y)
    o4 = _edge_turn(e, q1x, q1y)
    colinear = (o1 == 0) & (o2 == 0) & (o3 == 0) & (o4 == 0)
    boxes_meet = (
        (F.greatest(F.least(p1x, q1x), F.least(e["ax"], e["cx"])) <= F.least(F.greatest(p1x, q1x), F.greatest(e["ax"], e["cx"])))
        & (F.greatest(F.least(p1y, q1y), F.least(e["ay"], e["cy"])) <= F.least(F.greatest(p1y, q1y), F.greatest(e["ay"], e["cy"])))
    )
    meet = F.when(colinear, boxes_meet).otherwise((o1 * o2 <= 0) & (o3 * o4 <= 0))
    return F.when((o1 * o2 < 0) & (o3 * o4 < 0), F.lit("cross")).when(meet, F.lit("touch"))


def clearly_beside(p1x, p1y, q1x, q1y, e) -> Column:
    """Whether rounded products settle that p1 and q1 lie on the same side of the line through edge ``e``.

    Such a segment doesn't touch the edge. This is plain arithmetic, so it
    spares most pairs the exact test.
    """

    def products(px, py):
        left, right = (e["cx"] - e["ax"]) * (py - e["ay"]), (e["cy"] - e["ay"]) * (px - e["ax"])
        return left - right, (F.abs(left) + F.abs(right)) * _DOUBT

    (p, p_doubt), (q, q_doubt) = products(p1x, p1y), products(q1x, q1y)
    known = ~F.isnan(p) & ~F.isnan(q)
    return known & (((p > p_doubt) & (q > q_doubt)) | ((p < -p_doubt) & (q < -q_doubt)))


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance on a sphere of radius 6371.0088 km."""
    lat1, lng1, lat2, lng2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lng1, lat2, lng2))
    r = math.pi / 180.0
    dlat = (lat2 - lat1) * r
    dlng = (lng2 - lng1) * r
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1 * r) * F.cos(lat2 * r) * F.pow(F.sin(dlng / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def winding_sign(polygon: Column) -> Column:
    """1.0 for a counterclockwise ring, -1.0 for a clockwise one, 0.0 without area; exact."""
    n = F.size(polygon)
    lngs, lats = F.transform(polygon, lambda v: v["lng"]), F.transform(polygon, lambda v: v["lat"])
    first, after = (lambda c: F.slice(c, F.lit(1), n - 1)), (lambda c: F.slice(c, F.lit(2), n - 1))
    products = _exact_products(F.concat(first(lngs), F.transform(after(lngs), lambda x: -x)), F.concat(after(lats), first(lats)))
    return exact_sign(products)


def shoelace_area(polygon: Column) -> Column:
    """Half the shoelace sum over consecutive vertex pairs, x = lng, y = lat."""
    n = F.size(polygon)
    terms = F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.get(polygon, i)["lng"] * F.get(polygon, i + 1)["lat"]
        - F.get(polygon, i + 1)["lng"] * F.get(polygon, i)["lat"],
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2
