"""Relations between zone rings: shared boundary stretches and overlapping interiors.

Candidate pairs come from an equi-join of the rings' bounding-box cells on a
power-of-two grid as coarse as the largest ring, so every ring covers at
most 2 x 2 cells; each pair is kept only in the cell holding the low corner
of the two boxes' overlap, so no pair appears twice. The zone table is
configuration, so the pairs are bounded by it, not by the pings.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonepulse.functions.geometry import finite, ring_bounds, ring_edges, turn
from zonepulse.operators.cleaning import valid_zones


def candidate_pairs(zones: DataFrame) -> DataFrame:
    """Pairs (a, b) of valid zone rows with different ids, a < b, whose boxes meet."""
    b = ring_bounds(F.col("polygon"))
    # A zone row repeated exactly is one ring, not two.
    rows = valid_zones(zones).dropDuplicates(["id_zone", "polygon"]).select(
        "id_zone", "polygon",
        b["minx"].alias("minx"), b["maxx"].alias("maxx"), b["miny"].alias("miny"), b["maxy"].alias("maxy"),
    ).filter(finite(F.col("minx")) & finite(F.col("maxx")) & finite(F.col("miny")) & finite(F.col("maxy")))
    widest = rows.agg(F.max(F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny")))).first()[0]
    size = 2.0 ** math.ceil(math.log2(widest)) if widest and widest > 0 else 1.0
    cells = rows.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("minx") / size), F.floor(F.col("maxx") / size))).alias("cx"),
    ).select("*", F.explode(F.sequence(F.floor(F.col("miny") / size), F.floor(F.col("maxy") / size))).alias("cy"))
    a = cells.alias("a")
    c = cells.alias("b")
    cond = (
        (F.col("a.cx") == F.col("b.cx"))
        & (F.col("a.cy") == F.col("b.cy"))
        & (F.col("a.id_zone") < F.col("b.id_zone"))
        & (F.col("a.minx") <= F.col("b.maxx")) & (F.col("b.minx") <= F.col("a.maxx"))
        & (F.col("a.miny") <= F.col("b.maxy")) & (F.col("b.miny") <= F.col("a.maxy"))
        & (F.floor(F.greatest("a.minx", "b.minx") / size) == F.col("a.cx"))
        & (F.floor(F.greatest("a.miny", "b.miny") / size) == F.col("a.cy"))
    )
    return a.join(c, cond).select(
        F.col("a.id_zone").alias("zone_a"), F.col("a.polygon").alias("ring_a"),
        F.col("b.id_zone").alias("zone_b"), F.col("b.polygon").alias("ring_b"),
    )


def zone_adjacency(zones: DataFrame) -> DataFrame:
    """Pairs of zones whose rings share boundary stretches of positive length, with the total length."""
    pairs = candidate_pairs(zones)
    ea = pairs.select("zone_a", "zone_b", "ring_b", F.explode(ring_edges(F.col("ring_a"))).alias("e"))
    eb = ea.select("zone_a", "zone_b", "e", F.explode(ring_edges(F.col("ring_b"))).alias("f"))
    e, f = F.col("e"), F.col("f")
    dx, dy = e["cx"] - e["ax"], e["cy"] - e["ay"]
    colinear = (
        ((dx != 0) | (dy != 0))
        & (turn(e["ax"], e["ay"], e["cx"], e["cy"], f["ax"], f["ay"]) == 0)
        & (turn(e["ax"], e["ay"], e["cx"], e["cy"], f["cx"], f["cy"]) == 0)
    )
    along_x = F.abs(dx) >= F.abs(dy)

    def proj(p, q):
        return F.when(along_x, p).otherwise(q)

    lo = F.greatest(
        F.least(proj(e["ax"], e["ay"]), proj(e["cx"], e["cy"])), F.least(proj(f["ax"], f["ay"]), proj(f["cx"], f["cy"]))
    )
    hi = F.least(
        F.greatest(proj(e["ax"], e["ay"]), proj(e["cx"], e["cy"])), F.greatest(proj(f["ax"], f["ay"]), proj(f["cx"], f["cy"]))
    )
    span = F.when(along_x, F.abs(dx)).otherwise(F.abs(dy))
    length = (hi - lo) * F.sqrt(dx * dx + dy * dy) / span
    shared = eb.filter(colinear & (hi > lo)).select("zone_a", "zone_b", length.alias("len"))
    return shared.groupBy("zone_a", "zone_b").agg(F.sum("len").alias("shared_length"))


def make_overlap_area():
    """The overlap-area function; built in a closure so Spark ships it to workers by value."""

    def _ring_edges_py(ring):
        pts = [(v["lng"], v["lat"]) for v in ring]
        return [(pts[i][0], pts[i][1], pts[i + 1][0], pts[i + 1][1]) for i in range(len(pts) - 1)]

    def _crossing_ys(edges):
        ys = set()
        for i in range(len(edges)):
            ax, ay, cx, cy = edges[i]
            for j in range(i + 1, len(edges)):
                px, py, qx, qy = edges[j]
                d = (cx - ax) * (qy - py) - (cy - ay) * (qx - px)
                if d == 0:
                    continue
                t = ((px - ax) * (qy - py) - (py - ay) * (qx - px)) / d
                u = ((px - ax) * (cy - ay) - (py - ay) * (cx - ax)) / d
                if 0 < t < 1 and 0 < u < 1:
                    ys.add(ay + t * (cy - ay))
        return ys

    def _intervals(edges, y):
        xs = sorted(ax + (y - ay) * (cx - ax) / (cy - ay) for ax, ay, cx, cy in edges if (ay > y) != (cy > y))
        return [(xs[i], xs[i + 1]) for i in range(0, len(xs) - 1, 2)]

    def _meet_length(a, b):
        i = j = 0
        total = 0.0
        while i < len(a) and j < len(b):
            lo, hi = max(a[i][0], b[j][0]), min(a[i][1], b[j][1])
            if hi > lo:
                total += hi - lo
            if a[i][1] < b[j][1]:
                i += 1
            else:
                j += 1
        return total

    def overlap_area(ring_a, ring_b) -> float:
        """Area of the intersection of two even-odd ring interiors (slab decomposition).

        Between consecutive breakpoints (vertex heights and edge crossings,
        within and across the rings) the crossing order is fixed, so the length
        of the intersection is linear in y and its value at mid-height times the
        slab height is exact up to rounding.
        """
        ea, eb = _ring_edges_py(ring_a), _ring_edges_py(ring_b)
        ys = {e[1] for e in ea + eb} | {e[3] for e in ea + eb} | _crossing_ys(ea + eb)
        ys = sorted(ys)
        area = 0.0
        for y0, y1 in zip(ys, ys[1:]):
            if y1 <= y0:
                continue
            ym = (y0 + y1) / 2
            area += _meet_length(_intervals(ea, ym), _intervals(eb, ym)) * (y1 - y0)
        return area

    return overlap_area


overlap_area = make_overlap_area()


def zone_overlaps(zones: DataFrame) -> DataFrame:
    """Pairs of zones (different ids) whose interiors overlap with positive area."""
    pairs = candidate_pairs(zones)
    area_of = make_overlap_area()

    def areas(batches):
        import pandas as pd

        for pdf in batches:
            out = [area_of(list(a), list(b)) for a, b in zip(pdf["ring_a"], pdf["ring_b"])]
            yield pd.DataFrame({"zone_a": pdf["zone_a"], "zone_b": pdf["zone_b"], "overlap_area": out})

    schema = T.StructType(
        [
            T.StructField("zone_a", T.LongType()),
            T.StructField("zone_b", T.LongType()),
            T.StructField("overlap_area", T.DoubleType()),
        ]
    )
    measured = pairs.mapInPandas(areas, schema).filter(F.col("overlap_area") > 0)
    return measured.groupBy("zone_a", "zone_b").agg(F.sum("overlap_area").alias("overlap_area"))
