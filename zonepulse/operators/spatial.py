"""Point-in-zone joins over a grid index of the zone rings.

Spark has no spatial join, so each zone ring is indexed by the grid cells its
bounding box covers, and every ping is equi-joined to its own cell. A zone is
indexed at the smallest grid level whose cells are big enough that the zone
covers at most ``max_axis_cells`` cells per axis, so one huge zone never
explodes into millions of cells; zones with infinite coordinates sit in one
global cell that every ping sees. A ping joins one cell row per level present
(usually one or two), each holding the array of candidate zones, so no ping
id, no shuffle of the ping side and no regrouping is needed: repeated ping
rows stay repeated and counts are preserved.

The zone table is configuration (hundreds of rows, not growing with the
pings), and the index size is measured before it is broadcast; above
``broadcast_bytes`` the joins fall back to ordinary shuffle joins on the cell
key, where adaptive execution splits skewed cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.geometry import (
    clearly_beside,
    cross,
    finite,
    on_grid,
    point_status,
    ring_bounds,
    ring_edges,
    segment_contact,
    segment_distance,
)
from zonepulse.functions.rows import keep_where
from zonepulse.functions.timecols import micros
from zonepulse.operators.cleaning import clean_pings, finite_position, valid_zones
from zonepulse.schemas import PING_SPEC, ZONE_SPEC, require
from zonepulse.session import materialize, source_files

GLOBAL_LEVEL = -1
# Cell numbers of coordinates beyond this magnitude would not fit a long. Zones
# that reach past it lie at the global level, where every ping is tested.
FARTHEST_CELL = 1.0e12
# Doublings of a cell that hold any segment.
MOST_DOUBLINGS = 64
# Cells are powers of two in degrees, never finer than this.
FINEST_CELL = 2.0**-20


@dataclass
class ZoneIndex:
    """Grid index of zone rings.

    ``cells`` has ``level, cx, cy`` and, per cell, ``inner`` (ids of zone rows
    whose interior holds the whole cell), ``cands`` (zone rows whose ring
    passes through the cell, with their edges) and ``cand_max`` (the largest
    id among ``cands``). Cells a ring neither crosses nor covers are absent.
    """

    cells: DataFrame
    levels: list[int]
    base_cell: float
    broadcast: bool
    extra: list[str]

    def cell_size(self, level: int) -> float:
        return self.base_cell * (2.0**level)


def _zone_rows(zones: DataFrame, extra: list[str]) -> DataFrame:
    b = ring_bounds(F.col("polygon"))
    return zones.select(
        F.col("id_zone").cast("bigint").alias("id_zone"),
        *[F.col(c) for c in extra],
        ring_edges(F.col("polygon")).alias("edges"),
        F.forall(F.col("polygon"), lambda v: on_grid(v["lat"], v["lng"])).alias("on_grid"),
        b["minx"].alias("minx"),
        b["maxx"].alias("maxx"),
        b["miny"].alias("miny"),
        b["maxy"].alias("maxy"),
    )


def _power_of_two_below(x: float) -> float:
    return max(2.0 ** math.floor(math.log2(x)), FINEST_CELL) if x > 0 else 1.0 / 64


def _edge_meets_box(e, x0, y0, x1, y1) -> Column:
    """The closed edge shares a point with the closed box (separating axes)."""
    overlap = (
        (F.least(e["ax"], e["cx"]) <= x1)
        & (F.greatest(e["ax"], e["cx"]) >= x0)
        & (F.least(e["ay"], e["cy"]) <= y1)
        & (F.greatest(e["ay"], e["cy"]) >= y0)
    )
    sides = [
        F.signum(cross(e["ax"], e["ay"], e["cx"], e["cy"], x, y))
        for x, y in ((x0, y0), (x1, y0), (x0, y1), (x1, y1))
    ]
    all_pos = sides[0] > 0
    all_neg = sides[0] < 0
    for sd in sides[1:]:
        all_pos = all_pos & (sd > 0)
        all_neg = all_neg & (sd < 0)
    return overlap & ~all_pos & ~all_neg


def build_zone_index(
    zones: DataFrame,
    base_cell: float | None = None,
    max_axis_cells: int = 64,
    broadcast_bytes: int = 256 << 20,
    extra: list[str] | None = None,
    classify: bool = True,
) -> ZoneIndex:
    """Index valid zone rows by grid cell. ``zones`` must already be valid rings.

    Cell sizes are powers of two degrees (``base_cell`` times 2^level), so a
    point's cell ``floor(x / size)`` and every cell corner are exact. Each
    zone sits at the smallest level where it spans at most
    ``max_axis_cells`` cells per axis. With ``classify`` each covered cell is
    marked as crossed by the ring (the exact test is needed there) or wholly
    inside it (no test needed); cells wholly outside are dropped. Without it
    every cell of the zone's box is a candidate. ``extra`` names further zone
    columns carried into each candidate. Runs one small job over the zones.
    """
    extra = list(extra or [])
    rows = _zone_rows(zones, extra)
    bounded = F.lit(True)
    for side in ("minx", "maxx", "miny", "maxy"):
        bounded = bounded & finite(F.col(side)) & (F.abs(F.col(side)) < FARTHEST_CELL)
    extent = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"))
    # Binary exponent of the extent, computed once in Spark and used both for
    # the set of levels and for each row's level, so the two always agree.
    exponent = F.when(bounded & (extent > 0), F.floor(F.log2(extent)).cast("int"))
    rows = rows.withColumn("_e", exponent).withColumn("_bounded", bounded)
    stats = rows.agg(
        F.percentile_approx(F.when(F.col("_e").isNotNull(), extent), 0.5).alias("median"),
        F.collect_set("_e").alias("exponents"),
        F.max((~F.col("_bounded")).cast("int")).alias("unbounded"),
        # Each edge crosses at most two cells per cell of length it spans, so a
        # ring has at most min(A^2, 2 A edges) crossed cells, each holding
        # its edges; wholly covered cells hold one id.
        F.sum(
            F.least(F.lit(max_axis_cells**2), 2 * max_axis_cells * F.size("edges")) * (40 * F.size("edges") + 64)
            + F.lit(8 * max_axis_cells**2)
        ).alias("bytes"),
    ).first()
    if base_cell is None:
        med = stats["median"]
        base_cell = _power_of_two_below(float(med) / (max_axis_cells / 2)) if med else 1.0 / 64
    b = int(math.log2(base_cell))
    # A zone with extent below 2^(e+1) spans fewer than 2^(e+1-b-k) + 1 cells
    # per axis at level k; pick the smallest level keeping that under the cap.
    shift = b + max(int(math.log2(max(max_axis_cells - 1, 1))), 0) - 1

    def level_of(e: int) -> int:
        return max(0, e - shift)

    levels = sorted({level_of(e) for e in (stats["exponents"] or [])} | ({GLOBAL_LEVEL} if stats["unbounded"] else set()))
    est_bytes = int(stats["bytes"] or 0)
    level = F.when(~F.col("_bounded"), F.lit(GLOBAL_LEVEL)).when(
        F.col("_e").isNull(), F.lit(0)
    ).otherwise(F.greatest(F.lit(0), F.col("_e") - shift)).cast("int")
    leveled = rows.withColumn("level", level).withColumn(
        "_s", F.lit(base_cell) * F.pow(F.lit(2.0), F.col("level").cast("double"))
    )
    glob = F.col("level") == GLOBAL_LEVEL
    zero = F.array(F.lit(0).cast("bigint"))
    spans = leveled.select(
        "*",
        F.when(glob, zero).otherwise(F.sequence(F.floor(F.col("minx") / F.col("_s")), F.floor(F.col("maxx") / F.col("_s")))).alias("xs"),
        F.when(glob, zero).otherwise(F.sequence(F.floor(F.col("miny") / F.col("_s")), F.floor(F.col("maxy") / F.col("_s")))).alias("ys"),
    )
    cells = spans.select("*", F.explode("xs").alias("cx")).select("*", F.explode("ys").alias("cy"))
    if classify:
        s = F.col("_s")
        # The box is widened by a hair so rounding can only add crossed cells.
        pad = s * 1e-9
        x0 = F.col("cx") * s - pad
        x1 = (F.col("cx") + 1) * s + pad
        y0 = F.col("cy") * s - pad
        y1 = (F.col("cy") + 1) * s + pad
        crossed = glob | F.exists("edges", lambda e: _edge_meets_box(e, x0, y0, x1, y1))
        centre = point_status(F.col("edges"), (F.col("cx") + 0.5) * s, (F.col("cy") + 0.5) * s, plain=True)
        kind = F.when(crossed, F.lit("edge")).when(centre["odd"] & ~centre["on"], F.lit("inner"))
    else:
        kind = F.lit("edge")
    cand = F.struct("id_zone", *extra, "minx", "maxx", "miny", "maxy", "edges", "on_grid")
    marked = cells.select("level", "cx", "cy", "id_zone", cand.alias("cand"), kind.alias("kind")).filter(
        F.col("kind").isNotNull()
    )
    is_edge = F.col("kind") == "edge"
    grouped = marked.groupBy("level", "cx", "cy").agg(
        F.collect_list(F.when(~is_edge, F.col("id_zone"))).alias("inner"),
        F.collect_list(F.when(is_edge, F.col("cand"))).alias("cands"),
        F.max(F.when(is_edge, F.col("id_zone"))).alias("cand_max"),
    )
    return ZoneIndex(grouped, levels, base_cell, est_bytes <= broadcast_bytes, extra)


def _cell_key(c: Column, size: float) -> Column:
    return F.when(finite(c) & (F.abs(c) < FARTHEST_CELL), F.floor(c / F.lit(size)))


def with_candidates(pings: DataFrame, index: ZoneIndex, lat="latitude", lng="longitude") -> DataFrame:
    """Add ``_inner`` (ids of zones wholly holding the ping's cell), ``_cands``
    (zones whose ring crosses the cell) and ``_cand_max`` (largest such id).
    """
    out = pings
    names = []
    for k in index.levels:
        tag = f"_c{k + 1}"
        cells = index.cells.filter(F.col("level") == k).select(
            F.col("cx").alias(f"{tag}x"),
            F.col("cy").alias(f"{tag}y"),
            F.col("inner").alias(f"{tag}i"),
            F.col("cands").alias(tag),
            F.col("cand_max").alias(f"{tag}m"),
        )
        if index.broadcast:
            cells = F.broadcast(cells)
        if k == GLOBAL_LEVEL:
            kx = F.when(finite(F.col(lng)) & finite(F.col(lat)), F.lit(0).cast("bigint"))
            ky = kx
        else:
            size = index.cell_size(k)
            kx, ky = _cell_key(F.col(lng), size), _cell_key(F.col(lat), size)
        out = (
            out.withColumn(f"{tag}kx", kx)
            .withColumn(f"{tag}ky", ky)
            .join(
                cells,
                (F.col(f"{tag}kx") == F.col(f"{tag}x")) & (F.col(f"{tag}ky") == F.col(f"{tag}y")),
                "left",
            )
            .drop(f"{tag}kx", f"{tag}ky", f"{tag}x", f"{tag}y")
        )
        names.append(tag)
    cand_type = index.cells.schema["cands"].dataType
    no_cands = F.array().cast(cand_type)
    no_ids = F.array().cast("array<bigint>")
    if names:
        cands = F.concat(*[F.coalesce(F.col(n), no_cands) for n in names])
        inner = F.concat(*[F.coalesce(F.col(f"{n}i"), no_ids) for n in names])
        cmax = F.greatest(*[F.col(f"{n}m") for n in names]) if len(names) > 1 else F.col(f"{names[0]}m")
    else:
        cands, inner, cmax = no_cands, no_ids, F.lit(None).cast("bigint")
    drop = [c for n in names for c in (n, f"{n}i", f"{n}m")]
    return out.select("*", cands.alias("_cands"), inner.alias("_inner"), cmax.alias("_cand_max")).drop(*drop)


def _status_column(lat="latitude", lng="longitude") -> Column:
    px, py = F.col(lng), F.col(lat)

    def status(z):
        in_box = (px >= z["minx"]) & (px <= z["maxx"]) & (py >= z["miny"]) & (py <= z["maxy"])
        outside = F.struct(F.lit(False).alias("on"), F.lit(False).alias("odd"))
        plain = z["on_grid"] & on_grid(px, py)
        tested = F.when(plain, point_status(z["edges"], px, py, plain=True)).otherwise(point_status(z["edges"], px, py))
        st = F.when(in_box, tested).otherwise(outside)
        return F.struct(z["id_zone"].alias("id_zone"), st.alias("st"))

    return F.transform(F.col("_cands"), status)


# (application id, file stamps, valid zones, index) of the last zone tables looked up.
_RECENT_INDEXES: list[tuple] = []
_RECENT_INDEX_COUNT = 4


def zone_index_for(zones: DataFrame) -> ZoneIndex:
    """The grid index of the valid rows of ``zones``, reused within the session.

    An index serves again for the same zone plan over files of the same sizes and
    modification times, so a changed zone table is indexed again; plans that
    read no files are always indexed afresh. The cells are checkpointed: a stored
    table survives lost executors, and Spark recognises two lookups in one
    query as the same work, which it doesn't for cached tables.
    """
    vz = valid_zones(zones)
    stamp = source_files(zones)
    spark = zones.sparkSession
    app = spark.sparkContext.applicationId
    for known_app, known_stamp, known, index in _RECENT_INDEXES:
        if stamp and (known_app, known_stamp) == (app, stamp) and known.sameSemantics(vz):
            return index
    idx = build_zone_index(vz)
    idx.cells = materialize(spark, idx.cells)
    if stamp:
        _RECENT_INDEXES.append((app, stamp, vz, idx))
        del _RECENT_INDEXES[:-_RECENT_INDEX_COUNT]
    return idx


def _prepare(pings: DataFrame, zones: DataFrame) -> tuple[DataFrame, ZoneIndex]:
    require(zones, ZONE_SPEC, "zones")
    return _placed(pings), zone_index_for(zones)


def _placed(rows: DataFrame) -> DataFrame:
    """Valid pings; of a table without driver or time, the rows with both coordinates."""
    if {"driver", "timestamp"} <= set(rows.columns):
        return clean_pings(rows)
    require(rows, {c: PING_SPEC[c] for c in ("latitude", "longitude")}, "positions")
    return rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def _statuses(pings: DataFrame, index: ZoneIndex) -> DataFrame:
    return with_candidates(pings, index).select(*pings.columns, "_inner", "_cand_max", _status_column().alias("_st"))


def _inside_ids() -> Column:
    return F.transform(F.filter(F.col("_st"), lambda s: s["st"]["odd"] & ~s["st"]["on"]), lambda s: s["id_zone"])


def zone_matches(pings: DataFrame, zones: DataFrame, index: ZoneIndex | None = None) -> DataFrame:
    """Every (valid ping row, valid zone row) pair with the ping strictly inside the ring."""
    p, idx = _prepare(pings, zones) if index is None else (_placed(pings), index)
    st = _statuses(p, idx)
    return st.select(*p.columns, F.explode(F.concat("_inner", _inside_ids())).alias("id_zone"))


def boundary_pings(pings: DataFrame, zones: DataFrame, index: ZoneIndex | None = None) -> DataFrame:
    """Every (valid ping row, valid zone row) pair with the ping exactly on the ring."""
    p, idx = _prepare(pings, zones) if index is None else (_placed(pings), index)
    c = with_candidates(p, idx).filter(F.size("_cands") > 0)
    st = c.select(*p.columns, _status_column().alias("_st"))
    on = F.filter(F.col("_st"), lambda s: s["st"]["on"])
    return st.select(*p.columns, F.explode(on).alias("_z")).select(*p.columns, F.col("_z.id_zone").alias("id_zone"))


def assign_zone(pings: DataFrame, zones: DataFrame, index: ZoneIndex | None = None, boundary: bool = False) -> DataFrame:
    """Every valid ping row with ``id_zone``: the largest containing zone id, or null.

    The exact ring test runs only for rings crossing the ping's cell, and
    only when one of them could beat the best zone wholly holding the cell.
    With ``boundary=True`` also adds ``on_boundary``: the ping lies on some
    valid zone's ring (which always runs the test on crossing rings).
    """
    p, idx = _prepare(pings, zones) if index is None else (_placed(pings), index)
    c = with_candidates(p, idx)
    inner_max = F.array_max("_inner")
    if boundary:
        st = c.select(*p.columns, "_inner", _status_column().alias("_st"))
        return st.select(
            *p.columns,
            F.greatest(F.array_max("_inner"), F.array_max(_inside_ids())).alias("id_zone"),
            F.exists("_st", lambda s: s["st"]["on"]).alias("on_boundary"),
        )
    settled = F.col("_cand_max").isNull() | (inner_max >= F.col("_cand_max"))
    tested = F.greatest(inner_max, F.array_max(_inside_ids_of(_status_column())))
    return c.select(*p.columns, F.when(settled, inner_max).otherwise(tested).alias("id_zone"))


def _inside_ids_of(statuses: Column) -> Column:
    return F.transform(F.filter(statuses, lambda s: s["st"]["odd"] & ~s["st"]["on"]), lambda s: s["id_zone"])


def map_to_zone(pings: DataFrame, zones: DataFrame, index: ZoneIndex | None = None) -> DataFrame:
    """Zoned pings: each valid ping inside some valid zone, with the largest such id.

    Other input columns are kept. Pings in no zone, or only on boundaries,
    are dropped; repeated rows each give a row.
    """
    return keep_where(assign_zone(pings, zones, index), F.col("id_zone").isNotNull())


def nearest_zone_for_unzoned(
    pings: DataFrame, zones: DataFrame, max_distance: float = 0.018
) -> DataFrame:
    """For each valid finite ping in no zone: the nearest valid zone within ``max_distance`` degrees.

    Candidates come from the grid index after widening each zone's box by
    ``max_distance``, so the search never leaves the ping's own cells.
    """
    require(pings, PING_SPEC, "pings")
    vz = valid_zones(zones)
    p = clean_pings(pings).filter(finite_position())
    idx = zone_index_for(zones)
    unzoned = keep_where(assign_zone(p, vz, idx), F.col("id_zone").isNull()).drop("id_zone")
    # Widen each ring's box so any zone within reach shares a cell with the ping.
    b = ring_bounds(F.col("polygon"))
    reach = max_distance * (1 + 1e-9) + 1e-12  # rounding may not push a ping out of the box
    grown = vz.select(
        "id_zone",
        ring_edges(F.col("polygon")).alias("ring_edges"),
        (b["minx"] - reach).alias("_minx"),
        (b["maxx"] + reach).alias("_maxx"),
        (b["miny"] - reach).alias("_miny"),
        (b["maxy"] + reach).alias("_maxy"),
    )
    box_ring = F.array(
        F.struct(F.col("_miny").alias("lat"), F.col("_minx").alias("lng")),
        F.struct(F.col("_maxy").alias("lat"), F.col("_maxx").alias("lng")),
    )
    wide = grown.select("id_zone", box_ring.alias("polygon"), "ring_edges")
    widx = build_zone_index(wide, base_cell=idx.base_cell, max_axis_cells=4, extra=["ring_edges"], classify=False)
    px, py = F.col("longitude"), F.col("latitude")

    def dist(z):
        in_box = (px >= z["minx"]) & (px <= z["maxx"]) & (py >= z["miny"]) & (py <= z["maxy"])
        d = F.when(in_box, segment_distance(z["ring_edges"], px, py))
        return F.struct(d.alias("d"), z["id_zone"].alias("id_zone"))

    cols = unzoned.columns
    cand = with_candidates(unzoned, widx).select(
        *cols, F.filter(F.transform(F.col("_cands"), dist), lambda s: s["d"] <= max_distance).alias("_d")
    )
    # Nearest first; among equal distances the larger id wins.
    best = F.array_min(
        F.transform(F.col("_d"), lambda s: F.struct(s["d"].alias("d"), (-s["id_zone"]).alias("neg")))
    )
    return keep_where(cand, F.size("_d") > 0).select(
        *cols, (-best["neg"]).alias("id_zone"), best["d"].alias("distance_deg")
    )


def unzoned_ping_cells(pings: DataFrame, zones: DataFrame, cell: float = 0.01) -> DataFrame:
    """Coverage gaps: valid finite pings in no zone, counted on a grid of ``cell`` degrees."""
    require(pings, PING_SPEC, "pings")
    p = clean_pings(pings).filter(finite_position())
    z = keep_where(assign_zone(p, zones, boundary=True), F.col("id_zone").isNull())
    scale = 1.0 / cell
    return (
        z.groupBy(
            F.floor(F.col("latitude") * scale).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") * scale).cast("int").alias("cell_lng"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_pings"),
            F.countDistinct("driver").alias("n_drivers"),
            F.count(F.when(F.col("on_boundary"), 1)).alias("n_boundary"),
        )
    )



def _doubled_cell(x: Column, size: float, doublings: Column) -> Column:
    """Cell number of a coordinate on the grid of ``size`` times 2^``doublings``; the last grid has two cells."""
    far = F.when(doublings == MOST_DOUBLINGS, F.lit(0.5)).otherwise(F.lit(2.0**62))
    return F.floor(F.greatest(-far, F.least(far, x / (F.lit(size) * F.pow(F.lit(2.0), doublings)))))


def _on_doubled_grid(rows: DataFrame, x0: Column, x1: Column, y0: Column, y1: Column, size: float, doublings: Column) -> DataFrame:
    """Each row once per cell ``_cx, _cy`` that its box touches on such a grid; ``_fx, _fy`` is the lowest of them."""
    lowest = [_doubled_cell(x0, size, doublings).alias("_fx"), _doubled_cell(y0, size, doublings).alias("_fy")]
    highest = [_doubled_cell(x1, size, doublings).alias("_lx"), _doubled_cell(y1, size, doublings).alias("_ly")]
    placed = rows.select("*", *lowest, *highest).select("*", F.explode(F.sequence("_fx", "_lx")).alias("_cx"))
    return placed.select("*", F.explode(F.sequence("_fy", "_ly")).alias("_cy")).drop("_lx", "_ly")


def segment_zone_edges(
    segments: DataFrame, zones: DataFrame, x0="x0", y0="y0", x1="x1", y1="y1"
) -> DataFrame:
    """Every (segment, valid zone row, edge) whose closed segments share a point.

    Adds ``id_zone``, ``edge_index`` and ``kind`` ('cross' or 'touch').
    Segments meet edges through the zone grid: each segment is placed on the
    grid whose cells have been doubled until it spans at most two per axis, and
    edges are placed on all of these grids, so every segment, GPS jumps included,
    finds the edges near it by an equality join on cells. A (segment, edge) pair counts
    only in the cell holding the low corner of the two boxes' overlap, so none
    is seen twice. The exact test runs only where the two boxes meet, so a
    segment well inside a zone costs one lookup.
    """
    vz = valid_zones(zones)
    idx = build_zone_index(vz, max_axis_cells=8, classify=False)
    cols = segments.columns
    sx0, sy0, sx1, sy1 = F.col(x0), F.col(y0), F.col(x1), F.col(y1)
    lo_x, hi_x = F.least(sx0, sx1), F.greatest(sx0, sx1)
    lo_y, hi_y = F.least(sy0, sy1), F.greatest(sy0, sy1)
    seg = segments.filter(finite(sx0) & finite(sy0) & finite(sx1) & finite(sy1))
    parts = []
    levels = [k for k in idx.levels if k != GLOBAL_LEVEL]
    if GLOBAL_LEVEL in idx.levels:
        whole = idx.cells.filter(F.col("level") == GLOBAL_LEVEL).select(F.explode("cands").alias("z"))
        overlap = (lo_x <= F.col("z.maxx")) & (hi_x >= F.col("z.minx")) & (lo_y <= F.col("z.maxy")) & (hi_y >= F.col("z.miny"))
        near = seg.join(F.broadcast(whole) if idx.broadcast else whole, overlap)
        parts.append(near.select(*cols, "z.id_zone", F.explode("z.edges").alias("_e")))
    if levels:
        # The grid of level k is the base grid doubled k times, so one set of grids serves all levels.
        size = idx.base_cell
        extent = F.greatest(hi_x - lo_x, hi_y - lo_y) / size
        doublings = F.when(extent > 1, F.least(F.lit(MOST_DOUBLINGS), F.ceil(F.log2(extent)).cast("int"))).otherwise(F.lit(0))
        leveled = seg.select("*", doublings.alias("_d0")).select("*", F.explode(F.lit(levels).cast("array<int>")).alias("_level"))
        sides = [lo_x.alias("_sx0"), hi_x.alias("_sx1"), lo_y.alias("_sy0"), hi_y.alias("_sy1")]
        leveled = leveled.select(*cols, "_level", F.greatest("_d0", "_level").alias("_d"), *sides)
        own_box = [F.col(c) for c in ("_sx0", "_sx1", "_sy0", "_sy1")]
        keyed = _on_doubled_grid(leveled, *own_box, size, F.col("_d"))
        # Each zone row once, from the cell holding its box's low corner, so repeated zone rows stay repeated.
        own = F.lit(size) * F.pow(F.lit(2.0), F.col("level").cast("double"))
        edges = idx.cells.filter(F.col("level") != GLOBAL_LEVEL).select("level", "cx", "cy", F.explode("cands").alias("z")).filter(
            (F.floor(F.col("z.minx") / own) == F.col("cx")) & (F.floor(F.col("z.miny") / own) == F.col("cy"))
        ).select("level", "z.id_zone", F.explode("z.edges").alias("_e"))
        ax, cx, ay, cy = (F.col(f"_e.{c}") for c in ("ax", "cx", "ay", "cy"))
        boxes = edges.select(
            "id_zone", "_e", F.col("level").alias("_zlevel"),
            F.least(ax, cx).alias("_x0"), F.greatest(ax, cx).alias("_x1"),
            F.least(ay, cy).alias("_y0"), F.greatest(ay, cy).alias("_y1"),
            F.explode(F.sequence(F.col("level"), F.lit(MOST_DOUBLINGS))).alias("_zd"),
        )
        box = [F.col(c) for c in ("_x0", "_x1", "_y0", "_y1")]
        placed = _on_doubled_grid(boxes, *box, size, F.col("_zd")).withColumnsRenamed(
            {"_cx": "_zx", "_cy": "_zy", "_fx": "_zfx", "_fy": "_zfy"}
        )
        if idx.broadcast:
            placed = F.broadcast(placed)
        same = (
            (F.col("_level") == F.col("_zlevel")) & (F.col("_d") == F.col("_zd"))
            & (F.col("_cx") == F.col("_zx")) & (F.col("_cy") == F.col("_zy"))
        )
        overlap = (own_box[0] <= box[1]) & (own_box[1] >= box[0]) & (own_box[2] <= box[3]) & (own_box[3] >= box[2])
        # The overlap's low corner lies in the higher of the two lowest cells. Comparing cell numbers keeps the
        # condition short: the JVM doesn't compile very long methods, and this one runs for every candidate.
        first = (F.greatest("_fx", "_zfx") == F.col("_cx")) & (F.greatest("_fy", "_zfy") == F.col("_cy"))
        parts.append(keyed.join(placed, same & overlap & first).select(*cols, "id_zone", "_e"))
    if not parts:
        return segments.limit(0).select(*cols, F.lit(None).cast("bigint").alias("id_zone"), F.lit(None).cast("int").alias("edge_index"), F.lit(None).cast("string").alias("kind"))
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    e = F.col("_e")
    kind = segment_contact(sx0, sy0, sx1, sy1, e)
    tested = pairs.filter(~clearly_beside(sx0, sy0, sx1, sy1, e)).select(
        *cols, "id_zone", F.col("_e.i").cast("int").alias("edge_index"), kind.alias("kind")
    )
    return keep_where(tested, F.col("kind").isNotNull())


def map_to_zone_as_of(pings: DataFrame, versions: DataFrame) -> DataFrame:
    """Zoned pings using the zone version in force at each ping's time.

    ``versions`` has ``id_zone, valid_from, valid_to, polygon`` (valid_to
    null while current); a version applies when valid_from <= timestamp <
    valid_to. Pings before every version, or in no applying zone, drop.
    """
    require(pings, PING_SPEC, "pings")
    p = clean_pings(pings)
    v = versions.select(
        "id_zone", "polygon", micros("valid_from").alias("_from"), micros("valid_to").alias("_to")
    )
    idx = build_zone_index(valid_zones(v), max_axis_cells=4, extra=["_from", "_to"], classify=False)
    t = micros("timestamp")
    c = with_candidates(p, idx)
    applying = F.filter(F.col("_cands"), lambda z: (z["_from"] <= t) & (z["_to"].isNull() | (t < z["_to"])))
    st = c.select(*p.columns, applying.alias("_cands"))
    ids = _inside_ids_of(_status_column())
    return keep_where(st.select(*p.columns, F.array_max(ids).alias("id_zone")), F.col("id_zone").isNotNull())


def sample_per_zone(zoned: DataFrame, per_zone: int = 100, seed: int = 7) -> DataFrame:
    """Up to ``per_zone`` zoned pings per zone drawn without replacement.

    Each row gets a pseudo-random key from a hash of the seed and its
    values, so the draw is repeatable for a seed whatever the partitioning;
    the smallest keys win. ``row_number() <= k`` plans as a group limit
    before the shuffle, so a hot zone ships at most ``k`` rows per task.
    """
    from pyspark.sql import Window

    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in zoned.columns])
    w = Window.partitionBy("id_zone").orderBy("_key")
    return (
        zoned.withColumn("_key", key)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= per_zone)
        .drop("_key", "_rn")
    )
