"""Graph algorithms over zone movement and dense grid cells, as iterated joins.

Each iteration is a join and an aggregation; its result is checkpointed to
the session's shared checkpoint folder so lineage stays short and a lost
executor recomputes one step, not the whole loop. The loops stop on
convergence, which one small count or sum per step detects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.session import checkpoint_dir

CHECK_EVERY = 20


def _settle(spark: SparkSession, df: DataFrame) -> DataFrame:
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def zone_hops(spark: SparkSession, moves: DataFrame, zone_ids: DataFrame, source: int, min_moves: int = 3) -> DataFrame:
    """Fewest directed moves from ``source`` to every reachable zone (breadth-first).

    Edges are ``moves`` rows (from_zone, to_zone, n_moves) with at least
    ``min_moves``. The source appears with 0 hops when it has edges or is a
    valid zone id in ``zone_ids``.
    """
    edges = moves.filter(F.col("n_moves") >= min_moves).select("from_zone", "to_zone").distinct()
    edges = _settle(spark, edges)
    known = (
        edges.select(F.col("from_zone").alias("id_zone"))
        .unionByName(zone_ids.select("id_zone"))
        .filter(F.col("id_zone") == F.lit(source))
        .distinct()
        .select("id_zone", F.lit(0).alias("hops"))
    )
    visited = _settle(spark, known)
    frontier = visited
    step = 0
    while not frontier.isEmpty():
        step += 1
        reached = frontier.join(edges, frontier["id_zone"] == edges["from_zone"]).select(
            F.col("to_zone").alias("id_zone")
        ).distinct()
        fresh = _settle(spark, reached.join(visited, "id_zone", "left_anti").select("id_zone", F.lit(step).alias("hops")))
        visited = _settle(spark, visited.unionByName(fresh))
        frontier = fresh
    return visited.select(F.col("id_zone").cast("bigint").alias("id_zone"), F.col("hops").cast("int").alias("hops"))


def zone_pagerank(
    spark: SparkSession, moves: DataFrame, damping: float = 0.85, tol: float = 1e-11
) -> DataFrame:
    """PageRank over the weighted zone transition graph; dangling mass spreads evenly.

    Nodes are zones appearing in ``moves``; ranks sum to 1. Zones without
    out-edges pass nothing on during the iteration; scaling the settled
    ranks to sum 1 equals spreading their share evenly at each step. A step is
    one join and one aggregation with no action; every ``CHECK_EVERY`` steps the
    ranks are checkpointed and their total change is compared with ``tol``.
    """
    e = moves.select("from_zone", "to_zone", F.col("n_moves").cast("double").alias("w"))
    out_w = e.groupBy("from_zone").agg(F.sum("w").alias("_total"))
    nodes = _settle(
        spark,
        e.select(F.col("from_zone").alias("id_zone")).unionByName(e.select(F.col("to_zone").alias("id_zone"))).distinct(),
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "id_zone bigint, rank double")
    edges = _settle(
        spark, e.join(out_w, "from_zone").select("from_zone", "to_zone", (F.col("w") / F.col("_total")).alias("p"))
    )
    rank = _settle(spark, nodes.select("id_zone", F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    delta = None
    while delta is None or delta >= tol:
        old = rank
        for _ in range(CHECK_EVERY):
            flow = rank.join(edges, rank["id_zone"] == edges["from_zone"]).groupBy(
                F.col("to_zone").alias("id_zone")
            ).agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
            rank = nodes.join(flow, "id_zone", "left").select(
                "id_zone", (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank")
            )
        rank = _settle(spark, rank)
        delta = rank.join(old.withColumnRenamed("rank", "_old"), "id_zone").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old")))
        ).first()[0]
    total = rank.agg(F.sum("rank")).first()[0]
    return rank.select(F.col("id_zone").cast("bigint").alias("id_zone"), (F.col("rank") / total).alias("rank"))


def connected_cells(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Label each cell (cell_lat, cell_lng) with the smallest cell of its 8-connected component.

    Min-label propagation: each step every cell takes the smallest label in
    its 3 x 3 neighbourhood; it stops when no label changes.
    """
    label = F.struct(F.col("cell_lat").alias("a"), F.col("cell_lng").alias("b"))
    cur = _settle(spark, cells.select("cell_lat", "cell_lng", label.alias("label")))
    offsets = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    changed = 1
    while changed:
        spread = cur.select(F.explode(offsets).alias("o"), "cell_lat", "cell_lng", "label").select(
            (F.col("cell_lat") + F.col("o.di")).alias("cell_lat"),
            (F.col("cell_lng") + F.col("o.dj")).alias("cell_lng"),
            "label",
        )
        best = spread.join(cur.select("cell_lat", "cell_lng"), ["cell_lat", "cell_lng"]).groupBy(
            "cell_lat", "cell_lng"
        ).agg(F.min("label").alias("label"))
        best = _settle(spark, best)
        changed = best.join(cur.withColumnRenamed("label", "_old"), ["cell_lat", "cell_lng"]).filter(
            F.col("label") != F.col("_old")
        ).count()
        cur = best
    return cur.select("cell_lat", "cell_lng", F.col("label.a").alias("comp_lat"), F.col("label.b").alias("comp_lng"))


def hotspot_components(spark: SparkSession, valid_finite: DataFrame, cells_per_degree: int = 200, share: float = 0.002) -> DataFrame:
    """Busy grid cells (at least ``share`` of all rows) grouped into 8-connected components."""
    counts = _settle(
        spark,
        valid_finite.groupBy(
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_lng"),
        ).agg(F.count(F.lit(1)).alias("n_pings")),
    )
    total = counts.agg(F.sum("n_pings")).first()[0] or 0
    busy = _settle(spark, counts.filter(F.col("n_pings") >= F.lit(share * total)))
    comps = connected_cells(spark, busy.select("cell_lat", "cell_lng"))
    return busy.join(comps, ["cell_lat", "cell_lng"]).select("cell_lat", "cell_lng", "n_pings", "comp_lat", "comp_lng")
