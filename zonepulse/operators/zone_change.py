"""What a new set of zones would change: pings that move, and leaders that differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.operators.cleaning import valid_zones
from zonepulse.operators.ranking import top_driver_per_zone
from zonepulse.operators.sessions import DEFAULT_LENGTH, sessionize
from zonepulse.operators.spatial import assign_zone
from zonepulse.session import materialize


def zone_change_impact(pings: DataFrame, old: DataFrame, new: DataFrame, length=DEFAULT_LENGTH) -> DataFrame:
    """Per zone that is valid in ``old`` or ``new``: its pings and leader under each set of zones.

    Returns ``id_zone, old_pings, new_pings, n_left, n_joined, old_driver, new_driver, leader_changed``.
    ``n_left`` pings are in the zone only under the old set, ``n_joined`` only under the new one, so
    ``new_pings = old_pings - n_left + n_joined``. Repeated ping rows count each.

    Pings are read once and looked up in both sets as they pass; the counts come from the few
    combinations of an old and a new zone, and only sessions are worked out for each set by itself.
    """
    spark = pings.sparkSession
    slim = pings.select("driver", "timestamp", "latitude", "longitude")
    under_old = assign_zone(slim, old).withColumnRenamed("id_zone", "old_zone")
    both = assign_zone(under_old, new).select("driver", "timestamp", "old_zone", F.col("id_zone").alias("new_zone"))
    both = materialize(spark, both.where("old_zone is not null or new_zone is not null"))
    moved = ~F.col("old_zone").eqNullSafe(F.col("new_zone"))
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("old_zone").alias("id_zone"), F.col("n").alias("old_pings"), none.alias("new_pings"), F.when(moved, F.col("n")).otherwise(none).alias("n_left"), none.alias("n_joined")),
        F.struct(F.col("new_zone").alias("id_zone"), none.alias("old_pings"), F.col("n").alias("new_pings"), none.alias("n_left"), F.when(moved, F.col("n")).otherwise(none).alias("n_joined")),
    )
    numbers = ["old_pings", "new_pings", "n_left", "n_joined"]
    counts = (
        both.groupBy("old_zone", "new_zone").agg(F.count("*").alias("n")).select(F.inline(sides))
        .where("id_zone is not null").groupBy("id_zone").agg(*[F.sum(c).alias(c) for c in numbers])
    )

    def leaders(side: str) -> DataFrame:
        zoned = both.where(F.col(f"{side}_zone").isNotNull()).select("driver", "timestamp", F.col(f"{side}_zone").alias("id_zone"))
        best = top_driver_per_zone(sessionize(zoned, length))
        return best.select("id_zone", F.struct("driver", "session_created_at", "count").alias(side))

    ids = valid_zones(old).select("id_zone").union(valid_zones(new).select("id_zone")).distinct()
    whole = ids.join(counts, "id_zone", "left").join(leaders("old"), "id_zone", "left").join(leaders("new"), "id_zone", "left")
    return whole.select(
        "id_zone",
        *[F.coalesce(c, none).alias(c) for c in numbers],
        F.col("old.driver").alias("old_driver"),
        F.col("new.driver").alias("new_driver"),
        (~F.col("old").eqNullSafe(F.col("new"))).alias("leader_changed"),
    )
