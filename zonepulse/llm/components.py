"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (``a, b``): ``node, component``, both long.

    Each round points every node at its smallest neighbour and merges it
    with that neighbour, until no link is left. Neighbours are compared by a
    hash, so long chains shrink by a constant factor a round whatever their
    numbering. Minima combine before each shuffle, joined tables are stored
    first so that a node with many links can be split over tasks, and nothing
    but the question whether links are left reaches the Spark driver.
    """
    spark = links.sparkSession
    links = materialize(spark, links.where("a <> b").select("a", "b").distinct())
    names = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
        least = both.groupBy("a").agg(F.min(rank("b")).alias("other"))
        into = materialize(
            spark, least.select(F.col("a").alias("old"), F.least(rank("a"), F.col("other"))["id"].alias("new"))
        )
        if names is None:
            names = into.select(F.col("old").alias("node"), F.col("new").alias("component"))
        else:
            names = materialize(
                spark,
                names.join(into, names["component"] == into["old"], "left").select(
                    "node", F.coalesce("new", "component").alias("component")
                ),
            )
        half = links.join(into, links["a"] == into["old"]).select(F.col("new").alias("a"), "b")
        links = materialize(
            spark,
            half.join(into, half["b"] == into["old"]).select("a", F.col("new").alias("b")).where("a <> b").distinct(),
        )
    if names is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names
