"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.sources.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (``a``, ``b`` long): columns ``node`` and ``component``.

    A component is named after its smallest node.  Each step points the
    neighbours of a node at the smallest of them (alternating larger and all
    neighbours), so paths halve and hubs are only ever reduced to minima.  Steps
    are written to the shared folder, which keeps the lineage short.
    """
    scratch = Scratch(edges.sparkSession, "components")

    def toward_least(pairs: DataFrame) -> DataFrame:
        """(u, v) becomes (v, least neighbour of u), with u itself pointed there too."""
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = pairs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return moved.unionByName(least.select("u", F.col("m").alias("v"))).where("u > v").distinct()

    high = F.greatest("a", "b").alias("u")
    links = scratch.keep(edges.select(high, F.least("a", "b").alias("v")).where("u > v").distinct(), "0")
    state, step = None, 0
    while True:
        step += 1
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = scratch.keep(toward_least(larger), str(step))
        scratch.drop(str(step - 1))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    # Every node but the smallest of its component now has one link, to that smallest one.
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
