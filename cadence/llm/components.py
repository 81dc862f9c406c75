"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.text import saved


def components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)``: each linked node but the smallest of its component, with that smallest.

    ``links`` has two columns of one type, the ends of each link, in any order; links of a
    node to itself and links with a null end are ignored, repeated links count once.

    Two steps alternate until nothing changes. The first hangs the larger neighbours of every
    node on its smallest neighbour, the second hangs a node's smaller neighbours and the node
    itself there. Components shrink to stars after a few turns whatever their shape. Each turn is a
    pair of joins whose hot keys the engine can split, and it ends in a written table.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    stars = saved(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where((a != b) & a.isNotNull() & b.isNotNull())
        .distinct(),
        "links",
    )
    state = _state(stars)
    while True:
        both = stars.union(stars.select("root", "node")).toDF("hub", "node")
        lowest = both.groupBy("hub").agg(F.min("node").alias("root"))
        lowest = lowest.select("hub", F.least("hub", "root").alias("root"))
        stars = both.join(lowest, "hub").where("node > hub").select("node", "root").distinct()

        lowest = stars.groupBy("node").agg(F.min("root").alias("low"))
        below = stars.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = saved(below.union(lowest.toDF("node", "root")).distinct(), "links")
        before, state = state, _state(stars)
        if state == before:
            return stars


def _state(stars: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal sets of links."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
