"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored


def _nearest(links: DataFrame, node: str, other: str) -> DataFrame:
    """Smallest neighbour of each node, aggregated before it is shuffled, so
    that a node with very many links costs no more than one with few."""
    return links.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("nearest"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats,
    loops and null ends do not matter.  Returns ``node`` and ``component``, the
    smallest node reachable, for every node with a link to another one.

    Each round points all larger neighbours of a node to its smallest one,
    then points every node and its smaller neighbours to the smallest of those
    (large and small stars).  Rounds grow with the logarithm of the longest
    chain.  Each one is stored in the shared folder, and no component is ever
    held in one task.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "links",
    )
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
        if state == before or state[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        large = (
            both.join(_nearest(both, "hi", "lo"), F.col("hi") == F.col("node"))
            .where("lo > hi")
            .select(F.col("lo").alias("hi"), F.least("nearest", "hi").alias("lo"))
            .distinct()
        )
        nearest = _nearest(large, "hi", "lo")
        small = (
            large.join(nearest, F.col("hi") == F.col("node"))
            .where("lo <> nearest")
            .select(F.col("lo").alias("hi"), F.col("nearest").alias("lo"))
            .unionByName(nearest.select(F.col("node").alias("hi"), F.col("nearest").alias("lo")))
            .distinct()
        )
        edges = stored(small, "links")
