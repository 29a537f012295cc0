"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrail.llm.shared import stored


def _to_smallest(links: DataFrame, downwards: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node around it.

    ``downwards`` re-links the node itself and its smaller neighbours; otherwise its larger
    neighbours are re-linked. The two in turn flatten every component to a star without ever
    gathering a node's neighbours in one place.
    """
    if downwards:
        around = links
    else:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written first, so that the join shuffles both sides and Spark can split a node with many neighbours.
    smallest = stored(around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a")), "smallest")
    near = around.join(smallest, "a")
    if downwards:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(smallest.select("a", F.col("m").alias("b")))
    else:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every linked node the smallest node of its component: columns ``node``, ``component``.

    Links may repeat, point either way or to the node itself; nulls are ignored. Nodes without a
    link to another node are not in the result. Each round is a few shuffles of the links that
    are left, written to the shared folder; the number of rounds grows with the logarithm of the
    longest chain.
    """
    ends = (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now = stored(links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(*ends).distinct(), "links")
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while (seen := now.agg(state).first()[0]) != before:
        before = seen
        if not seen[0]:
            break
        now = stored(_to_smallest(_to_smallest(now, downwards=False), downwards=True), "links")
    leaves = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(leaves.select(F.col("component").alias("node"), "component").distinct())
