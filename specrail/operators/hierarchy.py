"""Parent-link hierarchies resolved by pointer doubling.

Each node keeps a pointer to its ancestor ``2**j`` links up. One round joins
every node with the node its pointer names, doubling the distance, so a
hierarchy of depth ``d`` is resolved in about ``log2(d)`` rounds whatever its
shape. In the same rounds each node gathers the totals of the nodes whose
pointer names it, which yields subtree totals without listing
ancestor-descendant pairs. Every round is checkpointed to keep the plan short.

Nodes whose links never reach a root lie on a cycle or lead into one: they get
no root. When a round settles no node and the pointers still name as many nodes
as before, only such chains are left and each pointer sits inside its cycle: the
nodes they name are exactly the cycle members, and the search ends. Settled nodes
have no pointer and take no part in the joins on pointers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrail.session import shared_root


def _open_links(state: DataFrame, scope: Sequence[str]) -> tuple[int, int]:
    """How many nodes still have a pointer, and how many nodes those pointers name."""
    named = state.filter(F.col("a").isNotNull()).groupBy("a", *scope).count()
    row = named.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    return row[0], row[1]


def resolve_hierarchy(
    nodes: DataFrame, node: str, parent: str, scope: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Root, depth, descendants and subtree weight of every node.

    ``nodes`` holds one row per node: its id ``node``, the id of its
    ``parent`` (null for none), the ``scope`` columns that both share (links
    never cross a scope) and an optional ``weight``. A parent that is not
    itself a node counts as no parent. Returns one row per node with
    ``root`` and ``depth`` (null when the links never reach a root),
    ``descendants`` and ``subtree_weight`` (null for nodes on a cycle), and
    ``on_cycle``.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    scope = list(scope)
    w = F.coalesce(F.col(weight).cast("double"), F.lit(0.0)) if weight else F.lit(0.0)
    base = nodes.select(
        F.col(node).alias("n"), *scope, F.col(parent).alias("p"), w.alias("g")
    )
    known = base.select(F.col("n").alias("p"), *scope).withColumn("_ok", F.lit(True))
    linked = (
        base.filter(F.col("p").isNotNull())
        .join(known, ["p", *scope], "left")
        .unionByName(base.filter(F.col("p").isNull()), allowMissingColumns=True)
    )
    state = linked.select(
        "n",
        *scope,
        F.when(F.col("_ok"), F.col("p")).alias("a"),
        F.col("n").alias("top"),
        F.lit(0).cast("long").alias("tdist"),
        "g",
        F.lit(1).cast("long").alias("h"),
    ).checkpoint()
    step = 1
    before, now = None, _open_links(state, scope)
    while now[0] > 0 and now != before:
        moving = state.filter(F.col("a").isNotNull())
        up = state.select(
            F.col("n").alias("a"),
            *scope,
            F.col("a").alias("a2"),
            F.col("top").alias("top2"),
            F.col("tdist").alias("tdist2"),
        )
        moved = moving.join(up, ["a", *scope]).select(
            "n", *scope, F.col("a2").alias("a"), F.col("top2").alias("top"),
            (F.col("tdist2") + F.lit(step)).alias("tdist"), "g", "h",
        )
        gathered = moving.groupBy(F.col("a").alias("n"), *scope).agg(F.sum("g").alias("dg"), F.sum("h").alias("dh"))
        state = (
            moved.unionByName(state.filter(F.col("a").isNull()))
            .join(gathered, ["n", *scope], "left")
            .select(
                "n", *scope, "a", "top", "tdist",
                (F.col("g") + F.coalesce(F.col("dg"), F.lit(0.0))).alias("g"),
                (F.col("h") + F.coalesce(F.col("dh"), F.lit(0))).alias("h"),
            )
            .checkpoint()
        )
        step *= 2
        before, now = now, _open_links(state, scope)
    cycle = (
        state.filter(F.col("a").isNotNull())
        .select(F.col("a").alias("n"), *scope)
        .distinct()
        .withColumn("on_cycle", F.lit(True))
    )
    rooted = F.col("a").isNull()
    out = state.join(cycle, ["n", *scope], "left").select(
        F.col("n").alias(node),
        *scope,
        F.when(rooted, F.col("top")).alias("root"),
        F.when(rooted, F.col("tdist")).alias("depth"),
        F.when(F.col("on_cycle").isNull(), F.col("h") - 1).alias("descendants"),
        F.when(F.col("on_cycle").isNull(), F.col("g")).alias("subtree_weight"),
        F.coalesce(F.col("on_cycle"), F.lit(False)).alias("on_cycle"),
    )
    return out
