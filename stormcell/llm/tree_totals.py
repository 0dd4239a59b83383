"""Subtree totals of a stored tree by contraction, in a number of joins that grows with its logarithm.

Each round first compresses: every chain of nodes with one child is skipped by
pointer doubling, so that its lower end hangs from its upper neighbour.  Then
all leaves are raked onto their parents.  Half of the leaves at least are gone
after every round, however deep or wide the tree.  Afterwards the rounds are
undone from the last to the first, which gives the skipped nodes their totals.
Nodes are joined by their own id only, so a node with a great many children
is no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.sources.stored import stored


def _plus(a: str, b: str):
    return F.col(a) + F.coalesce(b, F.lit(0))


def _skipped(chain: DataFrame, values: list[str]) -> DataFrame:
    """``chain (node, low, *values)`` with ``low`` below the whole chain and values summed from the node to there."""
    rest = [c for c in chain.columns if c not in ("low", *values)]
    while True:
        step = chain.select(F.col("node").alias("low"), F.col("low").alias("_low"), *[F.col(v).alias(f"_{v}") for v in values])
        longer = chain.join(step, "low", "left").select(
            *rest, F.coalesce("_low", "low").alias("low"), *[_plus(v, f"_{v}").alias(v) for v in values],
            F.col("_low").isNotNull().alias("moved"))
        longer = stored(longer, "chain")
        chain = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return chain


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``(node, *values)``: each value summed over the node and all below it.

    ``tree`` has one row per ``node``, its ``parent`` (null for a root) and
    integer ``values``.  Several roots make a forest; an empty table has no totals.
    """
    # A link's value counts for the nodes above it, but not for the node below.
    links, below = [f"_link_{v}" for v in values], [f"_below_{v}" for v in values]
    live = stored(tree.select("node", "parent", *values, *[F.lit(0).cast("long").alias(c) for c in links]), "tree")
    rounds = []
    while not live.isEmpty():
        kids = live.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")) \
            .agg(F.count("*").alias("kids"), F.min("node").alias("child"), *[F.sum(c).alias(b) for c, b in zip(links, below)])
        state = stored(live.join(kids, "node", "left"), "tree-state")
        single = F.expr("kids <=> 1 AND parent IS NOT NULL")
        singles = state.filter(single)
        chain = _skipped(singles.select("node", "parent", *links, F.col("child").alias("low"),
                                        *[_plus(v, b).alias(v) for v, b in zip(values, below)]), values)
        # No chain node lies above a chain's top.
        tops = chain.join(singles.select(F.col("child").alias("node")), "node", "left_anti") \
            .select(F.col("low").alias("node"), F.col("parent").alias("_top"),
                    *[(F.col(v) + F.col(c)).alias(b) for v, c, b in zip(values, links, below)])
        kept = state.filter(~single).drop(*below).join(tops, "node", "left")
        kept = stored(kept.select("node", F.coalesce("_top", "parent").alias("parent"), "kids", *values,
                                  *[F.coalesce(b, c).alias(c) for b, c in zip(below, links)]), "compressed")
        leaves = kept.filter("kids IS NULL")
        raked = leaves.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")) \
            .agg(*[F.sum(F.col(v) + F.col(c)).alias(b) for v, c, b in zip(values, links, below)])
        rounds.append((chain, leaves.select("node", *values)))
        live = stored(kept.filter("kids IS NOT NULL").join(raked, "node", "left")
                      .select("node", "parent", *[_plus(v, b).alias(v) for v, b in zip(values, below)], *links), "tree")
    totals = live.select("node", *values)
    for chain, leaves in reversed(rounds):
        totals = stored(totals.unionByName(leaves), "totals")
        low = totals.select(F.col("node").alias("low"), *[F.col(v).alias(b) for v, b in zip(values, below)])
        totals = totals.unionByName(chain.join(low, "low").select("node", *[_plus(v, b).alias(v) for v, b in zip(values, below)]))
    return totals
