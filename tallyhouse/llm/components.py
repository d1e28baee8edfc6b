"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.store import materialize


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(
        F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an edge table by the smallest node they can reach.

    ``edges`` has two long columns ``a`` and ``b``.  Returns ``node, root`` for
    every node that is not its component's smallest.  Edges are rewired in
    alternating steps, first to each node's smallest neighbour and then among
    smaller neighbours, until every component is a star; the number of steps
    grows with the logarithm of the longest path.  Every step is a partially
    aggregated minimum and an equi-join, so a node with very many neighbours is
    split like any skewed join key; the joins merge, so no step passes its nodes
    through the driver.  Each step's edges are written to the
    shared checkpoint folder.  Loops and repeated edges are allowed; null ends
    are ignored; an empty table gives an empty result.
    """
    current = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"),
                                     F.least("a", "b").alias("root")).distinct(), "links")
    state = _state(current)
    while state[0]:
        both = current.unionByName(
            current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        low = low.select("node", F.least("node", "low").alias("low"))
        large = (both.join(low.hint("merge"), "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low.hint("merge"), "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root"))))
            .alias("edge")).select("edge.*").where("node != root").distinct()
        current = materialize(small, "links")
        before, state = state, _state(current)
        if state == before:
            break
    return current
