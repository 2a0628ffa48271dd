"""Connected components of a graph held as an edge table.

Every round turns each node's neighbourhood into a star around its smallest node, first over the
larger neighbours and then over the smaller ones.  The number of rounds grows with the logarithm
of the longest path, not with the path.  Both steps are grouped minimums and joins, so a node with
many edges is combined before the shuffle and its join partitions can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """Smallest neighbour ``low`` of every node that has one below it or at its side."""
    return materialize(edges.groupBy("node").agg(F.min("other").alias("low")), "stars")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of an edge.

    ``edges`` has two columns of one orderable type.  Rows with a null are ignored; a node linked
    only with itself is its own component.
    """
    first, second = edges.columns
    given = materialize(edges.select(F.col(first).alias("node"), F.col(second).alias("other")).dropna(), "edges")
    links = materialize(given.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if found == state or found[0] == 0:
            break
        state = found
        both = links.unionAll(links.select("other", "node"))
        large = materialize(both.join(_stars(both), "node").where("other > node").select(
            F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct(), "links")
        lows = _stars(large)
        moved = large.join(lows, "node").where("other <> low").select("other", "low")
        links = materialize(moved.unionAll(lows).toDF("node", "other").distinct(), "links")
    nodes = given.select("node").unionAll(given.select("other")).distinct()
    return nodes.join(links, "node", "left").select("node", F.coalesce("other", "node").alias("component"))
