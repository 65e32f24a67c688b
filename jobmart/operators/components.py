"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.session import checkpoint_dir


# A hub is a node with more than this share of all edges, and more than this many; there are fewer than 1,000.
HUB_SHARE, HUB_EDGES = 0.001, 1_000


def _beside_lowest(edges: DataFrame, least: float | None) -> DataFrame:
    """Edges (a, b) with `low`, the smallest b of their a.

    Nodes with more than `least` edges are hubs.  They are few, so they are broadcast and
    their edges stay where they are; only other nodes' edges are dealt out by node.
    None says that there are no hubs.
    """
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("_edges"))
    if least is None:
        return edges.join(lowest.drop("_edges"), "a")
    is_hub = F.col("_edges") > least
    marked = edges.join(F.broadcast(lowest.where(is_hub).drop("_edges")), "a", "left")
    others = marked.where("low is null").drop("low").join(lowest.where(~is_hub).drop("_edges"), "a")
    return marked.where("low is not null").unionByName(others)


def _towards_minimum(edges: DataFrame, least: float | None) -> DataFrame:
    """One round of star contraction over edges (a, b) with a > b; `least` as for `_beside_lowest`.

    First every node hands its larger neighbours to its smallest neighbour, then
    every node hands its smaller neighbours to the smallest of them.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _beside_lowest(both, least).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
    small = _beside_lowest(large, least).select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
    return small.distinct()


def _shape(edges: DataFrame) -> tuple[int, int, int]:
    """Number of edges, most edges of a node, and nodes that keep the edges from being stars around minima."""
    end = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up"))))
    nodes = edges.select(end.alias("e")).groupBy("e.node").agg(F.sum("e.up").alias("up"), F.count(F.lit(1)).alias("all"))
    # A node of a star has one smaller neighbour and no other, or larger ones only.
    return tuple(nodes.agg(F.coalesce(F.sum("up"), F.lit(0)), F.coalesce(F.max("all"), F.lit(0)), F.count_if((F.col("up") > 0) & (F.col("all") > 1))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: (node, component).

    `edges` holds two columns of one orderable type, in any direction, repeated or
    not; rows with a null or with equal ends link nothing.  The number of rounds
    grows with the logarithm of the longest chain; edges that are stars around their
    smallest nodes need none.  Every round is checkpointed, so a lost executor costs
    at most one round.
    """
    checkpoint_dir(edges.sparkSession)
    first, second = edges.columns
    known = edges.where(F.col(first) != F.col(second)).select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    known = known.distinct().checkpoint()
    while True:
        rows, most, unsettled = _shape(known)
        if not unsettled:
            break
        least = max(HUB_EDGES, 2 * rows * HUB_SHARE)
        known = _towards_minimum(known, least if most > least else None).checkpoint()
    roots = known.select(F.col("b").alias("a"), "b").distinct()
    return known.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
