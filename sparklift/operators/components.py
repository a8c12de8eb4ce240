"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import cut_lineage

# Nodes with more than this share of all edges are joined by broadcast: there can't be more than 10,000.
MOST_HUBS = 10_000


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """The smallest neighbour ``b`` of each node ``a`` as ``least``, and how many it has. Stored."""
    return cut_lineage(edges.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("degree")))


def _with_least(edges: DataFrame, end: str, nodes: DataFrame, n_edges: int) -> DataFrame:
    """``edges`` with ``least`` of the node in column ``end``. The edges of a hub stay where they are."""
    nodes = nodes.withColumnRenamed("a", end)
    is_hub = F.col("degree") * MOST_HUBS > n_edges
    hubs = F.broadcast(nodes.where(is_hub).select(end, "least"))
    rest = edges.join(hubs, end, "left_anti").join(nodes.where(~is_hub).select(end, "least"), end)
    return edges.join(hubs, end).unionByName(rest)


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node that has an edge, with the smallest node it can reach: columns ``node``, ``root``.

    ``edges`` has two columns of node ids; direction, repeats and loops don't matter, and edges with a
    null end are ignored. Every round hangs the neighbours of each node on its smallest neighbour,
    first the larger ones, then the smaller ones, until the graph is a set of stars. That takes
    few rounds even for long chains, and never gathers a component in one place.

    Each step of a round is stored. As one query, a round would repeat its first steps inside every
    later one, and such plans fill the driver's memory.
    """
    a, b = edges.columns
    edges = cut_lineage(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    while True:
        nodes = _least_neighbours(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        # in a star, only the smallest node has more than one neighbour
        n_edges, unsettled = nodes.agg(F.sum("degree"), F.count_if(F.expr("degree > 1 AND least < a"))).first()
        if not unsettled:
            return nodes.select(F.col("a").alias("node"), F.least("a", "least").alias("root"))
        large = _with_least(edges, "b", nodes, n_edges).select("a", F.least("b", "least").alias("b"))
        large = cut_lineage(large.distinct())
        nodes = _least_neighbours(large)
        small = _with_least(large, "a", nodes.where("degree > 1"), n_edges).where("b > least")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = cut_lineage(small.unionByName(nodes.select("a", F.col("least").alias("b"))).distinct())
