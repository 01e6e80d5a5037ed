"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the least node it is connected with, ``component``, for edges ``a``, ``b`` (longs).

    Alternates two steps until nothing changes: link every larger neighbour of a node to the
    node's least neighbour, then do the same with the smaller ones. Stars are stable, and any graph
    becomes a set of stars in a number of steps that grows with the logarithm of its size.
    """
    edges = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _link_to_least(both, F.col("b") > F.col("a"))
        small = staged(_link_to_least(large, F.col("b") < F.col("a")), "edges")
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = small


def _link_to_least(edges: DataFrame, which) -> DataFrame:
    """Each node's chosen neighbours, and the node itself, linked to its least neighbour."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = edges.where(which).join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    itself = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return linked.unionAll(itself).where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
