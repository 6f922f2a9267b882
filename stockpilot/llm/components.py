"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpilot.llm.scratch import written


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to its least neighbour: the larger
    ones, or the smaller ones and the node itself."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    near = both.join(least, "a")
    moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = (near.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionAll(least.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b), long columns; a
    component is named after its least node.

    Two kinds of rounds alternate, which make every component a star around
    its least node after a number of rounds that grows with the logarithm of
    its size.  Links may repeat, point either way or to the node itself.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "links")
    state = None
    while True:
        edges = written(_to_least(_to_least(edges, larger=True), larger=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
