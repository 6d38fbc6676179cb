"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame) -> DataFrame:
    """Link the neighbours of every node a, and a itself, to the smallest b among them. Needs b < a."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a")
    return joined.select(F.col("a"), F.col("least").alias("b")).union(
        joined.select(F.col("b").alias("a"), F.col("least").alias("b"))).filter("a <> b").distinct()


def _larger_neighbours(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or to the node."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (both.join(least, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b) of longs; component is the smallest node. Single nodes aren't listed.

    The two steps turn every component into a star around its smallest node in a number of rounds that
    grows with the logarithm of its size. Links never gather at a node: only minima are aggregated.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        links = _stars(_larger_neighbours(links)).checkpoint()
