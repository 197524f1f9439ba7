"""Connected components of large graphs by alternating stars.

Every step hangs neighbours on the smallest node around (large star: the larger ones,
small star: the smaller ones) until each component is one star around its smallest node.
The number of steps grows with the logarithm of a component's size, no node's links are
gathered in one place, and the graph never leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.llm.stored import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One step. ``links`` has ``a`` > ``b``; so has the result."""
    around = links.union(links.select("b", "a")) if larger else links
    least = stored(around.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least")),
                   "components")
    hung = around.join(least, "a")
    moved = hung.where("b > a" if larger else "b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.where("least < a").select("a", F.col("least").alias("b"))
    return (moved if larger else moved.union(own)).where("a > b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest node) of every node of ``links`` but the smallest ones.

    ``links`` has two columns with the linked nodes, in any order; null ends, self-links and
    repeated links are of no effect. Nodes that aren't in the result are their own component.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("_a"),
                                F.col(b).alias("_b"))
                   .where("_a is not null and _b is not null and a > b").select("a", "b").distinct(), "components")
    state = None
    while (now := _state(links)) != state:
        state = now
        links = stored(_star(stored(_star(links, True), "components"), False), "components")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
