"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keylog.llm.common import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``(src, dst)`` edges; a component is named by its smallest node.

    Each round links every node's neighbours to the smallest among them, first
    the larger neighbours, then the smaller ones, which turns each component
    into a star in a number of rounds that grows with the logarithm of its
    size. A node's neighbours are only ever aggregated and joined, never gathered.
    """
    stars = cut(
        edges.filter("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    )
    seen = None
    while (state := signature(stars)) != seen:
        seen = state
        stars = cut(small_star(large_star(stars)))
    centres = stars.select("v", F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres)


def signature(edges: DataFrame) -> tuple:
    """A few numbers that change when the edges do."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.bit_xor(h), F.sum(F.shiftright(h, 20))).first())


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest).distinct()
