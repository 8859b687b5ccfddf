"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """`pairs` (a, b) with the smallest of each a and its partners as `low`."""
    low = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return pairs.join(low, "a")


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes in `links` (a, b); a component is named by its smallest node.

    Alternates two steps that keep the components: each node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are. The graph ends as a
    star around each smallest node, after a number of rounds that grows with the
    logarithm of the nodes. Each round is written to the shared folder.
    """
    edges, before = stored(_distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = now
        both = edges.union(edges.select("b", "a"))
        large = _distinct(_to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        small = _to_smallest(large)
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low")))
        edges = stored(_distinct(small), "links")
