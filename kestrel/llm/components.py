"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.frames import staged


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Link every kept neighbour of a node to the smallest node around it."""
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(smallest, "u").filter(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has columns (u, v), undirected, nulls and loops ignored. Returns
    (node, root) for every node with an edge to another one, ``root`` being
    the smallest node of its component.

    Large-star and small-star steps alternate: nodes are linked to the
    smallest node seen so far, first on the side of larger neighbours, then
    of smaller ones, until every component is a star. Each round is written
    to the shared folder, so plans stay short and lost executors cost at most
    one round.
    """
    edges = staged(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "edges")
    state = None
    while True:
        large = _to_smallest(_both_ways(edges), "v > u").filter("u <> v").distinct()
        # Larger end first: the small-star step looks at smaller neighbours only.
        large = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        small = _to_smallest(large, "v <> m").unionByName(large.groupBy("u").agg(F.min("v").alias("v")))
        edges = staged(small.filter("u <> v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
