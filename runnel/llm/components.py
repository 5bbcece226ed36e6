"""Connected components of a table of links.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014).  Each step points the neighbours of
a node to the smallest node near it; links stay about as many as they were and
no group of linked nodes is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.storage import store


def _smallest(links: DataFrame, node: str, near: str) -> DataFrame:
    """The smallest neighbour of each node.  Stored, so that the join that
    follows reads plain rows on both sides and a hot node can be split."""
    return store(links.groupBy(node).agg(F.min(near).alias("m")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and
    ``b``, integers); the component is its smallest node.  Links of a node to
    itself and nulls are ignored, so a table without others gives no rows."""
    edges = store(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = _smallest(both, "a", "b").select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
        large = store(edges.join(near, "b").select("a", F.col("m").alias("b")).distinct())
        near = _smallest(large, "a", "b")
        small = large.join(near, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        edges = store(near.withColumnRenamed("m", "b").unionByName(small).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _settled(edges: DataFrame) -> bool:
    """Whether every node points to one smaller node that points nowhere."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("met")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("met"))
    )
    return roles.groupBy("node").agg(F.sum("points").alias("points"), F.max("met").alias("met")).filter("points + met > 1").isEmpty()
