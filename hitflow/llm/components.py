"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitflow.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of an edge.

    ``edges`` has the integer columns ``a`` and ``b``, in any order and number. Each round maps a
    node to its smallest neighbour, then replaces the ends of every edge by what they map to, so
    at least half of the connected nodes go. A node with a third of all edges is one sum of
    partial minima and one skewed join side, never one group.
    """
    edges = saved(edges.where("a <> b").distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = saved(
            both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("parent")),
            "parents",
        )
        rounds.append(parents)
        left = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        edges = saved(
            edges.join(left, "a")
            .join(right, "b")
            .where("pa <> pb")
            .select(F.col("pa").alias("a"), F.col("pb").alias("b"))
            .distinct(),
            "edges",
        )
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0].withColumnRenamed("parent", "component")
    for parents in rounds[1:]:
        step = parents.select(F.col("node").alias("component"), "parent")
        found = found.join(step, "component", "left").select(
            "node", F.coalesce("parent", "component").alias("component")
        )
    return found
