"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.llm.tables import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for all nodes of ``links`` (``a``, ``b``: long).

    Every node points at a smaller node of its component. Each round, a node and the node it
    points at take the smallest grandparent seen among the node's neighbours, which shortens
    all paths by half or more; it ends when nothing changes. Hubs cost nothing special: minima
    are combined before the shuffle, and joins on a hub's id are split by adaptive execution.
    """
    both_ways = F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
    ))
    edges = stage(links.filter("a != b").select(both_ways.alias("e")).select("e.*").distinct(), "edges")
    parents = stage(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("parent")), "parents")
    total = None
    while True:
        now = parents.agg(F.sum(F.col("parent").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return parents.withColumnRenamed("parent", "component")
        total = now
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        grand = stage(parents.join(above, "parent"), "grandparents")
        near = (
            edges.join(grand.select(F.col("node").alias("other"), "grand"), "other")
            .groupBy("node").agg(F.min("grand").alias("low"))
        )
        moves = F.explode(F.array(
            F.struct(F.col("node"), F.least("grand", "low").alias("parent")),
            F.struct(F.col("parent").alias("node"), F.col("low").alias("parent")),
        ))
        parents = stage(
            near.join(grand, "node").select(moves.alias("m")).select("m.*")
            .groupBy("node").agg(F.min("parent").alias("parent")),
            "parents",
        )
