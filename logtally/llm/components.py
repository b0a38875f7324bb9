"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): the component is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its smallest one, then
    its smaller ones. Each keeps the components as they are and shortens the paths, so the rounds grow with the
    logarithm of the longest path, and the links never outnumber those given. Each round is checkpointed.
    Null ends and links of a node to itself are skipped; an empty table gives no rows.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")).toDF("node", "near") if larger else edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
        least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        tied = both.join(least, "node")
        if larger:
            tied = tied.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
        else:
            tied = tied.select(F.col("near").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
        return tied.where("a <> b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        edges = star(star(edges, True), False).checkpoint()
        state = edges.agg(F.count("a"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
