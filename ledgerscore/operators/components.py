"""Connected components of an undirected graph, by alternating large-star and
small-star rounds (Kiveris et al., SoCC 2014).

The result is a star per component around its least node. A round costs joins
on node ids in which one side has a single row per node, so a node with very
many links can be split over tasks by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.session import checkpoint


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edge list ``u, v`` (ids of any
    ordered type); ``root`` is the least node of the component. Links of a node
    to itself and links with a null end are ignored. Runs until nothing changes."""
    linked = edges.where("u is not null and v is not null and u != v")
    e = checkpoint(linked.select(F.greatest("u", "v").alias("a"), F.least("u", "v").alias("b")).distinct())
    while True:
        # Large star: the larger neighbours of a node link to its least neighbour.
        least = e.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
        large = e.join(least, "b", "left").select("a", F.coalesce("m", "b").alias("b")).distinct()
        # Small star: a node and its smaller neighbours link to the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
        moved = large.join(least.where("n > 1"), "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = checkpoint(least.select("a", F.col("m").alias("b")).unionByName(moved).distinct())
        # Stars only: every node has one link, and no centre has a smaller neighbour.
        several = after.groupBy("a").count().where("count > 1").select("a")
        centres = after.select(F.col("b").alias("a")).distinct().join(after.select("a"), "a", "left_semi")
        e = after
        if several.unionByName(centres).isEmpty():
            break
    centres = e.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return e.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(centres)
