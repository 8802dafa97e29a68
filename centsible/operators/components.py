"""Connected components of a graph given as links between pairs of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: every key of ``links`` (columns ``a, b``) with the
    smallest key it can reach.

    Each round hangs larger neighbours, then smaller ones, on the smallest
    neighbour of their node, so paths shrink to stars within a logarithmic
    number of rounds; it ends when a round changes nothing.  The smallest
    neighbour is found by an aggregation, which a node with very many links
    does not slow down.  Rounds are checkpointed."""
    scratch_root(links.sparkSession)
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).where("node IS NOT NULL").distinct()
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).collect()[0])
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionByName(smallest.withColumnRenamed("least", "b")))
        edges = smaller.where("a <> b").distinct().checkpoint()
        # Shuffle files of finished rounds go when the JVM finds them unused.
        links.sparkSession.sparkContext._jvm.System.gc()
        before, now = now, state(edges)
    return (nodes.join(edges.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))


def with_links(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after further ``links`` (columns ``a, b``): only the
    components that these join are worked out again."""
    def placed(side: str) -> DataFrame:
        return components.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
    between = (links.join(placed("a"), "a", "left").join(placed("b"), "b", "left")
               .select(F.coalesce("component_a", "a").alias("a"), F.coalesce("component_b", "b").alias("b")).where("a <> b").distinct().checkpoint())
    if between.isEmpty():
        return components
    joined = connected_components(between).checkpoint()
    new = joined.join(components, "node", "left_anti")
    moved = components.join(joined.select(F.col("node").alias("component"), F.col("component").alias("least")), "component", "left")
    return moved.select("node", F.coalesce("least", "component").alias("component")).unionByName(new).checkpoint()
