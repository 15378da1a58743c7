"""Connected components of an edge table, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from benchlab.llm.common import saved


def _lowest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b: long) with the smallest node it can reach.

    Returns (node, component) for every node that occurs in an edge; null ends
    and loops are ignored, and an empty table gives an empty result. Each round
    ties every node's larger neighbours, then its smaller ones, to the smallest
    neighbour, so that the graph becomes a set of stars after few rounds. Minima
    are combined before the shuffle and the joins split hot nodes; each
    round's edges are written, so a lost executor costs one round at most.
    """
    current = saved(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "component-edges")
    before = None
    while True:
        both = current.union(current.select("v", "u"))
        low = _lowest(both).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = _lowest(large)
        small = (large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(low.select("u", "low")).distinct())
        current = saved(spark, small, "component-edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    # Every edge now leads from a node straight to its component's smallest node.
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(current.select("v", "v").distinct()))
