"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours, hung on the smallest of the node and all its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("low"))
    return both.where("b > a").join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _flatten(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, hung on the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(lowest.hint("merge"), "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(lowest.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` of every node with an edge ``a, b``; a component is named by its smallest node.

    Nodes may be of any type that can be ordered. Edges move to ever smaller nodes until each leads
    straight to its component's smallest; a chain takes steps in proportion to the logarithm of its
    length. Every step is a table below ``folder``, so a lost executor costs one step at most. Tables are joined
    by merging: their small files would pass for tables that fit in memory.
    """
    spark, step, before = edges.sparkSession, 0, None
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        path = f"{folder}/step={step}"
        edges.write.parquet(path)
        edges = spark.read.schema(edges.schema).parquet(path)
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step, edges = state, step + 1, _flatten(_to_lowest(edges).where("a != b").distinct()).distinct()
