"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathwright.sources.storage import stored



def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node: its larger neighbours in
    a large star, the others in a small one."""
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"), F.xxhash64("a", F.lit(1)).alias("spread"))
    # "spread" makes both sides shuffle for the join, so that a node with many edges can be split.
    joined = edges.withColumn("spread", F.xxhash64("a", F.lit(1))).join(least, ["a", "spread"])
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``) but the smallest of each
    component, whose name it gives. Large and small stars alternate until every edge leads to the
    smallest node, after about as many rounds as the logarithm of the longest path."""
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = stored(_star(_star(edges, large=True), large=False))
