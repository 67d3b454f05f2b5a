"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two bigint columns, in either direction, repeats and self-links
    allowed. Returns (node, component) for each node that isn't the smallest of
    its component; a node that is missing is its own component.

    A round first hangs the larger neighbours of every node on its smallest one,
    then does the same with the smaller neighbours. Both keep the components, and
    rounds end when each node hangs on its component's smallest. A node's
    neighbours are only ever reduced to a minimum, never gathered. Every round is
    written to the shared folder and the one before it removed.
    """
    spark = links.sparkSession
    scratch = Scratch(spark, "components")
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    edges, seen, n = scratch.save(edges, "0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges
        seen, n = state, n + 1
        edges = scratch.save(_small_star(_large_star(edges)), str(n))
        scratch.drop(str(n - 1))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("node").alias("u"), F.col("component").alias("v")).union(
        edges.select(F.col("component").alias("u"), F.col("node").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.where("v > u").join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("component")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("component").alias("m"))
    moved = edges.join(least, "node").where("component <> m").select(F.col("component").alias("node"), "m")
    return moved.union(least).distinct().withColumnRenamed("m", "component")
