"""Connected components of a table of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b: bigint) with their component's smallest node.

    Alternates two steps until no link changes: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones.  Links stay as
    many as at first or become fewer, and end as stars around the smallest
    nodes.  Returns (node, component); nodes without a link to another node
    are left out.
    """
    links = stored(_ordered(links), "links")
    total = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        # Links run from the larger node a to the smaller node b.
        wide = links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b"))
        wide = stored(_ordered(wide), "wide")
        least = stored(wide.groupBy("a").agg(F.min("b").alias("m")), "least")
        near = wide.join(least, "a")
        near = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        links = stored(_ordered(near), "links")
        before, total = total, _digest(links)
        if total == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _ordered(links: DataFrame) -> DataFrame:
    return links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
