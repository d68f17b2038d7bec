"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import Scratch


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either a root or hangs on one root alone."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("links"))
    return nodes.where("up > 0 and links > 1").isEmpty()


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """node and root, the smallest node that it is linked with over any path.

    ``links`` has the columns a and b. Nodes without links are not returned. Large-star
    and small-star steps alternate until every node hangs on its root, which takes about
    the logarithm of the longest path; each round is written to shared storage.
    """
    links = scratch.keep(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), f"{name}-0"
    )
    turn = 0
    while not _are_stars(links):
        turn += 1
        # large star: what hangs on a node moves to the smallest neighbour of that node, or stays
        smallest = links.select("b", F.col("b").alias("low")).unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("low")))
        large = links.join(smallest.groupBy("b").agg(F.min("low").alias("low")), "b").select("a", F.col("low").alias("b")).distinct()
        # small star: a node and the smaller ones that it hangs on move to the smallest of these
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = scratch.keep(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), f"{name}-{turn}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
