"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import ensure_checkpoint_dir


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger end first and no loops."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                        F.least("a", "b").alias("b")).distinct()


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them.

    ``both_ways`` moves the larger neighbours of a node, otherwise the smaller ones and the node
    itself move. Either step keeps every component connected.
    """
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))
                             ) if both_ways else links
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(smallest, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return _ordered(moved)
    return _ordered(moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        smallest.select("a", F.col("m").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    The number of steps grows with the logarithm of a component's size. Each step is
    checkpointed, so the plan stays short and a lost executor repeats one step at most. Nodes
    without links are absent.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links, before = _ordered(links).checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = state
        links = _star(_star(links, both_ways=True), both_ways=False).checkpoint()
