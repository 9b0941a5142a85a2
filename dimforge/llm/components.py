"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.storage import stored


def star(links: DataFrame, larger: bool) -> DataFrame:
    """Link every neighbour of a node to the node's smallest neighbour instead.

    `larger` moves the neighbours with larger ids than the node, else the
    node itself and those with smaller ids move.
    """
    links = links.select("a", "b").where("a > b")
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component): the smallest node reachable from every linked node.

    `links` has two long columns a and b. Alternating star operations flatten
    the graph to depth one in a number of rounds that grows with the
    logarithm of its size; each round is stored, and no node's neighbours are gathered in one task.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = stored(star(star(links, larger=True), larger=False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
