"""Deal documents to shards through a weighted tree of regions, racks and shards.

At every level, a row draws a number for each child from a hash of its key and the
child's name, and follows the smallest one. Draws are exponential with the child's
weight as rate, so children get rows in proportion to the weight below them. A
change of weights only moves rows into or out of the subtrees whose weights
change: new shards under a region of their own take rows, and no others exchange any.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.words import unused

#: Weights of shards, or subtrees, by name; names of shards are whole numbers.
Tree = Mapping[str, "Tree | float"]

PART_BITS = 12


def weight(tree: Tree | float) -> float:
    return sum(map(weight, tree.values())) if isinstance(tree, Mapping) else float(tree)


def placed(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard that a 64-bit key falls to."""
    choices = []
    for name, child in tree.items():
        if weight(child) <= 0:
            continue
        at = f"{path}/{name}"
        # A uniform number above 0 and up to 1, of 52 bits.
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(at), key), 12) + 1) / float(1 << 52)
        below = placed(key, child, at) if isinstance(child, Mapping) else F.lit(int(name))
        choices.append(F.struct((-F.log(uniform) / weight(child)).alias("draw"), below.alias("shard")))
    return F.array_min(F.array(*choices))["shard"]


def even_tree(shards: int, racks: int = 4, regions: int = 2) -> dict:
    """Shards 0 to `shards` - 1 of equal weight, dealt over racks and regions."""
    tree: dict = {}
    for shard in range(shards):
        rack = shard % (racks * regions)
        tree.setdefault(f"region{rack % regions}", {}).setdefault(f"rack{rack // regions}", {})[str(shard)] = 1.0
    return tree


def grown_tree(tree: Tree, shard: int) -> dict:
    """The tree with one more shard in a region of its own, so that rows only move into it."""
    return {**tree, f"region-of-{shard}": {"rack0": {str(shard): 1.0}}}


def number_rows(rows: DataFrame, shard: str, order: Column, slot: str = "slot") -> DataFrame:
    """`rows` with a position in the shard, from 0 without gaps, in the order of a 64-bit hash.

    A shard is numbered in 2**PART_BITS ranges of the hash at once; each starts where the
    counts of the ranges before it end. The result replaces a column named `slot`.
    """
    part, at = unused(rows, "part"), unused(rows, "at")
    rows = rows.withColumn(part, F.shiftrightunsigned(order, 64 - PART_BITS).cast("int"))
    counts = rows.groupBy(F.col(shard).alias("shard"), F.col(part).alias("part")).agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.struct("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")).alias(at))
    placed_rows = rows.withColumn(slot, F.row_number().over(Window.partitionBy(shard, part).orderBy(order)))
    joined = placed_rows.join(starts, (F.col(shard) == F.col(at)["shard"]) & (F.col(part) == F.col(at)["part"]))
    return joined.withColumn(slot, F.col(at)["start"] + F.col(slot) - 1).drop(part, at)
