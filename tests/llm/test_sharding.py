"""Shares of shards, what moves when the tree changes, and numbering within shards."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from dimforge.llm.sharding import even_tree, grown_tree, number_rows, placed


def test_rows_follow_weights_and_move_only_into_a_new_shard(spark):
    tree = {"r0": {"k0": {"0": 1, "1": 3}}, "r1": {"k0": {"2": 2}, "k1": {"3": 2, "4": 0}}}
    rows = spark.range(40_000).select(placed(F.xxhash64("id"), tree).alias("a"), placed(F.xxhash64("id"), grown_tree(tree, 5)).alias("b")).collect()
    shares = Counter(r["a"] for r in rows)
    assert set(shares) == {0, 1, 2, 3} and all(abs(shares[s] - 5000 * w) < 500 for s, w in {0: 1, 1: 3, 2: 2, 3: 2}.items())
    assert {r["b"] for r in rows if r["a"] != r["b"]} == {5}


def test_weights_of_one_region_leave_the_others_alone(spark):
    old = {"r0": {"k0": {"0": 1, "1": 3}}, "r1": {"k0": {"2": 2}, "k1": {"3": 2}}}
    new = {"r0": {"k0": {"0": 3, "1": 1}}, "r1": old["r1"]}
    rows = spark.range(5000).select(placed(F.xxhash64("id"), old).alias("a"), placed(F.xxhash64("id"), new).alias("b")).collect()
    assert all(r["a"] == r["b"] or {r["a"], r["b"]} == {0, 1} for r in rows)


def test_slots_have_no_gaps(spark):
    docs = spark.range(3000).withColumn("id", F.when(F.col("id") % 3 != 0, F.col("id") % 700)).withColumns({"slot": F.lit("x"), "part": F.lit(1), "at": F.lit(2)})
    rows = number_rows(docs.withColumn("shard", placed(F.xxhash64("id"), even_tree(16))), "shard", F.xxhash64("id")).collect()
    for shard in range(16):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == 3000
    assert number_rows(spark.createDataFrame([], "id long, shard int"), "shard", F.xxhash64("id")).count() == 0
