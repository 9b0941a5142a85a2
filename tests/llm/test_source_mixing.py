"""Targets of sources against step-by-step sharing, and the tokens that a mix takes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dimforge.llm.source_mixing import mix_sources, source_targets


def shared(sizes, weights, total_percent, repeat):
    """Share out the total again and again until no source gets too much."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = sum(sizes.values()) * total_percent / 100, set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= repeat * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: float(repeat * sizes[s]) for s in full}
        left -= sum(repeat * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5, "c": 70, "é": 900, None: 33}, {"a": 10}, {None: 0, "b": 0}, {"a": 0, "b": 10, "c": 10, "d": 10}])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2), 150, 2).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(shared(sizes, (3, 1, 2), 150, 2))


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "b", "c", None]), rng.choice([None, *range(9)]), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int, plan string")
    mixed = lambda n: mix_sources(docs.repartition(n), F.col("words"), F.xxhash64("doc_id"), weights=(3, 1, 2), total_percent=150, max_repeat=2).collect()
    first = mixed(2)
    taken, target = {}, {}
    for r in first:
        assert 0 <= r["repeats"] <= 2
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["repeats"]
        target[r["source"]] = r["target"]
    assert len(first) == 3000 and all(abs(taken[s] - target[s]) <= 8 for s in taken)
    assert {(r["doc_id"], r["repeats"]) for r in first} == {(r["doc_id"], r["repeats"]) for r in mixed(5)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string")
    assert mix_sources(docs, F.lit(1), F.xxhash64("doc_id")).count() == 0
