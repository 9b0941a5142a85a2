"""Clusters and top products of vectors against plain loops over all vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm.centroids import assigned, fit_centroids
from dimforge.llm.top_products import SortedLists, top_products
from dimforge.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def some_vectors(count, size, seed):
    draw = random.Random(seed)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(size)], "x", None) for i in range(count)]
    return rows + rows[3:6] + [(900 + i, rows[7][1], "copy", None) for i in range(30)]


ODD = [
    (None, [0.5] * 4, None, None), (1000, None, None, None), (1001, [], None, None), (1002, [0.1, None, 0.2, 0.3], None, None), (1003, [0.1, float("nan"), 0.2, 0.3], None, None),
    (1004, [float("-inf")] * 4, None, None), (1005, [0.1] * 3, None, None), (1006, [3e38] * 4, None, None),
]


def scaled(rows, size):
    whole = [(i, v) for i, v, *_ in rows if v and len(v) == size and all(x is not None and abs(x) < 1e6 for x in v)]
    return [i for i, _ in whole], np.floor(256 * np.array([v for _, v in whole], np.float32).astype(np.float64)).astype(np.int64)


@pytest.mark.parametrize("clusters", [1, 6, 500])
def test_clusters_equal_plain_rounds(spark, clusters):
    rows = some_vectors(120, 4, 1) + ODD
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), "vec_id", "embedding", size=4)
    centroids = fit_centroids(vectors, F.col("id") * 7 % 31, clusters, rounds=3)
    ids, points = scaled(rows, 4)
    start = sorted(range(len(ids)), key=lambda i: (ids[i] is None, (ids[i] or 0) * 7 % 31, points[i].tolist()))[:clusters]
    expected = points[start].copy()
    for _ in range(3):
        nearest = ((points[:, None] - expected[None]) ** 2).sum(axis=2).argmin(axis=1)
        for k in set(nearest.tolist()):
            expected[k] = points[nearest == k].sum(axis=0) // (nearest == k).sum()
    assert centroids.tolist() == expected.tolist()
    away = ((points[:, None] - expected[None]) ** 2).sum(axis=2)
    told = sorted((i or -1, k, d) for i, k, d in assigned(vectors, centroids).collect())
    assert told == sorted((i or -1, int(k), int(d[k])) for i, k, d in zip(ids, away.argmin(axis=1), away, strict=True))


def test_no_vectors_give_no_clusters(spark):
    vectors = whole_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding")
    centroids = fit_centroids(vectors, F.col("id"), 3, rounds=2)
    assert len(centroids) == 0
    assert assigned(vectors, centroids).collect() == []
    assert top_products(vectors, F.lit(True)).collect() == []


@pytest.mark.parametrize("cells", [{"block": 40, "group": 9}, {}])
def test_top_products_equal_all_products(spark, cells):
    rows = some_vectors(150, 6, 2) + some_vectors(9, 4, 3)[:3] + ODD
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id", "embedding")
    found = top_products(vectors, F.col("id") % 5 == 0, k=4, **cells)
    expected = []
    for size in (4, 6, 3):
        ids, points = scaled(rows, size)
        for query, point in zip(ids, points, strict=True):
            if query is not None and query % 5 == 0:
                others = sorted((-int(p @ point), i) for i, p in zip(ids, points, strict=True) if i is not None and i != query)[:4]
                expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(others, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_lists_stop_early_without_losing_matches():
    draw = np.random.default_rng(5)
    points = draw.integers(-200, 200, (2000, 16))
    points[:40] = points[0] + draw.integers(-9, 9, (40, 16))  # many close to the best
    points[40:80] = points[40]  # ties
    lists = SortedLists(draw.permutation(2000), points)
    for row in range(0, 120, 3):
        ids, scores = lists.top(int(lists.ids[row]), points[row], 5)
        ranked = sorted((-int(p @ points[row]), int(i)) for i, p in zip(lists.ids, points, strict=True) if i != lists.ids[row])[:5]
        assert list(zip((-scores).tolist(), ids.tolist(), strict=True)) == ranked
