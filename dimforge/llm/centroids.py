"""Cluster vectors of whole numbers around centroids.

A component only takes few values, so the squared difference to every centroid is
looked up rather than computed: for each dimension, a table has one row for each value that
occurs and one column for each centroid. The distances of a vector are the sum of one table row
for each dimension. All arithmetic is in whole numbers, so results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.vectors import matrix

SLICE_ROWS = 2048


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The squared distance of every vector to every centroid."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for dimension in range(vectors.shape[1]):
        values, row = np.unique(vectors[:, dimension], return_inverse=True)
        table = (values[:, None] - centroids[None, :, dimension]) ** 2
        total += table[row]
    return total


def nearest(column: pa.Array, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, vectors, number of the nearest centroid, squared distance), some rows at a time. Ties go to the smaller number."""
    for at in range(0, len(column), SLICE_ROWS):
        vectors = matrix(column.slice(at, SLICE_ROWS))
        found = distances(vectors, centroids)
        cluster = found.argmin(axis=1)
        yield at, vectors, cluster, found[np.arange(len(cluster)), cluster]


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored mean of the vectors that each is nearest to; without any, it stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, members, cluster, _ in nearest(batch.column("vector"), centroids):
                counts += np.bincount(cluster, minlength=len(counts))
                order = np.argsort(cluster, kind="stable")
                present, first = np.unique(cluster[order], return_index=True)
                sums[present] += np.add.reduceat(members[order], first, axis=0)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "members", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, members long, sums array<long>")
    added = parts.select("cluster", "members", F.posexplode("sums").alias("dimension", "sum")).groupBy("cluster", "dimension").agg(F.sum("members").alias("members"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
    after = centroids.copy()
    for row in added.collect():  # one for each centroid and dimension
        after[row["cluster"], row["dimension"]] = int(row["sum"]) // row["members"]
    return after


def fit_centroids(vectors: DataFrame, order: Column, clusters: int, rounds: int) -> np.ndarray:
    """The centroids after `rounds` rounds, as a matrix of whole numbers.

    `vectors` has a column `vector` of equally long lists (see ``whole_vectors``) and should be stored, as every round
    reads it. The first `clusters` vectors by `order` are the first centroids; there are fewer if there are fewer vectors.
    Equal vectors may start several centroids; the first then takes them all.
    """
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)
    return centroids


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Rows (id, cluster, distance) for `vectors` with columns id and vector: the nearest centroid and its squared distance."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, cluster, distance in nearest(batch.column("vector"), centroids):
                yield pa.record_batch([batch.column("id").slice(at, len(cluster)), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return vectors.select("id", "vector").mapInArrow(place, f"id {dict(vectors.dtypes)['id']}, cluster int, distance long")
