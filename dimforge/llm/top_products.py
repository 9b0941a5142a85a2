"""Find the vectors with the greatest inner products for many queries, exactly.

The inner product adds up one contribution for each dimension. Each dimension has a list of the
vectors sorted by their component, which a query reads from the end where its contributions are greatest.
While it reads all lists in step, every vector has a least and a greatest possible score: what
has been read, and for the rest what the lists still hold and what the lengths of both vectors allow. Vectors that
can't reach the k-th best least score are out. Once few are left, their final scores are resolved.

Queries and vectors meet in cells of bounded size, one for each block of vectors and group of queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.storage import stored
from dimforge.llm.vectors import matrix

#: Lists are read in so many steps, the first half of them at once: bounds are too wide before.
STEPS = 8


class SortedLists:
    """The vectors of a block, sorted by each of their components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        components = np.ascontiguousarray(vectors.T)
        self.order = np.argsort(-components, axis=1, kind="stable")
        self.values = np.take_along_axis(components, self.order, axis=1).astype(np.float64)
        place = np.empty_like(self.order)
        np.put_along_axis(place, self.order, np.arange(len(ids))[None, :], axis=1)
        self.place = np.ascontiguousarray(place.T.astype(np.int32))
        self.squares = (vectors.astype(np.float64) ** 2).sum(axis=1)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the k best vectors but the query's own, ties to the smaller id."""
        count = len(self.ids)
        weights, falling = query.astype(np.float64), query >= 0
        known, read_squares = np.zeros(count), np.zeros(count)
        in_play = np.flatnonzero(self.ids != query_id)
        slack = 1e-9 * (1 + np.abs(weights).sum() * np.abs(self.values[:, [0, -1]]).max(initial=0))  # for rounding
        at = 0
        for step in range(STEPS // 2, STEPS + 1):
            depth = count * step // STEPS
            for side, part in ((falling, slice(at, depth)), (~falling, slice(count - depth, count - at))):
                entries, values = self.order[side, part].ravel(), self.values[side, part]
                known += np.bincount(entries, (values * weights[side, None]).ravel(), count)
                read_squares += np.bincount(entries, np.square(values).ravel(), count)
            at = depth
            low = high = known[in_play]
            if 0 < depth < count:
                unread = ((self.place[in_play] >= np.where(falling, depth, count - depth).astype(np.int32)) == falling).astype(np.float32)
                listed = np.where(falling, self.values[:, depth - 1], self.values[:, count - depth]) * weights
                sums = unread @ np.stack([listed, weights**2], axis=1).astype(np.float32)
                most, own = sums.T.astype(np.float64) + 1e-5 * np.array([[np.abs(listed).sum()], [(weights**2).sum()]])
                lengths = np.sqrt(own * np.maximum(self.squares[in_play] - read_squares[in_play], 0))
                low, high = low - lengths, high + np.minimum(most, lengths)
            if len(in_play) > k:
                in_play = in_play[high >= np.partition(low, len(low) - k)[len(low) - k] - slack]
            if len(in_play) <= max(k, count // 64):
                break
        scores = self.vectors[in_play] @ query
        best = np.lexsort((self.ids[in_play], -scores))[:k]
        return self.ids[in_play][best], scores[best]


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, block: int = 4096, group: int = 4096) -> DataFrame:
    """Rows (query_id, rank, id, score) with the `k` greatest inner products of each query, ties to the smaller id.

    `vectors` has columns id long and vector array<long> (see ``whole_vectors``). Rows for which `is_query` holds are queries
    against all rows but those with their own id. Vectors of other lengths than the query's are not compared,
    and rows without an id take no part. Repeated rows count one by one, as queries too. A query has fewer
    than `k` rows if there are fewer vectors to compare, and none without any.
    """
    vectors = stored(vectors.where("id is not null").select("id", "vector"), "vectors").withColumn("at", F.monotonically_increasing_id())
    queries = vectors.where(is_query)
    blocks, groups = (max(1, math.ceil(rows.count() / most)) for rows, most in ((vectors, block), (queries, group)))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["size", "block", "group"]
    listed = vectors.select("id", "vector", F.size("vector").alias("size"), (F.col("at") % blocks).cast("int").alias("block"), numbers(groups).alias("group"))
    asked = queries.select("id", "vector", "at", F.size("vector").alias("size"), numbers(blocks).alias("block"), F.pmod(F.xxhash64("at"), F.lit(groups)).cast("int").alias("group"))

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(candidates) and len(wanted):
            lists = SortedLists(candidates["id"].to_numpy(), matrix(candidates["vector"]))
            for number, query_id, query in zip(wanted["at"].to_pylist(), wanted["id"].to_pylist(), matrix(wanted["vector"]), strict=True):
                rows += [(number, query_id, *found) for found in zip(*(x.tolist() for x in lists.top(query_id, query, k)), strict=True)]
        names = ["at", "query_id", "id", "score"]
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else [()] * 4)], names)

    found = listed.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(search, "at long, query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("at").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
