"""Remove passages that appeared before, in the same document or in one with a smaller id.

A passage is a run of `width` words. Rabin-Karp hashes of every such window of
every document are counted across the corpus; a window goes if an equal one
starts earlier, and overlapping windows merge into maximal intervals. Windows
are judged on the input, so removing one passage never hides another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.shared_hashes import deal, first_of_runs
from dimforge.llm.word_hashes import byte_codes, slices, window_hashes, word_hashes, word_spans

UNNAMED = np.iinfo(np.int64).max
SPANS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))


def first_owner(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal hashes start, and the smallest owner of each entry's run."""
    first = first_of_runs(hashes)
    return first, owners[np.flatnonzero(first)][np.cumsum(first) - 1]


def cut(text: str, counts: int, windows: np.ndarray, elsewhere: np.ndarray | None, width: int) -> tuple[list[dict], str]:
    """The intervals of words that go, and the words that stay."""
    gone = np.ones(len(windows), bool)
    gone[np.unique(windows, return_index=True)[1]] = False
    if elsewhere is not None:
        gone |= np.isin(windows, elsewhere)
    at = np.flatnonzero(gone)
    words = text.encode().split()
    if not len(at):
        return [], b" ".join(words).decode()
    edge = np.zeros(counts + 1, np.int32)
    edge[at] += 1
    edge[at + width] -= 1
    edge = np.flatnonzero(np.diff(np.cumsum(edge) > 0, prepend=False))
    spans = [{"first": int(a), "end": int(b)} for a, b in zip(edge[::2], edge[1::2], strict=True)]
    kept = [w for a, b in zip([0, *edge[1::2]], [*edge[::2], counts], strict=True) for w in words[a:b]]
    return spans, b" ".join(kept).decode()


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 20) -> DataFrame:
    """One row for each row of `docs`: its id, n_words, removed and kept.

    `removed` lists maximal intervals of word positions (first, end exclusive);
    `kept` joins the other words by one space. Texts that are null or shorter
    than `width` words lose nothing. Rows with one id count as one place in
    the order: they lose what smaller ids hold and what they repeat
    themselves, not what they share with each other. A null id comes last.
    Other columns of `docs` are not read.
    """
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(UNNAMED)).alias("key"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    codes = byte_codes(fold_case=False)

    def windows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for row, _, data, offsets in slices(texts):
            starts, _, counts = word_spans(data, offsets)
            hashes, at = window_hashes(word_hashes(data, starts, codes), counts, width)
            yield row, counts, hashes, np.searchsorted(at, np.append(0, np.cumsum(counts)))

    def held(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = batch.column("key").to_numpy()
        for row, counts, hashes, cuts in windows(batch.column("text")):
            yield hashes, np.repeat(keys[row : row + len(counts)], np.diff(cuts))

    def settle(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, smallest = first_owner(hashes, owners)
        return owners > smallest, first

    def later(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
        return owners > first_owner(hashes, owners)[1]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, elsewhere = batch.column("text"), batch.column("elsewhere")
            for row, counts, hashes, cuts in windows(texts):
                done = [
                    cut(texts[row + i].as_py() or "", int(n), hashes[cuts[i] : cuts[i + 1]], elsewhere[row + i].values.to_numpy(zero_copy_only=False).view(np.uint64) if elsewhere[row + i].is_valid else None, width)
                    for i, n in enumerate(counts)
                ]
                yield pa.record_batch(
                    [batch.column("id").slice(row, len(counts)), pa.array(counts, pa.int64()), pa.array([x for x, _ in done], SPANS), pa.array([x for _, x in done], pa.string())],
                    ["id", "n_words", "removed", "kept"],
                )

    earlier = deal(docs.select("key", "text"), held, settle, later, "key long, hash long").groupBy("key").agg(F.collect_set("hash").alias("elsewhere"))
    kind = dict(docs.dtypes)["id"]
    cleaned = docs.join(earlier, "key", "left").select("id", "text", "elsewhere").mapInArrow(clean, f"id {kind}, n_words long, removed array<struct<first:int,end:int>>, kept string")
    return cleaned.withColumnRenamed("id", doc_id)
