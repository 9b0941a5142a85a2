"""Find out which hashes several owners hold, without sending the hashes as rows.

Every owner (a document, or a set of shingles) holds many 64-bit hashes. They
are dealt to partitions by hash, packed as binary columns: about nine bytes
for each hash where a row would take three times that. Before anything is sent, hashes
that several owners of one batch hold are settled on the spot and sent once,
so a hash that a third of all owners hold costs a partition no more than one
entry for each batch of input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "part int, settled boolean, hashes binary, owners binary, counts binary"
BATCH_HASHES = 1_000_000
NOBODY = np.iinfo(np.int64).min

Held = tuple[np.ndarray, np.ndarray]


def first_of_runs(*keys: np.ndarray) -> np.ndarray:
    """Where sorted keys change."""
    first = np.ones(len(keys[0]), bool)
    first[1:] = False
    for key in keys:
        first[1:] |= key[1:] != key[:-1]
    return first


def packed(hashes: np.ndarray, owners: np.ndarray, parts: int, settled: bool) -> pa.RecordBatch:
    """One row for each partition; entries of one owner should follow each other."""
    part = ((owners.view(np.uint64) if settled else hashes) % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.uint32)
    order = np.argsort(part, kind="stable")
    part, hashes, owners = part[order], hashes[order], owners[order]
    runs = np.flatnonzero(first_of_runs(part, owners))
    counts = np.diff(np.append(runs, len(part))).astype(np.int32)
    cuts = np.flatnonzero(first_of_runs(part))
    run_cuts = np.append(np.searchsorted(runs, cuts), len(runs))
    owners, ends = owners[runs], np.append(cuts, len(part))
    columns = [part[cuts].astype(np.int32), np.full(len(cuts), settled)]
    columns += [[x[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)] for x, at in ((hashes, ends), (owners, run_cuts), (counts, run_cuts))]
    types = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "settled", "hashes", "owners", "counts"])


def unpacked(batch: pa.RecordBatch, settled: bool) -> Held:
    """The entries of a batch that are settled, or those that are not."""
    rows = [r for r in batch.to_pylist() if r["settled"] == settled]
    join = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
    return join("hashes", np.uint64), np.repeat(join("owners", np.int64), join("counts", np.int32))


def deal(
    texts: DataFrame,
    held: Callable[[pa.RecordBatch], Iterator[Held]],
    settle: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    result: str,
) -> DataFrame:
    """Rows (owner long, hash long): every entry that `settle` or `answer` picks.

    `held` gives the distinct hashes and their owners, owner by owner, for a batch of `texts`.
    `settle` and `answer` see entries sorted by hash, then owner. `settle`
    returns two masks: what the batch already decides, and what others must
    still hear of. `answer` returns the mask of the entries to report among all those heard of.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Held] = []

        def flush() -> Iterator[pa.RecordBatch]:
            hashes, owners = (np.concatenate(x) for x in zip(*waiting, strict=True))
            waiting.clear()
            order = np.lexsort((owners, hashes))
            done, tell = np.empty(len(order), bool), np.empty(len(order), bool)
            done[order], tell[order] = settle(hashes[order], owners[order])
            for mask, settled in ((tell & ~done, False), (done, True)):
                if mask.any():
                    yield packed(hashes[mask], owners[mask], parts, settled)
            both = tell & done  # others must know the hash, its owner needs no answer
            if both.any():
                yield packed(hashes[both], np.full(both.sum(), NOBODY), parts, False)

        for batch in batches:
            for entries in held(batch):
                waiting.append(entries)
                if sum(len(h) for h, _ in waiting) >= BATCH_HASHES:
                    yield from flush()
        if waiting and sum(len(h) for h, _ in waiting):
            yield from flush()

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(hashes: np.ndarray, owners: np.ndarray) -> Iterator[pa.RecordBatch]:
            names = [x.split()[0] for x in result.split(",")]
            for at in range(0, len(hashes), 1 << 18):
                yield pa.record_batch([pa.array(owners[at : at + (1 << 18)]), pa.array(hashes[at : at + (1 << 18)].view(np.int64))], names)

        heard: list[Held] = []
        for batch in batches:
            yield from rows(*unpacked(batch, True))
            heard.append(unpacked(batch, False))
        if heard:
            hashes, owners = (np.concatenate(x) for x in zip(*heard, strict=True))
            heard.clear()
            order = np.lexsort((owners, hashes))
            hashes, owners = hashes[order], owners[order]
            mask = answer(hashes, owners) & (owners != NOBODY)
            yield from rows(hashes[mask], owners[mask])

    return texts.mapInArrow(send, PACKED).repartitionById(parts, "part").mapInArrow(reply, result)
