"""Group documents whose word shingles overlap, exactly and without comparing all pairs.

Two documents are linked if the Jaccard similarity of their sets of distinct
shingles reaches a percentage. The join works on groups of similar documents:

1. Equal sets count as one. A set stays a candidate only if enough of its
   shingles occur in other sets at all; most documents end here.
2. Linked sets must share one of their rarest shingles. The most widespread of these
   names the group of a set, which copies of one text mostly agree on.
   Groups are cut into blocks of bounded size.
3. A block holds the union of its members' rarest shingles; two blocks
   meet only if these unions share one. For a pair of blocks, a matrix of sets against
   shingles gives all overlaps at once. Sets that share too few shingles with
   all of the other block together are left out of it.
4. First, each block meets itself and the first block of its group, which joins nearly
   all copies. Then only blocks of different components meet, so a large group of copies is not
   compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.components import components
from dimforge.llm.shared_hashes import deal, first_of_runs
from dimforge.llm.storage import stored
from dimforge.llm.word_hashes import byte_codes, mixed, slices, window_hashes, word_hashes, word_spans
from dimforge.llm.words import unused

BLOCK = 128
COLUMNS = 4096


def shingle_sets(texts: pa.Array, width: int, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, sizes, ids, hashes) by slice: how many distinct shingles each row has, an id of the set, all hashes row by row."""
    for row, _, data, offsets in slices(texts):
        starts, _, counts = word_spans(data, offsets)
        words = word_hashes(data, starts, codes)
        hashes, at = window_hashes(words, counts, width)
        of = np.searchsorted(np.cumsum(counts), at, "right")
        for n in range(1, width):  # a short text is a single shingle
            short = np.flatnonzero(counts == n)
            if len(short):
                whole, first = window_hashes(words, counts, n)
                whole = whole[np.isin(first, (np.cumsum(counts) - counts)[short])]
                hashes, of = np.append(hashes, mixed(whole + np.uint64(n))), np.append(of, short)
        order = np.lexsort((hashes, of))
        hashes, of = hashes[order], of[order]
        if len(hashes):
            keep = first_of_runs(of, hashes)
            hashes, of = hashes[keep], of[keep]
        sizes = np.bincount(of, minlength=len(counts))
        sums = np.append(np.uint64(0), np.cumsum(mixed(hashes)))
        ends = np.cumsum(sizes)
        yield row, sizes, mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64), hashes


def several_owners(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal hashes start, and whether an entry's run has different owners."""
    first = first_of_runs(hashes)
    run = np.cumsum(first) - 1
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(hashes)) - 1
    return first, (owners[starts] != owners[ends])[run]


def links_in(sizes: np.ndarray, counts: np.ndarray, hashes: np.ndarray, sides: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a pair of blocks, the index of a set that it is linked with, directly or through others."""
    count = len(sizes)
    of = np.repeat(np.arange(count), counts)
    known, column = np.unique(hashes, return_inverse=True)
    met = np.zeros((2, len(known)), bool)
    met[sides[of], column] = True
    if sides.any() and not sides.all():  # the bound by the union of the other block
        reach = np.bincount(of, weights=met[1 - sides[of], column], minlength=count)
        open_ = 100 * reach >= percent * sizes
    else:
        open_ = np.ones(count, bool)
    label = np.arange(count)
    inside = open_[of]
    of, column = of[inside], column[inside]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    overlap = np.zeros((count, count), np.float32)
    for low in range(0, len(known), COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        matrix = np.zeros((count, min(COLUMNS, len(known) - low)), np.float32)
        matrix[of[a:b], column[a:b] - low] = 1
        overlap += matrix @ matrix.T
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(linked, True)
    while True:
        least = np.where(linked, label[None, :], count).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def meet(sets: DataFrame, blocks: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is linked in every pair of blocks."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            pair = np.flatnonzero(first_of_runs(rows["left"].to_numpy(), rows["right"].to_numpy()))
            yield from found(rows, pair)
            rest = rows.slice(int(pair[-1]))  # the last pair may go on in the next batch
        if rest is not None:
            yield from found(rest, np.array([0, len(rest)]))

    def found(rows: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links within each run of rows between two cuts."""
        hashes = rows["hashes"].combine_chunks()
        ids, sizes, sides = (rows[name].to_numpy() for name in ("set_id", "n", "side"))
        ends = np.append(0, np.cumsum(hashes.value_lengths().to_numpy()))
        values = hashes.flatten().to_numpy()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            label = links_in(sizes[a:b], np.diff(ends[a : b + 1]), values[ends[a] : ends[b]], sides[a:b], percent)
            moved = label != np.arange(b - a)
            if moved.any():
                yield pa.record_batch([pa.array(ids[a:b][moved]), pa.array(ids[a:b][label[moved]])], ["a", "b"])

    left = pairs.select("left", "right", F.col("left").alias("block"), F.lit(0).alias("side"))
    right = pairs.where("left != right").select("left", "right", F.col("right").alias("block"), F.lit(1).alias("side"))
    members = left.unionByName(right).join(blocks.select("block", "set_id"), "block").join(sets, "set_id")
    dealt = members.select("left", "right", "side", "set_id", "n", "hashes").repartition("left", "right").sortWithinPartitions("left", "right")
    return stored(dealt.mapInArrow(compare, "a long, b long"), "links")


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Rows (set_id, rare): the shingles of which linked sets must share one, the most widespread last."""
    each = sets.select("set_id", "n", F.explode("hashes").alias("hash"))
    spread = each.groupBy("hash").agg(F.count("*").alias("spread")).where("spread > 1")
    known = each.join(spread, "hash").groupBy("set_id", "n").agg(F.sort_array(F.collect_list(F.struct("spread", "hash"))).alias("known"))
    # Of n shingles in order of spread, the first n - ceil(percent * n / 100) + 1 decide; those of no other set come first.
    count = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("known"))
    return known.withColumn("count", count.cast("int")).where("count > 0").select("set_id", F.slice("known", 1, F.col("count")).getField("hash").alias("rare"))


def blocks_of(rare: DataFrame, *keys: str) -> DataFrame:
    """Cut groups, named by the columns `keys`, into blocks of about BLOCK sets; `head` is the group's first block."""
    sizes = rare.groupBy(*keys).agg(F.count("*").alias("members"))
    salt = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("members") / BLOCK))
    return rare.join(sizes, list(keys)).select("*", F.xxhash64(*keys, salt).alias("block"), F.xxhash64(*keys, F.lit(0).cast("long")).alias("head"))


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Rows (node, component) for the sets that are linked with another one."""
    rare = stored(rarest_shingles(sets, percent).withColumn("group", F.element_at("rare", -1)), "rare-shingles")
    blocks = blocks_of(rare, "group")
    own = blocks.select(F.col("block").alias("left"), F.col("block").alias("right"))
    heads = blocks.select(F.col("head").alias("left"), F.col("block").alias("right"))
    links = meet(sets, blocks, own.unionByName(heads).distinct(), percent)
    found = components(links)
    rare = rare.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    alone = F.col("component") == F.col("set_id")
    blocks = stored(blocks_of(rare.withColumn("part", F.when(~alone, F.col("component"))).withColumn("part", F.coalesce("part", F.lit(0))), "group", "part"), "blocks")
    rows = blocks.select("block", "part", "component", F.explode("rare").alias("hash"))
    union = rows.groupBy("hash", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed_hashes = union.groupBy("hash").agg(F.min("low").alias("lowest"), F.max("high").alias("highest")).where("lowest != highest").select("hash")
    union = union.join(mixed_hashes, "hash")
    other = union.select("hash", F.col("block").alias("right"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    pairs = union.join(other, "hash").where("block <= right and not (low = high and low2 = high2 and low = low2)").select(F.col("block").alias("left"), "right").distinct()
    return components(links.unionByName(meet(sets, blocks, pairs, percent)))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """One row for each row of `docs`: its id, n_shingles, component_id and text_hash, ``xxhash64`` of the text.

    Words are compared with A-Z as a-z. component_id is the smallest id that
    links reach, the row's own included. A text with fewer than `width`
    words is one shingle; null texts and those without a word have none and
    are linked with nothing. Null ids are linked like others but never
    chosen, unless a component has no other.
    """
    codes = byte_codes(fold_case=True)
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("text_hash"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sizes, ids, _ in shingle_sets(batch.column("text"), width, codes):
                columns = [batch.column("id").slice(row, len(sizes)), batch.column("text_hash").slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(ids, mask=sizes == 0)]
                yield pa.record_batch(columns, ["id", "text_hash", "n", "set_id"])

    def held(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, sizes, ids, hashes in shingle_sets(batch.column("text"), width, codes):
            yield hashes, np.repeat(ids, sizes)

    def settle(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, several = several_owners(hashes, owners)
        return several, first

    def shared(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
        return several_owners(hashes, owners)[1]

    members = stored(docs.mapInArrow(describe, f"id {dict(docs.dtypes)['id']}, text_hash long, n long, set_id long"), "shingle-sets")
    sizes = members.where("n > 0").groupBy("set_id").agg(F.first("n").alias("n"))
    common = deal(docs.select("text"), held, settle, shared, "set_id long, hash long").groupBy("set_id").agg(F.collect_set("hash").alias("hashes"))
    sets = stored(common.join(sizes, "set_id").where(100 * F.size("hashes") >= percent * F.col("n")), "candidate-sets")

    found = members.join(linked_sets(sets, percent).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = found.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return found.join(least, "component", "left").select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"), "text_hash")


def keep_one_of_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """`docs` with one row of each group of linked documents, the one with the smallest id.

    Of equal rows one stays. Rows that share an id but no similar text are told apart. Rows
    without an id stay only where no row of their group has one, one for each different text.
    Texts without a word are in no group and stay.
    """
    groups = similar_documents(docs, doc_id, text, width, percent).withColumnRenamed(doc_id, "id")
    rows = stored(groups.groupBy("id", "text_hash").agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id")), "groups")
    # Most documents are neither copies nor repeated: what is looked up is only the others.
    first, other = F.col("id").eqNullSafe(F.col("component_id")), unused(docs, "other")
    others = rows.where((F.col("rows") > 1) | ~first).select(F.struct("id", "text_hash", first.alias("first")).alias(other))
    same = F.col(doc_id).eqNullSafe(F.col(other)["id"]) & (F.xxhash64(F.col(text)) == F.col(other)["text_hash"])
    repeated = docs.join(others.where(F.col(other)["first"]), same, "left_semi").dropDuplicates([doc_id, text])
    return docs.join(others, same, "left_anti").unionByName(repeated)
