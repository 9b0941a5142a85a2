"""Find phrases whose words occur together far more often than apart.

The words of a piece of text are a path through a de Bruijn graph: its nodes are runs of LONGEST - 1 words,
and every run of LONGEST words is an edge from the node of its first words to the node of its last. Only the
edges are counted in the texts, together with the shorter runs at the ends of pieces, where no edge starts. The
number of times that a shorter phrase occurs follows from the flow out of the nodes that begin with it, plus these ends.

A pair of neighbouring words that is rare can't be part of a frequent phrase. Pieces are cut there first, which
leaves few edges. Which pairs are frequent is counted by hash and passed on in a filter of fixed size; a pair that passes it
wrongly costs work, but changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.storage import stored
from dimforge.llm.word_hashes import byte_codes, mixed, slices, word_hashes, word_spans

LONGEST = 5
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"
#: 64-bit words of the filter of frequent pairs: 8 MB, good for about seven million pairs.
FILTER_WORDS = 1 << 20
#: Runs are summed up within a task until so many words are read.
BATCH_WORDS = 2_000_000
NEXT, FIRST = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def folded_bytes() -> np.ndarray:
    """For each byte what it counts as: a-z for A-Z, a line break for all that ends a piece."""
    fold = np.arange(256, dtype=np.uint8)
    fold[ord("A") : ord("Z") + 1] += 32
    fold[[ord(c) for c in PIECE_ENDS]] = ord("\n")
    return fold


class Read:
    """The words of some texts: bytes, start and end of each word, hashes that depend on the language, and which words follow the one before in its piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, codes: np.ndarray, fold: np.ndarray):
        self.data = fold[data]
        self.starts, self.ends, counts = word_spans(self.data, offsets)
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.words = mixed(word_hashes(self.data, self.starts, codes) + languages[self.row])
        piece = np.cumsum(self.data == ord("\n"))[self.starts] if len(self.starts) else self.starts
        self.follows = np.zeros(len(self.starts), bool)
        self.follows[1:] = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])

    def pairs(self) -> np.ndarray:
        """The hash of every word with the one before; only those that follow count."""
        hashes = np.zeros(len(self.words), np.uint64)
        hashes[1:] = mixed(self.words[:-1] * NEXT + self.words[1:])
        return hashes


def read_texts(batch: pa.RecordBatch, codes: np.ndarray, fold: np.ndarray) -> Iterator[tuple[list[str], np.ndarray, Read]]:
    """(languages, number of the language of each text, words), a few megabytes at a time."""
    languages = batch.column("lang").dictionary_encode()
    names, of = languages.dictionary.to_pylist(), languages.indices.to_numpy()
    marks = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in names], np.uint64)
    for row, end, data, offsets in slices(batch.column("text")):
        yield names, of[row:end], Read(data, offsets, marks[of[row:end]], codes, fold)


def bits_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filter word of each hash, and the four bits that it sets there."""
    bits = np.zeros(len(hashes), np.uint64)
    for shift in (40, 46, 52, 58):
        bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return (hashes & np.uint64(FILTER_WORDS - 1)).astype(np.int64), bits


def frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A filter that all pairs of neighbouring words pass that occur `min_count` times."""
    codes, fold = byte_codes(fold_case=False), folded_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            hashes, times = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            for at in range(0, len(hashes), 1 << 18):
                yield pa.record_batch([pa.array(hashes[at : at + (1 << 18)].view(np.int64)), pa.array(times[at : at + (1 << 18)].astype(np.int32))], ["pair", "n"])

        for batch in batches:
            for _, _, read in read_texts(batch, codes, fold):
                waiting.append(read.pairs()[read.follows])
                if sum(map(len, waiting)) >= BATCH_WORDS:
                    yield from flush()
        if waiting:
            yield from flush()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot, bits = bits_of(batch.column("pair").to_numpy().view(np.uint64))
            yield pa.record_batch([pa.array(slot), pa.array(bits.view(np.int64))], ["slot", "bits"])

    # The tasks have summed up their own pairs; another sum before the shuffle would find few equal ones.
    counted = texts.mapInArrow(count, "pair long, n int").repartition("pair").groupBy("pair").agg(F.sum("n").alias("n"))
    filled = counted.where(F.col("n") >= min_count).select("pair").mapInArrow(fill, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    passes = np.zeros(FILTER_WORDS, np.uint64)
    found = filled.toArrow()  # FILTER_WORDS rows at most
    passes[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return passes


def edges(texts: DataFrame, passes: np.ndarray) -> DataFrame:
    """Rows (lang, words, n): for each word of the texts, the run of up to LONGEST words that starts with it and doesn't pass a cut."""
    codes, fold = byte_codes(fold_case=False), folded_bytes()
    shared = texts.sparkSession.sparkContext.broadcast(passes)

    def runs(read: Read) -> tuple[np.ndarray, np.ndarray]:
        """How many words the run of each word has, and its hash."""
        slot, bits = bits_of(read.pairs())
        joined = read.follows & ((shared.value[slot] & bits) == bits)
        size, hashes = np.ones(len(joined), np.int64), mixed(read.words * FIRST)
        open_ = np.arange(len(joined))
        for more in range(1, LONGEST):
            open_ = open_[open_ + more < len(joined)]
            open_ = open_[joined[open_ + more]]
            hashes[open_] = mixed(hashes[open_] * NEXT + read.words[open_ + more])
            size[open_] += 1
        return size, hashes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list] = {"hashes": [], "times": [], "phrases": [], "langs": []}
        pending = 0

        def flush() -> Iterator[pa.RecordBatch]:
            hashes, times = np.concatenate(seen["hashes"]), np.concatenate(seen["times"])
            _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
            total = np.bincount(group, times).astype(np.int64)
            phrases, langs = pa.concat_arrays(seen["phrases"]).take(pa.array(first)), pa.concat_arrays(seen["langs"]).take(pa.array(first))
            for part in seen.values():
                part.clear()
            whole = pa.record_batch([langs, phrases, pa.array(total)], ["lang", "phrase", "n"])
            yield from (whole.slice(at, 1 << 16) for at in range(0, len(whole), 1 << 16))

        for batch in batches:
            for names, of, read in read_texts(batch, codes, fold):
                if not len(read.words):
                    continue
                size, hashes = runs(read)
                found, first, times = np.unique(hashes, return_index=True, return_counts=True)
                data, last = read.data.tobytes(), read.ends[first + size[first] - 1]
                phrases = [b" ".join(data[a:b].split()).decode() for a, b in zip(read.starts[first].tolist(), last.tolist(), strict=True)]
                seen["hashes"].append(found)
                seen["times"].append(times)
                seen["phrases"].append(pa.array(phrases, pa.string()))
                seen["langs"].append(pa.array(names, pa.string()).take(pa.array(of[read.row[first]])))
                pending += len(read.words)
                if pending >= BATCH_WORDS:
                    pending = 0
                    yield from flush()
        if seen["hashes"]:
            yield from flush()

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def phrase_score(both: Column, left: Column, right: Column, words: Column) -> Column:
    """floor(1000 * both * words / (left * right)), exact for counts of up to 17 digits."""
    wide = lambda x: x.cast("decimal(19,0)")
    return F.call_function("div", wide(both) * wide(words) * F.lit(1000), wide(left) * wide(right))


def first_words(phrase: Column, count: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), count)


def flow(counted: DataFrame) -> DataFrame:
    """Rows (lang, phrase, n): how often every phrase occurs that starts an edge or an end of a piece."""
    size = F.length("phrase") - F.length(F.replace(F.col("phrase"), F.lit(" "), F.lit(""))) + 1
    starts = F.transform(F.sequence(F.lit(1), size), lambda k: first_words(F.col("phrase"), k))
    return counted.select("lang", F.explode(starts).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 100, top: int = 2000) -> DataFrame:
    """The `top` phrases of two to LONGEST words of each language, as rows (lang, rank, phrase, a, l, r, n, score).

    Case of A-Z doesn't count; marks and line breaks end a piece, and no phrase crosses them. a is how often the
    phrase occurs, at least `min_count`; l and r count its two parts, cut where they fit together worst, n all words of the language.
    The score is floor(1000 * a * n / (l * r)). A phrase that only ever occurs inside a longer one is left out:
    its node lies on an unbranched path of the graph. Null texts have no words, a null language counts as NO_LANGUAGE,
    and repeated rows count each time. Within a task, phrases are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    counted = stored(edges(texts, frequent_pairs(texts, min_count)), "phrase-edges")
    words = stored(counted.groupBy("lang").agg(F.sum("n").alias("words")), "words-of-languages")
    frequent = stored(flow(counted).where(F.col("n") >= min_count), "frequent-phrases")

    phrases = frequent.withColumn("size", F.size(F.split("phrase", " "))).where("size > 1")
    part = lambda side: frequent.select("lang", F.col("phrase").alias(f"{side}_phrase"), F.col("n").alias(side))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("l_phrase", first_words(F.col("phrase"), F.col("k"))).withColumn("r_phrase", first_words(F.col("phrase"), F.col("k") - F.col("size")))
    cuts = cuts.join(part("l"), ["lang", "l_phrase"]).join(part("r"), ["lang", "r_phrase"]).join(words, "lang")
    score = phrase_score(F.col("n"), F.col("l"), F.col("r"), F.col("words"))
    scored = cuts.groupBy("lang", "phrase", F.col("n").alias("a"), "words").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("worst"))

    # A phrase with the count of one that is a word longer always continues that way.
    inner = F.explode(F.array(first_words(F.col("phrase"), F.col("size") - 1), first_words(F.col("phrase"), 1 - F.col("size"))))
    longer = phrases.where("size > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a").select("lang", "phrase", "a", "worst.l", "worst.r", F.col("words").alias("n"), "worst.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    place = lambda *keys: F.row_number().over(Window.partitionBy("lang", *keys).orderBy(*best))
    # First within parts of a language, so that no task orders all of its phrases.
    leading = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn("rank", place("part")).where(F.col("rank") <= top)
    return leading.withColumn("rank", place()).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
