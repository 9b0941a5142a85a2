"""Find documents that contain passages of a benchmark, some of their words replaced.

Each mask selects some of the positions of a short run of words. Runs that
agree in the selected words have equal hashes, whatever stands in the
others. Hashes of the benchmark are summed up in a filter of bounded size, which lets few
other runs of the documents pass; only those are joined with the benchmark by hash.
Around the hits, document and benchmark item are then compared word by word, stretch by stretch.

Scripts that put no spaces between words, such as Chinese or Thai, are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import without, words

#: The selected positions of each mask, out of SPAN words.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 8), (0, 1, 2, 5, 7, 8), (0, 3, 4, 5, 7, 9))
SPAN = 10
SLOTS = 1 << 18
#: Items of fewer words are common phrases.
SHORTEST = 3
#: So many words in a row, of which so many agree, are a quotation, however long the item is.
QUOTED, QUOTED_AGREE = 13, 11
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>`_~“”‘’«»¿¡…"
#: Letters of South-East and East Asian scripts without spaces, and the marks between them.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"
UNSPACED_MARKS = r"[\u3000-\u303F\uFF01-\uFF0F\uFF1A-\uFF20]"


def plain_words(text: Column) -> Column:
    """Lower-cased words without punctuation; each letter of an unspaced script is a word."""
    spaced = F.regexp_replace(F.regexp_replace(text, UNSPACED_MARKS, " "), f"({UNSPACED})", " $1 ")
    return words(without(F.lower(F.when(F.rlike(text, F.lit(UNSPACED)), spaced).otherwise(text)), PUNCTUATION))


def seeds(rows: DataFrame) -> DataFrame:
    """`rows` with a column `words`, once for each run of SPAN words and mask: `at`, the first word's index, and `hash`."""
    runs = rows.where(F.size("words") >= SPAN).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)))
    masked = [F.xxhash64(F.lit(k), *(F.get("words", F.col("at") + i) for i in mask)) for k, mask in enumerate(MASKS)]
    return runs.withColumn("hash", F.explode(F.array(*masked)))


def marks(value: Column) -> Column:
    """Three of 64 bits, chosen by a hash."""
    bit = lambda shift: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(value, shift).bitwiseAND(63).cast("int"))
    return bit(20).bitwiseOR(bit(26)).bitwiseOR(bit(32))


def slot(value: Column) -> Column:
    return value.bitwiseAND(SLOTS - 1)


def short_overlaps(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Rows (text_hash, item, matched, compared) for texts that contain all words of an item of fewer than SPAN words in a row."""
    short = items.where(F.size("words").between(SHORTEST, SPAN - 1)).select("item", F.size("words").alias("matched"), F.xxhash64("words").alias("hash"))
    lengths = [r[0] for r in short.select("matched").distinct().collect()]
    runs_of = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, n)))
    runs = [runs_of(n) for n in lengths]
    filled = short.groupBy(slot(F.col("hash")).alias("slot")).agg(F.bit_or(marks(F.col("hash"))).alias("bits"))
    found = texts.select("text_hash", F.explode(F.array_distinct(F.concat(*runs)) if runs else F.array().cast("array<long>")).alias("hash"))
    likely = found.withColumn("slot", slot(F.col("hash"))).join(F.broadcast(filled), "slot").where(F.col("bits").bitwiseAND(marks(F.col("hash"))) == marks(F.col("hash")))
    return likely.join(short, "hash").select("text_hash", "item", "matched", F.col("matched").alias("compared"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", min_percent: int = 60, min_words: int = 20, around: int = 64) -> DataFrame:
    """Rows (text_hash, item, matched, compared) for texts that contain a benchmark item.

    text_hash is ``xxhash64`` of the text. A text contains an item if,
    laid over each other at a hit, at least `min_percent` of the item's words agree,
    or `min_words` of them and half of those compared, or QUOTED_AGREE of any QUOTED words in a row. `around` words on either side of
    a hit are compared, and each stretch of the item that has a hit is judged by itself, however far it is from the first.
    Items of fewer than SPAN words must occur as a whole, and those of fewer than SHORTEST match nothing.

    Equal texts have one row. Null and empty texts and items match nothing, repeated items count once, and of several
    items the one with the most agreeing words is named, of these the greatest.
    """
    every = benchmark.select(F.col(item_id).alias("item"), plain_words(F.col(item_text)).alias("words"))
    items = every.where(F.size("words") >= SPAN)
    wanted = seeds(items)
    # At most SLOTS rows of two numbers, however large the benchmark.
    filled = wanted.groupBy(slot(F.col("hash")).alias("slot")).agg(F.bit_or(marks(F.col("hash"))).alias("bits"))

    near = lambda: F.slice("words", F.greatest(F.col("at") - around, F.lit(0)) + 1, F.least(F.col("at"), F.lit(around)) + SPAN + around)
    texts = docs.select(F.xxhash64(F.col(text)).alias("text_hash"), plain_words(F.col(text)).alias("words"))
    hits = (
        seeds(texts)
        .withColumn("slot", slot(F.col("hash")))
        .join(F.broadcast(filled), "slot")
        .where(F.col("bits").bitwiseAND(marks(F.col("hash"))) == marks(F.col("hash")))
        .select("text_hash", "hash", "at", near().alias("near"), F.least(F.col("at"), F.lit(around)).alias("before"))
    )
    sides = wanted.select("hash", "item", F.size("words").alias("length"), F.col("at").alias("item_at"), near().alias("item_near"), F.least(F.col("at"), F.lit(around)).alias("item_before"))
    # One comparison for each way of laying an item over a text, and each stretch of the item: the words around
    # its first hit reach past the last hit that it can have.
    stretch = F.floor(F.col("item_at") / (around - QUOTED)).alias("stretch")
    placed = hits.join(sides, "hash").groupBy("text_hash", "item", "length", (F.col("at") - F.col("item_at")).alias("shift"), stretch).agg(F.min_by(F.struct("near", "before", "item_near", "item_before"), F.struct("at", "hash")).alias("hit"))
    h = F.col("hit")
    flags = F.transform(h["item_near"], lambda w, i: F.coalesce((w == F.get(h["near"], i - h["item_before"] + h["before"])).cast("int"), F.lit(0)))
    total = lambda values: F.aggregate(values, F.lit(0), lambda n, x: n + x)
    laid = placed.select("text_hash", "item", "length", flags.alias("flags"))
    quoted = F.exists(F.sequence(F.lit(1), F.greatest(F.size("flags") - QUOTED + 1, F.lit(1))), lambda i: total(F.slice("flags", i, QUOTED)) >= QUOTED_AGREE)
    compared = laid.select("text_hash", "item", total(F.col("flags")).alias("matched"), F.size("flags").alias("compared"), "length", quoted.alias("quoted"))
    enough = (100 * F.col("matched") >= min_percent * F.least("length", "compared")) | ((F.col("matched") >= min_words) & (2 * F.col("matched") >= F.col("compared"))) | F.col("quoted")
    found = compared.where(enough).select("text_hash", "item", "matched", "compared").unionByName(short_overlaps(texts, every))
    return found.groupBy("text_hash").agg(F.max_by(F.struct("item", "matched", "compared"), F.struct("matched", "item")).alias("best")).select("text_hash", "best.*")
