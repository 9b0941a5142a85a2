"""Mix sources to target weights by choosing documents below a hash threshold.

Each source gets a target number of tokens. Whole copies of the source come
first; the rest is filled with documents in the order of a hash of their id
and text. The threshold is found from histograms: tokens are summed by source
and hash bucket, the bucket in which the budget ends is split into finer
buckets, and so on. Nothing is sorted, and a smaller budget always
chooses a subset of what a larger one does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.storage import stored
from dimforge.llm.words import unused

BITS = 12
LEVELS = 4


def source_targets(sizes: DataFrame, weights: Sequence[float], total_percent: int, max_repeat: int) -> DataFrame:
    """Rows (source, source_size, target) from (source, source_size).

    Sources in order of their names, null last, take the weights in turn and share
    total_percent of all tokens by weight. None gets over max_repeat times its size; what is
    above that is shared among the others.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(number, F.lit(len(weights))) + 1).cast("int")))
    weighed = weighed.withColumn("limit", F.col("source_size") * float(max_repeat)).withColumn("full_at", F.col("limit") / F.col("weight"))
    # In the order in which a rising level per weight fills the sources: the level if this one and all later ones are not full.
    left = F.sum("source_size").over(everything) * total_percent / 100 - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = weighed.withColumn("level", level).withColumn("open", F.col("full_at") > F.col("level"))
    final = F.min_by(F.when(F.col("open"), F.col("level")), F.when(F.col("open"), F.struct("full_at", F.coalesce("source", F.lit("\U0010ffff"))))).over(everything)
    return levels.select("source", "source_size", F.coalesce(F.least("limit", final * F.col("weight")), "limit").alias("target"))


def mix_sources(docs: DataFrame, size: Column, key: Column, source: str = "source", weights: Sequence[float] = (1,), total_percent: int = 100, max_repeat: int = 2) -> DataFrame:
    """`docs` with the columns size, source_size, target and repeats, which replace any of these names.

    repeats says how often the mix takes a document, at most max_repeat times. `key` is a
    64-bit hash that decides the order; rows with one key are taken together. The tokens taken from a
    source differ from its target by no more than the documents at the threshold. Documents without tokens
    follow the same threshold.
    """
    order = unused(docs, "order")
    docs = docs.withColumns({"size": F.coalesce(size, F.lit(0)).cast("long"), order: key}).drop("source_size", "target", "repeats")
    small = stored(docs.select(F.col(source).alias("source"), "size", F.col(order).alias("key")), "document-sizes")
    sources = stored(source_targets(small.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_percent, max_repeat), "source-targets")
    whole = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_repeat))).otherwise(0).cast("int")
    cut = sources.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("below", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        bucket = F.shiftrightunsigned("key", 64 - BITS * level)
        inside = small.join(cut.select(F.col("source").alias("of"), "below"), F.col("source").eqNullSafe(F.col("of"))).where(F.shiftrightunsigned(bucket, BITS) == F.col("below"))
        sums = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("tokens"))
        filled = F.sum("tokens").over(Window.partitionBy("source").orderBy("bucket"))
        limits = cut.select(F.col("source").alias("of"), "rest")
        ends = sums.withColumn("filled", filled).join(limits, F.col("source").eqNullSafe(F.col("of"))).where("filled > rest").groupBy("source").agg(F.min_by(F.struct("bucket", (F.col("filled") - F.col("tokens")).alias("before"), "tokens"), "bucket").alias("end"))
        found = cut.join(ends.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
        past = F.shiftleft(F.col("below") + 1, BITS)  # the budget takes all of the bucket
        cut = stored(
            found.select(
                "source", "source_size", "target", "whole",
                F.when(F.col("end").isNull(), F.col("rest")).otherwise(F.col("rest") - F.col("end.before")).alias("rest"),
                F.coalesce("end.bucket", past).alias("below"),
                F.coalesce("end.tokens", F.lit(0)).alias("last"),
            ),
            "mix-thresholds",
        )
    # The last bucket is taken if that comes nearer to the target.
    below = F.col("below") + (2 * F.col("rest") > F.col("last")).cast("long")
    of, plan = unused(docs, "of"), unused(docs, "plan")
    edge = cut.select(F.col("source").alias(of), F.struct("source_size", "target", "whole", below.alias("below")).alias(plan))
    extra = (F.shiftrightunsigned(order, 64 - BITS * LEVELS) < F.col(plan)["below"]).cast("int")
    repeats = F.least(F.col(plan)["whole"] + extra, F.lit(max_repeat))
    mixed = docs.join(edge, F.col(source).eqNullSafe(F.col(of)))
    return mixed.withColumns({"source_size": F.col(plan)["source_size"], "target": F.col(plan)["target"], "repeats": repeats}).drop(of, plan, order)
