"""Prepare a training corpus: clean, deduplicate, decontaminate, mix and shard the table ``documents``.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with the columns of
`docs`, whatever their names; the last adds a column `shard`. ``run`` stores every stage's result under
``spark.checkpoint.dir``, so a lost executor repeats one stage at most.

The columns doc_id, text and source must be there, and may be null: a null text is rejected by the first stage, null sources are mixed as one
source, and a null id has a shard of its own. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.benchmark_overlap import benchmark_overlaps
from dimforge.llm.line_rules import judge_lines
from dimforge.llm.sharding import even_tree, placed
from dimforge.llm.similar_documents import keep_one_of_similar
from dimforge.llm.source_mixing import mix_sources
from dimforge.llm.storage import stored
from dimforge.llm.words import unused, words


def set_apart(docs: DataFrame, *results: str) -> tuple[DataFrame, list[Column]]:
    """`docs` with other names for columns that are called like one of `results`, and what selects its columns under their own names."""
    names = {c: unused(docs, c) if c.lower() in results else c for c in docs.columns}
    return docs.withColumnsRenamed(names), [F.col(now).alias(c) for c, now in names.items()]


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null texts among them, and failing lines from the others. Repeated rows stay."""
    docs, columns = set_apart(docs, "quality")
    judged = judge_lines(docs).where("quality.kept").withColumn("text", F.col("quality.clean"))
    return judged.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of equal rows. Texts without words stay."""
    return keep_one_of_similar(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts contain none, and repeated rows go or stay together."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("text_hash")
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Weigh sources 3, 1, 2 in turn, for half as many words again; a document that is taken twice has two rows. Null texts have no words."""
    docs, columns = set_apart(docs, "size", "source_size", "target", "repeats")
    mixed = mix_sources(docs, F.size(words(F.col("text"))), F.xxhash64("doc_id", "text"), weights=(3, 1, 2), total_percent=150, max_repeat=2)
    copy = unused(mixed, "copy")
    return mixed.withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select(*columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents to 16 shards, rows of one id to the same. A column `shard` of the documents stays, and the new one is called `shard_`."""
    return docs.withColumn(unused(docs, "shard"), placed(F.xxhash64("doc_id"), even_tree(16)))


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
