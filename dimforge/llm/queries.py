"""The corpus operations with production parameters, each as a function (spark, data_dir) -> DataFrame.

`data_dir` holds the Parquet tables documents, benchmark, labels, pages and conversations.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.benchmark_overlap import benchmark_overlaps
from dimforge.llm.centroids import assigned, fit_centroids
from dimforge.llm.collocations import collocations
from dimforge.llm.line_rules import judge_lines
from dimforge.llm.repeated_passages import remove_repeated_passages
from dimforge.llm.secret_examples import labelled_findings
from dimforge.llm.secret_findings import common_words, find_secrets, train_filter
from dimforge.llm.sharding import even_tree, grown_tree, number_rows, placed
from dimforge.llm.similar_documents import similar_documents
from dimforge.llm.source_mixing import mix_sources
from dimforge.llm.storage import stored
from dimforge.llm.top_products import top_products
from dimforge.llm.toxicity import held_out, learn_grammar, toxicity
from dimforge.llm.vectors import whole_vectors
from dimforge.llm.words import words


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words go because 20 words in a row appeared before, and a digest of the rest."""
    cleaned = remove_repeated_passages(table(spark, data_dir, "documents"), width=20)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of its distinct 5-word shingles and the group of documents that it is linked with."""
    return similar_documents(table(spark, data_dir, "documents"), width=5, percent=75).drop("text_hash")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the measures of its lines and words and whether it is kept."""
    judged = judge_lines(table(spark, data_dir, "documents")).select("doc_id", "quality.*")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, whether it contains a benchmark item, and which one fits best."""
    docs = table(spark, data_dir, "documents")
    found = benchmark_overlaps(docs, table(spark, data_dir, "benchmark"))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return keyed.join(found, "text_hash", "left").select("doc_id", F.col("item").isNotNull().alias("contaminated"), F.col("item").alias("item_id"), "matched", "compared")


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words a mix takes that weighs sources 3, 1, 2 and has half as many words again."""
    docs = table(spark, data_dir, "documents")
    mixed = mix_sources(docs, F.size(words(F.col("text"))), F.xxhash64("doc_id", "text"), weights=(3, 1, 2), total_percent=150, max_repeat=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its place in one of 16 shards, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    key, tree = F.xxhash64("doc_id"), even_tree(16)
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), placed(key, tree).alias("shard"), placed(key, grown_tree(tree, 16)).alias("grown_shard")
    )
    numbered = number_rows(rows, "shard", F.xxhash64("doc_id", "text_crc32", "size"))
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely its text is toxic; a fifth of the labels is held out from learning."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    scored = toxicity(docs.select("doc_id", "text"), learn_grammar(docs.select("doc_id", "text").join(labels, "doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding of 64 components, its nearest of 40 centroids after five rounds, and how close the clusters are."""
    vectors = stored(whole_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding", size=64), "vectors")
    centroids = fit_centroids(vectors, F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256), clusters=40, rounds=5)
    placed_vectors = stored(assigned(vectors, centroids), "clustered-vectors")
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    clusters = placed_vectors.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = clusters.agg(F.try_sum("cluster_inertia")).first()[0]
    named = clusters.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    # One row for each of the 40 clusters.
    return placed_vectors.join(F.broadcast(named), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(table(spark, data_dir, "documents"), min_count=100, top=2000)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the greatest inner product."""
    vectors = whole_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_products(vectors, F.col("id") % 50 == 0, k=5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate of every document, how likely it is a credential."""
    docs = table(spark, data_dir, "documents")
    found = find_secrets(docs, train_filter(labelled_findings(docs), common_words(docs)))
    return found.select("doc_id", "at", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("candidate_sha256"), "probability", (F.col("probability") >= 0.5).alias("secret"))
