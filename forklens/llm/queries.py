"""The operators applied to whole tables with production parameters.

Each function takes (spark, folder of tables) and returns one row per
document, page or query vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklens.llm import clusters, contamination, language, mixing, near, nearest, pages, perplexity, repeats, sharding, tokens
from forklens.session import cut_lineage
from forklens.sources.reports import output_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article's text of each web page."""
    return pages.main_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def find_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 10 words of a benchmark item, and of which items."""
    found = contamination.leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates of each document: 5-word shingles, Jaccard similarity of 0.75 or more."""
    return near.link_documents(read(spark, folder, "documents"), width=5, percent=75)


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mix of the sources takes."""
    return mixing.curriculum(read(spark, folder, "documents"), weights=[5, 2, 1]).drop("text_crc32")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter, by doc_id, is held out from training."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    net = language.fit(docs, ~held_out)
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), net)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def pack_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, of 24 of near-equal size, and the slot of each document."""
    return sharding.document_shards(read(spark, folder, "documents"), shards=24)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors to every hundredth one."""
    return nearest.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return perplexity.score(read(spark, folder, "documents"), held_out)


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of 400 that come again anywhere."""
    found = repeats.without_repeats(read(spark, folder, "documents"), length=400)
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the token files, and their checksum as read back from there."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as definition:
        manifest = tokens.write(read(spark, folder, "documents"), output_dir(spark, "token_files", data_dir=folder), definition.read())
    return tokens.read(manifest)


def cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 40 centroids to each vector after 5 rounds, with the squared distances summed up."""
    rows = read(spark, folder, "embeddings")
    centroids = clusters.fit(rows, k=40, rounds=5, dims=64)
    assigned = cut_lineage(clusters.assign(rows, centroids))
    inertia = {r.cluster: r.n for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    of_cluster = F.array(*[F.lit(inertia.get(c, 0)) for c in range(len(centroids))]).cast("array<bigint>")
    return assigned.select(
        "vec_id", "cluster", "distance",
        F.get(of_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        clusters.centroid_digest(centroids).alias("centroid_sha256"),
    )
