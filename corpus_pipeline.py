"""From raw documents to training shards.

Each stage takes (spark, documents, folder of tables), decides about every document it
is given, and returns those that go on; the last one adds their shard.  Stages
exchange Parquet tables, so a run can be resumed after any of them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklens.llm import contamination, language, mixing, near, sharding
from forklens.session import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or without a letter.

    That test alone decides.  The network names a language for every other text, so
    where no document has a label to learn from, the same documents stay.
    """
    net = language.fit(docs, F.lit(True))
    if net is None:
        return docs.where(language.has_letter("text"))
    return language.identify(docs, net).where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each component of near-duplicates."""
    # Rows that repeat a doc_id and its text are one document.
    keyed = docs.withColumn("_key", mixing.row_key("doc_id", "text"))
    placed = near.link_documents(keyed.select(F.col("_key").alias("doc_id"), "text"), width=5, percent=75)
    components = placed.select(F.col("doc_id").alias("_key"), "component_id").distinct()
    members = keyed.select("_key", "doc_id").distinct().join(components, "_key")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"]
    kept = members.groupBy("component_id").agg(smallest.alias("_key")).select("_key")
    return keyed.dropDuplicates(["_key"]).join(kept, "_key", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    keyed = docs.withColumn("_key", mixing.row_key("doc_id", "text"))
    found = contamination.leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), items, window=10)
    leaked = found.where("n_hit > 0").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(leaked, "_key", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that sources share the words 5 : 2 : 1, in training order."""
    return mixing.mixed(docs, weights=[5, 2, 1])


def pack_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document, 24 of near-equal size with equal texts together."""
    return sharding.with_shard(docs, shards=24)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("shards", pack_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; their results stay in a new folder beside the checkpoints."""
    out = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
