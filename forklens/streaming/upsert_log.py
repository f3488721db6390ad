"""Streaming reads and an upsert table kept as a log of micro-batch outputs.

A keyed streaming aggregation in ``update`` mode emits, per micro-batch, the
full current aggregate of every key that changed.  Each batch is written to
its own folder ``log/batch=<id>``.  A batch replayed after a failure is
skipped when its folder was committed; a replay of a batch that died while
writing appends the same rows again, which readers absorb because every row
of a key in one batch carries the same aggregate.

Readers resolve the table by taking, per key, the row of the highest batch
id (merge on read).  Every COMPACT_EVERY batches the current table is
written as a snapshot ``compact/upto=<batch>``; readers start from the
newest snapshot and the batches after it, so reads stay bounded however
long the stream runs.  Nothing is deleted.

The query's checkpoint holds the source offsets and the aggregation state,
so a stopped job resumes where it stopped: rows are neither lost nor
counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklens.sources.reports import exists
from forklens.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of an exported table with its declared schema.

    A file stream source watches a folder; a table exported as one file is
    named through a one-file glob so the same reader serves both layouts.
    """
    path = table_path(data_dir, name)
    if not os.path.isdir(path):
        head, tail = os.path.split(path)
        path = f"{head}/{{{tail}}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_log(aggregated: DataFrame, out_dir: str) -> None:
    """Run a keyed streaming aggregation over all available input, writing
    each micro-batch under ``out_dir/log`` with its checkpoint in
    ``out_dir/checkpoint``.  Returns when the available input is processed.
    """
    log_dir = f"{out_dir}/log"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{log_dir}/batch={batch_id}"
        if exists(batch.sparkSession, f"{target}/_SUCCESS"):
            return
        batch.write.mode("append").parquet(target)

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


COMPACT_EVERY = 20


def _numbered_dirs(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Ids of committed sub-folders ``<prefix><id>`` (with _SUCCESS) of ``parent``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name[len(prefix):]))
    return sorted(ids)


def read_log(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The current table: per key, the row of the highest batch id.

    Reads the newest compacted snapshot, if any, plus the batches written
    after it, so the read cost stays bounded however long the stream runs.
    """
    batches = _numbered_dirs(spark, f"{out_dir}/log", "batch=")
    compacted = _numbered_dirs(spark, f"{out_dir}/compact", "upto=")
    base = compacted[-1] if compacted else -1
    parts = []
    if base >= 0:
        parts.append(spark.read.parquet(f"{out_dir}/compact/upto={base}").withColumn("batch", F.lit(base)))
    later = [b for b in batches if b > base]
    if later:
        log = spark.read.option("basePath", f"{out_dir}/log").parquet(*[f"{out_dir}/log/batch={b}" for b in later])
        parts.append(log.withColumn("batch", F.col("batch").cast("int")))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = F.max_by(F.struct(*values), F.col("batch"))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_log(spark: SparkSession, out_dir: str, keys: list[str], schema: str, every: int = COMPACT_EVERY) -> None:
    """Write the current table as ``compact/upto=<last batch>`` once ``every``
    batches have arrived since the last snapshot.  Nothing is deleted: older
    batches and snapshots stay, readers simply start from the newest
    snapshot."""
    batches = _numbered_dirs(spark, f"{out_dir}/log", "batch=")
    compacted = _numbered_dirs(spark, f"{out_dir}/compact", "upto=")
    base = compacted[-1] if compacted else -1
    if not batches or len([b for b in batches if b > base]) < every:
        return
    upto = batches[-1]
    target = f"{out_dir}/compact/upto={upto}"
    if exists(spark, f"{target}/_SUCCESS"):
        return
    read_log(spark, out_dir, keys, schema).write.mode("append").parquet(target)


def upsert_table(aggregated: DataFrame, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Run the stream over the available input, compact the log when due and
    return the current table."""
    spark = aggregated.sparkSession
    run_to_log(aggregated, out_dir)
    compact_log(spark, out_dir, keys, schema)
    return read_log(spark, out_dir, keys, schema)
