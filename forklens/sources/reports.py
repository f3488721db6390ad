"""Sinks: output folders, versioned runs and ordered per-fork text outputs.

Outputs are never overwritten in place.  Each run of a writing job gets its
own folder ``<base>/run=<time>-<random>`` and, when everything is written, a
``_COMPLETE`` marker; readers take the newest complete run.  A rerun thus
replaces what readers see without the library deleting anything, and a run
that dies half-way is simply never marked complete.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_CONF = "spark.forklens.output.dir"


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None, data_dir: str = "") -> str:
    """Where ``job`` writes: ``out_dir`` when given, else
    ``<base>/<job>/<input key>``.

    The base is the session setting ``spark.forklens.output.dir``, or an
    ``outputs`` folder under ``spark.checkpoint.dir`` or else under the
    warehouse.  All of them stay the same from session to session, so a
    restarted job finds what it wrote; on a cluster they are shared paths.  The input key is a digest of the input
    folder, so a job over other tables never resumes a stream checkpoint or
    a progress record that belongs to different input.
    """
    if out_dir:
        return out_dir
    home = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    base = spark.conf.get(OUTPUT_CONF, None) or f"{home.rstrip('/')}/outputs"
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{job}/{key}"


COMPLETE = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_run(base: str) -> str:
    """A fresh run folder under ``base`` (names sort by start time)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, run: str) -> None:
    """Mark a run folder as fully written."""
    p, fs = _fs(spark, f"{run}/{COMPLETE}")
    fs.create(p, True).close()


def complete_runs(spark: SparkSession, base: str) -> list[str]:
    """The complete run folders under ``base``, newest first."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return []
    runs = [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("run=")]
    return [run for run in sorted(runs, reverse=True) if exists(spark, f"{run}/{COMPLETE}")]


def latest_run(spark: SparkSession, base: str) -> str | None:
    """The newest complete run folder under ``base``, or None."""
    return next(iter(complete_runs(spark, base)), None)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def write_fork_lines(lines: DataFrame, out_dir: str) -> None:
    """Write (fork_id, line_no, line) as text, one folder ``fork_id=<id>`` per fork.

    Rows are range-partitioned on (fork_id, line_no), so a fork with many
    lines is written by several tasks; its part files, read in name order,
    hold its lines in line_no order, one per text line.  ``out_dir`` must
    be a new folder (a run folder from :func:`new_run`).
    """
    (
        lines.select("fork_id", "line_no", "line")
        .repartitionByRange("fork_id", "line_no")
        .sortWithinPartitions("fork_id", "line_no")
        .select("fork_id", F.coalesce("line", F.lit("")).alias("value"))
        .write.partitionBy("fork_id")
        .text(out_dir)
    )


def read_fork_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """(fork_id, file, value) of a folder written by :func:`write_fork_lines`."""
    return spark.read.text(out_dir.rstrip("/")).select(
        F.col("fork_id").cast("bigint").alias("fork_id"), F.col("_metadata.file_path").alias("file"), "value"
    )
