"""Session settings and lineage cutting.

Iterative graph operators (pointer jumping, walks by bands) grow their
logical plans every round.  They cut lineage with ``DataFrame.checkpoint()``,
which writes to the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``.  The folder is read from the session; on a
cluster the library never invents one.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from measured shuffle
# sizes (broadcasting only sides that turn out small), splits skewed join
# partitions and coalesces tiny ones.  Timestamps are UTC wall times.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of results no longer referenced are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs keep one state row per commit, push or check key; RocksDB
    # keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def builder_with_defaults(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply RECOMMENDED_CONF to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the session (``spark.checkpoint.dir`` or a folder already set
    on the context).  On a cluster it must be a shared file system path, so
    it is the deployment's choice and its absence is an error.  Only a
    single-machine session (master ``local``) without one gets a fresh
    temporary folder, since there every task shares the machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forklens-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a shared path "
        "(iterative graph operators and shared results cut lineage there)"
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and return a plan rooted there.

    Reliable checkpoints survive the loss of the executors that computed them,
    unlike cached or locally checkpointed blocks.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
