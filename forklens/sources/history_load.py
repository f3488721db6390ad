"""Validate exported history tables, set bad rows aside and write clean ones.

Each row gets the first reason that applies, in this order:

- ``bad_sha``: a sha (sha, parent_sha, the ref's sha) that is not 40
  lower-case hex characters;
- ``repeat``: a row after the first with the same key (commits keep the
  earliest sighting of (repo_id, sha); edges are keyed by (repo_id, sha,
  parent_idx); snapshots by (repo_id, sha, path); refs repeat when the whole
  row does);
- ``missing_parent``: an edge whose parent is not a commit of the repository;
- ``orphan``: an edge, snapshot or ref whose (repo_id, sha) is no commit.

Rows are identified by their file and position in it (``_metadata``), which
is stable when a lost task is recomputed, so a rerun over the same input
writes the same rows.  Each table is written once, partitioned by status
(``clean`` or the reason), so clean and quarantined rows come from one pass.  The first row of a key is found with an aggregate
(partial aggregation map-side, so a key repeated millions of times costs one
row per task), then joined back; AQE splits a hot key on the big side of
that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forklens.sources.tables import SCHEMAS, table_path

SHA_PATTERN = r"\A[0-9a-f]{40}\z"

KEYS = {
    "commits": ["repo_id", "sha"],
    "commit_parents": ["repo_id", "sha", "parent_idx"],
    "tree_entries": ["repo_id", "sha", "path"],
    "refs": ["repo_id", "kind", "name", "sha", "updated_ts"],
}
SHA_COLUMNS = {
    "commits": ["sha"],
    "commit_parents": ["sha", "parent_sha"],
    "tree_entries": ["sha"],
    "refs": ["sha"],
}
LOADED = tuple(KEYS)
CLEAN = "clean"


def read_with_row_ids(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table with its declared schema plus ``_row``: (file, row index)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    row = F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))
    return df.select("*", row.alias("_row"))


def _good_sha(cols: list[str]) -> Column:
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.coalesce(F.col(c).rlike(SHA_PATTERN), F.lit(False))
    return ok


def tag_reasons(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add ``reason`` (null for clean rows) to each loaded table."""
    commit_keys = tables["commits"].select("repo_id", "sha").distinct()
    out = {}
    for name, df in tables.items():
        keys = KEYS[name]
        good = _good_sha(SHA_COLUMNS[name])
        if name == "commits":
            earliest = F.min(F.struct(F.col("seen_ts"), F.col("_row"))).getField("_row")
        else:
            earliest = F.min(F.col("_row"))
        first = df.filter(good).groupBy(*keys).agg(earliest.alias("_first"))
        tagged = df.join(first, keys, "left")
        is_first = F.coalesce(F.col("_row") == F.col("_first"), F.lit(False))
        reason = F.when(~good, "bad_sha").when(~is_first, "repeat")
        if name == "commit_parents":
            parents = commit_keys.select("repo_id", F.col("sha").alias("parent_sha"), F.lit(True).alias("_p"))
            tagged = tagged.join(parents, ["repo_id", "parent_sha"], "left")
            reason = reason.when(F.col("_p").isNull(), "missing_parent")
        if name != "commits":
            known = commit_keys.withColumn("_k", F.lit(True))
            tagged = tagged.join(known, ["repo_id", "sha"], "left")
            reason = reason.when(F.col("_k").isNull(), "orphan")
        cols = [c for c in df.columns if c != "_row"]
        out[name] = tagged.select(*cols, reason.alias("reason"))
    return out


def load_history(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate the four history tables of ``data_dir`` and write each once
    into ``out_dir`` (a new folder),
    partitioned by ``status``: ``out_dir/<table>/status=clean`` holds the
    clean table, every other ``status=<reason>`` folder its quarantined rows.
    Returns (table_name, reason, n_rows) for the quarantined rows, counted
    from what was written."""
    tables = {name: read_with_row_ids(spark, data_dir, name) for name in LOADED}
    counts = None
    for name, df in tag_reasons(tables).items():
        status = F.coalesce(F.col("reason"), F.lit(CLEAN))
        df.select("*", status.alias("status")).drop("reason").write.partitionBy("status").parquet(f"{out_dir}/{name}")
        written = spark.read.parquet(f"{out_dir}/{name}").filter(F.col("status") != CLEAN)
        q = written.groupBy(F.col("status").alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))
        q = q.select(F.lit(name).alias("table_name"), "reason", "n_rows")
        counts = q if counts is None else counts.unionByName(q)
    return counts


def clean_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The clean rows of one table written by :func:`load_history` into ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/{name}/status={CLEAN}")
