"""Declared schemas for the exported history tables and their readers.

Tables are read with an explicit schema (never inferred), so a column that
changes type upstream fails loudly instead of silently shifting results.
Parquet scans keep Catalyst's column pruning and filter pushdown: callers
select only what they need and Spark reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "commits": (
        "repo_id bigint, sha string, commit_ts timestamp_ntz, commit_tz_min int, "
        "author_ts timestamp_ntz, author_tz_min int, author_name string, "
        "author_email string, message string, seen_ts timestamp_ntz"
    ),
    "commit_parents": "repo_id bigint, sha string, parent_idx int, parent_sha string",
    "tree_entries": "repo_id bigint, sha string, path string, mode string, blob_id string",
    "refs": "repo_id bigint, kind string, name string, sha string, updated_ts timestamp_ntz",
    "ref_updates": (
        "update_id bigint, repo_id bigint, ref_name string, old_sha string, "
        "new_sha string, pushed_ts timestamp_ntz, received_ts timestamp_ntz"
    ),
    "forks": (
        "fork_id bigint, repo_id bigint, owner string, fork_branch string, "
        "upstream_branch string, target_tag string, created_ts timestamp_ntz"
    ),
    "path_lists": (
        "list_id bigint, fork_id bigint, kind string, file_name string, body string, "
        "uploaded_ts timestamp_ntz"
    ),
    "path_rules": "fork_id bigint, path string, rule string",
    # Optional: per-edge changed paths, when the export ships them.
    "changes": (
        "repo_id bigint, sha string, parent_idx int, path string, kind string, "
        "old_blob string, new_blob string"
    ),
    "check_runs": (
        "run_id bigint, fork_id bigint, sha string, suite string, exit_code int, "
        "started_ts timestamp_ntz, duration_ms bigint"
    ),
    "check_logs": "run_id bigint, seq int, stream string, line string",
}

HISTORY_TABLES = ("commits", "commit_parents", "tree_entries", "refs")


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lies in an export folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_files(spark: SparkSession, data_dir: str) -> tuple[tuple[str, int, int], ...]:
    """Path, length and modification time of every file of the tables in ``data_dir``."""
    found = []
    for name in SCHEMAS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path)]
    return tuple(sorted(found))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load commits, parent edges, trees and refs."""
    return {name: read_table(spark, data_dir, name) for name in HISTORY_TABLES}


def distinct_commits(commits: DataFrame) -> DataFrame:
    """One row per (repo_id, sha), attributes from its earliest sighting.

    Re-crawled commits repeat with a later seen_ts; the first sighting wins.
    The aggregate is keyed on (repo_id, sha), so partial aggregation runs
    map-side and no repository lands in a single task.
    """
    attrs = [c for c in commits.columns if c not in ("repo_id", "sha")]
    first = F.min_by(F.struct(*attrs), F.col("seen_ts"))
    return (
        commits.groupBy("repo_id", "sha")
        .agg(first.alias("a"), F.count(F.lit(1)).alias("n_seen"))
        .select("repo_id", "sha", *[F.col(f"a.{c}").alias(c) for c in attrs], "n_seen")
    )


def commit_keys(commits: DataFrame) -> DataFrame:
    """Distinct (repo_id, sha) of exported commits."""
    return commits.select("repo_id", "sha").distinct()


def known_edges(commit_parents: DataFrame, commits: DataFrame) -> DataFrame:
    """Distinct child-parent pairs with both ends exported.

    Parents outside the export (shallow boundaries) are dropped, as is a
    repeated parent listed under two parent_idx values.
    """
    keys = commit_keys(commits)
    edges = commit_parents.select("repo_id", "sha", "parent_sha").distinct()
    return edges.join(keys, ["repo_id", "sha"], "left_semi").join(
        keys.withColumnRenamed("sha", "parent_sha"), ["repo_id", "parent_sha"], "left_semi"
    )


def snapshots(tree_entries: DataFrame) -> DataFrame:
    """Distinct (repo_id, sha, path, blob_id); repeated snapshot rows count once."""
    return tree_entries.select("repo_id", "sha", "path", "blob_id").dropDuplicates(
        ["repo_id", "sha", "path"]
    )
