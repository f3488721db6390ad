"""Streaming jobs.  Each reads its table as a stream, keeps keyed state in a
checkpointed aggregation and returns the resulting table.

Every job takes (spark, data_dir) and an optional ``out_dir`` that holds its
checkpoint and upsert log; rerunning with the same ``out_dir`` resumes from
the checkpoint and processes only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklens.operators import checks, graph
from forklens.operators.refs import DEFAULT_UPSTREAM
from forklens.sources.reports import output_dir
from forklens.streaming.upsert_log import stream_table, upsert_table

COMMIT_KEYS = ["repo_id", "sha"]
FIRST_SIGHTING = (
    "repo_id bigint, sha string, commit_ts timestamp_ntz, commit_tz_min int, author_name string, "
    "author_email string, message string, first_seen_ts timestamp_ntz, n_seen bigint"
)


def first_sightings(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stream the crawl and keep, per commit, its earliest sighting and the
    number of sightings; returns the stored table."""
    crawl = stream_table(spark, data_dir, "commits")
    attrs = ["commit_ts", "commit_tz_min", "author_name", "author_email", "message"]
    agg = crawl.groupBy(*COMMIT_KEYS).agg(
        F.min_by(F.struct(*attrs), "seen_ts").alias("a"),
        F.min("seen_ts").alias("first_seen_ts"),
        F.count(F.lit(1)).alias("n_seen"),
    ).select(*COMMIT_KEYS, *[F.col(f"a.{c}").alias(c) for c in attrs], "first_seen_ts", "n_seen")
    return upsert_table(agg, out_dir, COMMIT_KEYS, FIRST_SIGHTING)


def commit_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per commit with its first sighting, upserted from the crawl stream."""
    return first_sightings(spark, data_dir, output_dir(spark, "commit_ingest_stream", out_dir, data_dir))


LATE_AFTER_DAYS = 7


def daily_commit_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Commits per repository and UTC commit day, on time and late.

    A commit is late when its first sighting comes more than 7 days after
    the end of its commit day.  Late commits are counted apart, never
    dropped.
    """
    seen = first_sightings(spark, data_dir, output_dir(spark, "daily_commit_counts_stream", out_dir, data_dir))
    day = F.to_date("commit_ts")
    deadline = F.date_add(day, 1 + LATE_AFTER_DAYS).cast("timestamp_ntz")
    late = F.col("first_seen_ts") > deadline
    return seen.groupBy("repo_id", day.alias("day")).agg(
        F.count_if(~late).alias("n_commits"), F.count_if(late).alias("n_late")
    )


UPDATE_SCHEMA = (
    "update_id bigint, repo_id bigint, ref_name string, old_sha string, new_sha string, "
    "pushed_ts timestamp_ntz, received_ts timestamp_ntz"
)


def first_deliveries(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stream pushes; one row per update_id, from its earliest delivery."""
    pushes = stream_table(spark, data_dir, "ref_updates")
    rest = ["repo_id", "ref_name", "old_sha", "new_sha", "pushed_ts"]
    agg = pushes.groupBy("update_id").agg(
        F.min_by(F.struct(*rest), "received_ts").alias("a"), F.min("received_ts").alias("received_ts")
    ).select("update_id", *[F.col(f"a.{c}").alias(c) for c in rest], "received_ts")
    return upsert_table(agg, out_dir, ["update_id"], UPDATE_SCHEMA)


def ref_update_stream_classify(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each pushed branch move as created, unknown, no_change, fast_forward or forced."""
    from forklens.plans.jobs import history

    h = history(spark, data_dir)
    updates = first_deliveries(spark, data_dir, output_dir(spark, "ref_update_stream_classify", out_dir, data_dir))
    known = h.commits.select("repo_id", "sha")
    j = (
        updates.join(known.select("repo_id", F.col("sha").alias("old_sha"), F.lit(True).alias("_o")), ["repo_id", "old_sha"], "left")
        .join(known.select("repo_id", F.col("sha").alias("new_sha"), F.lit(True).alias("_n")), ["repo_id", "new_sha"], "left")
    )
    j = h.index.reaches(j, "new_sha", "old_sha", "_ff")
    move = (
        F.when(F.col("old_sha").isNull(), "created")
        .when(F.col("_o").isNull() | F.col("_n").isNull(), "unknown")
        .when(F.col("old_sha") == F.col("new_sha"), "no_change")
        .when(F.col("_ff"), "fast_forward")
        .otherwise("forced")
    )
    delay = F.floor(F.expr("timestampdiff(MICROSECOND, pushed_ts, received_ts)") / F.lit(1_000_000)).cast("bigint")
    return j.select("update_id", "repo_id", "ref_name", move.alias("move"), delay.alias("delay_seconds"))


STATUS_SCHEMA = "fork_id bigint, sha string, suite string, r struct<run_id:bigint,exit_code:int>, n_runs bigint"


def check_status_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current check status per fork, commit and suite as results stream in.

    The highest run_id decides whatever order runs arrive in, so the state
    is a max, not the last arrival.
    """
    runs = stream_table(spark, data_dir, "check_runs")
    agg = runs.groupBy("fork_id", "sha", "suite").agg(
        F.max(F.struct("run_id", "exit_code")).alias("r"), F.count(F.lit(1)).alias("n_runs")
    )
    target = output_dir(spark, "check_status_stream", out_dir, data_dir)
    cur = upsert_table(agg, target, ["fork_id", "sha", "suite"], STATUS_SCHEMA)
    return cur.select(
        "fork_id",
        "sha",
        "suite",
        F.col("r.run_id").alias("latest_run_id"),
        F.col("r.exit_code").alias("exit_code"),
        checks.status_of(F.col("r.exit_code")).alias("status"),
        "n_runs",
    )


BRANCH_SCHEMA = "repo_id bigint, ref_name string, last struct<pushed_ts:timestamp_ntz,update_id:bigint,new_sha:string>"


def fork_behind_monitor_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each fork is behind once every pushed branch move is applied.

    The stream keeps the last push per branch by (pushed_ts, update_id);
    redeliveries carry the same key and change nothing.  Branch rows of refs
    are then replaced by their last pushed sha and commits_behind is
    computed on the result.
    """
    from forklens.plans.jobs import history

    pushes = stream_table(spark, data_dir, "ref_updates")
    agg = pushes.groupBy("repo_id", "ref_name").agg(F.max(F.struct("pushed_ts", "update_id", "new_sha")).alias("last"))
    target = output_dir(spark, "fork_behind_monitor_stream", out_dir, data_dir)
    last = upsert_table(agg, target, ["repo_id", "ref_name"], BRANCH_SCHEMA)
    h = history(spark, data_dir)
    refs = h.table("refs")
    moved = last.select("repo_id", F.col("ref_name").alias("name"), F.col("last.new_sha").alias("new_sha"))
    branches = refs.filter(F.col("kind") == "branch")
    replaced = (
        branches.join(moved, ["repo_id", "name"], "left")
        .select("repo_id", "kind", "name", F.coalesce("new_sha", "sha").alias("sha"), "updated_ts")
        .dropDuplicates(["repo_id", "kind", "name", "sha"])
    )
    new_refs = refs.filter(F.col("kind") != "branch").unionByName(replaced)
    moved_h = h.derive(refs=new_refs)
    behind = graph.commits_behind(moved_h.index, moved_h.forks)
    up = h.table("forks").select("fork_id", "repo_id", F.coalesce("upstream_branch", F.lit(DEFAULT_UPSTREAM)).alias("ref_name"))
    push_ts = up.join(last.select("repo_id", "ref_name", F.col("last.pushed_ts").alias("last_push_ts")), ["repo_id", "ref_name"], "left")
    return behind.join(push_ts.select("fork_id", "last_push_ts"), "fork_id", "left").select("fork_id", "n_behind", "last_push_ts")
