"""Ordered segmentation of each fork's backlog: first hit, clean prefix,
lookahead window and merge batches, and the batch status walk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.functions.timefmt import micros_between
from forklens.operators import blocks
from forklens.operators.checks import latest_runs


def first_watched(flags: DataFrame, forks: DataFrame) -> DataFrame:
    """(fork_id, first_sha, first_pos) for every resolved fork; nulls without a hit."""
    first = (
        flags.filter("hit")
        .groupBy("fork_id")
        .agg(F.min_by("sha", "pos").alias("first_sha"), F.min("pos").alias("first_pos"))
    )
    return forks.select("fork_id").join(first, "fork_id", "left").select("fork_id", "first_sha", "first_pos")


def _with_first(flags: DataFrame) -> DataFrame:
    first = flags.filter("hit").groupBy("fork_id").agg(F.min("pos").alias("first_pos"))
    return flags.join(first, "fork_id", "left")


def steps_through_first(flags: DataFrame) -> DataFrame:
    """Pending commits up to and including the first hit (all when none)."""
    f = _with_first(flags)
    return f.filter(F.col("first_pos").isNull() | (F.col("pos") <= F.col("first_pos"))).drop("first_pos")


def clean_prefix(flags: DataFrame) -> DataFrame:
    """Pending commits strictly before the first hit (all when none)."""
    f = _with_first(flags)
    return f.filter(F.col("first_pos").isNull() | (F.col("pos") < F.col("first_pos"))).drop("first_pos")


def lookahead(pending: DataFrame, n: int = 2000) -> DataFrame:
    """The oldest ``n`` pending commits per fork."""
    return pending.filter(F.col("pos") <= F.lit(n))


def merge_plan(flagged: DataFrame, places: DataFrame) -> DataFrame:
    """(fork_id, batch_no, n_clean, first_clean, last_clean, gate_sha, swept).

    ``flagged`` are the forks' pending commits in blocks, with their hits.  Each batch is a run of clean commits
    closed by one hit (the gate); a final run after the last hit has a null gate.
    """
    plan = blocks.batches(flagged, places)
    return plan.withColumn("swept", F.col("gate_sha").isNotNull() & (F.col("n_clean") == 0))


def merge_progress(plan: DataFrame, conflicted: DataFrame, check_runs: DataFrame, suite: str = "unit") -> DataFrame:
    """(fork_id, batch_no, gate_sha, status, run_id).

    ``conflicted`` (fork_id, batch_no) lists gates whose predicted merge into
    the fork tip has a conflict.  A batch that is not accepted blocks every
    later batch of the fork ('not_reached').
    """
    runs = latest_runs(check_runs, suite)
    j = plan.join(conflicted.select("fork_id", "batch_no").distinct().withColumn("conf", F.lit(True)), ["fork_id", "batch_no"], "left")
    j = j.join(runs, ["fork_id", "gate_sha"], "left")
    gated = F.col("gate_sha").isNotNull()
    own = (
        F.when(~gated, "accepted")
        .when(F.col("conf"), "conflict")
        .when(F.col("run_id").isNull(), "unchecked")
        .when(F.col("exit_code").isNull() | (F.col("exit_code") != 0), "check_failed")
        .otherwise("accepted")
    )
    j = j.withColumn("own", own)
    blocked = j.filter(F.col("own") != "accepted").groupBy("fork_id").agg(F.min("batch_no").alias("stop"))
    j = j.join(blocked, "fork_id", "left")
    status = F.when(F.col("stop").isNotNull() & (F.col("batch_no") > F.col("stop")), "not_reached").otherwise(F.col("own"))
    run_id = F.when(status.isin("check_failed") | ((status == "accepted") & gated), F.col("run_id"))
    return j.select("fork_id", "batch_no", "gate_sha", status.alias("status"), run_id.cast("bigint").alias("run_id"))


def catch_up_forecast(forks: DataFrame, plan: DataFrame, accepted: DataFrame, tips: DataFrame) -> DataFrame:
    """(fork_id, batches_left, gates_left, n_accepted, days_per_batch, days_left) at each fork's own pace.

    ``forks`` has created_ts, ``accepted`` (fork_id, sha) the upstream merges that forks have committed, and ``tips``
    fork_tip_ts and upstream_tip_ts.
    """
    left = plan.groupBy("fork_id").agg(F.count(F.lit(1)).alias("batches_left"), F.count("gate_sha").alias("gates_left"))
    done = accepted.groupBy("fork_id").agg(F.count_distinct("sha").alias("n_accepted"))
    rows = forks.join(tips, "fork_id").join(left, "fork_id", "left").join(done, "fork_id", "left").fillna(0, ["batches_left", "gates_left", "n_accepted"])
    days = micros_between("created_ts", "greatest(fork_tip_ts, upstream_tip_ts)") / 86_400_000_000
    pace = F.when((F.col("n_accepted") > 0) & (days > 0), days / F.col("n_accepted"))
    ahead = F.when(F.col("batches_left") == 0, 0.0).otherwise(F.col("batches_left") * pace)
    return rows.select("fork_id", "batches_left", "gates_left", "n_accepted", pace.alias("days_per_batch"), ahead.alias("days_left"))
