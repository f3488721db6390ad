"""How far forks were behind and ahead at the end of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forklens.operators.graph import ahead_behind
from forklens.operators.reach import ReachIndex
from forklens.operators.refs import DEFAULT_UPSTREAM
from forklens.session import cut_lineage

BRANCH = ["repo_id", "ref_name"]


def month_of(ts: str) -> F.Column:
    return F.trunc(F.col(ts).cast("date"), "month")


def months(first: F.Column, last: F.Column) -> F.Column:
    """All months from first to last; none if last is earlier."""
    return F.when(first <= last, F.sequence(first, last, F.make_ym_interval(months=F.lit(1))))


def branch_places(branches: DataFrame, ref_updates: DataFrame) -> DataFrame:
    """(repo_id, ref_name, month, sha): where each branch stood at the end of each month.

    ``branches`` (repo_id, ref_name, sha, first, last) gives the months wanted and the place of a
    branch that was never pushed.  Before its first push a branch stood where that push found it.
    An update counts once, as first received.
    """
    updates = ref_updates.groupBy("update_id").agg(
        F.min_by(F.struct("repo_id", "ref_name", "old_sha", "new_sha", "pushed_ts"), "received_ts").alias("u")
    ).select("update_id", "u.*").join(branches.select(*BRANCH), BRANCH, "left_semi")
    order = F.struct("pushed_ts", "update_id")
    monthly = cut_lineage(updates.groupBy(*BRANCH, month_of("pushed_ts").alias("month")).agg(
        F.max_by("new_sha", order).alias("sha"), F.min(F.struct(order.alias("order"), "old_sha")).alias("earliest")
    ))
    before = monthly.groupBy(*BRANCH).agg(F.min("earliest").alias("e"), F.min("month").alias("pushed"))
    start = branches.join(before, BRANCH, "left").where("pushed IS NULL OR pushed > first").select(
        *BRANCH, F.col("first").alias("month"), F.when(F.col("pushed").isNull(), F.col("sha")).otherwise(F.col("e.old_sha")).alias("sha")
    )
    # At most one row per month and branch, so the window stays small.
    next_ = F.lead("month").over(Window.partitionBy(*BRANCH).orderBy("month"))
    spans = monthly.select(*BRANCH, "month", "sha").unionByName(start).withColumn("next", next_)
    ranges = spans.join(branches.select(*BRANCH, "first", "last"), BRANCH)
    until = F.least(F.coalesce(F.add_months("next", -1), F.col("last")), F.col("last"))
    return ranges.select(*BRANCH, "sha", F.explode(months(F.greatest("month", "first"), until)).alias("month"))


def backlog_history(index: ReachIndex, forks: DataFrame, resolved: DataFrame, ref_updates: DataFrame, commits: DataFrame) -> DataFrame:
    """(fork_id, month, n_behind, n_ahead) from each fork's creation to the last push of its repository.

    ``forks`` holds the configured names and ``resolved`` the forks whose branches exist, with their present tips.
    Counts are null where a branch did not exist or stood at a commit that is not exported.  They are
    worked out once per distinct pair of places.
    """
    last = ref_updates.groupBy("repo_id").agg(F.max(month_of("pushed_ts")).alias("last"))
    named = forks.select(
        "fork_id", "fork_branch", F.coalesce("upstream_branch", F.lit(DEFAULT_UPSTREAM)).alias("upstream"), month_of("created_ts").alias("first")
    )
    wanted = cut_lineage(named.join(resolved, "fork_id").join(last, "repo_id"))
    branches = wanted.select("repo_id", "first", "last", F.explode(F.array(
        F.struct(F.col("fork_branch").alias("ref_name"), F.col("fork_sha").alias("sha")),
        F.struct(F.col("upstream").alias("ref_name"), F.col("upstream_sha").alias("sha")),
    )).alias("b")).groupBy("repo_id", "b.ref_name", "last").agg(F.first("b.sha").alias("sha"), F.min("first").alias("first"))
    places = cut_lineage(branch_places(cut_lineage(branches), ref_updates))

    def standing(name: str, sha: str) -> DataFrame:
        return places.select("repo_id", F.col("ref_name").alias(name), "month", F.col("sha").alias(sha))

    grid = wanted.select("fork_id", "repo_id", "fork_branch", "upstream", F.explode(months(F.col("first"), F.col("last"))).alias("month"))
    grid = grid.join(standing("fork_branch", "fork_sha"), ["repo_id", "fork_branch", "month"], "left")
    grid = cut_lineage(grid.join(standing("upstream", "upstream_sha"), ["repo_id", "upstream", "month"], "left"))
    known = grid
    for tip in ("fork_sha", "upstream_sha"):
        known = known.join(commits.select("repo_id", F.col("sha").alias(tip)), ["repo_id", tip], "left_semi")
    # A fork in a month stands for a fork of its own here.
    apart = known.select(F.struct("fork_id", "month").alias("fork_id"), "repo_id", "fork_sha", "upstream_sha")
    counts = ahead_behind(index, apart).select("fork_id.*", "n_behind", "n_ahead")
    return grid.select("fork_id", "month").join(counts, ["fork_id", "month"], "left")
