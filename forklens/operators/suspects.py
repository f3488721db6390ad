"""Commits that may have broken a check: those between a failed commit and the passed ones below it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.operators.checks import latest_check_status
from forklens.operators.ordering import running_min
from forklens.operators.reach import ReachIndex
from forklens.session import cut_lineage

FAILED = ["fork_id", "suite", "failed_sha"]


def suspect_ranges(index: ReachIndex, forks: DataFrame, pending: DataFrame, check_runs: DataFrame) -> DataFrame:
    """(fork_id, suite, failed_sha, repo_id, seg, hi, lo): the suspects of every failed latest result of a pending
    commit, as ranges lo < rank <= hi of segments.

    A suspect is reachable from the failed commit, but not from the fork's tip nor from a
    commit that passed and that the failed one reaches.  Of the passed commits of one segment the
    highest that the failed commit reaches clears all that the others do, so each segment
    gives at most one set to subtract, however many checks passed.
    """
    results = latest_check_status(check_runs).select("fork_id", "sha", "suite", (F.col("status") == "passed").alias("passed"))
    here = cut_lineage(
        results.join(pending.select("fork_id", "repo_id", "sha"), ["fork_id", "sha"])
        .join(index.members.select("repo_id", "sha", "seg", "rank"), ["repo_id", "sha"])
    )
    failed = here.where("NOT passed").select("fork_id", "suite", F.col("sha").alias("failed_sha"), "repo_id", "sha")
    # Ancestor sets of failed and passed commits and of the forks' tips, each found once.
    tips = forks.select("repo_id", F.col("fork_sha").alias("sha"))
    asked = here.select("repo_id", "sha").unionByName(tips).where("sha IS NOT NULL").distinct()
    sets = cut_lineage(index.bounds(asked.withColumn("of", F.col("sha"))))
    reached = failed.join(sets.withColumnRenamed("of", "sha"), ["repo_id", "sha"]).drop("sha")
    own = forks.select("fork_id", "repo_id", F.col("fork_sha").alias("of")).join(sets, ["repo_id", "of"])
    open_ = cut_lineage(
        reached.join(own.select("fork_id", "repo_id", "seg", F.col("hi").alias("lo")), ["fork_id", "repo_id", "seg"], "left")
        .fillna(-1, "lo").where("hi > lo")
    )
    # In the order of ranks, the last passed commit before the end of what the failed one reaches.
    places = here.where("passed").select("fork_id", "suite", "repo_id", "seg", "rank", "sha", F.lit("").alias("failed_sha"))
    ends = open_.select("fork_id", "suite", "repo_id", "seg", F.col("hi").alias("rank"), F.lit(None).cast("string").alias("sha"), "failed_sha")
    highest = F.when(F.col("sha").isNotNull(), F.struct((-F.col("rank")).alias("down"), F.col("sha").alias("of")))
    below = running_min(places.unionByName(ends), ["fork_id", "suite", "repo_id", "seg"], ["rank", "failed_sha"], {"top": highest})
    passes = below.where("failed_sha <> '' AND top IS NOT NULL").select(*FAILED, "repo_id", "top.of").distinct()
    cleared = passes.join(sets, ["repo_id", "of"]).groupBy(*FAILED, "repo_id", "seg").agg(F.max("hi").alias("clear"))
    left = open_.join(cleared, [*FAILED, "repo_id", "seg"], "left").withColumn("lo", F.greatest("lo", F.coalesce("clear", F.lit(-1)))).drop("clear")
    return left.where("hi > lo").select(*FAILED, "repo_id", "seg", "hi", "lo")


def failure_suspects(index: ReachIndex, ranges: DataFrame, pending: DataFrame) -> DataFrame:
    """(fork_id, suite, failed_sha, suspect_sha, pos): the commits of :func:`suspect_ranges`."""
    found = index.expand(ranges, lo_col="lo").withColumnRenamed("sha", "suspect_sha")
    places = pending.select("fork_id", F.col("sha").alias("suspect_sha"), "pos")
    return found.join(places, ["fork_id", "suspect_sha"]).select(*FAILED, "suspect_sha", "pos")


def next_checks(index: ReachIndex, ranges: DataFrame, suspects: DataFrame, forks: DataFrame) -> DataFrame:
    """(fork_id, suite, failed_sha, n_suspects, next_sha, n_left): which suspect to check next.

    The one chosen leaves the fewest suspects whatever its result; the suspects that each one reaches are counted
    on ranges.  A failure with an earlier failure among its suspects is left out, since the search goes on there.
    """
    failed = suspects.select("fork_id", "suite", F.col("failed_sha").alias("suspect_sha")).distinct()
    later = suspects.join(failed, ["fork_id", "suite", "suspect_sha"], "left_semi").where("suspect_sha <> failed_sha")
    open_ = cut_lineage(suspects.join(later.select(*FAILED).distinct(), FAILED, "left_anti"))
    sizes = open_.groupBy(*FAILED).agg(F.count(F.lit(1)).alias("n_suspects"))
    tips = open_.where("suspect_sha <> failed_sha").join(forks.select("fork_id", "repo_id"), "fork_id")
    sets = index.bounds(tips.select("repo_id", F.col("suspect_sha").alias("sha"), "suspect_sha").distinct()).withColumnRenamed("hi", "top")
    within = tips.join(sets, ["repo_id", "suspect_sha"]).join(ranges, [*FAILED, "repo_id", "seg"])
    reached = within.groupBy(*FAILED, "suspect_sha", "pos").agg(F.sum(F.greatest(F.least("top", "hi") - F.col("lo"), F.lit(0))).alias("n"))
    left = F.greatest("n", F.col("n_suspects") - F.col("n")).alias("n_left")
    best = reached.join(sizes, FAILED).select(*FAILED, F.struct(left, "pos", "suspect_sha").alias("c")).groupBy(*FAILED).agg(F.min("c").alias("c"))
    return sizes.join(best, FAILED, "left").select(
        *FAILED, "n_suspects", F.col("c.suspect_sha").alias("next_sha"), F.coalesce("c.n_left", F.lit(1)).cast("bigint").alias("n_left")
    )
