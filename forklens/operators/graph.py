"""Commit-graph queries: pending sets, counts, merges and graph hygiene.

All reachability goes through a :class:`ReachIndex`; set differences are
taken on segment bounds, so counts never expand ancestor sets and lists
expand only the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.functions.timefmt import floor_div, micros_between
from forklens.operators import blocks
from forklens.operators.ordering import number_within
from forklens.operators.reach import ReachIndex
from forklens.sources.tables import commit_keys


def tip_bounds(index: ReachIndex, forks: DataFrame, sha_col: str) -> DataFrame:
    """Ancestor bounds of one tip column per fork: (fork_id, repo_id, seg, hi)."""
    src = forks.select("fork_id", "repo_id", F.col(sha_col).alias("sha")).filter(F.col("sha").isNotNull())
    return index.bounds(src)


def pending_bounds(index: ReachIndex, forks: DataFrame) -> DataFrame:
    """Bounds of upstream ancestors minus fork ancestors: (fork_id, repo_id, seg, hi, lo)."""
    up = tip_bounds(index, forks, "upstream_sha")
    own = tip_bounds(index, forks, "fork_sha")
    return ReachIndex.minus(up, own, ["fork_id"])


TIPS = ["fork_sha", "upstream_sha"]


def pending_by_tips(index: ReachIndex, forks: DataFrame) -> DataFrame:
    """Bounds of upstream minus fork ancestors per distinct (repo_id,
    fork_sha, upstream_sha): (repo_id, fork_sha, upstream_sha, seg, hi, lo).

    Forks sitting at the same two tips share one pending set (every fork at
    the upstream tip, for one), so the set algebra runs once per distinct
    pair of tips and is fanned out to forks afterwards.
    """
    pairs = forks.select("repo_id", *TIPS).distinct()
    up = index.bounds(pairs.withColumn("sha", F.col("upstream_sha")))
    own = index.bounds(pairs.withColumn("sha", F.col("fork_sha")))
    return ReachIndex.minus(up, own, TIPS)


def own_commits(index: ReachIndex, forks: DataFrame, commits: DataFrame) -> DataFrame:
    """(fork_id, repo_id, sha, commit_ts): commits that a fork has and its upstream lacks."""
    up = tip_bounds(index, forks, "upstream_sha")
    own = tip_bounds(index, forks, "fork_sha")
    rows = index.expand(ReachIndex.minus(own, up, ["fork_id"]), lo_col="lo")
    return rows.join(commits.select("repo_id", "sha", "commit_ts"), ["repo_id", "sha"])


def commits_between(index: ReachIndex, pairs: DataFrame) -> DataFrame:
    """(repo_id, sha): commits that one commit of any pair (repo_id, ours_sha, theirs_sha) reaches and the other doesn't.

    Ranges of a segment are joined over all pairs, so a few more commits may be listed, each once.
    """
    keys = ["ours_sha", "theirs_sha"]
    ours = index.bounds(pairs.withColumn("sha", F.col("ours_sha")))
    theirs = index.bounds(pairs.withColumn("sha", F.col("theirs_sha")))
    apart = ReachIndex.minus(ours, theirs, keys).unionByName(ReachIndex.minus(theirs, ours, keys))
    ranges = apart.groupBy("repo_id", "seg").agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))
    return index.expand(ranges, lo_col="lo")


def pending_reached(index: ReachIndex, tips: DataFrame, flags: DataFrame) -> DataFrame:
    """(fork_id, tag_sha, n_commits, n_hits): pending commits, and hits among them, that each tip (fork_id, repo_id, tag_sha) reaches."""
    sets = index.bounds(tips.withColumn("sha", F.col("tag_sha")))
    placed = flags.select("fork_id", "repo_id", "sha", "hit").join(index.members.select("repo_id", "sha", "seg", "rank"), ["repo_id", "sha"])
    return sets.join(placed, ["fork_id", "repo_id", "seg"]).where("rank <= hi").groupBy("fork_id", "tag_sha").agg(
        F.count(F.lit(1)).alias("n_commits"), F.count_if("hit").alias("n_hits")
    )


def count_per_fork(bounds: DataFrame, forks: DataFrame, name: str, lo_col: str | None = None) -> DataFrame:
    """Commits per fork from bounds, 0 for forks without rows."""
    counts = ReachIndex.count(bounds, ["fork_id"], lo_col).withColumnRenamed("n", name)
    return forks.select("fork_id").join(counts, "fork_id", "left").select(
        "fork_id", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )


def commits_behind(index: ReachIndex, forks: DataFrame) -> DataFrame:
    """(fork_id, n_behind), counted on bounds once per distinct pair of tips."""
    counts = ReachIndex.count(pending_by_tips(index, forks), ["repo_id", *TIPS], "lo")
    per_fork = forks.select("fork_id", "repo_id", *TIPS).join(counts, ["repo_id", *TIPS], "left")
    return per_fork.select("fork_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_behind"))


def ahead_behind(index: ReachIndex, forks: DataFrame) -> DataFrame:
    """(fork_id, n_behind, n_ahead), counted on bounds once per distinct pair of tips."""
    pairs = forks.select("repo_id", *TIPS).distinct()
    up = index.bounds(pairs.withColumn("sha", F.col("upstream_sha")))
    own = index.bounds(pairs.withColumn("sha", F.col("fork_sha")))
    keys = ["repo_id", *TIPS]
    behind = ReachIndex.count(ReachIndex.minus(up, own, TIPS), keys, "lo").withColumnRenamed("n", "b")
    ahead = ReachIndex.count(ReachIndex.minus(own, up, TIPS), keys, "lo").withColumnRenamed("n", "a")
    per_fork = forks.select("fork_id", *keys).join(behind, keys, "left").join(ahead, keys, "left")
    return per_fork.select(
        "fork_id",
        F.coalesce(F.col("b"), F.lit(0)).cast("bigint").alias("n_behind"),
        F.coalesce(F.col("a"), F.lit(0)).cast("bigint").alias("n_ahead"),
    )


def commits_to_tag(index: ReachIndex, forks: DataFrame) -> DataFrame:
    """(fork_id, n_to_tag): pending commits reachable from the target tag.

    Null when the fork has no resolved tag.
    """
    pend = pending_bounds(index, forks)
    tag = tip_bounds(index, forks, "tag_sha")
    other = tag.select("fork_id", "repo_id", "seg", F.col("hi").alias("hi_t"))
    both = pend.join(other, ["fork_id", "repo_id", "seg"]).select(
        "fork_id", "repo_id", "seg", F.least("hi", "hi_t").alias("hi"), "lo"
    ).filter(F.col("hi") > F.col("lo"))
    counts = count_per_fork(both, forks, "n_to_tag", "lo")
    return counts.join(forks.select("fork_id", "tag_sha"), "fork_id").select(
        "fork_id", F.when(F.col("tag_sha").isNotNull(), F.col("n_to_tag")).alias("n_to_tag")
    )


def merge_commits(commit_parents: DataFrame) -> DataFrame:
    """(repo_id, sha, n_parents): commits with two or more distinct parent_idx."""
    return (
        commit_parents.groupBy("repo_id", "sha")
        .agg(F.count_distinct("parent_idx").cast("int").alias("n_parents"))
        .filter(F.col("n_parents") >= 2)
    )


def oldest_pending_merge(pending: DataFrame, merges: DataFrame, forks: DataFrame) -> DataFrame:
    """(fork_id, merge_sha, merge_pos, n_merges) for every resolved fork."""
    pm = pending.join(merges.select("repo_id", "sha"), ["repo_id", "sha"], "left_semi")
    agg = pm.groupBy("fork_id").agg(
        F.min_by("sha", "pos").alias("merge_sha"),
        F.min("pos").alias("merge_pos"),
        F.count(F.lit(1)).alias("n_merges"),
    )
    return forks.select("fork_id").join(agg, "fork_id", "left").select(
        "fork_id", "merge_sha", "merge_pos", F.coalesce("n_merges", F.lit(0)).cast("bigint").alias("n_merges")
    )


def commits_after_merge(index: ReachIndex, forks: DataFrame, oldest: DataFrame, commits: DataFrame) -> DataFrame:
    """(fork_id, repo_id, pos, sha, commit_ts): upstream ancestors minus the merge's."""
    with_merge = forks.join(oldest.filter(F.col("merge_sha").isNotNull()).select("fork_id", "merge_sha"), "fork_id")
    up = tip_bounds(index, with_merge, "upstream_sha")
    mb = tip_bounds(index, with_merge, "merge_sha")
    rows = index.expand(ReachIndex.minus(up, mb, ["fork_id"]), lo_col="lo")
    rows = rows.join(commits.select("repo_id", "sha", "commit_ts"), ["repo_id", "sha"])
    return number_within(rows, ["fork_id"], ["commit_ts", "sha"]).select(
        "fork_id", "repo_id", F.col("pos").cast("int").alias("pos"), "sha", "commit_ts"
    )


def orphan_parent_edges(commits: DataFrame, commit_parents: DataFrame) -> DataFrame:
    """Distinct edges whose parent is not exported, with whether the child is."""
    keys = commit_keys(commits)
    edges = commit_parents.dropDuplicates(["repo_id", "sha", "parent_idx"])
    orphans = edges.join(keys.withColumnRenamed("sha", "parent_sha"), ["repo_id", "parent_sha"], "left_anti")
    known = keys.withColumn("child_known", F.lit(True))
    return orphans.join(known, ["repo_id", "sha"], "left").select(
        "repo_id", "sha", "parent_idx", "parent_sha", F.coalesce("child_known", F.lit(False)).alias("child_known")
    )


def root_commits(commits: DataFrame, commit_parents: DataFrame) -> DataFrame:
    """Exported commits without parent edges, with their repository's root count."""
    first = commits.groupBy("repo_id", "sha").agg(F.min_by("commit_ts", "seen_ts").alias("commit_ts"))
    roots = first.join(commit_parents.select("repo_id", "sha"), ["repo_id", "sha"], "left_anti")
    n = roots.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_roots"))
    return roots.join(n, "repo_id").select("repo_id", "sha", "commit_ts", "n_roots")


def clock_skew_edges(commits: DataFrame, commit_parents: DataFrame) -> DataFrame:
    """Edges between exported commits where the child is older than the parent."""
    ts = commits.groupBy("repo_id", "sha").agg(F.min_by("commit_ts", "seen_ts").alias("ts"))
    edges = commit_parents.dropDuplicates(["repo_id", "sha", "parent_idx"])
    j = edges.join(ts.withColumnRenamed("ts", "child_ts"), ["repo_id", "sha"]).join(
        ts.withColumnRenamed("sha", "parent_sha").withColumnRenamed("ts", "parent_ts"), ["repo_id", "parent_sha"]
    )
    micros = micros_between("child_ts", "parent_ts")
    return j.filter(F.col("child_ts") < F.col("parent_ts")).select(
        "repo_id", "sha", "parent_idx", "parent_sha", floor_div(micros, 1_000_000).alias("skew_seconds")
    )


def merge_commit_inventory(commits: DataFrame, commit_parents: DataFrame) -> DataFrame:
    """Exported commits with two or more parent slots, and how many parents are exported."""
    keys = commit_keys(commits)
    edges = commit_parents.dropDuplicates(["repo_id", "sha", "parent_idx"])
    known = keys.withColumnRenamed("sha", "parent_sha").withColumn("k", F.lit(1))
    e = edges.join(known, ["repo_id", "parent_sha"], "left")
    agg = e.groupBy("repo_id", "sha").agg(
        F.count(F.lit(1)).cast("int").alias("n_parents"),
        F.sum(F.coalesce("k", F.lit(0))).cast("int").alias("n_known"),
    )
    return agg.filter(F.col("n_parents") >= 2).join(keys, ["repo_id", "sha"], "left_semi")


def sha_prefix_collisions(commits: DataFrame) -> DataFrame:
    """Six-character prefixes shared by several distinct shas of one repository."""
    return (
        commit_keys(commits)
        .groupBy("repo_id", F.substring("sha", 1, 6).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("n_shas"))
        .filter(F.col("n_shas") >= 2)
    )


def fork_staleness(forks: DataFrame, pending: DataFrame, commits: DataFrame) -> DataFrame:
    """Tip times, the time of the oldest pending commit and the whole-day lag per fork."""
    ts = commits.select("repo_id", "sha", "commit_ts")
    f = forks.select("fork_id", "repo_id", "fork_sha", "upstream_sha")
    f = f.join(ts.select("repo_id", F.col("sha").alias("fork_sha"), F.col("commit_ts").alias("fork_tip_ts")), ["repo_id", "fork_sha"], "left")
    f = f.join(ts.select("repo_id", F.col("sha").alias("upstream_sha"), F.col("commit_ts").alias("upstream_tip_ts")), ["repo_id", "upstream_sha"], "left")
    first = pending.filter(F.col("pos") == 1).select("fork_id", F.col("commit_ts").alias("behind_since"))
    f = f.join(first, "fork_id", "left")
    micros = micros_between("behind_since", "upstream_tip_ts")
    return f.select(
        "fork_id", "fork_tip_ts", "upstream_tip_ts", "behind_since",
        floor_div(micros, 86_400_000_000).alias("lag_days"),
    )


def restrict_to_tag(index: ReachIndex, forks: DataFrame, flagged: DataFrame, places: DataFrame) -> DataFrame:
    """The blocks of pending commits in ``flagged`` cut to those that the fork's tag reaches.

    The tag's ancestor set is intersected with the pending set on segment
    bounds, so only the intersection is expanded to commits.
    """
    tagged = forks.filter(F.col("tag_sha").isNotNull())
    pend = pending_bounds(index, tagged)
    tag = tip_bounds(index, tagged, "tag_sha").select("fork_id", "repo_id", "seg", F.col("hi").alias("hi_t"))
    both = pend.join(tag, ["fork_id", "repo_id", "seg"]).select(
        "fork_id", "repo_id", "seg", F.least("hi", "hi_t").alias("hi"), "lo"
    ).filter(F.col("hi") > F.col("lo"))
    keep = index.expand(both, "lo", places.select("repo_id", "sha", "block", "slot"))
    return blocks.restricted(flagged, blocks.pack(keep, ["fork_id"]))
