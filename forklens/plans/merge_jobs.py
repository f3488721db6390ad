"""Merge prediction jobs: the upstream tip into every fork tip, and every
planned gate into its fork tip, plus the batch walk that consumes them.

Pairs carry key columns, repo_id, ours_sha and theirs_sha.  The merge base,
the three-way comparison and the policy are computed once per pair kind and
shared by the jobs of a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forklens.operators import changes, checks, graph, merge, planning, replay
from forklens.operators.refs import branch_error
from forklens.plans.history import History
from forklens.plans.jobs import history
from forklens.session import cut_lineage
from forklens.sources.reports import mark_complete, new_run, output_dir

UPSTREAM = ["fork_id"]
GATES = ["fork_id", "batch_no"]


def upstream_pairs(h: History) -> DataFrame:
    """Pairs that merge the upstream tip (theirs) into each resolved fork's tip (ours)."""
    return h.forks.select(
        "fork_id", "repo_id", F.col("fork_sha").alias("ours_sha"), F.col("upstream_sha").alias("theirs_sha")
    )


def gate_pairs(h: History) -> DataFrame:
    """Pairs that merge each planned gate (theirs) into its fork's tip (ours), keyed by batch."""
    plan = h.plan.filter(F.col("gate_sha").isNotNull())
    return plan.join(h.forks.select("fork_id", "repo_id", "fork_sha"), "fork_id").select(
        "fork_id", "batch_no", "repo_id", F.col("fork_sha").alias("ours_sha"), F.col("gate_sha").alias("theirs_sha")
    )


def _pairs(h: History, kind: str) -> tuple[DataFrame, list[str]]:
    return (upstream_pairs(h), UPSTREAM) if kind == "upstream" else (gate_pairs(h), GATES)


def merge_bases(h: History, kind: str) -> DataFrame:
    """(keys.., base_sha, n_bases), memoized per pair kind."""

    def build() -> DataFrame:
        pairs, keys = _pairs(h, kind)
        if kind == "gates":
            return cut_lineage(merge.merge_base_at_entries(h.index, pairs, keys, h.entries, h.commits))
        return cut_lineage(merge.merge_base(h.index, pairs, keys, h.commits))

    return h.memo(f"bases:{kind}", build)


def differences(h: History, pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Three-way rows that are not 'same' of ``pairs`` (.., ours_sha, theirs_sha, base_sha).

    A path can only differ if a commit changed it that one side has and the other lacks.  The snapshots
    are cut to these paths before they are shuffled.  Unrelated histories have no such commits in common and are
    compared whole.
    """
    pairs = cut_lineage(pairs)
    based, unrelated = pairs.where("base_sha IS NOT NULL"), pairs.where("base_sha IS NULL")
    tips = based.select("repo_id", "ours_sha", "theirs_sha").distinct()
    apart = graph.commits_between(h.index, tips)
    paths = cut_lineage(h.changes_of(apart).select("repo_id", "path").distinct())
    found = merge.three_way(based, keys, h.trees.join(paths, ["repo_id", "path"], "left_semi"))
    if not unrelated.isEmpty():  # spares reading all snapshots again
        found = found.unionByName(merge.three_way(unrelated, keys, h.trees))
    return found.where("outcome <> 'same'")


def conflicting(h: History, pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Three-way rows that conflict, of ``pairs`` (.., ours_sha, theirs_sha, base_sha).

    Both sides must have changed the path, so theirs is only looked up at the paths where ours differs from the
    base.  These are few, and the same for all pairs with that base.
    """
    pairs = cut_lineage(pairs)
    based, unrelated = pairs.where("base_sha IS NOT NULL"), pairs.where("base_sha IS NULL")
    found = merge.three_way(based, keys, h.trees, cut_lineage(merge.edited_paths(based, h.trees)))
    if not unrelated.isEmpty():  # spares reading all snapshots again
        found = found.unionByName(merge.three_way(unrelated, keys, h.trees))
    return cut_lineage(found.where("outcome = 'conflict'"))


def gate_conflicts(h: History) -> DataFrame:
    """The conflicting three-way rows of all gates, memoized."""
    pairs, keys = _pairs(h, "gates")
    return h.memo("conflicts:gates", lambda: conflicting(h, pairs.join(merge_bases(h, "gates"), keys), keys))


def three_way(h: History, kind: str) -> DataFrame:
    """Three-way rows per pair kind, memoized.

    For gates only the paths that are not 'same' are kept: previews ask about
    differences, and a gate's unchanged paths are most of its tree.
    """

    def build() -> DataFrame:
        pairs, keys = _pairs(h, kind)
        with_base = pairs.join(merge_bases(h, kind), keys)
        return cut_lineage(differences(h, with_base, keys) if kind == "gates" else merge.three_way(with_base, keys, h.trees))

    return h.memo(f"three:{kind}", build)


def policy(h: History, kind: str) -> DataFrame:
    """conflict_policy rows per pair kind, memoized."""
    keys = _pairs(h, kind)[1]
    return h.memo(f"policy:{kind}", lambda: merge.conflict_policy(three_way(h, kind), keys, h.watch, h.rules))


# -- upstream tip into fork tip ---------------------------------------------------

def classify_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether merging the upstream tip into each fork tip is up to date, a fast-forward or a real merge."""
    h = history(spark, data_dir)
    return merge.classify_merge(h.index, upstream_pairs(h)).select("fork_id", "ours_sha", "theirs_sha", "result")


def merge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best common ancestor of each fork tip and the upstream tip, and how many best candidates exist."""
    return merge_bases(history(spark, data_dir), "upstream")


def three_way_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base, fork and upstream blobs of every path, labelled same, ours, theirs or conflict (with its kind)."""
    return three_way(history(spark, data_dir), "upstream").select(
        "fork_id", "path", "base_blob", "ours_blob", "theirs_blob", "outcome", "kind"
    )


def conflict_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each predicted conflict is settled: keep the fork's file, take upstream's, or leave it for manual work."""
    return policy(history(spark, data_dir), "upstream")


def merged_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree merging the upstream tip would leave, with unresolved (manual) paths flagged."""
    h = history(spark, data_dir)
    return merge.merged_snapshot(three_way(h, "upstream"), policy(h, "upstream"), UPSTREAM)


def merge_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paths that merge would stage against the fork tip; unresolved paths are 'conflicted'."""
    h = history(spark, data_dir)
    three = three_way(h, "upstream")
    merged = merge.merged_snapshot(three, policy(h, "upstream"), UPSTREAM)
    return merge.merge_status(merged, three, UPSTREAM)


def conflict_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fork: merge result (with 'conflicts'), bases and how the policy settles conflicts."""
    h = history(spark, data_dir)
    result = merge.classify_merge(h.index, upstream_pairs(h)).select("fork_id", "result")
    counts = policy(h, "upstream").groupBy("fork_id").agg(
        F.count(F.lit(1)).alias("n_conflicts"),
        F.count_if(F.col("resolution") == "ours").alias("n_ours"),
        F.count_if(F.col("resolution") == "manual").alias("n_manual"),
        F.count_if(F.col("resolution") == "theirs").alias("n_theirs"),
    )
    j = result.join(merge_bases(h, "upstream"), "fork_id", "left").join(counts, "fork_id", "left")
    real = F.col("result") == "non_fast_forward"
    n = {c: F.when(real, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(c)
         for c in ("n_conflicts", "n_ours", "n_manual", "n_theirs")}
    merge_result = F.when(real & (F.coalesce(F.col("n_conflicts"), F.lit(0)) > 0), "conflicts").otherwise(F.col("result"))
    return j.select("fork_id", merge_result.alias("merge_result"), "n_bases", *n.values())


def conflict_hotspots_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per repository, the k paths that conflict for the most forks.

    Counts are aggregated per (repo_id, path) first; the ranking window then
    sees one row per conflicting path, and Spark keeps only the top k per
    repository before the final sort (window group limit).
    """
    h = history(spark, data_dir)
    conflicts = three_way(h, "upstream").filter(F.col("outcome") == "conflict")
    # A pair has one row per path, so counting rows counts forks.
    counts = conflicts.groupBy("repo_id", "path").agg(F.count(F.lit(1)).alias("n_forks"))
    w = Window.partitionBy("repo_id").orderBy(F.col("n_forks").desc(), F.col("path").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("repo_id", F.col("rank").cast("int").alias("rank"), "path", "n_forks")


def repo_divergence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: forks by merge class, resolution errors, total and largest backlog, forks with a hit."""
    h = history(spark, data_dir)
    r = h.resolved.select("fork_id", "repo_id", branch_error(h.resolved).alias("error"))
    cls = merge.classify_merge(h.index, upstream_pairs(h)).select("fork_id", "result")
    behind = graph.commits_behind(h.index, h.forks)
    first = planning.first_watched(h.flags, h.forks).select("fork_id", "first_sha")
    j = r.join(cls, "fork_id", "left").join(behind, "fork_id", "left").join(first, "fork_id", "left")
    return j.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_forks"),
        F.count_if(F.col("error").isNotNull()).alias("n_errors"),
        F.count_if(F.col("result") == "up_to_date").alias("n_up_to_date"),
        F.count_if(F.col("result") == "fast_forward").alias("n_fast_forward"),
        F.count_if(F.col("result") == "non_fast_forward").alias("n_non_ff"),
        F.coalesce(F.sum("n_behind"), F.lit(0)).cast("bigint").alias("total_behind"),
        F.coalesce(F.max("n_behind"), F.lit(0)).cast("bigint").alias("max_behind"),
        F.count_if(F.col("first_sha").isNotNull()).alias("n_with_hit"),
    )


# -- gates into fork tip ----------------------------------------------------------

def gate_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per planned gate, the paths whose three-way outcome is not 'same', with the policy's resolution of conflicts."""
    h = history(spark, data_dir)
    three = three_way(h, "gates").filter(F.col("outcome") != "same")
    pol = policy(h, "gates").select(*GATES, "path", "resolution")
    return three.join(pol, [*GATES, "path"], "left").select(*GATES, "path", "outcome", "kind", "resolution")


def progress(h: History, suite: str) -> DataFrame:
    """merge_progress rows for one suite."""
    plan = h.plan
    conflicted = gate_conflicts(h).select(*GATES).distinct()
    return planning.merge_progress(plan, conflicted, h.table("check_runs"), suite)


def merge_progress(spark: SparkSession, data_dir: str, suite: str = "unit") -> DataFrame:
    """Each batch's status from predicted gate conflicts and the latest recorded check; the first batch that is not accepted blocks the rest."""
    return progress(history(spark, data_dir), suite)


def check_coverage(spark: SparkSession, data_dir: str, suite: str = "unit") -> DataFrame:
    """Per fork with a plan: gates, gates with a recorded run for the suite, and gates whose latest run passed."""
    h = history(spark, data_dir)
    return checks.check_coverage(h.plan, h.table("check_runs"), suite)


def conflict_repeat_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths predicted to conflict at two or more of a fork's gates: the files
    a fork keeps fighting over as it catches up.

    (fork_id, path, n_gates, first_batch, last_batch), from the gate merge
    predictions; one aggregate keyed by (fork_id, path).
    """
    h = history(spark, data_dir)
    return (
        gate_conflicts(h).groupBy("fork_id", "path")
        .agg(
            F.count_distinct("batch_no").alias("n_gates"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
        .filter(F.col("n_gates") >= 2)
    )


def catch_up_replay(spark: SparkSession, data_dir: str, suite: str = "unit", out_dir: str | None = None) -> DataFrame:
    """Each fork's catch-up replayed merge by merge: what every merge adds, how many files conflict, and what stops it.

    Also writes the tree that each fork ends with (``trees``) beside the merges (``merges``) into a
    new run folder under ``out_dir``.
    """
    h = history(spark, data_dir)
    tried, trees = replay.replay(h.index, h.forks, h.flags, h.commits, h.trees, h.table("check_runs"), suite)
    run = new_run(output_dir(spark, "catch_up_replay", out_dir, data_dir))
    trees.write.parquet(f"{run}/trees")
    tried.write.parquet(f"{run}/merges")
    mark_complete(spark, run)
    return spark.read.parquet(f"{run}/merges")


def merge_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each conflict of a fork's past upstream merges, how the policy would settle it and what the fork really kept."""
    h = history(spark, data_dir)
    merges = merge.past_merges(h.index, h.forks, h.own, h.table("commit_parents"), h.commits)
    keys = ["fork_id", "merge_sha"]
    pairs = merges.join(merge.merge_base(h.index, merges, keys, h.commits), keys)
    conflicts = conflicting(h, pairs, keys)
    settled = merge.conflict_policy(conflicts, keys, h.watch, h.rules)
    return merge.kept_versions(conflicts, h.trees).join(settled, [*keys, "path"]).select(*keys, "path", "kind", "resolution", "actual")


def backported_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending commits whose changes the fork has already taken over, wholly or in part."""
    h = history(spark, data_dir)
    return changes.backported_commits(h.pending, h.pending_changes, h.own, h.changes_of(h.own))


def unwatched_fork_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that a fork has changed itself but does not watch, and whether merging upstream would replace its version."""
    h = history(spark, data_dir)
    return merge.fork_edits(three_way(h, "upstream"), policy(h, "upstream"), h.watch, h.pending, h.pending_changes)


def conflict_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every file that conflicts when merging upstream, the commit and author behind each side's version."""
    h = history(spark, data_dir)
    found = cut_lineage(three_way(h, "upstream").where("outcome = 'conflict'").select("fork_id", "repo_id", "path", "ours_blob", "theirs_blob"))
    result = found
    for side, commits, changed in (("ours", h.own, h.changes_of(h.own)), ("theirs", h.pending, h.pending_changes)):
        wanted = found.select("fork_id", "repo_id", "path", F.col(f"{side}_blob").alias("blob"))
        makers = merge.version_makers(wanted, commits.select("fork_id", "repo_id", "sha", "commit_ts"), changed, h.edges, h.trees)
        result = result.join(makers.withColumnRenamed("sha", f"{side}_sha"), ["fork_id", "path"], "left")
        authors = h.commit_attr("author_name").toDF("repo_id", f"{side}_sha", f"{side}_author")
        result = result.join(authors, ["repo_id", f"{side}_sha"], "left")
    return result.select("fork_id", "path", "ours_sha", "ours_author", "theirs_sha", "theirs_author")


def release_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upstream releases each fork lacks: commits to take, watched ones among them, and conflicts."""
    h = history(spark, data_dir)
    keys = ["fork_id", "tag_name", "tag_sha"]
    tags = h.table("refs").where("kind = 'tag'").select("repo_id", F.col("name").alias("tag_name"), F.col("sha").alias("tag_sha")).distinct()
    # A release that upstream has and the fork lacks is tagged at a pending commit.
    lacking = h.pending.select("fork_id", "repo_id", F.col("sha").alias("tag_sha"))
    options = cut_lineage(lacking.join(tags, ["repo_id", "tag_sha"]).select(*keys, "repo_id"))
    counts = graph.pending_reached(h.index, options.select("fork_id", "repo_id", "tag_sha").distinct(), h.flags)
    pairs = options.join(h.forks.select("fork_id", F.col("fork_sha").alias("ours_sha")), "fork_id").withColumn("theirs_sha", F.col("tag_sha"))
    bases = merge.merge_base_at_entries(h.index, pairs, keys, h.entries, h.commits)
    conflicts = conflicting(h, pairs.join(bases, keys), keys)
    settled = merge.conflict_policy(conflicts, keys, h.watch, h.rules).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_conflicts"), F.count_if(F.col("resolution") == "manual").alias("n_manual")
    )
    found = options.join(counts, ["fork_id", "tag_sha"]).join(settled, keys, "left").fillna(0, ["n_conflicts", "n_manual"])
    return found.select(*keys, "n_commits", "n_hits", "n_conflicts", "n_manual")


def fork_catch_up_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches and gates each fork has left, and how long they take at its own pace so far."""
    h = history(spark, data_dir)
    merged = h.own.select("fork_id", "repo_id", "sha").join(
        h.table("commit_parents").where("parent_idx > 0").select("repo_id", "sha", "parent_sha").distinct(), ["repo_id", "sha"]
    ).join(h.forks.select("fork_id", "upstream_sha"), "fork_id")
    accepted = h.index.reaches(merged, "upstream_sha", "parent_sha", "taken").where("taken")
    forks = h.forks.select("fork_id").join(h.table("forks").select("fork_id", "created_ts"), "fork_id")
    return planning.catch_up_forecast(forks, h.plan, accepted, graph.fork_staleness(h.forks, h.pending, h.commits))
