"""Merge prediction from tables: classification, merge base, path-level
three-way comparison, conflict policy, resulting tree and staged status.

Inputs are *pairs*: rows with key columns, repo_id, ours_sha and theirs_sha.
The same functions serve the upstream tip and every planned gate.  Nothing
touches a repository; conflicts are predicted per path (a line-level merge
may still succeed where a path is flagged).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.operators.changes import compare_trees
from forklens.operators.reach import ReachIndex
from forklens.session import cut_lineage


def classify_merge(index: ReachIndex, pairs: DataFrame) -> DataFrame:
    """Add ``result``: up_to_date, fast_forward or non_fast_forward."""
    r = index.reaches(pairs, "ours_sha", "theirs_sha", "_o2t")
    r = index.reaches(r, "theirs_sha", "ours_sha", "_t2o")
    result = (
        F.when(F.col("_o2t"), "up_to_date").when(F.col("_t2o"), "fast_forward").otherwise("non_fast_forward")
    )
    return r.withColumn("result", result).drop("_o2t", "_t2o")


def best_base(bases: DataFrame, keys: list[str], commits: DataFrame) -> DataFrame:
    """(keys.., base_sha, n_bases): the latest of ``bases`` (keys.., base_sha) by (commit_ts, sha); keys include repo_id."""
    times = commits.select("repo_id", F.col("sha").alias("base_sha"), "commit_ts")
    return bases.join(times, ["repo_id", "base_sha"]).groupBy(*keys).agg(
        F.max_by("base_sha", F.struct("commit_ts", "base_sha")).alias("base_sha"),
        F.count(F.lit(1)).alias("n_bases"),
    )


def merge_base(index: ReachIndex, pairs: DataFrame, keys: list[str], commits: DataFrame) -> DataFrame:
    """(keys.., base_sha, n_bases) per pair; the latest base by (commit_ts, sha).

    Bases depend only on the two commits, so they are found once per
    distinct (repo_id, ours_sha, theirs_sha) and fanned out to the pairs.
    """
    tips = ["repo_id", "ours_sha", "theirs_sha"]
    distinct = pairs.select(*tips).distinct()
    best = best_base(index.merge_bases(distinct, ["ours_sha", "theirs_sha"]), tips, commits)
    return pairs.select(*keys, *tips).join(best, tips, "left").select(
        *keys, "base_sha", F.coalesce("n_bases", F.lit(0)).cast("bigint").alias("n_bases")
    )


def pending_merge_base(index: ReachIndex, pairs: DataFrame, keys: list[str], pending: DataFrame, edges: DataFrame, commits: DataFrame) -> DataFrame:
    """:func:`merge_base_at_entries` for ``pending`` commits that are listed (fork_id, repo_id, sha)."""
    fork = ["fork_id", "repo_id"]
    lacked = pending.select(*fork, F.col("sha").alias("base_sha"))
    steps = edges.select("repo_id", F.col("sha").alias("last"), F.col("parent_sha").alias("base_sha")).distinct()
    entries = pending.select(*fork, F.col("sha").alias("last")).join(steps, ["repo_id", "last"]).join(lacked, [*fork, "base_sha"], "left_anti")
    return merge_base_at_entries(index, pairs, keys, entries, commits)


def merge_base_at_entries(index: ReachIndex, pairs: DataFrame, keys: list[str], entries: DataFrame, commits: DataFrame) -> DataFrame:
    """:func:`merge_base` for pairs of a fork's tip (ours) and one of its pending commits (theirs); keys include fork_id.

    Every path from a pending commit into the fork's history enters it over an edge from a pending commit
    to one that the fork has: ``entries`` (fork_id, repo_id, last, base_sha).  All best bases are such entries.  A fork has few
    of them, so no ancestor sets are listed for the pairs.
    """
    fork = ["fork_id", "repo_id"]
    entries = cut_lineage(entries)
    asked = pairs.select(*keys, "repo_id", "theirs_sha").join(entries, fork)
    common = cut_lineage(
        index.reaches(asked, "theirs_sha", "last", up=True).where("reaches").select(*keys, "repo_id", "base_sha").distinct()
    )
    # An entry that another one reaches is not among the best.
    ends = entries.select(*fork, "base_sha").distinct()
    two = ends.join(ends.withColumnRenamed("base_sha", "above"), fork).where("base_sha <> above").select("repo_id", "base_sha", "above").distinct()
    below = index.reaches(two, "above", "base_sha").where("reaches").select("repo_id", "base_sha", "above")
    pair = [*keys, "repo_id"]
    covered = common.join(below, ["repo_id", "base_sha"]).join(common.withColumnRenamed("base_sha", "above"), [*pair, "above"], "left_semi")
    best = best_base(common.join(covered, [*pair, "base_sha"], "left_anti"), pair, commits)
    return pairs.select(*pair).join(best, pair, "left").select(*keys, "base_sha", F.coalesce("n_bases", F.lit(0)).cast("bigint").alias("n_bases"))


TRIPLE = ["repo_id", "ours_sha", "theirs_sha", "base_key"]


def edited_paths(pairs_with_base: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """(repo_id, ours_sha, base_sha, path) where ours differs from the base, compared once per distinct pair of these."""
    sides = ["repo_id", "ours_sha", "base_sha"]
    roles = pairs_with_base.select(*sides).distinct().select(
        *sides,
        F.explode(
            F.array(
                F.struct(F.lit("base_blob").alias("role"), F.col("base_sha").alias("sha")),
                F.struct(F.lit("ours_blob").alias("role"), F.col("ours_sha").alias("sha")),
            )
        ).alias("r"),
    ).select(*sides, "r.role", "r.sha")
    return compare_trees(roles, tree_entries, sides, ["base_blob", "ours_blob"]).where("NOT base_blob <=> ours_blob").select(*sides, "path")


def three_way(pairs_with_base: DataFrame, keys: list[str], tree_entries: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """(keys.., repo_id, path, base_blob, ours_blob, theirs_blob, outcome, kind).

    ``pairs_with_base`` carries repo_id, ours_sha, theirs_sha and base_sha
    (null: empty base tree).  One row per pair and path present in any of
    the three trees.  Trees are compared once per distinct (ours, theirs,
    base) triple: forks sitting at the same tip, or gates shared by forks,
    reuse one comparison, which is then fanned out to the pairs.  ``paths``
    (repo_id, ours_sha, base_sha, path), when given, are the only ones compared.
    """
    pairs = pairs_with_base.withColumn("base_key", F.coalesce(F.col("base_sha"), F.lit("")))
    triples = pairs.select(*TRIPLE, "base_sha").distinct()
    path = []
    if paths is not None:
        triples, path = triples.join(paths, ["repo_id", "ours_sha", "base_sha"]), ["path"]
    roles = triples.select(
        *TRIPLE,
        *path,
        F.explode(
            F.array(
                F.struct(F.lit("base_blob").alias("role"), F.col("base_sha").alias("sha")),
                F.struct(F.lit("ours_blob").alias("role"), F.col("ours_sha").alias("sha")),
                F.struct(F.lit("theirs_blob").alias("role"), F.col("theirs_sha").alias("sha")),
            )
        ).alias("r"),
    ).select(*TRIPLE, *path, "r.role", "r.sha").filter(F.col("sha").isNotNull())
    trees = compare_trees(roles, tree_entries, TRIPLE, ["base_blob", "ours_blob", "theirs_blob"])
    b, o, t = F.col("base_blob"), F.col("ours_blob"), F.col("theirs_blob")
    outcome = (
        F.when(o.eqNullSafe(t), "same")
        .when(b.eqNullSafe(t), "ours")
        .when(b.eqNullSafe(o), "theirs")
        .otherwise("conflict")
    )
    kind = F.when(
        outcome == "conflict",
        F.when(b.isNull(), "add_add")
        .when(o.isNull(), "delete_modify")
        .when(t.isNull(), "modify_delete")
        .otherwise("modify_modify"),
    )
    labelled = trees.select(*TRIPLE, "path", "base_blob", "ours_blob", "theirs_blob", outcome.alias("outcome"), kind.alias("kind"))
    fanned = pairs.select(*keys, *TRIPLE).join(labelled, TRIPLE)
    return fanned.select(*keys, "repo_id", "path", "base_blob", "ours_blob", "theirs_blob", "outcome", "kind")


def conflict_policy(three: DataFrame, keys: list[str], watch: DataFrame, rules: DataFrame) -> DataFrame:
    """(keys.., path, kind, resolution) for conflict rows.

    First match wins: keep_ours rule -> 'ours'; watched path -> 'manual';
    otherwise 'theirs'.  ``keys`` must include fork_id.
    """
    keep = rules.filter(F.col("rule") == "keep_ours").select("fork_id", "path").distinct().withColumn("_k", F.lit(True))
    watched = watch.select("fork_id", "path").distinct().withColumn("_w", F.lit(True))
    c = three.filter(F.col("outcome") == "conflict")
    c = c.join(keep, ["fork_id", "path"], "left").join(watched, ["fork_id", "path"], "left")
    res = F.when(F.col("_k"), "ours").when(F.col("_w"), "manual").otherwise("theirs")
    return c.select(*keys, "path", "kind", res.alias("resolution"))


def merged_snapshot(three: DataFrame, policy: DataFrame, keys: list[str]) -> DataFrame:
    """(keys.., path, blob_id, resolved): the tree the merge would leave."""
    j = three.join(policy.select(*keys, "path", "resolution"), [*keys, "path"], "left")
    take_ours = F.col("outcome").isin("same", "ours") | (
        (F.col("outcome") == "conflict") & F.col("resolution").isin("ours", "manual")
    )
    blob = F.when(take_ours, F.col("ours_blob")).otherwise(F.col("theirs_blob"))
    resolved = ~F.coalesce(F.col("resolution") == "manual", F.lit(False))
    return j.select(*keys, "path", blob.alias("blob_id"), resolved.alias("resolved")).filter(F.col("blob_id").isNotNull())


def merge_status(merged: DataFrame, three: DataFrame, keys: list[str]) -> DataFrame:
    """(keys.., path, state): what the merge stages against ours."""
    ours = three.filter(F.col("ours_blob").isNotNull()).select(*keys, "path", "ours_blob")
    j = merged.join(ours, [*keys, "path"], "full_outer")
    state = (
        F.when(F.col("resolved") == F.lit(False), "conflicted")
        .when(F.col("ours_blob").isNull(), "added")
        .when(F.col("blob_id").isNull(), "deleted")
        .when(F.col("blob_id") != F.col("ours_blob"), "modified")
    )
    return j.select(*keys, "path", state.alias("state")).filter(F.col("state").isNotNull())


def past_merges(index: ReachIndex, forks: DataFrame, own: DataFrame, commit_parents: DataFrame, commits: DataFrame) -> DataFrame:
    """(fork_id, merge_sha, repo_id, ours_sha, theirs_sha): the merges by which forks took in their upstream.

    These are a fork's ``own`` commits with two exported parents, the second of them reachable from the upstream tip.
    """
    parents = commit_parents.groupBy("repo_id", "sha").agg(
        F.collect_set("parent_idx").alias("places"),
        *[F.min(F.when(F.col("parent_idx") == i, F.col("parent_sha"))).alias(side) for i, side in enumerate(("ours_sha", "theirs_sha"))],
    ).where(F.sort_array("places") == F.array(F.lit(0), F.lit(1)))
    for side in ("ours_sha", "theirs_sha"):
        parents = parents.join(commits.select("repo_id", F.col("sha").alias(side)), ["repo_id", side], "left_semi")
    found = own.select("fork_id", "repo_id", "sha").join(parents, ["repo_id", "sha"]).join(forks.select("fork_id", "upstream_sha"), "fork_id")
    return index.reaches(found, "upstream_sha", "theirs_sha", "taken").where("taken").select(
        "fork_id", F.col("sha").alias("merge_sha"), "repo_id", "ours_sha", "theirs_sha"
    )


def kept_versions(conflicts: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """(fork_id, merge_sha, path, actual): whether the merge commit kept 'ours', 'theirs' or 'other' for each conflict."""
    keys = ["fork_id", "merge_sha", "path"]
    kept = tree_entries.select("repo_id", F.col("sha").alias("merge_sha"), "path", F.col("blob_id").alias("kept")).distinct()
    actual = F.when(F.col("kept").eqNullSafe(F.col("ours_blob")), "ours").when(F.col("kept").eqNullSafe(F.col("theirs_blob")), "theirs").otherwise("other")
    return conflicts.join(kept, ["repo_id", "merge_sha", "path"], "left").select(*keys, actual.alias("actual"))


def fork_edits(three: DataFrame, policy: DataFrame, watch: DataFrame, pending: DataFrame, changes: DataFrame) -> DataFrame:
    """(fork_id, path, edit, n_pending, overwritten): files that a fork changed itself but doesn't watch.

    ``n_pending`` counts the pending commits that change the file too; ``overwritten`` tells that merging would replace it.
    """
    edits = three.where("NOT ours_blob <=> base_blob").join(watch.select("fork_id", "path"), ["fork_id", "path"], "left_anti")
    edit = F.when(F.col("base_blob").isNull(), "added").when(F.col("ours_blob").isNull(), "deleted").otherwise("modified")
    touched = changes.select("repo_id", "sha", "path").distinct().join(pending.select("fork_id", "repo_id", "sha"), ["repo_id", "sha"])
    counts = touched.groupBy("fork_id", "path").agg(F.count(F.lit(1)).alias("n"))
    lost = policy.where("resolution = 'theirs'").select("fork_id", "path", F.lit(True).alias("lost"))
    return edits.join(counts, ["fork_id", "path"], "left").join(lost, ["fork_id", "path"], "left").select(
        "fork_id", "path", edit.alias("edit"), F.coalesce("n", F.lit(0)).alias("n_pending"), F.coalesce("lost", F.lit(False)).alias("overwritten")
    )


def version_makers(wanted: DataFrame, side: DataFrame, changes: DataFrame, edges: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """(fork_id, path, sha): the latest commit of ``side`` that made the version ``blob`` of each wanted (fork_id, repo_id, path, blob).

    A commit made a version if all its exported parents have another one; without such parents it made all its files.
    """
    commit = ["repo_id", "sha"]
    parents = edges.groupBy(*commit).agg(F.count(F.lit(1)).alias("n_parents"))
    changed = changes.groupBy(*commit, "path").agg(F.count(F.lit(1)).alias("n"), F.max("new_blob").alias("blob"))
    made = changed.join(parents, commit).where("n = n_parents").select(*commit, "path", "blob")
    roots = side.select(*commit).distinct().join(parents, commit, "left_anti")
    first = tree_entries.join(wanted.select("repo_id", "path").distinct(), ["repo_id", "path"], "left_semi").join(roots, commit)
    made = made.unionByName(first.select(*commit, "path", F.col("blob_id").alias("blob")).distinct())
    found = made.join(side, commit).withColumnRenamed("blob", "made").join(wanted.drop("repo_id"), ["fork_id", "path"]).where("made <=> blob")
    return found.groupBy("fork_id", "path").agg(F.max(F.struct("commit_ts", "sha")).alias("c")).select("fork_id", "path", "c.sha")
