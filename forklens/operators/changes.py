"""Change detection: snapshot diffs, watch-list matches and renames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.operators.ordering import number_within
from forklens.session import cut_lineage
from forklens.sources.tables import commit_keys


def diff_edges(commit_parents: DataFrame, commits: DataFrame) -> DataFrame:
    """Distinct (repo_id, sha, parent_idx, parent_sha) whose parent is exported."""
    parents = commit_keys(commits).withColumnRenamed("sha", "parent_sha")
    return (
        commit_parents.select("repo_id", "sha", "parent_idx", "parent_sha")
        .dropDuplicates(["repo_id", "sha", "parent_idx"])
        .join(parents, ["repo_id", "parent_sha"], "left_semi")
    )


def compare_trees(roles: DataFrame, tree_entries: DataFrame, keys: list[str], role_names: list[str]) -> DataFrame:
    """Line up several trees path by path in one aggregation.

    ``roles`` has ``keys`` (which include repo_id), ``sha`` and ``role``: one
    row per tree to compare, tagged with its role.  The result has ``keys``,
    ``path`` and one blob column per role name (null when the path is absent
    from that tree), one row per path present in any of the trees.  If ``roles``
    has a column ``path``, only those paths are lined up.

    The trees are joined to their entries and grouped once by (keys, path),
    with a conditional max per role.  Repeated snapshot rows are copies, so
    the max absorbs them: no separate de-duplication shuffle of the snapshot
    table is needed.
    """
    entry = ["repo_id", "sha", "path"]
    entries = roles.join(tree_entries.select(*entry, "blob_id"), [c for c in entry if c in roles.columns])
    blobs = [F.max(F.when(F.col("role") == r, F.col("blob_id"))).alias(r) for r in role_names]
    return entries.groupBy(*keys, "path").agg(*blobs)


def diff_kind(old: str, new: str) -> F.Column:
    """'added', 'deleted' or 'modified' from the old and new blob columns."""
    return F.when(F.col(old).isNull(), "added").when(F.col(new).isNull(), "deleted").otherwise("modified")


def changed_paths(edges: DataFrame, tree_entries: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Paths added, deleted or modified along each edge.

    ``edges`` (repo_id, sha, parent_idx, parent_sha).  ``paths`` (repo_id,
    path), when given, restricts the diff to those paths before the
    snapshot shuffle: a path's change depends only on its own two entries,
    so the restricted diff is exact for them.  Mode is not compared.
    """
    if paths is not None:
        tree_entries = tree_entries.join(paths, ["repo_id", "path"], "left_semi")
    # One pass over the edges lists both trees of each edge.
    roles = edges.select(
        "repo_id",
        F.col("sha").alias("child"),
        "parent_idx",
        F.explode(
            F.array(
                F.struct(F.lit("new_blob").alias("role"), F.col("sha").alias("sha")),
                F.struct(F.lit("old_blob").alias("role"), F.col("parent_sha").alias("sha")),
            )
        ).alias("r"),
    ).select("repo_id", "child", "parent_idx", "r.role", "r.sha")
    both = compare_trees(roles, tree_entries, ["repo_id", "child", "parent_idx"], ["old_blob", "new_blob"])
    return both.filter(~F.col("old_blob").eqNullSafe(F.col("new_blob"))).select(
        "repo_id",
        F.col("child").alias("sha"),
        "parent_idx",
        "path",
        diff_kind("old_blob", "new_blob").alias("kind"),
        "old_blob",
        "new_blob",
    )


def watched_path_keys(watch: DataFrame, forks: DataFrame) -> DataFrame:
    """Distinct (repo_id, path) watched by any fork of the repository."""
    return watch.join(forks.select("fork_id", "repo_id"), "fork_id").select("repo_id", "path").distinct()


def watched_changes(pending: DataFrame, changes: DataFrame, watch: DataFrame) -> DataFrame:
    """(fork_id, sha, path, ord): pending commits' changed paths on the watch list.

    ``pending`` (fork_id, repo_id, sha).  Exact byte match; ord is the lowest
    line holding the path; repeated parents and lines give one row.
    """
    touched = pending.select("fork_id", "repo_id", "sha").join(
        changes.select("repo_id", "sha", "path"), ["repo_id", "sha"]
    )
    return (
        touched.join(watch, ["fork_id", "path"])
        .groupBy("fork_id", "sha", "path")
        .agg(F.min("ord").alias("ord"))
    )


def watched_by_forks(changes: DataFrame, watch: DataFrame, forks: DataFrame) -> DataFrame:
    """(fork_id, repo_id, sha, path, ord): ``changes`` of paths on each fork's watch list, whether or not the fork lacks the commit."""
    lists = watch.groupBy("fork_id", "path").agg(F.min("ord").alias("ord")).join(forks.select("fork_id", "repo_id"), "fork_id")
    return changes.select("repo_id", "sha", "path").distinct().join(lists, ["repo_id", "path"]).select("fork_id", "repo_id", "sha", "path", "ord")


def exact_renames(changes: DataFrame) -> DataFrame:
    """Pair deleted and added paths of identical content within one diff.

    Per (diff, blob) the k-th deleted path (byte order) pairs with the k-th
    added one; surplus paths stay unpaired.  Only blobs present on both
    sides of one diff can pair, so the added and deleted rows are kept once
    (materialized, since they are read three times) and cut down to those
    blobs before ranking.  The ranks come from the skew-safe numbering, so a
    blob copied a million times in one commit (an empty file, say) is still
    ranked by many tasks.
    """
    diff = ["repo_id", "sha", "parent_idx"]
    moved = cut_lineage(
        changes.filter(F.col("kind").isin("added", "deleted")).select(
            *diff, "kind", "path", F.coalesce("old_blob", "new_blob").alias("blob_id")
        )
    )
    pair_keys = [*diff, "blob_id"]
    both = moved.groupBy(*pair_keys).agg(F.count_distinct("kind").alias("_sides")).filter(F.col("_sides") == 2)
    candidates = moved.join(both.select(*pair_keys), pair_keys, "left_semi")
    gone = candidates.filter(F.col("kind") == "deleted").select(*pair_keys, F.col("path").alias("old_path"))
    new = candidates.filter(F.col("kind") == "added").select(*pair_keys, F.col("path").alias("new_path"))
    gone = number_within(gone, pair_keys, ["old_path"], "k")
    new = number_within(new, pair_keys, ["new_path"], "k")
    return gone.join(new, [*pair_keys, "k"]).select(*diff, "old_path", "new_path", "blob_id")


def backported_commits(pending: DataFrame, pending_changes: DataFrame, own: DataFrame, own_changes: DataFrame) -> DataFrame:
    """(fork_id, sha, n_changes, n_taken, own_sha): pending commits whose changes the fork has already made itself.

    ``pending`` (fork_id, repo_id, sha) and ``own`` (.., commit_ts) are the commits on either side, each with the
    changes against first parents.  A change is taken when an own commit left the same content at the same path.  Of the
    own commits that did, only the latest is matched, so a file version that many commits share joins once.
    """
    content = ["path", F.coalesce("new_blob", F.lit("")).alias("content")]  # a deletion leaves no content
    commit = ["repo_id", "sha"]
    made = own.join(own_changes.where("parent_idx = 0").select(*commit, *content), commit)
    latest = made.groupBy("fork_id", "path", "content").agg(F.max(F.struct("commit_ts", "sha")).alias("own"))
    wanted = pending.select("fork_id", *commit).join(pending_changes.where("parent_idx = 0").select(*commit, *content), commit)
    return (
        wanted.join(latest, ["fork_id", "path", "content"], "left")
        .groupBy("fork_id", "sha")
        .agg(F.count(F.lit(1)).alias("n_changes"), F.count("own").alias("n_taken"), F.max("own").alias("own"))
        .where("n_taken > 0")
        .select("fork_id", "sha", "n_changes", "n_taken", F.col("own.sha").alias("own_sha"))
    )
