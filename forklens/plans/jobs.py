"""Jobs: each takes (spark, data_dir) and returns the result DataFrame.

``data_dir`` holds the exported tables as ``<name>.parquet``.  Jobs of one
session share a :class:`History` per folder, so the reachability index is
built once and reused by every job that needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forklens.operators import changes as ch
from forklens.operators import backlog, graph, planning, watch
from forklens.operators.refs import branch_error
from forklens.plans.history import History
from forklens.session import cut_lineage
from forklens.sources.history_load import load_history
from forklens.sources.path_lists import write_path_table
from forklens.sources.reports import mark_complete, new_run, output_dir
from forklens.sources.tables import table_files

_HISTORIES: dict[tuple[str, str], tuple[tuple, History]] = {}


def history(spark: SparkSession, data_dir: str) -> History:
    """The shared History of ``data_dir`` in this session, built anew when the tables' files change."""
    key = (spark.sparkContext.applicationId, data_dir)
    files = table_files(spark, data_dir)
    if key not in _HISTORIES or _HISTORIES[key][0] != files:
        _HISTORIES[key] = (files, History(spark, data_dir))
    return _HISTORIES[key][1]


# -- refs and graph ---------------------------------------------------------------

def resolve_fork_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fork's branch, upstream branch and target tag resolved to shas, with the first resolution error."""
    return history(spark, data_dir).resolved


def ancestors_of_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commit reachable from each distinct ref tip over all parents, the tip included."""
    h = history(spark, data_dir)
    tips = h.table("refs").select("repo_id", F.col("sha").alias("tip_sha")).distinct()
    return h.index.ancestors(tips.withColumn("sha", F.col("tip_sha"))).select("repo_id", "tip_sha", "sha")


def pending_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upstream commits each resolved fork lacks, numbered from 1 by (commit_ts, sha)."""
    return history(spark, data_dir).pending.select("fork_id", "pos", "sha", "commit_ts")


def commits_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many upstream commits each resolved fork lacks (counted on segment bounds, never expanded)."""
    h = history(spark, data_dir)
    return graph.commits_behind(h.index, h.forks)


def commits_to_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pending commits the fork's target tag reaches; null without a resolved tag."""
    h = history(spark, data_dir)
    return graph.commits_to_tag(h.index, h.forks)


def ahead_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resolved fork: upstream commits it lacks and its own commits upstream lacks."""
    h = history(spark, data_dir)
    return graph.ahead_behind(h.index, h.forks)


def _oldest_merge(h: History) -> DataFrame:
    return h.memo(
        "oldest_merge",
        lambda: cut_lineage(graph.oldest_pending_merge(h.pending, graph.merge_commits(h.table("commit_parents")), h.forks)),
    )


def oldest_pending_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resolved fork: the lowest-pos pending merge commit, its pos and the number of pending merges."""
    return _oldest_merge(history(spark, data_dir))


def _after_merge(h: History) -> DataFrame:
    return h.memo("after_merge", lambda: cut_lineage(graph.commits_after_merge(h.index, h.forks, _oldest_merge(h), h.commits)))


def commits_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream commits not reachable from the fork's oldest pending merge, numbered by (commit_ts, sha)."""
    return _after_merge(history(spark, data_dir)).select("fork_id", "pos", "sha")


def next_step_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first commit after the fork's oldest pending merge and whether it changes a watched path."""
    h = history(spark, data_dir)
    oldest = _oldest_merge(h).filter(F.col("merge_sha").isNotNull()).select("fork_id")
    first = _after_merge(h).filter(F.col("pos") == 1).select("fork_id", "repo_id", F.col("sha").alias("next_sha"))
    steps = oldest.join(first, "fork_id", "left")
    probe = steps.filter(F.col("next_sha").isNotNull()).select("fork_id", "repo_id", F.col("next_sha").alias("sha"))
    changed = h.changes_of(probe, h.watched_paths)
    hits = ch.watched_changes(probe, changed, h.watch).select("fork_id", F.col("sha").alias("next_sha")).distinct()
    hits = hits.withColumn("_h", F.lit(True))
    j = steps.join(hits, ["fork_id", "next_sha"], "left")
    is_hit = F.when(F.col("next_sha").isNotNull(), F.coalesce(F.col("_h"), F.lit(False)))
    return j.select("fork_id", "next_sha", is_hit.alias("is_hit"))


def pending_lookahead(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """The oldest ``n`` pending commits per fork: the window one catch-up pass examines."""
    return planning.lookahead(history(spark, data_dir).pending, n).select("fork_id", "pos", "sha", "commit_ts")


def backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many commits each fork was behind and ahead of its upstream at the end of each month."""
    h = history(spark, data_dir)
    return backlog.backlog_history(h.index, h.table("forks"), h.forks, h.table("ref_updates"), h.commits)


def orphan_parent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent edges pointing outside the export (shallow boundaries), and whether the child itself is exported."""
    h = history(spark, data_dir)
    return graph.orphan_parent_edges(h.table("commits"), h.table("commit_parents"))


def root_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits without parent edges, with the number of roots of their repository."""
    h = history(spark, data_dir)
    return graph.root_commits(h.table("commits"), h.table("commit_parents"))


def clock_skew_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose child's committer time is earlier than the parent's, with the skew in whole seconds."""
    h = history(spark, data_dir)
    return graph.clock_skew_edges(h.table("commits"), h.table("commit_parents"))


def merge_commit_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported merge commit with its number of parents and how many of them are exported."""
    h = history(spark, data_dir)
    return graph.merge_commit_inventory(h.table("commits"), h.table("commit_parents"))


def commit_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commit's generation: the length of its longest parent chain, itself included."""
    return history(spark, data_dir).index.generations()


def sha_prefix_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-character sha prefixes naming more than one commit of a repository."""
    return graph.sha_prefix_collisions(history(spark, data_dir).table("commits"))


def fork_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resolved fork: both tips' commit times, the oldest missing commit's time, and the lag in days."""
    h = history(spark, data_dir)
    return graph.fork_staleness(h.forks, h.pending, h.commits)


# -- changes ----------------------------------------------------------------------

def changed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths each commit adds, deletes or modifies against each exported parent, diffed from the snapshots."""
    h = history(spark, data_dir)
    return ch.changed_paths(h.edges, h.trees)


def watch_list_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the newest watch and ignore list per fork into ordered path rows,
    write the parsed table as a new run under the output folder and return
    it as written."""
    h = history(spark, data_dir)
    run = new_run(output_dir(spark, "watch_list_load", out_dir, data_dir))
    write_path_table(h.path_lists, run)
    mark_complete(spark, run)
    return spark.read.parquet(run).select("fork_id", "kind", "ord", "path")


def watched_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending commits' changed paths that equal a line of the fork's watch list, with the lowest line number."""
    return history(spark, data_dir).watched.select("fork_id", "sha", "path", "ord")


def flag_watched_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pending commit with ``hit``: it changes a watched path against some parent."""
    return history(spark, data_dir).flags.select("fork_id", "pos", "sha", "hit")


def alert_path_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits that also change one of the fork's alert paths, with the commit message."""
    h = history(spark, data_dir)
    hits = h.flags.filter("hit").select("fork_id", "repo_id", "pos", "sha")
    alerts = h.rules.filter(F.col("rule") == "alert").select("fork_id", "path").distinct()
    alert_paths = alerts.join(h.fork_meta(), "fork_id").select("repo_id", "path").distinct()
    changed = h.changes_of(hits, alert_paths).select("repo_id", "sha", "path").distinct()
    rows = hits.join(changed, ["repo_id", "sha"]).join(alerts, ["fork_id", "path"])
    return rows.join(h.commit_attr("message"), ["repo_id", "sha"]).select("fork_id", "pos", "sha", "path", "message")


def exact_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted and added paths of identical content paired within each diff."""
    h = history(spark, data_dir)
    return ch.exact_renames(h.all_changes)


# -- planning ---------------------------------------------------------------------

def first_watched_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved fork's earliest pending hit, or nulls."""
    h = history(spark, data_dir)
    return planning.first_watched(h.flags, h.forks)


def steps_through_first_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending commits up to and including the first hit (all of them without a hit)."""
    return planning.steps_through_first(history(spark, data_dir).flags).select("fork_id", "pos", "sha", "hit")


def clean_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending commits strictly before the first hit: the run that can be merged in bulk."""
    return planning.clean_prefix(history(spark, data_dir).flags).select("fork_id", "pos", "sha")


def merge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fork's backlog split into batches: a clean run, then one hit as the gate."""
    return history(spark, data_dir).plan


def fork_divergence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fork: branch error, commits behind and the first watched pending commit."""
    h = history(spark, data_dir)
    behind = graph.commits_behind(h.index, h.forks).withColumnRenamed("n_behind", "commits_behind")
    first = planning.first_watched(h.flags, h.forks).select("fork_id", F.col("first_sha").alias("first_watched_sha"))
    r = h.resolved.select("fork_id", branch_error(h.resolved).alias("error"))
    return r.join(behind, "fork_id", "left").join(first, "fork_id", "left").select(
        "fork_id", "error", "commits_behind", "first_watched_sha"
    )


def tag_catch_up_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """merge_plan over the pending commits that the fork's target tag reaches."""
    h = history(spark, data_dir)
    return planning.merge_plan(graph.restrict_to_tag(h.index, h.forks, h.flagged, h.places), h.places)


# -- watch lists ------------------------------------------------------------------

def watched_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watched file compared between the fork tip and the upstream tip."""
    h = history(spark, data_dir)
    return watch.watched_file_drift(h.forks, h.trees, h.watch)


def fork_upstream_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path that differs between each fork tip and the upstream tip."""
    h = history(spark, data_dir)
    return watch.fork_upstream_diff(h.forks, h.trees)


def watch_list_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch lines naming no path of the upstream tip, with the likely problem and a suggested path."""
    h = history(spark, data_dir)
    return watch.watch_list_hygiene(h.forks, h.trees, h.watch)


def watched_path_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fork and watched path: pending commits changing it and their pos range."""
    h = history(spark, data_dir)
    return watch.watched_path_churn(h.watched, h.pending)


def watched_path_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each watched file lives after following exact renames through the pending commits."""
    h = history(spark, data_dir)
    renames = ch.exact_renames(h.pending_changes.filter(F.col("parent_idx") == 0))
    return watch.watched_path_renames(h.watch, h.pending, renames)


def first_tag_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pending hit, the oldest tag whose tip already contains it."""
    h = history(spark, data_dir)
    hits = h.flags.filter("hit").select("fork_id", "repo_id", "sha")
    tags = h.table("refs").filter(F.col("kind") == "tag").select("repo_id", "name", "sha")
    return watch.first_tag_containing(h.index, hits, tags, h.commits)


# -- loading ------------------------------------------------------------------------

def history_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate commits, edges, snapshots and refs, write clean and
    quarantined rows as a new run under the output folder, and return the
    quarantine counts per table and reason."""
    run = new_run(output_dir(spark, "history_load", out_dir, data_dir))
    counts = load_history(spark, data_dir, run)
    mark_complete(spark, run)
    return counts
