"""A loaded history and the results derived from it, shared by the jobs.

``History`` reads each table once with its declared schema and memoizes
derived DataFrames (resolved refs, the reachability index, pending commits,
their changes and hit flags) so composite jobs reuse one plan instead of
rebuilding it.  DataFrames stay lazy except the reachability index, which is
materialized in the checkpoint folder while it is built, and the shared
intermediate results (one row per commit, resolved refs, blocks of pending
commits, their changes and the merge plan), which are checkpointed on
first use: they feed many jobs, and
cutting their lineage keeps every downstream plan small.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forklens.operators import changes as ch
from forklens.operators import blocks, graph, planning
from forklens.operators.reach import ReachIndex
from forklens.operators.refs import branch_error, resolve_fork_refs
from forklens.sources.path_lists import parse_path_lists, watch_lists
from forklens.session import cut_lineage
from forklens.sources.reports import exists
from forklens.sources.tables import distinct_commits, read_table, table_path


class History:
    def __init__(self, spark: SparkSession, data_dir: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._tables = dict(tables or {})
        self._memo: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    # -- base views ------------------------------------------------------------
    @cached_property
    def commits(self) -> DataFrame:
        """One row per (repo_id, sha), attributes of the earliest sighting."""
        return cut_lineage(distinct_commits(self.table("commits")))

    @cached_property
    def trees(self) -> DataFrame:
        """Snapshot rows (repo_id, sha, path, blob_id); repeated rows are
        absorbed by the tree comparisons, which aggregate per path."""
        return self.table("tree_entries").select("repo_id", "sha", "path", "blob_id")

    @cached_property
    def edges(self) -> DataFrame:
        """Diffable edges: distinct (repo_id, sha, parent_idx, parent_sha), parent exported."""
        return ch.diff_edges(self.table("commit_parents"), self.table("commits"))

    @cached_property
    def path_lists(self) -> DataFrame:
        return parse_path_lists(self.table("path_lists"))

    @cached_property
    def watch(self) -> DataFrame:
        return watch_lists(self.path_lists)

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("path_rules").select("fork_id", "path", "rule").distinct()

    # -- refs and reachability -------------------------------------------------------
    @cached_property
    def resolved(self) -> DataFrame:
        return cut_lineage(resolve_fork_refs(self.table("forks"), self.table("refs")))

    @cached_property
    def forks(self) -> DataFrame:
        """Forks whose branches resolved: (fork_id, repo_id, fork_sha, upstream_sha, tag_sha)."""
        r = self.resolved
        return r.filter(branch_error(r).isNull()).select("fork_id", "repo_id", "fork_sha", "upstream_sha", "tag_sha")

    @cached_property
    def index(self) -> ReachIndex:
        return ReachIndex.build(self.table("commits"), self.table("commit_parents"))

    @cached_property
    def places(self) -> DataFrame:
        """(repo_id, sha, commit_ts, block, slot): where each commit stands in its repository's order."""
        return cut_lineage(blocks.commit_places(self.commits))

    @cached_property
    def backlog(self) -> DataFrame:
        """(fork_id, repo_id, block, bits): the pending commits of each fork, in blocks."""
        return cut_lineage(blocks.pending_blocks(self.index, self.forks, self.places))

    @cached_property
    def pending(self) -> DataFrame:
        """(fork_id, repo_id, pos, sha, commit_ts), listed anew from the blocks wherever it is used."""
        return blocks.listed(self.backlog, self.places)

    @cached_property
    def lacked(self) -> DataFrame:
        """(repo_id, sha): commits pending for any fork."""
        return blocks.of_any_fork(self.backlog, self.places)

    @cached_property
    def entries(self) -> DataFrame:
        """(fork_id, repo_id, last, base_sha): edges from a fork's pending commits to commits that it has."""
        return cut_lineage(blocks.entries(self.backlog, self.edges, self.places))

    @cached_property
    def own(self) -> DataFrame:
        """(fork_id, repo_id, sha, commit_ts): commits that only the fork has."""
        return cut_lineage(graph.own_commits(self.index, self.forks, self.commits))

    # -- changes -------------------------------------------------------------------
    @cached_property
    def exported_changes(self) -> DataFrame | None:
        """A ready-made per-edge ``changes`` table in the folder, if any.

        Diffing full snapshots is the most expensive step over a large
        export; when the export ships the changes themselves they are read
        instead (repeated rows once, edges to unexported parents left out,
        as in a computed diff).
        """
        if "changes" not in self._tables and not exists(self.spark, table_path(self.data_dir, "changes")):
            return None
        changes = self.table("changes").dropDuplicates(["repo_id", "sha", "parent_idx", "path"])
        parents = self.edges.select("repo_id", "sha", "parent_idx")
        return changes.join(parents, ["repo_id", "sha", "parent_idx"], "left_semi")

    @cached_property
    def all_changes(self) -> DataFrame:
        """Changed paths of every edge: the exported table, else computed once."""
        given = self.exported_changes
        return given if given is not None else cut_lineage(ch.changed_paths(self.edges, self.trees))

    def changes_of(self, commits: DataFrame, paths: DataFrame | None = None) -> DataFrame:
        """changed_paths for the distinct (repo_id, sha) in ``commits`` only, from all changes if they are at hand."""
        keys = commits.select("repo_id", "sha").distinct()
        given = self.__dict__.get("all_changes", self.exported_changes)
        if given is not None:
            rows = given.join(keys, ["repo_id", "sha"], "left_semi")
            return rows if paths is None else rows.join(paths, ["repo_id", "path"], "left_semi")
        return ch.changed_paths(self.edges.join(keys, ["repo_id", "sha"], "left_semi"), self.trees, paths)

    @cached_property
    def pending_changes(self) -> DataFrame:
        return cut_lineage(self.changes_of(self.lacked))

    @cached_property
    def watched_paths(self) -> DataFrame:
        return ch.watched_path_keys(self.watch, self.table("forks"))

    @cached_property
    def _placed_hits(self) -> DataFrame:
        found = ch.watched_by_forks(self.changes_of(self.lacked, self.watched_paths), self.watch, self.forks)
        return cut_lineage(blocks.within(found, self.backlog, self.places).select("fork_id", "sha", "path", "ord", "block", "slot"))

    @cached_property
    def watched(self) -> DataFrame:
        """watched_changes: (fork_id, sha, path, ord)."""
        return self._placed_hits.drop("block", "slot")

    @cached_property
    def flagged(self) -> DataFrame:
        """``backlog`` with ``hits``, the commits that change a watched path."""
        return cut_lineage(blocks.with_hits(self.backlog, self._placed_hits))

    @cached_property
    def flags(self) -> DataFrame:
        """(fork_id, repo_id, pos, sha, commit_ts, hit), listed like ``pending``."""
        return blocks.listed(self.flagged, self.places)

    @cached_property
    def plan(self) -> DataFrame:
        """merge_plan of the flagged backlog."""
        return cut_lineage(planning.merge_plan(self.flagged, self.places))

    def derive(self, **tables: DataFrame) -> "History":
        """A History over the same folder with some tables replaced.

        The reachability index is shared when commits and edges are kept.
        """
        other = History(self.spark, self.data_dir, {**self._tables, **tables})
        if not {"commits", "commit_parents"} & set(tables):
            other.__dict__["index"] = self.index
        return other

    def memo(self, key: str, build):
        """A derived result (a DataFrame, a fitted model) built once per
        History and shared by jobs."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def fork_meta(self) -> DataFrame:
        return self.table("forks").select("fork_id", "repo_id")

    def commit_attr(self, *cols: str) -> DataFrame:
        return self.commits.select("repo_id", "sha", *cols)
