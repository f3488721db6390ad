"""What every commit changed, kept in files so that snapshots are compared once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.operators.changes import changed_paths, diff_edges
from forklens.session import cut_lineage
from forklens.sources.layers import LayeredStore
from forklens.sources.reports import new_run
from forklens.sources.tables import commit_keys

EDGE = ["repo_id", "sha", "parent_idx"]


class ChangeStore(LayeredStore):
    """Changed paths of every edge whose parent was crawled.

    An edge can be crawled before its child commit and the child's files.  It is
    compared as it stands and again when the child arrives; ``whole`` tells the two apart.
    """

    PARTS = {
        "edges": "repo_id bigint, sha string, parent_idx int, whole boolean",
        "changes": "repo_id bigint, sha string, parent_idx int, path string, kind string, old_blob string, new_blob string, whole boolean",
    }

    def update(self, commits: DataFrame, commit_parents: DataFrame, tree_entries: DataFrame) -> "ChangeStore":
        """The store with the edges compared that are new or newly complete; ``self`` when there are none.

        The tables hold the whole crawl so far.  Only the snapshots of new edges' commits are read into the comparison.
        """
        crawled = commit_keys(commits).withColumn("crawled", F.lit(True))
        edges = diff_edges(commit_parents, commits).join(crawled, ["repo_id", "sha"], "left").withColumn("whole", F.col("crawled").isNotNull())
        known = self.part("edges").groupBy(*EDGE).agg(F.bool_or("whole").alias("was_whole"))
        new = edges.join(known, EDGE, "left").where("was_whole IS NULL OR (whole AND NOT was_whole)")
        new = cut_lineage(new.select(*EDGE, "parent_sha", "whole"))
        size = new.count()
        if not size:
            return self
        kept, replaced, size = self.split(size)
        run = new_run(self.folder)
        found = changed_paths(new, tree_entries).join(new.select(*EDGE, "whole"), EDGE)
        new.select(*EDGE, "whole").unionByName(self.part("edges", replaced)).write.parquet(f"{run}/edges")
        found.unionByName(self.part("changes", replaced)).write.parquet(f"{run}/changes")
        return self.finish(run, kept, size)

    def changes(self) -> DataFrame:
        """The rows of ``changed_paths`` for all history taken in so far."""
        rows = self.part("changes")
        # Few edges were ever compared without their child.
        again = self.part("edges").where("whole").join(self.part("edges").where("NOT whole"), EDGE, "left_semi")
        early = rows.where("NOT whole").join(again, EDGE, "left_anti")
        return rows.where("whole").unionByName(early).drop("whole")

    def counts(self) -> DataFrame:
        """(repo_id, sha, parent_idx, n_added, n_deleted, n_modified) of every edge, also of those without changes."""
        kinds = [F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("added", "deleted", "modified")]
        counted = self.changes().groupBy(*EDGE).agg(*kinds)
        return self.part("edges").select(*EDGE).distinct().join(counted, EDGE, "left").fillna(0)
