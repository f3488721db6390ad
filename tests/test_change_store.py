"""The stored table of changes, with history arriving in parts."""

from __future__ import annotations

from forklens.operators.changes import changed_paths, diff_edges
from forklens.sources.change_store import ChangeStore
from forklens.sources.tables import read_history
from tests.conftest import rows


def test_parts_equal_the_whole(spark, odd, tmp_path):
    history = read_history(spark, odd)
    commits, edges, trees = (history[t] for t in ("commits", "commit_parents", "tree_entries"))
    folder = str(tmp_path / "changes")
    for part in (1, 2, 3):
        # Commits arrive with their files and in any order; the edges of a third come before their commits.
        arrived = commits.where(f"pmod(hash(sha), 3) < {part}")
        here = arrived.select("repo_id", "sha").distinct()
        known = edges.join(here, ["repo_id", "sha"], "left_semi").unionByName(edges.where("pmod(hash(sha), 3) = 2"))
        store = ChangeStore.open(spark, folder)
        store.update(arrived, known, trees.join(here, ["repo_id", "sha"], "left_semi"))
    store = ChangeStore.open(spark, folder)
    assert store.update(commits, edges, trees) is store
    whole = changed_paths(diff_edges(edges, commits), trees)
    assert rows(store.changes().select(*whole.columns)) == rows(whole)
    counts = {tuple(r)[:3]: tuple(r)[3:] for r in store.counts().collect()}
    assert len(counts) == diff_edges(edges, commits).count() and sum(map(sum, counts.values())) == whole.count()
    assert (0, 0, 0) in counts.values()
