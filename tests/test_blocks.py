"""Packed commit sets: the same rows as plain lists, in few rows."""

from __future__ import annotations

from forklens.operators import blocks
from forklens.plans.history import History


def test_blocks_list_what_was_packed(spark):
    # A made-up history of 200 commits; fork 1 lacks all of them, fork 2 every third.
    commits = spark.range(200).selectExpr("1L AS repo_id", "format_string('c%03d', id) AS sha", "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, 0, int(id)) AS commit_ts")
    places = blocks.commit_places(commits)
    lacked = places.selectExpr("*", "explode(array(1L, 2L)) AS fork_id", "int(substr(sha, 2)) AS i").where("fork_id = 1 OR i % 3 = 0")
    packed = blocks.pack(lacked, ["fork_id", "repo_id"])
    assert packed.count() == 2 * 4
    flagged = blocks.with_hits(packed, lacked.where("i IN (63, 126)"))
    got = {(r.fork_id, r.pos, r.sha, r.hit) for r in blocks.listed(flagged, places).collect()}
    every = [(1, i + 1, i) for i in range(200)] + [(2, i // 3 + 1, i) for i in range(0, 200, 3)]
    assert got == {(f, pos, f"c{i:03d}", i in (63, 126)) for f, pos, i in every}
    plan = {tuple(r) for r in blocks.batches(flagged, places).where("fork_id = 2").collect()}
    assert plan == {(2, 1, 21, "c000", "c060", "c063"), (2, 2, 20, "c066", "c123", "c126"), (2, 3, 24, "c129", "c198", None)}


def test_backlogs_are_kept_in_few_rows(spark, sf01):
    h = History(spark, sf01)
    kept, longest = h.backlog.count(), h.commits.groupBy("repo_id").count().agg({"count": "max"}).first()[0]
    assert 0 < kept <= h.forks.count() * (longest // blocks.BLOCK + 1) < h.pending.count()


def test_entries_lead_from_pending_commits_to_known_ones(spark, sf01):
    h = History(spark, sf01)
    pending = {(r.fork_id, r.sha) for r in h.pending.collect()}
    parents = {(r.repo_id, r.sha, r.parent_sha) for r in h.edges.collect()}
    repos = {r.fork_id: r.repo_id for r in h.forks.collect()}
    expected = {(f, s, p) for r, s, p in parents for f in repos if repos[f] == r and (f, s) in pending and (f, p) not in pending}
    found = [(r.fork_id, r.last, r.base_sha) for r in h.entries.collect()]
    assert expected and sorted(found) == sorted(expected)
