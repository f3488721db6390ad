"""Golden values on the twelve-commit history (worked out by hand)."""

from __future__ import annotations

import pytest

from forklens.plans import jobs, merge_jobs
from tests.golden import sha, write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_golden(spark, folder)
    return folder


def names(shas):
    back = {sha(c): c for c in "ABCDEFGHIJMT"}
    return [back.get(s, s) if s is not None else None for s in shas]


def test_pending_in_time_order(spark, golden):
    rows = jobs.pending_commits(spark, golden).orderBy("pos").collect()
    assert names([r.sha for r in rows]) == list("CTDMEGHIJ")
    assert [r.pos for r in rows] == list(range(1, 10))
    assert jobs.commits_behind(spark, golden).first().n_behind == 9


def test_tag_distance_and_ahead(spark, golden):
    assert jobs.commits_to_tag(spark, golden).first().n_to_tag == 6
    ab = jobs.ahead_behind(spark, golden).first()
    assert (ab.n_behind, ab.n_ahead) == (9, 1)


def test_oldest_merge_and_after(spark, golden):
    m = jobs.oldest_pending_merge(spark, golden).first()
    assert names([m.merge_sha]) == ["M"] and m.n_merges == 1
    after = jobs.commits_after_merge(spark, golden).orderBy("pos").collect()
    assert names([r.sha for r in after]) == list("EGHIJ")
    step = jobs.next_step_after_merge(spark, golden).first()
    assert names([step.next_sha]) == ["E"] and step.is_hit


def test_changes_of_a_merge_against_each_parent(spark, golden):
    ch = jobs.changed_paths(spark, golden)
    assert ch.filter(f"sha = '{sha('A')}'").count() == 0
    m = {(r.parent_idx, r.path) for r in ch.filter(f"sha = '{sha('M')}'").collect()}
    assert m == {(0, "doc"), (0, "new"), (1, "README"), (1, "doc"), (1, "util")}
    assert ch.count() == 20


def test_hits_and_watched_paths(spark, golden):
    flags = jobs.flag_watched_commits(spark, golden).filter("hit").orderBy("pos").collect()
    assert names([r.sha for r in flags]) == list("EGI")
    g = jobs.watched_changes(spark, golden).filter(f"sha = '{sha('G')}'").orderBy("ord").collect()
    assert [(r.path, r.ord) for r in g] == [("parser", 0), ("core", 1)]
    assert names([jobs.first_watched_commit(spark, golden).first().first_sha]) == ["E"]


def test_alerts_and_renames(spark, golden):
    alerts = jobs.alert_path_hits(spark, golden).collect()
    assert [(names([r.sha])[0], r.path) for r in alerts] == [("G", "parser")]
    ren = jobs.exact_renames(spark, golden).collect()
    assert [(names([r.sha])[0], r.old_path, r.new_path) for r in ren] == [("H", "doc", "guide")]


def test_prefix_and_steps(spark, golden):
    steps = jobs.steps_through_first_hit(spark, golden).orderBy("pos").collect()
    assert names([r.sha for r in steps]) == list("CTDME")
    clean = jobs.clean_prefix(spark, golden).orderBy("pos").collect()
    assert names([r.sha for r in clean]) == list("CTDM")


def test_merge_plan_batches(spark, golden):
    plan = jobs.merge_plan(spark, golden).orderBy("batch_no").collect()
    got = [(r.batch_no, r.n_clean, *names([r.first_clean, r.last_clean, r.gate_sha]), r.swept) for r in plan]
    assert got == [
        (1, 4, "C", "M", "E", False),
        (2, 0, None, None, "G", True),
        (3, 1, "H", "H", "I", False),
        (4, 1, "J", "J", None, False),
    ]


def test_first_gate_merge_preview_and_progress(spark, golden):
    preview = merge_jobs.gate_merge_preview(spark, golden).filter("batch_no = 1").collect()
    got = {r.path: (r.outcome, r.kind, r.resolution) for r in preview}
    assert got == {
        "README": ("conflict", "modify_modify", "ours"),
        "core": ("conflict", "modify_modify", "manual"),
        "util": ("conflict", "modify_modify", "theirs"),
        "doc": ("theirs", None, None),
        "new": ("theirs", None, None),
    }
    progress = merge_jobs.merge_progress(spark, golden).orderBy("batch_no").collect()
    assert [r.status for r in progress] == ["conflict", "not_reached", "not_reached", "not_reached"]


def test_upstream_merge_classification(spark, golden):
    assert merge_jobs.classify_merge(spark, golden).first().result == "non_fast_forward"
    base = merge_jobs.merge_base(spark, golden).first()
    assert names([base.base_sha]) == ["B"] and base.n_bases == 1
