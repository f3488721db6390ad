"""Jobs with sequential or per-pair semantics against plain-Python walks."""

from __future__ import annotations

import datetime as dt

import pytest
from forklens.plans import jobs, merge_jobs
from forklens.sources.reports import exists
from tests import brute


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_watched_path_renames(spark, which, request):
    folder = request.getfixturevalue(which)
    got = {tuple(r) for r in jobs.watched_path_renames(spark, folder).collect()}
    assert got == brute.watched_path_renames(brute.Tables(folder))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_first_tag_containing(spark, which, request):
    folder = request.getfixturevalue(which)
    got = {tuple(r) for r in jobs.first_tag_containing(spark, folder).collect()}
    assert got == brute.first_tag_containing(brute.Tables(folder))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_watch_list_hygiene(spark, which, request):
    folder = request.getfixturevalue(which)
    got = {tuple(r) for r in jobs.watch_list_hygiene(spark, folder).collect()}
    assert got == brute.watch_list_hygiene(brute.Tables(folder))


def test_conflict_repeat_paths_from_gate_previews(spark, sf01):

    preview = merge_jobs.gate_merge_preview(spark, sf01).filter("outcome = 'conflict'").collect()
    per: dict = {}
    for r in preview:
        per.setdefault((r.fork_id, r.path), set()).add(r.batch_no)
    expected = {(f, p, len(b), min(b), max(b)) for (f, p), b in per.items() if len(b) >= 2}
    got = {tuple(r) for r in merge_jobs.conflict_repeat_paths(spark, sf01).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_merge_progress_walk(spark, which, request):
    from forklens.sources.tables import read_table

    folder = request.getfixturevalue(which)
    plan = jobs.merge_plan(spark, folder).collect()
    conflicts = {(r.fork_id, r.batch_no) for r in merge_jobs.gate_merge_preview(spark, folder).filter("outcome = 'conflict'").collect()}
    latest: dict = {}
    for r in read_table(spark, folder, "check_runs").filter("suite = 'unit'").collect():
        k = (r.fork_id, r.sha)
        if k not in latest or r.run_id > latest[k][0]:
            latest[k] = (r.run_id, r.exit_code)
    expected = set()
    by_fork: dict = {}
    for r in plan:
        by_fork.setdefault(r.fork_id, []).append(r)
    for fork, batches in by_fork.items():
        blocked = False
        for b in sorted(batches, key=lambda x: x.batch_no):
            run = None
            if blocked:
                status = "not_reached"
            elif b.gate_sha is None:
                status = "accepted"
            elif (fork, b.batch_no) in conflicts:
                status = "conflict"
            elif (fork, b.gate_sha) not in latest:
                status = "unchecked"
            elif latest[(fork, b.gate_sha)][1] != 0:
                status, run = "check_failed", latest[(fork, b.gate_sha)][0]
            else:
                status, run = "accepted", latest[(fork, b.gate_sha)][0]
            blocked = blocked or status != "accepted"
            expected.add((fork, b.batch_no, b.gate_sha, status, run))
    got = {tuple(r) for r in merge_jobs.merge_progress(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_backlog_history(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = [tuple(r) for r in jobs.backlog_history(spark, folder).collect()]
    expected = brute.backlog_history(brute.Tables(folder))
    assert set(rows) == expected and len(rows) == len(expected)


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job", [
     merge_jobs.backported_commits, merge_jobs.merge_policy_backtest,
    merge_jobs.unwatched_fork_edits, merge_jobs.conflict_origins, merge_jobs.release_options,
])
def test_jobs_equal_loops(spark, which, job, request):
    folder = request.getfixturevalue(which)
    rows = [tuple(r) for r in job(spark, folder).collect()]
    expected = getattr(brute, job.__name__)(brute.Tables(folder))
    assert expected and set(rows) == expected and len(rows) == len(expected)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_fork_catch_up_forecast(spark, which, request):
    folder = request.getfixturevalue(which)
    found = {r[0]: tuple(r)[1:] for r in merge_jobs.fork_catch_up_forecast(spark, folder).collect()}
    expected = brute.fork_catch_up_forecast(brute.Tables(folder))
    assert found == {fork: pytest.approx(row) for fork, row in expected.items()} and any(row[3] for row in expected.values())
