"""Replayed catch-ups against merging one commit after the other."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from forklens.operators import replay as replays
from forklens.operators.reach import ReachIndex
from forklens.operators.replay import replay
from forklens.plans import merge_jobs
from forklens.sources.reports import latest_run
from tests import brute


@pytest.mark.parametrize("which,suite", [("sf01", "unit"), ("odd", "integration")])
def test_replay_equals_single_merges(spark, which, suite, request, tmp_path):
    folder = request.getfixturevalue(which)
    merges, trees = brute.catch_up_replay(brute.Tables(folder), suite)
    out = str(tmp_path / "replay")
    assert {tuple(r) for r in merge_jobs.catch_up_replay(spark, folder, suite, out).collect()} == merges
    found: dict = {fork: {} for fork in trees}
    for r in spark.read.parquet(f"{latest_run(spark, out)}/trees").collect():
        found[r.fork_id][r.path] = r.blob_id
    assert found == trees


def test_a_conflict_a_failed_check_and_a_side_branch(spark):
    """base <- c1 <- h1 <- c3 <- h2, a side branch base <- s1 merged in m (parents c3, s1) <- h2; three forks at base.

    h1 and h2 change the watched file w.  Fork 1 passes every check, fork 2 fails that of h1, and fork 3 has
    changed w itself.
    """
    names = ["base", "own", "c1", "s1", "h1", "c3", "m", "h2"]
    times = {n: dt.datetime(2024, 1, 1) + dt.timedelta(hours=i) for i, n in enumerate(names)}
    parents = {"own": ["base"], "c1": ["base"], "s1": ["base"], "h1": ["c1"], "c3": ["h1"], "m": ["c3", "s1"], "h2": ["m"]}
    files = {
        "base": "w0 a0", "own": "w9 a0", "c1": "w0 a1", "s1": "w0 a0 s1", "h1": "w1 a1", "c3": "w1 a3", "m": "w1 a3 s1", "h2": "w2 a3 s1",
    }
    commits = spark.createDataFrame([(1, n, times[n], times[n]) for n in names], "repo_id bigint, sha string, commit_ts timestamp_ntz, seen_ts timestamp_ntz")
    edges = spark.createDataFrame([(1, c, i, p) for c, ps in parents.items() for i, p in enumerate(ps)], "repo_id bigint, sha string, parent_idx int, parent_sha string")
    trees = spark.createDataFrame([(1, n, f[0], f) for n, fs in files.items() for f in fs.split()], "repo_id bigint, sha string, path string, blob_id string")
    forks = spark.createDataFrame([(1, 1, "base"), (2, 1, "base"), (3, 1, "own")], "fork_id bigint, repo_id bigint, fork_sha string")
    backlog = ["c1", "s1", "h1", "c3", "m", "h2"]
    flags = spark.createDataFrame(
        [(f, 1, i + 1, n, n[0] == "h") for f in (1, 2, 3) for i, n in enumerate(backlog)], "fork_id bigint, repo_id bigint, pos int, sha string, hit boolean"
    )
    runs = [(1, 1, "h1", "unit", 1), (2, 1, "h1", "unit", 0), (3, 1, "h2", "unit", 0), (4, 2, "h1", "unit", None), (5, 3, "h1", "unit", 0)]
    checks = spark.createDataFrame(runs, "run_id bigint, fork_id bigint, sha string, suite string, exit_code int")
    merges, ends = replay(ReachIndex.build(commits, edges), forks, flags, commits, trees, checks)
    assert sorted(map(tuple, merges.collect())) == [
        # s1 is the last clean commit before h1; c1 comes with h1.
        (1, 1, "bulk", "s1", 1, 0, "accepted"), (1, 2, "gate", "h1", 2, 0, "accepted"),
        (1, 3, "bulk", "m", 2, 0, "accepted"), (1, 4, "gate", "h2", 1, 0, "accepted"),
        (2, 1, "bulk", "s1", 1, 0, "accepted"), (2, 2, "gate", "h1", 2, 0, "check_failed"),
        (3, 1, "bulk", "s1", 1, 0, "accepted"), (3, 2, "gate", "h1", 2, 1, "conflict"),
    ]
    found: dict = {}
    for r in ends.collect():
        found.setdefault(r.fork_id, set()).add(r.blob_id)
    assert found == {1: {"w2", "a3", "s1"}, 2: {"w0", "a0", "s1"}, 3: {"w9", "a0", "s1"}}


def walk(backlog: list[tuple[str, bool]], known: dict[str, set[str]], passed: dict[str, int]) -> list[tuple]:
    """One fork's merges (kind, sha, n_new, checked), one after the other."""
    out, left = [], list(backlog)
    while left:
        gate = next((i for i, (_, hit) in enumerate(left) if hit), len(left))
        turn = [("bulk", left[gate - 1][0])] if gate else []
        turn += [("gate", left[gate][0])] if gate < len(left) else []
        for kind, sha in turn:
            taken = {s for s, _ in left} & known[sha]
            if sha not in taken:  # came with the clean commit
                continue
            code = 0 if kind == "bulk" else passed.get(sha)
            out.append((kind, sha, len(taken), "unchecked" if code is None else "check_failed" if code else "accepted"))
            left = [c for c in left if c[0] not in taken]
        if out[-1][3] != "accepted":
            break
    return out


@pytest.mark.parametrize("skewed", [False, True])
def test_long_replays_take_few_rounds(spark, monkeypatch, skewed):
    """Forty hits in a row, or side branches under clocks that went wrong."""
    rng = random.Random(5)
    names = [f"c{i:03}" for i in range(24 if skewed else 80)]
    parents = {n: {names[i - 1]} if not skewed else {names[rng.randrange(max(i - 6, 0), i)] for _ in range(2)} for i, n in enumerate(names) if i}
    known: dict[str, set[str]] = {}
    for n in names:
        known[n] = {n}.union(*(known[p] for p in parents.get(n, ())))
    hours = {n: i + (rng.randrange(12) if skewed else 0) for i, n in enumerate(names)}
    order = sorted(names, key=lambda n: (hours[n], n))
    start = dt.datetime(2024, 1, 1)
    commits = spark.createDataFrame([(1, n, start + dt.timedelta(hours=h)) for n, h in hours.items()], "repo_id bigint, sha string, commit_ts timestamp_ntz")
    edges = spark.createDataFrame([(1, c, i, p) for c, ps in parents.items() for i, p in enumerate(sorted(ps))], "repo_id bigint, sha string, parent_idx int, parent_sha string")
    backlogs = {f: [(n, rng.random() < 0.5 if skewed else i % 2 == 1) for i, n in enumerate(order)] for f in range(1, 7)}
    passed = {f: {n: int(rng.random() < 0.05) for n in names if f < 3 or rng.random() < 0.95} if f > 1 else dict.fromkeys(names, 0) for f in backlogs}
    flags = spark.createDataFrame(
        [(f, 1, i + 1, n, hit) for f, b in backlogs.items() for i, (n, hit) in enumerate(b)], "fork_id bigint, repo_id bigint, pos int, sha string, hit boolean"
    )
    runs = [(f, n, code) for f, codes in passed.items() for n, code in codes.items()]
    checks = spark.createDataFrame([(i, f, n, "unit", code) for i, (f, n, code) in enumerate(runs)], "run_id bigint, fork_id bigint, sha string, suite string, exit_code int")
    index = ReachIndex.build(commits, edges)
    cuts = []
    monkeypatch.setattr(replays, "cut_lineage", lambda df, cut=replays.cut_lineage: cuts.append(1) or cut(df))
    found: dict = {f: [] for f in backlogs}
    for r in sorted(replays.merges_in_turn(index, flags, checks, "unit").collect(), key=lambda r: r.step):
        found[r.fork_id].append((r.kind, r.sha, r.n_new, r.checked))
    assert found == {f: walk(b, known, passed[f]) for f, b in backlogs.items()}
    assert skewed or len(found[1]) == 80 and len(cuts) < 30
