"""The reachability index against a direct walk on random histories.

An index of one band and one of many small bands must give the same answers
as a plain depth-first walk: ancestor sets, pairwise reachability,
generations and merge bases.  Some commits carry a time before their parents'.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from forklens.operators import merge
from forklens.operators.changes import diff_edges
from forklens.operators.reach import ReachIndex

T0 = dt.datetime(2024, 1, 1)


def random_history(seed: int, n: int = 120):
    """Commits and edges of two repositories with merges, branches and a second root."""
    rng = random.Random(seed)
    commits, edges = [], []
    for repo in (1, 2):
        names = []
        for i in range(n):
            c = f"{repo}-{i:04d}"
            early = 40 if i == 85 else 0  # a wrong clock
            commits.append((repo, c, T0 + dt.timedelta(minutes=i - early), T0))
            if i == 0 or (i == n // 2 and repo == 2):
                pass  # a root (repo 2 has two unrelated roots)
            else:
                k = 1 if rng.random() < 0.75 else rng.choice([2, 2, 3])
                ps = rng.sample(names[max(0, len(names) - 15):], min(k, len(names[max(0, len(names) - 15):])))
                for idx, p in enumerate(ps):
                    edges.append((repo, c, idx, p))
            names.append(c)
        # An edge to a parent outside the export.
        edges.append((repo, names[3], 5, "missing"))
    return commits, edges


def closure_of(commits, edges):
    known = {(r, c) for r, c, *_ in commits}
    parents: dict = {}
    for r, c, _, p in edges:
        if (r, p) in known:
            parents.setdefault((r, c), set()).add((r, p))
    anc = {}

    def walk(node):
        if node in anc:
            return anc[node]
        seen, stack = {node}, [node]
        while stack:
            for p in parents.get(stack.pop(), ()):
                if p not in seen:
                    seen.add(p)
                    stack.append(p)
        anc[node] = seen
        return seen

    for node in known:
        walk(node)
    return anc, parents


@pytest.fixture(scope="module", params=[11, 23])
def case(spark, request):
    commits, edges = random_history(request.param)
    c = spark.createDataFrame(commits, "repo_id bigint, sha string, commit_ts timestamp_ntz, seen_ts timestamp_ntz")
    e = spark.createDataFrame(edges, "repo_id bigint, sha string, parent_idx int, parent_sha string")
    anc, parents = closure_of(commits, edges)
    whole = ReachIndex.build(c, e)
    banded = ReachIndex.build(c, e, band=50)
    assert banded.rounds > whole.rounds == 0
    return c, e, anc, parents, whole, banded


def test_ancestor_sets(spark, case):
    c, _, anc, _, whole, banded = case
    tips = c.select("repo_id", "sha").filter(F.col("sha").endswith("7"))
    expected = sorted(
        (r, t, a) for (r, t), s in anc.items() if t.endswith("7") for (_, a) in s
    )
    for index in (whole, banded):
        got = index.ancestors(tips.withColumn("tip", F.col("sha"))).select("repo_id", "tip", "sha")
        assert sorted(map(tuple, got.collect())) == expected


def test_pairwise_reachability(spark, case):
    c, _, anc, _, whole, banded = case
    rng = random.Random(5)
    keys = sorted(anc)
    pairs = [(r, a, b) for r, a, b in ((k[0], k[1], rng.choice(keys)[1]) for k in keys) if a[0] == b[0]]
    df = spark.createDataFrame(pairs, "repo_id bigint, x string, y string")
    expected = sorted((r, a, b, (r, b) in anc[(r, a)]) for r, a, b in pairs)
    for index in (whole, banded):
        got = index.reaches(df, "x", "y").select("repo_id", "x", "y", "reaches")
        assert sorted(map(tuple, got.collect())) == expected


def test_generations(spark, case):
    _, _, anc, parents, whole, banded = case
    memo: dict = {}

    def gen(node):
        if node not in memo:
            memo[node] = 1 + max((gen(p) for p in parents.get(node, ())), default=0)
        return memo[node]

    import sys

    sys.setrecursionlimit(10000)
    expected = sorted((r, c, gen((r, c))) for (r, c) in anc)
    for index in (whole, banded):
        assert sorted(map(tuple, index.generations().collect())) == expected


def test_merge_bases(spark, case):
    _, _, anc, parents, whole, banded = case
    rng = random.Random(3)
    keys = sorted(anc)
    pairs = []
    for i in range(40):
        a, b = rng.choice(keys), rng.choice(keys)
        if a[0] == b[0]:
            pairs.append((i, a[0], a[1], b[1]))
    expected = []
    for i, r, o, t in pairs:
        common = anc[(r, o)] & anc[(r, t)]
        covered = {p for x in common for p in parents.get(x, ())}
        expected += [(i, r, x[1]) for x in common if x not in covered]
    df = spark.createDataFrame(pairs, "k int, repo_id bigint, ours_sha string, theirs_sha string")
    for index in (whole, banded):
        got = index.merge_bases(df, ["k"]).select("k", "repo_id", "base_sha")
        assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_merge_bases_of_pending_commits(spark, case):
    """Found from the edges that enter the fork's history, they are those of the ancestor sets."""
    c, e, anc, parents, whole, banded = case
    times = {(r.repo_id, r.sha): r.commit_ts for r in c.collect()}
    pending, pairs, expected = [], [], []
    for fork, (r, own, up) in enumerate([(1, "1-0060", "1-0119"), (1, "1-0090", "1-0110"), (2, "2-0030", "2-0060"), (2, "2-0075", "2-0118")]):
        for _, sha in anc[(r, up)] - anc[(r, own)]:
            pending.append((fork, r, sha))
            pairs.append((fork, r, own, sha))
            common = anc[(r, own)] & anc[(r, sha)]
            best = common - {p for x in common for p in parents.get(x, ())}
            expected.append((fork, sha, max(((times[x], x[1]) for x in best), default=(None, None))[1], len(best)))
    pairs = spark.createDataFrame(pairs, "fork_id int, repo_id bigint, ours_sha string, theirs_sha string").withColumn("sha", F.col("theirs_sha"))
    pending = spark.createDataFrame(pending, "fork_id int, repo_id bigint, sha string")
    assert {n for *_, n in expected} >= {0, 1, 2}
    for index in (whole, banded):
        got = merge.pending_merge_base(index, pairs, ["fork_id", "sha"], pending, diff_edges(e, c), c)
        assert sorted(map(tuple, got.collect())) == sorted(expected)


HISTORY = "repo_id bigint, sha string, commit_ts timestamp_ntz, seen_ts timestamp_ntz"
EDGES = "repo_id bigint, sha string, parent_idx int, parent_sha string"


def test_many_merges(spark):
    """A ladder: each of 2,000 merges joins the main line with a side commit made from it."""
    n = 2000
    commits, edges = [(1, "m00000", T0, T0)], []
    for i in range(1, n + 1):
        last, side, merge = f"m{i - 1:05d}", f"s{i:05d}", f"m{i:05d}"
        commits += [(1, side, T0 + dt.timedelta(minutes=2 * i), T0), (1, merge, T0 + dt.timedelta(minutes=2 * i + 1), T0)]
        edges += [(1, side, 0, last), (1, merge, 0, last), (1, merge, 1, side)]
    index = ReachIndex.build(spark.createDataFrame(commits, HISTORY), spark.createDataFrame(edges, EDGES))
    assert index.closure.count() < len(commits) * 1024
    tips = spark.createDataFrame([(1, "m02000", "s00500")], "repo_id bigint, theirs_sha string, ours_sha string")
    up, own = (index.bounds(tips.select("repo_id", F.col(c).alias("sha"))) for c in ("theirs_sha", "ours_sha"))
    # Below side commit 500 lie 499 merges, 499 side commits and the root.
    assert ReachIndex.count(ReachIndex.minus(up, own, []), ["repo_id"], "lo").first()["n"] == 2 * n + 1 - 1000
    tips = tips.withColumn("k", F.lit(1)).replace("m02000", "m01999").replace("s00500", "s02000")
    assert [r.base_sha for r in index.merge_bases(tips, ["k"]).collect()] == ["m01999"]
    assert index.generations().agg(F.max("generation")).first()[0] == 2 * n + 1


@pytest.mark.parametrize("band", [1024, 2])
def test_a_cycle_is_an_error(spark, band):
    """Corrupt history made up for this test: a -> b -> c -> d -> a, and e above."""
    commits = [(1, c, T0 + dt.timedelta(minutes=i), T0) for i, c in enumerate("abcde")]
    edges = [(1, c, 0, p) for c, p in ("ab", "bc", "cd", "da", "ea")]
    with pytest.raises(Exception, match="cycle of parents"):
        ReachIndex.build(spark.createDataFrame(commits, HISTORY), spark.createDataFrame(edges, EDGES), band=band)


def test_many_bands_take_one_leap(spark):
    """A line of 300 commits, every tenth merging a side commit made three before it, in bands of 16."""
    commits, edges = [], []
    for i in range(300):
        commits.append((1, f"m{i:03d}", T0 + dt.timedelta(minutes=2 * i), T0))
        if i:
            edges.append((1, f"m{i:03d}", 0, f"m{i - 1:03d}"))
        if i and i % 10 == 0:
            commits.append((1, f"s{i:03d}", T0 + dt.timedelta(minutes=2 * i - 5), T0))
            edges += [(1, f"s{i:03d}", 0, f"m{i - 3:03d}"), (1, f"m{i:03d}", 1, f"s{i:03d}")]
    index = ReachIndex.build(spark.createDataFrame(commits, HISTORY), spark.createDataFrame(edges, EDGES), band=16)
    assert index.rounds > 16 and index.hops == 1
    anc, _ = closure_of(commits, edges)
    tips = [(1, "m299"), (1, "s150"), (1, "m004")]
    got = index.ancestors(spark.createDataFrame(tips, "repo_id bigint, tip string").withColumn("sha", F.col("tip")), "sha")
    assert sorted((r.tip, r.sha) for r in got.collect()) == sorted((t, a) for r, t in tips for _, a in anc[(r, t)])
