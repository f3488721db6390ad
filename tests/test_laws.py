"""Laws that hold between jobs, whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forklens.operators import merge
from forklens.plans import jobs, merge_jobs
from forklens.plans.history import History


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_steps_are_clean_prefix_plus_first_hit(spark, which, request):
    folder = request.getfixturevalue(which)
    steps = {(r.fork_id, r.sha) for r in jobs.steps_through_first_hit(spark, folder).collect()}
    clean = {(r.fork_id, r.sha) for r in jobs.clean_prefix(spark, folder).collect()}
    first = {(r.fork_id, r.first_sha) for r in jobs.first_watched_commit(spark, folder).collect() if r.first_sha}
    assert steps == clean | first and not clean & first


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_batches_partition_the_backlog(spark, which, request):
    folder = request.getfixturevalue(which)
    behind = {r.fork_id: r.n_behind for r in jobs.commits_behind(spark, folder).collect()}
    covered: dict = {}
    numbers: dict = {}
    for r in jobs.merge_plan(spark, folder).collect():
        covered[r.fork_id] = covered.get(r.fork_id, 0) + r.n_clean + (r.gate_sha is not None)
        numbers.setdefault(r.fork_id, []).append(r.batch_no)
    assert covered == {f: n for f, n in behind.items() if n > 0}
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in numbers.values())


def test_swapping_sides_keeps_conflicts(spark, sf01):
    h = jobs.history(spark, sf01)
    pairs = merge_jobs.upstream_pairs(h).join(merge_jobs.merge_bases(h, "upstream"), "fork_id")
    swapped = pairs.select(
        "fork_id", "repo_id", F.col("theirs_sha").alias("ours_sha"), F.col("ours_sha").alias("theirs_sha"), "base_sha"
    )
    a = merge.three_way(pairs, ["fork_id"], h.trees).select("fork_id", "path", "outcome", "kind")
    b = merge.three_way(swapped, ["fork_id"], h.trees).select("fork_id", "path", "outcome", "kind")
    flip = {"ours": "theirs", "theirs": "ours"}
    left = {(r.fork_id, r.path, r.outcome, r.kind) for r in a.collect()}
    right = {(r.fork_id, r.path, flip.get(r.outcome, r.outcome), r.kind) for r in b.collect()}

    def conflicts(rows):
        return {(f, p) for f, p, o, _ in rows if o == "conflict"}

    assert conflicts(left) == conflicts(right)
    assert {(f, p, o) for f, p, o, k in left if o != "conflict"} == {(f, p, o) for f, p, o, k in right if o != "conflict"}


def test_results_do_not_depend_on_partitioning(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            h = History(spark, sf01)
            got.append(sorted(map(tuple, h.pending.select("fork_id", "pos", "sha").collect())))
            got.append(sorted(map(tuple, h.plan.collect()), key=str))
        assert got[0] == got[2] and got[1] == got[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
