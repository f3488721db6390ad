"""Replay catch-ups merge by merge, each on the result of the one before.

A fork's replay is a sequence of merges: the last clean commit before the next
hit, then the hit itself.  Two observations keep it out of per-fork loops:

- Which merge comes next depends only on the commits that the fork holds by then
  and on recorded check results, not on file contents.  All merges of all forks are
  supposed at once and put right in a few rounds, however long a replay is.
- A merge that is accepted leaves theirs at every path where theirs differs from the
  base, and nothing else changes.  So the file that a merge finds at a path is that of the last merge
  that changed the path, or the fork's own.  Trees are never built on
  the way: one pass over the changes finds all conflicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forklens.operators.changes import compare_trees
from forklens.operators.checks import latest_runs
from forklens.operators.merge import best_base
from forklens.operators.ordering import running_totals
from forklens.operators.reach import ReachIndex
from forklens.session import cut_lineage

MERGE = ["fork_id", "step"]


def merges_in_turn(index: ReachIndex, flags: DataFrame, check_runs: DataFrame, suite: str) -> DataFrame:
    """(fork_id, repo_id, step, kind, sha, n_new, checked): the merges of each fork if no file conflicts.

    ``flags`` are the flagged pending commits.  ``checked`` is 'accepted', 'unchecked' or 'check_failed'; the
    last two end a fork's sequence.

    A round supposes a whole sequence for every fork, looks up which merge takes each commit, and chooses all
    merges again from what is left at their turn.  What a turn chooses depends on earlier turns only, so a
    sequence that comes out unchanged is the right one.
    """
    runs = latest_runs(check_runs, suite).select("fork_id", F.col("gate_sha").alias("sha"), "run_id", "exit_code")
    checked = (
        F.when(~F.col("hit"), "accepted").when(F.col("run_id").isNull(), "unchecked")
        .when(F.coalesce(F.col("exit_code"), F.lit(1)) != 0, "check_failed").otherwise("accepted")
    )
    backlog = (
        flags.join(index.members.select("repo_id", "sha", "seg", "rank"), ["repo_id", "sha"])
        .join(runs, ["fork_id", "sha"], "left")
        .select("fork_id", "repo_id", "pos", "sha", checked.alias("checked"), "hit", "seg", "rank")
    )
    # Commits between two hits have the same number of hits before them.
    backlog = left = cut_lineage(running_totals(backlog, ["fork_id"], ["pos"], {"hits": F.col("hit")}, inclusive=False))
    merges = flags.sparkSession.createDataFrame([], "fork_id bigint, repo_id bigint, step int, kind string, sha string, checked string")
    found = None
    while True:
        groups = _taken(index, left, merges)
        chosen = cut_lineage(_choose(groups))
        both = chosen.withColumn("n", F.lit(1)).unionByName(merges.withColumn("n", F.lit(-1)))
        changed = cut_lineage(both.groupBy("fork_id", "step", "sha").agg(F.sum("n").alias("n")).where("n <> 0").select("fork_id").distinct())
        n_new = groups.groupBy("fork_id", "step").agg(F.sum("n").alias("n_new"))
        settled = merges.join(changed, "fork_id", "left_anti").join(n_new, ["fork_id", "step"])
        settled = settled.select("fork_id", "repo_id", "step", "kind", "sha", "n_new", "checked")
        found = settled if found is None else cut_lineage(found.unionByName(settled))
        if changed.isEmpty():
            return found
        left = backlog.join(changed, "fork_id", "left_semi")
        merges = chosen.join(changed, "fork_id", "left_semi")


def _taken(index: ReachIndex, left: DataFrame, merges: DataFrame) -> DataFrame:
    """(fork_id, repo_id, hit, hits, step, c, n): the commits of ``left`` by the first of ``merges`` that takes them, with the latest of them."""
    earlier = Window.partitionBy("fork_id", "seg").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    reached = index.bounds(merges.select("fork_id", "repo_id", "step", "sha")).withColumn("lo", F.coalesce(F.max("hi").over(earlier), F.lit(-1)))
    reached = reached.where("hi > lo").select(F.col("fork_id").alias("_fork"), F.col("seg").alias("_seg"), "step", "lo", "hi")
    takes = (F.col("fork_id") == F.col("_fork")) & (F.col("seg") == F.col("_seg")) & (F.col("rank") > F.col("lo")) & (F.col("rank") <= F.col("hi"))
    return cut_lineage(
        left.join(reached, takes, "left").groupBy("fork_id", "repo_id", "hit", "hits", "step")
        .agg(F.max(F.struct("pos", "sha", "checked")).alias("c"), F.count(F.lit(1)).alias("n"))
    )


def _choose(groups: DataFrame) -> DataFrame:
    """The merges (fork_id, repo_id, step, kind, sha, checked) of every turn, given what earlier turns take.

    Turn t has steps 2t - 1 and 2t: the last clean commit before the first hit that is left, then that hit.
    """
    ends = groups.groupBy("fork_id").agg(
        F.coalesce(F.ceil(F.max("step") / 2), F.lit(0)).alias("turns"), F.min(F.when(F.col("hit") & F.col("step").isNull(), F.col("hits"))).alias("next")
    )
    # What no merge takes yet is supposed to go hit by hit in the turns after the last.
    after = F.col("turns") + 1 + F.greatest(F.col("hits") - F.coalesce("next", "hits"), F.lit(0))
    until = F.coalesce(F.ceil(F.col("step") / 2), after).cast("int")
    timed = cut_lineage(groups.join(ends, "fork_id").select("fork_id", "repo_id", "hit", "hits", "step", "c", until.alias("until")))

    firsts = timed.where("hit").groupBy("fork_id", F.col("until").alias("turn")).agg(F.min(F.struct("c.pos", "c.sha", "c.checked", "hits", "step")).alias("gate"))
    turns = timed.groupBy("fork_id", "repo_id").agg(F.max("until").alias("last")).select("fork_id", "repo_id", F.explode(F.sequence(F.lit(1), "last")).alias("turn"))
    by_turn = Window.partitionBy("fork_id").orderBy("turn")
    turns = turns.join(firsts, ["fork_id", "turn"], "left").withColumn("gate", F.min("gate").over(Window.partitionBy("fork_id").orderBy(F.desc("turn"))))
    # A gate that the clean commit brought along is not merged again.
    merged = F.col("gate").isNotNull() & (F.col("gate.step").isNull() | (F.col("gate.step") >= 2 * F.col("turn")))
    turns = turns.withColumn("merged", merged).withColumn("stops", F.col("merged") & (F.col("gate.checked") != "accepted"))
    stopped = F.max("stops").over(by_turn.rowsBetween(Window.unboundedPreceding, -1))
    turns = cut_lineage(turns.withColumn("stopped", F.coalesce(stopped, F.lit(False))).where("NOT stopped"))

    # A clean commit can be chosen from the first turn whose gate is later, until it is taken.
    gates = turns.select("fork_id", "repo_id", F.coalesce("gate.hits", F.lit(2**62)).alias("hits"), "turn")
    clean = timed.where("NOT hit").select("fork_id", "repo_id", "hits", "until", "c").unionByName(gates, allowMissingColumns=True)
    clean = clean.withColumn("first", F.min("turn").over(Window.partitionBy("fork_id").orderBy(F.desc("hits"))))
    clean = clean.withColumn("last", F.least("until", F.max("turn").over(Window.partitionBy("fork_id")))).where("c IS NOT NULL AND first <= last")
    bulks = clean.select("fork_id", "repo_id", F.explode(F.sequence("first", "last")).alias("turn"), "c").groupBy("fork_id", "repo_id", "turn").agg(F.max("c").alias("c"))
    return bulks.select("fork_id", "repo_id", (2 * F.col("turn") - 1).alias("step"), F.lit("bulk").alias("kind"), "c.sha", "c.checked").unionByName(
        turns.where("merged").select("fork_id", "repo_id", (2 * F.col("turn")).alias("step"), F.lit("gate").alias("kind"), "gate.sha", "gate.checked")
    )


def bases(index: ReachIndex, forks: DataFrame, merges: DataFrame, commits: DataFrame) -> DataFrame:
    """(fork_id, step, base_sha): the best common ancestor of each merged commit and all that the fork holds before it."""
    own = forks.select("fork_id", "repo_id", F.lit(0).alias("step"), F.col("fork_sha").alias("sha"))
    reached = index.bounds(merges.select("fork_id", "repo_id", "step", "sha").unionByName(own))
    held = Window.partitionBy("fork_id", "repo_id", "seg").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    common = reached.withColumn("held", F.max("hi").over(held)).where("step > 0 AND held IS NOT NULL")
    common = cut_lineage(common.select(*MERGE, "repo_id", "seg", F.least("hi", "held").alias("hi")))
    return best_base(index.tops(common, MERGE), [*MERGE, "repo_id"], commits).select(*MERGE, "base_sha")


def changes_by_merge(merges: DataFrame, trees: DataFrame) -> DataFrame:
    """(fork_id, repo_id, step, path, base_blob, theirs_blob) where theirs differs from the base, compared once per pair of trees."""
    pair = ["repo_id", "theirs_sha", "base_key"]
    keyed = merges.select(*MERGE, "repo_id", F.col("sha").alias("theirs_sha"), F.coalesce("base_sha", F.lit("")).alias("base_key"))
    roles = keyed.select(*pair).distinct().select(*pair, F.explode(F.array(
        F.struct(F.lit("base_blob").alias("role"), F.col("base_key").alias("sha")),
        F.struct(F.lit("theirs_blob").alias("role"), F.col("theirs_sha").alias("sha")),
    )).alias("r")).select(*pair, "r.*")
    changed = compare_trees(roles, trees, pair, ["base_blob", "theirs_blob"]).where("NOT base_blob <=> theirs_blob")
    return keyed.join(changed, pair).select(*MERGE, "repo_id", "path", "base_blob", "theirs_blob")


def replay(
    index: ReachIndex, forks: DataFrame, flags: DataFrame, commits: DataFrame, trees: DataFrame, check_runs: DataFrame, suite: str = "unit"
) -> tuple[DataFrame, DataFrame]:
    """The merges tried (fork_id, step, kind, sha, n_new, n_conflicts, status) and the trees
    (fork_id, path, blob_id) that the forks end with."""
    merges = merges_in_turn(index, flags, check_runs, suite)
    merges = cut_lineage(merges.join(bases(index, forks, merges, commits), MERGE, "left"))
    changes = cut_lineage(changes_by_merge(merges, trees))
    tips = forks.select("fork_id", "repo_id", F.col("fork_sha").alias("sha")).join(trees, ["repo_id", "sha"])
    tips = tips.groupBy("fork_id", "path").agg(F.max("blob_id").alias("own_blob"))
    earlier = Window.partitionBy("fork_id", "path").orderBy("step")
    found = changes.withColumn("last", F.lag(F.struct("theirs_blob")).over(earlier)).join(tips, ["fork_id", "path"], "left")
    ours = F.when(F.col("last").isNotNull(), F.col("last.theirs_blob")).otherwise(F.col("own_blob"))
    clash = ~ours.eqNullSafe(F.col("theirs_blob")) & ~ours.eqNullSafe(F.col("base_blob"))
    conflicts = found.where(clash).groupBy(*MERGE).agg(F.count(F.lit(1)).alias("n_conflicts"))
    tried = merges.join(conflicts, MERGE, "left").fillna(0, "n_conflicts")
    status = F.when((F.col("kind") == "gate") & (F.col("n_conflicts") > 0), "conflict").otherwise(F.col("checked"))
    tried = cut_lineage(tried.withColumn("status", status))
    stops = tried.where("status <> 'accepted'").groupBy("fork_id").agg(F.min("step").alias("stop"))
    tried = cut_lineage(tried.join(stops, "fork_id", "left").where("stop IS NULL OR step <= stop"))

    accepted = changes.join(tried.where("status = 'accepted'").select(*MERGE), MERGE, "left_semi")
    latest = accepted.groupBy("fork_id", "path").agg(F.max_by(F.struct("theirs_blob"), "step").alias("last"))
    blob = F.when(F.col("last").isNotNull(), F.col("last.theirs_blob")).otherwise(F.col("own_blob"))
    ends = tips.join(latest, ["fork_id", "path"], "full_outer").select("fork_id", "path", blob.alias("blob_id")).where("blob_id IS NOT NULL")
    # A turn may lack one of its two merges, so steps are numbered anew.  They are few per fork.
    number = F.row_number().over(Window.partitionBy("fork_id").orderBy("step"))
    return tried.select("fork_id", number.alias("step"), "kind", "sha", "n_new", "n_conflicts", "status"), ends
