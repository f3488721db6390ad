"""Sets of commits per fork, packed into blocks of 64.

Many forks of one repository lack many of the same commits, so listing each fork's
backlog grows with forks times history.  A repository's commits are numbered once by
(commit_ts, sha) instead and cut into blocks; a fork's set is one 64-bit number for each
block that it has commits in.  These rows are what is shuffled and kept.  Commits are
listed again where a result needs them, by a join on the block, which moves no list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forklens.operators.ordering import number_within
from forklens.operators.reach import ReachIndex

BLOCK = 64
_BIT = "shiftleft(1L, slot)"
_BELOW = "~shiftleft(-1L, slot)"


def commit_places(commits: DataFrame) -> DataFrame:
    """(repo_id, sha, commit_ts, block, slot): where each commit stands in its repository's order."""
    numbered = number_within(commits.select("repo_id", "sha", "commit_ts"), ["repo_id"], ["commit_ts", "sha"])
    at = F.col("pos") - 1
    return numbered.select("repo_id", "sha", "commit_ts", F.floor(at / BLOCK).cast("int").alias("block"), (at % BLOCK).cast("int").alias("slot"))


def pack(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys.., block, bits) of rows (keys.., block, slot)."""
    return rows.groupBy(*keys, "block").agg(F.bit_or(F.expr(_BIT)).alias("bits"))


def pending_blocks(index: ReachIndex, forks: DataFrame, places: DataFrame) -> DataFrame:
    """(fork_id, repo_id, block, bits): the upstream commits that each fork lacks.

    Forks at the same two tips share one set, named by the smallest fork_id among them.
    """
    tips = ["repo_id", "fork_sha", "upstream_sha"]
    pairs = forks.groupBy(*tips).agg(F.min("fork_id").alias("pair"))
    sides = [index.bounds(pairs.select("pair", "repo_id", F.col(c).alias("sha"))) for c in ("upstream_sha", "fork_sha")]
    lacked = index.expand(ReachIndex.minus(*sides, ["pair"]), "lo", places.select("repo_id", "sha", "block", "slot"))
    return forks.join(pairs, tips).select("fork_id", "pair").join(pack(lacked, ["pair", "repo_id"]), "pair").drop("pair")


def within(rows: DataFrame, blocks: DataFrame, places: DataFrame) -> DataFrame:
    """The ``rows`` (fork_id, repo_id, sha, ..) whose commit is in the fork's set, with block and slot."""
    placed = rows.join(places.select("repo_id", "sha", "block", "slot"), ["repo_id", "sha"])
    sets = blocks.select("fork_id", "block", "bits")
    return placed.join(sets, ["fork_id", "block"]).where(F.expr(f"bits & {_BIT} <> 0")).drop("bits")


def with_hits(blocks: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``hits``, the bits of the commits in ``hits`` (fork_id, block, slot)."""
    packed = pack(hits, ["fork_id"]).withColumnRenamed("bits", "hits")
    return blocks.join(packed, ["fork_id", "block"], "left").fillna(0, "hits")


def _before(bits: str) -> Column:
    """How many of ``bits`` the fork has in earlier blocks."""
    earlier = Window.partitionBy("fork_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(F.bit_count(bits)).over(earlier), F.lit(0))


def listed(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """(fork_id, repo_id, pos, ..): the commits of each fork's set, numbered from 1; with ``hit`` if ``blocks`` has hits.

    The other columns are those of ``places`` (repo_id, block, slot, ..), so what is known of a commit is worked out once, not for each fork.
    """
    given = [c for c in places.columns if c not in ("repo_id", "block", "slot")]
    rows = blocks.withColumn("before", _before("bits")).join(places, ["repo_id", "block"]).where(F.expr(f"bits & {_BIT} <> 0"))
    pos = F.expr(f"int(before + bit_count(bits & {_BELOW}) + 1)").alias("pos")
    hit = [F.expr(f"hits & {_BIT} <> 0").alias("hit")] if "hits" in blocks.columns else []
    return rows.select("fork_id", "repo_id", pos, *given, *hit)


def restricted(blocks: DataFrame, kept: DataFrame) -> DataFrame:
    """``blocks`` with hits, cut to the commits that are in ``kept`` (fork_id, block, bits) too."""
    both = blocks.join(kept.select("fork_id", "block", F.col("bits").alias("kept")), ["fork_id", "block"])
    return both.select("fork_id", "repo_id", "block", F.expr("bits & kept").alias("bits"), F.expr("hits & kept").alias("hits")).where("bits <> 0")


def batches(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """(fork_id, batch_no, n_clean, first_clean, last_clean, gate_sha) of ``blocks`` with hits: each hit ends a batch."""
    rows = blocks.withColumn("before", _before("hits")).join(places.select("repo_id", "block", "slot"), ["repo_id", "block"])
    hit = F.expr(f"hits & {_BIT} <> 0")
    place = F.col("block").cast("bigint") * BLOCK + F.col("slot")
    found = rows.where(F.expr(f"bits & {_BIT} <> 0")).groupBy(
        "fork_id", "repo_id", F.expr(f"int(before + bit_count(hits & {_BELOW}) + 1)").alias("batch_no")
    ).agg(
        F.count_if(~hit).alias("n_clean"), F.min(F.when(~hit, place)).alias("first_clean"),
        F.max(F.when(~hit, place)).alias("last_clean"), F.max(F.when(hit, place)).alias("gate_sha"),
    )
    named = places.select("repo_id", place.alias("place"), "sha")
    for name in ("first_clean", "last_clean", "gate_sha"):
        found = found.withColumnRenamed(name, "place").join(named, ["repo_id", "place"], "left").drop("place").withColumnRenamed("sha", name)
    return found.select("fork_id", "batch_no", "n_clean", "first_clean", "last_clean", "gate_sha")


def of_any_fork(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """(repo_id, sha): the commits in any fork's set, each once."""
    sets = blocks.groupBy("repo_id", "block").agg(F.bit_or("bits").alias("bits"))
    return sets.join(places, ["repo_id", "block"]).where(F.expr(f"bits & {_BIT} <> 0")).select("repo_id", "sha")


def entries(blocks: DataFrame, edges: DataFrame, places: DataFrame) -> DataFrame:
    """(fork_id, repo_id, last, base_sha): the ``edges`` from a commit in a fork's set to a parent that isn't.

    Most parents stand in their child's block, so few edges are looked up in another one.
    """
    parents = places.select("repo_id", F.col("sha").alias("parent_sha"), F.col("block").alias("parent_block"), F.col("slot").alias("parent_slot"))
    steps = edges.select("repo_id", "sha", "parent_sha").distinct().join(places.select("repo_id", "sha", "block", "slot"), ["repo_id", "sha"])
    steps = steps.join(parents, ["repo_id", "parent_sha"])
    parent = "shiftleft(1L, parent_slot)"
    leaving = blocks.select("fork_id", "repo_id", "block", "bits").join(steps, ["repo_id", "block"]).where(
        F.expr(f"bits & {_BIT} <> 0 AND (parent_block <> block OR bits & {parent} = 0)")
    )
    others = blocks.select("fork_id", F.col("block").alias("parent_block"), F.col("bits").alias("there"))
    found = leaving.join(others, ["fork_id", "parent_block"], "left").where(F.expr(f"coalesce(there, 0L) & {parent} = 0"))
    return found.select("fork_id", "repo_id", F.col("sha").alias("last"), F.col("parent_sha").alias("base_sha"))
