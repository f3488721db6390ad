"""Resolve fork configuration names to commit shas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_UPSTREAM = "master"


def _names(refs: DataFrame, kind: str, prefix: str) -> DataFrame:
    """(repo_id, name, <prefix>_n, <prefix>_sha) for refs of one kind.

    Repeated identical rows count once; a name with two shas is ambiguous.
    """
    return (
        refs.filter(F.col("kind") == kind)
        .groupBy("repo_id", "name")
        .agg(
            F.count_distinct("sha").alias(f"{prefix}_n"),
            F.min("sha").alias(f"{prefix}_one"),
        )
    )


def resolve_fork_refs(forks: DataFrame, refs: DataFrame) -> DataFrame:
    """One row per fork: fork_sha, upstream_sha, tag_sha and the first error.

    Names match exactly (case, white space and bytes count).  A sha is null
    when its own name failed; error is null when every name resolved.
    """
    branches = _names(refs, "branch", "b")
    tags = _names(refs, "tag", "t")
    f = forks.select(
        "fork_id",
        "repo_id",
        "fork_branch",
        F.coalesce("upstream_branch", F.lit(DEFAULT_UPSTREAM)).alias("upstream_name"),
        "target_tag",
    )
    fb = branches.select(
        "repo_id", F.col("name").alias("fork_branch"), F.col("b_n").alias("fn"), F.col("b_one").alias("fs")
    )
    ub = branches.select(
        "repo_id", F.col("name").alias("upstream_name"), F.col("b_n").alias("un"), F.col("b_one").alias("us")
    )
    tg = tags.select(
        "repo_id", F.col("name").alias("target_tag"), F.col("t_n").alias("tn"), F.col("t_one").alias("ts")
    )
    j = (
        f.join(fb, ["repo_id", "fork_branch"], "left")
        .join(ub, ["repo_id", "upstream_name"], "left")
        .join(tg, ["repo_id", "target_tag"], "left")
    )
    fn, un, tn = (F.coalesce(F.col(c), F.lit(0)) for c in ("fn", "un", "tn"))
    has_tag = F.col("target_tag").isNotNull()
    error = (
        F.when(fn == 0, "no_fork_branch")
        .when(fn > 1, "ambiguous_fork_branch")
        .when(un == 0, "no_upstream_branch")
        .when(un > 1, "ambiguous_upstream_branch")
        .when(has_tag & (tn == 0), "no_tag")
        .when(has_tag & (tn > 1), "ambiguous_tag")
    )
    return j.select(
        "fork_id",
        "repo_id",
        F.when(fn == 1, F.col("fs")).alias("fork_sha"),
        F.when(un == 1, F.col("us")).alias("upstream_sha"),
        F.when(has_tag & (tn == 1), F.col("ts")).alias("tag_sha"),
        error.alias("error"),
    )


def branch_error(resolved: DataFrame) -> F.Column:
    """The error ignoring tag problems (what jobs without a tag look at)."""
    return F.when(~F.col("error").isin("no_tag", "ambiguous_tag"), F.col("error"))


def resolved_forks(resolved: DataFrame) -> DataFrame:
    """Forks whose fork and upstream branches resolved (tag problems allowed)."""
    return resolved.filter(branch_error(resolved).isNull())
