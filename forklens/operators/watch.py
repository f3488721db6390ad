"""Watch-list upkeep: drift between tips, list hygiene, churn, renamed
watched files and the release tag that first shipped a hit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.operators.changes import compare_trees
from forklens.operators.ordering import running_min
from forklens.operators.reach import ReachIndex
from forklens.session import cut_lineage

_WS_ONLY = r"(?U)^\s*$"
_EDGE_WS = r"(?U)^\s+|\s+$"


def tip_trees(forks: DataFrame, tree_entries: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """(fork_id, repo_id, path, fork_blob, upstream_blob): both tip trees lined up.

    Trees are compared once per distinct (fork tip, upstream tip) pair:
    forks sitting at the same commits share one comparison, which is then
    fanned out to them.  ``paths`` (fork_id, path), when given, restricts
    the comparison to paths some fork of the repository asks for (joined in
    before the snapshot shuffle) and each fork to its own paths.
    """
    pairs = forks.select("fork_id", "repo_id", "fork_sha", "upstream_sha")
    tips = pairs.select("repo_id", "fork_sha", "upstream_sha").distinct()
    roles = tips.select(
        "repo_id",
        "fork_sha",
        "upstream_sha",
        F.explode(
            F.array(
                F.struct(F.lit("fork_blob").alias("role"), F.col("fork_sha").alias("sha")),
                F.struct(F.lit("upstream_blob").alias("role"), F.col("upstream_sha").alias("sha")),
            )
        ).alias("r"),
    ).select("repo_id", "fork_sha", "upstream_sha", "r.role", "r.sha")
    entries = tree_entries
    if paths is not None:
        wanted = paths.join(pairs.select("fork_id", "repo_id"), "fork_id").select("repo_id", "path").distinct()
        entries = entries.join(wanted, ["repo_id", "path"], "left_semi")
    keys = ["repo_id", "fork_sha", "upstream_sha"]
    trees = compare_trees(roles, entries, keys, ["fork_blob", "upstream_blob"])
    fanned = pairs.join(trees, keys).select("fork_id", "repo_id", "path", "fork_blob", "upstream_blob")
    if paths is not None:
        fanned = fanned.join(paths.select("fork_id", "path").distinct(), ["fork_id", "path"], "left_semi")
    return fanned


def fork_upstream_diff(forks: DataFrame, tree_entries: DataFrame) -> DataFrame:
    """(fork_id, path, kind, fork_blob, upstream_blob) for paths that differ."""
    t = tip_trees(forks, tree_entries)
    kind = F.when(F.col("fork_blob").isNull(), "added").when(F.col("upstream_blob").isNull(), "deleted").otherwise("modified")
    return t.filter(~F.col("fork_blob").eqNullSafe(F.col("upstream_blob"))).select(
        "fork_id", "path", kind.alias("kind"), "fork_blob", "upstream_blob"
    )


def watched_file_drift(forks: DataFrame, tree_entries: DataFrame, watch: DataFrame) -> DataFrame:
    """(fork_id, path, ord, state) per distinct watch line of each resolved fork."""
    lines = watch.join(forks.select("fork_id"), "fork_id", "left_semi").groupBy("fork_id", "path").agg(
        F.min("ord").alias("ord")
    )
    t = tip_trees(forks, tree_entries, lines.select("fork_id", "path"))
    j = lines.join(t.select("fork_id", "path", "fork_blob", "upstream_blob"), ["fork_id", "path"], "left")
    f, u = F.col("fork_blob"), F.col("upstream_blob")
    state = (
        F.when(f.isNull() & u.isNull(), "missing_both")
        .when(f.isNull(), "missing_in_fork")
        .when(u.isNull(), "missing_upstream")
        .when(f == u, "same")
        .otherwise("differs")
    )
    return j.select("fork_id", "path", F.col("ord").cast("int").alias("ord"), state.alias("state"))


def watch_list_hygiene(forks: DataFrame, tree_entries: DataFrame, watch: DataFrame) -> DataFrame:
    """(fork_id, ord, line, problem, suggestion) for watch lines that name no
    path of the upstream tip tree exactly.

    The tree side is never expanded per fork: tree rows are matched against
    the lines' exact, trimmed and lower-cased forms by (repo_id, upstream
    tip), so only paths that some line could name leave the scan.
    """
    tip = ["repo_id", "upstream_sha"]
    lines = watch.join(forks.select("fork_id", *tip), "fork_id").select(
        "fork_id", *tip, "ord", F.col("path").alias("line"),
        F.regexp_replace("path", _EDGE_WS, "").alias("trimmed"), F.lower("path").alias("low"),
    )
    lines = cut_lineage(lines)
    tree = tree_entries.select("repo_id", F.col("sha").alias("upstream_sha"), "path")
    tree = tree.join(forks.select(*tip).distinct(), tip, "left_semi")
    exact = tree.join(lines.select(*tip, F.col("line").alias("path")).distinct(), [*tip, "path"], "left_semi")
    ws = tree.join(lines.select(*tip, F.col("trimmed").alias("path")).distinct(), [*tip, "path"], "left_semi")
    lowered = (
        tree.withColumn("low", F.lower("path"))
        .join(lines.select(*tip, "low").distinct(), [*tip, "low"], "left_semi")
        .groupBy(*tip, "low")
        .agg(F.min("path").alias("case_match"))
    )
    # Duplicates are judged against every earlier line, matched or not.
    first_seen = lines.groupBy("fork_id", "line").agg(F.min("ord").alias("first_any"))
    j = (
        lines.join(exact.select(*tip, F.col("path").alias("line")).distinct(), [*tip, "line"], "left_anti")
        .join(ws.select(*tip, F.col("path").alias("trimmed"), F.col("path").alias("ws_match")).distinct(), [*tip, "trimmed"], "left")
        .join(lowered, [*tip, "low"], "left")
        .join(first_seen, ["fork_id", "line"], "left")
    )
    problem = (
        F.when(F.col("line").rlike(_WS_ONLY), "blank")
        .when(F.col("ws_match").isNotNull(), "whitespace")
        .when(F.col("case_match").isNotNull(), "case")
        .when(F.col("first_any") < F.col("ord"), "duplicate")
        .otherwise("unknown")
    )
    suggestion = F.when(problem == "whitespace", F.col("ws_match")).when(problem == "case", F.col("case_match"))
    return j.select("fork_id", "ord", "line", problem.alias("problem"), suggestion.alias("suggestion"))


def watched_path_churn(watched: DataFrame, pending: DataFrame) -> DataFrame:
    """(fork_id, path, ord, n_commits, first_pos, last_pos) per watched path that changed."""
    j = watched.join(pending.select("fork_id", "sha", "pos"), ["fork_id", "sha"])
    return j.groupBy("fork_id", "path").agg(
        F.min("ord").alias("ord"),
        F.count_distinct("sha").alias("n_commits"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
    )


def _follow(nodes: DataFrame) -> DataFrame:
    """Pointer jumping along chains of events.

    ``nodes`` (fork_id, id, nxt, tail, n): ``nxt`` the next event id of the
    chain (null at the end), ``tail`` the chain's last event so far and ``n``
    the number of events from this one to ``tail``.  Returns the same with
    every ``nxt`` null, ``tail`` the true end and ``n`` the chain length, in
    O(log length) rounds.
    """
    nodes = cut_lineage(nodes)
    for _ in range(64):
        if nodes.filter(F.col("nxt").isNotNull()).limit(1).count() == 0:
            return nodes
        hop = nodes.select(
            "fork_id", F.col("id").alias("nxt"), F.col("nxt").alias("nxt2"), F.col("tail").alias("tail2"), F.col("n").alias("n2")
        )
        j = nodes.join(hop, ["fork_id", "nxt"], "left")
        moved = F.col("nxt").isNotNull()
        nodes = cut_lineage(
            j.select(
                "fork_id",
                "id",
                F.when(moved, F.col("nxt2")).alias("nxt"),
                F.when(moved, F.col("tail2")).otherwise(F.col("tail")).alias("tail"),
                F.when(moved, F.col("n") + F.col("n2")).otherwise(F.col("n")).alias("n"),
            )
        )
    raise RuntimeError("rename trails form a cycle")


def watched_path_renames(watch: DataFrame, pending: DataFrame, renames: DataFrame) -> DataFrame:
    """(fork_id, watched_path, current_path, n_renames, last_sha).

    ``renames`` are exact renames (repo_id, sha, parent_idx, old_path,
    new_path).  A file's trail is followed through the pending commits in pos
    order: the next step of a path that arrived at pos p is the first rename
    away from it at a later pos.  Next steps come from a running minimum over
    (fork, path) in reverse pos order, and trails are followed by pointer
    jumping, so neither a long trail nor a busy path lands in one task.
    """
    events = (
        renames.filter(F.col("parent_idx") == 0)
        .join(pending.select("fork_id", "repo_id", "sha", "pos"), ["repo_id", "sha"])
        .select("fork_id", "pos", "sha", "old_path", "new_path")
    )
    ev_id = F.struct(F.col("pos"), F.col("old_path"))
    departures = events.select("fork_id", F.col("old_path").alias("path"), "pos", ev_id.alias("dep"), F.lit(None).cast("string").alias("kind"))
    arrivals = events.select(
        "fork_id", F.col("new_path").alias("path"), "pos", F.lit(None).alias("dep"), F.lit("event").alias("kind"), ev_id.alias("id")
    )
    starts = watch.select("fork_id", "path").distinct().select(
        "fork_id", "path", F.lit(0).alias("pos"), F.lit(None).alias("dep"), F.lit("start").alias("kind"),
        F.struct(F.lit(0).alias("pos"), F.col("path").alias("old_path")).alias("id"),
    )
    dep_type = departures.schema["dep"].dataType
    rows = (
        departures.withColumn("id", F.lit(None).cast(dep_type))
        .unionByName(arrivals.withColumn("dep", F.lit(None).cast(dep_type)))
        .unionByName(starts.withColumn("dep", F.lit(None).cast(dep_type)))
    )
    nearest = running_min(rows, ["fork_id", "path"], [F.col("pos").desc()], {"next_dep": F.col("dep")})
    links = nearest.filter(F.col("kind").isNotNull()).select("fork_id", "kind", "path", "id", F.col("next_dep").alias("nxt"))
    ev = events.select("fork_id", ev_id.alias("id"), F.struct("new_path", "sha").alias("tail"))
    nodes = links.filter(F.col("kind") == "event").join(ev, ["fork_id", "id"]).select(
        "fork_id", "id", "nxt", "tail", F.lit(1).cast("bigint").alias("n")
    )
    chains = _follow(nodes)
    heads = links.filter((F.col("kind") == "start") & F.col("nxt").isNotNull()).select(
        "fork_id", F.col("path").alias("watched_path"), F.col("nxt").alias("id")
    )
    return heads.join(chains.select("fork_id", "id", "tail", "n"), ["fork_id", "id"]).select(
        "fork_id",
        "watched_path",
        F.col("tail.new_path").alias("current_path"),
        F.col("n").cast("int").alias("n_renames"),
        F.col("tail.sha").alias("last_sha"),
    )


def first_tag_containing(index: ReachIndex, hits: DataFrame, tags: DataFrame, commits: DataFrame) -> DataFrame:
    """(fork_id, sha, tag_name, tag_sha): the oldest tag whose tip reaches each hit.

    ``hits`` (fork_id, repo_id, sha); ``tags`` (repo_id, name, sha).  Oldest
    is the least (tip commit_ts, tip sha, name).  Instead of pairing hits
    with tags, the best tag is aggregated per segment: a tag reaches every
    commit of the segments beyond its own (one min per segment), and commits
    of its own segment at or below its rank (a running min down the
    segment).  A hit takes the better of the two.
    """
    m = index.members.select("repo_id", "sha", "seg", "rank")
    key = F.struct(F.col("ts"), F.col("tip"), F.col("name"))
    t = (
        tags.select("repo_id", "name", F.col("sha").alias("tip")).distinct()
        .join(commits.select("repo_id", F.col("sha").alias("tip"), F.col("commit_ts").alias("ts")), ["repo_id", "tip"])
        .join(m.withColumnRenamed("sha", "tip"), ["repo_id", "tip"])
        .select("repo_id", "seg", "rank", key.alias("k"))
    )
    whole = (
        index.beyond(t.select("repo_id", "seg")).select("repo_id", "seg", "anc")
        .join(t.select("repo_id", "seg", "k"), ["repo_id", "seg"])
        .groupBy("repo_id", F.col("anc").alias("seg"))
        .agg(F.min("k").alias("k_whole"))
    )
    h = hits.select("fork_id", "repo_id", "sha").join(m, ["repo_id", "sha"])
    k_type = t.schema["k"].dataType
    rows = t.select("repo_id", "seg", "rank", "k", F.lit(0).alias("is_hit"), F.lit(None).cast("bigint").alias("fork_id"), F.lit(None).cast("string").alias("sha")).unionByName(
        h.select("repo_id", "seg", "rank", F.lit(None).cast(k_type).alias("k"), F.lit(1).alias("is_hit"), "fork_id", "sha")
    )
    same = running_min(rows, ["repo_id", "seg"], [F.col("rank").desc(), F.col("is_hit")], {"k_same": F.col("k")})
    best = (
        same.filter(F.col("is_hit") == 1)
        .join(whole, ["repo_id", "seg"], "left")
        .select("fork_id", "sha", F.least("k_same", "k_whole").alias("k"))
    )
    return hits.select("fork_id", "sha").join(best, ["fork_id", "sha"], "left").select(
        "fork_id", "sha", F.col("k.name").alias("tag_name"), F.col("k.tip").alias("tag_sha")
    )
