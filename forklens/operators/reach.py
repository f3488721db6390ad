"""Reachability over commit graphs, by bands of history.

A walk over parent edges needs one Spark round per level of history, and a
history can be hundreds of thousands of commits deep.  Instead the graph is
indexed once:

1. **Bands.**  A repository's commits are numbered by time and cut into bands
   of ``BAND`` commits.  Each band is indexed in its own task, so a task's
   work is bounded however large the repository is.
2. **Segments.**  An edge child -> parent is a *link* when the child has
   exactly one exported parent and the parent exactly one exported child.
   Links within a band chain commits into linear segments.  A commit's
   ``seg`` is the segment's oldest commit (its base) and ``rank`` is its
   distance to that base.
3. **Closure of a band.**  Every other edge leaves a segment at its base and
   enters another at its top, so reaching a commit means reaching the prefix
   of its segment with rank <= its rank, plus *whole* segments beyond the
   base.  Pairs of segments that reach each other inside their band are
   stored, with the longest path between them.  Their number grows with the
   number of bands, not with the square of the history.

4. **Leaps.**  The segments entered from another band are few.  They form a
   graph of their own, which is indexed in the same way and tells, for every
   edge between bands, which of them lie anywhere beyond it.

Only the commits asked about are followed, all of them at once: inside their
band, over the leaps, and inside the bands entered.  So the closure is read
twice, however many bands there are.  Time only decides the bands.  Where it
says so little that most commits are entered from other bands, the walk goes
from band to band in rounds instead.  A cycle of parents raises an error.

Ancestor sets are answered as (segment, rank bound) rows and set algebra
(pending = upstream minus fork) happens on bounds, before any commit-level
expansion.  Counts never expand at all.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.operators.ordering import number_within
from forklens.session import cut_lineage
from forklens.sources.tables import known_edges

BAND = 1024
RANK_BUCKET = 1024
CYCLE = "commits form a cycle of parents: the history is not a DAG"

# The grouped pandas step runs in Python workers.  Pickling this module's
# functions by value lets executors run it without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAND_SCHEMA = (
    "repo_id bigint, part string, sha string, seg string, rank bigint, seg_len bigint, "
    "anc string, anc_len bigint, w bigint"
)


def index_band(rows: pd.DataFrame) -> pd.DataFrame:
    """Segments, steps and closure of one band of a repository's graph.

    ``rows`` holds the band's commits (parent_sha null) and the edges inside
    it.  Output rows have part 'm' (member), 's' (segment step) or 'c'
    (closure pair).
    """
    repo = int(rows["repo_id"].iloc[0])
    edges = rows[rows["parent_sha"].notna()]
    nodes = rows["sha"][rows["parent_sha"].isna()].tolist()
    is_link = edges["link"].astype(bool)
    link = dict(zip(edges["sha"][is_link], edges["parent_sha"][is_link]))
    has_link_child = set(link.values())
    seg: dict[str, str] = {}
    rank: dict[str, int] = {}
    length: dict[str, int] = {}
    for top in nodes:
        if top in has_link_child:
            continue
        chain = [top]
        while chain[-1] in link:
            chain.append(link[chain[-1]])
        base = chain[-1]
        length[base] = len(chain)
        for i, c in enumerate(chain):
            seg[c] = base
            rank[c] = len(chain) - 1 - i
    if len(seg) < len(nodes):
        raise ValueError(CYCLE)
    steps: dict[str, set[str]] = {}
    for c, p in zip(edges["sha"][~is_link], edges["parent_sha"][~is_link]):
        steps.setdefault(seg[c], set()).add(seg[p])
    # Closure in topological order (ancestor segments first), max-plus weights.
    closure: dict[str, dict[str, int]] = {}
    pending = {s: len(t) for s, t in steps.items()}
    users: dict[str, list[str]] = {}
    for s, ts in steps.items():
        for t in ts:
            users.setdefault(t, []).append(s)
    ready = [b for b in length if pending.get(b, 0) == 0]
    while ready:
        t = ready.pop()
        for s in users.get(t, ()):
            acc = closure.setdefault(s, {})
            lt = length[t]
            if acc.get(t, 0) < lt:
                acc[t] = lt
            for a, w in closure.get(t, {}).items():
                if acc.get(a, 0) < w + lt:
                    acc[a] = w + lt
            pending[s] -= 1
            if pending[s] == 0:
                ready.append(s)
    if any(pending.values()):
        raise ValueError(CYCLE)
    out = [(repo, "m", c, seg[c], rank[c], length[seg[c]], None, None, None) for c in seg]
    for s, ts in steps.items():
        out.extend((repo, "s", None, s, None, None, t, length[t], None) for t in ts)
    for s, acc in closure.items():
        out.extend((repo, "c", None, s, None, None, a, length[a], w) for a, w in acc.items())
    return pd.DataFrame(out, columns=["repo_id", "part", "sha", "seg", "rank", "seg_len", "anc", "anc_len", "w"])


@dataclass
class ReachIndex:
    """members(repo_id, sha, seg, rank, seg_len); closure(repo_id, seg, anc, anc_len, w)
    within bands; steps(repo_id, seg, anc): segment edges (a base's parent opens segment
    anc); across(repo_id, seg, anc, anc_len): those between bands; leaps: the same columns, for each
    seg with such an edge all segments beyond it that are entered from another band.

    ``rounds`` is the largest number of edges between bands on any path, ``hops`` that of leaps.
    """

    members: DataFrame
    closure: DataFrame
    steps: DataFrame
    across: DataFrame
    rounds: int
    leaps: DataFrame
    hops: int

    @classmethod
    def build(cls, commits: DataFrame, commit_parents: DataFrame, band: int = BAND) -> "ReachIndex":
        """Index a history, ``band`` commits of a repository in a task."""
        times = commits.groupBy("repo_id", "sha").agg(F.min("commit_ts").alias("ts"))
        place = F.floor((F.col("pos") - 1) / band).cast("int")
        banded = cut_lineage(number_within(times, ["repo_id"], ["ts", "sha"]).select("repo_id", "sha", place.alias("band")))
        edges = cut_lineage(known_edges(commit_parents, commits))
        n_parents = edges.groupBy("repo_id", "sha").agg(F.count(F.lit(1)).alias("np"))
        n_children = edges.groupBy("repo_id", "parent_sha").agg(F.count(F.lit(1)).alias("nc"))
        edges = cut_lineage(
            edges.join(banded.join(n_parents, ["repo_id", "sha"]), ["repo_id", "sha"])
            .join(
                banded.select("repo_id", F.col("sha").alias("parent_sha"), F.col("band").alias("parent_band"))
                .join(n_children, ["repo_id", "parent_sha"]),
                ["repo_id", "parent_sha"],
            )
            .select("repo_id", "band", "parent_band", "sha", "parent_sha", ((F.col("np") == 1) & (F.col("nc") == 1)).alias("link"))
        )
        inside = edges.filter("band = parent_band").drop("parent_band")
        rows = banded.select("*", F.lit(None).cast("string").alias("parent_sha"), F.lit(False).alias("link")).unionByName(inside)
        built = cut_lineage(rows.groupBy("repo_id", "band").applyInPandas(index_band, BAND_SCHEMA))
        members = built.filter("part = 'm'").select("repo_id", "sha", "seg", "rank", "seg_len")
        closure = built.filter("part = 'c'").select("repo_id", "seg", "anc", "anc_len", "w")

        parents = members.select("repo_id", F.col("sha").alias("parent_sha"), F.col("seg").alias("anc"), F.col("seg_len").alias("anc_len"))
        across = cut_lineage(
            edges.filter("band <> parent_band")
            .join(members.select("repo_id", "sha", "seg"), ["repo_id", "sha"])
            .join(parents, ["repo_id", "parent_sha"])
            .select("repo_id", "seg", "anc", "anc_len", "parent_band", (F.col("band") < F.col("parent_band")).alias("up"))
            .distinct()
        )
        steps = built.filter("part = 's'").select("repo_id", "seg", "anc").unionByName(across.select("repo_id", "seg", "anc"))
        falls = banded.agg(F.max("band")).first()[0] or 0
        up = across.filter("up")
        n_up = up.count() if falls else 0
        # A path takes each edge against the clock once at most, and falls through the bands after it.
        rounds = falls * (n_up + 1) + n_up
        entries = across.select("repo_id", F.col("anc").alias("sha"), F.col("parent_band").alias("commit_ts")).distinct()
        across = across.drop("parent_band", "up")
        if falls and 2 * entries.count() <= banded.count():
            return cls(members, closure, steps, across, rounds, cls._leaps(entries, closure, across, band), 1)
        index = cls(members, closure, steps, across, rounds, across, rounds)
        if n_up:
            # A cycle over several bands has an edge against the clock whose parent reaches its child.
            back = index.beyond(up.select("repo_id", F.col("anc").alias("seg")))
            ends = up.select("repo_id", F.col("anc").alias("seg"), F.col("seg").alias("anc"))
            if not back.join(ends, ["repo_id", "seg", "anc"], "left_semi").isEmpty():
                raise ValueError(CYCLE)
        return index

    @classmethod
    def _leaps(cls, entries: DataFrame, closure: DataFrame, across: DataFrame, band: int) -> DataFrame:
        """(repo_id, seg, anc, anc_len): the ``entries`` (repo_id, sha, commit_ts) that each edge of ``across`` leads to in the end.

        A cycle over several bands is a cycle of entries too, and raises an error.
        """
        own = entries.select("repo_id", F.col("sha").alias("seg"))
        reached = own.join(closure.select("repo_id", "seg", "anc"), ["repo_id", "seg"]).unionByName(own.withColumn("anc", F.col("seg")))
        edges = _follow(reached, across).select("repo_id", F.col("seg").alias("sha"), F.col("anc").alias("parent_sha")).distinct()
        graph = cls.build(cut_lineage(entries), cut_lineage(edges), band)
        pairs = graph.ancestors(entries.select("repo_id", "sha", F.col("sha").alias("entry")))
        beyond = pairs.select("repo_id", F.col("entry").alias("seg"), F.col("sha").alias("anc")).distinct()
        lengths = across.select("repo_id", "anc", "anc_len").distinct()
        return cut_lineage(_follow(across, beyond.join(lengths, ["repo_id", "anc"])).distinct())

    def beyond(self, starts: DataFrame, up: bool = False) -> DataFrame:
        """(repo_id, seg, anc, anc_len): the whole segments that the base of each ``seg``
        of ``starts`` (repo_id, seg) reaches.  Other segments may be listed too.

        With ``up``, ``anc`` are the segments whose base reaches all of ``seg`` instead, and anc_len is 0.
        """
        inside, across = self.closure.select("repo_id", "seg", "anc", "anc_len"), self.leaps
        if up:
            turned = ["repo_id", F.col("anc").alias("seg"), F.col("seg").alias("anc"), F.lit(0).cast("bigint").alias("anc_len")]
            inside, across = inside.select(*turned), across.select(*turned).distinct()
        if not self.rounds:  # one band each: the stored pairs are all
            return inside
        pair = ["repo_id", "seg", "anc"]
        starts = cut_lineage(starts.select("repo_id", "seg").distinct())
        found = cut_lineage(starts.join(inside, ["repo_id", "seg"]))
        newest = found.select(pair).unionByName(starts.withColumn("anc", F.col("seg")))
        for n in range(self.hops):
            entered = _follow(newest, across).distinct()
            new = entered.unionByName(_follow(entered, inside)).distinct().join(found, pair, "left_anti")
            newest = cut_lineage(new)
            if newest.isEmpty():
                break
            found = found.unionByName(newest)
            if n % 8 == 7:  # keep the number of partitions level
                found = cut_lineage(found.repartition("repo_id", "seg"))
        return found

    # -- ancestor sets as segment bounds ---------------------------------
    def bounds(self, sources: DataFrame, sha_col: str = "sha") -> DataFrame:
        """Ancestor sets of ``sources`` as (.., repo_id, seg, hi) rows.

        Every column of ``sources`` but ``sha_col`` is carried as a key.  The
        ancestors of a source are the commits of each listed segment with
        rank <= hi.  Sources whose commit is not exported give no rows.
        """
        keys = [c for c in sources.columns if c != sha_col]
        own = sources.join(
            self.members.select(
                "repo_id", F.col("sha").alias(sha_col), "seg", F.col("rank").alias("hi")
            ),
            ["repo_id", sha_col],
        ).select(*keys, "seg", "hi")
        beyond = own.join(self.beyond(own), ["repo_id", "seg"]).select(*keys, F.col("anc").alias("seg"), (F.col("anc_len") - 1).alias("hi"))
        return own.unionByName(beyond)

    def expand(self, bounds: DataFrame, lo_col: str | None = None, attributes: DataFrame | None = None) -> DataFrame:
        """Commits of (.., repo_id, seg, hi[, lo]) bound rows: lo < rank <= hi.

        With ``attributes`` (repo_id, sha, ..), these columns of the commits are given instead of their sha.

        A rank range inside a long segment is a range join.  Ranks are cut
        into buckets of RANK_BUCKET; each bound lists the buckets it spans
        and meets only the members of those buckets, so the work follows the
        output size (plus one bucket per end), not the segment length times
        the number of bounds.
        """
        keys = [c for c in bounds.columns if c not in ("seg", "hi", lo_col)]
        lo = F.col(lo_col) if lo_col is not None else F.lit(-1)
        first = F.floor((lo + 1) / RANK_BUCKET).cast("bigint")
        last = F.floor(F.col("hi") / RANK_BUCKET).cast("bigint")
        spans = bounds.select("*", lo.alias("_lo"), F.explode(F.sequence(first, last)).alias("_bucket"))
        members, given = self.members, ["sha"]
        if attributes is not None:
            members, given = members.join(attributes, ["repo_id", "sha"]), [c for c in attributes.columns if c not in ("repo_id", "sha")]
        members = members.select("repo_id", "seg", *given, "rank", F.floor(F.col("rank") / RANK_BUCKET).cast("bigint").alias("_bucket"))
        joined = spans.join(members, ["repo_id", "seg", "_bucket"])
        cond = (F.col("rank") <= F.col("hi")) & (F.col("rank") > F.col("_lo"))
        return joined.filter(cond).select(*keys, *given)

    def ancestors(self, sources: DataFrame, sha_col: str = "sha") -> DataFrame:
        """(.., repo_id, ancestor sha) for every source, the source included."""
        return self.expand(self.bounds(sources, sha_col))

    # -- set algebra on bounds ---------------------------------------------
    @staticmethod
    def minus(plus: DataFrame, minus: DataFrame, keys: list[str]) -> DataFrame:
        """Bounds of plus-set minus minus-set: rows (keys, repo_id, seg, hi, lo)."""
        sub = minus.select(*keys, "repo_id", "seg", F.col("hi").alias("lo"))
        return (
            plus.join(sub, [*keys, "repo_id", "seg"], "left")
            .withColumn("lo", F.coalesce(F.col("lo"), F.lit(-1)))
            .filter(F.col("hi") > F.col("lo"))
        )

    @staticmethod
    def intersect(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
        """Bounds of the intersection of two ancestor sets."""
        other = b.select(*keys, "repo_id", "seg", F.col("hi").alias("hi_b"))
        return a.join(other, [*keys, "repo_id", "seg"]).select(
            *keys, "repo_id", "seg", F.least("hi", "hi_b").alias("hi")
        )

    @staticmethod
    def count(bounds: DataFrame, keys: list[str], lo_col: str | None = None) -> DataFrame:
        """Commits per key, straight from bounds (no expansion)."""
        lo = F.col(lo_col) if lo_col else F.lit(-1)
        return bounds.groupBy(*keys).agg(F.sum(F.col("hi") - lo).cast("bigint").alias("n"))

    # -- pairwise questions --------------------------------------------------
    def reaches(self, pairs: DataFrame, src: str, dst: str, out: str = "reaches", up: bool = False) -> DataFrame:
        """Add ``out``: commit ``src`` reaches commit ``dst`` (a commit reaches itself).

        False when either commit is not exported.  Answered by lookups on the
        index, with no ancestor expansion.  ``up`` walks from ``dst`` to its descendants, which
        is less work when many commits ask for few.
        """
        m = self.members.select("repo_id", "sha", "seg", "rank")
        s = m.select("repo_id", F.col("sha").alias(src), F.col("seg").alias("_ss"), F.col("rank").alias("_rs"))
        d = m.select("repo_id", F.col("sha").alias(dst), F.col("seg").alias("_sd"), F.col("rank").alias("_rd"))
        joined = pairs.join(s, ["repo_id", src], "left").join(d, ["repo_id", dst], "left")
        start, end = ("_sd", "_ss") if up else ("_ss", "_sd")
        c = self.beyond(joined.filter(F.col(start).isNotNull()).select("repo_id", F.col(start).alias("seg")), up)
        c = c.select("repo_id", F.col("seg").alias(start), F.col("anc").alias(end), F.lit(True).alias("_c"))
        joined = joined.join(c, ["repo_id", "_ss", "_sd"], "left")
        same = (F.col("_ss") == F.col("_sd")) & (F.col("_rd") <= F.col("_rs"))
        result = F.coalesce(same | F.coalesce(F.col("_c"), F.lit(False)), F.lit(False))
        return joined.withColumn(out, result).drop("_ss", "_rs", "_sd", "_rd", "_c")

    def merge_bases(self, pairs: DataFrame, keys: list[str]) -> DataFrame:
        """(keys.., repo_id, base_sha) for every base of each (ours_sha, theirs_sha) pair.

        A base is a common ancestor that is not a parent of another common
        ancestor.  Within a segment only the top of the common prefix can be
        one; it is excluded when the whole segment is common and a common
        segment starts right above it.
        """
        ours = self.bounds(pairs.select(*keys, "repo_id", F.col("ours_sha").alias("sha")))
        theirs = self.bounds(pairs.select(*keys, "repo_id", F.col("theirs_sha").alias("sha")))
        return self.tops(self.intersect(ours, theirs, keys), keys)

    def tops(self, common: DataFrame, keys: list[str]) -> DataFrame:
        """(keys.., repo_id, base_sha): the commits that are no parent of another, of each set in
        ``common`` (keys.., repo_id, seg, hi).  The sets must hold all ancestors of their commits."""
        lengths = self.members.select("repo_id", "seg", "seg_len").distinct()
        above = common.select(*keys, "repo_id", F.col("seg").alias("child")).join(
            self.steps.select("repo_id", F.col("seg").alias("child"), F.col("anc").alias("seg")),
            ["repo_id", "child"],
        ).select(*keys, "repo_id", "seg").distinct()
        cand = common.join(lengths, ["repo_id", "seg"])
        covered = cand.filter(F.col("hi") == F.col("seg_len") - 1).join(above, [*keys, "repo_id", "seg"], "left_semi")
        bases = cand.join(covered.select(*keys, "repo_id", "seg"), [*keys, "repo_id", "seg"], "left_anti")
        return bases.join(
            self.members.select("repo_id", "seg", F.col("rank").alias("hi"), F.col("sha").alias("base_sha")),
            ["repo_id", "seg", "hi"],
        ).select(*keys, "repo_id", "base_sha")

    def generations(self) -> DataFrame:
        """(repo_id, sha, generation): longest parent chain, the commit included."""
        below = self.closure.groupBy("repo_id", "seg").agg(F.max("w").alias("h"))
        heights = self.members.select("repo_id", "seg").distinct().join(below, ["repo_id", "seg"], "left").fillna(0, "h")
        if self.rounds:
            heights = cut_lineage(heights)
        raised = heights
        for _ in range(self.rounds):
            # Paths over an edge between bands to a segment whose height is new, then those that lead there.
            ends = raised.select("repo_id", F.col("seg").alias("anc"), "h")
            lifted = (
                self.across.join(ends, ["repo_id", "anc"])
                .groupBy("repo_id", "seg").agg(F.max(F.col("anc_len") + F.col("h")).alias("h"))
            )
            carried = self.closure.join(lifted.withColumnRenamed("seg", "anc"), ["repo_id", "anc"])
            paths = lifted.unionByName(carried.select("repo_id", "seg", (F.col("w") + F.col("h")).alias("h")))
            best = paths.groupBy("repo_id", "seg").agg(F.max("h").alias("best"))
            raised = cut_lineage(
                heights.join(best, ["repo_id", "seg"]).filter("best > h").select("repo_id", "seg", F.col("best").alias("h"))
            )
            if raised.isEmpty():
                break
            heights = cut_lineage(heights.unionByName(raised).groupBy("repo_id", "seg").agg(F.max("h").alias("h")))
        return self.members.join(heights, ["repo_id", "seg"]).select(
            "repo_id", "sha", (F.col("rank") + 1 + F.col("h")).cast("bigint").alias("generation")
        )


def _follow(pairs: DataFrame, steps: DataFrame) -> DataFrame:
    """(repo_id, seg, anc, anc_len): each pair (seg, anc) led on by the ``steps`` from anc."""
    middle = pairs.select("repo_id", "seg", F.col("anc").alias("mid"))
    return middle.join(steps.withColumnRenamed("seg", "mid"), ["repo_id", "mid"]).select("repo_id", "seg", "anc", "anc_len")
