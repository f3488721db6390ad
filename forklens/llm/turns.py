"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation alternates user and assistant turns, ends with an
assistant turn and may begin with a system turn; it may also be empty.  Each
row is kept, given another role or deleted, and empty turns are inserted, at
the least total cost.  The edits are found by iterative deepening: a depth-first
search tries them in the order of their letters under a cost bound, remembers
which states failed and with how much budget left, and starts again under the next
bound if nothing was accepted.  The first accepted path is the cheapest and, among
equals, the least in ASCII order.

A conversation is cut into pieces of PIECE rows, so no task searches or holds a
whole long one.  Each piece is searched for every pair of expectations at its
ends, and the costs of these ways alone tell which of them make up the cheapest
whole.  That is exact: what may follow depends only on what is expected next, and of two
ways of equal cost neither begins with the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.operators.ordering import number_within
from forklens.session import cut_lineage

PIECE = 64

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_OFF = 1  # added for each cut-off row that is not deleted

# What is expected next: anything that can begin a conversation, the user turn after a
# system turn, an assistant turn, or another user turn.
BEGIN, FIRST_USER, ASSISTANT, NEXT_USER = range(4)
FOLLOWS = {
    (BEGIN, "s"): FIRST_USER, (BEGIN, "u"): ASSISTANT, (FIRST_USER, "u"): ASSISTANT,
    (NEXT_USER, "u"): ASSISTANT, (ASSISTANT, "a"): NEXT_USER,
}
COMPLETE = (BEGIN, NEXT_USER)
NEEDED = {BEGIN: "u", FIRST_USER: "u", NEXT_USER: "u", ASSISTANT: "a"}
LEGAL_PAIRS = ("su", "ua", "au")
# Later rows can make up for any other end of a piece at this cost: a deleted system turn and an inserted turn.
MAKES_UP = COSTS[DELETE] + COSTS[INSERT]


def least_costs(initials: str, faults: str) -> list[int]:
    """A lower bound of the cost from each row on: faults, and neighbours of which one must change or be parted."""
    n = len(initials)
    fixed, pairs = [0] * (n + 1), [0] * (n + 2)
    for i in range(n - 1, -1, -1):
        fixed[i] = fixed[i + 1] + {"b": COSTS[DELETE], "d": COSTS[DELETE], "t": CUT_OFF}.get(faults[i], 0)
        clash = i + 1 < n and not set(faults[i : i + 2]) & set("bd") and initials[i : i + 2] not in LEGAL_PAIRS
        pairs[i] = max(pairs[i + 1], 1 + pairs[i + 2]) if clash else pairs[i + 1]
    return [f + 2 * p for f, p in zip(fixed, pairs, strict=False)]


def search(
    initials: str, faults: str, entry: int, exits: tuple[int, ...], last: bool, low: int = 0, high: int | None = None
) -> tuple[int, str, int] | None:
    """(cost, edits, exit) of the cheapest way through a run of rows that costs at most ``high``.

    ``initials`` holds each row's role initial and ``faults`` its fault, as in :func:`with_faults`.
    Only the ``last`` run of a conversation may end with inserted turns.  ``low`` is a known lower bound.
    """
    n = len(initials)
    least = least_costs(initials, faults)

    def steps(at: int, expected: int) -> Iterator[tuple[str, int, int, int]]:
        """(edit, its cost, next row, what is expected then), in the order of the letters."""
        needed = FOLLOWS[expected, NEEDED[expected]]
        extra = CUT_OFF if at < n and faults[at] == "t" else 0
        if at < n:
            yield DELETE, COSTS[DELETE], at + 1, expected
        if at < n or last:
            yield INSERT, COSTS[INSERT], at, needed
        if at < n and faults[at] not in "bd":
            if (expected, initials[at]) in FOLLOWS:
                yield KEEP, COSTS[KEEP] + extra, at + 1, FOLLOWS[expected, initials[at]]
            yield REROLE, COSTS[REROLE] + extra, at + 1, needed

    if high is None:  # deleting every row and answering what is open always suffices
        high = COSTS[DELETE] * n + 2 * COSTS[INSERT]
    bound = max(low, least[0])
    while bound <= high:
        failed: dict[tuple[int, int], int] = {}  # budget with which each state was left without success
        beyond = high + 1  # the least estimate above the bound
        path = [("", 0, 0, entry)]  # edit, cost up to here, next row, what is expected then
        trail = [steps(0, entry)]
        while trail:
            _, spent, at, expected = path[-1]
            step = next(trail[-1], None)
            if step is None:
                failed[at, expected] = bound - spent
                trail.pop()
                path.pop()
                continue
            edit, cost, to, then = step
            spent += cost
            if spent + least[to] > bound:
                beyond = min(beyond, spent + least[to])
            elif failed.get((to, then), -1) < bound - spent:
                path.append((edit, spent, to, then))
                if to == n and then in exits:
                    return spent, "".join(p[0] for p in path), then
                trail.append(steps(to, then))
        bound = beyond
    return None


def new_roles(initials: str, edits: str, entry: int) -> str:
    """For each edit the initial of the role it gives, or ``-`` where the row's own role stays."""
    out, at, expected = [], 0, entry
    for edit in edits:
        given = NEEDED[expected] if edit in (INSERT, REROLE) else "-"
        if edit != DELETE:
            expected = FOLLOWS[expected, initials[at] if edit == KEEP else given]
        at += edit != INSERT
        out.append(given)
    return "".join(out)


@lru_cache(maxsize=1 << 14)
def ways(initials: str, faults: str, first: bool, last: bool) -> list[dict]:
    """The cheapest way through a piece for each pair of ends that can matter, ordered by entry and edits."""
    found = []
    for entry in (BEGIN,) if first else range(4):
        best = search(initials, faults, entry, COMPLETE if last else tuple(range(4)), last)
        others = () if last else [
            search(initials, faults, entry, (e,), last, best[0], best[0] + MAKES_UP) for e in range(4) if e != best[2]
        ]
        found += [(entry, edits, cost, end) for cost, edits, end in filter(None, (best, *others))]
    return [
        {"entry": entry, "exit": end, "cost": cost, "edits": edits, "roles": new_roles(initials, edits, entry)}
        for entry, edits, cost, end in sorted(found)
    ]


def cheapest(pieces: list[list[dict]]) -> list[int]:
    """Which way to take through each piece of a conversation, chosen by the ways' ends and costs."""
    ahead = [dict.fromkeys(range(4), 0)]  # the cost from each piece's beginning on, by what is expected there
    for found in reversed(pieces):
        best: dict[int, int] = {}
        for w in found:
            if w["exit"] in ahead[-1]:
                best[w["entry"]] = min(best.get(w["entry"], 1 << 62), w["cost"] + ahead[-1][w["exit"]])
        ahead.append(best)
    ahead.reverse()
    taken, expected = [], BEGIN
    for found, here, after in zip(pieces, ahead, ahead[1:], strict=False):
        # Ways are in the order of their edits, so the first of the cheapest is the least.
        i = next(
            i for i, w in enumerate(found)
            if w["entry"] == expected and w["exit"] in after and w["cost"] + after[w["exit"]] == here[expected]
        )
        taken.append(i)
        expected = found[i]["exit"]
    return taken


def with_faults(turns: DataFrame) -> DataFrame:
    """The rows of ``turns`` (conv_id, turn, role, text) with ``place``, from 1 in each conversation, and ``fault``.

    Rows follow ``turn``, nulls first, and equal turns the order of the input.  The
    first fault that applies counts: ``b`` for a text without a visible character, ``d`` for a role and
    text seen earlier in the conversation, ``t`` for a text whose last visible character is not
    ``.``, ``!`` or ``?``; otherwise ``-``.  Null roles and texts are empty.  Other columns are left out.
    ``key`` holds the conv_id so that a null one groups and joins like any other.
    """
    rows = turns.select(
        F.struct("conv_id").alias("key"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    said = F.sha2(F.concat_ws("\n", F.length("role"), "role", "text").cast("binary"), 256)
    placed = number_within(rows.withColumn("said", said), ["key"], ["turn", "row"], "place")
    earliest = placed.groupBy("key", "said").agg(F.min("place").alias("earliest"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b")
        .when(F.col("place") > F.col("earliest"), "d")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t")
        .otherwise("-")
    )
    return placed.join(earliest, ["key", "said"]).select("key", "turn", "place", "role", "text", fault.alias("fault"))


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row each, from ``turns`` (conv_id, turn, role, text).

    Returns conv_id, piece and step (which order the edits of a conversation), edit (``D``elete,
    ``I``nsert, ``K``eep or ``R``erole), cost, role and text after the edit, and the row's own turn, old_role and
    fault (see :func:`with_faults`), which are null for an inserted turn.  Without
    the deleted rows this is the repaired conversation.  Rows with a null
    conv_id form one conversation.  An empty table gives an empty one.
    """
    way = "array<struct<entry:int,exit:int,cost:bigint,edits:string,roles:string>>"

    @F.pandas_udf(way)
    def through(initials: pd.Series, faults: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([ways(*x) for x in zip(initials, faults, first, last, strict=True)])

    @F.pandas_udf("array<int>")
    def choose(pieces: pd.Series) -> pd.Series:
        return pd.Series([cheapest([p["ways"] for p in conversation]) for conversation in pieces])

    rows = with_faults(turns)
    piece = F.floor((F.col("place") - 1) / PIECE)
    ends = rows.groupBy("key").agg(F.max(piece).alias("final"))
    row = F.struct("place", "turn", "role", "text", "fault")
    pieces = rows.groupBy("key", piece.alias("piece")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    initial = F.transform("rows", lambda r: F.rpad(F.substring(r["role"], 1, 1), 1, " "))
    pieces = pieces.join(ends, "key").select(
        "key", "piece", "rows", "final",
        through(
            F.array_join(initial, ""), F.array_join(F.transform("rows", lambda r: r["fault"]), ""),
            F.col("piece") == 0, F.col("piece") == F.col("final"),
        ).alias("ways"),
    )
    pieces = cut_lineage(pieces)
    # A conversation of one piece has one way; only longer ones have a choice.
    bare = F.struct("piece", F.transform("ways", lambda w: F.struct(w["entry"].alias("entry"), w["exit"].alias("exit"), w["cost"].alias("cost"))).alias("ways"))
    chosen = pieces.where("final > 0").groupBy("key").agg(choose(F.sort_array(F.collect_list(bare))).alias("taken"))
    chosen = chosen.select("key", F.posexplode("taken").alias("piece", "way"))
    taken = pieces.join(chosen, ["key", "piece"], "left").select(
        "key", "piece", "rows", F.get("ways", F.coalesce("way", F.lit(0))).alias("w")
    )
    edits = taken.select("key", "piece", "rows", "w", F.explode(F.sequence(F.lit(1), F.length("w.edits"))).alias("step"))
    spot = F.length(F.replace(F.substring("w.edits", F.lit(1), F.col("step")), F.lit(INSERT), F.lit("")))
    edits = edits.select(
        "key", "piece", "step",
        F.substring("w.edits", F.col("step"), F.lit(1)).alias("edit"),
        F.substring("w.roles", F.col("step"), F.lit(1)).alias("given"),
        F.get("rows", spot - 1).alias("row"),
    )
    own = F.when(F.col("edit") != INSERT, F.col("row"))
    cost = F.element_at(F.create_map(*[F.lit(x) for pair in COSTS.items() for x in pair]), F.col("edit"))
    cut_off = (own["fault"] == "t") & (F.col("edit") != DELETE)
    return edits.select(
        "key.conv_id", "piece", "step", "edit",
        (cost + F.when(cut_off, CUT_OFF).otherwise(0)).cast("bigint").alias("cost"),
        F.when(F.col("given") == "u", "user").when(F.col("given") == "a", "assistant").otherwise(own["role"]).alias("role"),
        F.coalesce(own["text"], F.lit("")).alias("text"),
        own["turn"].alias("turn"), own["role"].alias("old_role"), own["fault"].alias("fault"),
    )


class Summary:
    """What was wrong with one conversation and what became of it, gathered edit by edit."""

    def __init__(self, conv_id):
        self.conv_id, self.cost, self.edits, self.illegal = conv_id, 0, [], 0
        self.faults = {"b": 0, "d": 0, "t": 0, "-": 0}
        self.first = self.latest = None
        self.turns, self.before = 0, None
        self.digest, self.between = sha256(), b""

    def add(self, edit, cost, role, text, turn, old_role, fault) -> None:
        self.edits.append(edit)
        self.cost += cost
        if edit != DELETE:
            self.digest.update(self.between + f"{role}:{text}".encode())
            self.between = b"\n"
        if edit == INSERT:
            return
        self.faults[fault] += 1
        if self.before is not None and self.before[:1] + old_role[:1] not in LEGAL_PAIRS:
            self.illegal += 1
        self.before = old_role
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.turns if self.turns else 0
        return (
            self.conv_id, gaps, self.faults["b"], self.faults["d"], self.faults["t"], self.illegal, self.cost,
            "".join(self.edits), self.digest.hexdigest(),
        )


def summaries(repaired: DataFrame) -> DataFrame:
    """One row per conversation from the result of :func:`repair`.

    Returns conv_id, gaps (missing turn numbers between the least and the greatest), the rows that are blank,
    duplicate and truncated, illegal (neighbours whose roles cannot follow each other), cost, audit
    (the edits' letters) and repaired_sha256 (digest of ``role:text`` of the repaired turns, one a line).
    Rows stream through in order; only the letters of one conversation are held at a time.
    """
    schema = (
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
        "cost bigint, audit string, repaired_sha256 string"
    )
    names = [part.split()[0] for part in schema.split(", ")]

    def to_batch(done: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names=names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = Summary(conv_id)
                current.add(*edit)
            yield to_batch(done)
        if current:
            yield to_batch([current.row()])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "step")
    columns = ["edit", "cost", "role", "text", "turn", "old_role", "fault"]
    # The sort columns stay out of the way of Python, but not of the sort.
    return ordered.select(F.col("conv_id").cast("bigint").alias("conv_id"), *columns).mapInArrow(gather, schema)
