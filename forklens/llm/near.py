"""Near-duplicate documents by an exact n-gram Jaccard join.

A document's set holds its distinct word n-grams.  Two documents link when
their sets' Jaccard similarity reaches the threshold; linked documents form a component.

All sets share one order of n-grams, those that many documents hold last.
Similar sets must then have one of their first few n-grams in common, so only
these prefixes are joined.  Equal sets are joined once, as one class.

Candidates are met in two stages.  First a few classes of each group that shares an n-gram are
compared with the others, then all that are left; there, classes that are
already in one component are not compared.  So a large group of copies
costs about as many comparisons as it has members, yet no link between
components is missed.

The prefixes of the classes to compare with one class are kept in a trie.  It is walked with that
class's prefix, so shared beginnings are counted once, and a subtree is left as soon
as the n-grams that remain cannot reach the threshold.  What is left is
verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forklens.llm.bits import bit_table, holds
from forklens.llm.components import components
from forklens.llm.words import BETWEEN_SPACES, mix, words
from forklens.session import cut_lineage

COMMON = 65_536  # n-grams whose frequency decides their place in the order
TABLE_BITS = 24  # 2 MB
#: In the first stage, one class of each group is compared with its others, and about PIVOTS more of those larger than LARGE.
PIVOTS, LARGE = 8, 64


@dataclass
class Sets:
    """Distinct n-gram hashes of consecutive texts, each text's in ascending order.

    Hashes have 52 bits, at the upper end.  Texts with equal words have equal ``keys``.
    """

    grams: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.keys)), self.sizes())


def shingle_sets(column: pa.Array, width: int) -> Iterator[Sets]:
    """The n-gram sets of a column of texts, slice by slice.  Fewer words than ``width`` are one n-gram."""
    for _, _, found in words(column, BETWEEN_SPACES):
        hashes, whole = found.shingles(width)
        keys, counts = found.sequence_keys(), np.diff(found.bounds)
        short = np.flatnonzero((counts > 0) & (counts < width))
        owner = np.concatenate([np.repeat(np.arange(len(counts)), counts)[whole], short]).astype(np.uint64)
        grams = np.concatenate([hashes[whole], mix(keys[short])])
        # The text's number above the hash: one sort orders all sets.
        both = np.sort(owner << np.uint64(52) | grams >> np.uint64(12))
        both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
        bounds = np.searchsorted(both, np.arange(len(counts), dtype=np.uint64) << np.uint64(52))
        yield Sets(both << np.uint64(12), np.append(bounds, len(both)), keys.view(np.int64))


def prefix_length(n, percent: int):
    """How many n-grams of a set of ``n``, in the common order, a similar set must meet."""
    return n - (percent * n + 99) // 100 + 1


def _described(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n, k, common) for each document: size and key of its set.

    Once for each batch, ``common`` lists the n-grams that several of its documents hold.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = list(shingle_sets(batch.column("text"), width))
            grams = np.sort(np.concatenate([s.grams for s in sets]))
            first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
            counts = np.diff(np.append(first, len(grams)))
            often = counts >= max(2, batch.num_rows // 2500)
            common = [{"h": h, "n": n} for h, n in zip(grams[first[often]].view(np.int64).tolist(), counts[often].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.concatenate([s.sizes() for s in sets]).astype(np.int64)),
                    pa.array(np.concatenate([s.keys for s in sets])),
                    pa.array([common] + [None] * (batch.num_rows - 1), pa.list_(pa.struct([("h", pa.int64()), ("n", pa.int64())]))),
                ],
                names=["doc_id", "n", "k", "common"],
            )

    return docs.mapInArrow(scan, "doc_id bigint, n bigint, k bigint, common array<struct<h:bigint,n:bigint>>")


def _table_of(hashes: np.ndarray, bits: int = 20) -> np.ndarray:
    table = np.zeros(1 << (bits - 6), np.uint64)
    place = hashes >> np.uint64(64 - bits)
    np.bitwise_or.at(table, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
    return table


def _prefixes(docs: DataFrame, width: int, percent: int, common: np.ndarray, only: np.ndarray | None) -> DataFrame:
    """(h, k, n, at): the prefix n-grams of each set with their place in the common order.

    ``common`` has frequent n-grams, most frequent last.  ``only`` is a bit table of n-grams to keep.
    """
    by_hash = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[by_hash], by_hash + 1, _table_of(common), only))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks, maybe, table = shared.value
        for batch in batches:
            for sets in shingle_sets(batch.column("text"), width):
                owner, grams = sets.owners(), sets.grams
                rank = np.zeros(len(grams), np.int64)
                if len(known):
                    at = np.flatnonzero(holds(maybe, grams))
                    place = np.minimum(np.searchsorted(known, grams[at]), len(known) - 1)
                    rank[at] = np.where(known[place] == grams[at], ranks[place], 0)
                grams = grams[np.argsort(owner << 20 | rank, kind="stable")]
                at = np.arange(len(grams)) - sets.bounds[owner]
                once = np.zeros(len(sets.keys), bool)
                once[np.unique(sets.keys, return_index=True)[1]] = True
                n = sets.sizes()[owner]
                keep = once[owner] & (at < prefix_length(n, percent))
                if table is not None:
                    keep &= holds(table, grams)
                columns = (grams.view(np.int64), sets.keys[owner], n.astype(np.int32), at.astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], names=["h", "k", "n", "at"])

    return docs.mapInArrow(scan, "h bigint, k bigint, n int, at int")


class Trie:
    """Ordered prefixes of sets; each node knows the best that the sets below it can still offer."""

    __slots__ = ("below", "room", "least", "ends")

    def __init__(self):
        self.below: dict[int, Trie] = {}
        self.room = 0  # most n-grams that a set below has left after this one
        self.least = 1 << 60  # size of the smallest set below
        self.ends: list[tuple[int, int]] = []  # (set, size) whose prefix ends here

    def add(self, grams: list[int], places: list[int], size: int, number: int) -> None:
        node = self
        node.least = min(node.least, size)
        for gram, at in zip(grams, places, strict=True):
            node = node.below.setdefault(gram, Trie())
            node.room, node.least = max(node.room, size - at - 1), min(node.least, size)
        node.ends.append((number, size))

    def similar(self, left: dict[int, int], size: int, percent: int) -> Iterator[int]:
        """Sets that may reach the threshold with a set of ``size`` n-grams.

        ``left`` has its prefix: how many n-grams follow each one.  An overlap o reaches the
        threshold t with sizes n and m where (1 + t) * o >= t * (n + m).
        """
        after_prefix = size - prefix_length(size, percent)
        stack = [(self, 0, size)]
        while stack:
            node, overlap, own_room = stack.pop()
            for number, other in node.ends:
                beyond = min(max(after_prefix, other - prefix_length(other, percent)), own_room)
                if overlap and (100 + percent) * (overlap + beyond) >= percent * (size + other):
                    yield number
            for gram, child in node.below.items():
                room = left.get(gram)
                o, r = (overlap, own_room) if room is None else (overlap + 1, room)
                if (100 + percent) * (o + min(r, child.room)) >= percent * (size + child.least):
                    stack.append((child, o, r))


def _trie_join(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that a walk of the trie of b's, with a, leaves."""
    own = prefixes.toDF("a", "a_n", "a_prefix")
    other = prefixes.toDF("b", "b_n", "b_prefix")
    # Sorted, so that the sets to compare with one class come together.
    rows = pairs.join(other, "b").join(own, "a").sortWithinPartitions("a")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, a_n, b_n = (batch.column(x).to_pylist() for x in ("a", "b", "a_n", "b_n"))
            grams, places, offsets = {}, {}, {}
            for side in "ab":
                column = batch.column(f"{side}_prefix")
                flat = column.flatten()
                grams[side], places[side] = flat.field("h").to_pylist(), flat.field("at").to_pylist()
                offsets[side] = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]).tolist()
            kept, i = [], 0
            while i < len(a):
                end, trie = i, Trie()
                while end < len(a) and a[end] == a[i]:
                    s, e = offsets["b"][end : end + 2]
                    trie.add(grams["b"][s:e], places["b"][s:e], b_n[end], end)
                    end += 1
                s, e = offsets["a"][i : i + 2]
                left = {h: a_n[i] - at - 1 for h, at in zip(grams["a"][s:e], places["a"][s:e], strict=True)}
                kept += trie.similar(left, a_n[i], percent)
                i = end
            yield pa.RecordBatch.from_arrays(
                [pa.array([a[i] for i in kept], pa.int64()), pa.array([b[i] for i in kept], pa.int64())], names=["a", "b"]
            )

    return rows.mapInArrow(join, "a bigint, b bigint")


def _whole_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(k, grams) of the documents whose doc_id is in ``wanted``; a few others may come along."""
    table = docs.sparkSession.sparkContext.broadcast(bit_table(wanted.select(F.xxhash64("doc_id").alias("h")), TABLE_BITS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = holds(table.value, batch.column("h").to_numpy().view(np.uint64))
            for sets in shingle_sets(batch.column("text").filter(pa.array(mask)), width):
                grams = pa.ListArray.from_arrays(pa.array(sets.bounds.astype(np.int32)), pa.array(sets.grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(sets.keys), grams], names=["k", "grams"])

    return docs.select("text", F.xxhash64("doc_id").alias("h")).mapInArrow(scan, "k bigint, grams array<bigint>")


def link_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included.  A null text, or one without words, has an empty set and links with
    nothing.  Repeated rows link like any equal texts.  N-grams and sets are compared by
    64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = cut_lineage(_described(texts, width))
    frequent = described.select(F.explode("common").alias("c")).groupBy("c.h").agg(F.sum("c.n").alias("n"))
    common = frequent.orderBy(F.desc("n"), "h").limit(COMMON).toArrow()["h"].to_numpy()[::-1].view(np.uint64)

    # N-grams in the prefixes of several classes.
    shared = (
        _prefixes(texts, width, percent, common, None)
        .groupBy("h").agg(F.min("k").alias("low"), F.max("k").alias("high")).where("low <> high").select("h")
    )
    shared = cut_lineage(shared)
    members = _prefixes(texts, width, percent, common, bit_table(shared, TABLE_BITS)).join(shared, "h").distinct()
    members = cut_lineage(members)
    prefixes = cut_lineage(
        members.groupBy("k").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "h"))).alias("prefix"))
    )
    # Many n-grams are shared by the same classes; one of them stands for all.
    alike = members.groupBy("h").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("k")).alias("x"), F.bit_xor(F.xxhash64("k", F.lit(1))).alias("y")
    )
    groups = alike.groupBy("size", "x", "y").agg(F.min("h").alias("h"), F.count(F.lit(1)).alias("weight"))
    groups = cut_lineage(members.join(groups.select("h", "size", "weight"), "h").select("h", "size", "weight", "k", "n"))

    classes = described.where("n > 0").groupBy("k").agg(F.min("doc_id").alias("doc_id"))
    of_class = _linked_classes(texts, groups, prefixes, classes, width, percent).withColumnRenamed("k", "_k")
    placed = described.join(of_class, described["k"] == of_class["_k"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("component", "k")).alias("component")
    )
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _verified(texts: DataFrame, pairs: DataFrame, prefixes: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that reach the threshold."""
    seen = Observation()
    likely = cut_lineage(_trie_join(pairs, prefixes, percent).observe(seen, F.count(F.lit(1)).alias("pairs")))
    if not seen.get["pairs"]:
        return likely
    ends = likely.select(F.col("a").alias("k")).unionByName(likely.select(F.col("b").alias("k"))).distinct()
    sets = cut_lineage(_whole_sets(texts, classes.join(ends, "k"), width).join(ends, "k").dropDuplicates(["k"]))
    both = likely.join(sets.toDF("a", "a_grams"), "a").join(sets.toDF("b", "b_grams"), "b")
    overlap = F.size(F.array_intersect("a_grams", "b_grams"))
    total = F.size("a_grams") + F.size("b_grams")
    return cut_lineage(both.where((100 + percent) * overlap >= percent * total).select("a", "b"))


def _linked_classes(texts: DataFrame, groups: DataFrame, prefixes: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """(k, component) of each class with links."""
    chance = F.pmod(F.xxhash64("k", F.lit("pivot")), F.lit(1 << 30)) / (1 << 30)
    close = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")

    # A few classes of each group with all others.
    first = groups.groupBy("h").agg(F.min(F.struct(chance.alias("chance"), "k", "n")).alias("p")).select("h", "p.k", "p.n")
    more = groups.where((F.col("size") > LARGE) & (chance < PIVOTS / F.col("size"))).select("h", "k", "n")
    pivots = first.unionByName(more).toDF("h", "a", "a_n")
    others = groups.select("h", F.col("k").alias("b"), F.col("n").alias("b_n"))
    pairs = pivots.join(others, "h").where((F.col("a") != F.col("b")) & close).select("a", "b").distinct()
    known = components(_verified(texts, pairs, prefixes, classes, width, percent))

    # All pairs that are left, from different components.  Such a pair meets in every group that both
    # are in, so the weights add up to the n-grams that their prefixes share.
    labelled = cut_lineage(groups.join(known, "k", "left").withColumn("component", F.coalesce("component", "k")))
    mixed = labelled.groupBy("h").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    active = labelled.join(mixed.select("h"), "h", "left_semi")
    a = active.select("h", "weight", *[F.col(c).alias(f"a_{c}") for c in ("k", "n", "component")])
    b = active.select("h", *[F.col(c).alias(f"b_{c}") for c in ("k", "n", "component")])
    pairs = a.join(b, "h").where((F.col("a_component") != F.col("b_component")) & close & (F.col("a_k") < F.col("b_k")))
    beyond = F.ceil(percent * F.greatest("a_n", "b_n") / 100) - 1
    pairs = (
        pairs.groupBy(F.col("a_k").alias("a"), F.col("b_k").alias("b"), "a_n", "b_n").agg(F.sum("weight").alias("shared"))
        .where((100 + percent) * (F.col("shared") + beyond) >= percent * (F.col("a_n") + F.col("b_n")))
        .select("a", "b")
    )
    links = _verified(texts, pairs, prefixes, classes, width, percent)
    return components(known.toDF("a", "b").unionByName(links))
