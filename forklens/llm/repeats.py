"""Exact removal of long repeated byte strings from a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else.  To find these strings is to find neighbours in the suffix array that share
``length`` bytes; but a corpus has as many suffixes as bytes, so most are
ruled out before any is sorted:

1. Every string of ``length`` bytes has an anchor, its K-byte piece with the smallest
   hash.  Equal strings have equal anchors at the same place, and neighbouring
   strings mostly share one, so there is an anchor only every 150 bytes or so.
2. Anchors are counted over the corpus.  Strings with an anchor that occurs once are unique.
3. Equal surroundings of an anchor are counted by a digest.  All their bytes come again.
4. Where an anchor has different surroundings, one of each is shuffled by anchor, and the suffixes there are
   sorted deep-shallow: a multikey quicksort by 8-byte keys orders them to a shallow
   depth, then blind tries order the groups that still share a prefix.  A blind
   trie compares its strings with one of them only, and they branch off where they leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.llm.bits import bit_table, holds
from forklens.llm.words import mix, powers, slices, text_bytes
from forklens.session import cut_lineage

ANCHOR = 100  # bytes
TABLE_BITS = 24
SHALLOW = 32  # bytes ordered by multikey quicksort
BLOCK_BYTES = 4 << 20  # text that a task sorts at once, or one anchor's
PIECES = 10_000  # surroundings that travel together
_VALUES = np.random.default_rng(22).integers(1, 2**63, 256, np.uint64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[: n - width + 1], from_left[width - 1 : n])


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, its place, and first and last start of the strings it stands for, of each anchor.

    ``bounds`` are the texts' places in ``data``; no string crosses them.
    """
    n = len(data)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
    pieces = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: n - ANCHOR + 1])
    bits = np.uint64(int(n).bit_length())
    places = np.arange(len(pieces), dtype=np.uint64)
    best = _least(pieces >> bits << bits | places, length - ANCHOR + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    best = best.astype(np.int64)
    starts = np.arange(len(best))
    left = np.repeat(bounds[1:], np.diff(bounds))[: len(best)] - starts
    starts = starts[left >= length]
    best = best[starts]
    new = np.append(True, (np.diff(best) != 0) | (np.diff(starts) != 1))[: len(starts)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    # Anchors have small hashes; mixed again, they spread over the bit table.
    return mix(~pieces[best[first]]), best[first], starts[first], starts[last]


def _scan(docs: DataFrame, length: int, table: np.ndarray | None = None, whole: bool = False) -> DataFrame:
    """Anchors of all texts: their hashes alone, or those in ``table`` with their surroundings, ``whole`` or as digests."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows = batch.column("row").to_numpy()
            for a, b in slices(offsets):
                part = data[offsets[a] : offsets[b]]
                bounds = offsets[a : b + 1] - offsets[a]
                hashes, place, first, last = anchors(part, bounds, length)
                if shared.value is None:
                    yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], names=["h"])
                    continue
                found = np.flatnonzero(holds(shared.value, hashes))
                text = part.tobytes()
                for i in range(0, len(found), PIECES):
                    at = found[i : i + PIECES]
                    owner = np.searchsorted(bounds, first[at], "right") - 1
                    lead = (place - first)[at].astype(np.int32)
                    around = [text[f : e + length] for f, e in zip(first[at], last[at], strict=True)]
                    if not whole:
                        around = [blake2b(x, digest_size=16, salt=n.tobytes()).digest() for x, n in zip(around, lead, strict=True)]
                    size = (last - first)[at] + length
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(hashes[at].view(np.int64)), pa.array(rows[a + owner]), pa.array(first[at] - bounds[owner]),
                            pa.array(lead), pa.array(size.astype(np.int32)), pa.array(around, pa.binary()),
                        ],
                        names=["h", "row", "start", "lead", "size", "around"],
                    )

    return docs.mapInArrow(scan, "h bigint" if table is None else "h bigint, row bigint, start bigint, lead int, size int, around binary")


def _keys(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on, as numbers that order like them."""
    return words[at].byteswap()


def repeated_suffixes(text: bytes, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes of ``text`` at ``at`` share ``length`` bytes with another one of their group."""
    data = np.frombuffer(text + bytes(8), np.uint8)
    words = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,))
    repeated = np.zeros(len(at), bool)

    def split(rows: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows in order of the keys, with a number for each group of equal ones; rows alone are left out."""
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(rows), bool)
        new[:1] = True
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        number = np.cumsum(new) - 1
        several = np.bincount(number, minlength=1)[number] > 1
        return rows[order][several], number[several]

    rows, group = split(np.arange(len(at)), group)
    for depth in range(0, SHALLOW, 8):
        rows, group = split(rows, group, _keys(words, at[rows] + depth))
    steps = [*range(SHALLOW, length - 8, 8), length - 8]  # the last key may overlap the one before
    while len(rows):
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        spine = np.repeat(rows[first], np.diff(np.append(first, len(rows))))
        left = np.full(len(rows), -1)
        along = np.arange(len(rows))
        for depth in steps:
            same = words[at[rows[along]] + depth] == words[at[spine[along]] + depth]
            left[along[~same]] = depth
            along = along[same]
        # Those that follow the spine to the end equal it; it does not count as its own copy.
        copies = along[rows[along] != spine[along]]
        repeated[rows[copies]] = True
        repeated[spine[copies]] = True
        off = np.flatnonzero(left >= 0)
        rows, group = split(rows[off], group[off], left[off], _keys(words, at[rows[off]] + left[off]))
    return repeated


def _spans(rows: list[tuple], length: int) -> list[tuple[int, int, int]]:
    """(row, first, end) of repeated bytes from all different surroundings (h, lead, around, copies, row, start) of some anchors.

    Those with several copies are compared with the others, but not listed.
    """
    variants: dict[int, int] = {}
    for h, *_ in rows:
        variants[h] = variants.get(h, 0) + 1
    compared = [r for r in rows if variants[r[0]] > 1]
    if not compared:
        return []
    sizes = np.array([len(r[2]) for r in compared])
    counts, begins = sizes - length + 1, np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(compared)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Equal strings have their anchor at the same place.
    numbers = {h: i for i, h in enumerate(variants)}
    group = np.array([numbers[r[0]] for r in compared])[owner] * length + np.array([r[1] for r in compared])[owner] - nth
    hit = np.flatnonzero(repeated_suffixes(b"".join(r[2] for r in compared), begins[owner] + nth, group, length))
    if not len(hit):
        return []
    owners, first = np.unique(owner[hit], return_index=True)
    last = np.append(first[1:], len(hit)) - 1
    found = []
    for i, a, b in zip(owners.tolist(), nth[hit[first]].tolist(), nth[hit[last]].tolist(), strict=True):
        *_, copies, row, start = compared[i]
        if copies == 1:
            found.append((row, start + a, start + b + length))
    return found


def different_surroundings(docs: DataFrame, length: int, table: np.ndarray) -> DataFrame:
    """(h, lead, around, copies, row, start): each text around the anchors in ``table`` once; the place is that of a single copy."""
    found = _scan(docs, length, table, whole=True).groupBy("h", "lead", "around")
    return found.agg(F.count("row").alias("copies"), F.min("row").alias("row"), F.min("start").alias("start"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """(row, spans) of texts (row, text) with repeated bytes: the maximal runs (first, end) of them, in order."""
    counted = _scan(docs, length).groupBy("h").count().where("count > 1").select("h")
    places = cut_lineage(_scan(docs, length, bit_table(counted, TABLE_BITS)).drop("lead"))
    groups = cut_lineage(places.groupBy("h", "around").count())
    copied = places.join(groups.where("count > 1"), ["h", "around"]).select("row", F.col("start").alias("first"), (F.col("start") + F.col("size")).alias("end"))
    varied = groups.groupBy("h").count().where("count > 1").select("h")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def send(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*_spans(rows, length), strict=True)
            columns = [pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * 3
            return pa.RecordBatch.from_arrays(columns, names=["row", "first", "end"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size >= BLOCK_BYTES and row[0] != held[-1][0]:
                    yield send(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield send(held)

    different = different_surroundings(docs, length, bit_table(varied, TABLE_BITS))
    compared = different.repartition("h").sortWithinPartitions("h").mapInArrow(sort, "row bigint, first bigint, end bigint")
    pieces = copied.unionByName(compared)
    merged = F.aggregate(
        F.array_sort(F.collect_list(F.struct("first", "end"))),
        F.expr("cast(array() as array<struct<first:bigint,end:bigint>>)"),
        lambda done, x: F.when(
            F.coalesce(F.try_element_at(done, F.lit(-1))["end"] >= x["first"], F.lit(False)),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["first"].alias("first"),
                                 F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    return pieces.groupBy("row").agg(merged.alias("spans"))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, spans, kept) for each row of ``docs`` (doc_id, text).

    ``kept`` has the bytes that are left.  Strings are judged on the input, so the
    first copy goes like all others, and overlapping copies count.  A null text is
    empty; a text shorter than ``length`` stays as it is.  ``docs`` must be read from
    files, so that its rows keep their order.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    spans = cut_lineage(repeated_spans(rows, length))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # What is kept lies between the end of one span and the beginning of the next.
    ends = F.concat(F.array(F.lit(0).cast("bigint")), F.transform("spans", lambda s: s["end"]))
    firsts = F.concat(F.transform("spans", lambda s: s["first"]), F.array(F.col("n_bytes")))
    gaps = F.zip_with(ends, firsts, lambda e, f: F.struct(e.alias("first"), f.alias("end")))
    kept = F.aggregate(
        gaps, F.lit(b""), lambda done, g: F.concat(done, F.substring(F.col("data"), (g["first"] + 1).cast("int"), (g["end"] - g["first"]).cast("int")))
    )
    return (
        rows.join(spans, "row", "left")
        .select("doc_id", data.alias("data"), F.octet_length(data).cast("bigint").alias("n_bytes"), "spans")
        .select(
            "doc_id", "n_bytes",
            F.coalesce(F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"]), F.lit(0)).alias("n_removed"),
            F.coalesce("spans", F.expr("cast(array() as array<struct<first:bigint,end:bigint>>)")).alias("spans"),
            F.when(F.col("spans").isNull(), F.col("data")).otherwise(kept).alias("kept"),
        )
    )
