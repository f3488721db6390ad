"""Benchmark decontamination: find documents that hold passages of test items.

An item counts as leaked where ``window`` consecutive words of it occur in a
document; an item with fewer words must occur whole.  This is a set join for full
containment: a document can hold a window only if it holds every shingle of
it, so one necessary shingle, the rarest in the corpus, is enough to join on.

1. One pass over the documents keeps stretches of words whose shingles all
   occur in some item, by a bit table of fixed size, and that are long enough
   to hold a window.
2. Shingles are counted in those stretches over the whole corpus, and each
   window's rarest one becomes its prefix.
3. Stretches and windows are joined on that shingle.  The window must fit in the
   stretch at the place that the shingle fixes, and then the words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.llm.bits import bit_table, holds
from forklens.llm.words import LETTERS_AND_DIGITS, runs, words
from forklens.session import cut_lineage

SHINGLE = 3  # words; shorter windows are one shingle
TABLE_BITS = 24  # the bit table takes 2 MB whatever the size of the benchmark


def windows_of(items: DataFrame, window: int) -> DataFrame:
    """Distinct (item_id, words, n, shingles) of every window of every item.

    ``shingles`` are the hashes of the window's shingles in order, of min(n, SHINGLE) words.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column("item_id"), {"item_id": [], "words": [], "n": [], "shingles": []}
            for first, last, found in words(batch.column("text"), LETTERS_AND_DIGITS):
                for i in range(first, last):
                    a, b = found.bounds[i - first : i - first + 2]
                    n = min(window, b - a)
                    width = min(n, SHINGLE)
                    hashes = found.shingles(width)[0].view(np.int64) if n else None
                    for w in range(a, b - n + 1 if n else a):
                        out["item_id"].append(ids[i].as_py())
                        out["words"].append(found.text(w, w + n))
                        out["n"].append(n)
                        out["shingles"].append(hashes[w : w + n - width + 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["item_id"], pa.string()), pa.array(out["words"], pa.string()),
                 pa.array(out["n"], pa.int32()), pa.array(out["shingles"], pa.list_(pa.int64()))],
                names=list(out),
            )

    source = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return source.mapInArrow(split, "item_id string, words string, n int, shingles array<bigint>").distinct()


def _stretches(docs: DataFrame, tables: dict[int, np.ndarray], least: dict[int, int]) -> DataFrame:
    """(row, doc_id, n_words, stretches) for each document.

    A stretch has its place, its words, the width of its shingles and their hashes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    kind = pa.struct([("at", pa.int32()), ("words", pa.string()), ("width", pa.int32()), ("shingles", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, out = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
            for first, last, found in words(batch.column("text"), LETTERS_AND_DIGITS):
                counts[first:last] = np.diff(found.bounds)
                for width, table in shared.value.items():
                    hashes, whole = found.shingles(width)
                    begin, end = runs(whole & holds(table, hashes), found.bounds)
                    long = end - begin + width - 1 >= least[width]
                    for a, b in zip(begin[long], end[long], strict=True):
                        row = int(np.searchsorted(found.bounds, a, "right")) - 1
                        out[first + row].append({
                            "at": a - found.bounds[row], "words": found.text(a, b + width - 1), "width": width,
                            "shingles": hashes[a:b].view(np.int64),
                        })
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(counts), pa.array(out, pa.list_(kind))],
                names=["row", "doc_id", "n_words", "stretches"],
            )

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return source.mapInArrow(
        scan,
        "row bigint, doc_id bigint, n_words bigint, "
        "stretches array<struct<at:int,words:string,width:int,shingles:array<bigint>>>",
    )


def leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document (doc_id, text): what it holds of the items (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window), item_ids
    (sorted as strings) and spans, the merged runs of hit words as (first, last + 1).

    Null and empty texts have no words and hold nothing.  Each row counts on its
    own, repeated doc_ids included; repeated items count once.
    """
    windows = cut_lineage(windows_of(items, window))
    width = F.least("n", F.lit(SHINGLE))
    least = {r.width: r.n for r in windows.groupBy(width.alias("width")).agg(F.min("n").alias("n")).collect()}
    tables = {w: bit_table(windows.where(width == w).select(F.explode("shingles").alias("h")), TABLE_BITS) for w in least}
    scanned = cut_lineage(_stretches(docs, tables, least))

    stretches = scanned.select("row", F.explode("stretches").alias("s")).select("row", "s.*")
    tokens = stretches.select("row", "at", "words", "width", F.posexplode("shingles").alias("place", "h"))
    # Rarest shingle of each window; a window with one that no document has cannot occur.
    counts = tokens.groupBy("width", "h").agg(F.count(F.lit(1)).alias("frequency"))
    texts = windows.select("n", width.alias("width"), F.col("words").alias("window"), "shingles").distinct()
    prefix = (
        texts.select("n", "width", "window", F.posexplode("shingles").alias("offset", "h"))
        .join(counts, ["width", "h"], "left")
        .groupBy("window", "n", "width")
        .agg(F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "h", "offset")).alias("rarest"))
        .where("rarest.frequency > 0")
        .select("window", "n", "width", "rarest.h", "rarest.offset")
    )
    start = F.col("place") - F.col("offset")
    fits = (start >= 0) & (start + F.col("n") <= F.size(F.split("words", " ")))
    same = F.array_join(F.slice(F.split("words", " "), start + 1, F.col("n")), " ") == F.col("window")
    found = (
        tokens.join(prefix, ["width", "h"])
        .where(fits)
        .where(same)
        .select("row", (F.col("at") + start).alias("first"), (F.col("at") + start + F.col("n")).alias("end"), "window")
        .distinct()
    )
    found = cut_lineage(found)
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("first", "end"))),
        F.expr("cast(array() as array<struct<first:int,end:int>>)"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["first"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["first"].alias("first"),
                                 F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    spans = found.groupBy("row").agg(merged.alias("spans"))
    owners = windows.select("item_id", F.col("words").alias("window")).distinct()
    held = (
        found.select("row", "window").distinct().join(owners, "window")
        .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    none = F.expr("cast(array() as array<string>)")
    return (
        scanned.select("row", "doc_id", "n_words")
        .join(spans, "row", "left")
        .join(held, "row", "left")
        .select(
            "doc_id", "n_words",
            F.coalesce(F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"]), F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", none).alias("item_ids"),
            F.coalesce("spans", F.expr("cast(array() as array<struct<first:int,end:int>>)")).alias("spans"),
        )
    )
