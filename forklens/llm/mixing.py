"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight that may change over the run, given as its value at
the start and at the end, linear in between.  The integral of the weight says
how many words the source gives in total; its running integral says how many
it has given by any moment.  A source's documents, in a fixed pseudo-random
order and repeated as often as the target asks, lie end to end along its own
words; inverting the running integral turns a document's place there into a
moment of the run.  Sorting by that moment interleaves all sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forklens.operators.ordering import running_totals
from forklens.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("bigint")


def row_key(*columns: str) -> Column:
    """A 64-bit name for the values of ``columns``; a null differs from every value."""
    return F.xxhash64(*[x for c in columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])


def source_targets(sizes: DataFrame, max_epochs: int) -> DataFrame:
    """Add ``target`` to sources (source_no, weight, source_size).

    All words are shared out by weight.  No target exceeds ``max_epochs`` times
    its source; what is cut there goes to the others by weight, until none is above.

    In order of the ratio at which a source fills up (limit / weight), those
    cut come first.  So the level that the others share is found from running
    sums, with no loop over sources.
    """
    limit = F.col("source_size") * max_epochs
    ranked = running_totals(
        sizes.withColumn("_limit", limit).withColumn("_all", F.lit(0)),
        ["_all"],
        [(F.col("_limit") / F.col("weight")), "source_no"],
        {"_limits_before": F.col("_limit"), "_weights_before": F.col("weight")},
        inclusive=False,
    )
    totals = sizes.agg(F.sum("source_size").alias("_words"), F.sum("weight").alias("_weights"))
    # One row: the totals of all sources.
    leveled = ranked.join(F.broadcast(totals)).withColumn(
        "_level", (F.col("_words") - F.col("_limits_before")) / (F.col("_weights") - F.col("_weights_before"))
    )
    open_ = F.col("_level") * F.col("weight") <= F.col("_limit")
    level = leveled.agg(F.min(F.when(open_, F.struct("_weights_before", "_level")))["_level"].alias("_share"))
    # Where every source is at its limit there is no level; limits then hold.
    return leveled.join(F.broadcast(level)).select(
        *sizes.columns,
        F.least(F.coalesce(F.col("_share") * F.col("weight"), F.col("_limit")), F.col("_limit").cast("double")).alias("target"),
    )


def moment(share: Column, start: Column, end: Column) -> Column:
    """The moment (0 to 1) by which a source has given ``share`` of its words.

    Inverts the integral of a weight that runs linearly from ``start`` to ``end``.
    """
    mean = (start + end) / 2
    slope, first = (end - start) / mean, start / mean
    return 2 * share / (first + F.sqrt(F.greatest(first * first + 2 * slope * share, F.lit(0.0))))


def _placed(docs: DataFrame, weights: list[int], max_epochs: int, tilt: float, *carried: str) -> DataFrame:
    """What :func:`curriculum` returns, unordered, with the columns ``carried`` and ``positions``, the moment of each use."""
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.col("source").cast("string").alias("source"),
        word_count("text").alias("size"),
        *carried,
    )
    rows = cut_lineage(rows)
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_all", F.lit(0))
    numbered = running_totals(
        sources, ["_all"], [F.col("source").isNull(), F.col("source")], {"source_no": F.lit(1)}, inclusive=False
    )
    cycle = F.array(*[F.lit(int(w)) for w in weights])
    weighted = numbered.select(
        "source", "source_size", "source_no",
        F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int")).cast("bigint").alias("weight"),
    )
    targets = source_targets(weighted, max_epochs)
    placed = running_totals(
        rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop("source"),
        ["source_no"],
        [F.xxhash64("doc_id"), "doc_id", "size", "text_crc32"],
        {"before": F.col("size")},
        inclusive=False,
    )
    goal = F.round("target").cast("bigint")
    taken = sum(
        (F.greatest(F.lit(0), F.least(F.col("size"), goal - F.col("before") - F.col("source_size") * k)) for k in range(max_epochs)),
        F.lit(0),
    )
    early = F.col("weight") >= F.lit(sum(weights) / len(weights))
    start, end = F.when(early, 1 + tilt).otherwise(1 - tilt), F.when(early, 1 - tilt).otherwise(1 + tilt)
    passes = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    uses = F.transform(passes, lambda k: moment((F.col("before") + k * F.col("source_size")) / F.col("target"), start, end))
    return placed.withColumn("taken", taken.cast("bigint")).select(
        "doc_id", "text_crc32", "size", "source_size", "target", "taken", *carried, F.when(F.col("taken") > 0, uses).alias("positions")
    )


def curriculum(docs: DataFrame, weights: list[int], max_epochs: int = 3, tilt: float = 0.5) -> DataFrame:
    """Plan of the mix: one row per document, in training order.

    ``weights`` go to the sources in code-point order, repeating; rows without
    a source form the last one.  Heavier sources lead early and lighter ones late: a
    weight starts at ``1 + tilt`` or ``1 - tilt`` times its mean and ends at the other.

    Returns doc_id, text_crc32, size (words), source_size, target (words of the
    source in the mix), taken (words of this document in it, repeats
    counted), position (moment of its first use; null if unused).  The
    document at the end of a source's target is taken in part, so a source's
    words add up to its target but for rounding.  Documents of no words, or of no text,
    are listed with 0 taken.  The same rows give the same plan.
    """
    placed = _placed(docs, weights, max_epochs, tilt).withColumn("position", F.try_element_at("positions", F.lit(1)))
    return placed.drop("positions").orderBy(F.col("position").asc_nulls_last(), "doc_id")


def mixed(docs: DataFrame, weights: list[int], max_epochs: int = 3) -> DataFrame:
    """The documents of the mix, in training order, with the columns of ``docs``.

    A document comes once for each pass of the mix over it.  One that the mix takes in
    part comes whole, since the cut belongs to the training batch, not to the text.
    """
    keyed = docs.withColumn("_key", row_key(*docs.columns))
    plan = _placed(keyed, weights, max_epochs, 0.5, "_key").select("_key", F.explode("positions").alias("_at"))
    # Equal rows have one key, and the plan has the uses of each.
    found = keyed.dropDuplicates(["_key"]).join(plan, "_key")
    return found.orderBy("_at", "doc_id", "_key").select(*[F.col(f"`{c}`") for c in docs.columns])
