"""Packing documents into fixed-capacity shards, copies of a text kept together.

Best-fit decreasing: groups of equal texts, largest first, each enter the
open shard whose remaining capacity is the tightest that still holds them.
The open shards sit in a balanced tree ordered by remaining capacity.

A corpus has far more groups than one task can sort, so only groups above a
fixed share of a shard are packed one by one; there are at most
``shards * LARGE_PER_SHARD`` of them.  All smaller groups are pooled by a hash
of their text into ``shards * POOLS_PER_SHARD`` pools, and each pool is packed
as one item.  The packer therefore sees a bounded number of items whatever
the size of the corpus, and copies still never part.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forklens.operators.ordering import running_totals

# A group above 1/LARGE_PER_SHARD of an even share is packed on its own.
LARGE_PER_SHARD = 64
POOLS_PER_SHARD = 256


class CapacityTree:
    """Open bins ordered by (remaining capacity, bin), as a treap.

    Priorities come from a checksum of the bin number, so equal input builds
    equal trees.
    """

    def __init__(self):
        self.root = None

    @staticmethod
    def _split(node, key):
        """The nodes below ``key`` and the others."""
        if node is None:
            return None, None
        entry, priority, left, right = node
        if entry < key:
            low, high = CapacityTree._split(right, key)
            return (entry, priority, left, low), high
        low, high = CapacityTree._split(left, key)
        return low, (entry, priority, high, right)

    @staticmethod
    def _merge(a, b):
        if a is None or b is None:
            return a or b
        if a[1] >= b[1]:
            return (a[0], a[1], a[2], CapacityTree._merge(a[3], b))
        return (b[0], b[1], CapacityTree._merge(a, b[2]), b[3])

    def add(self, remaining: int, number: int) -> None:
        low, high = self._split(self.root, (remaining, number))
        node = ((remaining, number), crc32(b"%d" % number), None, None)
        self.root = self._merge(self._merge(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (remaining, bin) with the least remaining >= size."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        least = high
        while least[2] is not None:
            least = least[2]
        _, rest = self._split(high, (least[0][0], least[0][1] + 1))
        self.root = self._merge(low, rest)
        return least[0]


def best_fit_decreasing(sizes: list[tuple[str, int]], capacity: int) -> dict[str, int]:
    """Bin of each (item, size).  An item above the capacity gets a bin of its own."""
    tree, bins, placed = CapacityTree(), 0, {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        found = tree.take_tightest(size)
        if found is None:
            found, bins = (max(capacity, size), bins), bins + 1
        placed[item] = found[1]
        tree.add(found[0] - size, found[1])
    return placed


def pack_into(sizes: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Pack with the least capacity, found by bisection, that needs at most ``shards`` bins."""
    if not sizes:
        return {}
    total = sum(s for _, s in sizes)
    low, high = -(-total // shards), total
    best = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        placed = best_fit_decreasing(sizes, middle)
        if max(placed.values()) < shards:
            best, high = placed, middle
        else:
            low = middle + 1
    return best


def _pool_of(group: Column, shards: int) -> Column:
    return F.concat(F.lit("pool "), F.pmod(F.xxhash64(group), F.lit(shards * POOLS_PER_SHARD)))


def with_shard(
    docs: DataFrame, shards: int, text: str = "text", size: Column | None = None, name: str = "shard"
) -> DataFrame:
    """``docs`` with the column ``name`` (int, from 0): the shard of each row.

    ``size`` is what a row takes, by default the UTF-8 bytes of its text plus 8
    for a length header.  Rows of equal text share a shard; rows without a
    text form one group too.  An existing column called ``name`` is replaced;
    other columns pass through, whatever their names.  An empty table stays empty.
    A group larger than an even share fills a shard alone, and the other
    shards then share the rest evenly.
    """
    spark = docs.sparkSession
    size = size if size is not None else F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 8
    group = F.coalesce(F.md5(F.col(text).cast("binary")), F.lit("none"))

    groups = docs.select(group.alias("g"), size.alias("n")).groupBy("g").agg(F.sum("n").alias("n"))
    total = docs.agg(F.sum(size)).first()[0] or 0
    large = F.col("n") > total // (shards * LARGE_PER_SHARD)
    item = F.when(large, F.col("g")).otherwise(_pool_of(F.col("g"), shards))
    items = groups.groupBy(item.alias("item")).agg(F.sum("n").alias("n"))
    packed = pack_into([(r.item, r.n) for r in items.collect()], shards)
    # Both lookups have a bounded number of rows (see the module's docstring).
    places = spark.createDataFrame(list(packed.items()) or [("", 0)], "_item string, _shard int")
    whole = F.broadcast(places.where(~F.col("_item").startswith("pool ")).toDF("_group", "_alone"))
    pools = F.broadcast(places.where(F.col("_item").startswith("pool ")).toDF("_pool", "_pooled"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != name.lower()]
    return (
        docs.join(whole, group == F.col("_group"), "left")
        .join(pools, _pool_of(group, shards) == F.col("_pool"), "left")
        .select(*kept, F.coalesce("_alone", "_pooled").alias(name))
    )


def document_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``slot`` numbers the rows of a shard from 0 by doc_id.  Sizes are near equal
    (law ``bytes``), so a changed shard count moves documents and
    ``grown_shard`` is null.
    """
    text = F.col("text")
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "text",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = with_shard(rows, shards, size=F.col("size")).drop("text")
    numbered = running_totals(placed, ["shard"], ["doc_id", "text_crc32", "size"], {"slot": F.lit(1)}, inclusive=False)
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
