"""Nearest neighbours by collision counting on single projections.

Every vector is projected onto PROJECTIONS random lines, and each line's values
are kept as one sorted array.  A query opens a window around its own value on
every line.  A vector inside the window collides with the query there, and
vectors that collide on enough lines are verified by their true distance.
If fewer than k verified vectors lie within the current radius, the windows grow and the same
arrays serve the larger radius; nothing is hashed anew.

The index is built per block of vectors inside the tasks that read them, so
every row is indexed and memory is bounded by a block.  Queries are sent to
the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forklens.session import cut_lineage

PROJECTIONS = 48
# A vector at the radius is in the window of a line with probability 0.68; half of the lines must agree.
COLLISIONS = PROJECTIONS // 2
GROWTH = 1.25
INDEX_BLOCK = 32_768  # vectors
QUERY_BLOCK = 4_096


class ProjectionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 3):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1], PROJECTIONS))
        values = (self.vectors @ self.lines).T
        self.order = np.argsort(values, axis=1).astype(np.int32)
        self.values = np.take_along_axis(values, self.order.astype(np.int64), axis=1)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest vectors found, without those of id ``own``."""
        at = query @ self.lines
        n, found = len(self.ids), np.zeros(0, np.int64)
        distances = np.zeros(0)
        counts = np.zeros(n, np.int32)
        checked = self.ids == own
        low = np.array([np.searchsorted(v, x) for v, x in zip(self.values, at, strict=True)])
        high = low.copy()
        radius = 0.2 * float(np.sqrt(query @ query))
        while True:
            fresh = []
            for i in range(PROJECTIONS):
                a = np.searchsorted(self.values[i], at[i] - radius, "left")
                b = np.searchsorted(self.values[i], at[i] + radius, "right")
                a, b = min(a, low[i]), max(b, high[i])
                fresh += [self.order[i, a : low[i]], self.order[i, high[i] : b]]
                low[i], high[i] = a, b
            counts += np.bincount(np.concatenate(fresh), minlength=n).astype(np.int32)
            new = np.flatnonzero((counts >= COLLISIONS) & ~checked)
            if len(new):
                checked[new] = True
                gap = self.vectors[new] - query
                found, distances = np.append(found, new), np.append(distances, np.sqrt((gap * gap).sum(axis=1)))
                best = np.lexsort((found, distances))[:k]  # places in id order, so ties go to smaller ids
                found, distances = found[best], distances[best]
            if (len(found) == k and distances[-1] <= radius) or checked.all():
                return self.ids[found], distances
            radius *= GROWTH


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has the table's usual length, only finite components and not only zeros."""
    length = rows.agg(F.mode(F.size(vector))).first()[0]
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(
        F.col(vector).isNotNull() & (F.size(vector) == F.lit(length)) & finite & F.exists(vector, lambda x: x != 0)
    )


def nearest(rows: DataFrame, is_query, k: int = 10, vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows to each row where ``is_query`` holds.

    ``score`` is the Euclidean distance in double precision.  Ties go to the
    smaller vec_id.  Rows with the query's own vec_id are no candidates, and a query gets all
    candidates if there are fewer than k.  Null, zero, non-finite and odd-length
    vectors take no part, nor do rows without a vec_id.  Repeated queries are answered once.
    """
    spark = rows.sparkSession
    vectors = usable(rows.where("vec_id IS NOT NULL"), vector).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("v")
    )
    queries = vectors.where(is_query).dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    queries = cut_lineage(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))))

    def search_for(block: int) -> DataFrame:
        wanted = spark.sparkContext.broadcast([(r.vec_id, np.array(r.v)) for r in queries.where(F.col("block") == block).collect()])

        def answer(ids: list[np.ndarray], parts: list[np.ndarray]) -> pa.RecordBatch:
            index = ProjectionIndex(np.concatenate(ids), np.concatenate(parts))
            hits = [(q, *index.search(q, v, k)) for q, v in wanted.value]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat([h[0] for h in hits], [len(h[1]) for h in hits]).astype(np.int64)),
                    pa.array(np.concatenate([h[1] for h in hits] or [np.zeros(0, np.int64)]).astype(np.int64)),
                    pa.array(np.concatenate([h[2] for h in hits] or [np.zeros(0)])),
                ],
                names=["query_id", "vec_id", "score"],
            )

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, parts = [], []
            for batch in batches:
                if batch.num_rows:
                    ids.append(batch.column("vec_id").to_numpy())
                    parts.append(batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1))
                if sum(map(len, ids)) >= INDEX_BLOCK:
                    yield answer(ids, parts)
                    ids, parts = [], []
            if ids:
                yield answer(ids, parts)

        return vectors.mapInArrow(scan, "query_id bigint, vec_id bigint, score double")

    found = reduce(DataFrame.unionAll, [search_for(b) for b in range(blocks)])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
