"""Centroid clustering in exact integers, nearest centroids found by a tournament of bisectors.

The points nearer to centroid b than to centroid a lie beyond the plane
halfway between them: ``x . 2(b - a) > |b|^2 - |a|^2``.  The normals
``2(b - a)`` and thresholds ``|b|^2 - |a|^2`` of all pairs are computed once per
pass.  A vector then meets the centroids in ascending order; each test's sign
eliminates one of the two, so k - 1 tests leave the nearest.  A zero keeps the
smaller number.  Only the winner's distance is computed.

Components are scaled to integers first, so sums and distances are exact and
do not depend on how Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest integer component; all tests and distances then fit 64 bits in up to 64 dimensions.
LARGEST = 1 << 27


class Tournament:
    """Nearest of k integer centroids by k - 1 sign tests."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        lengths = (centroids * centroids).sum(axis=1)
        # [a, b]: what separates centroid a from a later centroid b.
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = lengths[None, :] - lengths[:, None]

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        return best

    def distances(self, vectors: np.ndarray, winners: np.ndarray) -> np.ndarray:
        gaps = vectors - self.centroids[winners]
        return (gaps * gaps).sum(axis=1)


def whole_numbers(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of the usable vectors of a list column, and their rows.

    Usable vectors have ``dims`` components, all finite and at most LARGEST in size once scaled.
    """
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy() == dims)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    scaled = np.floor(values.reshape(len(rows), dims) * scale)
    usable = (np.abs(scaled) <= LARGEST).all(axis=1)  # nulls are NaN here, which fails the test
    return scaled[usable].astype(np.int64), rows[usable]


def _first_centroids(rows: DataFrame, vector: str, k: int, dims: int, scale: int, seed: int) -> np.ndarray:
    """The k usable vectors whose seeded id digests are smallest."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, at = whole_numbers(batch.column("v"), dims, scale)
            vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * dims), pa.array(whole.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("digest").take(pa.array(at)), vectors], names=["digest", "v"])

    named = rows.where("vec_id IS NOT NULL").select(digest.alias("digest"), F.col(vector).alias("v"))
    found = named.mapInArrow(usable, "digest string, v array<bigint>").orderBy("digest", "v").limit(k).collect()
    return np.array([r.v for r in found], np.int64).reshape(-1, dims)


def _moved(rows: DataFrame, vector: str, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid moved to the floored mean of the vectors nearest to it; one without vectors stays."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for batch in batches:
            vectors, _ = whole_numbers(batch.column("v"), dims, scale)
            winners = tournament.winners(vectors)
            order = np.argsort(winners, kind="stable")
            met, first, counts = np.unique(winners[order], return_index=True, return_counts=True)
            if len(met):
                totals = np.add.reduceat(vectors[order], first, axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(met, dims)), pa.array(np.tile(np.arange(dims), len(met))),
                     pa.array(totals.ravel()), pa.array(np.repeat(counts, dims))],
                    names=["cluster", "dim", "total", "n"],
                )

    partial = rows.select(F.col(vector).alias("v")).mapInArrow(sums, "cluster bigint, dim bigint, total bigint, n bigint")
    moved = centroids.copy()
    # At most k * dims rows; decimals hold sums beyond 64 bits.
    for r in partial.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n")).collect():
        moved[r.cluster, r.dim] = int(r.total) // r.n
    return moved


def fit(rows: DataFrame, k: int, rounds: int, dims: int, scale: int = 256, seed: int = 2, vector: str = "embedding") -> np.ndarray:
    """Centroids (k x dims integers) after ``rounds`` of assigning all vectors and moving the centroids.

    Starts from the k usable vectors whose id digests are smallest; with fewer
    usable vectors there are fewer centroids.  Rows without a vec_id count in the
    means but never start a centroid.
    """
    centroids = _first_centroids(rows, vector, k, dims, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, vector, centroids, scale)
    return centroids


def assign(rows: DataFrame, centroids: np.ndarray, scale: int = 256, vector: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance) of every usable vector: its nearest centroid and the squared distance to it.

    Vectors that are null, of another length, or hold null, non-finite or huge
    components (above LARGEST once scaled) take no part.  Repeated rows are assigned one by one.  Other columns are
    not read, whatever their names.  Without centroids the result is empty.
    """
    dims = centroids.shape[1]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for batch in batches:
            vectors, at = whole_numbers(batch.column("v"), dims, scale)
            winners = tournament.winners(vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(at)), pa.array(winners.astype(np.int32)),
                 pa.array(tournament.distances(vectors, winners))],
                names=["vec_id", "cluster", "distance"],
            )

    vectors = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col(vector).alias("v"))
    return vectors.where(F.lit(len(centroids) > 0)).mapInArrow(nearest, "vec_id bigint, cluster int, distance bigint")


def centroid_digest(centroids: np.ndarray) -> Column:
    """Digest of the components of the centroid that the column ``cluster`` names."""
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return F.get(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster"))
