"""Clustering against all squared distances."""

from hashlib import sha256

import numpy as np

from forklens.llm import clusters


def test_tournament_finds_the_nearest_and_the_smaller_of_equals():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-3, 4, (12, 4))
    centroids[7] = centroids[2]
    vectors = rng.integers(-4, 5, (500, 4))
    gaps = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    tournament = clusters.Tournament(centroids)
    winners = tournament.winners(vectors)
    assert winners.tolist() == gaps.argmin(axis=1).tolist()
    assert tournament.distances(vectors, winners).tolist() == gaps.min(axis=1).tolist()


def test_clusters_equal_all_distances(spark):
    rng = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(300, 5)))}
    vectors[11] = vectors[10]
    # Made up: vectors that can take no part, and a column named like one of the result.
    odd = [(900, None), (901, [1.0] * 4), (902, [None, 1.0, 1.0, 1.0, 1.0]), (903, [float("inf")] * 5), (904, [1e30] * 5)]
    rows = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], "vec_id int, embedding array<double>, cluster string")
    whole = np.floor(256 * np.array(list(vectors.values()))).astype(int)
    first = sorted(vectors, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:6]
    expected = whole[first]
    for _ in range(3):
        near = ((whole[:, None] - expected[None]) ** 2).sum(axis=2).argmin(axis=1)
        expected = np.array([whole[near == c].sum(axis=0) // (near == c).sum() for c in range(6)])
    centroids = clusters.fit(rows, k=6, rounds=3, dims=5)
    assert centroids.tolist() == expected.tolist()
    gaps = ((whole[:, None] - expected[None]) ** 2).sum(axis=2)
    found = {r.vec_id: (r.cluster, r.distance) for r in clusters.assign(rows, centroids).collect()}
    assert found == {i: (int(g.argmin()), int(g.min())) for i, g in enumerate(gaps)}


def test_fewer_vectors_than_centroids(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.5]), (None, [2.0, 2.0])], "vec_id int, embedding array<double>")
    centroids = clusters.fit(rows, k=3, rounds=1, dims=2)
    assert centroids.tolist() == [[320, 320]]  # the vector without an id counts in the mean
    assert clusters.assign(rows, centroids).count() == 2
    none = clusters.fit(rows.limit(0), k=3, rounds=1, dims=2)
    assert none.shape == (0, 2) and clusters.assign(rows, none).count() == 0
