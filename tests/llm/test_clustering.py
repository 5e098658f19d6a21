"""Centroid clustering against plain k-means that measures every centroid."""

import hashlib
import random

import numpy as np

from ledgerline.llm import clustering


def plain_nearest(vector, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))


def plain_clusters(vectors, k, rounds, seed):
    """``{id: (cluster, distance)}`` and the centroids; ``vectors`` are (id, vector) pairs."""
    ranked = sorted(vectors, key=lambda v: (hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [v for _, v in ranked[:k]]
    for _ in range(rounds):
        own = [plain_nearest(v, centroids)[1] for _, v in vectors]
        for i in range(len(centroids)):
            if members := [v for (_, v), c in zip(vectors, own) if c == i]:
                centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, *reversed(plain_nearest(v, centroids))) for i, v in vectors), centroids


def made_up_vectors(count, size=5):
    rng = random.Random(count)
    centres = [[rng.randint(-90, 90) for _ in range(size)] for _ in range(6)]
    near = lambda c: [x + rng.randint(-4, 4) for x in c]
    vectors = [(i * 3, near(rng.choice(centres))) for i in range(count)]
    # A vector that a third of all rows share, and repeated rows.
    return vectors + [(10_000 + i, [7] * size) for i in range(count // 2)] + vectors[:3]


def test_same_clusters_as_measuring_every_centroid(spark):
    vectors = made_up_vectors(150)
    rows = [(i, v, "x") for i, v in vectors] + [(None, [1] * 5, "x"), (77_777, None, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, distance string").repartition(5)
    found, centroids = clustering.cluster(table, k=12, rounds=4, seed=9)
    expected, expected_centroids = plain_clusters(vectors, 12, 4, 9)
    assert sorted(map(tuple, found.collect())) == expected
    assert centroids.tolist() == expected_centroids
    inertia = clustering.with_inertia(found).collect()
    assert {r["inertia"] for r in inertia} == {sum(d for *_, d in expected)}
    assert all(r["cluster_inertia"] == sum(d for _, c, d in expected if c == r["cluster"]) for r in inertia)


def test_ties_go_to_the_first_centroid():
    centroids = np.array([[4, 0], [0, 0], [0, 0], [2, 2], [4, 4]])
    vectors = np.array([[2, 0], [0, 0], [3, 3], [2, 1], [100, 100]])
    nearest, distance, _ = clustering.Neighbours(centroids).nearest(vectors)
    expected = [plain_nearest(v, centroids.tolist()) for v in vectors.tolist()]
    assert list(zip(distance.tolist(), nearest.tolist())) == expected


def test_far_centroids_are_not_measured():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-1000, 1000, (60, 3))
    vectors = centroids[rng.integers(0, 60, 500)] + rng.integers(-5, 5, (500, 3))
    nearest, _, measured = clustering.Neighbours(centroids).nearest(vectors)
    assert nearest.tolist() == [plain_nearest(v, centroids.tolist())[1] for v in vectors.tolist()]
    assert measured < 500 * 60 / 2


def test_fewer_vectors_than_centroids_and_empty_tables(spark):
    few = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    found, centroids = clustering.cluster(few, k=40, rounds=2)
    assert len(centroids) == 2 and {r["distance"] for r in found.collect()} == {0}
    none, centroids = clustering.cluster(few.where("false"), k=40, rounds=2)
    assert clustering.with_inertia(none).collect() == [] and len(centroids) == 0
