"""Centroid clustering (k-means) with Orchard's search for the nearest centroid.

Every centroid has a list of the others, nearest first. A vector's search
follows the list of the closest centroid found so far: each entry not seen
before is measured, and when one is closer the search jumps to that one's
list. It ends at the first entry that is strictly farther from the current
centroid than twice the vector's own distance to it, as neither that entry nor
any later one can then be closer, or equally close.

All arithmetic is on integers, so results do not depend on how rows are dealt
out. Tasks send one sum per centroid; only the centroids pass through the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.workspace import cut_lineage

#: Vectors that search together.
TOGETHER = 2048


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and those of ``b``, one to one."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


class Neighbours:
    """Centroids, and for each of them all centroids in order of distance."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.stack([_distances(centroids, c) for c in centroids])
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Each vector's nearest centroid (of equally near ones the first), the squared distance, and how many were measured."""
        n, k = len(vectors), len(self.centroids)
        current = np.zeros(n, dtype=np.int64)
        best = _distances(vectors, self.centroids[current])
        place = np.zeros(n, dtype=np.int64)
        seen = np.zeros((n, k), dtype=bool)
        seen[:, 0] = True
        measured = n
        searching = np.arange(n)
        while True:
            searching = searching[place[searching] < k]
            own, at = current[searching], place[searching]
            searching = searching[self.gaps[own, at] <= 4 * best[searching]]
            if not len(searching):
                return current, best, measured
            other = self.order[current[searching], place[searching]]
            place[searching] += 1
            new = ~seen[searching, other]
            rows, other = searching[new], other[new]
            seen[rows, other] = True
            measured += len(rows)
            distance = _distances(vectors[rows], self.centroids[other])
            closer = (distance < best[rows]) | ((distance == best[rows]) & (other < current[rows]))
            rows = rows[closer]
            current[rows], best[rows], place[rows] = other[closer], distance[closer], 0


def _rows(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of a batch as matrices of at most ``TOGETHER`` rows, each with its first row's place."""
    vectors = batch["vector"].flatten().to_numpy().reshape(-1, size)
    for at in range(0, len(vectors), TOGETHER):
        yield at, vectors[at : at + TOGETHER]


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose id gives the smallest SHA-256 of ``<seed>:<id>``, in that order."""
    ranked = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    chosen = vectors.select("vector", ranked.alias("rank")).orderBy("rank", "vector").limit(k).collect()
    return np.array([r["vector"] for r in chosen], dtype=np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of the vectors nearest to it; without any it stays."""
    k, size = centroids.shape
    neighbours = Neighbours(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            for _, rows in _rows(batch, size):
                nearest, _, _ = neighbours.nearest(rows)
                counts += np.bincount(nearest, minlength=k)
                np.add.at(sums, nearest, rows)
        own = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own), pa.array(counts[own]), pa.array(list(sums[own]), pa.list_(pa.int64()))], ["cluster", "n", "sums"]
        )

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    total = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
    moved = centroids.copy()
    for row in total.collect():
        moved[row["cluster"]] = np.array(row["sums"], dtype=np.int64) // row["n"]
    return moved


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance``: each vector's nearest centroid, and the squared distance to it."""
    neighbours = Neighbours(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in _rows(batch, centroids.shape[1]):
                nearest, distance, _ = neighbours.nearest(rows)
                ids = batch["vec_id"][at : at + len(rows)]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    return vectors.select("vec_id", "vector").mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int = 0) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors around k centroids; the assigned vectors and the final centroids.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long, all of one
    length); other columns are ignored, rows with a null in either take no
    part, and rows that occur repeatedly count as often. The centroids start
    as k of the vectors (all, if there are fewer) and move ``rounds`` times.
    Squared distances must fit a long, so components of 64 terms must lie
    within 100 million. An empty table gives an empty one, without centroids.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector"
    )
    centroids = first_centroids(rows, k, seed)
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    for _ in range(rounds):
        centroids = moved_centroids(rows, centroids)
    return cut_lineage(assigned(rows, centroids)), centroids


def with_inertia(found: DataFrame) -> DataFrame:
    """Assigned vectors with ``cluster_inertia`` and ``inertia``: distances summed over the cluster and over all."""
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    by_cluster = found.sparkSession.createDataFrame(sums, "cluster int, cluster_inertia long")
    total = sum(s["cluster_inertia"] for s in sums)
    return found.join(F.broadcast(by_cluster), "cluster").withColumn("inertia", F.lit(total).cast("long"))
