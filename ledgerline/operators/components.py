"""Connected components of a graph given as edges, for any orderable node type.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Edges are kept as ``(src, dst)``
with ``dst < src``.

* Large star: every node ``u`` links each larger neighbour to the smallest of
  ``u`` and its neighbours.
* Small star: every node ``u`` links itself and each smaller neighbour to the
  smallest of them.

The loop ends when a round leaves the edge set unchanged, usually after
O(log n) rounds; then every node points at the smallest node of its
component. Each round's edges are checkpointed to the shared checkpoint
folder, so the plan stays short and survives lost executors. The driver only
learns whether the edges changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.workspace import cut_lineage


def join_apart(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` with a shuffle of its own, which AQE can split.

    When one side was just grouped by ``key``, a plain join reuses that
    partitioning and a key holding a large share of the rows stays in one
    task. Wrapping the key makes the planner shuffle both sides for the join,
    and AQE then splits a skewed partition. ``key`` appears once in the
    result; null keys never match.
    """
    wrapped = lambda side: side.withColumn("_apart", F.when(F.col(key).isNotNull(), F.struct(F.col(key))))
    return wrapped(left).join(wrapped(right).drop(key), "_apart", how).drop("_apart")


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        join_apart(both.where(F.col("v") > F.col("u")), smallest, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("src").agg(F.min("dst").alias("m"))
    neighbours = (
        join_apart(edges, smallest, "src")
        .where(F.col("dst") != F.col("m"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    )
    return neighbours.unionByName(smallest.select("src", F.col("m").alias("dst"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, equal for equal edge sets."""
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("dst", "src"))
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    ``edges`` has columns ``src`` and ``dst`` in any direction; repeated
    edges are fine, self-loops and edges with a null end are ignored. Nodes
    without an edge do not appear in the result. ``max_rounds`` only guards
    against runaway loops; the edges always settle.
    """
    edges = cut_lineage(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )
    before = _fingerprint(edges)
    rounds = 0
    while before[0]:
        if rounds == max_rounds:
            raise RuntimeError(f"the edges did not settle within {max_rounds} rounds")
        rounds += 1
        edges = cut_lineage(_small_star(_large_star(edges)))
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    links = edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return links.unionByName(roots)
