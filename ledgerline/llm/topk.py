"""Exact top-k search by inner product, with block-at-a-time pruning.

Vectors are laid out in ranges of their ids, in blocks of ``BLOCK`` rows. A
block keeps its rows as a forward index and the largest and smallest value of
each term (component). For a query, the sum over terms of the most that the
block's extremes allow is a bound on any score in the block. A task takes its
blocks in the order of these bounds and stops once the next bound lies below
the query's k-th best score so far.

Queries are dealt with in slices of bounded size, each broadcast to all tasks,
so a large query set costs more passes, not more memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.workspace import cut_lineage

BLOCK = 1024
#: Blocks that a task holds and orders at once.
BLOCKS_HELD = 32
#: Queries broadcast together.
QUERIES_PER_SLICE = 10_000
#: Queries scored together against a block.
QUERIES_AT_ONCE = 256
LOWEST = np.iinfo(np.int64).min


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """Each component as ``floor(scale * x)``; null for vectors that are null, empty or hold a null or non-finite value."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(vector) > 0) & ~bad, F.transform(wide, lambda x: F.floor(x * F.lit(float(scale)))))


def _matrix(lists: pa.Array, terms: int) -> np.ndarray:
    """Vectors as rows; components that a shorter vector lacks are 0."""
    values = lists.flatten().to_numpy()
    if len(values) == len(lists) * terms:
        return values.reshape(-1, terms)
    sizes = lists.value_lengths().to_numpy()
    rows = np.zeros((len(lists), terms), dtype=np.int64)
    rows[np.repeat(np.arange(len(lists)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return rows


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of integer matrices: in floating point where no sum can be rounded."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


class _Best:
    """The k best rows of each query so far: by score, then by smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.scores = np.full((len(ids), k), LOWEST)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def score(self, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Score a block, whose ids ascend, for some of the queries."""
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            some = queries[at : at + QUERIES_AT_ONCE]
            scores = _products(self.vectors[some], rows.T)
            scores[self.ids[some][:, None] == ids] = LOWEST
            if len(ids) > self.k:  # an order without ties: the score, then the place in the block
                edge = np.partition(scores, -self.k, axis=1)[:, -self.k, None]
                place = np.where(scores > edge, -1, np.where(scores == edge, np.arange(len(ids)), len(ids)))
                chosen = np.argpartition(place, self.k - 1, axis=1)[:, : self.k]
            else:
                chosen = np.broadcast_to(np.arange(len(ids)), scores.shape)
            own = np.take_along_axis(scores, chosen, axis=1)
            found = np.where(own == LOWEST, np.iinfo(np.int64).max, ids[chosen])
            scores = np.concatenate([self.scores[some], own], axis=1)
            found = np.concatenate([self.found[some], found], axis=1)
            order = np.lexsort((found, -np.maximum(scores, LOWEST + 1)), axis=1)[:, : self.k]
            self.scores[some] = np.take_along_axis(scores, order, axis=1)
            self.found[some] = np.take_along_axis(found, order, axis=1)

    def search(self, blocks: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Score blocks in the order of each query's bounds, until they fall below its k-th score."""
        high = np.stack([rows.max(axis=0) for _, rows in blocks])
        low = np.stack([rows.min(axis=0) for _, rows in blocks])
        bounds = _products(np.maximum(self.vectors, 0), high.T) + _products(np.minimum(self.vectors, 0), low.T)
        order = np.argsort(-bounds, axis=1)
        for turn in range(len(blocks)):
            turns = order[:, turn]
            open_ = bounds[np.arange(len(turns)), turns] >= self.scores[:, -1]
            if not open_.any():
                break
            for b in np.unique(turns[open_]):
                self.score(np.flatnonzero(open_ & (turns == b)), *blocks[b])


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the k best rows for each query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long); rows
    with a null in either take no part. Scores are integer inner products,
    ties go to the smaller id, and a query never finds its own id. An id that
    occurs repeatedly counts once, with its smallest vector. Fewer candidates
    than k give fewer rows.
    """
    spark = vectors.sparkSession
    once = lambda table: (
        table.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("vector").alias("vector"))
    )
    laid_out = cut_lineage(once(vectors).repartitionByRange("vec_id").sortWithinPartitions("vec_id"))
    asked = cut_lineage(once(queries))
    terms = laid_out.select(F.size("vector").alias("n")).union(asked.select(F.size("vector"))).agg(F.max("n")).first()[0]
    slices = max(1, -(-asked.count() // QUERIES_PER_SLICE))
    parts = []
    for part in range(slices if terms else 0):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == part).toArrow().combine_chunks()
        if own.num_rows:
            own_ids = own["vec_id"].to_numpy()
            own_vectors = _matrix(own["vector"].combine_chunks(), terms)
            parts.append(_search(laid_out, spark.sparkContext.broadcast((own_ids, own_vectors)), terms, k))
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = parts[0]
    for more in parts[1:]:
        found = found.unionByName(more)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(laid_out: DataFrame, queries, terms: int, k: int) -> DataFrame:
    """The k best rows of every task for each broadcast query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(*queries.value, k)
        blocks = []
        for batch in batches:
            ids, rows = batch["vec_id"].to_numpy(), _matrix(batch["vector"], terms)
            for at in range(0, len(ids), BLOCK):
                blocks.append((ids[at : at + BLOCK], rows[at : at + BLOCK]))
                if len(blocks) == BLOCKS_HELD:
                    best.search(blocks)
                    blocks = []
        if blocks:
            best.search(blocks)
        real = best.scores.ravel() != LOWEST
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(best.ids, k)[real]), pa.array(best.found.ravel()[real]), pa.array(best.scores.ravel()[real])],
            ["query_id", "vec_id", "score"],
        )

    return laid_out.mapInArrow(search, "query_id long, vec_id long, score long")
