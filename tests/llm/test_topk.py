"""Top-k search against scoring every pair."""

import random

import numpy as np
import pytest

from ledgerline.llm import topk


def brute(vectors, queries, k):
    found = []
    for q, a in queries.items():
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("size,block", [(300, 16), (4, 16), (1, 4)])
def test_matches_brute_force(spark, monkeypatch, size, block):
    rng = random.Random(size)
    # Few distinct values, so that there are many ties; one vector is very common, some are short.
    vectors = {i * 3 - 50: [rng.randint(-3, 3) for _ in range(rng.choice([4, 4, 3]))] for i in range(size)}
    vectors |= {i: [1, 1, 1, 1] for i in list(vectors)[::3]}
    queries = {i: v for i, v in vectors.items() if i % 5 == 0 or size < 5}
    table = spark.createDataFrame([*vectors.items(), *list(vectors.items())[:2], (None, [1]), (7000, None)], "vec_id long, vector array<long>")
    asked = spark.createDataFrame([*queries.items()], "vec_id long, vector array<long>")
    got = sorted(map(tuple, topk.top_matches(table, asked, 5).collect()))
    assert got == brute(vectors, queries, 5)


def test_pruning_skips_blocks_and_stays_exact(monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.integers(-200, 200, (12, 8))
    rows = np.concatenate([c + rng.integers(-5, 5, (50, 8)) for c in centres])
    blocks = [(np.arange(i, i + 50), rows[i : i + 50]) for i in range(0, 600, 50)]
    best = topk._Best(np.arange(0, 600, 20), rows[::20], 5)
    scored = []
    score = topk._Best.score
    monkeypatch.setattr(topk._Best, "score", lambda self, q, i, r: (scored.append(len(q)), score(self, q, i, r)))
    best.search(blocks)
    assert sum(scored) < 30 * len(blocks)
    vectors = {i: r.tolist() for i, r in enumerate(rows)}
    expected = brute(vectors, {i: vectors[i] for i in range(0, 600, 20)}, 5)
    assert [i for *_, i, _ in expected] == best.found.ravel().tolist()


def test_scaled_components(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    from pyspark.sql import functions as F

    got = [r[0] for r in table.select(topk.integer_vector(F.col("v"))).collect()]
    assert got == [[128, -1], None, None, None, None, None]


def test_large_values_do_not_round():
    a, b = np.array([[2**30 + 1, 3]]), np.array([[2**30 + 3], [1]])
    assert topk._products(a, b)[0, 0] == (2**30 + 1) * (2**30 + 3) + 3


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert topk.top_matches(empty, empty).collect() == []
