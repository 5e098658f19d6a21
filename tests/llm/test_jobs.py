"""Whole jobs over small tables, compared column by column with plain versions."""

import hashlib
import math
import os
import zlib

import numpy as np
import pytest

from ledgerline.llm import jobs
from tests.llm.test_clustering import plain_clusters
from tests.llm.test_packing import TEXTS, TOKENIZER


@pytest.fixture()
def tables(spark, scratch):
    """Writes tables to a folder and returns its path."""

    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def test_packed_documents(spark, tables):
    from tokenizers import Tokenizer

    docs = [(i, text, "x") for i, text in enumerate(TEXTS)]
    folder = tables(documents=(docs, "doc_id long, text string, piece string"))
    found = sorted(jobs.packed_documents(spark, folder).collect())
    library = Tokenizer.from_file(TOKENIZER)
    expected = []
    for i, text, _ in docs:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for at in range(0, len(ids), 4096):
            piece = ids[at : at + 4096]
            expected.append((i, at // 4096, at, len(piece), zlib.crc32(piece.tobytes())))
    assert [tuple(r)[:5] for r in found] == expected
    fill = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fill.values()) <= 4096 and len(fill) == -(-sum(e[3] for e in expected) // 4096)


def test_clustered_vectors(spark, tables):
    rng = np.random.default_rng(6)
    vectors = [(i, v.tolist(), 0) for i, v in enumerate(rng.normal(size=(120, 64)).round(3))]
    odd = [(500, None, 0), (501, [1.0] * 63, 0), (502, [None] + [1.0] * 63, 0), (503, [math.nan] + [1.0] * 63, 0)]
    folder = tables(embeddings=(vectors + odd, "vec_id long, embedding array<double>, cluster int"))
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in vectors]
    expected, centroids = plain_clusters(whole, 40, 5, 2)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = lambda cluster: sum(d for _, c, d in expected if cluster in (c, None))
    found = sorted(map(tuple, jobs.clustered_vectors(spark, folder).collect()))
    assert found == [(i, c, d, total(c), total(None), digests[c]) for i, c, d in expected]
