"""Packing: every token once, in sequences without gaps, and hardly more of them than needed."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import packing
from ledgerline.llm.recent import Recent

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts: none, empty, odd white space, marks that combine across it, special tokens, other scripts.
TEXTS = [
    None, "", " ", "It's 12 o'clock, isn't it?\n\nYES\tno", "é ́a  b c d\x1ce\x85f", "ΟΔΟΣ ΣΑΣ İI",
    "a<|endoftext|>b <|startoftext|>", "word " * 5000, "x" * 9000, "日本語 テキスト 👩‍👩‍👧", "ﬁ ẞ ǅ'S",
    "One, one. ONE! one... one's, (one) क़, क़ İ; ÉTÉ, été? e\u0301t: 1, 2.",
]


def test_tokens_match_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    pieces = docs.select("id", F.explode(packing.token_pieces(F.col("text"), TOKENIZER, end=1, capacity=100)).alias("p"))
    found = {}
    for r in sorted(pieces.select("id", "p.*").collect(), key=lambda r: (r["id"], r["piece"])):
        own = found.setdefault(r["id"], [])
        ids = np.frombuffer(bytes(r["ids"]), dtype="<u4").tolist()
        assert (r["start"], r["length"], r["piece"]) == (len(own), len(ids), len(own) // 100)
        own += ids
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}


def packed(spark, lengths, capacity):
    """Pack items of the given lengths, check that the sequences have no gaps, and return each sequence's fill."""
    rows = [(i, n, "x") for i, n in enumerate(lengths)]
    items = spark.createDataFrame(rows, "id long, length int, offset string")
    found = packing.pack(items, capacity).select("item.id", "item.length", "sequence_id", "offset").collect()
    assert sorted((r["id"], r["length"]) for r in found) == [(i, n) for i, n, _ in rows]
    fill = {}
    for r in sorted((r for r in found if r["sequence_id"] is not None), key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fill.values(), default=0) <= capacity
    assert sorted(r["length"] for r in found if r["sequence_id"] is not None) == sorted(n for n in lengths if 1 <= n <= capacity)
    return fill


def test_blocks_waste_no_room(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 300)
    rng = random.Random(4)
    lengths = [min(1000, int(rng.lognormvariate(5, 1)) + 1) for _ in range(2500)]
    assert len(packed(spark, lengths, 1000)) <= -(-sum(lengths) // 1000) + 1


def test_thousands_of_tiny_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 50)
    assert len(packed(spark, [1] * 3000 + [60] * 9, 64)) == -(-3540 // 64)


def test_pieces_that_do_not_fit(spark):
    assert sorted(packed(spark, [5, 11, 0, 5, 10], 10).values()) == [10, 10]
    assert packed(spark, [], 10) == {}


def test_crossing_keeps_every_piece_and_improves_on_best_fit():
    """Best fit with the longest first needs one bin more than the optimum for triplets that fill a bin exactly."""
    rng = np.random.default_rng(5)
    first = rng.integers(380, 490, 40)
    second = rng.integers(260, 1000 - first - 250, 40)
    sizes = np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]
    solutions = packing.founders(sizes, 1000, rng, packing.SOLUTIONS)
    before = min(packing.cost(sizes, s, 1000) for s in solutions)
    for _ in range(20):
        solutions = packing.evolved(sizes, solutions, 1000, rng)
        for s in solutions:
            assert np.bincount(s, weights=sizes).max() <= 1000 and np.bincount(s).min() > 0
    assert packing.cost(sizes, solutions[0], 1000) < before


def test_whole_sequences(spark):
    items = spark.createDataFrame([(2, bytearray(b"ab")), (3, bytearray(b"cde")), (4, bytearray(b"fghi"))], "length int, ids binary")
    whole = sorted(bytes(r["ids"]) for r in packing.sequences(packing.pack(items, 5)).collect())
    assert whole in ([b"abcde", b"fghi"], [b"cdeab", b"fghi"])


@pytest.mark.parametrize("most", [4, 10])
def test_recent_forgets_the_older_half(most):
    known = Recent(most)
    for n in range(100):
        keys = {0, n}
        known.forget()
        for key in known.missing(keys):
            known.new[key] = -key
        assert [known.new[k] for k in keys] == [-k for k in keys]
        assert len(known.new) + len(known.old) <= most + 4
    assert known.missing({0, 1}) == {1}
