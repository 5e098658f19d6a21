"""Encoding and decoding against the tokenizers library."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from ledgerline.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Library.from_file(FILE)
with open(FILE, "rb") as f:
    OWN = bpe.Tokenizer(f.read())

ODD = [
    "", " ", "  ", "   a", "a  b", "a \n b", "a\n b\n\n  c ", "don't we'll 'S", "<|endoftext|>", "a <|endoftext|> b",
    "x y  z \x1c q\x85r", " \x1f a", "　　é", "١٢٣ ²½ Ⅷ", "日本語のテスト 👩‍👩‍👧 🇫🇷", "é ́", "\x00\x01 \x7f",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "-" * 200, " " * 300, "\n" * 77 + "x", "'s's'll", "a\tb \t c", "a \r\n \r\n b",
]


def check(texts):
    own = [memoryview(x).cast("i").tolist() for x in OWN.encode(texts)]
    assert own == [e.ids for e in LIBRARY.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_odd_texts():
    check(ODD + [None])


def test_long_word():
    rng = random.Random(1)
    check(["".join(rng.choices("abcdeilnorst", k=20_000)), "ab" * 5_000])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("abcdeinorst ABE'.,\n\t  0129éßñ日 !-"), max_size=60), max_size=5))
def test_random_texts(texts):
    check(texts)


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=40))
def test_any_characters(text):
    if not any(0xD800 <= ord(c) < 0xE000 for c in text):
        check([text])


def test_columns(spark, data_dir):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    texts += [*ODD, None]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    got = rows.select("doc_id", bpe.encode(F.col("text"), FILE).alias("found")).select(
        "doc_id", "found", bpe.decode(F.col("found"), FILE).alias("back")
    )
    both = rows.select("doc_id", bpe.round_trip(F.col("text"), FILE).alias("coded")).select("doc_id", "coded.*")
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, got.collect()))
    for r in got.collect():
        text = texts[r.doc_id] or ""
        assert r.found == LIBRARY.encode(text, add_special_tokens=False).ids
        assert r.back == text == LIBRARY.decode(r.found, skip_special_tokens=False)


def test_decoding_odd_ids(spark):
    rows = spark.createDataFrame([([64, None, -5, 99_999_999, 65],), (None,), ([],)], "ids array<int>")
    assert [r[0] for r in rows.select(bpe.decode(F.col("ids"), FILE)).collect()] == ["ab", None, ""]


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f, pytest.raises(ValueError):
        bpe.Tokenizer(f.read())
