"""Benchmark passages against a plain edit-distance search."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontamination


def squeeze(text):
    return "".join(c for c in text.lower() if c.isalnum() or ord(c) > 127).encode()


def fewest_edits(item, data):
    """Edit distance of ``item`` to the nearest passage of ``data``, row by row."""
    letters, places = np.frombuffer(data, np.uint8), np.arange(len(data) + 1)
    row = np.zeros(len(data) + 1, dtype=np.int64)
    for i, a in enumerate(item, 1):
        new = np.concatenate([[i], np.minimum(row[:-1] + (letters != a), row[1:] + 1)])
        row = np.minimum.accumulate(new - places) + places
    return int(row.min())


def plain_search(item, data):
    """The edits with which ``item`` may be found: those of the whole text, or else of any window of half its length."""
    size = min(200, max(60, len(item) // 2))
    starts = [*range(0, len(item) - size, size // 8), len(item) - size] if len(item) > size else []
    for parts in ([item] if len(item) >= 8 else [], [item[at : at + size] for at in starts]):
        less = 0 if len(parts) == 1 and parts[0] is item else 7
        edits = {(fewest_edits(part, data), min((len(part) - less) // 10, (len(part) - 8) // 8)) for part in parts}
        if found := {n for n, most in edits if n <= most}:
            return found
    return set()


@pytest.mark.parametrize("seed", range(6))
def test_matches_plain_search(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    items = [(i, " ".join(word() for _ in range(rng.choice([6, 20, 40])))) for i in range(12)]
    index = decontamination.PassageIndex(items)
    for _ in range(25):
        passage = list(rng.choice(items)[1])
        for _ in range(rng.choice([0, 0, 2, 6, 12, 25])):
            at = rng.randrange(len(passage))
            passage[at : at + rng.choice([0, 1, 1])] = rng.choices("abcde", k=rng.choice([0, 1, 1]))
        before = " ".join(word() for _ in range(rng.choice([0, 30])))
        text = f"{before}. {''.join(passage).upper()}! {before}"
        got = {i: edits for i, _, _, edits in index.find(text)}
        for i, item in items:
            expected = plain_search(squeeze(item), squeeze(text))
            assert got[i] in expected if i in got else not expected


def test_quoted_parts_of_long_texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(500)]
    index = decontamination.PassageIndex([(1, " ".join(words)), (2, " ".join(words[:70]))])
    other = " ".join("".join(rng.choices("qrstuvwxyz", k=6)) for _ in range(80))
    for at in range(0, 401, 23):
        quote = " ".join(words[at : at + 100])
        found = {item: (start, end, edits) for item, start, end, edits in index.find(f"{other} {quote} {other}")}
        start, end, edits = found[1]
        assert len(other) < start < end <= len(other) + 1 + len(quote) and edits == 0
    assert [item for item, *_ in index.find(f"{other} {' '.join(words[7:63])} {other}")] == [1, 2]
    assert index.find(f"{other} {' '.join(words[200:215])} {other}") == []


def test_quoted_parts_of_short_texts():
    rng = random.Random(5)
    text = lambda letters, words: " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(words))
    items = [(i, text("abcdefghij", 40)) for i in range(50)]
    index = decontamination.PassageIndex(items)
    for i, item in items:
        at = rng.randrange(len(item) // 5)
        quote = item[at : at + len(item) * 4 // 5]
        assert [found for found, *_ in index.find(f"{text('klmnop', 30)} {quote} {text('klmnop', 30)}")] == [i]
        assert index.find(text("abcdefghij", 300)) == []


@pytest.mark.parametrize(
    "zeros,items",
    [(10_000, ["0" * 300] * 20), (100_000, ["0" * 300]), (1_000_000, ["x" * i + "0" * 12 + "y" * 200 for i in range(20)])],
)
def test_repetitive_texts_take_little_memory(zeros, items):
    index = decontamination.PassageIndex(list(enumerate(items)))
    tracemalloc.start()
    found = index.find("0" * zeros)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6
    assert [(i, start, edits) for i, start, _, edits in found] == [(i, 0, 0) for i, item in enumerate(items) if set(item) == {"0"}]


def test_places(spark):
    item = "The quick brown fox jumps over the lazy dog near the river bank."
    texts = [f"Éé — intro. {item} End.", item.lower().replace(" ", "\n"), None, "", "nothing here " * 20_000, item[:30]]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, item_id int")
    benchmark = spark.createDataFrame([(7, item), (9, item), (9, item), (1, None), (2, "short"), (3, "")], "item_id long, text string")
    got = [r[0] for r in docs.select(decontamination.benchmark_passages(F.col("text"), benchmark)).collect()]
    assert [(x.item_id, texts[0][x.start : x.end], x.edits) for x in got[0]] == [(7, item[:-1], 0), (9, item[:-1], 0)]
    assert [x.item_id for x in got[1]] == [7, 9]
    assert got[2:] == [[], [], [], []]


def test_large_benchmark_takes_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BYTES_PER_PASS", 100)
    rng = random.Random(1)
    items = [(i, "".join(rng.choices("abcdefghij", k=60))) for i in range(9)]
    docs = spark.createDataFrame([(f"x {t} y",) for _, t in items], "text string")
    found = docs.select(decontamination.benchmark_passages(F.col("text"), spark.createDataFrame(items, "item_id long, text string")))
    assert [[x.item_id for x in r[0]] for r in found.collect()] == [[i] for i, _ in items]


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([("some text",)], "text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert docs.select(decontamination.benchmark_passages(F.col("text"), empty)).first()[0] == []
