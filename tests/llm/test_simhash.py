"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from ledgerline.llm import simhash


def plain_fingerprint(text, size=4):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").split(" ")]
    words = [w for part in words for w in part.replace("\t", "\n").replace("\r", "\n").replace("\f", "\n").split("\n") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def brute_components(prints, distance=4):
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in parent:
        for b in parent:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                parent[root(a)] = root(b)
    return {p: root(p) for p in parent}


@pytest.mark.parametrize(
    "text", [None, "", " \n\t", "One", "a b c", "A B C D e", "É É é x y z É\x85w", "same " * 300, "t\x0bu\x0cv\x1cw x y"]
)
def test_fingerprint(text):
    assert simhash._fingerprint(text, 4) == plain_fingerprint(text)


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([3, 60, 400]))
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", None, texts[0]]
    rows = [(i if i != 7 else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component int")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = [plain_fingerprint(t) for t in texts]
    roots = brute_components(prints)
    smallest = {}
    for (i, *_), p in zip(rows, prints):
        if i is not None:
            smallest[roots[p]] = min(i, smallest.get(roots[p], i))
    expected = sorted((-1 if i is None else i, p, smallest.get(roots[p])) for (i, *_), p in zip(rows, prints))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.fingerprint, r.component_id) for r in got) == expected


def test_crowded_fingerprints_are_linked_in_slices(spark, monkeypatch):
    """Values around one centre, at chosen distances, with a small block so that slicing takes place."""
    monkeypatch.setattr(simhash, "BLOCK", 1 << 12)
    rng = np.random.default_rng(3)
    values = {int(rng.integers(0, 2**63))}
    centre = next(iter(values))
    for _ in range(60):
        flips = rng.choice(63, size=int(rng.integers(1, 9)), replace=False)
        values.add(centre ^ sum(1 << int(b) for b in flips))
    values = sorted(values)
    meetings = simhash._Meetings(2, 20)
    leads = [sum(1 << b for b in c) for n in range(3) for c in __import__("itertools").combinations(range(20), n)]
    rows = sorted((v >> 44 ^ m, v) for v in values for m in leads)
    lead, prints = (np.array(x, dtype=np.uint64) for x in zip(*rows))
    links = [(int(a), int(b)) for x, y in meetings.links(lead, prints) for a, b in zip(x, y)]
    parent = {v: v for v in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    roots = brute_components(values)
    assert len({(root(v), roots[v]) for v in values}) == len(set(roots.values())) == len({root(v) for v in values})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
