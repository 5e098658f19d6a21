"""The trie of conversations against counting every beginning in a dictionary."""

import hashlib
import random

import pytest

from ledgerline.llm.conversation_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """The expected rows; ``conversations`` maps an id to its (role, text) turns."""
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        parts = [below(child) for child in children.get(path, [])]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    rows = []
    for path, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.append((
            min(own), len(path), parent, len(own), len(children.get(path, [])), *below(path), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def made_up_conversations():
    """Invented turns: many shared beginnings, a third of all conversations equal, one long one, some without turns."""
    rng = random.Random(1)
    turn = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["a", "bc", "", "déf", "👍"]))
    found = {i * 7: [turn() for _ in range(rng.randint(0, 5))] for i in range(200)}
    found |= {5000 + i: [("user", "same"), ("bot", "too"), ("user", "end")] for i in range(100)}
    found |= {6000 + i: [("user", "long")] * 60 + [turn() for _ in range(i % 4)] for i in range(40)}
    return found


@pytest.mark.parametrize("most_turns", [20_000, 100, 1])
def test_same_nodes_as_counting_every_beginning(spark, most_turns):
    conversations = made_up_conversations()
    rows = [(c, i if i else None, *t, "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    rows = [(c, i, role or None, text or None, x) for c, i, role, text, x in rows] + [(None, 1, "user", "lost", "x")]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, head string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(turns, ids, most_turns=most_turns).select(*COLUMNS).collect()
    key = lambda r: (r[1], r[0], str(r))
    assert sorted(map(tuple, found), key=key) == sorted(plain_trie(conversations), key=key)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(none).collect() == []
    only = prefix_trie(none, spark.createDataFrame([(12,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,12").hexdigest())]
