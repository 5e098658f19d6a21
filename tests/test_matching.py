"""Clients of an acquired bank, matched through deletion variants, against comparing all pairs."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest

from ledgerline.operators.matching import match_acquired_clients
from ledgerline.sources.tables import read_table

COLUMNS = "client_id string, social string, fulldate date, first string, last string"


def one_edit(a, b):
    """Whether two texts differ by at most one character inserted, removed or replaced."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and (a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :])


def all_pairs(acquired, clients):
    found = {}
    for theirs in acquired:
        for ours in clients:
            digits = [re.sub("[^0-9]", "", r["social"] or "") for r in (theirs, ours)]
            social = digits[0] == digits[1] != ""
            named = theirs["fulldate"] is not None and theirs["fulldate"] == ours["fulldate"] and all(
                theirs[c] is not None and ours[c] is not None and one_edit(*(r[c].strip(" ").lower() for r in (theirs, ours)))
                for c in ("first", "last")
            )
            if ours["client_id"] is not None and (social or named):
                pair = found.setdefault((theirs["client_id"], ours["client_id"]), [False, False])
                pair[0] |= social
                pair[1] |= named
    matched = {a for a, _ in found}
    rows = [(*pair, *flags) for pair, flags in found.items()]
    return sorted([*rows, *{(r["client_id"], None, False, False) for r in acquired if r["client_id"] not in matched}], key=str)


def made_up_people(rng, count, letter):
    """Invented people with short, similar names, so that many pairs are almost equal."""
    name = lambda: rng.choice(["", " "]) + "".join(rng.choices("aÉéB", k=rng.randint(0, 4))) + rng.choice(["", " "])
    day = lambda: rng.choice([None, dt.date(1960, 1, 1), dt.date(1970, 1, 1)])
    social = lambda: rng.choice([None, "", "-", "12-3", "123", "1-2-4", "456"]) if rng.random() < 0.3 else None
    rows = [(f"{letter}{i % (count - 5)}", social(), day(), name(), name()) for i in range(count)]
    return rows + [(f"{letter}x", None, dt.date(1960, 1, 1), None, "a"), rows[0]]


def test_same_pairs_as_comparing_all(spark):
    rng = random.Random(8)
    acquired = spark.createDataFrame(made_up_people(rng, 60, "K"), COLUMNS)
    clients = spark.createDataFrame([*made_up_people(rng, 80, "C"), (None, "123", None, "a", "a")], COLUMNS)
    found = sorted(map(tuple, match_acquired_clients(acquired, clients).collect()), key=str)
    assert found == all_pairs(acquired.collect(), clients.collect())
    assert any(r[3] and not r[2] for r in found) and any(r[1] is None for r in found)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_clients(spark, data_dir, folder):
    tables = [read_table(spark, os.path.join(data_dir, folder), t) for t in ("bank_clients_acquired", "bank_clients")]
    found = sorted(map(tuple, match_acquired_clients(*tables).collect()), key=str)
    assert found == all_pairs(*[t.collect() for t in tables])
