"""The daily job against documents built from the joined rows, each marked with whether it came with the drop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.client_events import build_documents
from ledgerline.plans.landed_drops import add_drop, publish_drop, read_stored
from ledgerline.sources.tables import BankSources, read_bank_sources


@pytest.fixture()
def sources(spark, data_dir):
    return read_bank_sources(spark, os.path.join(data_dir, "sf0.001"))


def split(table, part, of):
    """Every ``of``-th row, by a hash of the whole row."""
    return table.where((F.pmod(F.xxhash64(*table.columns), F.lit(of)) == 0) == F.lit(part))


def touched_by_plain_joins(stored, drop):
    """Clients with a joined row that holds a row of the drop."""
    rows = lambda name, key: [
        *((r[key], False) for r in getattr(stored, name).select(key).collect()),
        *((r[key], True) for r in getattr(drop, name).select(key).collect()),
    ]
    clients = [
        *((r["client_id"], r["acc_id"], False) for r in stored.clients.collect()),
        *((r["client_id"], r["acc_id"], True) for r in drop.clients.collect()),
    ]
    accounts, new_transactions = {}, {a for a, new in rows("transactions", "account_id") if new}
    for account, new in rows("accounts", "account_id"):
        accounts[account] = accounts.get(account, False) or new
    return {
        c for c, account, new in clients
        if new or account is not None and account in accounts and (accounts[account] or account in new_transactions)
    }


def test_exactly_the_touched_clients_are_published(spark, sources, scratch):
    tables = ("clients", "accounts", "transactions")
    part = lambda new, of: BankSources(*[split(getattr(sources, t), new, n) for t, n in zip(tables, of)])
    sizes = (9, 9, 900)
    stored, drop = part(False, sizes), part(True, sizes)
    add_drop(spark, scratch, "before", stored)
    written, messages = publish_drop(spark, scratch, "today", drop, f"{scratch}/out")
    expected = touched_by_plain_joins(stored, drop)
    everyone = {r["client_id"] for r in sources.clients.select("client_id").collect()}
    assert 0 < len(expected) < len(everyone)
    documents = {r["client_id"]: r["clientData"] for r in build_documents(sources).collect()}
    assert {r["client_id"]: r["clientData"] for r in written.collect()} == {c: documents[c] for c in expected}
    assert {r["key"] for r in messages.collect()} == expected
    # A repeated run publishes the same, and adds nothing.
    again, _ = publish_drop(spark, scratch, "today", drop, f"{scratch}/again")
    assert again.count() == len(expected)
    assert [getattr(read_stored(spark, scratch), t).count() for t in tables] == [getattr(sources, t).count() for t in tables]


def test_an_empty_drop_publishes_nothing(spark, sources, scratch):
    add_drop(spark, scratch, "before", sources)
    nothing = BankSources(*[t.where("false") for t in (sources.clients, sources.accounts, sources.transactions)])
    written, messages = publish_drop(spark, scratch, "today", nothing, f"{scratch}/out")
    assert written.count() == 0 and messages.count() == 0
